"""Tables the jobs read and write: Parquet layers, the serving table, the prediction log."""
