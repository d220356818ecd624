"""Run one job from the command line: ``python -m meterline JOB TABLES_DIR [--show N] [--out PATH]``.

The job's result is shown (``--show``) or written as Parquet (``--out``); any failure,
such as an unreadable input or a missing model, ends the process with status 1.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from meterline import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__)
    parser.add_argument("job", choices=jobs.JOB_NAMES)
    parser.add_argument("tables_dir", help="folder holding trip_records, eta_requests and prediction_log")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"meterline-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    try:
        result = jobs.job(args.job)(spark, args.tables_dir)
        if args.out:
            result.write.parquet(args.out)
            result = spark.read.parquet(args.out)
        if args.show:
            result.show(args.show, truncate=False)
    except Exception as exc:
        print(f"meterline {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
