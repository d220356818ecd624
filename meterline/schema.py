"""Column names, feature orders and cleaning thresholds shared by all jobs."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
PAYMENT = "payment_type"
FARE = "fare_amount"

DURATION = "duration_minutes"
HOUR = "pickuphour"
WEEKDAY = "dayof_week"
MONTH = "month"
DERIVED_COLUMNS = (DURATION, HOUR, WEEKDAY, MONTH)

# Columns every cleaning job needs, with the type family each must belong to.
REQUIRED_BRONZE_COLUMNS = (
    (PICKUP, "timestamp"),
    (DROPOFF, "timestamp"),
    (PASSENGERS, "number"),
    (DISTANCE, "number"),
    (PAYMENT, "integer"),
    (FARE, "number"),
)

# Standard anomaly rule: duration in minutes within [1, 240], positive fare and distance.
MIN_MINUTES = 1
MAX_MINUTES = 240
MIN_FARE = 0
# Plausibility rule: distance in (0, 200] miles.
MAX_MILES = 200

# Serving table cap and the model version label written to the prediction log.
SERVING_MAX_ROWS = 50000
MODEL_VERSION = "v1.0"

# Feature orders of the two duration models.
QUICK_FEATURES = (PASSENGERS, DISTANCE, HOUR, WEEKDAY, MONTH, PAYMENT)
SCALED_FEATURES = (DISTANCE, PASSENGERS, HOUR, WEEKDAY, MONTH)

# Columns described by the summaries and by the correlation matrix.
SUMMARY_COLUMNS = (DISTANCE, DURATION, PASSENGERS, HOUR, WEEKDAY, MONTH)
CORRELATION_COLUMNS = (DISTANCE, DURATION, PASSENGERS, FARE, HOUR)

# Request fields: one decimal, four required integers, one optional integer.
REQUEST_DECIMAL_FIELDS = (DISTANCE,)
REQUEST_INTEGER_FIELDS = (PASSENGERS, HOUR, WEEKDAY, MONTH)
REQUEST_OPTIONAL_INTEGER_FIELDS = ((PAYMENT, 1),)

# The raw trip table as the feed delivers it: column name and Spark SQL type, in order.
TRIP_RECORD_COLUMNS = (
    ("vendor_id", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("ratecode_id", "double"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "bigint"),
    ("do_location_id", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
)
SILVER_COLUMNS = TRIP_RECORD_COLUMNS + (
    (DURATION, "double"),
    (HOUR, "int"),
    (WEEKDAY, "int"),
    (MONTH, "int"),
)
