"""Declared schemas of every table the job reads or writes.

The raw files declare no types; these are fixed here once and every input is
conformed to them by column name.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

#: Money columns of a trip record, in source order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

#: Columns of a raw trip file as delivered (without the file's month).
RAW_TRIP_FIELDS = [
    ("VendorID", LONG),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE),
    ("RatecodeID", DOUBLE),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", LONG),
    ("DOLocationID", LONG),
    ("payment_type", LONG),
] + [(name, DOUBLE) for name in MONEY_COLUMNS]

RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])

#: Name of the column that tells which monthly file a raw record came in.
FILE_MONTH = "file_month"
#: Partition column of bronze: the month of the file, set by the load.
PARTITION = "year_month"

BRONZE_SCHEMA = T.StructType(
    [T.StructField(PARTITION, STRING, True)] + list(RAW_TRIP_SCHEMA.fields))
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

#: Bronze name -> silver name for the columns that are renamed.
SILVER_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

SILVER_COLUMNS = [PARTITION] + [SILVER_RENAMES.get(n, n) for n, _ in RAW_TRIP_FIELDS] + [
    "trip_duration_minutes", "pickup_hour"]

FACT_COLUMNS = [
    "trip_key", "year_month", "vendor_id", "pickup_datetime_key", "dropoff_datetime_key",
    "pickup_location_id", "dropoff_location_id", "payment_type", "passenger_count",
    "trip_distance", "trip_duration_minutes", "pickup_hour",
] + MONEY_COLUMNS

DIM_DATETIME_COLUMNS = [
    "datetime_key", "full_datetime", "trip_date", "year", "month", "day", "hour",
    "day_of_week", "is_weekend",
]

#: Trip records as they are uploaded, with the time of their delivery.
TRIP_FEED_SCHEMA = T.StructType([T.StructField("received_at", T.TimestampNTZType(), True)] + [
    f for f in RAW_TRIP_SCHEMA.fields if f.name in (
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "payment_type", "trip_distance", "fare_amount", "total_amount")])

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", LONG, True),
    T.StructField("Borough", STRING, True),
    T.StructField("Zone", STRING, True),
    T.StructField("service_zone", STRING, True),
])

VENDOR_SEED_SCHEMA = T.StructType([
    T.StructField("vendor_id", LONG, True),
    T.StructField("vendor_name", STRING, True),
])

PAYMENT_SEED_SCHEMA = T.StructType([
    T.StructField("payment_type", LONG, True),
    T.StructField("payment_type_name", STRING, True),
])

GATE_RESULT_SCHEMA = T.StructType([
    T.StructField("year_month", STRING, True),
    T.StructField("check_name", STRING, True),
    T.StructField("column_name", STRING, True),
    T.StructField("observed", DOUBLE, True),
    T.StructField("element_count", LONG, True),
    T.StructField("unexpected_count", LONG, True),
    T.StructField("success", T.BooleanType(), True),
])

CONSTRAINT_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", STRING, True),
    T.StructField("column_name", STRING, True),
    T.StructField("check_name", STRING, True),
    T.StructField("severity", STRING, True),
    T.StructField("failures", LONG, True),
    T.StructField("status", STRING, True),
])
