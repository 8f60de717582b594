"""Small hand-made inputs for the tests.

The trip rows, zones and seed names below are made up for the tests; each row
sits on one boundary of the cleaning rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import (
    FILE_MONTH, PAYMENT_SEED_SCHEMA, RAW_TRIP_SCHEMA, VENDOR_SEED_SCHEMA, ZONE_SCHEMA,
)
from pyspark.sql import types as T

RAW_WITH_MONTH = T.StructType([T.StructField(FILE_MONTH, T.StringType())]
                              + list(RAW_TRIP_SCHEMA.fields))


def ts(text: str | None):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# vendor, pickup, dropoff, passengers, distance, PU, DO, payment, fare, tip, total
EDGE_ROWS = [
    (1, "2023-01-02 08:00:00", "2023-01-02 08:15:00", 1.0, 2.0, 1, 2, 1, 12.0, 3.0, 17.0),
    (2, "2023-01-01 00:00:00", "2023-01-01 00:10:00", 2.0, 1.5, 2, 1, 2, 10.0, 0.0, 12.0),
    (2, "2023-01-31 23:59:59", "2023-02-01 00:00:01", 1.0, 0.1, 1, 1, 1, 4.0, 1.0, 7.0),
    (2, "2023-01-07 10:00:01", "2023-01-07 10:00:59", 1.0, 0.2, 3, 3, 1, 4.0, 2.0, 8.0),
    (1, "2023-01-02 08:00:00", "2023-01-02 08:15:00", 3.0, 2.5, 1, 2, 1, 20.0, 2.0, 24.0),
    (6, "2023-01-10 17:00:00", "2023-01-10 17:30:00", None, 5.0, 2, 3, 0, 25.0, 0.0, 27.0),
    (1, "2023-01-11 06:00:00", "2023-01-11 08:00:00", 0.0, 99.99, 999, 1, 1, 150.0, 30.0, 182.0),
    (1, "2023-01-12 09:00:00", "2023-01-12 09:00:00", 1.0, 1.0, 1, 2, 1, 8.0, 0.0, 10.0),
    (2, "2023-01-12 09:00:00", "2023-01-12 08:59:00", 1.0, 1.0, 1, 2, 1, 8.0, 0.0, 10.0),
    (2, "2023-02-01 00:00:00", "2023-02-01 00:05:00", 1.0, 1.0, 1, 2, 1, 8.0, 0.0, 10.0),
    (2, "2008-12-31 23:00:00", "2008-12-31 23:05:00", 1.0, 1.0, 1, 2, 1, 8.0, 0.0, 10.0),
    (1, "2023-01-13 09:00:00", "2023-01-13 09:05:00", 1.0, 1.0, 1, 2, 3, 0.0, 0.0, 0.0),
    (2, "2023-01-13 10:00:00", "2023-01-13 10:05:00", 1.0, 0.0, 1, 2, 4, -5.0, 0.0, -7.0),
    (2, "2023-01-14 09:00:00", "2023-01-14 11:00:00", 1.0, 100.0, 1, 2, 1, 14.0, 0.0, 16.0),
    (2, "2023-01-14 12:00:00", "2023-01-14 12:20:00", 1.0, 250.0, 1, 2, 1, 14.0, 0.0, 16.0),
    (1, "2023-01-15 09:00:00", "2023-01-15 09:05:00", 1.0, 1.0, 1, 2, 1, None, 0.0, 2.0),
    (1, None, "2023-01-15 10:05:00", 1.0, 1.0, 1, 2, 1, 8.0, 0.0, 10.0),
]


def trip_row(month, vendor, pickup, dropoff, pax, dist, pu, do, pay, fare, tip, total,
             ratecode=1.0, flag="N"):
    return (month, vendor, ts(pickup), ts(dropoff), pax, dist, ratecode, flag, pu, do, pay,
            fare, 0.0, 0.0, tip, 0.0, 0.0, total, 0.0, 0.0)


def edge_trips(spark: SparkSession, month: str = "2023-01") -> DataFrame:
    """The 17 boundary rows, delivered in one monthly file."""
    return spark.createDataFrame([trip_row(month, *r) for r in EDGE_ROWS], RAW_WITH_MONTH)


def trips(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_WITH_MONTH)


def edge_zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "Alpha", "Zone One", "Core"), (2, "Alpha", "Zone Two", "Core"),
         (3, "Beta", "Zone Three", "Airports")], ZONE_SCHEMA)


def vendor_seed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Vendor One"), (2, "Vendor Two")], VENDOR_SEED_SCHEMA)


def payment_seed(spark: SparkSession) -> DataFrame:
    names = ["Unknown (no rate or passenger metadata)", "Credit card", "Cash", "No charge",
             "Dispute", "Unknown", "Voided trip"]
    return spark.createDataFrame(list(enumerate(names)), PAYMENT_SEED_SCHEMA)
