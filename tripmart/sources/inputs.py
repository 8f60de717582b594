"""Reading the delivered inputs: trip records, the zone list and the seeds.

Trip records arrive as one table of raw rows carrying ``file_month``, the
month of the monthly file each row came in.  Monthly files elsewhere can be
read with :func:`read_month_file` and tagged the same way.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import (
    FILE_MONTH, PAYMENT_SEED_SCHEMA, RAW_TRIP_SCHEMA, VENDOR_SEED_SCHEMA, ZONE_SCHEMA,
)
from tripmart.sources import files
from tripmart.sources.conform import conform

_MONTH_RE = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


def check_month(month: str) -> str:
    """Return ``month`` if it is ``YYYY-MM`` text, else raise ``ValueError``."""
    if not isinstance(month, str) or not _MONTH_RE.match(month):
        raise ValueError(f"not a YYYY-MM month: {month!r}")
    return month


def month_range(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last``, inclusive."""
    y0, m0 = map(int, check_month(first).split("-"))
    y1, m1 = map(int, check_month(last).split("-"))
    out = []
    i, end = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
    while i <= end:
        out.append(f"{i // 12:04d}-{i % 12 + 1:02d}")
        i += 1
    return out


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(table_path(root, name))


def read_trip_records(spark: SparkSession, root: str, name: str = "yellow_trips") -> DataFrame:
    """All delivered raw trip records with their ``file_month``, conformed by name."""
    raw = read_table(spark, root, name)
    return conform(raw, RAW_TRIP_SCHEMA, keep=[FILE_MONTH])


def read_month_file(spark: SparkSession, path: str, month: str) -> DataFrame:
    """One monthly Parquet file, conformed and tagged with its month.

    A missing path raises Spark's ``AnalysisException``.
    """
    check_month(month)
    return conform(spark.read.parquet(path), RAW_TRIP_SCHEMA).select(
        F.lit(month).alias(FILE_MONTH), "*")


def read_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "zone_lookup"), ZONE_SCHEMA)


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small lookup delivered as CSV with a header, read with a declared schema.

    Only empty fields become NULL; text such as ``NA`` or ``N/A`` stays text.
    A missing path raises Spark's ``AnalysisException``.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    return reader.option("escape", '"').option("multiLine", True).schema(schema).csv(path)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone list as delivered in CSV."""
    return read_lookup_csv(spark, path, ZONE_SCHEMA)


def read_seed_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A curated seed in CSV: ``kind`` is ``vendor`` or ``payment``."""
    schema = {"vendor": VENDOR_SEED_SCHEMA, "payment": PAYMENT_SEED_SCHEMA}[kind]
    return read_lookup_csv(spark, path, schema)


def read_vendor_seed(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "vendor_seed"), VENDOR_SEED_SCHEMA)


def read_payment_seed(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, "payment_seed"), PAYMENT_SEED_SCHEMA)
