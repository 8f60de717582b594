"""The stored history of the zone list, brought up to date with each delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import zone_history
from tripmart.sources import files


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """Every version of every zone so far; no row before the first delivery."""
    latest = files.read_text(spark, f"{target}/LATEST")
    if latest is None:
        return spark.createDataFrame([], zone_history.HISTORY_SCHEMA)
    return spark.read.schema(zone_history.HISTORY_SCHEMA).parquet(f"{target}/{latest}")


def take_in(spark: SparkSession, zones: DataFrame, valid_from: datetime, target: str) -> bool:
    """Bring the history up to date with a delivered zone list; False if it was taken in before.

    The new history is written beside the old one and counts once its name is
    recorded, so readers never see half of it and a stopped run can be repeated.
    """
    name, latest = f"{valid_from:%Y%m%dT%H%M%S}", files.read_text(spark, f"{target}/LATEST")
    if latest is not None and name <= latest:
        return False
    updated = zone_history.with_delivery(
        read_history(spark, target), zone_history.one_row_per_zone(zones), F.lit(valid_from))
    updated.coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}")
    files.write_text(spark, f"{target}/LATEST", name)
    return True
