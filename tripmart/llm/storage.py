"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import new_run_dir


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: an executor that is lost later costs no step before.
    """
    path = f"{new_run_dir(spark, name)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
