"""Joins against dimensions and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Inner join of a fact to a dimension; rows whose key has no parent drop out."""
    return fact.join(dim.withColumnRenamed(pk, fk) if pk != fk else dim, on=fk, how="inner")


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (NULL is one value); partial + final aggregate."""
    return df.select(*cols).distinct()


def profile_rows(df: DataFrame) -> DataFrame:
    """Row count as a one-row frame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
