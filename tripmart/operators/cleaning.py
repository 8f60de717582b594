"""Bronze to silver: rename, drop impossible records, derive measures.

The cleaning rules only remove records that are physically impossible or
belong to another month.  Passenger count, payment type and rate code are
deliberately not filtered (payment code 0 records lack metadata but are real
trips), and nothing is deduplicated.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import in_month, minutes_crossed, pickup_hour
from tripmart.schemas import (
    BRONZE_COLUMNS, FILE_MONTH, PARTITION, RAW_TRIP_FIELDS, SILVER_RENAMES,
)


def tag_partition(raw: DataFrame, month: str | None = None, col: str = PARTITION) -> DataFrame:
    """Add the batch's month as the first column.

    With ``month`` the value is a constant taken from the load's argument,
    never from the rows; without it each row's ``file_month`` is used.
    """
    value = F.lit(month) if month is not None else F.col(FILE_MONTH)
    rest = [c for c in raw.columns if c not in (FILE_MONTH, col)]
    return raw.select(value.alias(col), *rest)


def bronze_view(raw: DataFrame) -> DataFrame:
    """Raw records seen as bronze: ``year_month = file_month``, bronze columns."""
    return tag_partition(raw).select(*BRONZE_COLUMNS)


def cleaning_rules(pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime",
                   month=PARTITION, fare="fare_amount",
                   distance="trip_distance") -> "OrderedDict[str, Column]":
    """The four cleaning rules as named predicates over bronze columns.

    A rule that is NULL (a tested value is missing) rejects the row.
    """
    p, d = F.col(pickup), F.col(dropoff)
    return OrderedDict([
        ("time_order", d > p),
        ("in_month", in_month(p, F.col(month))),
        ("positive_fare", F.col(fare) > 0),
        ("distance_range", (F.col(distance) > 0) & (F.col(distance) < 100)),
    ])


def is_valid_trip(**names) -> Column:
    """All cleaning rules ANDed; NULL counts as a rejection inside ``where``."""
    rules = list(cleaning_rules(**names).values())
    out = rules[0]
    for r in rules[1:]:
        out = out & r
    return out


def standardize(bronze: DataFrame) -> DataFrame:
    """Rename bronze columns to snake case (silver names), same order."""
    return bronze.select(PARTITION, *[
        F.col(n).alias(SILVER_RENAMES.get(n, n)) for n, _ in RAW_TRIP_FIELDS])


def add_trip_measures(trips: DataFrame) -> DataFrame:
    """Derive ``trip_duration_minutes`` (minute boundaries crossed) and ``pickup_hour``."""
    return trips.withColumns({
        "trip_duration_minutes": minutes_crossed("pickup_datetime", "dropoff_datetime"),
        "pickup_hour": pickup_hour("pickup_datetime"),
    })


def clean_trips(bronze: DataFrame) -> DataFrame:
    """Silver trips: one narrow filter-and-project stage over bronze.

    Literal parts of the rules (fare and distance bounds) reach the Parquet
    scan as pushed filters; the column comparisons run right after it.
    """
    return add_trip_measures(standardize(bronze.where(is_valid_trip())))


def silver_from_raw(raw: DataFrame) -> DataFrame:
    """Silver trips straight from raw records (bronze = raw with its file month).

    The same rows and columns as ``clean_trips(bronze_view(raw))``, as one
    filter and one projection.
    """
    kept = raw.where(is_valid_trip(month=FILE_MONTH))
    return kept.select(
        F.col(FILE_MONTH).alias(PARTITION),
        *[F.col(n).alias(SILVER_RENAMES.get(n, n)) for n, _ in RAW_TRIP_FIELDS],
        minutes_crossed("tpep_pickup_datetime", "tpep_dropoff_datetime")
        .alias("trip_duration_minutes"),
        pickup_hour("tpep_pickup_datetime").alias("pickup_hour"))


def rejection_counts(bronze: DataFrame, by: str = PARTITION) -> DataFrame:
    """Per month: rows, rows failing each rule, rejected rows and kept rows.

    One partial-plus-final aggregate; a row can fail several rules.
    """
    rules = cleaning_rules()
    failed = {name: ~F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    any_failed = F.lit(False)
    for f in failed.values():
        any_failed = any_failed | f
    names = {"time_order": "fail_time_order", "in_month": "fail_in_month",
             "positive_fare": "fail_fare", "distance_range": "fail_distance"}
    return (bronze.groupBy(by).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        *[F.count_if(f).alias(names[n]) for n, f in failed.items()],
        F.count_if(any_failed).alias("rejected_rows"),
    ).withColumn("kept_rows", F.col("bronze_rows") - F.col("rejected_rows")))


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """The bronze rows that cleaning drops, unchanged, with the sorted names of the rules they fail."""
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(rule, F.lit(False)), F.lit(name))
        for name, rule in sorted(cleaning_rules().items())]))
    return bronze.withColumn("reasons", failed).where(F.size("reasons") > 0)
