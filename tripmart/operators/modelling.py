"""The star schema: one trip fact and four dimensions.

``fact_trips`` needs no join: the datetime dimension holds every silver
timestamp exactly once and its key is a hash of that timestamp alone, so the
fact hashes its own pickup and dropoff times.  That keeps the fact a narrow
projection of silver (no shuffle), whereas the lookup form joins a dimension
with up to two rows per trip, too large to broadcast.  :func:`fact_trips_by_lookup`
keeps the join form so tests can assert the two agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import day_of_week_sun0, is_weekend, surrogate_key, timestamp_text
from tripmart.schemas import DIM_DATETIME_COLUMNS, FACT_COLUMNS

UNKNOWN = "Unknown"


def datetime_key(ts) -> "F.Column":
    """Key of a timestamp in ``dim_datetime``: MD5 of its text."""
    return surrogate_key(timestamp_text(ts))


#: What a trip key is made of: trips that agree in these share their key.
TRIP_KEY_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                    "dropoff_location_id")


def trip_key(df: DataFrame) -> "F.Column":
    """Hash of vendor, pickup time, dropoff time, pickup zone and dropoff zone.

    Not unique: distinct trips can share all five values.  Never deduplicate
    on it.
    """
    return surrogate_key(
        F.col("vendor_id").cast("long"), timestamp_text("pickup_datetime"),
        timestamp_text("dropoff_datetime"), F.col("pickup_location_id").cast("long"),
        F.col("dropoff_location_id").cast("long"))


def union_values(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Distinct values of several columns as one column, from a single scan.

    ``explode(array(...))`` reads the input once; the following ``distinct``
    is a partial + final aggregate, so a value repeated on many rows is
    combined map-side before the shuffle.
    """
    return (df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
            .distinct())


def dim_datetime(silver: DataFrame) -> DataFrame:
    """One row per distinct pickup or dropoff time of silver, with calendar parts."""
    return datetime_rows(
        union_values(silver, ["pickup_datetime", "dropoff_datetime"], "full_datetime"))


def datetime_rows(ts: DataFrame) -> DataFrame:
    """Calendar attributes of a column ``full_datetime`` of distinct timestamps."""
    t = F.col("full_datetime")
    return ts.where(t.isNotNull()).select(
        datetime_key(t).alias("datetime_key"),
        t.alias("full_datetime"),
        F.to_date(t).alias("trip_date"),
        F.year(t).cast("long").alias("year"),
        F.month(t).cast("long").alias("month"),
        F.dayofmonth(t).cast("long").alias("day"),
        F.hour(t).cast("long").alias("hour"),
        day_of_week_sun0(t).alias("day_of_week"),
        F.dayofweek(t).isin(1, 7).alias("is_weekend"),
    ).select(*DIM_DATETIME_COLUMNS)


def dim_location(zones: DataFrame) -> DataFrame:
    """The zone list renamed; every zone is kept, used or not."""
    return zones.select(
        F.col("LocationID").cast("long").alias("location_id"),
        F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
        F.col("service_zone"))


def label_with_default(keys: DataFrame, lookup: DataFrame, key: str, label: str,
                       default: str = UNKNOWN) -> DataFrame:
    """Left join ``keys`` to a small lookup on ``key``; unmatched rows get ``default``.

    The lookup is a curated seed of a handful of rows, so the join is planned
    by size (Spark broadcasts it below ``autoBroadcastJoinThreshold`` and
    shuffles above it).
    """
    joined = keys.join(lookup.select(key, label), on=key, how="left")
    return joined.select(key, F.coalesce(F.col(label), F.lit(default)).alias(label))


def dim_vendor(silver: DataFrame, vendor_seed: DataFrame) -> DataFrame:
    """One row per vendor seen in silver (NULL is one value), named or ``Unknown``.

    Seed vendors that no valid trip uses are left out.
    """
    seen = silver.select("vendor_id").distinct()
    return label_with_default(seen, vendor_seed, "vendor_id", "vendor_name")


def dim_payment(payment_seed: DataFrame) -> DataFrame:
    """All payment codes of the seed, used or not."""
    return payment_seed.select(F.col("payment_type").cast("long"), "payment_type_name")


def keyed_trips(silver: DataFrame) -> DataFrame:
    """Silver with the hashed keys of the fact; no shuffle."""
    return silver.withColumns({
        "trip_key": trip_key(silver),
        "pickup_datetime_key": datetime_key("pickup_datetime"),
        "dropoff_datetime_key": datetime_key("dropoff_datetime")})


def fact_trips(silver: DataFrame) -> DataFrame:
    """One row per silver trip with hashed keys; a narrow projection, no shuffle."""
    return keyed_trips(silver).select(*FACT_COLUMNS)


def fact_trips_by_lookup(silver: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """The fact built by looking keys up in ``dim_datetime``, once per role.

    Two shuffle joins against a dimension as large as the fact; kept as the
    specification that :func:`fact_trips` must equal.
    """
    pick = dim_dt.select(F.col("full_datetime").alias("_p"),
                         F.col("datetime_key").alias("pickup_datetime_key"))
    drop = dim_dt.select(F.col("full_datetime").alias("_d"),
                         F.col("datetime_key").alias("dropoff_datetime_key"))
    base = silver.withColumn("trip_key", trip_key(silver))
    out = (base.join(pick, base["pickup_datetime"] == pick["_p"], "left")
               .join(drop, base["dropoff_datetime"] == drop["_d"], "left"))
    return out.select(*FACT_COLUMNS)


def dashboard_trips(silver: DataFrame, zones: DataFrame, vendor_seed: DataFrame,
                    payment_seed: DataFrame) -> DataFrame:
    """Every trip of the fact with its times and with names in place of codes.

    Each lookup is first reduced to one row per code (the smallest name), so no trip is
    repeated or lost.  Lookups are small, and Spark sends them to the trips.
    """
    named = silver.withColumn("trip_key", trip_key(silver))
    for role in ("pickup", "dropoff"):
        names = zones.groupBy(F.col("LocationID").alias(f"{role}_location_id")).agg(
            F.min("Borough").alias(f"{role}_borough"), F.min("Zone").alias(f"{role}_zone"))
        named = named.join(names, f"{role}_location_id", "left")
    for seed, code, name in ((vendor_seed, "vendor_id", "vendor_name"),
                             (payment_seed, "payment_type", "payment_type_name")):
        named = named.join(seed.groupBy(code).agg(F.min(name).alias(name)), code, "left")
    return named.select(
        "trip_key", "year_month", "pickup_datetime", "dropoff_datetime",
        is_weekend("pickup_datetime").alias("is_weekend"),
        F.coalesce("vendor_name", F.lit(UNKNOWN)).alias("vendor_name"), "payment_type_name",
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "passenger_count",
        "trip_distance", "trip_duration_minutes", "pickup_hour", "fare_amount", "tip_amount", "total_amount")
