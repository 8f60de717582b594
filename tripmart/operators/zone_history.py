"""Versions of the zone list: which name and borough a zone had at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETAILS = ("borough", "zone", "service_zone")
HISTORY_SCHEMA = ("location_id long, borough string, zone string, service_zone string, "
                  "valid_from timestamp_ntz, valid_to timestamp_ntz")


def one_row_per_zone(zones: DataFrame) -> DataFrame:
    """A delivered zone list with one row per id: of several, the first in order."""
    first = F.min(F.struct(*[part for name in ("Borough", "Zone", "service_zone")
                             for part in (F.col(name).isNotNull(), F.col(name))]))
    return (zones.where(F.col("LocationID").isNotNull())
            .groupBy(F.col("LocationID").cast("long").alias("location_id")).agg(first.alias("_d"))
            .select("location_id", *[F.col("_d").getField(name).alias(new) for name, new in
                                     zip(("Borough", "Zone", "service_zone"), DETAILS)]))


def with_delivery(history: DataFrame, delivery: DataFrame, valid_from: Column) -> DataFrame:
    """The history after a delivery (one row per zone) that is valid from the given time.

    A zone that is missing or differs ends its version; a new or changed zone
    begins one.  Deliveries are taken in by ascending time.
    """
    at = valid_from.cast("timestamp_ntz")
    is_open = F.col("valid_to").isNull()
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("location_id", *DETAILS)]
    condition = same[0] & same[1] & same[2] & same[3]
    joined = history.where(is_open).alias("h").join(delivery.alias("d"), condition, "full")
    was_open = F.col("h.valid_from").isNotNull()
    current = joined.select(
        *[F.when(was_open, F.col(f"h.{c}")).otherwise(F.col(f"d.{c}")).alias(c)
          for c in ("location_id", *DETAILS)],
        F.coalesce("h.valid_from", at).alias("valid_from"),
        F.when(F.col("d.location_id").isNull(), at).alias("valid_to"))
    return history.where(~is_open).unionByName(current)


def trips_per_version(history: DataFrame, trips: DataFrame) -> DataFrame:
    """Each version with the trips that began in its zone while it was valid.

    The history has a few rows per zone, so Spark sends it to the trips, which
    are counted before they are shuffled.
    """
    begun = trips.select(F.col("pickup_location_id").alias("location_id"), "pickup_datetime")
    in_force = (F.col("pickup_datetime") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("pickup_datetime") < F.col("valid_to")))
    counted = (begun.join(history.select("location_id", "valid_from", "valid_to"), "location_id")
               .where(in_force).groupBy("location_id", "valid_from").agg(F.count(F.lit(1)).alias("trips")))
    return history.join(counted, ["location_id", "valid_from"], "left").select(
        "location_id", *DETAILS, "valid_from", "valid_to", F.coalesce("trips", F.lit(0)).alias("trips"))
