"""What a corrected re-delivery changes against the records it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import FILE_MONTH, MONEY, RAW_TRIP_FIELDS

#: What identifies a trip in both deliveries; records have no id of their own.
TRIP_IDENTITY = {
    FILE_MONTH: "year_month", "VendorID": "vendor_id", "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime", "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}


def change_log(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips that ``new`` withdraws, adds or changes against ``old``, with the revenue effect.

    Equal records are counted together first, so repeats pair one to one and the second
    grouping sees each distinct record once.  NULL equals NULL.
    """
    columns = [FILE_MONTH, *[name for name, _ in RAW_TRIP_FIELDS]]
    both = (old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
            .unionByName(new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    records = both.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    amount = F.coalesce(F.col("total_amount").cast(MONEY), F.lit(0).cast(MONEY))
    trips = records.groupBy(*[F.col(c).alias(name) for c, name in TRIP_IDENTITY.items()]).agg(
        F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
        F.sum(F.least("_old", "_new")).alias("unchanged_rows"),
        F.sum(amount * (F.col("_new") - F.col("_old"))).cast(MONEY).alias("total_change"))
    return trips.where("old_rows <> unchanged_rows or new_rows <> unchanged_rows")
