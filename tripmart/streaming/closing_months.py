"""Gate metrics per pickup month from a feed of deliveries, final once a month closes.

The feed's clock is the latest pickup received so far, less an allowed lateness.
A month closes when the clock reaches its end: its metrics are then written once,
its sums are dropped, and records that a later delivery still brings for it no
longer count.  Records of one delivery share ``received_at``; deliveries arrive
in order, and each arrives whole within one micro-batch, which may hold several.

Each micro-batch is reduced to a row per delivery before anything else, so a month
that holds most records costs one partial row per task, and the state is one row per
open month.  A small record, written last, names the micro-batch that the state
stands for: a batch replayed after a crash is skipped, or redone from the same state.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.sources import files

LATENESS = "7 days"
SUMS = ("rows", "null_fares", "fare_sum", "fares", "distances", "distances_in_range")


def deliveries(records: DataFrame) -> DataFrame:
    """One row per delivery: its latest pickup, and the sums of each month it brings.

    Records without a pickup time are left out.
    """
    pickup, distance = F.col("tpep_pickup_datetime"), F.col("trip_distance")
    months = (records.where(pickup.isNotNull())
              .groupBy("received_at", F.trunc(pickup, "month").alias("month")).agg(
                  F.max(pickup).alias("latest"),
                  F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("fare_amount").isNull()).alias("null_fares"),
                  F.sum("fare_amount").alias("fare_sum"), F.count("fare_amount").alias("fares"),
                  F.count(distance).alias("distances"),
                  F.count_if((distance >= 0) & (distance <= 100)).alias("distances_in_range")))
    return months.groupBy("received_at").agg(
        F.max("latest").alias("latest"), F.collect_list(F.struct("month", *SUMS)).alias("months"))


def has_closed(latest: Column, lateness: str = LATENESS) -> Column:
    """True if ``month`` is closed once ``latest`` is the latest pickup received."""
    end = F.add_months("month", 1).cast("timestamp_ntz")
    return F.coalesce(end <= latest - F.expr(f"INTERVAL {lateness}"), F.lit(False))


def in_time(arrived: DataFrame, latest: Column, lateness: str = LATENESS) -> DataFrame:
    """The monthly sums of ``arrived`` deliveries, without months closed before each of them.

    ``latest`` is the latest pickup of all deliveries before these.
    """
    before = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    return (arrived.select(F.greatest(F.max("latest").over(before), latest).alias("clock"), "months")
            .select("clock", F.inline("months")).where(~has_closed(F.col("clock"), lateness))
            .select("month", *SUMS))


def last_batch(spark: SparkSession, target: str) -> dict:
    """The micro-batch that the state stands for, and the latest pickup received until then."""
    text = files.read_text(spark, f"{target}/LATEST.json")
    return json.loads(text) if text else {"batch": -1, "latest": None}


def start_closing_months(stream: DataFrame, target: str, checkpoint: str, lateness: str = LATENESS,
                         available_now: bool = True, trigger_seconds: int = 60):
    """Keep the sums of open months under ``target`` and write each month's when it closes."""
    made: list[str] = []

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, last = batch.sparkSession, last_batch(batch.sparkSession, target)
        if batch_id <= last["batch"]:
            return  # replayed after it was recorded
        name = f"batch={batch_id:012d}"
        deliveries(batch).write.mode("overwrite").parquet(f"{target}/arrived/{name}")
        arrived = spark.read.parquet(f"{target}/arrived/{name}")
        before = F.lit(last["latest"]).cast("timestamp_ntz")
        latest = arrived.agg(F.greatest(F.max("latest"), before).cast("string")).first()[0]
        months = in_time(arrived, before, lateness)
        if last["batch"] >= 0:
            months = months.unionByName(
                spark.read.parquet(f"{target}/open/batch={last['batch']:012d}"))
        months = months.groupBy("month").agg(*[F.sum(c).alias(c) for c in SUMS])
        closed = has_closed(F.lit(latest).cast("timestamp_ntz"), lateness)
        months.where(closed).write.mode("overwrite").parquet(f"{target}/closed/{name}")
        months.where(~closed).write.mode("overwrite").parquet(f"{target}/open/{name}")
        files.write_text(spark, f"{target}/LATEST.json",
                         json.dumps({"batch": batch_id, "latest": latest}))
        for path in made:
            files.delete(spark, path)
        made[:] = [f"{target}/arrived/{name}", f"{target}/open/{name}"]

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    return writer.start()


def closed_months(spark: SparkSession, target: str) -> DataFrame:
    """The metrics of every month that has closed; no row before the first batch is recorded."""
    schema = "month date, fare_sum double, " + ", ".join(f"{c} long" for c in SUMS if c != "fare_sum")
    last = last_batch(spark, target)["batch"]
    sums = (spark.createDataFrame([], schema) if last < 0 else
            spark.read.schema(schema + ", batch long").parquet(f"{target}/closed")
            .where(F.col("batch") <= last))
    return sums.select(
        F.date_format("month", "yyyy-MM").alias("pickup_month"), "rows", "null_fares",
        F.when(F.col("fares") > 0, F.col("fare_sum") / F.col("fares")).alias("mean_fare"),
        F.when(F.col("distances") > 0, F.col("distances_in_range") / F.col("distances"))
        .alias("distance_in_range_share"))
