"""Streaming jobs: continuous bronze ingest and running aggregates of valid trips.

All jobs keep their progress in a checkpoint under the shared root, so a
stopped job restarts after the last committed micro-batch:

* ingest adds every micro-batch to the month-partitioned bronze table as a load
  named after the batch, so a replayed batch replaces its own rows and counts
  once, and any month can be reloaded by a batch job;
* aggregates keep their running state in the checkpoint's state store and,
  each micro-batch, replace a snapshot of the complete result under a folder
  named after the batch id, so a replayed batch rewrites the same snapshot.

No watermark is set on the aggregates: the stated results must count every
valid trip however late it arrives, and their state is one row per group
(hour, vendor or month), which grows with the time span, not with the trips.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import exact_sum
from tripmart.operators.cleaning import is_valid_trip, tag_partition
from tripmart.schemas import BRONZE_COLUMNS, PARTITION
from tripmart.session import configure, new_run_dir
from tripmart.sources import bronze as bronze_io
from tripmart.sources import files
from tripmart.streaming.closing_months import closed_months, start_closing_months
from tripmart.streaming.repeats import kept_records, start_without_repeats
from tripmart.streaming.sources import read_feed_stream, read_trip_stream, table_stream_path


# ---------------------------------------------------------------- building blocks

def bronze_rows(stream: DataFrame) -> DataFrame:
    """Stream of bronze rows: ``year_month = file_month``, bronze columns."""
    return tag_partition(stream).select(*BRONZE_COLUMNS)


def start_bronze_ingest(stream: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True, trigger_seconds: int = 60):
    """Add a raw-record stream to bronze, partitioned by month, each record exactly once."""
    name = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    configure(stream.sparkSession)  # a stream takes over the settings when it starts

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, load = batch.sparkSession, f"s{name}-{batch_id:012d}"
        if any(record["id"] == load for record in bronze_io.load_records(spark, target)):
            return  # replayed after it was recorded
        bronze_io.write_load(batch, target, load)
        rows = (spark.read.parquet(target).where(F.col(bronze_io.LOAD) == load)
                .groupBy(PARTITION).count().collect())
        bronze_io.record_load(spark, target, load, {r[0]: r[1] for r in rows}, adds=True)

    writer = (bronze_rows(stream).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    return writer.start()


def valid_trips(stream: DataFrame) -> DataFrame:
    """Valid trips of a bronze-shaped stream (stateless filter)."""
    return stream.where(is_valid_trip())


def hourly_pickups(stream: DataFrame) -> DataFrame:
    """Running trips and revenue per one-hour pickup window."""
    valid = valid_trips(bronze_rows(stream))
    return valid.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"))


def vendor_revenue(stream: DataFrame) -> DataFrame:
    """Running trips and revenue per vendor (NULL is one group)."""
    valid = valid_trips(bronze_rows(stream))
    return valid.groupBy(F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"))


def month_quality(stream: DataFrame) -> DataFrame:
    """Running gate metrics per delivered month, from every raw record."""
    d = F.col("trip_distance")
    return stream.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fare_amount").isNull()).alias("null_fares"),
        F.sum("fare_amount").alias("_fare_sum"), F.count("fare_amount").alias("_fare_n"),
        F.count(d).alias("_dist_n"), F.count_if((d >= 0) & (d <= 100)).alias("_dist_in"))


def start_snapshots(aggregate: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True, trigger_seconds: int = 60):
    """Run a streaming aggregate, replacing a full result snapshot each micro-batch.

    The snapshot before the last goes, so that a reader of the last can finish.
    """
    made: list[str] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        files.write_text(batch.sparkSession, f"{target}/LATEST", str(batch_id))
        made.append(path)
        if len(made) > 2:
            files.delete(batch.sparkSession, made.pop(0))

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(write_snapshot)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    return writer.start()


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame | None:
    latest = files.read_text(spark, f"{target}/LATEST")
    if latest is None:
        return None
    return spark.read.parquet(f"{target}/batch={int(latest):012d}")


# ---------------------------------------------------------------- jobs on an input folder

def _run_snapshot_job(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    run = new_run_dir(spark, name)
    stream = read_trip_stream(spark, table_stream_path(root, "yellow_trips"))
    query = start_snapshots(build(stream), f"{run}/result", f"{run}/checkpoint")
    query.awaitTermination()
    return latest_snapshot(spark, f"{run}/result")


def stream_bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the delivered trip records as a stream into bronze; return bronze."""
    run = new_run_dir(spark, "stream-ingest")
    stream = read_trip_stream(spark, table_stream_path(root, "yellow_trips"))
    start_bronze_ingest(stream, f"{run}/bronze", f"{run}/checkpoint").awaitTermination()
    return bronze_io.read_bronze(spark, f"{run}/bronze")


def stream_hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips and revenue per pickup hour, maintained by a stream."""
    snap = _run_snapshot_job(spark, root, "stream-hourly", hourly_pickups)
    return snap.select(F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "trips", "revenue")


def stream_vendor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running valid trips and revenue per vendor, maintained by a stream."""
    snap = _run_snapshot_job(spark, root, "stream-vendor", vendor_revenue)
    return snap.select("vendor_id", "trips", "revenue")


def stream_month_quality(spark: SparkSession, root: str) -> DataFrame:
    """Running gate metrics per delivered month, maintained by a stream."""
    snap = _run_snapshot_job(spark, root, "stream-quality", month_quality)
    return snap.select(
        "file_month", "rows", "null_fares",
        (F.col("_fare_sum") / F.col("_fare_n")).alias("mean_fare"),
        F.when(F.col("_dist_n") > 0, F.col("_dist_in") / F.col("_dist_n"))
        .alias("distance_in_range_share"))


def stream_month_quality_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Gate metrics per pickup month from the trip feed, of the months that have closed."""
    run = new_run_dir(spark, "stream-closing-months")
    stream = read_feed_stream(spark, table_stream_path(root, "trip_feed"))
    start_closing_months(stream, f"{run}/months", f"{run}/checkpoint").awaitTermination()
    return closed_months(spark, f"{run}/months")


def stream_deduplicated_feed(spark: SparkSession, root: str) -> DataFrame:
    """The trip feed, passed on as it arrives, without the records that are sent again."""
    run = new_run_dir(spark, "stream-without-repeats")
    stream = read_feed_stream(spark, table_stream_path(root, "trip_feed"))
    start_without_repeats(stream, f"{run}/kept", f"{run}/checkpoint").awaitTermination()
    return kept_records(spark, f"{run}/kept").select(
        "received_at", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
        "DOLocationID", "payment_type", "trip_distance", "fare_amount", "total_amount")
