"""The trip feed without the records that its source sends again.

Two records are the same if all their columns but the time of delivery are equal,
numbers by value and NULL equal to NULL.  A record is dropped if the same one was
kept from its own delivery or from one at most ``memory`` earlier.  Deliveries
arrive in order, and each arrives whole within one micro-batch.

What was kept is the only memory: it is stored by day of delivery, and a micro-batch
reads the days that can still matter, so older records are forgotten without a
clean-up.  Each micro-batch writes a folder of its own and looks only at those of
earlier ones, so a batch replayed after a crash gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import TRIP_FEED_SCHEMA
from tripmart.sources import files

#: The feed's delays reach eight weeks.
MEMORY = "63 days"
RECORD = [c for c in TRIP_FEED_SCHEMA.names if c != "received_at"]


def first_sent(arrived: DataFrame, kept: DataFrame, memory: str = MEMORY) -> DataFrame:
    """The records of ``arrived`` to keep, given those ``kept`` from earlier deliveries.

    Repeats within a delivery are combined before the shuffle; after it, a group
    holds one time for each delivery that brought the record.
    """
    times = (arrived.select(*RECORD, "received_at", F.lit(True).alias("new"))
             .unionByName(kept.select(*RECORD, "received_at", F.lit(False).alias("new"))).distinct()
             .groupBy(*RECORD).agg(F.sort_array(F.collect_list(F.struct("received_at", "new"))).alias("times")))
    # walk through the deliveries in order; the last time kept decides on the next
    walked = F.expr(f"""
        aggregate(times, array_repeat(times[0], 0), (found, time) ->
            if(time.new AND coalesce(
                   time.received_at <= try_element_at(found, -1).received_at + INTERVAL {memory}, false),
               found, concat(found, array(time))))""")
    return (times.where(F.exists("times", lambda time: time["new"]))
            .select(*RECORD, F.inline(walked)).where("new").select(*TRIP_FEED_SCHEMA.names))


def kept_records(spark: SparkSession, target: str) -> DataFrame:
    """Every record kept so far, with the micro-batch and the day that brought it."""
    if not files.exists(spark, target):
        return spark.createDataFrame([], TRIP_FEED_SCHEMA).selectExpr(
            "*", "0L AS batch", "CAST(NULL AS date) AS delivered_on")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_FEED_SCHEMA)
    return spark.read.schema(f"{fields}, batch long, delivered_on date").parquet(target)


def start_without_repeats(stream: DataFrame, target: str, checkpoint: str, memory: str = MEMORY,
                          available_now: bool = True, trigger_seconds: int = 60):
    """Pass on the feed's records to ``target``, each once."""

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        since = batch.agg((F.min("received_at") - F.expr(f"INTERVAL {memory}")).cast("string")).first()[0]
        recent = kept_records(spark, target).where(
            (F.col("batch") < batch_id) & (F.col("delivered_on") >= F.lit(since).cast("date"))
            & (F.col("received_at") >= F.lit(since).cast("timestamp_ntz")))
        (first_sent(batch, recent, memory).withColumn("delivered_on", F.to_date("received_at"))
         .write.mode("overwrite").partitionBy("delivered_on").parquet(f"{target}/batch={batch_id:012d}"))

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    return writer.start()
