"""Demand over time: trips under way at once, and a forecast of pickups per zone and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.schemas import PARTITION


def peak_trips_under_way(silver: DataFrame) -> DataFrame:
    """Per day, the most trips under way at one moment and the first moment with that many.

    A trip is under way from its pickup until just before its dropoff.  Changes are
    summed per instant before the shuffle, so a day's task orders at most its distinct
    instants; the level at which a day begins comes from the totals of the days before.
    """
    def midnight(at: str):
        return F.to_date(at).cast("timestamp_ntz")

    changes = F.array(*[F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"))
                        for at, change in ((F.col("pickup_datetime"), 1),
                                           (F.col("dropoff_datetime"), -1),
                                           (midnight("pickup_datetime"), 0),
                                           (midnight("dropoff_datetime"), 0))])
    instants = silver.select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("trip_date").orderBy("at"))
    days = (instants.withColumn("trip_date", F.to_date("at")).withColumn("level", so_far)
            .groupBy("trip_date").agg(
                F.sum("change").alias("change"),
                F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("peak")))
    # one row per day from here on
    by_day = Window.orderBy("trip_date")
    days = (days.withColumn("after", F.sum("change").over(by_day))
            .withColumn("next_date", F.lead("trip_date").over(by_day)))
    busy = days.select("trip_date",
                       (F.col("after") - F.col("change") - F.col("peak.below")).alias("peak_trips"),
                       F.col("peak.at").alias("peak_time"))
    # days without a pickup or dropoff in the middle of long trips
    quiet = (days.where((F.col("after") > 0) & (F.datediff("next_date", "trip_date") > 1))
             .select(F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next_date", 1)))
                     .alias("trip_date"), F.col("after").alias("peak_trips"))
             .withColumn("peak_time", midnight("trip_date")))
    return busy.unionByName(quiet).where("peak_trips > 0")


def forecast_zone_demand(silver: DataFrame, latest: str, history: list[str]) -> DataFrame:
    """Expected and actual pickups per zone and hour of the month ``latest``.

    The forecast is the zone's mean number of pickups in the same hour of the same weekday
    over the months of ``history``, hours without pickups included.  Every zone with
    a pickup in those months gets a row for each hour of ``latest``.
    """
    spark = silver.sparkSession
    trips = (silver.where(F.col("pickup_location_id").isNotNull())
             .select(PARTITION, F.col("pickup_location_id").alias("location_id"),
                     F.to_date("pickup_datetime").alias("date"), F.hour("pickup_datetime").alias("hour"))
             .groupBy(PARTITION, "location_id", "date", "hour")
             .agg(F.count(F.lit(1)).alias("pickups")))
    months = spark.createDataFrame([(m,) for m in [*history, latest]], f"{PARTITION} string")
    first = F.to_date(F.concat(PARTITION, F.lit("-01")))
    dates = months.select(PARTITION, F.explode(F.sequence(first, F.last_day(first))).alias("date"))
    weekday = F.dayofweek("date").alias("weekday")
    earlier = trips.where(F.col(PARTITION).isin(*history))
    weekdays = (dates.where(F.col(PARTITION) != latest).groupBy(weekday)
                .agg(F.count(F.lit(1)).alias("days")))
    usual = (earlier.groupBy("location_id", weekday, "hour").agg(F.sum("pickups").alias("pickups"))
             .join(weekdays, "weekday")
             .select("location_id", "weekday", "hour",
                     (F.col("pickups") / F.col("days")).alias("expected")))
    hours = F.sequence(F.lit(0), F.lit(23))
    calendar = F.sequence(F.to_date(F.lit(f"{latest}-01")), F.last_day(F.lit(f"{latest}-01")))
    grid = (earlier.select("location_id").distinct()
            .select("location_id", F.explode(calendar).alias("date"))
            .select("location_id", "date", weekday, F.explode(hours).alias("hour")))
    actual = trips.where(F.col(PARTITION) == latest).drop(PARTITION)
    start = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return (grid.join(usual, ["location_id", "weekday", "hour"], "left")
            .join(actual, ["location_id", "date", "hour"], "left")
            .select("location_id", start.alias("hour_start"),
                    F.coalesce("expected", F.lit(0.0)).alias("expected_pickups"),
                    F.coalesce("pickups", F.lit(0)).cast("long").alias("actual_pickups")))


def empty_taxi_arrivals(trips: DataFrame) -> DataFrame:
    """Per zone and day, the pickups for which no taxi was waiting in the zone.

    A taxi waits where it ends a trip until it takes a pickup there; at equal times
    dropoffs come first.  With S the dropoffs minus pickups so far, the taxis that had to
    come empty so far are the depth of S's lowest point below zero.  Events of one
    second are combined first, the lowest point is found within each zone and day, and
    only the days of a zone are followed in order, so a busy zone is spread over its days.
    """
    def ends(role: str, dropoff: int) -> Column:
        return F.struct(F.col(f"{role}_location_id").alias("location_id"),
                        F.col(f"{role}_datetime").alias("at"), F.lit(dropoff).alias("dropoff"))

    moments = (trips.select(F.inline(F.array(ends("pickup", 0), ends("dropoff", 1))))
               .where("location_id IS NOT NULL AND at IS NOT NULL").groupBy("location_id", "at")
               .agg(F.sum("dropoff").alias("dropoffs"), F.sum(1 - F.col("dropoff")).alias("pickups"))
               .withColumn("service_date", F.to_date("at")))
    within = Window.partitionBy("location_id", "service_date").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    change = F.col("dropoffs") - F.col("pickups")
    days = (moments.withColumn("level", F.sum(change).over(within))
            .groupBy("location_id", "service_date")
            .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
                 F.min("level").alias("lowest")))
    so_far = Window.partitionBy("location_id").orderBy("service_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    level = F.sum(change).over(so_far)
    days = days.withColumns({"level": level, "lowest": level - change + F.col("lowest")})
    came = F.greatest(-F.min("lowest").over(so_far), F.lit(0))
    days = days.withColumn("came", came)
    before = F.coalesce(F.lag("came").over(Window.partitionBy("location_id").orderBy("service_date")), F.lit(0))
    return days.select("location_id", "service_date", "pickups", "dropoffs",
                       (F.col("came") - before).alias("empty_arrivals"),
                       (F.col("level") + F.col("came")).alias("waiting_at_end"))
