"""Trips under way, the demand forecast, the change log and the gate trend on known rows."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators import changes, demand
from tripmart.plans import reports
from tripmart.plans.inputs import TripInputs
from tests.conftest import data_dir
from tests.fixtures import RAW_WITH_MONTH, ts


def _trips(spark, *times):
    return spark.createDataFrame([(ts(a), ts(b)) for a, b in times],
                                 "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")


def test_trips_under_way(spark):
    trips = _trips(
        spark,
        ("2023-01-01 10:00:00", "2023-01-01 10:30:00"),
        ("2023-01-01 10:30:00", "2023-01-01 11:00:00"),  # begins as the first ends
        ("2023-01-01 23:00:00", "2023-01-04 00:00:00"),  # two whole days, ends at midnight
        ("2023-01-02 08:00:00", "2023-01-02 09:00:00"),
        ("2023-01-02 08:00:00", "2023-01-02 09:00:00"))
    got = {str(r.trip_date): (r.peak_trips, str(r.peak_time))
           for r in demand.peak_trips_under_way(trips).collect()}
    assert got == {"2023-01-01": (1, "2023-01-01 10:00:00"),
                   "2023-01-02": (3, "2023-01-02 08:00:00"),
                   "2023-01-03": (1, "2023-01-03 00:00:00")}
    assert demand.peak_trips_under_way(trips.limit(0)).count() == 0


def test_forecast_is_better_than_the_same_hour_five_weeks_before(spark):
    root = data_dir("sf0.01")
    forecast = reports.forecast_zone_demand(spark, root)
    hour = (F.to_date("pickup_datetime").cast("timestamp_ntz")
            + F.make_dt_interval(hours=F.hour("pickup_datetime")) + F.expr("interval 35 days"))
    before = TripInputs(spark, root).silver().groupBy(
        F.col("pickup_location_id").alias("location_id"), hour.alias("hour_start")).count()
    error = F.col("expected_pickups") - F.col("actual_pickups")
    naive = F.coalesce("count", F.lit(0)) - F.col("actual_pickups")
    row = forecast.join(before, ["location_id", "hour_start"], "left").agg(
        F.avg(error * error).alias("ours"), F.avg(naive * naive).alias("naive"),
        F.sum("expected_pickups").alias("expected"), F.sum("actual_pickups").alias("actual")).first()
    assert row.ours <= row.naive
    assert abs(row.expected - row.actual) < 0.2 * row.actual


def test_forecast_does_not_look_at_the_month_it_forecasts(spark):
    silver = TripInputs(spark, data_dir("sf0.001")).silver()
    months = sorted(r[0] for r in silver.select("year_month").distinct().collect())

    def expected(trips):
        rows = demand.forecast_zone_demand(trips, months[-1], months[:-1])
        return rows.groupBy("location_id").agg(F.sum("expected_pickups")).collect()

    assert sorted(expected(silver)) == sorted(expected(silver.where(F.col("year_month") < months[-1])))


def _record(total, pickup="2023-01-02 08:00:00", vendor=1):
    values = {"file_month": "2023-01", "VendorID": vendor, "tpep_pickup_datetime": ts(pickup),
              "total_amount": total}
    return tuple(values.get(f.name) for f in RAW_WITH_MONTH)


def test_change_log_pairs_repeats_one_to_one(spark):
    old = spark.createDataFrame([_record(5.0), _record(5.0), _record(7.0, vendor=2),
                                 _record(None, vendor=None)], RAW_WITH_MONTH)
    new = spark.createDataFrame([_record(5.0), _record(9.5), _record(1.0, vendor=3),
                                 _record(None, vendor=None)], RAW_WITH_MONTH)
    got = {r.vendor_id: (r.old_rows, r.new_rows, r.unchanged_rows, float(r.total_change))
           for r in changes.change_log(old, new).collect()}
    assert got == {1: (2, 2, 1, 4.5), 2: (1, 0, 0, -7.0), 3: (0, 1, 0, 1.0)}
    assert changes.change_log(old, old).count() == 0
