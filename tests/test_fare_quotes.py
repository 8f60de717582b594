"""Fare quotes: accuracy on a month not learned from, and known answers on a few trips."""

import statistics

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import ts
from tripmart.operators import fare_quotes
from tripmart.plans import jobs
from tripmart.plans.inputs import TripInputs

TRIP = ("pickup_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long, "
        "fare_amount double")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_quotes_beat_the_usual_fare_and_ranges_hold_most_fares(spark, scale):
    root = data_dir(scale)
    rows = jobs.quote_fares_before_ride(spark, root).collect()
    silver = TripInputs(spark, root).silver().select("year_month", "fare_amount").collect()
    latest = max(r.year_month for r in silver)
    assert sorted(r.fare_amount for r in rows) == sorted(
        r.fare_amount for r in silver if r.year_month == latest)
    usual = statistics.median(r.fare_amount for r in silver if r.year_month < latest)
    error = sum(abs(r.expected_fare - r.fare_amount) for r in rows)
    assert error <= 0.95 * sum(abs(usual - r.fare_amount) for r in rows)
    assert 0.7 <= sum(r.low_fare <= r.fare_amount <= r.high_fare for r in rows) / len(rows) <= 0.9
    assert all(0 < r.low_fare <= r.expected_fare <= r.high_fare for r in rows)


def _trips(spark, *rows):
    trips = spark.createDataFrame([(ts(f"2023-01-02 {hour:02}:15:00"), a, b, fare)
                                   for hour, a, b, fare in rows], TRIP)
    return trips.withColumn("pickup_hour", F.hour("pickup_datetime"))


def test_each_ride_gets_the_closest_quote_there_is(spark):
    learned = _trips(spark, *[(8, 1, 2, 10.0)] * 3, *[(9, 1, 2, 20.0)] * 2, *[(9, 1, 3, 30.0)] * 6,
                     *[(9, 4, 5, 40.0)] * 2, *[(9, 6, 5, 40.0)] * 2, *[(7, None, None, 50.0)] * 20,
                     (7, 1, 2, float("nan")), (7, 1, 2, None))
    quotes = fare_quotes.learn_quotes(learned, least_trips=3)
    asked = [(8, 1, 2), (9, 1, 2), (9, 1, 9), (9, 1, None), (9, 4, 5), (9, None, 5), (7, None, None), (9, 8, 9)]
    rides = _trips(spark, *[(*ride, 1.0) for ride in asked]).drop("pickup_hour")
    got = {(r.pickup_datetime.hour, r.pickup_location_id, r.dropoff_location_id): r.expected_fare
           for r in fare_quotes.quote_fares(rides, quotes).collect()}
    # route and hour; route; pickup zone (twice); dropoff zone (twice); all trips (twice)
    assert [got[ride] for ride in asked] == [10.0, 10.0, 30.0, 30.0, 40.0, 40.0, 50.0, 50.0]
    nothing = fare_quotes.learn_quotes(learned.limit(0))
    assert {r.expected_fare for r in fare_quotes.quote_fares(rides, nothing).collect()} == {None}
