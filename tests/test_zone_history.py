"""Versions of the zone list follow its deliveries, and trips count under the version in force."""

from datetime import datetime

from tripmart.operators.zone_history import trips_per_version
from tripmart.schemas import ZONE_SCHEMA
from tripmart.session import new_run_dir
from tripmart.sources.zone_versions import read_history, take_in


def test_versions_and_their_trips(spark):
    january, february, march = (datetime(2023, month, 1) for month in (1, 2, 3))
    # made-up zone lists: 1 is renamed, 2 goes and returns, 3 has no name and is listed twice
    lists = {january: [(1, "A", "Old", "x"), (2, "B", "Two", "y"), (3, "C", None, "z"), (3, "C", "Three", "z")],
             february: [(1, "A", "New", "x"), (3, "C", None, "z")],
             march: [(1, "A", "New", "x"), (2, "B", "Two", "y"), (3, "C", None, "z")]}
    target = new_run_dir(spark, "t-zones")
    assert read_history(spark, target).count() == 0
    for at, rows in lists.items():
        assert take_in(spark, spark.createDataFrame(rows, ZONE_SCHEMA), at, target)
        assert not take_in(spark, spark.createDataFrame(lists[january], ZONE_SCHEMA), january, target)
    trips = spark.createDataFrame(
        [(1, datetime(2023, 1, 31, 23, 59, 59)), (1, february), (1, march), (2, february), (2, march),
         (3, datetime(2022, 12, 31)), (None, march), (9, march)],
        "pickup_location_id long, pickup_datetime timestamp_ntz")
    found = trips_per_version(read_history(spark, target), trips)
    assert {tuple(row) for row in found.collect()} == {
        (1, "A", "Old", "x", january, february, 1), (1, "A", "New", "x", february, None, 2),
        (2, "B", "Two", "y", january, february, 0), (2, "B", "Two", "y", march, None, 1),
        (3, "C", None, "z", january, None, 0)}
