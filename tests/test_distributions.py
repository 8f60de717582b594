"""Drift, sketches of months and files, and empty arrivals against plain computations."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.operators import demand
from tripmart.plans import jobs
from tripmart.plans.inputs import TripInputs


def test_shared_trips_are_close_to_exact(spark):
    root = data_dir("sf0.01")
    inputs, trips = TripInputs(spark, root), defaultdict(set)
    key = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")
    for source, rows in (("yellow_trips", inputs.raw()), ("yellow_trips_reissue", inputs.reissue())):
        for row in rows.select("file_month", *key).collect():
            trips[source, row.file_month].add(tuple(row)[1:])
    found = {((r.source_a, r.month_a), (r.source_b, r.month_b)): r
             for r in jobs.shared_trips_between_files(spark, root).collect()}
    names = sorted(trips)
    assert set(found) == {(a, b) for i, b in enumerate(names) for a in names[:i]}
    for (a, b), row in found.items():
        assert abs(row.trips_a - len(trips[a])) <= 0.05 * len(trips[a])
        assert abs(row.shared_trips - len(trips[a] & trips[b])) <= 0.05 * len(trips[a] | trips[b])
    same = found[("yellow_trips", "2023-03"), ("yellow_trips_reissue", "2023-03")]
    assert same.shared_share > 0.9


def test_empty_arrivals(spark):
    random_ = random.Random(5)
    def moment():
        return f"2023-01-0{random_.randint(1, 5)} {random_.choice([0, 7, 23]):02}:{random_.randint(0, 9):02}:00"
    zones = [1, 2, None]
    trips = [(random_.choice(zones), moment(), random_.choice(zones), moment()) for _ in range(400)]
    table = spark.createDataFrame(trips, "pickup_location_id long, a string, dropoff_location_id long, b string")
    table = table.withColumns({f"{role}_datetime": F.col(name).cast("timestamp_ntz")
                               for role, name in (("pickup", "a"), ("dropoff", "b"))})
    events = sorted([(zone, at, 1) for zone, at, _, _ in trips if zone]
                    + [(zone, at, 0) for _, _, zone, at in trips if zone])
    waiting, expected = defaultdict(int), defaultdict(lambda: [0, 0, 0, 0])
    for zone, at, pickup in events:
        day = expected[zone, at[:10]]
        day[1 - pickup] += 1
        if pickup and not waiting[zone]:
            day[2] += 1
        else:
            waiting[zone] += -1 if pickup else 1
        day[3] = waiting[zone]
    got = {(r.location_id, str(r.service_date)): list(r)[2:] for r in demand.empty_taxi_arrivals(table).collect()}
    assert got == dict(expected)
