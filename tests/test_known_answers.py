"""Reports over the boundary rows give answers that were worked out by hand.

Seven of the rows are valid trips.  The zone list names zone 3 twice, and one
pickup lies in a zone that it does not know.
"""

import datetime as dt

import pytest

from tripmart.plans import reports
from tripmart.schemas import ZONE_SCHEMA
from tests import fixtures
from tests.oracle import diff

JAN = "2023-01"
NO_DATA = "Unknown (no rate or passenger metadata)"

ANSWERS = {
    "monthly_trend": [(JAN, 7, 225 / 7, 277)],
    "daily_trips_revenue": [
        (dt.date(2023, 1, 1), 1, 12, 10.0, 1.5), (dt.date(2023, 1, 2), 2, 41, 16.0, 2.25),
        (dt.date(2023, 1, 7), 1, 8, 4.0, 0.2), (dt.date(2023, 1, 10), 1, 27, 25.0, 5.0),
        (dt.date(2023, 1, 11), 1, 182, 150.0, 99.99), (dt.date(2023, 1, 31), 1, 7, 4.0, 0.1)],
    "passenger_count_distribution": [
        (None, 1, 1 / 7, 25.0), (0.0, 1, 1 / 7, 150.0), (1.0, 3, 3 / 7, 20 / 3),
        (2.0, 1, 1 / 7, 10.0), (3.0, 1, 1 / 7, 20.0)],
    "distance_bands": [
        ("0-1", 2, 4.0, 37.5), ("1-2", 1, 10.0, None), ("2-5", 2, 16.0, 17.5),
        ("5-10", 1, 25.0, None), ("20-100", 1, 150.0, 20.0)],
    "duration_distribution": [
        (0, 2, 2 / 7), (10, 1, 1 / 7), (15, 2, 2 / 7), (30, 1, 1 / 7), (120, 1, 1 / 7)],
    # ties go by borough, then zone; a zone listed twice counts under both names
    "top_dropoff_zones": [
        (1, "Alpha", "Zone One", 3), (2, "Alpha", "Zone Two", 2),
        (3, "Beta", "Zone Three", 2), (4, "Beta", "Zone Three East", 2)],
    "borough_pair_flows": [
        ("Alpha", "Alpha", 4, 60, 1.525), ("Beta", "Beta", 4, 32, 0.2),
        ("Alpha", "Beta", 2, 54, 5.0), (None, "Alpha", 1, 182, 99.99)],
    "cash_share_by_hour": [
        (0, 1, 0, 1, 1.0), (6, 1, 1, 0, 0.0), (8, 2, 2, 0, 0.0), (10, 1, 1, 0, 0.0),
        (17, 1, 0, 0, 0.0), (23, 1, 1, 0, 0.0)],
    "zone_activity_summary": [
        (1, "Zone One", True, 3, 3), (2, "Zone Two", True, 2, 2),
        (3, "Zone Three", True, 1, 2), (999, None, False, 1, 0)],
    "revenue_by_payment_type": [
        (0, NO_DATA, 1, 27, 0.0), (1, "Credit card", 5, 238, 7.6), (2, "Cash", 1, 12, 0.0)],
    "peak_hour_per_zone": [(1, 8, 2, 3), (2, 0, 1, 2), (3, 10, 1, 1), (999, 6, 1, 1)],
    "trips_per_zone_month": [(JAN, 1, 3, 48), (JAN, 2, 2, 39), (JAN, 3, 1, 8), (JAN, 999, 1, 182)],
    "payment_mix_by_month": [
        (JAN, 0, NO_DATA, 1, 1 / 7), (JAN, 1, "Credit card", 5, 5 / 7), (JAN, 2, "Cash", 1, 1 / 7)],
    "unknown_vendor_trips": [(JAN, 6, 1, 27)],
    "zero_minute_trips": [(JAN, 7, 1, 1 / 7)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("boundary-rows"))
    second = spark.createDataFrame([(3, "Beta", "Zone Three East", "Airports")], ZONE_SCHEMA)
    tables = {"yellow_trips": fixtures.edge_trips(spark),
              "zone_lookup": fixtures.edge_zones(spark).unionByName(second),
              "vendor_seed": fixtures.vendor_seed(spark), "payment_seed": fixtures.payment_seed(spark)}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ANSWERS)
def test_report_gives_the_known_answer(spark, folder, name):
    found = getattr(reports, name)(spark, folder)
    problems = diff([tuple(row) for row in found.collect()], ANSWERS[name], found.columns)
    assert not problems, problems
