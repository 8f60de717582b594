"""The boundary rows give the documented answers through every operator."""

import pytest
from pyspark.sql import functions as F

from tripmart.operators import modelling, reports
from tripmart.operators.cleaning import bronze_view, clean_trips, rejection_counts
from tests import fixtures


@pytest.fixture(scope="module")
def bronze(spark):
    return bronze_view(fixtures.edge_trips(spark)).cache()


@pytest.fixture(scope="module")
def silver(bronze):
    return clean_trips(bronze).cache()


def test_silver_keeps_seven_rows_with_boundary_durations(silver):
    rows = silver.collect()
    assert len(rows) == 7
    by_pickup = {str(r.pickup_datetime): r.trip_duration_minutes for r in rows}
    assert by_pickup["2023-01-31 23:59:59"] == 1
    assert by_pickup["2023-01-07 10:00:01"] == 0
    durations = sorted(r.trip_duration_minutes for r in rows)
    # 2 seconds across a minute boundary count 1; 58 seconds inside one minute count 0
    assert durations == [0, 1, 10, 15, 15, 30, 120]
    assert sorted(r.pickup_hour for r in rows) == [0, 6, 8, 8, 10, 17, 23]


def test_keys_and_datetime_dimension(silver):
    fact = modelling.fact_trips(silver)
    keys = {r.trip_key for r in fact.where("vendor_id = 1 AND pickup_hour = 8").collect()}
    assert keys == {"cdf3dd221a91d606f390c4e5ea593a60"}
    assert fact.count() == 7
    first = fact.where("vendor_id = 1 AND fare_amount = 12").first()
    assert first.pickup_datetime_key == "736d24043808e515f8f449ef9d11a51c"
    dim = modelling.dim_datetime(silver)
    assert dim.count() == 12
    sunday = dim.where(F.col("full_datetime") == F.lit("2023-01-01 00:00:00").cast(
        "timestamp_ntz")).first()
    assert (sunday.day_of_week, sunday.is_weekend) == (0, True)
    saturday = dim.where(F.col("trip_date") == F.lit("2023-01-07").cast("date")).first()
    assert (saturday.day_of_week, saturday.is_weekend) == (6, True)


def test_fact_equals_lookup_form(silver):
    dim = modelling.dim_datetime(silver)
    a = modelling.fact_trips(silver)
    b = modelling.fact_trips_by_lookup(silver, dim)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rejections(bronze):
    r = rejection_counts(bronze).first()
    assert (r.fail_time_order, r.fail_in_month, r.fail_fare, r.fail_distance) == (3, 3, 3, 3)
    assert (r.rejected_rows, r.kept_rows, r.bronze_rows) == (10, 7, 17)


def test_reports(spark, silver):
    tips = {r.pickup_hour: (r.trips, r.avg_tip_pct)
            for r in reports.tip_rate_by_hour(silver).collect()}
    assert tips == {6: (1, 20.0), 8: (2, 17.5), 10: (1, 50.0), 23: (1, 25.0)}
    rev = {r.vendor_id: (r.trips, float(r.revenue), r.vendor_name)
           for r in reports.revenue_by_vendor(silver, fixtures.vendor_seed(spark)).collect()}
    assert rev == {1: (3, 223.0, "Vendor One"), 2: (3, 27.0, "Vendor Two"),
                   6: (1, 27.0, "Unknown")}
    wk = {r.is_weekend: (r.trips, r.avg_fare, r.avg_duration_minutes)
          for r in reports.weekend_vs_weekday(silver).collect()}
    assert wk[False][0] == 5 and wk[False][1] == pytest.approx(42.2)
    assert wk[False][2] == pytest.approx(36.2)
    assert wk[True] == (2, 7.0, 5.0)
    top = reports.top_zones(silver, fixtures.edge_zones(spark), "pickup", 3).collect()
    assert [(r.rank, r.zone, r.trips) for r in top] == [
        (1, "Zone One", 3), (2, "Zone Two", 2), (3, "Zone Three", 1)]


def test_a_month_must_exist(spark):
    import datetime
    import pytest
    from tripmart.functions.calendar import in_month
    rows = spark.createDataFrame([(datetime.datetime(2024, 1, 5), "2023-13")], "t timestamp_ntz, m string")
    with pytest.raises(Exception, match="not a month"):
        rows.select(in_month("t", "m")).collect()
