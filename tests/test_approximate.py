"""Approximate jobs stay inside their stated error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from tripmart.plans import reports
from tripmart.plans.inputs import TripInputs
from tripmart.operators.modelling import fact_trips
from tests.conftest import data_dir


def _sorted_values(df, month_col, col):
    out = {}
    for r in df.where(F.col(col).isNotNull()).select(month_col, col).collect():
        out.setdefault(r[0], []).append(r[1])
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, got, target, slack):
    lo = values.index(got) + 1
    hi = len(values) - values[::-1].index(got)
    return lo - slack <= target <= hi + slack


def test_fare_quantiles_within_rank_error(spark):
    root = data_dir("odd")
    got = reports.approx_fare_quantiles(spark, root).collect()
    values = _sorted_values(TripInputs(spark, root).raw(), "file_month", "fare_amount")
    assert len(got) == 5 * len(values)
    for r in got:
        v = values[r.file_month]
        assert _rank_ok(v, r.fare, math.ceil(r.quantile * len(v)), 0.01 * len(v)), r


def test_distance_median_gate(spark):
    root = data_dir("odd")
    got = {r.file_month: r for r in reports.approx_distance_median_gate(spark, root).collect()}
    values = _sorted_values(TripInputs(spark, root).raw(), "file_month", "trip_distance")
    for month, v in values.items():
        r = got[month]
        assert _rank_ok(v, r.approx_median, math.ceil(len(v) / 2), 0.005 * len(v))
        assert r.success == (1 <= r.approx_median <= 3)


def test_distinct_trip_keys_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.year_month: r for r in reports.approx_distinct_trip_keys(spark, root).collect()}
    exact = fact_trips(TripInputs(spark, root).silver()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("trip_key").alias("keys")).collect()
    for r in exact:
        assert got[r.year_month].trips == r.trips
        assert abs(got[r.year_month].approx_distinct_keys - r["keys"]) <= 0.05 * r["keys"]


def test_heavy_hitter_zones(spark):
    root = data_dir("odd")
    silver = TripInputs(spark, root).silver()
    n = silver.count()
    exact = {r[0]: r[1] for r in silver.groupBy("pickup_location_id").count().collect()
             if r[0] is not None}
    got = {r.location_id: r.approx_trips
           for r in reports.approx_top_pickup_zones(spark, root).collect()}
    for z, c in exact.items():
        if c >= 0.011 * n:
            assert z in got
        if c < 0.009 * n:
            assert z not in got
    for z, c in got.items():
        assert abs(c - exact[z]) <= 0.001 * n


def test_preview_rows_are_silver_rows(spark):
    root = data_dir("odd")
    silver = TripInputs(spark, root).silver()
    preview = reports.preview_silver(spark, root)
    assert preview.count() == 20
    assert preview.exceptAll(silver).count() == 0
    assert preview.columns == silver.columns


def test_schema_drift_report(spark):
    root = data_dir("sf0.001")
    rows = {(r.source, r.declared_name or r.found_name): r
            for r in reports.schema_drift_report(spark, root).collect()}
    same = rows[("yellow_trips", "airport_fee")]
    assert same.exact_name and same.same_type and same.found_position == 20
    drift = rows[("yellow_trips_reissue", "airport_fee")]
    assert drift.found_name == "Airport_fee" and drift.exact_name is False
    pc = rows[("yellow_trips_reissue", "passenger_count")]
    assert (pc.found_type, pc.declared_type, pc.same_type) == ("bigint", "double", False)
    moved = rows[("yellow_trips_reissue", "PULocationID")]
    assert moved.found_position == 5 and moved.exact_name
    assert len([k for k in rows if k[0] == "yellow_trips"]) == 20
