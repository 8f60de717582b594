"""Physical plans: filters reach the scan, columns are pruned, no Python in the data path."""

import contextlib
import io

import pytest

from tripmart.operators import modelling
from tripmart.plans import reports
from tripmart.plans.inputs import TripInputs
from tests.conftest import data_dir


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_cleaning_filters_reach_the_scan(spark):
    text = plan(TripInputs(spark, data_dir("sf0.01")).silver())
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed
    joined = " ".join(pushed)
    assert "GreaterThan(fare_amount,0.0)" in joined
    assert "LessThan(trip_distance,100.0)" in joined


def test_fact_is_a_narrow_projection(spark):
    fact = modelling.fact_trips(TripInputs(spark, data_dir("sf0.01")).silver())
    text = plan(fact)
    assert "Exchange" not in text and "Join" not in text


def test_reports_read_only_needed_columns(spark):
    text = plan(reports.monthly_trend(spark, data_dir("sf0.01")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("store_and_fwd_flag", "tip_amount", "RatecodeID", "passenger_count"):
        assert unused not in schema


def test_zone_reports_aggregate_before_the_lookup_join(spark):
    text = plan(reports.top_pickup_zones(spark, data_dir("sf0.01")), "simple")
    lines = text.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    # the trip side of the join is already aggregated per zone id
    assert any("HashAggregate" in line for line in lines[join_at:])


NAMES = [n for n in dir(reports) if not n.startswith("_")
         and callable(getattr(reports, n)) and getattr(reports, n).__module__ == reports.__name__]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_report_plans(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    text = plan(df, "simple")
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "CartesianProduct"):
        assert marker not in text, (name, marker)


def month_write_plan(spark, trips, folder) -> str:
    """The plan of writing ``trips`` by month."""
    trips.createOrReplaceTempView("trips_to_write")
    columns = ", ".join(f"`{name}` {kind}" for name, kind in trips.dtypes)
    spark.sql(f"CREATE TABLE trips_by_month ({columns}) USING parquet PARTITIONED BY (year_month) "
              f"LOCATION '{folder}'")
    try:
        columns = ", ".join(f"`{name}`" for name in spark.table("trips_by_month").columns)
        return spark.sql(
            f"EXPLAIN INSERT INTO trips_by_month SELECT {columns} FROM trips_to_write").first()[0]
    finally:
        spark.sql("DROP TABLE trips_by_month")


def test_bronze_is_written_by_month_without_a_sort(spark, tmp_path):
    text = month_write_plan(spark, TripInputs(spark, data_dir("sf0.01")).bronze(), tmp_path)
    assert "WriteFiles" in text and "Sort" not in text


def test_dashboard_trips_are_written_by_month_without_a_sort(spark, tmp_path):
    inputs = TripInputs(spark, data_dir("sf0.01"))
    trips = modelling.dashboard_trips(inputs.silver(), inputs.zones(), inputs.vendor_seed(),
                                      inputs.payment_seed())
    text = month_write_plan(spark, trips, tmp_path)
    assert "WriteFiles" in text and "Sort " not in text.split("WriteFiles")[1].split("Join")[0]
