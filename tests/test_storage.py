"""Bronze loads: idempotent, month-local, conformed by name, and safe on bad input."""

import pytest
from pyspark.sql import functions as F

from tripmart.plans import jobs
from tripmart.plans.warehouse import Warehouse
from tripmart.session import new_run_dir
from tripmart.sources import bronze as bronze_io
from tripmart.sources.conform import SchemaMismatch, conform, schema_drift
from tripmart.sources.inputs import check_month, month_range
from tripmart.schemas import BRONZE_COLUMNS, RAW_TRIP_SCHEMA
from tests import fixtures
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.select(*BRONZE_COLUMNS).collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    jan = [fixtures.trip_row("2023-01", *r) for r in fixtures.EDGE_ROWS]
    feb = [fixtures.trip_row("2023-02", *r) for r in fixtures.EDGE_ROWS[:5]]
    return fixtures.trips(spark, jan + feb).cache()


def test_reload_is_idempotent_and_month_local(spark, raw):
    target = new_run_dir(spark, "t-reload") + "/bronze"
    once = new_run_dir(spark, "t-once") + "/bronze"
    bronze_io.load_month(spark, raw, once, "2023-01")
    bronze_io.load_month(spark, raw, once, "2023-02")
    bronze_io.load_month(spark, raw, target, "2023-01")
    bronze_io.load_month(spark, raw, target, "2023-02")
    report = bronze_io.load_month(spark, raw, target, "2023-01")
    assert (report.rows_replaced, report.rows_loaded, report.table_total) == (17, 17, 22)
    assert _rows(bronze_io.read_bronze(spark, target)) == _rows(bronze_io.read_bronze(spark, once))


def test_order_does_not_matter_and_backfill_equals_loads(spark, raw):
    a = new_run_dir(spark, "t-a") + "/bronze"
    b = new_run_dir(spark, "t-b") + "/bronze"
    c = new_run_dir(spark, "t-c") + "/bronze"
    for m in ("2023-02", "2023-01"):
        bronze_io.load_month(spark, raw, a, m)
    for m in ("2023-01", "2023-02"):
        bronze_io.load_month(spark, raw, b, m)
    counts = bronze_io.backfill(spark, raw, c, "2023-01", "2023-02")
    assert {r.year_month: r.rows_loaded for r in counts.collect()} == {"2023-01": 17,
                                                                      "2023-02": 5}
    bronze_io.backfill(spark, raw, c, "2023-01", "2023-02")
    assert _rows(bronze_io.read_bronze(spark, a)) == _rows(bronze_io.read_bronze(spark, b))
    assert _rows(bronze_io.read_bronze(spark, a)) == _rows(bronze_io.read_bronze(spark, c))


def test_correction_shrinks_then_empties_a_month(spark, raw):
    target = new_run_dir(spark, "t-corr") + "/bronze"
    bronze_io.backfill(spark, raw, target, "2023-01", "2023-02")
    fewer = raw.where((F.col("file_month") == "2023-01") & (F.col("VendorID") == 1))
    bronze_io.replace_partition(spark, fewer, target, "2023-01")
    counts = {r[0]: r[1] for r in bronze_io.read_bronze(spark, target)
              .groupBy("year_month").count().collect()}
    assert counts == {"2023-01": 7, "2023-02": 5}
    empty = raw.where(F.lit(False))
    bronze_io.replace_partition(spark, empty, target, "2023-01", require_rows=False)
    counts = {r[0]: r[1] for r in bronze_io.read_bronze(spark, target)
              .groupBy("year_month").count().collect()}
    assert counts == {"2023-02": 5}


def test_missing_month_and_bad_text_leave_bronze_unchanged(spark, raw):
    target = new_run_dir(spark, "t-missing") + "/bronze"
    bronze_io.load_month(spark, raw, target, "2023-01")
    before = _rows(bronze_io.read_bronze(spark, target))
    with pytest.raises(bronze_io.MissingMonth):
        bronze_io.load_month(spark, raw, target, "2023-03")
    with pytest.raises(ValueError):
        bronze_io.load_month(spark, raw, target, "2023-1")
    with pytest.raises(bronze_io.MissingMonth):
        bronze_io.backfill(spark, raw, target, "2023-01", "2023-04")
    assert _rows(bronze_io.read_bronze(spark, target)) == before


def test_ingest_new_months_skips_loaded_months(spark, raw):
    target = new_run_dir(spark, "t-ingest") + "/bronze"
    bronze_io.load_month(spark, raw, target, "2023-01")
    first = bronze_io.ingest_new_months(spark, raw, target)
    assert [(r.month, r.rows_loaded) for r in first] == [("2023-02", 5)]
    assert bronze_io.ingest_new_months(spark, raw, target) == []


def test_a_load_that_fails_keeps_the_old_month(spark, raw):
    target = new_run_dir(spark, "t-failed") + "/bronze"
    bronze_io.load_month(spark, raw, target, "2023-01")
    before = _rows(bronze_io.read_bronze(spark, target))
    broken = raw.withColumn("VendorID", F.when(F.col("VendorID") == 2, F.raise_error(F.lit("broken")).cast("long"))
                            .otherwise(F.col("VendorID")))
    for month in ("2023-01", "2023-02"):
        with pytest.raises(Exception, match="broken"):
            bronze_io.load_month(spark, broken, target, month)
    assert _rows(bronze_io.read_bronze(spark, target)) == before
    # rows that a killed load has written, but not recorded, are no month
    bronze_io.write_load(bronze_io.tag_partition(raw.where("file_month = '2023-02'")), target, "b0")
    assert bronze_io.loaded_months(spark, target) == ["2023-01"]
    assert [r.month for r in bronze_io.ingest_new_months(spark, raw, target)] == ["2023-02"]
    reports = [(r.month, r.rows_replaced, r.rows_loaded, r.table_total)
               for r in bronze_io.load_reports(spark, target)]
    assert reports == [("2023-01", 0, 17, 17), ("2023-02", 0, 5, 22)]


def test_month_text():
    assert check_month("2023-12") == "2023-12"
    for bad in ("2023-13", "23-01", "2023-1", None, "2023-01 "):
        with pytest.raises(ValueError):
            check_month(bad)
    assert month_range("2022-11", "2023-02") == ["2022-11", "2022-12", "2023-01", "2023-02"]


def test_drifted_file_is_conformed_by_name(spark):
    root = data_dir("sf0.001")
    drifted = spark.read.parquet(f"{root}/yellow_trips_reissue.parquet")
    assert "Airport_fee" in drifted.columns
    conformed = conform(drifted, RAW_TRIP_SCHEMA, keep=["file_month"])
    assert conformed.schema["passenger_count"].dataType.simpleString() == "double"
    assert conformed.where(F.col("airport_fee").isNotNull()).count() == drifted.where(
        F.col("Airport_fee").isNotNull()).count()
    report = {r[1] or r[3]: r for r in schema_drift(drifted, RAW_TRIP_SCHEMA, "reissue")}
    assert report["airport_fee"][6] is False and report["airport_fee"][3] == "Airport_fee"
    assert report["passenger_count"][7] is False
    assert report["trip_distance"][6] is True and report["trip_distance"][7] is True
    with pytest.raises(SchemaMismatch):
        conform(drifted.drop("fare_amount"), RAW_TRIP_SCHEMA)


def test_zone_text_stays_text(spark, tmp_path):
    from tripmart.sources.inputs import read_zone_csv
    path = tmp_path / "zones.csv"
    # made-up zone list with the literal names NA and N/A
    path.write_text("LocationID,Borough,Zone,service_zone\n1,N/A,NA,N/A\n2,Alpha,,Core\n")
    rows = read_zone_csv(spark, str(path)).orderBy("LocationID").collect()
    assert (rows[0].Borough, rows[0].Zone, rows[0].service_zone) == ("N/A", "NA", "N/A")
    assert rows[1].Zone is None


def test_ingest_from_a_folder_of_monthly_files(spark, raw):
    folder = new_run_dir(spark, "t-files")
    for month in ("2023-01", "2023-02"):
        (raw.where(F.col("file_month") == month).drop("file_month").coalesce(1)
         .write.parquet(f"{folder}/yellow_tripdata_{month}.parquet"))
    target = new_run_dir(spark, "t-files-bronze") + "/bronze"
    assert sorted(bronze_io.month_files(spark, folder)) == ["2023-01", "2023-02"]
    loaded = bronze_io.ingest_new_month_files(spark, folder, target)
    assert [(r.month, r.rows_loaded) for r in loaded] == [("2023-01", 17), ("2023-02", 5)]
    assert bronze_io.ingest_new_month_files(spark, folder, target) == []


def test_missing_monthly_file_is_an_error(spark, tmp_path):
    from pyspark.errors import AnalysisException
    from tripmart.sources.inputs import read_month_file
    with pytest.raises(AnalysisException):
        read_month_file(spark, str(tmp_path / "yellow_tripdata_2023-09.parquet"), "2023-09")
    with pytest.raises(ValueError):
        read_month_file(spark, str(tmp_path / "x.parquet"), "2023-9")


def test_a_folder_is_profiled_before_it_is_loaded(spark, raw):
    folder, wh = new_run_dir(spark, "t-folder"), Warehouse(spark, new_run_dir(spark, "t-folder-wh"))
    month = raw.where("file_month = '2023-01'").drop("file_month")
    for name in ("yellow_tripdata_2023-01", "yellow_tripdata_2023-02", "old_yellow_tripdata_2023-03"):
        month.write.parquet(f"{folder}/{name}.parquet")
    first = {r.year_month: r for r in jobs.ingest_folder(spark, folder, wh).collect()}
    assert set(first) == {"2023-01", "2023-02"} and first["2023-01"].loaded
    assert first["2023-01"].row_count == first["2023-01"].bronze_rows == month.count()
    assert first["2023-01"].file_columns == [f"{name} {kind}" for name, kind in month.dtypes]
    month.limit(1).write.mode("overwrite").parquet(f"{folder}/yellow_tripdata_2023-02.parquet")
    again = {r.year_month: r for r in jobs.ingest_folder(spark, folder, wh).collect()}
    assert not again["2023-02"].loaded and again["2023-02"].row_count == 1
    assert again["2023-02"].bronze_rows == month.count()  # a changed file does not replace its month
