"""Streaming jobs end with the batch answer, across stops, restarts and replays."""

import os
import shutil

from pyspark.sql import functions as F

from tripmart.operators.cleaning import bronze_view, clean_trips
from tripmart.schemas import BRONZE_COLUMNS, TRIP_FEED_SCHEMA
from tripmart.session import new_run_dir
from tripmart.sources import bronze as bronze_io
from tripmart.streaming import closing_months, jobs as streams, repeats
from tripmart.streaming.sources import read_feed_stream, read_trip_stream, table_stream_path
from tests import fixtures
from tests.conftest import data_dir


def _split_input(spark, root, parts=4):
    """The delivered trips written as several files into a fresh folder."""
    folder = new_run_dir(spark, "t-stream-in")
    raw = spark.read.parquet(f"{root}/yellow_trips.parquet")
    pieces = raw.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder, [f"{folder}/part-{i}" for i in range(parts)]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _drop_last_commit(checkpoint):
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_bronze_ingest_survives_restart_and_replay(spark):
    root = data_dir("sf0.001")
    folder, parts = _split_input(spark, root)
    inbox = new_run_dir(spark, "t-inbox")
    run = new_run_dir(spark, "t-ingest")
    # first two files arrive, the job runs and stops
    for p in parts[:2]:
        shutil.copytree(p, f"{inbox}/{os.path.basename(p)}")
    stream = read_trip_stream(spark, f"{inbox}/*", files_per_trigger=1)
    streams.start_bronze_ingest(stream, f"{run}/bronze", f"{run}/ck").awaitTermination()
    # the last micro-batch is replayed after a crash before its commit was recorded
    _drop_last_commit(f"{run}/ck")
    for p in parts[2:]:
        shutil.copytree(p, f"{inbox}/{os.path.basename(p)}")
    stream = read_trip_stream(spark, f"{inbox}/*", files_per_trigger=1)
    streams.start_bronze_ingest(stream, f"{run}/bronze", f"{run}/ck").awaitTermination()
    got = bronze_io.read_bronze(spark, f"{run}/bronze")
    raw = spark.read.parquet(f"{root}/yellow_trips.parquet")
    want = bronze_view(raw.select("file_month", *[c for c in raw.columns if c != "file_month"]))
    assert _sorted(got) == _sorted(want.select(*BRONZE_COLUMNS))
    # a batch job reloads one month of the streamed table
    few = raw.where("file_month = '2023-02' and VendorID = 1")
    bronze_io.load_month(spark, few, f"{run}/bronze", "2023-02")
    now = bronze_io.read_bronze(spark, f"{run}/bronze")
    assert now.where("year_month = '2023-02'").count() == few.count()
    assert now.where("year_month <> '2023-02'").count() == want.where("year_month <> '2023-02'").count()


def test_vendor_totals_survive_restart(spark):
    root = data_dir("sf0.001")
    folder, parts = _split_input(spark, root, parts=3)
    inbox = new_run_dir(spark, "t-inbox2")
    run = new_run_dir(spark, "t-vendor")
    shutil.copytree(parts[0], f"{inbox}/p0")
    q = streams.start_snapshots(streams.vendor_revenue(read_trip_stream(spark, f"{inbox}/*")),
                                f"{run}/out", f"{run}/ck")
    q.awaitTermination()
    for i, p in enumerate(parts[1:], 1):
        shutil.copytree(p, f"{inbox}/p{i}")
    _drop_last_commit(f"{run}/ck")
    q = streams.start_snapshots(streams.vendor_revenue(read_trip_stream(spark, f"{inbox}/*")),
                                f"{run}/out", f"{run}/ck")
    q.awaitTermination()
    got = streams.latest_snapshot(spark, f"{run}/out")
    silver = clean_trips(bronze_view(spark.read.parquet(f"{root}/yellow_trips.parquet")
                                     .select("file_month", *BRONZE_COLUMNS[1:])))
    want = silver.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"))
    assert _sorted(got.select("vendor_id", "trips", "revenue")) == _sorted(want)


def test_hourly_windows_and_month_metrics_survive_restart(spark):
    root = data_dir("sf0.001")
    folder, parts = _split_input(spark, root, parts=2)
    inbox = new_run_dir(spark, "t-inbox3")
    hourly, quality = new_run_dir(spark, "t-hourly"), new_run_dir(spark, "t-quality")
    for step, p in enumerate(parts):
        shutil.copytree(p, f"{inbox}/p{step}")
        for build, run in ((streams.hourly_pickups, hourly), (streams.month_quality, quality)):
            stream = read_trip_stream(spark, f"{inbox}/*")
            streams.start_snapshots(build(stream), f"{run}/out", f"{run}/ck").awaitTermination()
    silver = clean_trips(bronze_view(spark.read.parquet(f"{root}/yellow_trips.parquet")
                                     .select("file_month", *BRONZE_COLUMNS[1:])))
    got = streams.latest_snapshot(spark, f"{hourly}/out")
    assert got.agg(F.sum("trips")).first()[0] == silver.count()
    assert got.where(F.col("w.end") != F.col("w.start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    months = streams.latest_snapshot(spark, f"{quality}/out")
    raw_rows = spark.read.parquet(f"{root}/yellow_trips.parquet").count()
    assert months.agg(F.sum("rows")).first()[0] == raw_rows


def test_months_close_once_and_late_records_do_not_count(spark):
    def record(received, pickup, distance=1.0, fare=10.0):
        day = fixtures.ts(f"{received} 06:00:00")
        at = fixtures.ts(pickup and f"{pickup} 12:00:00")
        return (day, 1, at, at, distance, 1, 2, 1, fare, fare)

    # made-up deliveries; the third closes January, so the fourth comes too late for it
    weeks = [
        [record("2023-02-06", "2023-01-10"), record("2023-02-06", "2023-02-05", fare=None),
         record("2023-02-06", None)],
        [record("2023-02-13", "2023-01-31", distance=200.0, fare=30.0)],
        [record("2023-02-20", "2023-02-10"), record("2023-02-20", "2023-01-20", distance=None)],
        [record("2023-02-27", "2023-01-30"), record("2023-02-27", "2023-02-20")],
        [record("2023-03-13", "2023-03-08"), record("2023-03-13", "2023-02-28", fare=20.0)],
    ]
    inbox, run = new_run_dir(spark, "t-feed"), new_run_dir(spark, "t-months")

    def deliver(number, weeks):
        rows = [row for week in weeks for row in week]
        spark.createDataFrame(rows, TRIP_FEED_SCHEMA).coalesce(1).write.parquet(f"{inbox}/{number}")
        closing_months.start_closing_months(
            read_feed_stream(spark, f"{inbox}/*"), f"{run}/out", f"{run}/ck").awaitTermination()
        return sorted(map(tuple, closing_months.closed_months(spark, f"{run}/out").collect()))

    january = ("2023-01", 3, 0, 50 / 3, 0.5)
    assert deliver(0, weeks[:1]) == []
    _drop_last_commit(f"{run}/ck")  # the batch is replayed after it was recorded
    assert deliver(1, weeks[1:4]) == [january]
    assert deliver(2, weeks[4:]) == [january, ("2023-02", 4, 1, 40 / 3, 1.0)]


def test_records_sent_again_are_dropped_until_they_are_forgotten(spark):
    def sent(day, fare, zone=1, pickup="2023-01-01 12:00:00"):
        at = fixtures.ts(pickup)
        return (fixtures.ts(f"{day} 06:00:00"), 1, at, at, 1.0, zone, 2, None, fare, fare)

    # made-up deliveries: 63 days after 6 February is 10 April
    batches = [
        [sent("2023-02-06", 1.0), sent("2023-02-06", 1.0), sent("2023-02-06", 2.0), sent("2023-02-13", 1.0),
         sent("2023-02-13", 3.0, pickup=None)],
        [sent("2023-04-10", 1.0), sent("2023-04-10", 3.0, pickup=None), sent("2023-04-10", 1.0, zone=7)],
        [sent("2023-04-17", 1.0), sent("2023-04-17", 3.0, pickup=None), sent("2023-04-24", 1.0),
         sent("2023-07-03", 1.0)],
    ]
    inbox, run = new_run_dir(spark, "t-again"), new_run_dir(spark, "t-kept")
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, TRIP_FEED_SCHEMA).coalesce(1).write.parquet(f"{inbox}/{number}")
        for _ in range(2):  # the second time the batch is replayed
            repeats.start_without_repeats(
                read_feed_stream(spark, f"{inbox}/*"), f"{run}/out", f"{run}/ck").awaitTermination()
            _drop_last_commit(f"{run}/ck")
        repeats.start_without_repeats(
            read_feed_stream(spark, f"{inbox}/*"), f"{run}/out", f"{run}/ck").awaitTermination()
    kept = repeats.kept_records(spark, f"{run}/out").collect()
    assert sorted((f"{r.received_at:%m-%d}", r.fare_amount, r.PULocationID) for r in kept) == [
        ("02-06", 1.0, 1), ("02-06", 2.0, 1), ("02-13", 3.0, 1), ("04-10", 1.0, 7),
        ("04-17", 1.0, 1), ("07-03", 1.0, 1)]


def test_ingest_opens_a_file_for_each_month_in_any_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")  # Spark's default: sort by month
    stream = read_trip_stream(session, table_stream_path(data_dir("sf0.001"), "yellow_trips"))
    streams.start_bronze_ingest(stream, f"{tmp_path}/bronze", f"{tmp_path}/ck").awaitTermination()
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "24"
