"""The month-partitioned bronze table and other Parquet sinks.

Bronze is a Parquet folder partitioned by ``year_month`` and, below it, by the
load that wrote the rows.  A load first writes its own folders and then one small
record that names it and its months; readers see only recorded loads.  So a load
that fails or is killed changes nothing, the month it was to replace stays as it
was, and it is simply run again.  The records are also the load log: rows
replaced, rows loaded and the table's total, without a scan.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import tag_partition
from tripmart.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, FILE_MONTH, PARTITION
from tripmart.sources import files
from tripmart.sources.inputs import check_month, month_range, read_month_file

#: Folder inside bronze with a record of every finished load; Spark skips such names.
LOAD_LOG = "_loads"
#: Partition below the month that keeps loads apart.
LOAD = "load"


class MissingMonth(ValueError):
    """A month was requested for which no file was delivered."""


@dataclass(frozen=True)
class LoadReport:
    """What one load did: rows replaced, rows loaded, and the table total after it."""
    month: str
    rows_replaced: int
    rows_loaded: int
    table_total: int


def load_records(spark: SparkSession, target: str) -> list[dict]:
    """Every finished load in order: id, time, whether it adds rows, and its months."""
    log = f"{target.rstrip('/')}/{LOAD_LOG}"
    texts = [files.read_text(spark, f"{log}/{name}") for name in files.list_names(spark, log)
             if name.endswith(".json")]
    return sorted((json.loads(text) for text in texts if text), key=lambda r: (r["at"], r["id"]))


def current_loads(spark: SparkSession, target: str) -> dict[str, dict[str, int]]:
    """For each loaded month the loads that make it up, with their rows."""
    months: dict[str, dict[str, int]] = {}
    for record in load_records(spark, target):
        for month, counts in record["months"].items():
            if not record["adds"]:
                months[month] = {}
            months.setdefault(month, {})[record["id"]] = counts["loaded"]
    return months


def read_bronze(spark: SparkSession, target: str) -> DataFrame:
    """The whole bronze table (empty, with the bronze schema, if nothing was loaded)."""
    paths = [f"{target.rstrip('/')}/{PARTITION}={month}/{LOAD}={load}"
             for month, loads in current_loads(spark, target).items()
             for load, rows in loads.items() if rows]
    if not paths:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return (spark.read.option("basePath", target).schema(BRONZE_SCHEMA).parquet(*paths)
            .select(*BRONZE_COLUMNS))


def read_partition(spark: SparkSession, target: str, month: str) -> DataFrame:
    """One month of bronze; the filter prunes every other partition directory."""
    return read_bronze(spark, target).where(F.col(PARTITION) == check_month(month))


def loaded_months(spark: SparkSession, target: str) -> list[str]:
    """Months with a finished load (a short list)."""
    return sorted(current_loads(spark, target))


def partition_rows(spark: SparkSession, target: str) -> dict[str, int]:
    """Rows per bronze month, from the load log (no data is scanned)."""
    return {month: sum(loads.values()) for month, loads in current_loads(spark, target).items()}


def month_file(raw: DataFrame, month: str) -> DataFrame:
    """The delivered file of ``month``: raw records whose ``file_month`` is ``month``."""
    return raw.where(F.col(FILE_MONTH) == check_month(month))


def delivered_months(raw: DataFrame) -> list[str]:
    """Distinct ``file_month`` values (one small aggregate, a short list)."""
    rows = raw.select(FILE_MONTH).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def write_load(batch: DataFrame, target: str, load: str) -> None:
    """Write bronze rows to the load's own folders; a repeated attempt replaces the first."""
    (batch.select(*BRONZE_COLUMNS, F.lit(load).alias(LOAD)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION, LOAD).parquet(target))


def record_load(spark: SparkSession, target: str, load: str, counts: dict[str, int],
                adds: bool = False) -> list[LoadReport]:
    """Make a written load visible, all its months at once, and report it."""
    rows = partition_rows(spark, target)
    replaced = {month: 0 if adds else rows.get(month, 0) for month in counts}
    for month, loaded in counts.items():
        rows[month] = rows.get(month, 0) - replaced[month] + loaded
    record = {"id": load, "at": datetime.now(timezone.utc).isoformat(timespec="microseconds"),
              "adds": adds, "total": sum(rows.values()),
              "months": {month: {"replaced": replaced[month], "loaded": loaded}
                         for month, loaded in counts.items()}}
    files.write_text(spark, f"{target.rstrip('/')}/{LOAD_LOG}/{load}.json", json.dumps(record))
    return [LoadReport(month, replaced[month], loaded, record["total"])
            for month, loaded in counts.items()]


def load_reports(spark: SparkSession, target: str) -> list[LoadReport]:
    """The reports of all finished loads, in order."""
    return [LoadReport(month, counts["replaced"], counts["loaded"], record["total"])
            for record in load_records(spark, target)
            for month, counts in record["months"].items()]


def new_load_id() -> str:
    return f"b{uuid.uuid4().hex}"


def replace_partition(spark: SparkSession, batch: DataFrame, target: str, month: str,
                      require_rows: bool = True) -> LoadReport:
    """Replace the ``year_month = month`` partition of bronze with ``batch``.

    ``batch`` holds raw records (any ``file_month``); they are tagged with
    ``month`` from the argument, not from the rows.  With ``require_rows`` an
    empty batch means the month's file is missing: an error, and bronze is
    left unchanged.  Rows are counted while writing (no second scan).
    """
    check_month(month)
    load, seen = new_load_id(), Observation(f"load_{month.replace('-', '_')}")
    tagged = tag_partition(batch, month).select(*BRONZE_COLUMNS)
    write_load(tagged.observe(seen, F.count(F.lit(1)).alias("rows")), target, load)
    loaded = int(seen.get["rows"])
    if require_rows and not loaded:
        raise MissingMonth(f"no delivered file for month {month}")
    return record_load(spark, target, load, {month: loaded})[0]


def load_month(spark: SparkSession, raw: DataFrame, target: str, month: str) -> LoadReport:
    """Load one delivered month into bronze, replacing only that month."""
    return replace_partition(spark, month_file(raw, month), target, month)


def load_months(spark: SparkSession, raw: DataFrame, target: str, wanted: list[str]
                ) -> list[LoadReport]:
    """Replace the partitions of ``wanted`` months with their delivered rows, in one write.

    The result equals loading each month in turn.  Every month must have rows
    (the caller checks delivery).  Rows per month are counted while writing.
    """
    if not wanted:
        return []
    for m in wanted:
        check_month(m)
    batch = tag_partition(raw.where(F.col(FILE_MONTH).isin(*wanted))).select(*BRONZE_COLUMNS)
    load, seen = new_load_id(), Observation("load_months")
    write_load(batch.observe(seen, *[F.count_if(F.col(PARTITION) == m).alias(f"m{i}")
                                     for i, m in enumerate(wanted)]), target, load)
    got = seen.get
    return record_load(spark, target, load, {m: int(got[f"m{i}"]) for i, m in enumerate(wanted)})


def backfill(spark: SparkSession, raw: DataFrame, target: str, first: str, last: str,
             months: list[str] | None = None) -> DataFrame:
    """Load every month from ``first`` to ``last`` in one job.

    The result equals loading each month in turn: each month's partition is
    replaced, months outside the range are untouched.  All months must have a
    file; otherwise nothing is written.  Returns rows loaded per month.
    """
    wanted = month_range(first, last)
    have = set(months if months is not None else delivered_months(raw))
    missing = [m for m in wanted if m not in have]
    if missing:
        raise MissingMonth(f"no delivered file for months {missing}")
    reports = load_months(spark, raw, target, wanted)
    return spark.createDataFrame([(r.month, r.rows_loaded) for r in reports],
                                 "year_month string, rows_loaded bigint")


def ingest_new_months(spark: SparkSession, raw: DataFrame, target: str) -> list[LoadReport]:
    """Load only the delivered months that bronze does not hold yet, in one write.

    Months already present are skipped even if their file changed; a second
    run right after the first loads nothing.  A month whose load did not finish
    is not present.
    """
    present = set(loaded_months(spark, target))
    return load_months(spark, raw, target, [m for m in delivered_months(raw) if m not in present])


def replace_table(df: DataFrame, target: str, partition_by: str | None = None) -> None:
    """Replace a whole table (lookups, gold) with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)


#: Name of a delivered monthly trip file, e.g. ``yellow_tripdata_2023-01.parquet``.
MONTH_FILE_PATTERN = r"^yellow_tripdata_(\d{4}-\d{2})\.parquet$"


def month_files(spark: SparkSession, raw_dir: str, pattern: str = MONTH_FILE_PATTERN
                ) -> dict[str, str]:
    """Delivered monthly files of a folder, by month (a listing; no rows are read)."""
    rx = re.compile(pattern)
    out = {}
    for name in files.list_names(spark, raw_dir):
        m = rx.search(name)
        if m:
            out[m.group(1)] = f"{raw_dir.rstrip('/')}/{name}"
    return out


def ingest_new_month_files(spark: SparkSession, raw_dir: str, target: str) -> list[LoadReport]:
    """Load the monthly files of ``raw_dir`` whose month bronze does not hold yet."""
    present = set(loaded_months(spark, target))
    reports = []
    for month, path in sorted(month_files(spark, raw_dir).items()):
        if month not in present:
            batch = read_month_file(spark, path, month)
            reports.append(replace_partition(spark, batch, target, month))
    return reports
