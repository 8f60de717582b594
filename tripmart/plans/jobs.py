"""Jobs that write tables: loads, gate runs, star-schema builds and the monthly job.

Each job works in a fresh warehouse folder under the cluster's shared root
(``spark.checkpoint.dir``), reads the delivered tables of ``root`` and
returns what it wrote, read back from storage.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import (
    changes, cleaning, distributions, fare_quotes, modelling, profiling, quality, reports)
from tripmart.plans import monthly_job
from tripmart.plans.inputs import TripInputs
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import FILE_MONTH, PARTITION
from tripmart.session import new_run_dir, stored
from tripmart.sources import bronze as bronze_io
from tripmart.sources.inputs import read_month_file

log = logging.getLogger(__name__)


def _fresh(spark: SparkSession, root: str, name: str) -> tuple[TripInputs, Warehouse]:
    return TripInputs(spark, root), Warehouse(spark, new_run_dir(spark, name))


def _load_all_months(inputs: TripInputs, wh: Warehouse) -> list[str]:
    months = bronze_io.delivered_months(inputs.raw())
    if months:
        bronze_io.backfill(wh.spark, inputs.raw(), wh.bronze_path, months[0], months[-1],
                           months=months)
    return months


# ---------------------------------------------------------------- loads

def load_month_bronze(spark: SparkSession, root: str, months: list[str] | None = None
                      ) -> DataFrame:
    """Load each delivered month into bronze with the single-month load, in turn.

    Every load replaces only its own partition, so the result is the same in
    any order and after any number of reruns.
    """
    inputs, wh = _fresh(spark, root, "load-month")
    raw = inputs.raw()
    for month in months or bronze_io.delivered_months(raw):
        bronze_io.load_month(spark, raw, wh.bronze_path, month)
    return wh.bronze()


def load_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Replace the zone lookup table with the delivered zone list; log how many rows it has."""
    inputs, wh = _fresh(spark, root, "load-zones")
    bronze_io.replace_table(inputs.zones().coalesce(1), wh.zones_path)
    log.info("zone lookup: %d rows loaded", wh.zones().count())
    return wh.zones()


def load_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Write both curated lookups and return their rows as ``(seed, code, name)``."""
    inputs, wh = _fresh(spark, root, "load-seeds")
    bronze_io.replace_table(inputs.vendor_seed().coalesce(1), wh.vendor_seed_path)
    bronze_io.replace_table(inputs.payment_seed().coalesce(1), wh.payment_seed_path)
    vendors = wh.vendor_seed().select(F.lit("vendor").alias("seed"),
                                      F.col("vendor_id").alias("code"),
                                      F.col("vendor_name").alias("name"))
    payments = wh.payment_seed().select(F.lit("payment").alias("seed"),
                                        F.col("payment_type").alias("code"),
                                        F.col("payment_type_name").alias("name"))
    return vendors.unionByName(payments)


def backfill_months(spark: SparkSession, root: str, first: str | None = None,
                    last: str | None = None) -> DataFrame:
    """Load a range of months (default: every delivered month) in one job."""
    inputs, wh = _fresh(spark, root, "backfill")
    months = bronze_io.delivered_months(inputs.raw())
    first, last = first or months[0], last or months[-1]
    bronze_io.backfill(spark, inputs.raw(), wh.bronze_path, first, last, months=months)
    return wh.bronze()


def ingest_new_months(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered months bronze does not hold yet (all, on a first run)."""
    inputs, wh = _fresh(spark, root, "ingest")
    reports_ = bronze_io.ingest_new_months(spark, inputs.raw(), wh.bronze_path)
    rows = [(r.month, r.rows_loaded) for r in reports_]
    return spark.createDataFrame(rows, "year_month string, rows_loaded bigint")


def ingest_folder(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Profile every monthly trip file of a folder, then load the months that bronze lacks.

    One row per file: whether this run loaded it, its columns, the month's rows in
    bronze afterwards, and the profile of its rows.  Months in bronze stay as they are,
    even if their file changed.
    """
    found = bronze_io.month_files(spark, folder)
    rows, profiles = [], []
    for month, path in sorted(found.items()):
        columns = [f"{name} {kind}" for name, kind in spark.read.parquet(path).dtypes]
        rows.append((month, columns))
        profiles.append(read_month_file(spark, path, month))
    if not found:
        raise FileNotFoundError(f"no monthly trip files in {folder}")
    profile = stored(profiling.profile_raw_month(reduce(DataFrame.unionByName, profiles)), "file-profiles")
    loaded = {report.month for report in bronze_io.ingest_new_month_files(spark, folder, wh.bronze_path)}
    in_bronze = bronze_io.partition_rows(spark, wh.bronze_path)
    listed = spark.createDataFrame(
        [(month, month in loaded, columns, in_bronze.get(month, 0)) for month, columns in rows],
        "year_month string, loaded boolean, file_columns array<string>, bronze_rows bigint")
    return listed.join(profile.withColumnRenamed(FILE_MONTH, PARTITION), PARTITION, "left")


def reload_month(spark: SparkSession, wh: Warehouse, redelivered: DataFrame
                 ) -> list[bronze_io.LoadReport]:
    """Replace each month of a re-delivered file in bronze with its rows."""
    months = bronze_io.delivered_months(redelivered)
    return [bronze_io.load_month(spark, redelivered, wh.bronze_path, m) for m in months]


def reload_corrected_month(spark: SparkSession, root: str) -> DataFrame:
    """Load every month, then replace the re-delivered month from its corrected file."""
    inputs, wh = _fresh(spark, root, "reload")
    _load_all_months(inputs, wh)
    reload_month(spark, wh, inputs.reissue())
    return wh.bronze()


def bronze_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivered month, then audit bronze per partition."""
    inputs, wh = _fresh(spark, root, "audit")
    _load_all_months(inputs, wh)
    return profiling.bronze_partition_counts(wh.bronze())


# ---------------------------------------------------------------- gate

def validate_bronze_month(spark: SparkSession, root: str, month: str | None = None
                          ) -> DataFrame:
    """Gate each loaded month (or just ``month``) and keep the results in the history.

    Returns the five check rows per month; a month passes only if all five do.
    """
    inputs, wh = _fresh(spark, root, "gate")
    months = _load_all_months(inputs, wh)
    wanted = [month] if month else months
    bronze = wh.bronze().where(F.col(PARTITION).isin(*wanted))
    results = quality.gate_results(bronze, months=wanted)
    quality.record_results(results, wh.gate_history_path, "gate")
    return wh.gate_history().drop("run_id", "run_at").select(
        "year_month", "check_name", "column_name", "observed", "element_count",
        "unexpected_count", "success")


def validate_all_months(spark: SparkSession, root: str) -> DataFrame:
    """Every month's gate statistics and verdict from one pass over bronze."""
    inputs, wh = _fresh(spark, root, "gate-all")
    _load_all_months(inputs, wh)
    results = quality.gate_results(wh.bronze())
    recorded = quality.record_results(results, wh.gate_history_path, "gate-all")
    return quality.month_verdicts(recorded)


def gate_history_trend(spark: SparkSession, root: str) -> DataFrame:
    """Gate every month, then each re-delivered month again, and show how the statistics move."""
    inputs, wh = _fresh(spark, root, "gate-trend")
    for month in _load_all_months(inputs, wh):
        monthly_job.gate_step(wh, month)
    redelivered = inputs.reissue()
    for month in bronze_io.delivered_months(redelivered):
        bronze_io.load_month(spark, redelivered, wh.bronze_path, month)
        monthly_job.gate_step(wh, month)
    return quality.gate_trend(wh.gate_history())


def quarantine_rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write every record that cleaning drops, with its reasons, by month, and read it back."""
    inputs, wh = _fresh(spark, root, "quarantine")
    rejected = cleaning.rejected_trips(inputs.bronze())
    bronze_io.replace_table(rejected, wh.quarantine_path, partition_by=PARTITION)
    return spark.read.schema(rejected.schema).parquet(wh.quarantine_path).select(*rejected.columns)


def quantiles_of_month_spans(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary per month, then answer quantiles of every span of months from them."""
    inputs, wh = _fresh(spark, root, "span-quantiles")
    raw = inputs.raw()
    for_months = distributions.value_summaries(raw, bronze_io.delivered_months(raw))
    distributions.store_by_month(for_months, wh.value_summaries_path)
    return distributions.span_quantiles(spark.read.parquet(wh.value_summaries_path))


def shared_trips_between_files(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of every delivered file, then estimate what any two files share."""
    inputs, wh = _fresh(spark, root, "shared-trips")
    for source, trips in (("yellow_trips", inputs.raw()), ("yellow_trips_reissue", inputs.reissue())):
        summaries = distributions.trip_sets(trips, source)
        summaries.write.mode("append").parquet(wh.trip_sets_path)
    return distributions.shared_trips(spark.read.parquet(wh.trip_sets_path))


def quote_fares_before_ride(spark: SparkSession, root: str) -> DataFrame:
    """Store fare quotes learned from earlier months, then quote every trip of the latest month."""
    inputs, wh = _fresh(spark, root, "fare-quotes")
    silver = inputs.silver()
    latest = silver.agg(F.max(PARTITION)).first()[0]
    learned = fare_quotes.learn_quotes(silver.where(F.col(PARTITION) < latest))
    bronze_io.replace_table(learned, wh.fare_quotes_path)
    rides = silver.where(F.col(PARTITION) == latest).select(
        "pickup_datetime", *fare_quotes.ROUTE, "fare_amount")
    return fare_quotes.quote_fares(rides, spark.read.parquet(wh.fare_quotes_path)).select(
        *rides.columns, "expected_fare", "low_fare", "high_fare")


def reissue_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The trips that a corrected re-delivery withdraws, adds or changes, before it is loaded."""
    inputs = TripInputs(spark, root)
    months = bronze_io.delivered_months(inputs.reissue())
    return changes.change_log(inputs.raw().where(F.col(FILE_MONTH).isin(*months)), inputs.reissue())


# ---------------------------------------------------------------- star schema

def build_silver_trips(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips from every delivered month, published as the ``stg_trips`` view."""
    silver = TripInputs(spark, root).silver()
    silver.createOrReplaceTempView(monthly_job.SILVER_VIEW)
    return spark.table(monthly_job.SILVER_VIEW)


def _built(spark: SparkSession, root: str, name: str) -> Warehouse:
    inputs, wh = _fresh(spark, root, name)
    _load_all_months(inputs, wh)
    monthly_job.load_lookups(wh, inputs)
    monthly_job.build_gold(wh, None)
    return wh


def build_dim_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Write the datetime dimension of every valid trip and read it back."""
    inputs, wh = _fresh(spark, root, "dim-datetime")
    bronze_io.replace_table(modelling.dim_datetime(inputs.silver()),
                            wh.gold_path("dim_datetime"))
    return wh.gold("dim_datetime")


def build_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Write the location dimension (every listed zone) and read it back."""
    inputs, wh = _fresh(spark, root, "dim-location")
    bronze_io.replace_table(modelling.dim_location(inputs.zones()).coalesce(1),
                            wh.gold_path("dim_location"))
    return wh.gold("dim_location")


def build_dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Write the vendor dimension (vendors seen in valid trips) and read it back."""
    inputs, wh = _fresh(spark, root, "dim-vendor")
    dim = modelling.dim_vendor(inputs.silver(), inputs.vendor_seed())
    bronze_io.replace_table(dim.coalesce(1), wh.gold_path("dim_vendor"))
    return wh.gold("dim_vendor")


def build_dim_payment(spark: SparkSession, root: str) -> DataFrame:
    """Write the payment dimension (every code of the seed) and read it back."""
    inputs, wh = _fresh(spark, root, "dim-payment")
    bronze_io.replace_table(modelling.dim_payment(inputs.payment_seed()).coalesce(1),
                            wh.gold_path("dim_payment"))
    return wh.gold("dim_payment")


def build_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write the trip fact partitioned by month and read it back."""
    inputs, wh = _fresh(spark, root, "fact")
    bronze_io.replace_table(modelling.fact_trips(inputs.silver()), wh.gold_path("fact_trips"),
                            partition_by=PARTITION)
    return wh.gold("fact_trips").select(*modelling.FACT_COLUMNS)


def build_dashboard_trips(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide trip table that dashboards read, by month, and read it back."""
    inputs, wh = _fresh(spark, root, "dashboard")
    trips = modelling.dashboard_trips(inputs.silver(), inputs.zones(), inputs.vendor_seed(),
                                      inputs.payment_seed())
    bronze_io.replace_table(trips, wh.gold_path("dashboard_trips"), partition_by=PARTITION)
    return (spark.read.schema(trips.schema).parquet(wh.gold_path("dashboard_trips"))
            .select(*trips.columns))


def build_dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Write totals of the dashboard's trips on every level of detail, and read them back."""
    inputs, wh = _fresh(spark, root, "dashboard-totals")
    trips = modelling.dashboard_trips(inputs.silver(), inputs.zones(), inputs.vendor_seed(),
                                      inputs.payment_seed())
    totals = reports.dashboard_totals(trips)
    bronze_io.replace_table(totals, wh.gold_path("dashboard_totals"))
    return wh.gold("dashboard_totals").select(*totals.columns)


def query_published_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from every month, then list what a new session can query there."""
    return monthly_job.published_tables(spark, _built(spark, root, "published").root)


def test_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build silver and gold from every month and run the 28 constraint checks."""
    wh = _built(spark, root, "star-tests")
    return quality.check_constraints(monthly_job.gold_tables(wh, None))


def refresh_gold_after_reload(spark: SparkSession, root: str) -> DataFrame:
    """Build everything, reload the re-delivered month, refresh gold incrementally."""
    inputs = TripInputs(spark, root)
    wh = _built(spark, root, "refresh")
    reload_month(spark, wh, inputs.reissue())
    monthly_job.refresh_gold(wh)
    return wh.gold("fact_trips").select(*modelling.FACT_COLUMNS)


# ---------------------------------------------------------------- the monthly job

def run_month_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Run the monthly job for every delivered month in order; report each month."""
    inputs, wh = _fresh(spark, root, "monthly")
    for month in bronze_io.delivered_months(inputs.raw()):
        monthly_job.run_month(spark, inputs, wh, month)
    return monthly_job.month_status(wh)


def monthly_check_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the monthly job for every delivered month, then list every check of each run."""
    inputs, wh = _fresh(spark, root, "check-report")
    for month in bronze_io.delivered_months(inputs.raw()):
        monthly_job.run_month(spark, inputs, wh, month)
    return monthly_job.check_report(wh)


def resume_stopped_run(spark: SparkSession, root: str, month: str | None = None,
                       stopped_in: str = "build") -> DataFrame:
    """Complete earlier months, stop ``month``'s run inside a step, then resume it."""
    inputs, wh = _fresh(spark, root, "resume")
    months = bronze_io.delivered_months(inputs.raw())
    month = month or months[-1]
    monthly_job.catch_up(spark, inputs, wh, [m for m in months if m < month])
    try:
        monthly_job.run_month(spark, inputs, wh, month, interrupt_after=stopped_in)
    except monthly_job.RunInterrupted:
        pass
    monthly_job.run_month(spark, inputs, wh, month, resume=True)
    return monthly_job.month_status(wh).where(F.col(PARTITION) == month)


def quickstart_top_zones(spark: SparkSession, root: str, month: str | None = None,
                         k: int = 3) -> DataFrame:
    """Load one month and the lookups, gate, build, test, then rank pickup zones.

    Stops at the first failing step (the gate, or a constraint with status
    ``fail``) and then returns no rows.
    """
    inputs, wh = _fresh(spark, root, "quickstart")
    month = month or bronze_io.delivered_months(inputs.raw())[0]
    result = monthly_job.run_month(spark, inputs, wh, month)
    empty = spark.createDataFrame([], "rank bigint, borough string, zone string, trips bigint")
    if not result.gate_passed or (result.constraint_failures or 0) > 0:
        return empty
    return reports.top_zones(wh.gold("fact_trips"), wh.zones(), "pickup", k)
