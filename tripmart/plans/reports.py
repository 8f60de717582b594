"""Report jobs over the delivered tables: valid trips aggregated, then named.

Each job reads the raw trip records once, applies the cleaning rules in the
scan's stage and aggregates; lookups are joined to the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import exact_sum
from tripmart.operators import demand, distributions, modelling, profiling, quality, reports
from tripmart.operators.cleaning import is_valid_trip, rejection_counts as _rejections
from tripmart.operators.modelling import fact_trips
from tripmart.operators.quantiles import approx_percentiles
from tripmart.plans import jobs
from tripmart.plans.inputs import TripInputs
from tripmart.session import new_run_dir
from tripmart.sources.bronze import delivered_months
from tripmart.sources.conform import schema_drift


def top_pickup_zones(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup zones by valid trips, named by borough and zone."""
    t = TripInputs(spark, root)
    return reports.top_zones(t.silver(), t.zones(), "pickup", k)


def top_dropoff_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest dropoff zones by valid trips."""
    t = TripInputs(spark, root)
    return reports.top_zones(t.silver(), t.zones(), "dropoff", k)


def top_routes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup-to-dropoff zone pairs of valid trips."""
    t = TripInputs(spark, root)
    return reports.top_routes(t.silver(), t.zones(), k)


def top_zones_per_borough(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest pickup zones within each borough."""
    t = TripInputs(spark, root)
    return reports.top_zones_per_borough(t.silver(), t.zones(), 3)


def tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean card tip percentage and card trips per pickup hour."""
    return reports.tip_rate_by_hour(TripInputs(spark, root).silver())


def revenue_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per vendor, with the vendor's name."""
    t = TripInputs(spark, root)
    return reports.revenue_by_vendor(t.silver(), t.vendor_seed())


def weekend_vs_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare and duration of weekend against weekday trips."""
    return reports.weekend_vs_weekday(TripInputs(spark, root).silver())


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and revenue per month."""
    return reports.monthly_trend(TripInputs(spark, root).silver())


def vendor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's monthly trips, share and revenue."""
    return reports.vendor_monthly_share(TripInputs(spark, root).silver())


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and revenue with change against the previous month."""
    return reports.month_over_month_growth(TripInputs(spark, root).silver())


def airport_trips_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips to and from airport zones by zone and direction."""
    t = TripInputs(spark, root)
    return reports.airport_trips_summary(t.silver(), t.zones())


def duration_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of trip durations in five-minute buckets."""
    return reports.duration_distribution(TripInputs(spark, root).silver())


def distance_bands(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and card tip rate by distance band."""
    return reports.distance_bands(TripInputs(spark, root).silver())


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare by recorded passenger count."""
    return reports.passenger_count_distribution(TripInputs(spark, root).silver())


def revenue_components_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of each fare component."""
    return reports.revenue_components_by_month(TripInputs(spark, root).silver())


def tip_rate_by_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    """Mean card tip percentage by pickup borough."""
    t = TripInputs(spark, root)
    return reports.tip_rate_by_pickup_borough(t.silver(), t.zones())


def mean_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per pickup hour."""
    return reports.mean_speed_by_hour(TripInputs(spark, root).silver())


def borough_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination matrix between boroughs."""
    t = TripInputs(spark, root)
    return reports.borough_pair_flows(t.silver(), t.zones())


def daily_trips_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips, revenue, mean fare and mean distance."""
    return reports.daily_trips_revenue(TripInputs(spark, root).silver())


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean fare by pickup weekday and hour."""
    return reports.weekday_hour_heatmap(TripInputs(spark, root).silver())


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment-method mix."""
    t = TripInputs(spark, root)
    return reports.payment_mix_by_month(t.silver(), t.payment_seed())


def hourly_demand_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per zone id and hour of day."""
    return reports.hourly_demand_by_zone(TripInputs(spark, root).silver())


def borough_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and revenue by pickup borough."""
    t = TripInputs(spark, root)
    return reports.borough_revenue_by_month(t.silver(), t.zones())


def cash_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Cash and card shares per pickup hour."""
    return reports.cash_share_by_hour(TripInputs(spark, root).silver())


def unknown_vendor_trips(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips of vendors missing from the vendor lookup."""
    t = TripInputs(spark, root)
    return reports.unknown_vendor_trips(t.silver(), t.vendor_seed())


def zero_minute_trips(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and share of zero-minute trips."""
    return reports.zero_minute_trips(TripInputs(spark, root).silver())


def fare_per_mile_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Fare per mile and mean fare by pickup borough."""
    t = TripInputs(spark, root)
    return reports.fare_per_mile_by_borough(t.silver(), t.zones())


def zone_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and dropoffs for every zone, used or not, and unlisted ids."""
    t = TripInputs(spark, root)
    return reports.zone_activity_summary(t.silver(), t.zones())


def trips_per_zone_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pickups and revenue per pickup zone id."""
    return reports.trips_per_zone_month(TripInputs(spark, root).silver())


def peak_hour_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """The busiest pickup hour of each zone."""
    return reports.peak_hour_per_zone(TripInputs(spark, root).silver())


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean tip per payment method."""
    t = TripInputs(spark, root)
    return reports.revenue_by_payment_type(t.silver(), t.payment_seed())


def orphan_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids used by valid trips that the zone lookup lacks."""
    t = TripInputs(spark, root)
    return reports.orphan_zone_trips(t.silver(), t.zones())


def flat_fare_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Per month, flat-rate trips whose fare differs from the usual flat fare."""
    return reports.flat_fare_deviations(TripInputs(spark, root).silver())


def trip_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys shared by several valid trips."""
    bronze = TripInputs(spark, root).bronze()
    return reports.trip_key_collisions(bronze.where(is_valid_trip()))


def preview_silver(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A few silver trips."""
    return reports.preview(TripInputs(spark, root).silver(), n)


# ---------------------------------------------------------------- profiling

def profile_raw_month(spark: SparkSession, root: str) -> DataFrame:
    """Row count, fare and distance statistics and anomaly counts per monthly file.

    The delivered columns (name, type, nullability) are listed alongside, in
    ``raw_schema`` under the run's folder, for whoever reviews the profile.
    """
    inputs = TripInputs(spark, root)
    listing = profiling.profile_schema(inputs.raw_as_delivered())
    listing.coalesce(1).write.parquet(f"{new_run_dir(spark, 'profile')}/raw_schema")
    return profiling.profile_raw_month(inputs.raw())


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each cleaning rule removes, per month."""
    return _rejections(TripInputs(spark, root).bronze())


def payment_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Bronze profile per month and payment code."""
    return profiling.payment_segment_profile(TripInputs(spark, root).bronze())


def null_metadata_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per month and column, separating payment-code-0 records."""
    raw = TripInputs(spark, root).raw_as_delivered()
    cols = [c for c in raw.columns if c != "file_month"]
    return profiling.null_metadata_by_month(raw, cols)


def exact_duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated records per monthly file."""
    return profiling.exact_duplicate_rows(TripInputs(spark, root).raw_as_delivered())


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Records whose pickup falls outside their file's month."""
    return profiling.late_rows(TripInputs(spark, root).raw())


def month_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue per month from bronze through silver to the stored fact.

    Bronze and silver come from one pass over the records; the fact's rows are
    counted in the table as it was written, so a lost row shows.
    """
    bronze = TripInputs(spark, root).bronze()
    valid = F.coalesce(is_valid_trip(), F.lit(False))
    out = bronze.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(valid).alias("silver_rows"),
        exact_sum("total_amount", zero_if_empty=True).alias("bronze_revenue"),
        exact_sum(F.when(valid, F.col("total_amount")), zero_if_empty=True)
        .alias("silver_revenue"))
    fact = jobs.build_fact_trips(spark, root).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    return out.join(fact, "year_month", "left").select(
        "year_month", "bronze_rows", "silver_rows",
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "bronze_revenue", "silver_revenue")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered table's columns against the declared raw schema."""
    t = TripInputs(spark, root)
    declared_df = t.raw_as_delivered("yellow_trips")
    declared = declared_df.schema
    rows = []
    for name in ("yellow_trips", "yellow_trips_reissue"):
        rows += schema_drift(t.raw_as_delivered(name), declared, name)
    schema = ("source string, declared_name string, declared_type string, found_name string, "
              "found_type string, found_position bigint, exact_name boolean, same_type boolean")
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- approximate

def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fare quantiles per monthly file (rank error at most 0.01% of n).

    A month whose fares are all missing still gets its rows, with NULL fares.
    """
    raw = TripInputs(spark, root).raw()
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    found = approx_percentiles(raw, ["file_month"], "fare_amount", qs, accuracy=10000)
    wanted = raw.select("file_month").distinct().select(
        "file_month", F.explode(F.array(*[F.lit(q) for q in qs])).alias("quantile"))
    out = wanted.join(found, ["file_month", "quantile"], "left")
    return out.select("file_month", "quantile", F.col("value").alias("fare"))


def approx_distance_median_gate(spark: SparkSession, root: str) -> DataFrame:
    """The distance-median gate check from an approximate median."""
    raw = TripInputs(spark, root).raw()
    months = raw.select("file_month").distinct()
    med = approx_percentiles(raw, ["file_month"], "trip_distance", [0.5], accuracy=2000)
    out = months.join(med.select("file_month", F.col("value").alias("approx_median")),
                      "file_month", "left")
    ok = F.coalesce((F.col("approx_median") >= 1) & (F.col("approx_median") <= 3), F.lit(False))
    return out.select("file_month", "approx_median", ok.alias("success"))


def approx_distinct_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips and approximate distinct trip keys per month (HyperLogLog++)."""
    fact = fact_trips(TripInputs(spark, root).silver())
    return fact.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("trip_key", 0.01).alias("approx_distinct_keys"))


def approx_top_pickup_zones(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Pickup zone ids holding at least ``support`` of valid trips, in one aggregate pass.

    Per-zone counts are combined on every task before a single shuffle of at
    most one row per zone and task, so the counts are exact and cheap; ids
    are kept when their count reaches ``support`` of all valid trips.
    """
    silver = TripInputs(spark, root).silver()
    per = silver.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    total = F.sum("approx_trips").over(Window.partitionBy())
    kept = per.withColumn("_n", total).where(
        F.col("pickup_location_id").isNotNull()
        & (F.col("approx_trips") >= F.lit(support) * F.col("_n")))
    return kept.select(F.col("pickup_location_id").alias("location_id"), "approx_trips")


# ---------------------------------------------------------------- star-schema forms

def weekend_vs_weekday_star(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday through the star schema: fact joined to ``dim_datetime``.

    The fact is first reduced to one row per pickup key (trips, fare and
    duration sums), so the join with the dimension moves distinct keys, not
    trips; the answer equals :func:`weekend_vs_weekday`.
    """
    silver = TripInputs(spark, root).silver()
    fact = fact_trips(silver)
    dim = modelling.dim_datetime(silver)
    per_key = fact.groupBy("pickup_datetime_key").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare"),
        F.sum("trip_duration_minutes").alias("minutes"))
    joined = per_key.join(dim.select(F.col("datetime_key").alias("pickup_datetime_key"),
                                     "is_weekend"), "pickup_datetime_key", "inner")
    return joined.groupBy("is_weekend").agg(
        F.sum("trips").cast("long").alias("trips"),
        (F.sum("fare") / F.sum("trips")).alias("avg_fare"),
        (F.sum("minutes") / F.sum("trips")).alias("avg_duration_minutes"))


def fact_key_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per month, datetime keys of the stored fact that the stored ``dim_datetime`` lacks.

    The fact hashes its timestamps in place instead of joining the dimension;
    this job checks on the written tables that every key leads to a row.
    ``key_mismatches`` counts the uses of such keys by trips (expected 0).
    """
    return quality.keys_without_dimension(jobs.build_fact_trips(spark, root),
                                          jobs.build_dim_datetime(spark, root))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the most trips under way at the same moment, and when."""
    return demand.peak_trips_under_way(TripInputs(spark, root).silver())


def forecast_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Expected pickups per zone and hour of the latest month beside the actual ones."""
    t = TripInputs(spark, root)
    *history, latest = delivered_months(t.raw())
    return demand.forecast_zone_demand(t.silver(), latest, history)


def vendor_outages(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of hours without a record of a vendor."""
    raw = TripInputs(spark, root).raw()
    return profiling.vendor_outages(raw, delivered_months(raw))


def month_distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's fares and distances drifted from every earlier month."""
    raw = TripInputs(spark, root).raw()
    return distributions.month_drift(raw, delivered_months(raw))


def empty_taxi_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and day, the pickups for which no taxi was waiting."""
    return demand.empty_taxi_arrivals(TripInputs(spark, root).silver())
