"""Reports on silver trips and the zone, vendor and payment lookups.

Every report aggregates the trips first (a partial aggregate on each task,
then one shuffle of small per-key partials), and only then joins the result
to a lookup.  The join therefore sees at most one row per zone id, vendor or
code instead of one row per trip, and a hot key (one zone holding a large
share of all trips) is combined on the map side before it can skew a task.
Lookups are joined by key, so a zone id listed twice counts its trips once
per listing, and an unlisted id gets NULL names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import (
    day_of_week_sun0, exact_sum, is_weekend, share, surrogate_key, timestamp_text,
)
from tripmart.schemas import BRONZE_COLUMNS, MONEY_COLUMNS
from tripmart.session import stored


def _whole():
    return Window.partitionBy()


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def _revenue(name: str = "revenue") -> Column:
    return exact_sum("total_amount").alias(name)


def count_by(df: DataFrame, keys: list[str], name: str = "trips") -> DataFrame:
    """Rows per multi-column group (partial + final hash aggregate)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a take-ordered, no full sort), ranked 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of ``df``."""
    return df.limit(n)


def roles(silver: DataFrame, *extra: str) -> DataFrame:
    """Two rows per trip: ``('pickup', pickup zone)`` and ``('dropoff', dropoff zone)``."""
    return silver.selectExpr(
        "stack(2, 'pickup', pickup_location_id, 'dropoff', dropoff_location_id) "
        "as (role, location_id)", *extra)


def _zone_names(zones: DataFrame, id_name: str, **renames: str) -> DataFrame:
    cols = [F.col("LocationID").cast("long").alias(id_name)]
    cols += [F.col(src).alias(dst) for dst, src in renames.items()]
    return zones.select(*cols)


# ---------------------------------------------------------------- zone rankings

def top_zones(silver: DataFrame, zones: DataFrame, role: str = "pickup", k: int = 3) -> DataFrame:
    """Busiest pickup (or dropoff) zones, grouped by borough and zone *name*.

    Trips whose zone id is not listed drop out; ids sharing a name merge.
    Ties are broken by borough, then zone, ascending with NULL first.
    """
    id_col = f"{role}_location_id"
    per_id = count_by(silver, [id_col])
    named = per_id.join(_zone_names(zones, id_col, borough="Borough", zone="Zone"),
                        on=id_col, how="inner")
    groups = named.groupBy("borough", "zone").agg(F.sum("trips").cast("long").alias("trips"))
    order = [F.desc("trips"), F.asc_nulls_first("borough"), F.asc_nulls_first("zone")]
    return top_k(groups, order, k).select("rank", "borough", "zone", "trips")


def top_routes(silver: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Busiest pickup-to-dropoff zone pairs, named by zone, with revenue and mean duration.

    Trips are reduced to one row per id pair before the two lookup joins;
    unlisted ids drop out, and ids sharing a name merge.  Ties are broken by
    the pickup, then the dropoff zone name, NULL first.
    """
    pairs = silver.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(), exact_sum("total_amount").alias("rev"),
        F.sum("trip_duration_minutes").alias("minutes"))
    pu = _zone_names(zones, "pickup_location_id", pickup_zone="Zone")
    do = _zone_names(zones, "dropoff_location_id", dropoff_zone="Zone")
    named = pairs.join(pu, "pickup_location_id", "inner").join(do, "dropoff_location_id", "inner")
    groups = named.groupBy("pickup_zone", "dropoff_zone").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("rev").cast("decimal(18,2)").alias("revenue"),
        (F.sum("minutes") / F.sum("trips")).alias("avg_duration_minutes"))
    order = [F.desc("trips"), F.asc_nulls_first("pickup_zone"), F.asc_nulls_first("dropoff_zone")]
    return top_k(groups, order, k).select("rank", "pickup_zone", "dropoff_zone", "trips",
                                          "revenue", "avg_duration_minutes")


def top_zones_per_borough(silver: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Within each borough, the ``k`` pickup zones (by name) with most trips."""
    per_id = count_by(silver, ["pickup_location_id"])
    named = per_id.join(_zone_names(zones, "pickup_location_id", borough="Borough",
                                    zone="Zone"), on="pickup_location_id", how="inner")
    groups = named.groupBy("borough", "zone").agg(F.sum("trips").cast("long").alias("trips"))
    w = Window.partitionBy("borough").orderBy(F.desc("trips"), F.asc_nulls_first("zone"))
    ranked = groups.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k).select("borough", "rank", "zone", "trips")


def peak_hour_per_zone(silver: DataFrame) -> DataFrame:
    """For each pickup zone id, the hour with most trips (smallest hour on ties)."""
    per_hour = count_by(silver, ["pickup_location_id", "pickup_hour"])
    w = Window.partitionBy("pickup_location_id")
    ranked = (per_hour
              .withColumn("total_trips", F.sum("trips").over(w).cast("long"))
              .withColumn("_r", F.row_number().over(
                  w.orderBy(F.desc("trips"), F.asc("pickup_hour")))))
    return ranked.where("_r = 1").select(
        "pickup_location_id", F.col("pickup_hour").alias("peak_hour"),
        F.col("trips").alias("peak_trips"), "total_trips")


def hourly_demand_by_zone(silver: DataFrame) -> DataFrame:
    """Valid pickups per zone id and hour of day."""
    return count_by(silver, ["pickup_location_id", "pickup_hour"])


def trips_per_zone_month(silver: DataFrame) -> DataFrame:
    """Monthly pickups and revenue per pickup zone id."""
    return silver.groupBy("year_month", "pickup_location_id").agg(_trips(), _revenue())


def zone_activity_summary(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs for every listed zone and every id trips use."""
    use = (roles(silver).where(F.col("location_id").isNotNull())
           .groupBy("location_id").agg(
               F.count_if(F.col("role") == "pickup").alias("pickups"),
               F.count_if(F.col("role") == "dropoff").alias("dropoffs")))
    listed = (zones.where(F.col("LocationID").isNotNull())
              .groupBy(F.col("LocationID").cast("long").alias("location_id"))
              .agg(F.min("Zone").alias("zone")).withColumn("in_lookup", F.lit(True)))
    both = listed.join(use, on="location_id", how="full_outer")
    return both.select(
        "location_id", "zone", F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"),
        F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("long").alias("dropoffs"))


def orphan_zone_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips (per role) that the zone list does not contain."""
    use = (roles(silver).where(F.col("location_id").isNotNull())
           .groupBy("role", "location_id").agg(_trips()))
    listed = zones.select(F.col("LocationID").cast("long").alias("location_id"))
    return use.join(listed, on="location_id", how="left_anti").select(
        "role", "location_id", "trips")


def airport_trips_summary(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips to and from airport zones (``service_zone = 'Airports'``), per role."""
    per_zone = (roles(silver, "fare_amount", "trip_distance", "airport_fee")
                .groupBy("role", "location_id").agg(
                    _trips(), F.avg("fare_amount").alias("avg_fare"),
                    F.avg("trip_distance").alias("avg_distance"),
                    F.avg("airport_fee").alias("avg_airport_fee")))
    airports = zones.where(F.col("service_zone") == "Airports").select(
        F.col("LocationID").cast("long").alias("location_id"))
    return per_zone.join(airports, on="location_id", how="left_semi").select(
        "role", "location_id", "trips", "avg_fare", "avg_distance", "avg_airport_fee")


# ---------------------------------------------------------------- boroughs

def _per_borough(silver: DataFrame, zones: DataFrame, keys: list[str],
                 aggs: list[Column], borough: str = "pickup_borough",
                 id_col: str = "pickup_location_id") -> DataFrame:
    """Aggregate by zone id (and ``keys``), then attach the borough by a left join."""
    per_id = silver.groupBy(*keys, id_col).agg(*aggs)
    names = _zone_names(zones, id_col, **{borough: "Borough"})
    return per_id.join(names, on=id_col, how="left")


def borough_pair_flows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance between pickup and dropoff boroughs."""
    pairs = silver.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips(), exact_sum("total_amount").alias("rev"),
        F.sum("trip_distance").alias("dist"), F.count("trip_distance").alias("ndist"))
    pu = _zone_names(zones, "pickup_location_id", pickup_borough="Borough")
    do = _zone_names(zones, "dropoff_location_id", dropoff_borough="Borough")
    named = pairs.join(pu, "pickup_location_id", "left").join(do, "dropoff_location_id", "left")
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("rev").cast("decimal(18,2)").alias("revenue"),
        (F.sum("dist") / F.sum("ndist")).alias("avg_distance"))


def borough_revenue_by_month(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips and revenue by pickup borough."""
    per = _per_borough(silver, zones, ["year_month"], [_trips(), _revenue("rev")])
    return per.groupBy("year_month", "pickup_borough").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("rev").cast("decimal(18,2)").alias("revenue"))


def tip_rate_by_pickup_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean card tip percentage by pickup borough (card trips with a tip value)."""
    card = silver.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    per = _per_borough(card, zones, [], [
        _trips(), F.sum(100 * F.col("tip_amount") / F.col("fare_amount")).alias("pct")])
    return per.groupBy("pickup_borough").agg(
        F.sum("trips").cast("long").alias("trips"),
        (F.sum("pct") / F.sum("trips")).alias("avg_tip_pct"))


def fare_per_mile_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Fare per mile (a ratio of sums) and mean fare by pickup borough."""
    per = _per_borough(silver, zones, [], [
        _trips(), F.sum("fare_amount").alias("fare"), F.sum("trip_distance").alias("dist")])
    return per.groupBy("pickup_borough").agg(
        F.sum("trips").cast("long").alias("trips"),
        (F.sum("fare") / F.sum("dist")).alias("fare_per_mile"),
        (F.sum("fare") / F.sum("trips")).alias("avg_fare"))


# ---------------------------------------------------------------- time

def tip_rate_by_hour(silver: DataFrame) -> DataFrame:
    """Card trips per pickup hour and their mean tip as a percentage of fare.

    A mean of per-trip ratios, not a ratio of sums; a NULL tip is left out of
    the mean but the trip still counts.
    """
    card = silver.where(F.col("payment_type") == 1)
    return card.groupBy("pickup_hour").agg(
        _trips(), F.avg(100 * F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_pct"))


def cash_share_by_hour(silver: DataFrame) -> DataFrame:
    """Card and cash trips per pickup hour and the cash share."""
    return silver.groupBy("pickup_hour").agg(
        _trips(), F.count_if(F.col("payment_type") == 1).alias("card_trips"),
        F.count_if(F.col("payment_type") == 2).alias("cash_trips"),
    ).withColumn("cash_share", share("cash_trips", "trips"))


def mean_speed_by_hour(silver: DataFrame) -> DataFrame:
    """Mean speed (miles per hour) of trips longer than zero minutes, per pickup hour."""
    moving = silver.where(F.col("trip_duration_minutes") > 0)
    return moving.groupBy("pickup_hour").agg(
        _trips(),
        F.avg(F.col("trip_distance") / (F.col("trip_duration_minutes") / 60.0)).alias("avg_mph"))


def weekday_hour_heatmap(silver: DataFrame) -> DataFrame:
    """Trips and mean fare by pickup weekday (Sunday 0) and hour."""
    return silver.groupBy(day_of_week_sun0("pickup_datetime").alias("day_of_week"),
                          "pickup_hour").agg(_trips(), F.avg("fare_amount").alias("avg_fare"))


def weekend_vs_weekday(silver: DataFrame) -> DataFrame:
    """Mean fare and mean duration of weekend (Saturday, Sunday) and weekday trips."""
    return silver.groupBy(is_weekend("pickup_datetime").alias("is_weekend")).agg(
        _trips(), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"))


def daily_trips_revenue(silver: DataFrame) -> DataFrame:
    """Trips, revenue, mean fare and mean distance per pickup date."""
    return silver.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        _trips(), _revenue(), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"))


def duration_distribution(silver: DataFrame, width: int = 5, cap: int = 120) -> DataFrame:
    """Histogram of durations in ``width``-minute buckets; ``cap`` and above share one."""
    d = F.col("trip_duration_minutes")
    bucket = F.least(F.floor(d / width) * width, F.lit(cap)).cast("long")
    per = silver.groupBy(bucket.alias("bucket_start_minutes")).agg(_trips())
    return per.withColumn("trip_share",
                          F.col("trips") / F.sum("trips").over(_whole()))


def zero_minute_trips(silver: DataFrame) -> DataFrame:
    """Per month, trips whose duration is 0 minutes and their share."""
    return silver.groupBy("year_month").agg(
        _trips(), F.count_if(F.col("trip_duration_minutes") == 0).alias("zero_minute_trips"),
    ).withColumn("zero_minute_share", share("zero_minute_trips", "trips"))


# ---------------------------------------------------------------- months

def monthly_trend(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and revenue per month."""
    return silver.groupBy("year_month").agg(
        _trips(), F.avg("fare_amount").alias("avg_fare"), _revenue())


def month_over_month_growth(silver: DataFrame) -> DataFrame:
    """Monthly trips and revenue with percentage change against the previous month present.

    The window runs over the monthly totals (one row per month), never over trips.
    """
    per = silver.groupBy("year_month").agg(_trips(), _revenue())
    w = Window.orderBy("year_month")
    prev_t, prev_r = F.lag("trips").over(w), F.lag("revenue").over(w)
    return per.select(
        "year_month", "trips", "revenue",
        F.when(prev_t != 0, 100 * (F.col("trips") - prev_t) / prev_t).alias("trips_change_pct"),
        F.when(prev_r != 0, 100 * (F.col("revenue").cast("double") - prev_r.cast("double"))
               / prev_r.cast("double")).alias("revenue_change_pct"))


def vendor_monthly_share(silver: DataFrame) -> DataFrame:
    """Each vendor's monthly trips, share of the month's trips and revenue."""
    per = silver.groupBy("year_month", "vendor_id").agg(_trips(), _revenue())
    month_total = F.sum("trips").over(Window.partitionBy("year_month"))
    return per.select("year_month", "vendor_id", "trips",
                      (F.col("trips") / month_total).alias("trip_share"), "revenue")


def revenue_components_by_month(silver: DataFrame) -> DataFrame:
    """Monthly exact totals of each money column (0 when all are NULL)."""
    order = [c for c in MONEY_COLUMNS if c != "total_amount"] + ["total_amount"]
    sums = [exact_sum(c, zero_if_empty=True).alias(f"sum_{c}") for c in order]
    out = silver.groupBy("year_month").agg(_trips(), *sums)
    cols = ["year_month", "trips"] + [f"sum_{c}" for c in [
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]]
    return out.select(*cols)


def payment_mix_by_month(silver: DataFrame, payment_seed: DataFrame) -> DataFrame:
    """Monthly trips and shares per payment code, named from the payment seed."""
    per = silver.groupBy("year_month", "payment_type").agg(_trips())
    per = per.withColumn("trip_share",
                         F.col("trips") / F.sum("trips").over(Window.partitionBy("year_month")))
    named = per.join(payment_seed.select("payment_type", "payment_type_name"),
                     on="payment_type", how="left")
    return named.select("year_month", "payment_type", "payment_type_name", "trips", "trip_share")


def unknown_vendor_trips(silver: DataFrame, vendor_seed: DataFrame) -> DataFrame:
    """Monthly trips and revenue of vendors the vendor seed does not list (NULL included)."""
    per = silver.groupBy("year_month", "vendor_id").agg(_trips(), _revenue())
    return per.join(vendor_seed.select("vendor_id"), on="vendor_id", how="left_anti").select(
        "year_month", "vendor_id", "trips", "revenue")


# ---------------------------------------------------------------- vendors, payments

def revenue_by_vendor(silver: DataFrame, vendor_seed: DataFrame) -> DataFrame:
    """Trips and revenue per (non-NULL) vendor, named from the seed or ``Unknown``."""
    per = (silver.where(F.col("vendor_id").isNotNull())
           .groupBy("vendor_id").agg(_trips(), _revenue()))
    named = per.join(vendor_seed.select("vendor_id", "vendor_name"), "vendor_id", "left")
    return named.select("vendor_id", F.coalesce("vendor_name", F.lit("Unknown")).alias(
        "vendor_name"), "trips", "revenue")


def revenue_by_payment_type(silver: DataFrame, payment_seed: DataFrame) -> DataFrame:
    """Trips, revenue and mean tip per payment code, named from the payment seed."""
    per = silver.groupBy("payment_type").agg(
        _trips(), _revenue(), F.avg("tip_amount").alias("avg_tip"))
    named = per.join(payment_seed.select("payment_type", "payment_type_name"),
                     "payment_type", "left")
    return named.select("payment_type", "payment_type_name", "trips", "revenue", "avg_tip")


# ---------------------------------------------------------------- distributions

def distance_bands(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean card tip rate per distance band."""
    d = F.col("trip_distance")
    band = (F.when(d < 1, "0-1").when(d < 2, "1-2").when(d < 5, "2-5")
            .when(d < 10, "5-10").when(d < 20, "10-20").otherwise("20-100"))
    card_pct = F.when((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull(),
                      100 * F.col("tip_amount") / F.col("fare_amount"))
    return silver.groupBy(band.alias("band")).agg(
        _trips(), F.avg("fare_amount").alias("avg_fare"),
        F.avg(card_pct).alias("card_avg_tip_pct"))


def passenger_count_distribution(silver: DataFrame) -> DataFrame:
    """Trips, share and mean fare per recorded passenger count (NULL and 0 included)."""
    per = silver.groupBy("passenger_count").agg(_trips(), F.avg("fare_amount").alias("avg_fare"))
    return per.select("passenger_count", "trips",
                      (F.col("trips") / F.sum("trips").over(_whole())).alias("trip_share"),
                      "avg_fare")


def flat_fare_deviations(silver: DataFrame, ratecode: float = 2.0) -> DataFrame:
    """Per month, flat-rate trips whose fare differs from the month's usual flat fare.

    The usual fare is the most common ``fare_amount`` among the month's trips
    with that rate code (the smallest on ties).  Trips are first counted per
    (month, fare), so the window that picks the usual fare sees one row per
    distinct fare, not one per trip.
    """
    flat = silver.where(F.col("ratecode_id") == ratecode)
    per_fare = flat.groupBy("year_month", "fare_amount").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("total_amount").alias("rev"))
    w = Window.partitionBy("year_month").orderBy(F.desc("n"), F.asc("fare_amount"))
    usual = (per_fare.withColumn("_r", F.row_number().over(w)).where("_r = 1")
             .select("year_month", F.col("fare_amount").alias("usual_fare")))
    off = F.col("fare_amount") != F.col("usual_fare")
    out = per_fare.join(usual, "year_month").groupBy("year_month", "usual_fare").agg(
        F.sum("n").cast("long").alias("flat_trips"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).cast("long").alias(
            "deviating_trips"),
        F.coalesce(F.sum(F.when(off, F.col("rev"))), F.lit(0)).cast("decimal(18,2)").alias(
            "deviating_revenue"))
    return out.select("year_month", "usual_fare", "flat_trips", "deviating_trips",
                      share("deviating_trips", "flat_trips").alias("deviating_share"),
                      "deviating_revenue")


# ---------------------------------------------------------------- keys

def trip_key_collisions(valid_bronze: DataFrame) -> DataFrame:
    """Trip keys held by two or more valid trips, with how many distinct source rows.

    Keys are counted first (a shuffle of 16-byte keys and counts only); the
    full rows are then fetched for the colliding keys alone and counted per
    distinct value, so repeats of one row collapse on the map side.
    """
    keyed = valid_bronze.withColumn("trip_key", surrogate_key(
        F.col("VendorID"), timestamp_text("tpep_pickup_datetime"),
        timestamp_text("tpep_dropoff_datetime"), F.col("PULocationID"), F.col("DOLocationID")))
    shared = keyed.groupBy("trip_key").agg(F.count(F.lit(1)).alias("rows")).where("rows >= 2")
    # once they are stored, Spark knows how many there are: normally few enough to
    # send to the scan, so that the trips stay where they are
    rows = keyed.join(stored(shared.select("trip_key"), "shared-trip-keys"), "trip_key", "left_semi")
    per_value = rows.groupBy("trip_key", *BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("trip_key").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))



def dashboard_totals(trips: DataFrame) -> DataFrame:
    """Totals of the dashboard's trips on twelve levels: by month, borough and zone, and vendor.

    Trips are summed once, per finest combination; all levels come from those few
    rows.  ``level`` names a level's columns, as NULL is also a value of its own.
    """
    finest = ["year_month", "pickup_borough", "pickup_zone", "vendor_name"]
    parts = trips.groupBy(*finest).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount", zero_if_empty=True).alias("revenue"),
        F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("with_fare"),
        F.sum("trip_duration_minutes").alias("minutes"), F.count("trip_duration_minutes").alias("timed"))
    levels = [month + place + vendor for month in (["year_month"], [])
              for place in (["pickup_borough", "pickup_zone"], ["pickup_borough"], [])
              for vendor in (["vendor_name"], [])]
    level = F.filter(F.array(*[F.when(F.grouping(name) == 0, F.lit(name)) for name in finest]),
                     lambda name: name.isNotNull())
    totals = parts.groupingSets(levels, *finest).agg(
        level.alias("level"), F.sum("trips").alias("trips"),
        exact_sum("revenue", zero_if_empty=True).alias("revenue"),
        share(F.sum("fares"), F.sum("with_fare")).alias("mean_fare"),
        share(F.sum("minutes"), F.sum("timed")).alias("mean_minutes"))
    return totals.select("level", *finest, "trips", "revenue", "mean_fare", "mean_minutes")
