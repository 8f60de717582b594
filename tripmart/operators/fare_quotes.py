"""Fare quotes before a ride: learned from finished trips, stored, and looked up by route and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE = ("pickup_location_id", "dropoff_location_id")
#: What a quote may rest on, closest first; the last resort is all trips.
LEVELS = {"route_hour": (*ROUTE, "pickup_hour"), "route": ROUTE,
          "pickup": ROUTE[:1], "dropoff": ROUTE[1:], "all": ()}
#: Trips that a level needs before its fares are trusted over those of the next level.
LEAST_TRIPS = 20
#: Shares of the fares below the range, below the quote, and below the range's upper end.
QUANTILES = (0.1, 0.5, 0.9)
QUOTE = ("low_fare", "expected_fare", "high_fare")


def learn_quotes(trips: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """The median fare and the range of the middle 80 % for every group of trips worth quoting.

    One row per group: its level, its zones and hour (null where the level has none), the
    trips behind it, and the quote.  All levels come from one pass whose sketches are
    merged, so a busy route costs one sketch per task.  Groups of fewer than
    ``least_trips`` trips are left out, and so are those that lack a zone of their level.
    """
    keys = LEVELS["route_hour"]
    missing = {level: sum(1 << (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in own)
               for level, own in LEVELS.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for name, bits in missing.items() for x in (bits, name)]),
                         F.col("grouping").cast("int"))
    fares = F.percentile_approx("fare_amount", F.array(*map(F.lit, QUANTILES)), F.lit(1000))
    groups = (trips.where("fare_amount > 0 AND NOT isnan(fare_amount)")
              .groupingSets([[F.col(key) for key in own] for own in LEVELS.values()],
                            *[F.col(key) for key in keys])
              .agg(F.grouping_id().alias("grouping"), F.count(F.lit(1)).alias("trips"),
                   fares.alias("fares")))
    whole = " OR ".join("(" + " AND ".join([f"level = '{name}'", *[f"{key} IS NOT NULL" for key in own]]) + ")"
                        for name, own in LEVELS.items())
    return (groups.select(level.alias("level"), *keys, "trips",
                          *[F.col("fares")[i].alias(name) for i, name in enumerate(QUOTE)])
            .where(whole).where((F.col("trips") >= least_trips) | (F.col("level") == "all")))


def quote_fares(rides: DataFrame, quotes: DataFrame) -> DataFrame:
    """``rides`` with low_fare, expected_fare and high_fare from the closest level of ``quotes``.

    Of a ride only its pickup time and zones are read; unknown or null zones fall back to the
    next level.  The quotes are joined by their size, at most one row per route and hour.
    With no trip learned from, the three columns are null.
    """
    columns = rides.columns
    found = rides.withColumn("pickup_hour", F.hour("pickup_datetime"))
    offers = []
    for name, keys in LEVELS.items():
        own = quotes.where(F.col("level") == name)
        if not keys:
            usual = own.select(*QUOTE).first()
            offers.append(F.struct(*[F.lit(usual[q] if usual else None).cast("double").alias(q)
                                     for q in QUOTE]))
            continue
        own = own.select(*keys, F.struct(*QUOTE).alias(f"by_{name}"))
        found = found.join(own, list(keys), "left")
        offers.append(F.col(f"by_{name}"))
    best = F.coalesce(*offers)
    return found.select(*columns, *[best[q].alias(q) for q in QUOTE])
