"""Where the job keeps its tables: bronze, lookups, gold, check history, run markers.

All paths live under one root on the cluster's shared storage.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources import bronze as bronze_io
from tripmart.sources import files

GOLD_TABLES = ("dim_datetime", "dim_location", "dim_vendor", "dim_payment", "fact_trips")


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    # ------------------------------------------------------------ paths
    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze/yellow_trips"

    @property
    def zones_path(self) -> str:
        return f"{self.root}/bronze/zone_lookup"

    @property
    def vendor_seed_path(self) -> str:
        return f"{self.root}/seeds/vendor_lookup"

    @property
    def payment_seed_path(self) -> str:
        return f"{self.root}/seeds/payment_type_lookup"

    @property
    def gate_history_path(self) -> str:
        return f"{self.root}/quality/gate_history"

    @property
    def constraint_results_path(self) -> str:
        return f"{self.root}/quality/constraint_results"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quality/rejected_trips"

    @property
    def value_summaries_path(self) -> str:
        return f"{self.root}/quality/value_summaries"

    @property
    def trip_sets_path(self) -> str:
        return f"{self.root}/quality/trip_sets"

    @property
    def fare_quotes_path(self) -> str:
        return f"{self.root}/gold/fare_quotes"

    def gold_path(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def marker_path(self, month: str, step: str) -> str:
        attempt = files.read_text(self.spark, f"{self.root}/runs/{month}/CURRENT") or "none"
        return f"{self.root}/runs/{month}/{attempt.strip()}/{step}.done"

    # ------------------------------------------------------------ tables
    def bronze(self) -> DataFrame:
        return bronze_io.read_bronze(self.spark, self.bronze_path)

    def zones(self) -> DataFrame:
        return self.spark.read.parquet(self.zones_path)

    def vendor_seed(self) -> DataFrame:
        return self.spark.read.parquet(self.vendor_seed_path)

    def payment_seed(self) -> DataFrame:
        return self.spark.read.parquet(self.payment_seed_path)

    def gold(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.gold_path(name))

    def built_months(self) -> dict[str, list[str]] | None:
        """The months that gold holds, each with the bronze loads it was built from.

        None until a first build has finished: tables that an interrupted build
        left behind do not count.
        """
        text = files.read_text(self.spark, f"{self.root}/gold/BUILT.json")
        return json.loads(text) if text else None

    def record_built(self, months: dict[str, list[str]]) -> None:
        files.write_text(self.spark, f"{self.root}/gold/BUILT.json", json.dumps(months))

    def bronze_loads(self) -> dict[str, list[str]]:
        """Each bronze month with the loads that make it up now."""
        return {month: sorted(loads) for month, loads in
                bronze_io.current_loads(self.spark, self.bronze_path).items()}

    def gate_history(self) -> DataFrame | None:
        if not files.exists(self.spark, self.gate_history_path):
            return None
        return self.spark.read.parquet(self.gate_history_path)

    def latest_verdicts(self) -> DataFrame | None:
        """Each month's verdict from its most recent gate run."""
        hist = self.gate_history()
        if hist is None:
            return None
        runs = hist.groupBy("year_month", "run_id", "run_at").agg(
            F.bool_and("success").alias("passed"))
        latest = runs.groupBy("year_month").agg(
            F.max_by(F.struct("passed", "run_id"), F.struct("run_at", "run_id")).alias("_l"))
        return latest.select("year_month", F.col("_l.passed").alias("passed"))

    def passing_months(self) -> list[str]:
        """Months whose latest gate verdict passed (a short list)."""
        verdicts = self.latest_verdicts()
        if verdicts is None:
            return []
        return sorted(r[0] for r in verdicts.where("passed").select("year_month").collect())

    # ------------------------------------------------------------ markers
    def mark(self, month: str, step: str, note: str = "") -> None:
        files.write_text(self.spark, self.marker_path(month, step), note)

    def marked(self, month: str, step: str) -> str | None:
        return files.read_text(self.spark, self.marker_path(month, step))

    def start_attempt(self, month: str) -> str:
        """Begin a fresh run of ``month``: later markers belong to a new attempt folder."""
        attempt = uuid.uuid4().hex
        files.write_text(self.spark, f"{self.root}/runs/{month}/CURRENT", attempt)
        return attempt
