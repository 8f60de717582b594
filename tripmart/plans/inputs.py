"""The delivered inputs of one folder, read lazily and conformed by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import bronze_view, silver_from_raw
from tripmart.session import configure
from tripmart.sources import inputs as src
from tripmart.sources.bronze import month_file


@dataclass
class TripInputs:
    """Raw trip records, the re-delivered month, the zone list and the two seeds."""
    spark: SparkSession
    root: str

    def __post_init__(self):
        configure(self.spark)

    def raw(self) -> DataFrame:
        return src.read_trip_records(self.spark, self.root, "yellow_trips")

    def month(self, month: str) -> DataFrame:
        """The raw records delivered for one month."""
        return month_file(self.raw(), month)

    def reissue(self) -> DataFrame:
        return src.read_trip_records(self.spark, self.root, "yellow_trips_reissue")

    def raw_as_delivered(self, name: str = "yellow_trips") -> DataFrame:
        return src.read_table(self.spark, self.root, name)

    def bronze(self) -> DataFrame:
        """Every delivered record as bronze (``year_month = file_month``)."""
        return bronze_view(self.raw())

    def silver(self) -> DataFrame:
        return silver_from_raw(self.raw())

    def zones(self) -> DataFrame:
        return src.read_zone_lookup(self.spark, self.root)

    def vendor_seed(self) -> DataFrame:
        return src.read_vendor_seed(self.spark, self.root)

    def payment_seed(self) -> DataFrame:
        return src.read_payment_seed(self.spark, self.root)


@dataclass
class FileInputs:
    """A folder of delivered files: trips as one Parquet file a month, lookups as CSV.

    ``yellow_tripdata_<YYYY-MM>.parquet``, ``taxi_zone_lookup.csv``, ``vendor_lookup.csv``
    and ``payment_type_lookup.csv``.  A missing file is an error.
    """
    spark: SparkSession
    root: str

    def __post_init__(self):
        configure(self.spark)

    def month(self, month: str) -> DataFrame:
        """The raw records of one month's own file."""
        return src.read_month_file(self.spark, f"{self.root}/yellow_tripdata_{month}.parquet", month)

    def zones(self) -> DataFrame:
        return src.read_zone_csv(self.spark, f"{self.root}/taxi_zone_lookup.csv")

    def vendor_seed(self) -> DataFrame:
        return src.read_seed_csv(self.spark, f"{self.root}/vendor_lookup.csv", "vendor")

    def payment_seed(self) -> DataFrame:
        return src.read_seed_csv(self.spark, f"{self.root}/payment_type_lookup.csv", "payment")
