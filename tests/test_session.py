"""Settings that bound what one task holds in memory."""

from tripmart.plans.inputs import TripInputs
from tests.conftest import data_dir


def test_a_task_reads_at_most_32_mb_of_a_trip_file(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    TripInputs(spark, data_dir("sf0.01"))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
