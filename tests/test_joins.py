"""Join helpers: dimension joins, distinct values."""

from pyspark.sql import functions as F

from tripmart.operators.joins import distinct_values, join_dimension, profile_rows
from tripmart.operators.modelling import label_with_default, union_values


def test_dimension_join_and_defaults(spark):
    fact = spark.createDataFrame([(1, 10.0), (2, 5.0), (7, 1.0), (None, 2.0)],
                                 "vendor_id long, fare double")
    dim = spark.createDataFrame([(1, "One"), (2, "Two")], "id long, name string")
    inner = join_dimension(fact, dim, "vendor_id", "id")
    assert sorted(r.vendor_id for r in inner.collect()) == [1, 2]
    keys = distinct_values(fact, ["vendor_id"])
    named = {r.vendor_id: r.name for r in label_with_default(
        keys, dim.withColumnRenamed("id", "vendor_id"), "vendor_id", "name").collect()}
    assert named == {1: "One", 2: "Two", 7: "Unknown", None: "Unknown"}
    assert profile_rows(fact).first().rows == 4


def test_union_values_deduplicates_across_columns(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 3), (None, 1)], "a long, b long")
    vals = sorted((r.v for r in union_values(df, ["a", "b"], "v").collect()),
                  key=lambda x: (x is None, x))
    assert vals == [1, 2, 3, None]
    assert union_values(df, ["a", "b"], "v").where(F.col("v").isNull()).count() == 1
