"""Calendar rules do not depend on the session time zone."""

from pyspark.sql import functions as F

from tripmart.functions import day_of_week_sun0, in_month, minutes_crossed, month_text


def test_minutes_across_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2024-03-10 02:30:30", "2024-03-10 03:10:10"),
             ("2023-12-31 23:59:59", "2024-01-01 00:00:01"),
             ("2023-01-07 10:00:01", "2023-01-07 10:00:59")], "a string, b string"
        ).select(F.col("a").cast("timestamp_ntz").alias("a"),
                 F.col("b").cast("timestamp_ntz").alias("b"))
        got = [r[0] for r in df.select(minutes_crossed("a", "b")).collect()]
        assert got == [40, 1, 0]
        assert [r[0] for r in df.select(day_of_week_sun0("a")).collect()] == [0, 0, 6]
        inside = df.select(in_month("a", F.lit("2024-03")), month_text("a")).collect()
        assert [tuple(r) for r in inside] == [(True, "2024-03"), (False, "2023-12"),
                                             (False, "2023-01")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
