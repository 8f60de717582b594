"""Expression rules checked against plain-Python versions on generated values."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import (
    NULL_KEY_TOKEN, day_of_week_sun0, in_month, minutes_crossed, surrogate_key, timestamp_text,
)

STAMPS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)
                      ).map(lambda t: t.replace(microsecond=0))


def _minutes(a, b):
    ta, tb = a.replace(second=0), b.replace(second=0)
    return int((tb - ta).total_seconds() // 60)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(STAMPS, STAMPS, st.one_of(st.none(), st.integers(0, 300))),
                min_size=1, max_size=40))
def test_expressions_match_python(spark, rows):
    schema = T.StructType([T.StructField("a", T.TimestampNTZType()),
                           T.StructField("b", T.TimestampNTZType()),
                           T.StructField("z", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    out = df.select(
        minutes_crossed("a", "b").alias("m"), day_of_week_sun0("a").alias("d"),
        in_month("a", F.date_format("b", "yyyy-MM")).alias("same"),
        timestamp_text("a").alias("text"), surrogate_key("z", timestamp_text("a")).alias("k"),
    ).collect()
    for (a, b, z), r in zip(rows, out):
        assert r.m == _minutes(a, b)
        assert r.d == (a.isoweekday() % 7)
        assert r.same == ((a.year, a.month) == (b.year, b.month))
        assert r.text == a.strftime("%Y-%m-%d %H:%M:%S")
        text = f"{z if z is not None else NULL_KEY_TOKEN}-{a.strftime('%Y-%m-%d %H:%M:%S')}"
        assert r.k == hashlib.md5(text.encode()).hexdigest()
