"""Properties checked on generated inputs: repeatable monthly slot writes
and 30-day bitmaps, each against a plain Python model."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimfold.functions.bits import active_within, datelist_int
from dimfold.operators import reduced

loads = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=8)


def _array(values):
    if values is None:
        return F.lit(None).cast("array<bigint>")
    return F.array(*[F.lit(v) for v in values]).cast("array<bigint>")


@settings(max_examples=10, deadline=None)
@given(loads)
def test_slot_writes_keep_the_last_load_of_each_day(spark, sequence):
    got = None
    for day, value in sequence:
        # each load reads the month row the previous load left, as daily loads do
        got = spark.range(1).select(
            reduced.slot_write(_array(got), day, F.lit(value), "bigint")).first()[0]
    expected = [0] * max(d for d, _ in sequence)
    for day, value in sequence:
        expected[day - 1] = value
    assert got == expected


AS_OF = dt.date(2023, 1, 31)
dates = st.lists(st.integers(-5, 40).map(lambda k: AS_OF - dt.timedelta(days=k)), max_size=20)


@settings(max_examples=10, deadline=None)
@given(dates)
def test_bitmap_counts_active_days_in_window(spark, active):
    df = spark.createDataFrame([(active,)], "d array<date>")
    bits = datelist_int(F.col("d"), F.lit(AS_OF))
    row = df.select(bits.alias("n"), F.bit_count(bits).alias("c"),
                    active_within(bits, 7).alias("w")).first()
    ages = {(AS_OF - d).days for d in active}
    in_window = {a for a in ages if 0 <= a < 30}
    assert row.c == len(in_window)
    assert row.n == sum(1 << (29 - a) for a in in_window)
    assert row.w == any(a < 7 for a in in_window)
