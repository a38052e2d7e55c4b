"""Column helpers on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from goldsmith.functions.expr import clamp_at_zero, full_name, parse_time, ratio, round2, whole_days


def test_round2_halves_to_even_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.675,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [0.12, 1.0, 2.68, 0.0]
    assert str(got[3]) == "0.0"  # no negative zero


def test_parse_time_accepts_only_real_iso_times(spark):
    texts = ["2024-01-01", "2024-02-30", None, "2024-01-01T10:00:00", "2024-01-01 10:00:00",
             "2024-01-01 24:00:00", "31/12/2023", "", "2024-1-1", "2024-01-01 10:00", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [
        dt.datetime(2024, 1, 1), None, None, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10),
        None, None, None, None, None, dt.datetime(2024, 2, 29),
    ]
    assert df.select(parse_time("s")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_whole_days_rounds_down(spark):
    df = spark.createDataFrame(
        [("2024-01-01 23:00:00", "2024-01-02 01:00:00"), ("2024-01-01 23:00:00", "2024-01-01 01:00:00"),
         ("2024-01-01 00:00:00", "2024-03-01 00:00:00"), (None, "2024-01-01 00:00:00")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(whole_days(parse_time("a"), parse_time("b"))).collect()]
    assert got == [0, -1, 60, None]


def test_ratio_is_zero_without_a_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "a bigint, b bigint")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.0, 0.0, 0.25]


def test_clamp_and_concatenation_keep_nulls(spark):
    df = spark.createDataFrame([(-2.5, "Ana", None), (None, "Ana", "Ruiz"), (3.0, None, "Ruiz")],
                               "x double, f string, l string")
    rows = df.select(clamp_at_zero("x"), full_name("f", "l")).collect()
    assert [tuple(r) for r in rows] == [(0.0, None), (None, "Ana Ruiz"), (3.0, None)]


def test_exact_sums_do_not_depend_on_partitioning(spark):
    from goldsmith.functions.expr import exact_sum0
    values = [(0.1,), (0.2,), (0.3,)] * 1000
    a = spark.createDataFrame(values, "v double").repartition(1).agg(exact_sum0("v")).first()[0]
    b = spark.createDataFrame(values, "v double").repartition(7).agg(exact_sum0("v")).first()[0]
    assert a == b == 600.0
    assert spark.range(0).agg(exact_sum0(F.col("id").cast("double"))).first()[0] == 0.0
