"""Queries and helpers checked against straightforward Python versions."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from goldsmith.functions.expr import parse_time, round2, whole_days
from goldsmith.plans import jobs
from goldsmith.sources.catalog import TABLES


def test_source_inventory_matches_the_files(spark, small_dir):
    rows = {r["table_name"]: r for r in jobs.source_inventory(spark, small_dir).collect()}
    total_rows = total_bytes = 0
    for name, table in TABLES.items():
        path = os.path.join(small_dir, f"{name}.parquet")
        files = [os.path.join(path, f) for f in os.listdir(path)] if os.path.isdir(path) else [path]
        n = sum(pq.ParquetFile(f).metadata.num_rows for f in files)
        size = sum(os.path.getsize(f) for f in files)
        r = rows[name]
        assert (r["domain"], r["rows"], r["columns"]) == (table.domain, n, len(table.columns))
        assert math.isclose(r["size_mib"], size / 1048576)
        total_rows += n
        total_bytes += size
    assert rows["all"]["rows"] == total_rows and rows["all"]["domain"] == "total"
    assert math.isclose(rows["all"]["size_mib"], total_bytes / 1048576)


def python_parse(text):
    """The text-time rule written plainly."""
    if text is None or len(text) not in (10, 19):
        return None
    if len(text) == 19 and text[10] not in " T":
        return None
    digits = [0, 1, 2, 3, 5, 6, 8, 9] + ([11, 12, 14, 15, 17, 18] if len(text) == 19 else [])
    if any(not text[i].isdigit() or not text[i].isascii() for i in digits):
        return None
    if text[4] != "-" or text[7] != "-" or (len(text) == 19 and (text[13] != ":" or text[16] != ":")):
        return None
    try:
        day = dt.datetime(int(text[:4]), int(text[5:7]), int(text[8:10]))
        if len(text) == 19:
            return day.replace(hour=int(text[11:13]), minute=int(text[14:16]), second=int(text[17:19]))
        return day
    except ValueError:
        return None


pieces = st.tuples(
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", " ", "T", "x"]), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=40))
def test_parse_time_matches_plain_python(spark, values):
    texts = []
    for y, mo, d, sep, h, mi, s in values:
        date = f"{y:04d}-{mo:02d}-{d:02d}"
        texts.append(date if sep == "" else f"{date}{sep}{h:02d}:{mi:02d}:{s:02d}")
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [python_parse(t) for t in texts]


moments = st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2025, 12, 31))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=30))
def test_whole_days_round_down(spark, pairs):
    pairs = [(a.replace(microsecond=0), b.replace(microsecond=0)) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_days("a", "b")).collect()]
    assert got == [math.floor((b - a).total_seconds() / 86400) for a, b in pairs]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=30))
def test_round2_is_half_even_on_the_scaled_double(spark, cents_times_ten):
    values = [c / 1000 for c in cents_times_ten]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round2("v")).collect()]
    assert got == [round(v * 100) / 100 + 0.0 for v in values]
