"""Checks pass on clean rows and fail on planted bad rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from goldsmith.operators import quality as q
from goldsmith.operators.clean import repair_date_order
from goldsmith.operators.joins import orphan_rows, unique_lookup
from goldsmith.operators.profile import column_profile, column_profile_approx, duplicate_rows
from goldsmith.operators.rank import top_k_ranked
from goldsmith.functions.expr import parse_time
from goldsmith.plans import quality
from goldsmith.plans.profiles import natural_key_collisions
from goldsmith.plans.silver import SilverSource, silver_from_raw
from goldsmith.sources.catalog import TABLES
from goldsmith.sources.tables import RawSource


def layers(spark, **tables):
    """Silver over the given rows (made up for the test); tables not named are empty."""
    return SilverSource(lambda name: spark.createDataFrame(tables.get(name, []), TABLES[name].schema))


def reported(df, column, name, table=None):
    rows = [r for r in df.collect() if r[column] == name and table in (None, r[0])]
    assert len(rows) == 1
    return rows[0]


def test_primary_key_counts_nulls_and_extra_rows(spark):
    keys = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k bigint")
    clean = spark.createDataFrame([(1,), (2,)], "k bigint")
    report = {r["table_name"]: tuple(r)[2:] for r in q.primary_key_reports({"t": (keys, "k"), "u": (clean, "k")}).collect()}
    assert report == {"t": (5, 2, 3, False), "u": (2, 0, 0, True)}


def test_foreign_key_nulls_are_orphans_unless_allowed(spark):
    found = layers(spark, students=[{"student_id": 1}], courses=[{"course_id": 5}],
                   enrollments=[{"enrollment_id": i, "student_id": s, "course_id": 5} for i, s in enumerate([1, 9, 9, None])],
                   activities=[{"activity_id": 1, "opportunity_id": None}, {"activity_id": 2, "opportunity_id": 3}])
    report = {(r["child_table"], r["child_column"]): r["orphan_rows"] for r in quality.check_foreign_key(found).collect()}
    assert len(report) == 10 and {k: v for k, v in report.items() if v} == {
        ("enrollments", "student_id"): 3, ("activities", "opportunity_id"): 1}
    child = spark.createDataFrame([(10, 1), (11, 9), (12, None)], "id bigint, ref bigint")
    assert sorted(r["id"] for r in orphan_rows(child, "ref", spark.createDataFrame([(1,)], "k bigint"), "k").collect()) == [11, 12]


def test_range_fails_on_null_and_domain_passes_it(spark):
    found = layers(spark, invoices=[{"invoice_id": i, "total": t, "status": s} for i, (t, s) in enumerate(
        [(5.0, "paid"), (None, None), (-1.0, "Paid"), (0.0, "paid "), (1.0, "Paid")])])
    assert reported(quality.check_numeric_range(found), "column_name", "total")["invalid_rows"] == 2
    status = reported(quality.check_allowed_values(found), "column_name", "status", "invoices")
    assert (status["invalid_rows"], status["invalid_values"], status["is_valid"]) == (3, ["Paid", "paid "], False)
    currency = reported(quality.check_allowed_values(found), "column_name", "currency")
    assert (currency["invalid_rows"], currency["invalid_values"], currency["is_valid"]) == (0, [], True)


def test_date_parsing_counts_unparseable_texts(spark):
    found = layers(spark, payments=[{"payment_id": i, "paid_at": d} for i, d in enumerate(["2024-01-01", "2024-02-30", None])])
    r = reported(quality.check_date_parsing(found), "column_name", "paid_at")
    assert (r["non_null_values"], r["invalid_rows"]) == (2, 1)


def test_row_report_lists_every_broken_rule(spark):
    item = {"invoice_item_id": 1, "invoice_id": 7, "product_id": 3, "quantity": 2, "unit_price": 1.0, "line_total": 2.0}
    found = layers(
        spark, products=[{"product_id": 3, "monthly_price": 1.0}], customers=[{"customer_id": 4}],
        invoices=[{"invoice_id": 7, "customer_id": 4, "issued_at": "2024-02-02", "due_at": "2024-02-01", "total": 1.0, "status": "odd"}],
        invoice_items=[item, {**item, "invoice_item_id": 2, "quantity": 0}, {**item, "invoice_item_id": 3, "invoice_id": 8, "product_id": None}],
        payments=[{"payment_id": 5, "invoice_id": 7, "amount": 1.0, "paid_at": "soon"}] * 2)
    assert {tuple(r)[:3]: r["broken_rules"] for r in quality.row_quality_report(found).collect()} == {
        ("invoices", 7, 1): ["check_allowed_values:status", "check_date_order:due_at"],
        ("invoice_items", 2, 1): ["check_line_totals:line_total", "check_numeric_range:quantity"],
        ("invoice_items", 3, 1): ["check_foreign_key:invoice_id", "check_foreign_key:product_id"],
        ("payments", 5, 2): ["check_date_parsing:paid_at", "check_primary_key:payment_id"]}


def test_row_report_agrees_with_the_checks(spark, odd_dir):
    found = silver_from_raw(spark, odd_dir)
    listed = {(r["table_name"], r["rule"]): r["n"] for r in quality.row_quality_report(found).select(
        "table_name", "source_rows", F.explode("broken_rules").alias("rule")).groupBy("table_name", "rule").agg(
        F.sum("source_rows").alias("n")).collect() if not r["rule"].startswith("check_primary_key")}
    gate = quality.quality_gate_report(found).filter("severity = 'blocking' AND failed_rows > 0").collect()
    expected = {(r["table_name"], f"{r['rule']}:{r['column_name'] or 'line_total'}"): r["failed_rows"]
                for r in gate if r["rule"] not in ("check_primary_key", "reconcile_row_counts")}
    assert listed == expected and expected


def test_repair_nulls_earlier_day_and_keeps_same_day_inversion(spark):
    rows = [("2024-03-10 00:00:00", "2024-03-09 00:00:00"),  # one day earlier
            ("2024-03-10 10:00:00", "2024-03-10 00:00:00"),  # same day, earlier hour
            ("2024-03-10 00:00:00", None)]
    df = spark.createDataFrame(rows, "s string, e string").select(parse_time("s").alias("s"), parse_time("e").alias("e"))
    repaired = repair_date_order(df, "s", "e", "ok").collect()
    assert [(r["e"], r["ok"]) for r in repaired] == [
        (None, False), (dt.datetime(2024, 3, 10), True), (None, True),
    ]
    same_day = {"subscription_id": 1, "start_date": rows[1][0], "end_date": rows[1][1]}
    order = quality.check_date_order(layers(spark, subscriptions=[same_day, {**same_day, "subscription_id": 2, "end_date": rows[0][1]}]))
    assert reported(order, "end_column", "end_date")["invalid_rows"] == 1


def test_line_totals_use_exact_arithmetic(spark):
    df = spark.createDataFrame([(3, 0.1, 0.3), (2, 1.005, 2.03), (1, 5.0, None), (2, 2.0, 4.01)],
                               "quantity bigint, unit_price double, line_total double")
    r = q.line_total_report(df, "items", "quantity", "unit_price", "line_total", 0.01).first()
    assert r["rows"] == 4 and r["invalid_rows"] == 1
    assert r["max_difference"] == pytest.approx(0.02)


def test_unique_lookup_fails_instead_of_duplicating(spark):
    right = spark.createDataFrame([(1, 100), (1, 101), (2, 200)], "k bigint, v bigint")
    left = spark.createDataFrame([(1,), (2,)], "k bigint")
    guarded = left.join(unique_lookup(right, "k", ["v"], "test lookup"), "k", "left")
    with pytest.raises(PySparkException):
        guarded.collect()
    ok = left.join(unique_lookup(right.filter(F.col("v") != 101), "k", ["v"], "test lookup"), "k", "left")
    assert sorted(tuple(r) for r in ok.collect()) == [(1, 100), (2, 200)]


def test_duplicate_rows_count_extra_copies_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a bigint, b string")
    r = duplicate_rows(df, "t").first()
    assert (r["rows"], r["duplicate_rows"]) == (4, 2)


def test_column_profile_is_byte_exact(spark):
    df = spark.createDataFrame([("Ana",), ("ana",), ("Ana ",), (None,), ("Ana",)], "name string")
    r = column_profile({"t": df}).first()
    assert (r["row_count"], r["null_count"], r["distinct_count"], r["data_type"]) == (5, 1, 3, "string")


def test_approximate_profile_stays_within_tolerance(spark):
    import os
    raw = RawSource(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    tables = {t: raw[t] for t in ("invoice_items", "customers", "activities")}
    exact = {(r["table_name"], r["column_name"]): r["distinct_count"] for r in column_profile(tables).collect()}
    for r in column_profile_approx(tables).collect():
        e = exact[(r["table_name"], r["column_name"])]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e + 2, (r, e)


def test_email_collisions_list_every_sharing_row(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([(1, "a@x.test"), (2, "a@x.test"), (3, "A@x.test"), (4, None), (5, None)],
                               "customer_id bigint, email string")
    rows = sorted(tuple(r) for r in natural_key_collisions(df).collect())
    assert rows == [(1, "a@x.test", 2), (2, "a@x.test", 2)]


def test_top_k_ranks_with_ties_broken_by_key(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 5.0), (4, 1.0)], "id bigint, v double")
    top = top_k_ranked(df, 3, [F.col("v").desc(), F.col("id")], [-F.col("v"), F.col("id")])
    assert [tuple(r) for r in top.collect()] == [(1, 2, 7.0), (2, 1, 5.0), (3, 3, 5.0)]


def test_lookup_join_keeps_left_rows_and_refuses_repeats(spark):
    from goldsmith.operators.joins import lookup_join, one_to_one_join
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d")], "k bigint, l string")
    right = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, v bigint")
    rows = sorted(tuple(r) for r in lookup_join(left, right, "k", "test").select("l", "v").collect())
    assert rows == [("a", 10), ("b", 20), ("c", None), ("d", None)]
    assert sorted(tuple(r) for r in one_to_one_join(left, right, "k", "test").select("l", "v").collect()) == rows
    repeated_left = left.unionByName(spark.createDataFrame([(1, "e")], "k bigint, l string"))
    with pytest.raises(PySparkException):
        one_to_one_join(repeated_left, right, "k", "test").collect()
    repeated_right = right.unionByName(spark.createDataFrame([(2, 21)], "k bigint, v bigint"))
    with pytest.raises(PySparkException):
        lookup_join(left, repeated_right, "k", "test").collect()


def test_fingerprints_keep_rows_apart(spark):
    rows = [(None, "a", 0.0), ("a", None, -0.0), ("a", None, 0.0), ("ab", "c", None), ("a", "bc", None), (None, None, None), (None, None, None), ("", None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    assert duplicate_rows(df, "t").first().asDict() == {"table_name": "t", "rows": 8, "duplicate_rows": 2}
    profile = {r["column_name"]: (r["null_count"], r["distinct_count"]) for r in column_profile({"t": df}).collect()}
    assert profile == {"x": (3, 3), "y": (5, 3), "z": (5, 1)}
