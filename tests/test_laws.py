"""Identities that must hold between queries, on a mid-size table set."""

import os

import pytest
from pyspark.sql import functions as F

from goldsmith.plans import jobs


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_balance_states_partition_the_invoices(spark, mid_dir):
    r = jobs.invoice_financial(spark, mid_dir).agg(
        F.count_if("is_balanced").alias("b"), F.count_if("is_outstanding").alias("o"),
        F.count_if("is_overpaid").alias("p"), F.count("invoice_total").alias("n"),
    ).first()
    assert r["b"] + r["o"] + r["p"] == r["n"]


def test_itemless_and_strict_mismatches_make_the_alerts(spark, mid_dir):
    q = {r["indicator"]: r["affected_rows"] for r in jobs.quality_indicators(spark, mid_dir).collect()}
    assert q["invoices_without_items"] + q["strict_item_mismatches"] == q["item_quality_alerts"]


def test_repair_accounts_for_every_inversion(spark, mid_dir):
    for r in jobs.date_repair_audit(spark, mid_dir).collect():
        assert r["source_inverted"] == r["flagged_invalid"] + r["silver_inverted"]


def test_header_reconciliation_covers_every_invoice_with_a_total(spark, mid_dir):
    r = jobs.reconcile_header_lines(spark, mid_dir).first()
    with_total = spark.read.parquet(f"{mid_dir}/invoices.parquet").filter("total IS NOT NULL").count()
    assert r["mismatches"] + r["matches"] == with_total


def test_orphan_rows_add_up_to_the_foreign_key_check(spark, mid_dir):
    listed = {(r["child_table"], r["child_column"]): r["count"]
              for r in jobs.orphan_rows(spark, mid_dir).groupBy("child_table", "child_column").count().collect()}
    for r in jobs.check_foreign_key(spark, mid_dir).collect():
        assert listed.get((r["child_table"], r["child_column"]), 0) == r["orphan_rows"]


def test_rollup_levels_add_up(spark, mid_dir):
    rows = jobs.department_course_matrix(spark, mid_dir).collect()
    total = [r["enrollments"] for r in rows if r["level"] == "total"]
    departments = {r["department"]: r["enrollments"] for r in rows if r["level"] == "department"}
    courses = {}
    for r in rows:
        if r["level"] == "course":
            courses[r["department"]] = courses.get(r["department"], 0) + r["enrollments"]
    assert len(total) == 1 and sum(departments.values()) == total[0]
    assert courses == departments


def test_email_collisions_count_rows_and_addresses(spark, mid_dir):
    rows = jobs.natural_key_collisions(spark, mid_dir).collect()
    for r in rows:
        assert r["email_rows"] == sum(1 for x in rows if x["email"] == r["email"])
