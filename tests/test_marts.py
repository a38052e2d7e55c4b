"""Marts, aggregates and contracts on small hand-made tables.

Names, emails and amounts below are made up for the tests.
"""

import pytest

from goldsmith.plans import aggregates, contracts, kpis, marts, reconcile
from goldsmith.plans.silver import silver_table
from goldsmith.sources.catalog import LEADS, TABLES


def table(spark, name, rows):
    return silver_table(name, spark.createDataFrame(rows, TABLES[name].schema))


def grades(spark, rows):
    return table(spark, "grades", [(i, e, s, w, "2024-01-01") for i, (e, s, w) in enumerate(rows)])


def test_weighted_grade_counts_null_scores_in_the_divisor(spark):
    g = grades(spark, [(1, 80.0, 0.2), (1, 60.0, 0.2), (2, 80.0, 0.5), (2, None, 0.5), (3, 80.0, 0.0),
                       (4, 90.0, 0.99)])
    got = {r["enrollment_id"]: r for r in aggregates.grade_aggregates(g).collect()}
    assert got[1]["normalized_grade"] == pytest.approx(70.0) and got[1]["weight_sum"] == pytest.approx(0.4)
    assert got[1]["has_invalid_weight_sum"]
    assert got[2]["normalized_grade"] == pytest.approx(40.0) and not got[2]["has_invalid_weight_sum"]
    assert got[3]["normalized_grade"] is None
    assert got[4]["has_invalid_weight_sum"]  # exactly 0.99 is outside the tolerance


def _academic(spark, grade_rows):
    enrollments = table(spark, "enrollments", [(1, 10, 100, 20241, "2024-01-01", "completed"),
                                               (2, 10, 100, 20241, "2024-01-01", "dropped")])
    courses = table(spark, "courses", [(100, "C-100", "Course", 3, "Science", 7)])
    customers = table(spark, "customers", [(50, 10, "A", "B", "a@b.test", "Chile", "2024-01-01", "smb")])
    return marts.academic_performance(enrollments, courses, customers, grades(spark, grade_rows)), enrollments


def test_enrollment_without_grades(spark):
    ap, _ = _academic(spark, [(1, 80.0, 1.0)])
    row = {r["enrollment_id"]: r for r in ap.collect()}[2]
    assert row["assessment_count"] == 0 and row["has_grades"] is False and row["has_invalid_weight_sum"] is False
    assert row["weight_sum"] is None and row["normalized_grade"] is None
    assert row["customer_id"] == 50 and row["course_code"] == "C-100"


def test_academic_contract_fails_on_zero_weight(spark):
    ap, enrollments = _academic(spark, [(1, 80.0, 0.0)])
    c = contracts.contract_academic(ap, enrollments).first()
    assert c["zero_weight_sums"] == 1 and c["is_valid"] is False
    ok_ap, ok_enr = _academic(spark, [(1, 80.0, 1.0)])
    assert contracts.contract_academic(ok_ap, ok_enr).first()["is_valid"] is True


def _invoice(spark, total, paid, status, lines=True):
    invoices = table(spark, "invoices", [(1, 5, "2024-01-01 10:00:00", "2024-01-31", status, "USD", total)])
    items = table(spark, "invoice_items", [(11, 1, 3, 1, total, total)] if lines else [(11, 99, 3, 1, 1.0, 1.0)])
    payments = table(spark, "payments", [(21, 1, paid, "2024-01-05 00:00:00")] if paid is not None else
                     [(21, 99, 1.0, "2024-01-05 00:00:00")])
    customers = table(spark, "customers", [(5, None, "A", "B", "a@b.test", "Peru", "2024-01-01", "smb")])
    return marts.invoice_financial(invoices, items, payments, customers).first(), invoices, items


def test_paid_within_a_cent_is_balanced(spark):
    r, _, _ = _invoice(spark, 100.0, 99.99, "paid")
    assert r["is_balanced"] and r["outstanding_amount"] == pytest.approx(0.01) and not r["is_outstanding"]
    assert r["payment_status_matches_balance"]


def test_overpaid_overdue_invoice(spark):
    r, _, _ = _invoice(spark, 100.0, 120.0, "overdue")
    assert r["overpayment_amount"] == pytest.approx(20.0) and r["is_overpaid"]
    assert not r["payment_status_matches_balance"]


def test_zero_total_without_lines(spark):
    r, invoices, items = _invoice(spark, 0.0, None, "pending", lines=False)
    assert r["invoice_items_match_header"] is False and r["has_invoice_items"] is False
    assert reconcile.reconcile_header_lines(invoices, items).first()["matches"] == 1


def test_null_total_leaves_balance_null(spark):
    r, _, _ = _invoice(spark, None, 10.0, "paid")
    assert r["balance_amount"] is None and r["outstanding_amount"] is None and r["overpayment_amount"] is None
    assert not (r["is_balanced"] or r["is_outstanding"] or r["is_overpaid"])


def test_repeated_payment_counts_once(spark):
    payments = table(spark, "payments", [(1, 7, 10.0, "2024-01-02 00:00:00"), (1, 7, 10.0, "2024-01-02 00:00:00"),
                                         (2, 7, 5.5, "2024-01-03 00:00:00")])
    r = aggregates.payment_aggregates(payments).first()
    assert (r["payment_count"], r["paid_amount"]) == (2, 15.5)


def _opportunities(spark, stage, types):
    opps = table(spark, "opportunities", [(1, 3, "Deal", stage, 10.0, "2024-01-01 00:00:00", "2024-02-01")])
    acts = table(spark, "activities", [(i, None, 1, t, "2024-01-0%d 00:00:00" % (i + 1)) for i, t in enumerate(types)])
    return marts.crm_opportunity(opps, acts), opps


def test_unknown_activity_type_counts_only_in_total(spark):
    mart, opps = _opportunities(spark, "won", ["call", "fax", "Call", "call"])
    r = mart.first()
    assert (r["activity_count"], r["call_activity_count"]) == (4, 2)
    c = contracts.contract_opportunity(mart, opps).first()
    assert c["invalid_activity_type_totals"] == 1 and not c["is_valid"]


def test_null_stage_is_open_and_fails_the_contract(spark):
    mart, opps = _opportunities(spark, None, ["call"])
    r = mart.first()
    assert r["is_open"] and not r["is_closed"]
    c = contracts.contract_opportunity(mart, opps).first()
    assert c["missing_stages"] == 1 and not c["is_valid"]
    assert kpis.opportunity_kpis(mart).first()["win_rate"] == 0.0


def _leads(spark, statuses):
    import datetime as dt
    rows = [(i, "First", "Last", f"l{i}@x.test", "web", s, 50, dt.datetime(2024, 1, 1)) for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, LEADS.schema)


def test_unknown_lead_status_sets_no_flag(spark):
    leads = _leads(spark, ["other", "new"])
    mart = marts.crm_lead(leads)
    r = {x["lead_id"]: x for x in mart.collect()}[0]
    assert not any(r[f] for f in ["is_new", "is_contacted", "is_qualified", "is_converted", "is_lost", "is_open",
                                  "is_closed"])
    c = contracts.contract_lead(mart, leads).first()
    assert c["invalid_status_flag_totals"] == 1 and not c["is_valid"]


def test_funnel_shows_absent_stages_as_zero(spark):
    funnel = kpis.lead_funnel(marts.crm_lead(_leads(spark, ["new", "new", "lost", "Lost"])))
    assert [tuple(r) for r in funnel.orderBy("stage_order").collect()] == [
        (1, "new", 2), (2, "contacted", 0), (3, "qualified", 0), (4, "converted", 0), (5, "lost", 1)]


def test_student_with_customer_but_no_activity(spark):
    students = table(spark, "students", [(10, "Ana", "Ruiz", None, "2000-01-01", "2024-01-01 00:00:00", "Peru")])
    customers = table(spark, "customers", [(5, 10, "A", "B", None, "Peru", "2024-01-01", "smb")])
    empty = lambda name: table(spark, name, [])
    ap = marts.academic_performance(empty("enrollments"), empty("courses"), customers, empty("grades"))
    fin = marts.invoice_financial(empty("invoices"), empty("invoice_items"), empty("payments"), customers)
    sub = marts.subscription_portfolio(empty("subscriptions"), empty("products"), customers)
    r = marts.student_360(students, customers, ap, fin, sub).first()
    assert r["customer_id"] == 5
    assert all(r[c] == 0 for c in marts.STUDENT_360_COUNTS)
    assert r["average_normalized_grade"] is None and r["average_subscription_duration_days"] is None
    assert not any(r[f] for f in marts.STUDENT_360_FLAGS)


def test_two_customers_for_one_student_fail_the_student_view(spark):
    from pyspark.errors import PySparkException
    students = table(spark, "students", [(10, "Ana", "Ruiz", None, "2000-01-01", "2024-01-01 00:00:00", "Peru")])
    customers = table(spark, "customers", [(5, 10, "A", "B", None, "Peru", "2024-01-01", "smb"),
                                           (6, 10, "C", "D", None, "Peru", "2024-01-01", "smb")])
    empty = lambda name: table(spark, name, [])
    ap = marts.academic_performance(empty("enrollments"), empty("courses"), customers, empty("grades"))
    fin = marts.invoice_financial(empty("invoices"), empty("invoice_items"), empty("payments"), customers)
    sub = marts.subscription_portfolio(empty("subscriptions"), empty("products"), customers)
    with pytest.raises(PySparkException):
        marts.student_360(students, customers, ap, fin, sub).collect()
