"""Every report on one small delivery whose results were worked out by hand.

All names and figures are made up for the tests. What the rows are there for:

- students: 1 and 2 are customers, 3 is not; customer 40 refers to a student who
  does not exist, and so does enrollment 4.
- enrollment 2 has no grades, 3 has weights that add up to a half, 5 has an
  unknown course.
- invoice 1 is settled (its payment was delivered twice), 2 is unpaid, 3 is part
  paid and differs from its lines, 4 is overpaid, and 5 has nothing, not even a
  customer or a currency, and is due before it was issued.
- subscription 3 and opportunity 3 end before they start.
"""

import datetime as dt

import pytest

from goldsmith.plans import jobs, kpis, marts, measures
from goldsmith.plans.gold import GoldModel
from goldsmith.plans.selections import narrow
from goldsmith.sources.catalog import LEADS, LISTS, TABLES

ROWS = {
    "students": [(1, "Ana", "Ruiz", "ana@x.test", "2000-01-01", "2024-01-01", "Peru"),
                 (2, "Ben", "Diaz", None, "2000-01-01", "2024-01-01", "Peru"),
                 (3, "Cid", "Mora", "cid@x.test", "2000-01-01", "2024-01-01", "Chile")],
    "courses": [(100, "C100", "Physics", 3, "Science", 7), (200, "C200", "Drawing", None, "Arts", 8)],
    "enrollments": [(1, 1, 100, 20241, "2024-01-01", "completed"), (2, 1, 200, 20241, "2024-01-01", "dropped"),
                    (3, 2, 100, 20242, "2024-07-01", "active"), (4, 9, 100, 20242, "2024-07-01", "completed"),
                    (5, None, 999, 20242, "2024-07-01", "failed")],
    "grades": [(1, 1, 80.0, 0.5, "2024-05-01"), (2, 1, 60.0, 0.5, "2024-05-02"), (3, 3, 90.0, 0.5, "2024-09-01"),
               (4, 4, 50.0, 1.0, "2024-09-01")],
    "customers": [(10, 1, "Ana", "Ruiz", "ana@x.test", "Peru", "2023-01-01", "smb"),
                  (20, 2, "Ben", "Diaz", "ben@x.test", "Peru", "2023-01-01", "enterprise"),
                  (30, None, "Eva", "Soto", "eva@x.test", "Chile", "2023-01-01", "smb"),
                  (40, 9, "Flo", "Vega", "flo@x.test", "Chile", "2023-01-01", "smb")],
    "products": [(1, "A", "Anvil", "Tools", 10.0, True), (2, "B", "Book", "Media", 5.0, False)],
    "subscriptions": [(1, 10, 1, "active", "2024-01-01", None), (2, 10, 2, "cancelled", "2024-01-01", "2024-01-11"),
                      (3, 20, 1, "paused", "2024-02-10", "2024-02-01"), (4, 30, 9, "active", "2024-01-01", "2024-01-31")],
    "invoices": [(1, 10, "2024-01-01 10:00:00", "2024-01-31", "paid", "EUR", 100.0),
                 (2, 10, "2024-01-01 10:00:00", "2024-01-31", "overdue", "USD", 50.0),
                 (3, 20, "2024-01-01 10:00:00", "2024-01-31", "pending", "EUR", 30.0),
                 (4, 30, "2024-01-01 10:00:00", "2024-01-31", "paid", "EUR", 20.0),
                 (5, 99, "2024-03-02", "2024-03-01", "pending", None, 10.0)],
    "invoice_items": [(11, 1, 1, 2, 50.0, 100.0), (12, 2, 1, 1, 50.0, 50.0), (13, 3, 2, 4, 5.0, 20.0),
                      (14, 4, 9, 1, 20.0, 20.0), (15, 77, 1, 1, 5.0, 5.0)],
    "payments": [(21, 1, 100.0, "2024-01-05"), (21, 1, 100.0, "2024-01-05"), (22, 3, 10.0, "2024-01-06"),
                 (23, 4, 25.0, "2024-01-07")],
    "opportunities": [(1, 3, "One", "won", 100.0, "2024-01-01", "2024-02-01"), (2, 3, "Two", None, 50.0, "2024-01-01", None),
                      (3, 3, "Three", "proposal", None, "2024-03-10", "2024-03-01"),
                      (4, 3, "Four", "lost", 10.0, "2024-01-01", "2024-01-02")],
    "activities": [(1, 5, 1, "call", "2024-01-02"), (2, 5, 1, "email", "2024-01-03"), (3, None, 2, "call", "2024-01-04"),
                   (3, None, 2, "call", "2024-01-04")],
    "professors": [(7, "Pia", "Lugo", "2010-01-01"), (8, "Teo", None, "2011-01-01")],
    "semesters": [(20232, "2023-S2", 2023, 2, "2023-07-01", "2023-12-01"), (20241, "2024-S1", 2024, 1, "2024-01-01", "2024-06-01"),
                  (20242, None, 2024, 2, "2024-07-01", "2024-12-01")],
    "opportunity_contacts": [(1, 5), (1, 5), (1, 6), (2, None), (77, 5)],
    "leads": [(1, "Gil", "Rey", "g@x.test", "web", "converted", 50, "2024-01-01"), (2, "Hugo", None, None, "web", "new", 70, "2024-01-02"),
              (3, "Ida", "Paz", None, "fair", "lost", None, None)],
}

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

REPORTS = {
    "contact_aggregates": [(1, 2, True), (2, 0, False), (77, 1, True)],
    "customer_statement": [
        (10, "EUR", "invoice", 1, dt.datetime(2024, 1, 1, 10), 100.0, 100.0), (10, "EUR", "payment", 21, dt.datetime(2024, 1, 5), -100.0, 0.0),
        (10, "USD", "invoice", 2, dt.datetime(2024, 1, 1, 10), 50.0, 50.0), (20, "EUR", "invoice", 3, dt.datetime(2024, 1, 1, 10), 30.0, 30.0),
        (20, "EUR", "payment", 22, dt.datetime(2024, 1, 6), -10.0, 20.0), (30, "EUR", "invoice", 4, dt.datetime(2024, 1, 1, 10), 20.0, 20.0),
        (30, "EUR", "payment", 23, dt.datetime(2024, 1, 7), -25.0, -5.0)],
    "academic_transcript": [(1, 20241, 2, 3, 3, 70.0, 3, 70.0), (2, 20242, 1, 3, 0, 90.0, 0, 90.0), (9, 20242, 1, 3, 3, 50.0, 3, 50.0)],
    "account_360": [(3, 4, 2, 1, 1, 0.5, 50.0, 100.0, 2, 3, dt.datetime(2024, 1, 4))],
    "subscription_movement": [("Tools", JAN, 0, 1, 0, 1), ("Tools", FEB, 1, 1, 0, 2), ("Media", JAN, 0, 1, 1, 0), ("Media", FEB, 0, 0, 0, 0),
                              (None, JAN, 0, 1, 1, 0), (None, FEB, 0, 0, 0, 0)],
    "professor_performance": [(7, "Pia Lugo", 1, 3, 3, 3, 70.0, 0, 0.0), (8, None, 1, 1, 1, 0, None, 1, 1.0)],
    "semester_outcomes": [(20241, 2, 1, 0.5, 0.0, 0.5, 70.0), (20242, 3, 2, 1 / 3, 1 / 3, 0.0, 70.0)],
    "billing_by_country": [("Peru", "EUR", 2, 130.0, 110.0, 20.0, 1), ("Peru", "USD", 1, 50.0, 0.0, 50.0, 1), ("Chile", "EUR", 1, 20.0, 25.0, 0.0, 0)],
    "subscription_churn_by_category": [("Tools", 2, 0, 1, 0.0, 0.5, None), ("Media", 1, 1, 0, 1.0, 0.0, 10.0)],
    "check_weight_sums": [("grades", "warning", 3, 1, 0.5, 1.0, False)],
    "student_retention": [(20241, 20241, "2024-S1", "2024-S1", 0, 1, 1, 1.0), (20241, 20242, "2024-S1", None, 1, 1, 0, 0.0),
                          (20242, 20242, None, None, 0, 2, 2, 1.0)],
    "insight_report": [
        ("Académico", "El departamento con mayor nota normalizada promedio es Science con 70.00."),
        ("Calidad académica", "1 inscripciones presentan pesos que no suman 1."),
        ("Facturación", "1 facturas presentan diferencias entre cabecera y líneas."),
        ("Suscripciones", "50.00% de las suscripciones se encuentran activas."),
        ("CRM", "La fuente con mayor conversión observada es web con 50.00%."),
        ("Student 360", "La diferencia observada de nota promedio entre estudiantes con y sin suscripción activa es -20.00 puntos. "
                        "Este resultado describe asociación, no causalidad.")],
    "customer_student_bridge": [(10, 1), (20, 2), (40, 9)],
    "invoice_item_aggregates": [(1, 1, 100.0), (2, 1, 50.0), (3, 1, 20.0), (4, 1, 20.0), (77, 1, 5.0)],
    "student_academic_rollup": [(1, 2, 1, 0, 0, 1, 3, 3, 2, 1, 0, 70.0), (2, 1, 0, 1, 0, 0, 3, 0, 1, 1, 1, 90.0),
                                (9, 1, 1, 0, 0, 0, 3, 3, 1, 1, 0, 50.0)],
    "student_invoice_rollup": [(1, 2, 1, 0, 1, 1, 0, 0, 1, 0, 0, 2), (2, 1, 0, 1, 0, 1, 0, 0, 0, 1, 0, 1)],
    "student_subscription_rollup": [(1, 2, 1, 0, 1, 0, 2, 10.0), (2, 1, 0, 1, 0, 1, 1, None)],
    "academic_kpis": [(5, 3, 0.4, 0.2, 0.2, 0.2, 70.0, 1)],
    "status_distribution": [
        ("enrollment_status", "completed", 2, 1), ("enrollment_status", "active", 1, 2),
        ("enrollment_status", "dropped", 1, 3), ("enrollment_status", "failed", 1, 4),
        ("invoice_status", "paid", 2, 1), ("invoice_status", "pending", 2, 2), ("invoice_status", "overdue", 1, 3),
        ("subscription_status", "active", 2, 1), ("subscription_status", "cancelled", 1, 2), ("subscription_status", "paused", 1, 3),
        ("opportunity_stage", "lost", 1, 1), ("opportunity_stage", "proposal", 1, 2), ("opportunity_stage", "won", 1, 3)],
    "department_performance": [("Science", 3, 3, 70.0, 2 / 3)],
    "billing_by_currency": [("EUR", 3, 150.0, 135.0, 20.0, 5.0, 1, 1, 0, 0.0, 0, 0, 1, 1),
                            ("USD", 1, 50.0, 0.0, 50.0, 0.0, 1, 1, 1, 1.0, 0, 1, 0, 0)],
    "top_products": [(1, "EUR", 1, "A", "Anvil", 100.0, 2, 1), (2, "EUR", 2, "B", "Book", 20.0, 4, 1), (3, "EUR", 9, None, None, 20.0, 1, 1)],
    "subscription_kpis": [(4, 2, 0.5, 3, 1, 20.0)],
    "subscriptions_by_category": [("Tools", 2, 1, 0.5), ("Media", 1, 0, 0.0)],
    "student_360_kpis": [(3, 2, 2, 2, 1, 2, 1)],
    "grade_by_subscription": [(True, "with active subscription", 1, 70.0, 1.0, 1.0), (False, "without active subscription", 1, 90.0, 0.0, 0.0)],
    "measures_academic": [(2, 1, 1, 0.4, 0.2, 0.2, 70.0, 1, 0.2)],
    "measures_billing": [("EUR", 3, 150.0, 135.0, 20.0, 5.0, 1, 0, 0.0, 0, 0, 1, 1, 0.9), ("USD", 1, 50.0, 0.0, 50.0, 0.0, 1, 1, 1.0, 0, 1, 0, 0, 0.0)],
    "measures_sales": [("EUR", 7, 140.0, 3, 140 / 3), ("USD", 1, 50.0, 1, 50.0)],
    "measures_subscription": [(2, 1, 1, 0.5, 3, 1, 20.0)],
    "measures_opportunity": [(2, 2, 1, 1, 0.5, 0.75, 2, 1)],
    "measures_student": [(2, 2, 2, 1, 2, 1, 1 / 3, 80.0, 1 / 3)],
    "sliced_measures": [("Science", "EUR", 3, 2, 130.0, 0, 1), ("Science", "USD", 3, 1, 50.0, 1, 1),
                        ("Arts", "EUR", 1, 1, 100.0, 0, 0), ("Arts", "USD", 1, 1, 50.0, 1, 1)],
    "grade_breakdowns": [("course", 100, 3, 3, 0, 70.0, 1), ("course", 200, 1, 0, 1, None, 0), ("course", 999, 1, 0, 1, None, 0),
                         ("semester", 20241, 2, 1, 1, 70.0, 0), ("semester", 20242, 3, 2, 1, 70.0, 1),
                         ("professor", 7, 3, 3, 0, 70.0, 1), ("professor", 8, 1, 0, 1, None, 0)],
    "top_dropout_courses": [(1, 200, "C200", "Arts", 1, 1, 1.0)],
    "sales_by_category": [("EUR", "Tools", 1, 2, 100.0, 1), ("EUR", "Media", 1, 4, 20.0, 1), ("EUR", None, 1, 1, 20.0, 1), ("USD", "Tools", 1, 1, 50.0, 1)],
    "open_opportunities_by_stage": [(None, True, 1, 50.0, 50.0), ("proposal", False, 1, 0.0, None)],
    "student_segments": [("smb", True, 1, 1.0, 70.0), ("enterprise", False, 1, 0.0, 90.0), (None, False, 1, 0.0, None)],
    "grade_by_product_category": [("Tools", 2, 2, 80.0, 0.5), ("Media", 1, 1, 70.0, 1.0)],
    "billing_by_academic_outcome": [("70 to 80", 1, 1, 2, 1, 1, 0.5), ("80 and above", 1, 0, 1, 0, 1, 0.0), ("no grade", 1, 0, 0, 0, 0, 0.0)],
    "key_overlap": [(4, 3, 2, 1, 3, 2, 1, 1)],
    "reconcile_payments": [(5, 2, 1, 3, 3, 1)],
    "semi_join_count": [(3, 3, 5)],
    "inverted_date_rows": [("invoices", 5, dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 1), -1),
                           ("subscriptions", 3, dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 1), -9),
                           ("opportunities", 3, dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 1), -9)],
    "numeric_extents": [("courses", "credits", 3.0, 3.0, 1), ("grades", "score", 50.0, 90.0, 0), ("grades", "weight", 0.5, 1.0, 0),
                        ("products", "monthly_price", 5.0, 10.0, 0), ("invoices", "total", 10.0, 100.0, 0),
                        ("invoice_items", "quantity", 1.0, 4.0, 0), ("invoice_items", "unit_price", 5.0, 50.0, 0),
                        ("invoice_items", "line_total", 5.0, 100.0, 0), ("payments", "amount", 10.0, 100.0, 0),
                        ("opportunities", "amount", 10.0, 100.0, 1)],
    "value_frequencies": [
        ("enrollments", "status", "completed", 2), ("enrollments", "status", "dropped", 1), ("enrollments", "status", "active", 1),
        ("enrollments", "status", "failed", 1), ("subscriptions", "status", "active", 2), ("subscriptions", "status", "paused", 1),
        ("subscriptions", "status", "cancelled", 1), ("invoices", "status", "paid", 2), ("invoices", "status", "pending", 2),
        ("invoices", "status", "overdue", 1), ("invoices", "currency", "EUR", 3), ("invoices", "currency", "USD", 1),
        ("invoices", "currency", None, 1), ("opportunities", "stage", "won", 1), ("opportunities", "stage", "lost", 1),
        ("opportunities", "stage", "proposal", 1), ("opportunities", "stage", None, 1), ("activities", "type", "call", 3),
        ("activities", "type", "email", 1)],
    "table_profile": [("students", 3, 7, 1, 0, 1, 6), ("courses", 2, 6, 1, 0, 3, 3), ("enrollments", 5, 6, 1, 0, 4, 2),
                      ("customers", 4, 8, 1, 0, 2, 6), ("subscriptions", 4, 6, 1, 0, 3, 3), ("invoices", 5, 7, 1, 0, 3, 4),
                      ("payments", 4, 4, 0, 1, 3, 1), ("opportunities", 4, 7, 3, 0, 3, 4), ("activities", 4, 5, 2, 1, 3, 2)],
}

#: What each mart check finds wrong with this delivery; all other counts of faults are zero.
FAULTS = {
    "contract_invoice": {"missing_customers": 1, "missing_currencies": 1},
    "contract_sales": {"missing_invoices": 1, "missing_customers": 1, "missing_products": 1, "missing_currencies": 1},
    "contract_subscription": {"missing_products": 1},
    "contract_student": {"missing_customers": 1},
}
#: What they report without judging it.
FIGURES = {
    "contract_invoice": {"actual_rows": 5, "expected_rows": 5, "student_invoices": 3, "invoices_without_items": 1, "invoices_without_payments": 2,
                         "invoice_item_mismatches": 1, "balanced_invoices": 1, "outstanding_invoices": 3, "overpaid_invoices": 1},
    "contract_sales": {"actual_rows": 5, "expected_rows": 5, "student_sales_lines": 3, "non_student_sales_lines": 2, "currency_count": 2,
                       "product_category_count": 2},
    "contract_subscription": {"actual_rows": 4, "expected_rows": 4, "active_subscriptions": 2, "paused_subscriptions": 1, "cancelled_subscriptions": 1,
                              "student_subscriptions": 3, "non_student_subscriptions": 1, "invalid_end_dates": 1, "subscriptions_without_end_date": 2,
                              "inactive_product_subscriptions": 1, "product_category_count": 2, "average_duration_days": 20.0},
    "contract_student": {"actual_rows": 3, "expected_rows": 3, "academic_enrollment_total": 3, "expected_enrollments": 5, "student_invoice_total": 3,
                         "expected_student_invoices": 3, "student_subscription_total": 3, "expected_student_subscriptions": 3},
}


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("delivery")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, (TABLES.get(name) or LISTS[name]).schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def leads(spark):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(1, "Gil", "Rey", "g@x.test", "web", "converted", 90, day), (2, "Hal", "Rey", "h@x.test", "web", "lost", 10, day),
                                  (3, "Ida", "Rey", "i@x.test", "fair", "qualified", None, day)], LEADS.schema)


def assert_rows(df, expected):
    in_order = lambda rows: sorted(map(tuple, rows), key=lambda r: [str(x) for x in r])
    got = in_order(df.collect())
    assert len(got) == len(expected), got
    for row, wanted in zip(got, in_order(expected)):
        assert row == tuple(pytest.approx(x) if isinstance(x, float) else x for x in wanted)


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, delivery, name):
    assert_rows(getattr(jobs, name)(spark, delivery), REPORTS[name])


@pytest.mark.parametrize("name", FAULTS)
def test_mart_checks_count_each_fault(spark, delivery, name):
    row = getattr(jobs, name)(spark, delivery).first().asDict()
    assert row.pop("is_valid") is False
    figures = {k: row.pop(k) for k in FIGURES[name]}
    assert figures == pytest.approx(FIGURES[name])
    judged = ("null_", "duplicated_", "missing_", "negative_", "invalid_", "contradictory_", "non_positive_")
    assert {k: v for k, v in row.items() if k.startswith(judged) and v} == FAULTS[name]


def test_sales_line(spark, delivery):
    rows = {r["invoice_item_id"]: r.asDict() for r in jobs.product_sales(spark, delivery).collect()}
    assert len(rows) == 5
    assert rows[11] == {
        "invoice_item_id": 11, "invoice_id": 1, "customer_id": 10, "student_id": 1, "is_student_customer": True, "customer_segment": "smb",
        "customer_country": "Peru", "product_id": 1, "sku": "A", "product_name": "Anvil", "product_category": "Tools", "product_monthly_price": 10.0,
        "product_active": True, "issued_at": dt.datetime(2024, 1, 1, 10), "invoice_status": "paid", "currency": "EUR", "quantity": 2,
        "unit_price": 50.0, "line_total": 100.0}
    assert {k for k, v in rows[15].items() if v is None} == {"customer_id", "student_id", "customer_segment", "customer_country", "issued_at",
                                                            "invoice_status", "currency"}
    assert rows[15]["is_student_customer"] is False


def test_subscription_row(spark, delivery):
    rows = {r["subscription_id"]: r for r in jobs.subscription_portfolio(spark, delivery).collect()}
    assert len(rows) == 4
    assert {i: (r["student_id"], r["sku"], r["end_date"], r["duration_days"], r["is_active"], r["invalid_end_date_flag"]) for i, r in rows.items()} == {
        1: (1, "A", None, None, True, False), 2: (1, "B", dt.datetime(2024, 1, 11), 10, False, False),
        3: (2, "A", None, None, False, True), 4: (None, None, dt.datetime(2024, 1, 31), 30, True, False)}


def test_lead_reports(leads):
    mart = marts.crm_lead(leads)
    assert_rows(kpis.lead_kpis(mart), [(3, 1, 1, 1, 1 / 3, 50.0, 2)])
    assert_rows(kpis.conversion_by_source(mart), [("web", 2, 1, 50.0, 0.5), ("fair", 1, 0, None, 0.0)])
    assert_rows(measures.evaluate(mart, measures.lead_measures()), [(1, 1, 1, 1 / 3, 50.0)])


def test_overview_and_insights(spark, delivery, leads):
    assert_rows(jobs.measures_overview(spark, delivery, leads), [(3, 5, 5, 4, 3, 4)])
    assert_rows(jobs.insights(spark, delivery, leads), [
        ("best_department", "Science", 70.0), ("invalid_weight_enrollments", None, 1.0), ("strict_item_mismatches", None, 1.0),
        ("active_subscription_share", None, 1 / 3), ("best_lead_source", "web", 0.5), ("grade_gap", None, -20.0)])


def test_mart_inventory(spark, delivery, leads):
    rows = jobs.mart_inventory(spark, delivery, leads).collect()
    assert len(rows) == 7 and sorted(r["actual_rows"] for r in rows) == [3, 3, 4, 4, 5, 5, 5]


def test_dashboard_slices(spark, delivery):
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.dashboard_slices(spark, delivery).collect()}
    assert rows[None, None, None, None] == (5, 3, 3, 1, 3, 1, 7, None, None)
    assert rows[None, "Science", None, "EUR"] == (3, 3, 3, 1, 2, 0, 6, 130.0, 120.0)
    assert rows[20241, None, "dropped", "USD"] == (1, 1, 2, 1, 1, 1, 1, 50.0, 50.0)
    assert rows[20242, None, "failed", None] == (1, 0, 0, 0, 0, 0, 0, None, None)  # by nobody known


def test_measures_by_selection(spark, delivery):
    found = {}
    for r in jobs.measures_by_selection(spark, delivery).collect():
        assert found.setdefault(tuple(r)[:4], {}).setdefault(r.measure, r.value) is r.value
    assert found.keys() == {tuple(r)[:4] for r in jobs.dashboard_slices(spark, delivery).collect()}
    academic, money = found[20241, "Arts", None, None], found[None, "Science", None, "EUR"]
    assert (academic["enrollments"], academic["dropped_enrollments"], academic["dropout_rate"], academic["average_normalized_grade"]) == (1, 1, 1, None)
    assert (academic["subscriptions"], academic["active_subscriptions"], academic["total_students"], academic["average_student_grade"]) == (2, 1, 1, 70)
    assert (money["invoices"], money["paid_amount"], money["collection_rate"]) == (2, 110, pytest.approx(110 / 130))
    assert (money["units_sold"], money["product_invoice_count"], money["average_line_value"]) == (6, 2, 60)
    nobody = found[20242, None, "failed", None]
    assert (nobody["enrollments"], nobody["subscriptions"], nobody["active_subscription_rate"], nobody["average_subscription_duration"]) == (1, 0, 0, None)

    # The same by narrowing the marts one selection at a time.
    gold = GoldModel.from_raw(spark, delivery)
    marts_ = {n: gold.mart(n) for n in ("academic_performance", "student_360", "subscription_portfolio", "invoice_financial", "product_sales")}
    kept = narrow(marts_, {"academic_performance": "department = 'Science'", "invoice_financial": "currency = 'EUR'"})
    assert {n: df.count() for n, df in kept.items()} == {
        "academic_performance": 3, "student_360": 2, "subscription_portfolio": 3, "invoice_financial": 2, "product_sales": 2}
    for mart, wanted in ("invoice_financial", measures.billing_measures()), ("product_sales", measures.sales_measures()):
        assert measures.evaluate(kept[mart], wanted).first().asDict() == pytest.approx({k: money[k] for k in wanted})
