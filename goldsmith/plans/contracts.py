"""Blocking contracts of the seven marts.

A contract is one report row: grain counters (rows against the driving
table, null and repeated keys), blocking rule counters that must all be 0,
and counters reported alongside. It is computed as a few one-row aggregates
joined together; building the row never fails, deciding on it is the
caller's job (see ``goldsmith.plans.pipeline``).

With ``write_to``, a contract also writes the mart to that new folder. Its rules are
counted while the rows are written, and only the columns that must be grouped
(keys and distinct values) are read back.

Rules are written as SQL conditions over the mart's columns; a condition
that is null for a row does not count against it.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from goldsmith.functions.expr import count_where, rows
from goldsmith.plans.marts import STUDENT_360_COUNTS, STUDENT_360_FLAGS
from goldsmith.sources.catalog import ACTIVITY_TYPES, MONEY_TOLERANCE

ROUND2 = "(rint(CAST({} AS DOUBLE) * 100) / 100 + 0.0)"


def _grain(mart: DataFrame, key: str, label: str) -> DataFrame:
    per_key = mart.groupBy(key).agg(rows().alias("_n"))
    return per_key.agg(
        F.expr("CAST(coalesce(sum(_n), 0) AS BIGINT)").alias("actual_rows"),
        F.expr(f"CAST(coalesce(sum(CASE WHEN {key} IS NULL THEN _n END), 0) AS BIGINT)").alias(f"null_{label}_ids"),
        F.expr("CAST(coalesce(sum(_n), 0) - count(1) AS BIGINT)").alias(f"duplicated_{label}_ids"),
    )


def _differs(actual: str, expected: str) -> str:
    return f"NOT ({actual} <=> ({expected}))"


def contract_report(mart: DataFrame, driving: DataFrame, key: str, label: str,
                    blocking: dict[str, str], reported: dict[str, Column | str],
                    order: Sequence[str], extra: Sequence[DataFrame | Callable[[DataFrame], DataFrame]] = (),
                    extra_valid: str | None = None, write_to: str | None = None) -> DataFrame:
    """Assemble one contract row.

    ``blocking`` maps a counter name to an SQL condition; its count must be 0.
    ``reported`` maps a name to an aggregate over the mart, or to the name of a
    column whose distinct values are counted. ``extra`` are
    further one-row frames, or functions that make them from the mart;
    ``extra_valid`` is an SQL condition over the joined row.
    """
    expected = driving.agg(rows().alias("expected_rows"))
    counts = [count_where(p).alias(n) for n, p in blocking.items()] + [a.alias(n) for n, a in reported.items() if isinstance(a, Column)]
    distinct = [F.expr(f"count(DISTINCT {c})").alias(n) for n, c in reported.items() if isinstance(c, str)]
    if write_to:
        seen = Observation()
        mart.observe(seen, *counts).write.parquet(write_to)
        spark = mart.sparkSession
        stats = spark.createDataFrame([seen.get], mart.limit(0).agg(*counts).schema)
        mart = spark.read.parquet(write_to)
        several = [mart.agg(*distinct)] if distinct else []
    else:
        stats, several = mart.agg(*counts, *distinct), []
    made = [x(mart) if callable(x) else x for x in extra]
    row = reduce(lambda a, b: a.crossJoin(b), [_grain(mart, key, label), expected, stats, *several, *made])
    checks = [f"actual_rows = expected_rows", f"null_{label}_ids = 0", f"duplicated_{label}_ids = 0"]
    checks += [f"{n} = 0" for n in blocking]
    if extra_valid:
        checks.append(extra_valid)
    return row.select(*order, F.expr(" AND ".join(checks)).alias("is_valid"))


def contract_academic(academic_performance: DataFrame, enrollments: DataFrame, write_to: str | None = None) -> DataFrame:
    blocking = {
        "missing_customers": "customer_id IS NULL",
        "missing_courses": "course_name IS NULL",
        "missing_professors": "professor_id IS NULL",
        "missing_semesters": "semester_id IS NULL",
        "zero_weight_sums": "has_grades AND weight_sum = 0",
        "invalid_normalized_grades": "normalized_grade < 0 OR normalized_grade > 100",
    }
    order = ["actual_rows", "expected_rows", "null_enrollment_ids", "duplicated_enrollment_ids", *blocking]
    return contract_report(academic_performance, enrollments, "enrollment_id", "enrollment", blocking, {}, order, write_to=write_to)


def contract_invoice(invoice_financial: DataFrame, invoices: DataFrame, write_to: str | None = None) -> DataFrame:
    tol = MONEY_TOLERANCE
    blocking = {
        "missing_customers": "customer_segment IS NULL",
        "missing_currencies": "currency IS NULL",
        "negative_invoice_totals": "invoice_total < 0",
        "negative_invoice_item_totals": "invoice_item_total < 0",
        "negative_paid_amounts": "paid_amount < 0",
        "invalid_balance_calculations":
            f"abs(balance_amount - {ROUND2.format('invoice_total - paid_amount')}) > {tol}",
        "invalid_balance_splits":
            _differs("outstanding_amount", "CASE WHEN balance_amount < 0 THEN 0.0 ELSE balance_amount END")
            + " OR "
            + _differs("overpayment_amount", "CASE WHEN balance_amount > 0 THEN 0.0 ELSE -balance_amount END"),
        "contradictory_balance_flags": "is_outstanding AND is_overpaid",
        "invalid_item_flags": _differs("has_invoice_items", "invoice_item_count > 0"),
        "invalid_payment_flags": _differs("has_payments", "payment_count > 0"),
    }
    reported = {
        "student_invoices": count_where("is_student_customer"),
        "invoices_without_items": count_where("NOT has_invoice_items"),
        "invoices_without_payments": count_where("NOT has_payments"),
        "invoice_item_mismatches": count_where("has_invoice_items AND NOT invoice_items_match_header"),
        "balanced_invoices": count_where("is_balanced"),
        "outstanding_invoices": count_where("is_outstanding"),
        "overpaid_invoices": count_where("is_overpaid"),
        "status_balance_mismatches": count_where("NOT payment_status_matches_balance"),
    }
    order = ["actual_rows", "expected_rows", "null_invoice_ids", "duplicated_invoice_ids", *blocking, *reported]
    return contract_report(invoice_financial, invoices, "invoice_id", "invoice", blocking, reported, order, write_to=write_to)


def contract_sales(product_sales: DataFrame, invoice_items: DataFrame, write_to: str | None = None) -> DataFrame:
    blocking = {
        "missing_invoices": "issued_at IS NULL",
        "missing_customers": "customer_segment IS NULL",
        "missing_products": "sku IS NULL",
        "missing_currencies": "currency IS NULL",
        "non_positive_quantities": "quantity <= 0",
        "negative_unit_prices": "unit_price < 0",
        "negative_line_totals": "line_total < 0",
        "invalid_line_calculations":
            f"abs(line_total - {ROUND2.format('quantity * unit_price')}) > {MONEY_TOLERANCE}",
    }
    reported = {
        "student_sales_lines": count_where("is_student_customer"),
        "non_student_sales_lines": count_where("NOT is_student_customer"),
        "currency_count": "currency",
        "product_category_count": "product_category",
    }
    order = ["actual_rows", "expected_rows", "null_invoice_item_ids", "duplicated_invoice_item_ids", *blocking,
             *reported]
    return contract_report(product_sales, invoice_items, "invoice_item_id", "invoice_item", blocking, reported, order, write_to=write_to)


def contract_subscription(subscription_portfolio: DataFrame, subscriptions: DataFrame, write_to: str | None = None) -> DataFrame:
    blocking = {
        "missing_customers": "customer_segment IS NULL",
        "missing_products": "sku IS NULL",
        "missing_statuses": "subscription_status IS NULL",
        "missing_start_dates": "start_date IS NULL",
        "negative_monthly_prices": "product_monthly_price < 0",
        "negative_durations": "duration_days < 0",
        "invalid_dates_still_present": "invalid_end_date_flag AND end_date IS NOT NULL",
        "invalid_valid_date_orders": "end_date < start_date",
        "invalid_active_flags": _differs("is_active", "coalesce(subscription_status = 'active', false)"),
        "invalid_student_flags": _differs("is_student_customer", "student_id IS NOT NULL"),
    }
    reported = {
        "active_subscriptions": count_where("subscription_status = 'active'"),
        "paused_subscriptions": count_where("subscription_status = 'paused'"),
        "cancelled_subscriptions": count_where("subscription_status = 'cancelled'"),
        "student_subscriptions": count_where("is_student_customer"),
        "non_student_subscriptions": count_where("NOT is_student_customer"),
        "invalid_end_dates": count_where("invalid_end_date_flag"),
        "subscriptions_without_end_date": count_where("end_date IS NULL"),
        "inactive_product_subscriptions": count_where("product_active = false"),
        "product_category_count": "product_category",
        "average_duration_days": F.expr(ROUND2.format("avg(duration_days)")),
    }
    order = ["actual_rows", "expected_rows", "null_subscription_ids", "duplicated_subscription_ids", *blocking,
             *reported]
    return contract_report(subscription_portfolio, subscriptions, "subscription_id", "subscription", blocking,
                           reported, order, write_to=write_to)


def contract_opportunity(crm_opportunity: DataFrame, opportunities: DataFrame, write_to: str | None = None) -> DataFrame:
    counts = ["activity_count"] + [f"{t}_activity_count" for t in ACTIVITY_TYPES]
    won, lost = "coalesce(stage = 'won', false)", "coalesce(stage = 'lost', false)"
    blocking = {
        "missing_accounts": "account_id IS NULL",
        "missing_stages": "stage IS NULL",
        "negative_amounts": "amount < 0",
        "negative_activity_counts": " OR ".join(f"coalesce({c} < 0, false)" for c in counts),
        "invalid_activity_type_totals":
            _differs(" + ".join(f"{t}_activity_count" for t in ACTIVITY_TYPES), "activity_count"),
        "invalid_activity_flags": _differs("has_activities", "activity_count > 0"),
        "invalid_won_flags": _differs("is_won", won),
        "invalid_lost_flags": _differs("is_lost", lost),
        "invalid_closed_flags": _differs("is_closed", f"{won} OR {lost}"),
        "invalid_open_flags": _differs("is_open", f"NOT ({won} OR {lost})"),
        "contradictory_open_closed_flags": "is_open AND is_closed",
        "invalid_dates_still_present": "invalid_close_date_flag AND close_date IS NOT NULL",
        "invalid_valid_date_orders": "close_date < created_at",
    }
    reported = {
        "open_opportunities": count_where("is_open"),
        "closed_opportunities": count_where("is_closed"),
        "won_opportunities": count_where("is_won"),
        "lost_opportunities": count_where("is_lost"),
        "opportunities_without_activities": count_where("NOT has_activities"),
        "invalid_close_dates": count_where("invalid_close_date_flag"),
        "average_activity_count": F.expr(ROUND2.format("avg(activity_count)")),
    }
    order = ["actual_rows", "expected_rows", "null_opportunity_ids", "duplicated_opportunity_ids", *blocking,
             *reported]
    return contract_report(crm_opportunity, opportunities, "opportunity_id", "opportunity", blocking, reported,
                           order, write_to=write_to)


LEAD_STATUSES_IN_FUNNEL = ("new", "contacted", "qualified", "converted", "lost")


def contract_lead(crm_lead: DataFrame, leads: DataFrame, write_to: str | None = None) -> DataFrame:
    statuses = LEAD_STATUSES_IN_FUNNEL
    expected_flags = {s: f"coalesce(lead_status = '{s}', false)" for s in statuses}
    expected_flags["open"] = "coalesce(lead_status IN ('new', 'contacted', 'qualified'), false)"
    expected_flags["closed"] = "coalesce(lead_status IN ('converted', 'lost'), false)"
    blocking = {
        "missing_sources": "lead_source IS NULL",
        "missing_statuses": "lead_status IS NULL",
        "missing_scores": "lead_score IS NULL",
        "missing_created_dates": "created_at IS NULL",
        "invalid_scores": "lead_score IS NULL OR lead_score < 0 OR lead_score > 100",
        **{f"invalid_{s}_flags": _differs(f"is_{s}", rule) for s, rule in expected_flags.items()},
        "invalid_status_flag_totals": " + ".join(f"CAST(is_{s} AS INT)" for s in statuses) + " <> 1",
        "contradictory_open_closed_flags": "is_open AND is_closed",
    }
    reported = {
        **{f"{s}_leads": count_where(f"is_{s}") for s in [*statuses, "open", "closed"]},
        "lead_source_count": "lead_source",
        "average_lead_score": F.expr(ROUND2.format("avg(lead_score)")),
        "lead_conversion_rate":
            F.expr("bround(coalesce(try_divide(CAST(count_if(is_converted) AS DOUBLE), count(1)), 0.0), 4)"),
    }
    order = ["actual_rows", "expected_rows", "null_lead_ids", "duplicated_lead_ids", *blocking, *reported]
    return contract_report(crm_lead, leads, "lead_id", "lead", blocking, reported, order, write_to=write_to)


def contract_student(student_360: DataFrame, students: DataFrame, control_totals: DataFrame, write_to: str | None = None) -> DataFrame:
    """Student view contract; ``control_totals`` is the one-row semi-join count."""
    flag_names = {
        "has_academic_activity": "invalid_academic_flags",
        "has_billing_activity": "invalid_billing_flags",
        "has_subscription_history": "invalid_subscription_history_flags",
        "has_active_subscription": "invalid_active_subscription_flags",
        "has_outstanding_invoices": "invalid_outstanding_invoice_flags",
        "has_overdue_invoices": "invalid_overdue_invoice_flags",
    }
    blocking = {
        "missing_customers": "customer_id IS NULL",
        "negative_metric_rows": " OR ".join(f"coalesce({c} < 0, false)" for c in STUDENT_360_COUNTS),
        "invalid_enrollment_status_totals":
            _differs("courses_completed + courses_active + courses_failed + courses_dropped", "courses_enrolled"),
        "invalid_average_grades": "average_normalized_grade < 0 OR average_normalized_grade > 100",
        **{name: _differs(f, f"{STUDENT_360_FLAGS[f]} > 0") for f, name in flag_names.items()},
    }
    reported = {
        "academic_enrollment_total": F.expr("CAST(coalesce(sum(courses_enrolled), 0) AS BIGINT)"),
        "student_invoice_total": F.expr("CAST(coalesce(sum(invoice_count), 0) AS BIGINT)"),
        "student_subscription_total": F.expr("CAST(coalesce(sum(subscription_count), 0) AS BIGINT)"),
        "students_without_academic_activity": count_where("NOT has_academic_activity"),
        "students_without_billing_activity": count_where("NOT has_billing_activity"),
        "students_without_subscription_history": count_where("NOT has_subscription_history"),
        "students_with_active_subscription": count_where("has_active_subscription"),
        "students_with_outstanding_invoices": count_where("has_outstanding_invoices"),
        "students_with_overdue_invoices": count_where("has_overdue_invoices"),
    }
    customers = lambda mart: mart.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(rows().alias("_n")).agg(
        F.expr("CAST(coalesce(sum(_n), 0) - count(1) AS BIGINT)").alias("duplicated_customer_ids")
    )
    expected = control_totals.selectExpr(
        "enrollments AS expected_enrollments",
        "student_invoices AS expected_student_invoices",
        "student_subscriptions AS expected_student_subscriptions",
    )
    order = [
        "actual_rows", "expected_rows", "null_student_ids", "duplicated_student_ids", "missing_customers",
        "duplicated_customer_ids", "negative_metric_rows", "invalid_enrollment_status_totals",
        "invalid_average_grades", *flag_names.values(),
        "academic_enrollment_total", "expected_enrollments", "student_invoice_total", "expected_student_invoices",
        "student_subscription_total", "expected_student_subscriptions",
        "students_without_academic_activity", "students_without_billing_activity",
        "students_without_subscription_history", "students_with_active_subscription",
        "students_with_outstanding_invoices", "students_with_overdue_invoices",
    ]
    valid = (
        "duplicated_customer_ids = 0"
        " AND academic_enrollment_total = expected_enrollments"
        " AND student_invoice_total = expected_student_invoices"
        " AND student_subscription_total = expected_student_subscriptions"
    )
    return contract_report(student_360, students, "student_id", "student", blocking, reported, order,
                           extra=[customers, expected], extra_valid=valid, write_to=write_to)
