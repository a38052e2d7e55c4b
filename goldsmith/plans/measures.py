"""Dashboard measures as named Spark aggregates.

Each measure is an aggregate ``Column`` that works under any grouping and
filter. Money measures are only evaluated per currency: ``money_by_currency``
always adds currency to the grouping and drops rows without one, so amounts
in different currencies are never added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import count_true, count_where, exact_sum0, ratio, round2, rows, share_where


def _rows() -> Column:
    return rows()


def academic_measures() -> dict[str, Column]:
    """Academic measures; rates are over all enrollments in the filter context."""
    return {
        "completed_enrollments": count_where("enrollment_status = 'completed'"),
        "failed_enrollments": count_where("enrollment_status = 'failed'"),
        "dropped_enrollments": count_where("enrollment_status = 'dropped'"),
        "completion_rate": ratio(count_where("enrollment_status = 'completed'"), _rows()),
        "failure_rate": ratio(count_where("enrollment_status = 'failed'"), _rows()),
        "dropout_rate": ratio(count_where("enrollment_status = 'dropped'"), _rows()),
        "average_normalized_grade": F.avg("normalized_grade"),
        "invalid_grade_weights": count_true("has_invalid_weight_sum"),
        "invalid_grade_weight_rate": share_where("has_invalid_weight_sum"),
    }


def billing_measures() -> dict[str, Column]:
    """Billing measures; the four amounts require a single currency."""
    return {
        "invoices": _rows(),
        "invoiced_amount": round2(exact_sum0("invoice_total")),
        "paid_amount": round2(exact_sum0("paid_amount")),
        "outstanding_amount": round2(exact_sum0("outstanding_amount")),
        "overpayment_amount": round2(exact_sum0("overpayment_amount")),
        "outstanding_invoices": count_true("is_outstanding"),
        "overdue_invoices": count_where("invoice_status = 'overdue'"),
        "overdue_rate": ratio(count_where("invoice_status = 'overdue'"), _rows()),
        "invoices_without_items": count_where("NOT has_invoice_items"),
        "invoices_without_payments": count_where("NOT has_payments"),
        "header_line_mismatches": count_where("has_invoice_items AND NOT invoice_items_match_header"),
        "invoice_item_quality_alerts": count_where("NOT invoice_items_match_header"),
        "collection_rate": ratio(round2(exact_sum0("paid_amount")), round2(exact_sum0("invoice_total"))),
    }


def sales_measures() -> dict[str, Column]:
    return {
        "units_sold": F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint"),
        "product_sales_amount": round2(exact_sum0("line_total")),
        "product_invoice_count": F.count_distinct("invoice_id"),
        "average_line_value": F.avg("line_total"),
    }


def subscription_measures() -> dict[str, Column]:
    return {
        "active_subscriptions": count_true("is_active"),
        "paused_subscriptions": count_where("subscription_status = 'paused'"),
        "cancelled_subscriptions": count_where("subscription_status = 'cancelled'"),
        "active_subscription_rate": share_where("is_active"),
        "student_subscriptions": count_true("is_student_customer"),
        "invalid_subscription_dates": count_true("invalid_end_date_flag"),
        "average_subscription_duration": F.avg("duration_days"),
    }


def opportunity_measures() -> dict[str, Column]:
    return {
        "open_opportunities": count_true("is_open"),
        "closed_opportunities": count_true("is_closed"),
        "won_opportunities": count_true("is_won"),
        "lost_opportunities": count_true("is_lost"),
        "closed_win_rate": ratio(count_true("is_won"), count_true("is_closed")),
        "average_activities_per_opportunity": F.coalesce(F.avg("activity_count"), F.lit(0.0)),
        "opportunities_without_activities": count_where("NOT has_activities"),
        "invalid_opportunity_dates": count_true("invalid_close_date_flag"),
    }


def lead_measures() -> dict[str, Column]:
    return {
        "converted_leads": count_true("is_converted"),
        "qualified_leads": count_true("is_qualified"),
        "lost_leads": count_true("is_lost"),
        "lead_conversion_rate": share_where("is_converted"),
        "average_lead_score": F.avg("lead_score"),
    }


def student_measures() -> dict[str, Column]:
    return {
        "students_with_academic_activity": count_true("has_academic_activity"),
        "students_with_billing_activity": count_true("has_billing_activity"),
        "students_with_subscription_history": count_true("has_subscription_history"),
        "students_with_active_subscription": count_true("has_active_subscription"),
        "students_with_outstanding_invoices": count_true("has_outstanding_invoices"),
        "students_with_overdue_invoices": count_true("has_overdue_invoices"),
        "student_active_subscription_rate": share_where("has_active_subscription"),
        "average_student_grade": F.avg("average_normalized_grade"),
        "average_completed_courses": F.coalesce(F.avg("courses_completed"), F.lit(0.0)),
    }


def evaluate(df: DataFrame, measures: dict[str, Column], *group_by: str) -> DataFrame:
    """Evaluate named measures over ``df``, optionally grouped."""
    named = [m.alias(name) for name, m in measures.items()]
    if group_by:
        return df.groupBy(*group_by).agg(*named)
    return df.agg(*named)


def money_by_currency(df: DataFrame, measures: dict[str, Column], *group_by: str) -> DataFrame:
    """Evaluate money measures per non-null currency, never across currencies."""
    keys = list(group_by)
    if "currency" not in keys:
        keys = ["currency", *keys]
    return evaluate(df.filter(F.col("currency").isNotNull()), measures, *keys)


def measures_overview(students: DataFrame, enrollments: DataFrame, invoices: DataFrame,
                      subscriptions: DataFrame, leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Whole-data counts. Each part is one row, so joining them is free."""
    parts = [
        students.agg(F.count_distinct("student_id").alias("total_students")),
        enrollments.agg(_rows().alias("enrollments")),
        invoices.agg(_rows().alias("invoices")),
        subscriptions.agg(_rows().alias("subscriptions")),
        leads.agg(_rows().alias("leads")),
        opportunities.agg(_rows().alias("opportunities")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out
