"""Child tables reduced to their parent's grain before any join.

Aggregating first is what keeps the marts from fanning out: every mart joins
one row per key. Each aggregate is a single ``groupBy`` with partial
(map-side) aggregation, so a hot key costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import (
    count_true,
    count_where,
    exact,
    exact_sum0,
    round2,
    rows,
)
from goldsmith.sources.catalog import ACTIVITY_TYPES, WEIGHT_TOLERANCE

# Scores and weights are small; products of two six-decimal values stay exact.
_SMALL_EXACT = "decimal(18,6)"


def grade_aggregates(grades: DataFrame, tolerance: float = WEIGHT_TOLERANCE) -> DataFrame:
    """Per enrollment: assessments, weight sum, weighted grade and weight-sum flag.

    A null score still adds its weight to the divisor; the grade is null when
    the weights sum to 0. The tolerance is applied to the double sum, so sums
    of exactly 0.99 or 1.01 are flagged.
    """
    score = F.col("score").cast(_SMALL_EXACT)
    weight = F.col("weight").cast(_SMALL_EXACT)
    agg = (
        grades.filter(F.col("enrollment_id").isNotNull())
        .groupBy("enrollment_id")
        .agg(
            rows().alias("assessment_count"),
            F.coalesce(F.sum(weight).cast("double"), F.lit(0.0)).alias("weight_sum"),
            F.sum(score * weight).cast("double").alias("_weighted"),
        )
    )
    return agg.select(
        "enrollment_id",
        "assessment_count",
        "weight_sum",
        F.when(F.col("weight_sum") != 0, F.col("_weighted") / F.col("weight_sum")).alias("normalized_grade"),
        F.lit(True).alias("has_grades"),
        (F.abs(F.col("weight_sum") - 1.0) > tolerance).alias("has_invalid_weight_sum"),
    )


def invoice_item_aggregates(invoice_items: DataFrame) -> DataFrame:
    """Per invoice: number of lines and their rounded total (orphan invoices kept)."""
    return (
        invoice_items.filter(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            rows().alias("invoice_item_count"),
            round2(exact_sum0("line_total")).alias("invoice_item_total"),
        )
    )


def payment_aggregates(payments: DataFrame) -> DataFrame:
    """Per invoice: distinct payments, rounded amount paid, first and last payment.

    ``payments`` must have ``paid_at`` parsed. A payment delivered twice is an
    exact copy, so grouping by (invoice, payment) first counts it once; that
    first grouping also spreads an invoice with many payments over many tasks.
    """
    per_payment = (
        payments.filter(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id", "payment_id")
        .agg(
            F.max(exact("amount")).alias("_amount"),
            F.min("paid_at").alias("_first"),
            F.max("paid_at").alias("_last"),
        )
    )
    return per_payment.groupBy("invoice_id").agg(
        rows().alias("payment_count"),
        round2(F.coalesce(F.sum("_amount").cast("double"), F.lit(0.0))).alias("paid_amount"),
        F.min("_first").alias("first_payment_at"),
        F.max("_last").alias("last_payment_at"),
    )


def contact_aggregates(opportunity_contacts: DataFrame) -> DataFrame:
    """Per opportunity: distinct contacts; one with only null contacts has none."""
    counted = opportunity_contacts.groupBy("opportunity_id").agg(F.count_distinct("contact_id").alias("contact_count"))
    return counted.withColumn("has_contacts", F.col("contact_count") > 0)


ACTIVITY_PIVOT_COLUMNS = (
    ["opportunity_id", "activity_count"]
    + [f"{t}_activity_count" for t in ACTIVITY_TYPES]
    + ["first_activity_at", "last_activity_at"]
)


def activity_pivot(activities: DataFrame) -> DataFrame:
    """Per opportunity: activities, first and last time, and a count per type.

    ``activities`` must have ``occurred_at`` parsed. Re-delivered copies count
    once. Types are matched exactly, so unknown or miscased types count only in
    the total. One conditional aggregate replaces a pivot and a re-join.
    """
    per_activity = (
        activities.filter(F.col("opportunity_id").isNotNull())
        .groupBy("opportunity_id", "activity_id")
        .agg(
            *[F.max((F.col("type") == t).cast("int")).alias(f"_{t}") for t in ACTIVITY_TYPES],
            F.min("occurred_at").alias("_first"),
            F.max("occurred_at").alias("_last"),
        )
    )
    return per_activity.groupBy("opportunity_id").agg(
        rows().alias("activity_count"),
        *[F.coalesce(F.sum(f"_{t}"), F.lit(0)).cast("bigint").alias(f"{t}_activity_count") for t in ACTIVITY_TYPES],
        F.min("_first").alias("first_activity_at"),
        F.max("_last").alias("last_activity_at"),
    )


def _distinct_in_small_domain(column: str) -> F.Column:
    """Distinct non-null values of a column drawn from a short fixed list.

    The per-group set is bounded by the list (currencies, product categories),
    so it is collected in the aggregation buffer instead of paying the extra
    shuffle of an exact distinct count.
    """
    return F.size(F.collect_set(column)).cast("bigint")


def student_academic_rollup(academic_performance: DataFrame) -> DataFrame:
    """Per student of the academic mart: enrollments by status, credits, grades."""
    status = F.col("enrollment_status")
    completed = status == "completed"
    return (
        academic_performance.filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            rows().alias("courses_enrolled"),
            F.count_if(completed).alias("courses_completed"),
            F.count_if(status == "active").alias("courses_active"),
            F.count_if(status == "failed").alias("courses_failed"),
            F.count_if(status == "dropped").alias("courses_dropped"),
            F.coalesce(F.sum("credits"), F.lit(0)).cast("bigint").alias("total_credits_enrolled"),
            F.coalesce(F.sum(F.when(completed, F.col("credits"))), F.lit(0)).cast("bigint").alias("total_credits_completed"),
            F.coalesce(F.sum("assessment_count"), F.lit(0)).cast("bigint").alias("assessment_count"),
            count_true("has_grades").alias("enrollments_with_grades"),
            count_true("has_invalid_weight_sum").alias("enrollments_with_invalid_weight_sum"),
            F.avg("normalized_grade").alias("average_normalized_grade"),
        )
    )


def student_invoice_rollup(invoice_financial: DataFrame) -> DataFrame:
    """Per student of the billing mart: invoice counts by status and problem.

    No amounts are summed, since one student's invoices may be in several currencies.
    """
    status = F.col("invoice_status")
    return (
        invoice_financial.filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            rows().alias("invoice_count"),
            F.count_if(status == "paid").alias("paid_invoice_count"),
            F.count_if(status == "pending").alias("pending_invoice_count"),
            F.count_if(status == "overdue").alias("overdue_invoice_count"),
            count_true("is_outstanding").alias("outstanding_invoice_count"),
            count_true("is_overpaid").alias("overpaid_invoice_count"),
            count_where("NOT has_invoice_items").alias("invoices_without_items"),
            count_where("NOT has_payments").alias("invoices_without_payments"),
            count_where("has_invoice_items AND NOT invoice_items_match_header").alias("invoice_item_mismatch_count"),
            count_where("NOT payment_status_matches_balance").alias("payment_status_mismatch_count"),
            _distinct_in_small_domain("currency").alias("invoice_currency_count"),
        )
    )


def student_subscription_rollup(subscription_portfolio: DataFrame) -> DataFrame:
    """Per student of the subscription mart: subscriptions by status and quality."""
    status = F.col("subscription_status")
    return (
        subscription_portfolio.filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            rows().alias("subscription_count"),
            count_true("is_active").alias("active_subscription_count"),
            F.count_if(status == "paused").alias("paused_subscription_count"),
            F.count_if(status == "cancelled").alias("cancelled_subscription_count"),
            count_true("invalid_end_date_flag").alias("invalid_end_date_count"),
            _distinct_in_small_domain("product_category").alias("subscription_product_category_count"),
            F.avg("duration_days").alias("average_subscription_duration_days"),
        )
    )
