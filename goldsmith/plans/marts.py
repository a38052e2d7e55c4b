"""The seven Gold marts, each one row per row of its driving table.

Builders take Silver DataFrames and return lazy plans; nothing runs until a
contract or a sink acts on them. Children are aggregated to the parent grain
before joining (see ``goldsmith.plans.aggregates``), and joins are ordered
so that the largest table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import (
    flag,
    full_name,
    round2,
)
from goldsmith.operators.joins import lookup_join
from goldsmith.plans import aggregates as agg
from goldsmith.sources.catalog import ACTIVITY_TYPES, MONEY_TOLERANCE

ACADEMIC_PERFORMANCE_COLUMNS = [
    "enrollment_id", "student_id", "customer_id", "course_id", "course_code", "course_name",
    "department", "credits", "professor_id", "semester_id", "enrolled_at", "enrollment_status",
    "assessment_count", "weight_sum", "normalized_grade", "has_grades", "has_invalid_weight_sum",
]

INVOICE_FINANCIAL_COLUMNS = [
    "invoice_id", "customer_id", "student_id", "customer_segment", "customer_country", "issued_at",
    "due_at", "invoice_status", "currency", "invoice_total", "invoice_item_count",
    "invoice_item_total", "invoice_item_difference", "payment_count", "paid_amount",
    "first_payment_at", "last_payment_at", "balance_amount", "outstanding_amount",
    "overpayment_amount", "has_invoice_items", "has_payments", "is_student_customer",
    "invoice_items_match_header", "is_balanced", "is_outstanding", "is_overpaid",
    "payment_status_matches_balance",
]

PRODUCT_SALES_COLUMNS = [
    "invoice_item_id", "invoice_id", "customer_id", "student_id", "is_student_customer",
    "customer_segment", "customer_country", "product_id", "sku", "product_name", "product_category",
    "product_monthly_price", "product_active", "issued_at", "invoice_status", "currency", "quantity",
    "unit_price", "line_total",
]

SUBSCRIPTION_PORTFOLIO_COLUMNS = [
    "subscription_id", "customer_id", "student_id", "is_student_customer", "customer_segment",
    "customer_country", "customer_created_at", "product_id", "sku", "product_name",
    "product_category", "product_monthly_price", "product_active", "subscription_status",
    "start_date", "end_date", "duration_days", "is_active", "invalid_end_date_flag",
]

CRM_OPPORTUNITY_COLUMNS = [
    "opportunity_id", "opportunity_name", "account_id", "stage", "amount", "created_at",
    "close_date", "activity_count",
    *[f"{t}_activity_count" for t in ACTIVITY_TYPES],
    "first_activity_at", "last_activity_at", "has_activities", "is_open", "is_closed", "is_won",
    "is_lost", "invalid_close_date_flag",
]

CRM_LEAD_COLUMNS = [
    "lead_id", "first_name", "last_name", "lead_name", "email", "lead_source", "lead_status",
    "lead_score", "created_at", "is_new", "is_contacted", "is_qualified", "is_converted", "is_lost",
    "is_open", "is_closed",
]

# Whole days from start to end, rounded down; null when either is null.
WHOLE_DAYS_SQL = (
    "CAST((timestampdiff(MICROSECOND, {start}, {end}) - pmod(timestampdiff(MICROSECOND, {start}, {end}), "
    "86400000000)) / 86400000000 AS BIGINT)"
)

STUDENT_360_COUNTS = [
    "courses_enrolled", "courses_completed", "courses_active", "courses_failed", "courses_dropped",
    "total_credits_enrolled", "total_credits_completed", "assessment_count",
    "enrollments_with_grades", "enrollments_with_invalid_weight_sum",
    "invoice_count", "paid_invoice_count", "pending_invoice_count", "overdue_invoice_count",
    "outstanding_invoice_count", "overpaid_invoice_count", "invoices_without_items",
    "invoices_without_payments", "invoice_item_mismatch_count", "payment_status_mismatch_count",
    "invoice_currency_count",
    "subscription_count", "active_subscription_count", "paused_subscription_count",
    "cancelled_subscription_count", "invalid_end_date_count", "subscription_product_category_count",
]

# The six activity flags of the student view and the count each one tests.
STUDENT_360_FLAGS = {
    "has_academic_activity": "courses_enrolled",
    "has_billing_activity": "invoice_count",
    "has_subscription_history": "subscription_count",
    "has_active_subscription": "active_subscription_count",
    "has_outstanding_invoices": "outstanding_invoice_count",
    "has_overdue_invoices": "overdue_invoice_count",
}

STUDENT_360_COLUMNS = [
    "student_id", "customer_id", "student_first_name", "student_last_name", "student_email",
    "birth_date", "student_enrolled_at", "student_country", "customer_first_name",
    "customer_last_name", "customer_email", "customer_country", "customer_created_at",
    "customer_segment", "courses_enrolled", "courses_completed", "courses_active", "courses_failed",
    "courses_dropped", "total_credits_enrolled", "total_credits_completed", "assessment_count",
    "enrollments_with_grades", "enrollments_with_invalid_weight_sum", "average_normalized_grade",
    "has_academic_activity", "invoice_count", "paid_invoice_count", "pending_invoice_count",
    "overdue_invoice_count", "outstanding_invoice_count", "overpaid_invoice_count",
    "invoices_without_items", "invoices_without_payments", "invoice_item_mismatch_count",
    "payment_status_mismatch_count", "invoice_currency_count", "has_billing_activity",
    "has_outstanding_invoices", "has_overdue_invoices", "subscription_count",
    "active_subscription_count", "paused_subscription_count", "cancelled_subscription_count",
    "invalid_end_date_count", "subscription_product_category_count",
    "average_subscription_duration_days", "has_subscription_history", "has_active_subscription",
]


def customer_student_bridge(customers: DataFrame) -> DataFrame:
    """Customers with a non-null external reference, mapped to ``student_id``.

    The reference is trusted as given; it is not checked against students.
    """
    return customers.filter(F.col("external_ref").isNotNull()).select(
        "customer_id", F.col("external_ref").alias("student_id")
    )


def _customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.col("external_ref").alias("student_id"),
        F.col("segment").alias("customer_segment"),
        F.col("country").alias("customer_country"),
    )


def _product_attributes(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        "sku",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        round2("monthly_price").alias("product_monthly_price"),
        F.col("active").alias("product_active"),
    )


def academic_performance(enrollments: DataFrame, courses: DataFrame, customers: DataFrame,
                         grades: DataFrame) -> DataFrame:
    """One row per enrollment with course, paying customer and weighted grade."""
    course = courses.select(
        "course_id",
        F.col("code").alias("course_code"),
        F.col("name").alias("course_name"),
        "department",
        "credits",
        "professor_id",
    )
    base = enrollments.select(
        "enrollment_id", "student_id", "course_id", "semester_id", "enrolled_at",
        F.col("status").alias("enrollment_status"),
    )
    joined = (
        base.join(agg.grade_aggregates(grades), "enrollment_id", "left")
        .join(course, "course_id", "left")
    )
    joined = lookup_join(joined, customer_student_bridge(customers), "student_id", "customers.external_ref")
    derived = {
        "assessment_count": "CAST(coalesce(assessment_count, 0) AS BIGINT)",
        "has_grades": "coalesce(has_grades, false)",
        "has_invalid_weight_sum": "coalesce(has_invalid_weight_sum, false)",
    }
    return joined.selectExpr(*[f"{derived[c]} AS {c}" if c in derived else c for c in ACADEMIC_PERFORMANCE_COLUMNS])


def invoice_financial(invoices: DataFrame, invoice_items: DataFrame, payments: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """One row per invoice reconciling header, lines and payments.

    Amounts are rounded to cents before any comparison. The two aggregates
    arrive partitioned by invoice, so only the invoices are shuffled to meet
    them; the customer attributes are joined last.
    """
    header = invoices.select(
        "invoice_id", "customer_id", "issued_at", "due_at",
        F.col("status").alias("invoice_status"), "currency",
        round2("total").alias("invoice_total"),
    )
    joined = (
        header.join(agg.invoice_item_aggregates(invoice_items), "invoice_id", "left")
        .join(agg.payment_aggregates(payments), "invoice_id", "left")
    )
    joined = lookup_join(joined, _customer_attributes(customers), "customer_id", "customers")
    # Projections written as SQL: first fill the missing counts and sums
    # and round the differences to cents, then derive the balance states.
    # A comparison with null is false (coalesce), applied before negation.
    tol = MONEY_TOLERANCE
    cents = "rint(CAST({} AS DOUBLE) * 100) / 100 + 0.0"
    filled = joined.selectExpr(
        *[c for c in joined.columns if c not in ("invoice_item_count", "invoice_item_total", "payment_count",
                                                  "paid_amount")],
        "CAST(coalesce(invoice_item_count, 0) AS BIGINT) AS invoice_item_count",
        "coalesce(invoice_item_total, 0.0) AS invoice_item_total",
        "CAST(coalesce(payment_count, 0) AS BIGINT) AS payment_count",
        "coalesce(paid_amount, 0.0) AS paid_amount",
    )
    amounts = filled.selectExpr(
        "*",
        cents.format("invoice_item_total - invoice_total") + " AS invoice_item_difference",
        cents.format("invoice_total - paid_amount") + " AS balance_amount",
        "invoice_item_count > 0 AS has_invoice_items",
        "payment_count > 0 AS has_payments",
        "student_id IS NOT NULL AS is_student_customer",
    )
    outstanding = f"coalesce(balance_amount > {tol}, false)"
    df = amounts.selectExpr(
        "*",
        "CASE WHEN balance_amount < 0 THEN 0.0 ELSE balance_amount END + 0.0 AS outstanding_amount",
        "CASE WHEN -balance_amount < 0 THEN 0.0 ELSE -balance_amount END + 0.0 AS overpayment_amount",
        f"has_invoice_items AND coalesce(abs(invoice_item_difference) <= {tol}, false) AS invoice_items_match_header",
        f"coalesce(abs(balance_amount) <= {tol}, false) AS is_balanced",
        f"{outstanding} AS is_outstanding",
        f"coalesce(-balance_amount > {tol}, false) AS is_overpaid",
        f"coalesce((invoice_status = 'paid' AND NOT {outstanding})"
        f" OR (invoice_status IN ('pending', 'overdue') AND {outstanding}), false) AS payment_status_matches_balance",
    )
    return df.select(*INVOICE_FINANCIAL_COLUMNS)


def product_sales(invoice_items: DataFrame, invoices: DataFrame, products: DataFrame,
                  customers: DataFrame) -> DataFrame:
    """One row per invoice line with its invoice, customer and product.

    Invoices are enriched with their customer first, at invoice grain, so the
    line table (the largest) is shuffled once, on ``invoice_id``, and
    before it gets the texts of its products.
    """
    header = invoices.select(
        "invoice_id", "customer_id", "issued_at",
        F.col("status").alias("invoice_status"), "currency",
    )
    header = lookup_join(header, _customer_attributes(customers), "customer_id", "customers")
    lines = invoice_items.select(
        "invoice_item_id", "invoice_id", "product_id", "quantity",
        round2("unit_price").alias("unit_price"),
        round2("line_total").alias("line_total"),
    )
    joined = lookup_join(lines.join(header, "invoice_id", "left"), _product_attributes(products), "product_id", "products")
    return joined.withColumn("is_student_customer", F.col("student_id").isNotNull()).select(
        *PRODUCT_SALES_COLUMNS
    )


def subscription_portfolio(subscriptions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per Silver subscription with customer, product, duration and flags."""
    customer = customers.select(
        "customer_id",
        F.col("external_ref").alias("student_id"),
        F.col("segment").alias("customer_segment"),
        F.col("country").alias("customer_country"),
        F.col("created_at").alias("customer_created_at"),
    )
    base = subscriptions.select(
        "subscription_id", "customer_id", "product_id",
        F.col("status").alias("subscription_status"),
        "start_date", "end_date", "end_date_quality_valid",
    )
    joined = lookup_join(base, _product_attributes(products), "product_id", "products")
    joined = lookup_join(joined, customer, "customer_id", "customers")
    derived = {
        "is_student_customer": "student_id IS NOT NULL",
        "duration_days": WHOLE_DAYS_SQL.format(start="start_date", end="end_date"),
        "is_active": "coalesce(subscription_status = 'active', false)",
        "invalid_end_date_flag": "NOT coalesce(end_date_quality_valid, false)",
    }
    return joined.selectExpr(
        *[f"{derived[c]} AS {c}" if c in derived else c for c in SUBSCRIPTION_PORTFOLIO_COLUMNS]
    )


def crm_opportunity(opportunities: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per Silver opportunity with its activity mix and stage flags.

    A null or unknown stage is open, since open is defined as not closed.
    """
    base = opportunities.select(
        "opportunity_id",
        F.col("name").alias("opportunity_name"),
        "account_id", "stage",
        round2("amount").alias("amount"),
        "created_at", "close_date", "close_date_quality_valid",
    )
    counts = ["activity_count"] + [f"{t}_activity_count" for t in ACTIVITY_TYPES]
    joined = base.join(agg.activity_pivot(activities), "opportunity_id", "left")
    won, lost = "coalesce(stage = 'won', false)", "coalesce(stage = 'lost', false)"
    derived = {c: f"CAST(coalesce({c}, 0) AS BIGINT)" for c in counts}
    derived.update({
        "has_activities": "coalesce(activity_count, 0) > 0",
        "is_won": won,
        "is_lost": lost,
        "is_closed": f"{won} OR {lost}",
        "is_open": f"NOT ({won} OR {lost})",
        "invalid_close_date_flag": "NOT coalesce(close_date_quality_valid, false)",
    })
    return joined.selectExpr(*[f"{derived[c]} AS {c}" if c in derived else c for c in CRM_OPPORTUNITY_COLUMNS])


def lead_flags(status_column: str = "lead_status") -> dict:
    status = F.col(status_column)
    flags = {f"is_{s}": flag(status == s) for s in ("new", "contacted", "qualified", "converted", "lost")}
    flags["is_open"] = flag(status.isin("new", "contacted", "qualified"))
    flags["is_closed"] = flag(status.isin("converted", "lost"))
    return flags


def crm_lead(leads: DataFrame) -> DataFrame:
    """One row per lead with full name and one flag per funnel status.

    Unlike opportunities, an unknown status is neither open nor closed.
    """
    base = leads.select(
        "lead_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("lead_name"),
        "email",
        F.col("source").alias("lead_source"),
        F.col("status").alias("lead_status"),
        F.col("score").alias("lead_score"),
        "created_at",
    )
    return base.withColumns(lead_flags()).select(*CRM_LEAD_COLUMNS)


def student_360(students: DataFrame, customers: DataFrame, academic: DataFrame,
                invoice_fin: DataFrame, subscriptions_mart: DataFrame) -> DataFrame:
    """One row per student: profile, paying customer and three rollups.

    Every join is on ``student_id``, and each right side arrives aggregated by
    it, so the rollups meet the students without further shuffles of their own.
    """
    profile = students.select(
        "student_id",
        F.col("first_name").alias("student_first_name"),
        F.col("last_name").alias("student_last_name"),
        F.col("email").alias("student_email"),
        "birth_date",
        F.col("enrolled_at").alias("student_enrolled_at"),
        F.col("country").alias("student_country"),
    )
    customer = customers.filter(F.col("external_ref").isNotNull()).select(
        F.col("external_ref").alias("student_id"),
        "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("email").alias("customer_email"),
        F.col("country").alias("customer_country"),
        F.col("created_at").alias("customer_created_at"),
        F.col("segment").alias("customer_segment"),
    )
    joined = (
        lookup_join(profile, customer, "student_id", "customers.external_ref")
        .join(agg.student_academic_rollup(academic), "student_id", "left")
        .join(agg.student_invoice_rollup(invoice_fin), "student_id", "left")
        .join(agg.student_subscription_rollup(subscriptions_mart), "student_id", "left")
    )
    # One projection, written as SQL: counts are zero-filled, means rounded
    # to cents, and each flag tests its count.
    derived = {c: f"CAST(coalesce({c}, 0) AS BIGINT)" for c in STUDENT_360_COUNTS}
    derived.update({
        c: f"rint(CAST({c} AS DOUBLE) * 100) / 100 + 0.0"
        for c in ("average_normalized_grade", "average_subscription_duration_days")
    })
    derived.update({name: f"coalesce({count}, 0) > 0" for name, count in STUDENT_360_FLAGS.items()})
    return joined.selectExpr(*[f"{derived[c]} AS {c}" if c in derived else c for c in STUDENT_360_COLUMNS])
