"""Headline KPIs over the marts.

Each function takes mart DataFrames and returns a small result DataFrame.
Global figures are one aggregate; per-group figures one ``groupBy`` with
partial aggregation; top-k uses a distributed sort-limit. Money is only
summed within one currency.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldsmith.functions.expr import count_true, count_where, exact_sum0, ratio, round2, rows, share_where
from goldsmith.operators.joins import lookup_join
from goldsmith.operators.rank import top_k_ranked
from goldsmith.plans.aggregates import payment_aggregates
from goldsmith.sources.catalog import LEAD_STATUSES, MONEY_TOLERANCE


def academic_kpis(academic_performance: DataFrame) -> DataFrame:
    """Enrollments, students, outcome rates over all rows, mean grade, bad weights."""
    return academic_performance.agg(
        rows().alias("enrollments"),
        F.count_distinct("student_id").alias("students"),
        share_where("enrollment_status = 'completed'").alias("completion_rate"),
        share_where("enrollment_status = 'failed'").alias("failure_rate"),
        share_where("enrollment_status = 'dropped'").alias("dropout_rate"),
        share_where("enrollment_status = 'active'").alias("active_rate"),
        F.avg("normalized_grade").alias("average_grade"),
        count_true("has_invalid_weight_sum").alias("invalid_weight_enrollments"),
    )


def status_distribution(enrollments: DataFrame, invoices: DataFrame, subscriptions: DataFrame,
                        opportunities: DataFrame) -> DataFrame:
    """Rows per status value of four tables, ranked within each dimension.

    Values are kept as stored; nulls are left out. Ranking is by rows
    descending, ties by value ascending. The window is partitioned by
    dimension and runs over already aggregated counts, one row per value.
    """
    parts = [
        (enrollments, "status", "enrollment_status"),
        (invoices, "status", "invoice_status"),
        (subscriptions, "status", "subscription_status"),
        (opportunities, "stage", "opportunity_stage"),
    ]
    counts = None
    for df, column, dimension in parts:
        c = (
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(rows().alias("rows"))
            .select(F.lit(dimension).alias("dimension"), "value", "rows")
        )
        counts = c if counts is None else counts.unionByName(c)
    w = Window.partitionBy("dimension").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("bigint"))


def department_performance(academic_performance: DataFrame) -> DataFrame:
    """Per department, graded enrollments only: students, mean grade, completion."""
    return (
        academic_performance.filter(F.col("has_grades") & F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            rows().alias("graded_enrollments"),
            F.count_distinct("student_id").alias("students"),
            F.avg("normalized_grade").alias("average_grade"),
            share_where("enrollment_status = 'completed'").alias("completion_rate"),
        )
    )


def billing_by_currency(invoice_financial: DataFrame) -> DataFrame:
    """Per currency: amounts, balance states, overdue rate and item alerts."""
    has_items = F.col("has_invoice_items")
    matches = F.col("invoice_items_match_header")
    return (
        invoice_financial.filter(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(
            rows().alias("invoices"),
            round2(exact_sum0("invoice_total")).alias("invoiced_amount"),
            round2(exact_sum0("paid_amount")).alias("paid_amount"),
            round2(exact_sum0("outstanding_amount")).alias("outstanding_amount"),
            round2(exact_sum0("overpayment_amount")).alias("overpayment_amount"),
            count_true("is_outstanding").alias("outstanding_invoices"),
            count_where("outstanding_amount > 0").alias("positive_balance_invoices"),
            count_where("invoice_status = 'overdue'").alias("overdue_invoices"),
            share_where("invoice_status = 'overdue'").alias("overdue_rate"),
            count_where("NOT has_invoice_items").alias("invoices_without_items"),
            count_where("NOT has_payments").alias("invoices_without_payments"),
            count_where("has_invoice_items AND NOT invoice_items_match_header").alias("strict_item_mismatches"),
            count_where("NOT invoice_items_match_header").alias("item_quality_alerts"),
        )
    )


def top_products(product_sales: DataFrame, k: int = 10) -> DataFrame:
    """Top products by sales amount in the currency with the most sales lines.

    Sales are reduced to one row per currency and product first. Sorted by the
    lines of their currency, the wanted products come first. Only their lines
    are read again, to count invoices: different invoices of all products would
    fill a task's memory with a row for nearly every line.
    """
    sales = product_sales.filter(F.col("currency").isNotNull())
    per_product = (
        sales.groupBy("currency", "product_id", "sku", "product_name")
        .agg(
            round2(exact_sum0("line_total")).alias("sales_amount"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            rows().alias("_lines"),
        )
        .withColumn("_currency_lines", F.sum("_lines").over(Window.partitionBy("currency")))
    )
    key = [-F.col("_currency_lines"), F.col("currency"), F.col("product_id").isNull(), -F.col("sales_amount"), F.col("product_id")]
    top = top_k_ranked(per_product, k, order=key, sort_key=key, first_only="currency").filter("product_id IS NOT NULL")
    invoices = (sales.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
                .groupBy("currency", "product_id").agg(F.count_distinct("invoice_id").alias("invoices")))
    return top.join(invoices, ["currency", "product_id"]).select(
        "rank", "currency", "product_id", "sku", "product_name", "sales_amount", "units", "invoices")


def subscription_kpis(subscription_portfolio: DataFrame) -> DataFrame:
    return subscription_portfolio.agg(
        rows().alias("subscriptions"),
        count_true("is_active").alias("active_subscriptions"),
        share_where("is_active").alias("active_rate"),
        count_true("is_student_customer").alias("student_subscriptions"),
        count_true("invalid_end_date_flag").alias("invalid_end_dates"),
        F.avg("duration_days").alias("average_duration_days"),
    )


def subscriptions_by_category(subscription_portfolio: DataFrame) -> DataFrame:
    return (
        subscription_portfolio.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            rows().alias("subscriptions"),
            count_true("is_active").alias("active_subscriptions"),
            share_where("is_active").alias("active_rate"),
        )
    )


def opportunity_kpis(crm_opportunity: DataFrame) -> DataFrame:
    """Stage counts, win rate over closed opportunities and activity coverage."""
    return crm_opportunity.agg(
        rows().alias("opportunities"),
        count_true("is_open").alias("open_opportunities"),
        count_true("is_closed").alias("closed_opportunities"),
        count_true("is_won").alias("won_opportunities"),
        count_true("is_lost").alias("lost_opportunities"),
        ratio(count_true("is_won"), count_true("is_closed")).alias("win_rate"),
        F.coalesce(F.avg("activity_count"), F.lit(0.0)).alias("average_activities"),
        count_where("NOT has_activities").alias("without_activities"),
        count_true("invalid_close_date_flag").alias("invalid_close_dates"),
    )


def lead_funnel(crm_lead: DataFrame) -> DataFrame:
    """Leads per funnel stage, in funnel order; absent stages show 0."""
    spark = crm_lead.sparkSession
    stages = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(LEAD_STATUSES)], "stage_order bigint, stage string"
    )
    counts = (
        crm_lead.filter(F.col("lead_status").isin(*LEAD_STATUSES))
        .groupBy(F.col("lead_status").alias("stage"))
        .agg(rows().alias("leads"))
    )
    return (
        stages.join(counts, "stage", "left")
        .select("stage_order", "stage", F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"))
    )


def lead_kpis(crm_lead: DataFrame) -> DataFrame:
    return crm_lead.agg(
        rows().alias("leads"),
        count_true("is_converted").alias("converted_leads"),
        count_true("is_qualified").alias("qualified_leads"),
        count_true("is_lost").alias("lost_leads"),
        share_where("is_converted").alias("conversion_rate"),
        F.avg("lead_score").alias("average_score"),
        F.count_distinct("lead_source").alias("lead_sources"),
    )


def conversion_by_source(crm_lead: DataFrame) -> DataFrame:
    return (
        crm_lead.filter(F.col("lead_source").isNotNull())
        .groupBy("lead_source")
        .agg(
            rows().alias("leads"),
            count_true("is_converted").alias("converted_leads"),
            F.avg("lead_score").alias("average_score"),
            share_where("is_converted").alias("conversion_rate"),
        )
    )


def student_360_kpis(student_360: DataFrame) -> DataFrame:
    return student_360.agg(
        rows().alias("students"),
        count_true("has_academic_activity").alias("with_academic_activity"),
        count_true("has_billing_activity").alias("with_billing_activity"),
        count_true("has_subscription_history").alias("with_subscription_history"),
        count_true("has_active_subscription").alias("with_active_subscription"),
        count_true("has_outstanding_invoices").alias("with_outstanding_invoices"),
        count_true("has_overdue_invoices").alias("with_overdue_invoices"),
    )


def grade_by_subscription(student_360: DataFrame) -> DataFrame:
    """Graded students with and without an active subscription."""
    return (
        student_360.filter(F.col("average_normalized_grade").isNotNull())
        .groupBy("has_active_subscription")
        .agg(
            rows().alias("students"),
            F.avg("average_normalized_grade").alias("average_grade"),
            F.avg("courses_completed").alias("average_completed_courses"),
            share_where("has_overdue_invoices").alias("overdue_rate"),
        )
        .select(
            "has_active_subscription",
            F.when(F.col("has_active_subscription"), F.lit("with active subscription"))
            .otherwise(F.lit("without active subscription"))
            .alias("label"),
            "students", "average_grade", "average_completed_courses", "overdue_rate",
        )
    )


def quality_indicators(academic_performance: DataFrame, invoice_financial: DataFrame,
                       subscription_portfolio: DataFrame, crm_opportunity: DataFrame) -> DataFrame:
    """Seven data-quality indicators across the marts, each always present."""
    ap = academic_performance.agg(count_true("has_invalid_weight_sum").alias("invalid_weight_sums"))
    fin = invoice_financial.agg(
        count_where("NOT has_invoice_items").alias("invoices_without_items"),
        count_where("NOT has_payments").alias("invoices_without_payments"),
        count_where("has_invoice_items AND NOT invoice_items_match_header").alias("strict_item_mismatches"),
        count_where("NOT invoice_items_match_header").alias("item_quality_alerts"),
    )
    sp = subscription_portfolio.agg(count_true("invalid_end_date_flag").alias("invalid_end_dates"))
    co = crm_opportunity.agg(count_true("invalid_close_date_flag").alias("invalid_close_dates"))

    def long(df: DataFrame, mart: str) -> DataFrame:
        return df.unpivot([], df.columns, "indicator", "affected_rows").select(
            "indicator", F.lit(mart).alias("mart"), F.col("affected_rows").cast("bigint")
        )

    return (
        long(ap, "academic_performance")
        .unionByName(long(fin, "invoice_financial"))
        .unionByName(long(sp, "subscription_portfolio"))
        .unionByName(long(co, "crm_opportunity"))
    )


def insights(academic_performance: DataFrame, invoice_financial: DataFrame, student_360: DataFrame,
             crm_lead: DataFrame) -> DataFrame:
    """Six headline findings, each one row of (finding, subject, value).

    Every mart is read once and reduced to one row that holds its findings.
    """
    academic = academic_performance.groupBy("department").agg(
        F.avg(F.when(F.col("has_grades"), F.col("normalized_grade"))).alias("grade"),
        count_true("has_grades").alias("graded"),
        count_true("has_invalid_weight_sum").alias("invalid"),
    ).agg(
        F.min(F.expr("CASE WHEN department IS NOT NULL AND graded > 0 THEN struct(coalesce(-grade, double('Infinity')) AS order, department, grade) END"))
        .alias("best"),
        F.coalesce(F.sum("invalid"), F.lit(0)).alias("invalid"),
    )
    billing = invoice_financial.agg(count_where("has_invoice_items AND NOT invoice_items_match_header").alias("mismatches"))
    students = student_360.agg(
        share_where("has_active_subscription").alias("share"),
        (F.avg(F.when(F.col("has_active_subscription"), F.col("average_normalized_grade")))
         - F.avg(F.when(~F.col("has_active_subscription"), F.col("average_normalized_grade")))).alias("gap"),
    )
    leads = conversion_by_source(crm_lead).agg(
        F.min(F.struct((-F.col("conversion_rate")).alias("order"), (-F.col("leads")).alias("leads"), "lead_source", "conversion_rate")).alias("best"))

    def findings(one: DataFrame, **found: tuple[str, str]) -> DataFrame:
        structs = [f"struct('{name}' AS finding, CAST({subject} AS STRING) AS subject, CAST({value} AS DOUBLE) AS value)"
                   for name, (subject, value) in found.items()]
        return one.select(F.expr(f"inline(array({', '.join(structs)}))"))

    return (
        findings(academic, best_department=("best.department", "best.grade"), invalid_weight_enrollments=("NULL", "invalid"))
        .unionByName(findings(billing, strict_item_mismatches=("NULL", "mismatches")))
        .unionByName(findings(students, active_subscription_share=("NULL", "share"), grade_gap=("NULL", "gap")))
        .unionByName(findings(leads, best_lead_source=("best.lead_source", "best.conversion_rate")))
    )


#: The findings as sentences: area, finding, and text with {subject} and the value as {decimal}, {count} or {percent}.
REPORT = (
    ("Académico", "best_department", "El departamento con mayor nota normalizada promedio es {subject} con {decimal}."),
    ("Calidad académica", "invalid_weight_enrollments", "{count} inscripciones presentan pesos que no suman 1."),
    ("Facturación", "strict_item_mismatches", "{count} facturas presentan diferencias entre cabecera y líneas."),
    ("Suscripciones", "active_subscription_rate", "{percent} de las suscripciones se encuentran activas."),
    ("CRM", "best_lead_source", "La fuente con mayor conversión observada es {subject} con {percent}."),
    ("Student 360", "grade_gap", "La diferencia observada de nota promedio entre estudiantes con y sin suscripción activa es {decimal} puntos. "
                                 "Este resultado describe asociación, no causalidad."),
)


def insight_report(findings: DataFrame, subscription_portfolio: DataFrame) -> DataFrame:
    """The findings of ``insights`` as finished sentences, one for each area; null where a finding has no value.

    Counts have thousands separators; other numbers are rounded to two
    decimals, halves to even. The share of active subscriptions is over all
    subscriptions.
    """
    active = subscription_portfolio.agg(share_where("is_active").alias("value")).selectExpr(
        "'active_subscription_rate' AS finding", "CAST(NULL AS STRING) AS subject", "value")
    cents = "(rint({} * 100) / 100 + 0.0)"
    values = {"{subject}": "subject", "{count}": "format_string('%,d', CAST(value AS BIGINT))",
              "{decimal}": f"format_string('%.2f', {cents.format('value')})", "{percent}": f"format_string('%.2f%%', {cents.format('value * 100')})"}

    def sentence(text: str) -> str:
        parts = re.split(r"(\{\w+\})", text)
        return "concat(" + ", ".join(values.get(part, f"'{part}'") for part in parts) + ")"

    areas = " ".join(f"WHEN '{finding}' THEN '{area}'" for area, finding, _ in REPORT)
    texts = " ".join(f"WHEN '{finding}' THEN {sentence(text)}" for _, finding, text in REPORT)
    return findings.unionByName(active).selectExpr(
        f"CASE finding {areas} END AS area", f"CASE WHEN value IS NOT NULL THEN CASE finding {texts} END END AS insight").where("area IS NOT NULL")


def payment_timeliness(invoice_financial: DataFrame, payments: DataFrame) -> DataFrame:
    """Per currency: how invoices were settled against their due date.

    An invoice is paid on time when the payments up to the end of its due day
    settle it, whatever came later; paid late when it is settled only by now;
    part-paid when payments leave something open; unpaid without any. Invoices
    without a due date are neither on time nor late. Days late are whole days
    from the due day to the last payment, averaged over late invoices.
    """
    due = invoice_financial.select("invoice_id", F.to_date("due_at").alias("_due"))
    in_time = payments.join(due, "invoice_id").filter(F.to_date("paid_at") <= F.col("_due"))
    by_due = payment_aggregates(in_time).select("invoice_id", F.col("paid_amount").alias("_paid_by_due"))
    settled = "NOT is_outstanding AND has_payments AND due_at IS NOT NULL"
    on_time = f"({settled} AND coalesce(round(invoice_total - _paid_by_due, 2) <= {MONEY_TOLERANCE}, false))"
    late = f"({settled} AND NOT coalesce(round(invoice_total - _paid_by_due, 2) <= {MONEY_TOLERANCE}, false))"
    return (
        invoice_financial.filter(F.col("currency").isNotNull()).join(by_due, "invoice_id", "left")
        .groupBy("currency")
        .agg(
            rows().alias("invoices"),
            count_where(on_time).alias("paid_on_time"),
            count_where(late).alias("paid_late"),
            count_where("has_payments AND is_outstanding").alias("part_paid"),
            count_where("NOT has_payments").alias("unpaid"),
            ratio(F.count_if(F.expr(on_time)), F.count_if(F.expr(settled))).alias("on_time_rate"),
            F.avg(F.expr(f"CASE WHEN {late} THEN datediff(last_payment_at, due_at) END")).alias("average_days_late"),
        )
    )


def professor_performance(academic_performance: DataFrame, professors: DataFrame) -> DataFrame:
    """Per professor: courses, students, mean grade and dropout, with the name if it is known."""
    name = professors.select("professor_id", F.expr("first_name || ' ' || last_name").alias("professor_name"))
    figures = academic_performance.filter(F.col("professor_id").isNotNull()).groupBy("professor_id").agg(
        F.count_distinct("course_id").alias("courses"),
        F.count_distinct("student_id").alias("students"),
        rows().alias("enrollments"),
        count_true("has_grades").alias("graded_enrollments"),
        F.avg("normalized_grade").alias("average_grade"),
        count_where("enrollment_status = 'dropped'").alias("dropped_enrollments"),
        share_where("enrollment_status = 'dropped'").alias("dropout_rate"),
    )
    return lookup_join(figures, name, "professor_id", "professors").select("professor_id", "professor_name", *figures.columns[1:])


def invoice_aging(invoice_financial: DataFrame, as_of: str) -> DataFrame:
    """Per currency: outstanding amounts by how many days they are past due on ``as_of``."""
    band = """CASE WHEN days IS NULL THEN 'no_due_date' WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30'
                   WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE 'over_90' END"""
    return (
        invoice_financial.filter("is_outstanding AND currency IS NOT NULL")
        .withColumn("days", F.date_diff(F.lit(as_of).cast("date"), F.to_date("due_at")))
        .groupBy("currency", F.expr(band).alias("age_band"))
        .agg(
            rows().alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            round2(exact_sum0("outstanding_amount")).alias("outstanding_amount"),
        )
    )


def subscription_churn_by_category(subscription_portfolio: DataFrame) -> DataFrame:
    """Per product category: cancelled and paused shares, and how long cancelled ones lasted."""
    status = F.col("subscription_status")
    return (
        subscription_portfolio.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            rows().alias("subscriptions"),
            count_where("subscription_status = 'cancelled'").alias("cancelled_subscriptions"),
            count_where("subscription_status = 'paused'").alias("paused_subscriptions"),
            share_where("subscription_status = 'cancelled'").alias("cancellation_rate"),
            share_where("subscription_status = 'paused'").alias("pause_rate"),
            F.avg(F.when(status == "cancelled", F.col("duration_days"))).alias("average_cancelled_duration_days"),
        )
    )


def semester_outcomes(academic_performance: DataFrame) -> DataFrame:
    """Per semester: enrollments, students, outcome rates over all rows, mean grade."""
    return (
        academic_performance.filter(F.col("semester_id").isNotNull())
        .groupBy("semester_id")
        .agg(
            rows().alias("enrollments"),
            F.count_distinct("student_id").alias("students"),
            share_where("enrollment_status = 'completed'").alias("completion_rate"),
            share_where("enrollment_status = 'failed'").alias("failure_rate"),
            share_where("enrollment_status = 'dropped'").alias("dropout_rate"),
            F.avg("normalized_grade").alias("average_grade"),
        )
    )


def billing_by_country(invoice_financial: DataFrame) -> DataFrame:
    """Per customer country and currency: invoices and their amounts.

    Country is the paying customer's, as stored; invoices without a known
    customer form their own (null) country. Money is summed per currency only.
    """
    return (
        invoice_financial.filter(F.col("currency").isNotNull())
        .groupBy("customer_country", "currency")
        .agg(
            rows().alias("invoices"),
            round2(exact_sum0("invoice_total")).alias("invoiced_amount"),
            round2(exact_sum0("paid_amount")).alias("paid_amount"),
            round2(exact_sum0("outstanding_amount")).alias("outstanding_amount"),
            count_true("is_outstanding").alias("outstanding_invoices"),
        )
    )
