"""Jobs over one raw delivery folder: each takes ``(spark, raw_root)``.

A job reads the raw tables it needs, derives Silver and the marts lazily,
and returns the result as a DataFrame. Only checks and layer runs collect,
and only their small per-rule or per-table counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldsmith.plans import (
    aggregates,
    breakdowns,
    contracts,
    kpis,
    marts,
    measures,
    pipeline,
    profiles,
    quality,
    reconcile,
    selections,
    views,
)
from goldsmith.plans.gold import GoldModel
from goldsmith.plans.silver import silver_from_raw
from goldsmith.sources.catalog import TABLES
from goldsmith.sources.csv import CsvSource
from goldsmith.sources.tables import Lake, RawSource, layer_path, read_layer, read_raw


def _gold(spark: SparkSession, raw_root: str) -> GoldModel:
    return GoldModel.from_raw(spark, raw_root)


# Aggregates at parent grain.

def grade_aggregates(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.grade_aggregates(silver_from_raw(spark, raw_root)["grades"])


def invoice_item_aggregates(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.invoice_item_aggregates(silver_from_raw(spark, raw_root)["invoice_items"])


def payment_aggregates(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.payment_aggregates(silver_from_raw(spark, raw_root)["payments"])


def activity_pivot(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.activity_pivot(silver_from_raw(spark, raw_root)["activities"])


def customer_student_bridge(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.customer_student_bridge(silver_from_raw(spark, raw_root)["customers"])


def student_academic_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.student_academic_rollup(_gold(spark, raw_root).academic_performance)


def student_invoice_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.student_invoice_rollup(_gold(spark, raw_root).invoice_financial)


def student_subscription_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.student_subscription_rollup(_gold(spark, raw_root).subscription_portfolio)


# Marts.

def academic_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    return _gold(spark, raw_root).academic_performance


def invoice_financial(spark: SparkSession, raw_root: str) -> DataFrame:
    return _gold(spark, raw_root).invoice_financial


def product_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    return _gold(spark, raw_root).product_sales


def subscription_portfolio(spark: SparkSession, raw_root: str) -> DataFrame:
    return _gold(spark, raw_root).subscription_portfolio


def crm_opportunity(spark: SparkSession, raw_root: str) -> DataFrame:
    return _gold(spark, raw_root).crm_opportunity


def student_360(spark: SparkSession, raw_root: str) -> DataFrame:
    return _gold(spark, raw_root).student_360


# KPIs.

def academic_kpis(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.academic_kpis(_gold(spark, raw_root).academic_performance)


def status_distribution(spark: SparkSession, raw_root: str) -> DataFrame:
    s = silver_from_raw(spark, raw_root)
    return kpis.status_distribution(s.bronze("enrollments"), s.bronze("invoices"), s.bronze("subscriptions"),
                                    s.bronze("opportunities"))


def department_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.department_performance(_gold(spark, raw_root).academic_performance)


def billing_by_currency(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.billing_by_currency(_gold(spark, raw_root).invoice_financial)


def top_products(spark: SparkSession, raw_root: str) -> DataFrame:
    """The columns needed of the sales are stored once, as they are read twice."""
    gold = _gold(spark, raw_root)
    gold.use("product_sales", gold.product_sales.select(
        "currency", "invoice_id", "product_id", "sku", "product_name", "quantity", "line_total"))
    return kpis.top_products(_stored_marts(gold, spark, "product_sales")["product_sales"])


def subscription_kpis(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.subscription_kpis(_gold(spark, raw_root).subscription_portfolio)


def subscriptions_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.subscriptions_by_category(_gold(spark, raw_root).subscription_portfolio)


def opportunity_kpis(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.opportunity_kpis(_gold(spark, raw_root).crm_opportunity)


def student_360_kpis(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.student_360_kpis(_gold(spark, raw_root).student_360)


def grade_by_subscription(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.grade_by_subscription(_gold(spark, raw_root).student_360)


def quality_indicators(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return kpis.quality_indicators(g.academic_performance, g.invoice_financial, g.subscription_portfolio,
                                   g.crm_opportunity)


# Measures.

def measures_academic(spark: SparkSession, raw_root: str) -> DataFrame:
    return measures.evaluate(_gold(spark, raw_root).academic_performance, measures.academic_measures())


def measures_billing(spark: SparkSession, raw_root: str) -> DataFrame:
    return measures.money_by_currency(_gold(spark, raw_root).invoice_financial, measures.billing_measures())


def measures_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    return measures.money_by_currency(_gold(spark, raw_root).product_sales, measures.sales_measures())


def measures_subscription(spark: SparkSession, raw_root: str) -> DataFrame:
    return measures.evaluate(_gold(spark, raw_root).subscription_portfolio, measures.subscription_measures())


def measures_opportunity(spark: SparkSession, raw_root: str) -> DataFrame:
    return measures.evaluate(_gold(spark, raw_root).crm_opportunity, measures.opportunity_measures())


def measures_student(spark: SparkSession, raw_root: str) -> DataFrame:
    return measures.evaluate(_gold(spark, raw_root).student_360, measures.student_measures())


# Breakdowns.

def sliced_measures(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return breakdowns.sliced_measures(g.academic_performance, g.invoice_financial)


def grade_breakdowns(spark: SparkSession, raw_root: str) -> DataFrame:
    return breakdowns.grade_breakdowns(_gold(spark, raw_root).academic_performance)


def department_course_matrix(spark: SparkSession, raw_root: str) -> DataFrame:
    return breakdowns.department_course_matrix(_gold(spark, raw_root).academic_performance)


def top_dropout_courses(spark: SparkSession, raw_root: str) -> DataFrame:
    return breakdowns.top_dropout_courses(_gold(spark, raw_root).academic_performance)


def sales_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    return breakdowns.sales_by_category(_gold(spark, raw_root).product_sales)


def open_opportunities_by_stage(spark: SparkSession, raw_root: str) -> DataFrame:
    return breakdowns.open_opportunities_by_stage(_gold(spark, raw_root).crm_opportunity)


def student_segments(spark: SparkSession, raw_root: str) -> DataFrame:
    return breakdowns.student_segments(_gold(spark, raw_root).student_360)


def grade_by_product_category(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return breakdowns.grade_by_product_category(g.subscription_portfolio, g.student_360)


def billing_by_academic_outcome(spark: SparkSession, raw_root: str) -> DataFrame:
    return breakdowns.billing_by_academic_outcome(_gold(spark, raw_root).student_360)


# Data-quality checks: date parsing on Bronze (the raw tables), the rest on Silver.

def check_primary_key(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_primary_key(silver_from_raw(spark, raw_root))


def check_foreign_key(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_foreign_key(silver_from_raw(spark, raw_root))


def check_date_order(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_date_order(silver_from_raw(spark, raw_root))


def check_numeric_range(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_numeric_range(silver_from_raw(spark, raw_root))


def check_allowed_values(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_allowed_values(silver_from_raw(spark, raw_root))


def check_date_parsing(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_date_parsing(silver_from_raw(spark, raw_root))


def check_line_totals(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_line_totals(silver_from_raw(spark, raw_root))


def check_weight_sums(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.check_weight_sums(silver_from_raw(spark, raw_root))


def reconcile_row_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Counts both layers as written, so rows lost on the way would show."""
    lake = Lake.fresh(spark)
    pipeline.bronze_ingest(RawSource(spark, raw_root), lake)
    pipeline.silver_transform(spark, lake)
    return quality.reconcile_row_counts(pipeline.WrittenLayers(spark, lake))


def row_quality_report(spark: SparkSession, raw_root: str) -> DataFrame:
    return quality.row_quality_report(silver_from_raw(spark, raw_root))


def date_repair_audit(spark: SparkSession, raw_root: str) -> DataFrame:
    return reconcile.date_repair_audit(silver_from_raw(spark, raw_root))


def orphan_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    return reconcile.orphan_rows(silver_from_raw(spark, raw_root))


# Reconciliation.

def reconcile_header_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = RawSource(spark, raw_root)
    return reconcile.reconcile_header_lines(raw["invoices"], raw["invoice_items"])


def reconcile_payments(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = RawSource(spark, raw_root)
    return reconcile.reconcile_payments(raw["invoices"], raw["payments"])


def semi_join_count(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = RawSource(spark, raw_root)
    return reconcile.semi_join_count(raw["customers"], raw["invoices"], raw["subscriptions"], raw["enrollments"])


# Profiles of the raw tables.

def column_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.column_profile(RawSource(spark, raw_root))


def column_profile_approx(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.column_profile_approx(RawSource(spark, raw_root))


def duplicate_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.duplicate_rows(RawSource(spark, raw_root))


def table_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.table_profile(RawSource(spark, raw_root))


def source_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.source_inventory(spark, raw_root)


def value_frequencies(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.value_frequencies(RawSource(spark, raw_root))


def numeric_extents(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.numeric_extents(RawSource(spark, raw_root))


def inverted_date_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.inverted_date_rows(RawSource(spark, raw_root))


def natural_key_collisions(spark: SparkSession, raw_root: str) -> DataFrame:
    return profiles.natural_key_collisions(RawSource(spark, raw_root)["customers"])


def key_overlap(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = RawSource(spark, raw_root)
    return profiles.key_overlap(raw["customers"], raw["students"])


# Mart contracts.

def contract_academic(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return contracts.contract_academic(g.academic_performance, g.silver["enrollments"])


def contract_invoice(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return contracts.contract_invoice(g.invoice_financial, g.silver["invoices"])


def contract_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return contracts.contract_sales(g.product_sales, g.silver["invoice_items"])


def contract_subscription(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return contracts.contract_subscription(g.subscription_portfolio, g.silver["subscriptions"])


def contract_opportunity(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    return contracts.contract_opportunity(g.crm_opportunity, g.silver["opportunities"])


def contract_student(spark: SparkSession, raw_root: str) -> DataFrame:
    g = _gold(spark, raw_root)
    s = g.silver
    totals = reconcile.semi_join_count(s["customers"], s["invoices"], s["subscriptions"], s["enrollments"])
    # Built from three other marts, so it is stored once rather than built for each part of the contract.
    copy = layer_path(Lake.fresh(spark).gold, "student_360")
    return contracts.contract_student(g.student_360, s["students"], totals, write_to=copy)


# Layered runs. Each call builds its own lake in the shared folder, so calls
# never race; ``goldsmith.plans.pipeline`` takes a fixed lake for reruns.

def bronze_ingest(spark: SparkSession, raw_root: str) -> DataFrame:
    return pipeline.bronze_ingest(RawSource(spark, raw_root), Lake.fresh(spark))


def silver_transform(spark: SparkSession, raw_root: str) -> DataFrame:
    lake = Lake.fresh(spark)
    pipeline.bronze_ingest(RawSource(spark, raw_root), lake)
    return pipeline.silver_transform(spark, lake)


def quality_gate(spark: SparkSession, raw_root: str) -> DataFrame:
    """The full rule report; the run's pass or fail decision is left to the caller."""
    lake = Lake.fresh(spark)
    pipeline.bronze_ingest(RawSource(spark, raw_root), lake)
    pipeline.silver_transform(spark, lake)
    return pipeline.quality_gate(spark, lake, fail=False)


# Jobs that also need a leads table, which the raw delivery does not carry.

def measures_overview(spark: SparkSession, raw_root: str, leads: DataFrame) -> DataFrame:
    raw = RawSource(spark, raw_root)
    return measures.measures_overview(raw["students"], raw["enrollments"], raw["invoices"], raw["subscriptions"],
                                      leads, raw["opportunities"])


def insights(spark: SparkSession, raw_root: str, leads: DataFrame) -> DataFrame:
    g = GoldModel.from_raw(spark, raw_root, leads)
    return kpis.insights(g.academic_performance, g.invoice_financial, g.student_360, g.crm_lead)


def mart_inventory(spark: SparkSession, raw_root: str, leads: DataFrame) -> DataFrame:
    """Store every mart, then count what is there."""
    g, lake = GoldModel.from_raw(spark, raw_root, leads), Lake.fresh(spark)
    _stored_marts(g, spark, *[spec.name for spec in pipeline.MART_ORDER], lake=lake)
    driving = {spec.driving: pipeline.driving_table(g, spec) for spec in pipeline.MART_ORDER}
    return pipeline.mart_inventory(pipeline.stored_marts(spark, lake), driving)


def gated_publish(spark: SparkSession, raw_root: str, leads: DataFrame) -> DataFrame:
    """Bronze and Silver are rebuilt first, so marts are built from written Silver."""
    lake = Lake.fresh(spark)
    pipeline.bronze_ingest(RawSource(spark, raw_root), lake)
    pipeline.silver_transform(spark, lake)
    model = GoldModel(pipeline.WrittenLayers(spark, lake), leads)
    return pipeline.gated_publish(model, lake)


def end_to_end_run(spark: SparkSession, raw_root: str, leads: DataFrame) -> DataFrame:
    return pipeline.end_to_end_run(RawSource(spark, raw_root), Lake.fresh(spark), leads)


# Further views of the marts.

def payment_timeliness(spark: SparkSession, raw_root: str) -> DataFrame:
    gold = _gold(spark, raw_root)
    return kpis.payment_timeliness(gold.invoice_financial, gold.silver["payments"])


def professor_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.professor_performance(_gold(spark, raw_root).academic_performance, read_raw(spark, raw_root, "professors"))


def invoice_aging(spark: SparkSession, raw_root: str, as_of: str = "2025-12-31") -> DataFrame:
    return kpis.invoice_aging(_gold(spark, raw_root).invoice_financial, as_of)


def contact_aggregates(spark: SparkSession, raw_root: str) -> DataFrame:
    return aggregates.contact_aggregates(read_raw(spark, raw_root, "opportunity_contacts"))


def subscription_churn_by_category(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.subscription_churn_by_category(_gold(spark, raw_root).subscription_portfolio)


def semester_outcomes(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.semester_outcomes(_gold(spark, raw_root).academic_performance)


def billing_by_country(spark: SparkSession, raw_root: str) -> DataFrame:
    return kpis.billing_by_country(_gold(spark, raw_root).invoice_financial)


# Views over time and across marts.

def customer_statement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every invoice and payment with the running balance, from entries that are stored once."""
    silver, lake = silver_from_raw(spark, raw_root), Lake.fresh(spark)
    views.statement_entries(silver["invoices"], silver["payments"]).write.parquet(layer_path(lake.gold, "statement_entries"))
    return views.customer_statement(read_layer(spark, lake.gold, "statement_entries"))


def academic_transcript(spark: SparkSession, raw_root: str) -> DataFrame:
    return views.academic_transcript(_gold(spark, raw_root).academic_performance)


def account_360(spark: SparkSession, raw_root: str) -> DataFrame:
    return views.account_360(_gold(spark, raw_root).crm_opportunity, read_raw(spark, raw_root, "opportunity_contacts"))


def subscription_movement(spark: SparkSession, raw_root: str) -> DataFrame:
    return views.subscription_movement(_gold(spark, raw_root).subscription_portfolio)


def _stored_marts(gold: GoldModel, spark: SparkSession, *names: str, lake: Lake | None = None) -> dict[str, DataFrame]:
    """Marts written once, to a fresh lake by default, and read back; the student view is built from the stored ones."""
    lake = lake or Lake.fresh(spark)
    for group in [n for n in names if n != "student_360"], [n for n in names if n == "student_360"]:
        pipeline.write_tables({n: (lambda n=n: gold.mart(n).write.parquet(layer_path(lake.gold, n))) for n in group})
        for n in group:
            gold.use(n, read_layer(spark, lake.gold, n))
    return {n: gold.mart(n) for n in names}


def dashboard_slices(spark: SparkSession, raw_root: str) -> DataFrame:
    """The marts are stored once; all selections are computed from the stored copies."""
    names = ["academic_performance", "invoice_financial", "subscription_portfolio", "product_sales"]
    return views.dashboard_slices(*_stored_marts(_gold(spark, raw_root), spark, *names).values())


def measures_by_selection(spark: SparkSession, raw_root: str) -> DataFrame:
    """All dashboard measures under all selections, from marts that are stored once."""
    return selections.measures_by_selection(_stored_marts(
        _gold(spark, raw_root), spark, "academic_performance", "invoice_financial", "product_sales", "subscription_portfolio", "student_360"))


def insight_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """The findings as sentences, from marts that are stored once."""
    gold = GoldModel.from_raw(spark, raw_root, read_raw(spark, raw_root, "leads"))
    m = _stored_marts(gold, spark, "academic_performance", "invoice_financial", "subscription_portfolio", "crm_lead", "student_360")
    return kpis.insight_report(
        kpis.insights(m["academic_performance"], m["invoice_financial"], m["student_360"], m["crm_lead"]), m["subscription_portfolio"])


def student_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    return views.student_retention(read_raw(spark, raw_root, "enrollments"), read_raw(spark, raw_root, "semesters"))


def products_bought_together(spark: SparkSession, raw_root: str) -> DataFrame:
    return views.products_bought_together(read_raw(spark, raw_root, "invoice_items"), read_raw(spark, raw_root, "products"))


def csv_to_silver(spark: SparkSession, csv_root: str) -> DataFrame:
    """Load a whole CSV delivery into Bronze and Silver; returns figures of every Silver column."""
    raw, lake = CsvSource(spark, csv_root), Lake.fresh(spark)
    pipeline.bronze_ingest(raw, lake)
    pipeline.silver_transform(spark, lake, raw.others)
    silver = pipeline.WrittenLayers(spark, lake)
    return profiles.layer_figures({name: silver[name] for name in [*TABLES, *raw.others]})


def csv_table_to_bronze(spark: SparkSession, csv_root: str, name: str) -> DataFrame:
    """Copy one table of a CSV delivery into Bronze, reconcile it with its files, and return it."""
    lake = Lake.fresh(spark)
    pipeline.bronze_ingest(CsvSource(spark, csv_root), lake, tables=[name])
    return read_layer(spark, lake.bronze, name)
