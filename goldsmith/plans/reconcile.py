"""Reconciliations between tables and layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import exact, parse_time, round2
from goldsmith.operators.quality import unmatched_references
from goldsmith.sources.catalog import FOREIGN_KEYS, MONEY_TOLERANCE, REPAIRS, TABLES


def reconcile_header_lines(invoices: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Header totals against the exact, unrounded sum of their lines.

    An invoice without lines has a line sum of 0; a null total is neither a
    match nor a mismatch. Orphan lines are ignored.
    """
    lines = invoice_items.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.coalesce(F.sum(exact("line_total")), F.lit(0)).alias("_line_sum"),
        F.lit(True).alias("_has_lines"),
    )
    joined = invoices.select("invoice_id", "total").join(lines, "invoice_id", "left")
    difference = F.abs(exact("total") - F.coalesce(F.col("_line_sum"), F.lit(0)))
    return joined.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("_has_lines").isNull()).alias("invoices_without_lines"),
        F.count_if(difference > F.lit(MONEY_TOLERANCE)).alias("mismatches"),
        F.count_if(difference <= F.lit(MONEY_TOLERANCE)).alias("matches"),
    )


def reconcile_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoice totals against payments: unpaid, balanced, outstanding, overpaid.

    A payment delivered twice counts once; orphan payments are ignored.
    """
    per_payment = payments.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id", "payment_id").agg(
        F.max(exact("amount")).alias("_amount")
    )
    paid = per_payment.groupBy("invoice_id").agg(
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("double").alias("_paid"), F.lit(True).alias("_has")
    )
    joined = invoices.select("invoice_id", "total").join(paid, "invoice_id", "left")
    balance = round2(F.col("total") - F.coalesce(F.col("_paid"), F.lit(0.0)))
    tol = F.lit(MONEY_TOLERANCE)
    return joined.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("_has").isNull()).alias("without_payments"),
        F.count_if(F.abs(balance) <= tol).alias("balanced"),
        F.count_if(balance > tol).alias("outstanding"),
        F.count_if(balance > 0).alias("positive_balance"),
        F.count_if(balance < -tol).alias("overpaid"),
    )


def semi_join_count(customers: DataFrame, invoices: DataFrame, subscriptions: DataFrame,
                    enrollments: DataFrame) -> DataFrame:
    """Control totals of the student view: student invoices, subscriptions, enrollments.

    Semi-joins count each child row at most once, whatever the customer table holds.
    """
    student_customers = customers.filter(F.col("external_ref").isNotNull()).select("customer_id")
    inv = invoices.join(student_customers, "customer_id", "left_semi").agg(F.count(F.lit(1)).alias("student_invoices"))
    sub = subscriptions.join(student_customers, "customer_id", "left_semi").agg(
        F.count(F.lit(1)).alias("student_subscriptions")
    )
    enr = enrollments.agg(F.count(F.lit(1)).alias("enrollments"))
    return inv.crossJoin(sub).crossJoin(enr)


def date_repair_audit(layers) -> DataFrame:
    """Per repaired pair: inversions in the source, inversions left, rows flagged."""
    parts = []
    for table, rule in REPAIRS.items():
        bronze = layers.bronze(table).agg(
            F.count_if(parse_time(rule.end_column) < parse_time(rule.start_column)).alias("source_inverted")
        )
        silver = layers[table].agg(
            F.count_if(F.col(rule.end_column) < F.col(rule.start_column)).alias("silver_inverted"),
            F.count_if(~F.col(rule.repair_flag)).alias("flagged_invalid"),
        )
        parts.append(bronze.crossJoin(silver).select(
            F.lit(table).alias("table_name"), "source_inverted", "silver_inverted", "flagged_invalid"
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def orphan_rows(layers) -> DataFrame:
    """Every child row whose reference finds no parent, for all foreign-key rules.

    Values without a parent are found first, from one row for each different
    value; only they are then looked up among the children. Each table is read
    twice at most. Null references need no lookup.
    """
    missing = unmatched_references(layers, FOREIGN_KEYS).where("value IS NOT NULL").select("rule", "value")
    references: dict[str, list] = {}
    for i, fk in enumerate(FOREIGN_KEYS):
        references.setdefault(fk.child_table, []).append(F.struct(
            F.lit(i).alias("rule"), F.lit(fk.child_table).alias("child_table"), F.lit(fk.child_column).alias("child_column"),
            F.col(TABLES[fk.child_table].key).alias("row_id"), F.col(fk.child_column).alias("value"), F.lit(fk.allow_nulls).alias("allow_nulls")))
    children = reduce(lambda a, b: a.unionByName(b), [
        layers[name].select(F.explode(F.array(*structs)).alias("_r")).select("_r.*") for name, structs in references.items()])
    found = children.where("value IS NOT NULL").join(missing, ["rule", "value"], "left_semi")
    without = children.where("value IS NULL AND NOT allow_nulls")
    return found.unionByName(without).select("child_table", "child_column", "row_id", F.col("value").alias("child_value"))
