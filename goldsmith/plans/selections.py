"""Selections on one mart reach the others through the tables' relations.

Students link enrollments to their profile, subscriptions and invoices, and
invoices link to their sales lines. A condition on any of these marts narrows
those after it, never those before it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import quoted, rows
from goldsmith.plans import measures

#: From which mart a selection passes to which other, and by which column; each mart after those it depends on.
RELATIONS = (
    ("academic_performance", "student_360", "student_id"),
    ("academic_performance", "subscription_portfolio", "student_id"),
    ("academic_performance", "invoice_financial", "student_id"),
    ("invoice_financial", "product_sales", "invoice_id"),
)
CHOSEN = ("semester_id", "department", "enrollment_status")


def narrow(marts: Mapping[str, DataFrame], conditions: Mapping[str, str]) -> dict[str, DataFrame]:
    """Marts under a selection: ``conditions`` maps mart names to SQL conditions on their columns.

    A mart that no condition reaches stays whole. Each related row stays once,
    whatever number of selected rows it belongs to.
    """
    kept = {name: mart.where(conditions[name]) if name in conditions else mart for name, mart in marts.items()}
    narrowed = set(conditions)
    for source, target, key in RELATIONS:
        if source in narrowed and source in kept and target in kept:
            kept[target] = kept[target].join(kept[source].select(key).distinct(), key, "left_semi")
            narrowed.add(target)
    return kept


def _long(wide: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per measure of each row of ``wide``."""
    pairs = ", ".join(f"named_struct('measure', '{n}', 'value', CAST({quoted(n)} AS DOUBLE))" for n in names)
    return wide.selectExpr(*keys, f"inline(array({pairs}))")


def measures_by_selection(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Every measure under every selection of semester, department, enrollment status and currency.

    A null in one of these columns means that nothing is selected there. Without
    a currency come the measures of enrollments, students and subscriptions;
    with one those of invoices and sales, over that currency only. Selections are
    the combinations that match an enrollment, and the currencies in which its students have invoices.

    Members are the students of each selection, each once. Marts are joined with
    them and added up per selection at once, so that only few rows of each task are shuffled.
    """
    chosen = [f"chosen_{c}" for c in CHOSEN]  # measures read the columns of the rows themselves
    matched = marts["academic_performance"]
    for c in CHOSEN:
        matched = matched.withColumn(f"chosen_{c}", F.explode(F.array_distinct(F.array(F.col(c), F.lit(None)))))
    members = matched.where("student_id IS NOT NULL").select(*chosen, "student_id").distinct()
    of_students = {
        "subscription_portfolio": measures.subscription_measures() | {"subscriptions": rows()},
        "student_360": measures.student_measures() | {"total_students": rows()},
    }

    def evaluated(rows_: DataFrame, wanted: dict[str, Column], *keys: str) -> DataFrame:
        return _long(measures.evaluate(rows_, wanted, *keys), list(keys), list(wanted))

    academic = measures.academic_measures() | {"enrollments": rows()}
    found = [evaluated(matched, academic, *chosen)]
    # A selection without subscriptions, say, has the measures of no rows.
    selections = matched.select(*chosen).distinct()
    for name, wanted in of_students.items():
        nothing = evaluated(marts[name].where("false"), wanted)  # one row per measure
        some = evaluated(members.join(marts[name], "student_id"), wanted, *chosen)
        either = some.withColumn("_empty", F.lit(False)).unionByName(selections.crossJoin(F.broadcast(nothing)).withColumn("_empty", F.lit(True)))
        found.append(either.groupBy(*chosen, "measure").agg(F.min_by("value", "_empty").alias("value")))
    by_currency = [*chosen, "currency"]
    # A line has the student of its invoice, so it needs no detour over the invoices. Those with lines are
    # listed once and then counted: a distinct count would shuffle each of them once per selection.
    lines, sales = marts["product_sales"], measures.sales_measures()
    del sales["product_invoice_count"]
    sold = lines.select("student_id", "currency", "invoice_id").distinct()
    with_currency = [evaluated(members.join(rows_.where("currency IS NOT NULL"), "student_id"), wanted, *by_currency)
                     for rows_, wanted in ((marts["invoice_financial"], measures.billing_measures()), (lines, sales),
                                           (sold, {"product_invoice_count": F.count("invoice_id")}))]
    parts = [part.withColumn("currency", F.lit(None).cast("string")) for part in found] + with_currency
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*[F.col(f"chosen_{c}").alias(c) for c in CHOSEN], "currency", "measure", "value")
