"""The catalog's rule instances, run as report DataFrames, and the quality gate.

A source here is anything with ``bronze(name)`` and ``[name]`` for Silver:
``SilverSource`` derives Silver lazily from raw tables, ``WrittenLayers``
reads both layers back from the lake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import exact, unparseable
from goldsmith.operators import quality as q
from goldsmith.plans.parallel import run_all
from goldsmith.plans.aggregates import grade_aggregates
from goldsmith.plans.silver import silver_table
from goldsmith.sources.catalog import (
    ALLOWED_VALUES,
    DATE_ORDERS,
    FOREIGN_KEYS,
    LINE_TOTAL_TOLERANCE,
    NUMERIC_RANGES,
    TABLES,
)

SEVERITY_BLOCKING = "blocking"
SEVERITY_WARNING = "warning"


def check_primary_key(layers) -> DataFrame:
    return q.primary_key_reports({t.name: (layers[t.name], t.key) for t in TABLES.values()})


def check_foreign_key(layers) -> DataFrame:
    return q.foreign_key_reports(layers, FOREIGN_KEYS)


def _counts(checks) -> dict[tuple[str, str], int]:
    return {(r["table_name"], r["label"]): r["count"] for r in q.rule_counts(checks).collect()}


def _by_table(rules, table_of, predicate_of, label_of) -> list:
    grouped: dict[str, list] = {}
    for r in rules:
        grouped.setdefault(table_of(r), []).append((label_of(r), predicate_of(r)))
    return list(grouped.items())


def date_order_rules(layers) -> list:
    return [(f"silver:{t}", layers[t], preds) for t, preds in _by_table(
        DATE_ORDERS, lambda d: d.table, lambda d: F.col(d.end_column) < F.col(d.start_column),
        lambda d: f"check_date_order:{d.end_column}")]


def numeric_range_rules(layers) -> list:
    def bad(r):
        c = F.col(r.column)
        cond = c.isNull()
        if r.minimum is not None:
            cond = cond | (c < F.lit(r.minimum))
        if r.maximum is not None:
            cond = cond | (c > F.lit(r.maximum))
        return cond
    return [(f"silver:{t}", layers[t], preds) for t, preds in _by_table(
        NUMERIC_RANGES, lambda r: r.table, bad, lambda r: f"check_numeric_range:{r.column}")]


def allowed_value_rules(layers) -> list:
    return [(f"silver:{t}", layers[t], preds) for t, preds in _by_table(
        ALLOWED_VALUES, lambda a: a.table,
        lambda a: F.col(a.column).isNotNull() & ~F.col(a.column).isin(*a.values),
        lambda a: f"check_allowed_values:{a.column}")]


def date_parsing_rules(layers) -> list:
    out = []
    for t in TABLES.values():
        if t.time_columns:
            preds = []
            for c in t.time_columns:
                preds.append((f"non_null:{c}", F.col(c).isNotNull()))
                preds.append((f"check_date_parsing:{c}", unparseable(c)))
            out.append((f"bronze:{t.name}", layers.bronze(t.name), preds))
    return out


def row_count_rules(layers) -> list:
    return ([(f"bronze:{t}", layers.bronze(t), [("rows", F.lit(True))]) for t in TABLES]
            + [(f"silver:{t}", layers[t], [("rows", F.lit(True))]) for t in TABLES])


def _report(spark, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def check_date_order(layers) -> DataFrame:
    counts = _counts(date_order_rules(layers))
    rows = [(d.table, d.start_column, d.end_column, counts[(f"silver:{d.table}", f"check_date_order:{d.end_column}")])
            for d in DATE_ORDERS]
    return _report(layers["invoices"].sparkSession, [(*r, r[-1] == 0) for r in rows],
                   "table_name string, start_column string, end_column string, invalid_rows bigint, is_valid boolean")


def check_numeric_range(layers) -> DataFrame:
    counts = _counts(numeric_range_rules(layers))
    rows = [(r.table, r.column, r.minimum, r.maximum, counts[(f"silver:{r.table}", f"check_numeric_range:{r.column}")])
            for r in NUMERIC_RANGES]
    return _report(layers["invoices"].sparkSession, [(*r, r[-1] == 0) for r in rows],
                   "table_name string, column_name string, min_allowed double, max_allowed double, "
                   "invalid_rows bigint, is_valid boolean")


def check_allowed_values(layers) -> DataFrame:
    """Rows outside each column's vocabulary and the different values they hold.

    Each table is read once, and offending values are grouped before they are
    listed, so a list has one entry per different value.
    """
    structs: dict[str, list] = {}
    for i, a in enumerate(ALLOWED_VALUES):
        bad = F.when(~F.col(a.column).isin(*a.values), F.col(a.column))
        structs.setdefault(a.table, []).append(F.struct(F.lit(i).alias("rule"), bad.alias("value")))
    offenders = reduce(lambda a, b: a.unionByName(b), [
        layers[table].select(F.explode(F.array(*s)).alias("_r")).select("_r.*") for table, s in structs.items()])
    found = (offenders.filter("value IS NOT NULL").groupBy("rule", "value").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("rule").agg(F.sum("_n").alias("_n"), F.sort_array(F.collect_list("value")).alias("_values")))
    meta = found.sparkSession.createDataFrame([(i, a.table, a.column) for i, a in enumerate(ALLOWED_VALUES)],
                                              "rule int, table_name string, column_name string")
    return meta.join(found, "rule", "left").select(
        "table_name", "column_name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("invalid_rows"),
        F.coalesce("_values", F.array().cast("array<string>")).alias("invalid_values"), F.col("_n").isNull().alias("is_valid"))


def check_date_parsing(layers) -> DataFrame:
    counts = _counts(date_parsing_rules(layers))
    rows = []
    for t in TABLES.values():
        for c in t.time_columns:
            bad = counts[(f"bronze:{t.name}", f"check_date_parsing:{c}")]
            rows.append((t.name, c, counts[(f"bronze:{t.name}", f"non_null:{c}")], bad, bad == 0))
    return _report(layers["invoices"].sparkSession, rows,
                   "table_name string, column_name string, non_null_values bigint, invalid_rows bigint, "
                   "is_valid boolean")


def reconcile_row_counts(layers) -> DataFrame:
    counts = _counts(row_count_rules(layers))
    rows = []
    for t in TABLES:
        b, s_ = counts[(f"bronze:{t}", "rows")], counts[(f"silver:{t}", "rows")]
        rows.append((t, b, s_, s_ - b, s_ == b))
    return _report(layers["invoices"].sparkSession, rows,
                   "table_name string, bronze_rows bigint, silver_rows bigint, difference bigint, is_valid boolean")


def check_line_totals(layers) -> DataFrame:
    return q.line_total_report(layers["invoice_items"], "invoice_items", "quantity", "unit_price", "line_total",
                               LINE_TOTAL_TOLERANCE)


def check_weight_sums(layers) -> DataFrame:
    return q.weight_sum_report(grade_aggregates(layers["grades"]), "grades")


def _line_total_rule(layers) -> tuple:
    diff = F.abs(exact("line_total") - F.col("quantity").cast("decimal(20,0)") * exact("unit_price"))
    return ("silver:invoice_items", layers["invoice_items"],
            [("check_line_totals:line_total", diff > F.lit(LINE_TOTAL_TOLERANCE))])


def _broken(predicates: list) -> Column:
    """The labels of the predicates that hold."""
    labels = F.array(*[F.when(p, F.lit(label)) for label, p in predicates]).cast("array<string>")
    return F.filter(labels, lambda x: x.isNotNull())


def row_quality_report(layers) -> DataFrame:
    """Every source row that breaks a blocking rule, with all the rules it breaks.

    One row per table and key: how many source rows have that key, and the
    rules, each as the check's name and the column. Row-level rules are judged
    in one pass per table. References are first matched by value; only those
    without a parent are traced back to their rows. Of sound rows nothing but
    the key is shuffled, to find those that repeat.
    """
    rules: dict[str, list] = {name: [] for name in TABLES}
    for table, _, predicates in [*date_order_rules(layers), *numeric_range_rules(layers), *allowed_value_rules(layers),
                                 _line_total_rule(layers)]:
        rules[table.removeprefix("silver:")] += predicates
    unparsed = {table.removeprefix("bronze:"): [p for p in predicates if p[0].startswith("check_date_parsing:")]
                for table, _, predicates in date_parsing_rules(layers)}
    references: dict[str, list] = {}
    for i, fk in enumerate(FOREIGN_KEYS):
        label = f"check_foreign_key:{fk.child_column}"
        references.setdefault(fk.child_table, []).append(F.struct(
            F.lit(i).alias("rule"), F.col(fk.child_column).alias("value"), F.lit(label).alias("label")))
        if not fk.allow_nulls:
            rules[fk.child_table].append((label, F.col(fk.child_column).isNull()))

    union = lambda frames: reduce(lambda a, b: a.unionByName(b), frames)
    broken = F.col("_rules")
    judged, keys, referring = [], [], []
    for i, (name, table) in enumerate(TABLES.items()):
        silver = silver_table(name, layers.bronze(name).withColumn("_unparsed", _broken(unparsed.get(name, []))))
        place = [F.lit(i).alias("_table"), F.col(table.key).alias("row_id")]
        judged.append(silver.select(*place, F.concat("_unparsed", _broken(rules[name])).alias("_rules")).filter(F.size(broken) > 0))
        keys.append(layers[name].select(*place))
        if name in references:
            referring.append(layers[name].select(*place, F.explode(F.array(*references[name])).alias("_r")).select(
                "_table", "row_id", "_r.*"))
    lost = q.unmatched_references(layers, FOREIGN_KEYS).filter("value IS NOT NULL").select("rule", "value")
    orphans = union(referring).join(lost, ["rule", "value"]).select("_table", "row_id", F.array("label").alias("_rules"))
    of_table = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("_table") + 1)
    repeated = union(keys).groupBy("_table", "row_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(
        "_table", "row_id", F.array(of_table([f"check_primary_key:{t.key}" for t in TABLES.values()])).alias("_rules"), "_rows")
    per_key = union([*judged, orphans]).withColumn("_rows", F.lit(1).cast("bigint")).unionByName(repeated).groupBy("_table", "row_id").agg(
        F.max("_rows").alias("source_rows"), F.array_distinct(F.flatten(F.collect_set(broken))).alias("_rules"))
    return per_key.select(of_table(list(TABLES)).alias("table_name"), "row_id", "source_rows",
                          F.sort_array(broken).alias("broken_rules"))


def quality_gate_report(layers) -> DataFrame:
    """Every blocking rule and the one warning, as one report.

    All rules run; none stops early. Date parsing is checked on Bronze, the
    rest on Silver. Every row-level rule of every table is counted in one
    fused pass; key rules and the weight-sum warning add one pipeline each.
    """
    row_rules = (date_parsing_rules(layers) + row_count_rules(layers) + date_order_rules(layers)
                 + numeric_range_rules(layers) + allowed_value_rules(layers) + [_line_total_rule(layers)])
    merged: dict[str, tuple] = {}
    for table, df, preds in row_rules:
        if table in merged:
            merged[table] = (table, merged[table][1], merged[table][2] + preds)
        else:
            merged[table] = (table, df, list(preds))
    results = run_all({
        "rows": lambda: _counts(list(merged.values())),
        "keys": lambda: check_primary_key(layers).collect(),
        "links": lambda: check_foreign_key(layers).collect(),
        "weights": lambda: check_weight_sums(layers).first(),
    })
    counts = results["rows"]
    rows = []
    for t in TABLES.values():
        for c in t.time_columns:
            rows.append(("check_date_parsing", t.name, c, SEVERITY_BLOCKING, counts[(f"bronze:{t.name}", f"check_date_parsing:{c}")]))
    for t in TABLES:
        rows.append(("reconcile_row_counts", t, "", SEVERITY_BLOCKING,
                     abs(counts[(f"silver:{t}", "rows")] - counts[(f"bronze:{t}", "rows")])))
    keys = {r["table_name"]: r for r in results["keys"]}
    for t in TABLES.values():
        k = keys[t.name]
        rows.append(("check_primary_key", t.name, t.key, SEVERITY_BLOCKING, k["null_rows"] + k["duplicated_rows"]))
    for r in results["links"]:
        rows.append(("check_foreign_key", r["child_table"], r["child_column"], SEVERITY_BLOCKING, r["orphan_rows"]))
    for d in DATE_ORDERS:
        rows.append(("check_date_order", d.table, d.end_column, SEVERITY_BLOCKING,
                     counts[(f"silver:{d.table}", f"check_date_order:{d.end_column}")]))
    for r in NUMERIC_RANGES:
        rows.append(("check_numeric_range", r.table, r.column, SEVERITY_BLOCKING,
                     counts[(f"silver:{r.table}", f"check_numeric_range:{r.column}")]))
    for a in ALLOWED_VALUES:
        rows.append(("check_allowed_values", a.table, a.column, SEVERITY_BLOCKING,
                     counts[(f"silver:{a.table}", f"check_allowed_values:{a.column}")]))
    rows.append(("check_line_totals", "invoice_items", "", SEVERITY_BLOCKING,
                 counts[("silver:invoice_items", "check_line_totals:line_total")]))
    weights = results["weights"]
    rows.append(("check_weight_sums", "grades", "", SEVERITY_WARNING, weights["invalid_groups"]))
    return layers["invoices"].sparkSession.createDataFrame(
        [(*r, r[-1] == 0) for r in rows],
        "rule string, table_name string, column_name string, severity string, failed_rows bigint, is_valid boolean",
    )


class QualityGateFailed(RuntimeError):
    """Raised after the report is written when a blocking rule failed."""


def blocking_failures(report_rows) -> list:
    return [r for r in report_rows if r["severity"] == SEVERITY_BLOCKING and not r["is_valid"]]
