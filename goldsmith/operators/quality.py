"""Generic data-quality checks. Each returns a small report DataFrame.

Checks count offending rows; they never drop or change data. Row-level rules
are one aggregate over the table. Key rules group by the key first, so the
work is a partial aggregate followed by one shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import exact


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def rule_counts(checks: Sequence[tuple[str, DataFrame, Sequence[tuple[str, Column]]]]) -> DataFrame:
    """How many rows satisfy each predicate, for many tables at once.

    ``checks`` holds (table_name, df, [(label, predicate), ...]); a null
    predicate counts as false. Each table is scanned once, by one aggregate
    that counts all of its predicates; only the one-row results are reshaped
    into (table_name, label, count). An empty table still yields its zeros.
    """
    parts = []
    for table, df, predicates in checks:
        one = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_c{i}") for i, (_, p) in enumerate(predicates)])
        rows = F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(label).alias("label"), F.col(f"_c{i}").alias("count"))
            for i, (label, _) in enumerate(predicates)
        ])
        parts.append(one.select(F.explode(rows).alias("_r")).select("_r.*"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_key_reports(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, null keys and repeated keys (extra rows only; null is one value).

    Keys of all tables are tagged with their table's number and grouped
    together, so the whole report costs two shuffles however many tables there
    are. Keys are compared in their own type when all tables share it, else as
    text.
    """
    key_types = {df.schema[key].dataType.simpleString() for df, key in tables.values()}
    as_text = len(key_types) > 1
    keyed = reduce(lambda a, b: a.unionByName(b), [
        df.select(F.lit(i).alias("_table"), (F.col(key).cast("string") if as_text else F.col(key)).alias("_key"))
        for i, (df, key) in enumerate(tables.values())
    ])
    stats = keyed.groupBy("_table", "_key").agg(F.count(F.lit(1)).alias("_n")).groupBy("_table").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_key").isNull(), F.col("_n"))).alias("null_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicated_rows"),
    )
    spark = next(iter(tables.values()))[0].sparkSession
    names = spark.createDataFrame([(i, n, k) for i, (n, (_, k)) in enumerate(tables.items())],
                                  "_table int, table_name string, key_column string")
    return names.join(stats, "_table", "left").select(
        "table_name", "key_column",
        *[_zero(F.col(c)).alias(c) for c in ("rows", "null_rows", "duplicated_rows")],
    ).withColumn("is_valid", (F.col("null_rows") == 0) & (F.col("duplicated_rows") == 0))


def unmatched_references(tables, rules: Sequence) -> DataFrame:
    """References that no parent row has: (rule, value, references), null values included.

    ``tables[name]`` gives a table, and each rule names its child and parent
    columns. Every table is read once, for all the rules it takes part in, and
    each task sends on one row for each different value. So a value that very
    many rows refer to is no burden, and no join is needed.
    """
    roles: dict[str, list[Column]] = {}
    for i, rule in enumerate(rules):
        sides = ((rule.child_table, F.col(rule.child_column), F.lit(1), F.lit(0)),
                 (rule.parent_table, F.col(rule.parent_column), F.lit(0), F.lit(1)))
        for table, value, refers, holds in sides:
            roles.setdefault(table, []).append(F.struct(
                F.lit(i).alias("rule"), value.alias("value"), refers.alias("refers"), holds.alias("holds")))
    parts = [tables[name].select(F.explode(F.array(*structs)).alias("_r")).select("_r.*") for name, structs in roles.items()]
    counted = reduce(lambda a, b: a.unionByName(b), parts).groupBy("rule", "value").agg(
        F.sum("refers").alias("references"), F.max("holds").alias("held"))
    return counted.filter("references > 0 AND (held = 0 OR value IS NULL)").drop("held")


def foreign_key_reports(tables, rules: Sequence) -> DataFrame:
    """Orphan rows of every rule; a null reference is an orphan unless the rule allows it."""
    found = unmatched_references(tables, rules).groupBy("rule").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("references"))).alias("_unmatched"),
        F.sum(F.when(F.col("value").isNull(), F.col("references"))).alias("_nulls"),
    )
    meta = found.sparkSession.createDataFrame(
        [(i, r.child_table, r.child_column, r.parent_table, r.parent_column, r.allow_nulls) for i, r in enumerate(rules)],
        "rule int, child_table string, child_column string, parent_table string, parent_column string, allow_nulls boolean",
    )
    orphans = _zero(F.col("_unmatched")) + F.when(F.col("allow_nulls"), 0).otherwise(_zero(F.col("_nulls")))
    return meta.join(found, "rule", "left").withColumn("orphan_rows", orphans.cast("bigint")).select(
        "child_table", "child_column", "parent_table", "parent_column", "allow_nulls", "orphan_rows",
        (F.col("orphan_rows") == 0).alias("is_valid"))


def line_total_report(df: DataFrame, table: str, quantity: str, unit_price: str, line_total: str,
                      tolerance: float) -> DataFrame:
    """Lines whose total differs from quantity times price by more than the tolerance.

    Arithmetic is exact on values taken at six decimals; rows with a null pass.
    """
    diff = F.abs(exact(line_total) - F.col(quantity).cast("decimal(20,0)") * exact(unit_price))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(diff > F.lit(tolerance)).alias("invalid_rows"),
        F.max(diff).cast("double").alias("max_difference"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "invalid_rows",
        "max_difference",
        (F.col("invalid_rows") == 0).alias("is_valid"),
    )


def weight_sum_report(grade_aggs: DataFrame, table: str) -> DataFrame:
    """Warning: enrollments whose grade weights miss 1 beyond the tolerance."""
    return grade_aggs.agg(
        F.count(F.lit(1)).alias("groups_checked"),
        F.count_if(F.col("has_invalid_weight_sum")).alias("invalid_groups"),
        F.min("weight_sum").alias("min_weight_sum"),
        F.max("weight_sum").alias("max_weight_sum"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit("warning").alias("severity"),
        "groups_checked",
        "invalid_groups",
        "min_weight_sum",
        "max_weight_sum",
        (F.col("invalid_groups") == 0).alias("is_valid"),
    )
