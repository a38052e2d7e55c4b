"""Profiles of the raw delivery: columns, duplicates, sizes, values, extents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.functions.expr import parse_time, whole_days
from goldsmith.operators import profile as p
from goldsmith.sources.catalog import CATEGORICAL_COLUMNS, DATE_ORDERS, EXTENT_COLUMNS, TABLES
from goldsmith.sources.tables import RawSource


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profile(raw: RawSource) -> DataFrame:
    return p.column_profile({t: raw[t] for t in TABLES})


def column_profile_approx(raw: RawSource) -> DataFrame:
    return p.column_profile_approx({t: raw[t] for t in TABLES})


def duplicate_rows(raw: RawSource) -> DataFrame:
    return _union([p.duplicate_rows(raw[t], t) for t in TABLES])


def table_profile(raw: RawSource) -> DataFrame:
    """Tables that hold null cells or repeated rows; clean tables are left out."""
    all_tables = _union([p.table_profile(raw[t], t) for t in TABLES])
    return all_tables.filter((F.col("null_cells") > 0) | (F.col("duplicate_rows") > 0))


def source_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per raw table: domain, rows, columns and stored MiB, plus a total row."""
    parts = []
    for t in TABLES.values():
        scan = spark.read.parquet(f"{raw_root.rstrip('/')}/{t.name}.parquet")
        parts.append(
            p.file_inventory(scan).select(
                F.lit(t.domain).alias("domain"),
                F.lit(t.name).alias("table_name"),
                "rows",
                F.lit(len(scan.columns)).cast("bigint").alias("columns"),
                (F.col("bytes") / F.lit(1048576.0)).alias("size_mib"),
            )
        )
    tables = _union(parts)
    total = tables.agg(
        F.lit("total").alias("domain"),
        F.lit("all").alias("table_name"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("columns").cast("bigint").alias("columns"),
        F.sum("size_mib").alias("size_mib"),
    )
    return tables.unionByName(total)


def _by_table(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    columns: dict[str, list[str]] = {}
    for table, column in pairs:
        columns.setdefault(table, []).append(column)
    return columns


def value_frequencies(raw: RawSource) -> DataFrame:
    return _union([p.value_frequencies(raw[t], t, columns) for t, columns in _by_table(CATEGORICAL_COLUMNS).items()])


def numeric_extents(raw: RawSource) -> DataFrame:
    return _union([p.numeric_extents(raw[t], t, columns) for t, columns in _by_table(EXTENT_COLUMNS).items()])


def inverted_date_rows(raw: RawSource) -> DataFrame:
    """Rows whose parsed end precedes the parsed start, before any repair."""
    parts = []
    for d in DATE_ORDERS:
        df = raw[d.table]
        key = TABLES[d.table].key
        parsed = df.select(
            F.col(key).alias("row_id"),
            parse_time(d.start_column).alias("start_value"),
            parse_time(d.end_column).alias("end_value"),
        )
        parts.append(
            parsed.filter(F.col("end_value") < F.col("start_value")).select(
                F.lit(d.table).alias("table_name"),
                "row_id",
                "start_value",
                "end_value",
                whole_days("start_value", "end_value").alias("difference_days"),
            )
        )
    return _union(parts)


def natural_key_collisions(customers: DataFrame) -> DataFrame:
    """Customers whose email is held by two or more customer rows.

    Emails are counted with a partial aggregate, and only repeated ones are
    joined back, so a widely shared address never gathers in a window.
    """
    with_email = customers.filter(F.col("email").isNotNull()).select("customer_id", "email")
    repeated = with_email.groupBy("email").agg(F.count(F.lit(1)).alias("email_rows")).filter(
        F.col("email_rows") >= 2
    )
    return with_email.join(repeated, "email").select("customer_id", "email", "email_rows")


def key_overlap(customers: DataFrame, students: DataFrame) -> DataFrame:
    """Two-way coverage of customers.external_ref -> students.student_id."""
    refs = customers.select(F.col("external_ref").alias("ref"))
    ids = students.select(F.col("student_id").alias("ref"))
    ref_counts = refs.filter(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("_customers"))
    student_keys = ids.filter(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("_students"))
    both = ref_counts.join(student_keys, "ref", "full")
    side = both.agg(
        F.coalesce(F.sum(F.when(F.col("_students").isNotNull(), F.col("_customers"))), F.lit(0)).cast("bigint")
        .alias("refs_matched"),
        F.coalesce(F.sum(F.when(F.col("_customers").isNotNull(), F.col("_students"))), F.lit(0)).cast("bigint")
        .alias("students_matched"),
        F.coalesce(F.max("_customers"), F.lit(0)).cast("bigint").alias("max_customers_per_student"),
    )
    c = customers.agg(F.count(F.lit(1)).alias("customer_rows"), F.count("external_ref").alias("non_null_refs"))
    s = students.agg(F.count(F.lit(1)).alias("student_rows"))
    return c.crossJoin(s).crossJoin(side).select(
        "customer_rows",
        "non_null_refs",
        "refs_matched",
        (F.col("non_null_refs") - F.col("refs_matched")).alias("refs_unmatched"),
        "student_rows",
        "students_matched",
        (F.col("student_rows") - F.col("students_matched")).alias("students_unmatched"),
        "max_customers_per_student",
    )


def layer_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and different values of every column of the given tables."""
    return p.column_profile(tables).selectExpr(
        "table_name", "column_name", "row_count AS rows", "null_count AS null_values", "distinct_count AS distinct_values")
