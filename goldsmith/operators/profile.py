"""Profiling operators: column statistics, duplicates, frequencies, extents.

Column profiles stream every cell of every table through one aggregation:
exact distinct counts group hashes of the values first, approximate ones
use HyperLogLog++ sketches that merge the same way regardless of
partitioning. Row-level statistics are one aggregate per table.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every cell of every table as (table_name, column_name, value as text).

    One stream for all tables lets a single aggregation profile them all.
    Text keeps its bytes, so comparison stays byte-exact; numbers and booleans
    print canonically, so equal values give equal text.
    """
    parts = []
    for name, df in tables.items():
        structs = [F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in df.columns]
        parts.append(
            df.select(F.explode(F.array(*structs)).alias("_cell")).select(
                F.lit(name).alias("table_name"), "_cell.column_name", "_cell.value"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def _as_text(df: DataFrame, column: str) -> Column:
    """Equal values as equal text: adding zero turns -0.0 into 0.0."""
    value = F.col(column)
    return (value + 0.0 if isinstance(df.schema[column].dataType, (FloatType, DoubleType)) else value).cast("string")


def _column_list(tables: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, f.name, f.dataType.simpleString().lower(), len(df.columns))
        for name, df in tables.items()
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, column_count bigint")


def _with_all_columns(tables: Mapping[str, DataFrame], stats: DataFrame, fill: list[str]) -> DataFrame:
    """Attach type names and keep a row for every column, even of an empty table."""
    out = _column_list(tables).join(stats, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", "data_type", "column_count",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in fill],
    )


def fingerprint(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, ``_a`` and ``_b``, that are equal where rows are equal in ``columns`` (null equals null).

    Together they tell apart even trillions of different rows. Nulls leave a
    hash as it is, so their places are hashed as well.
    """
    values = [F.col(c) + 0.0 if isinstance(df.schema[c].dataType, (FloatType, DoubleType)) else F.col(c) for c in columns]
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *nulls, *values).alias(name) for seed, name in ((1, "_a"), (2, "_b"))]


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: type, rows, columns, nulls, exact distinct non-null values.

    Each cell becomes three numbers: its column's and two hashes. They
    are grouped with partial aggregation, so a value held by most rows costs one
    row per task; the second grouping counts the distinct values per column.
    Columns are scanned one by one, each read only once, so that no task has to
    hold the different values of a whole table's columns at a time.
    """
    listed = [(name, c) for name, df in tables.items() for c in df.columns]
    parts = [tables[name].select(F.lit(i).alias("_column"), F.col(c).isNull().alias("_null"), *fingerprint(tables[name], [c]))
             for i, (name, c) in enumerate(listed)]
    while len(parts) > 1:  # in pairs, as Spark checks a long chain of unions anew at each link
        parts = [a.union(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
    per_value = parts[0].groupBy("_column", "_null", "_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_value.groupBy("_column").agg(
        F.sum("_n").alias("row_count"), F.sum(F.when(F.col("_null"), F.col("_n"))).alias("null_count"), F.count_if(~F.col("_null")).alias("distinct_count"))
    names = F.get(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in listed]), F.col("_column"))
    out = _with_all_columns(tables, stats.select(names.alias("_of"), "*").select("_of.*", "row_count", "null_count", "distinct_count"),
                            ["row_count", "null_count", "distinct_count"])
    return out.select(
        "table_name", "column_name", "data_type", "row_count", "column_count", "null_count", "distinct_count"
    )


def column_profile_approx(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Like ``column_profile`` but with HyperLogLog++ distinct estimates.

    No shuffle of values: each task builds one small sketch per column, and
    sketches merge the same way however the rows are partitioned.
    """
    stats = cells(tables).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
    )
    out = _with_all_columns(tables, stats, ["row_count", "null_count", "approx_distinct"])
    return out.select("table_name", "column_name", "data_type", "row_count", "null_count", "approx_distinct")


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, and the extra copies of rows equal in every column (null equals null); only fingerprints are shuffled."""
    groups = df.select(*fingerprint(df, df.columns)).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(table).alias("table_name"), "rows", "duplicate_rows")


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, columns, null cells, duplicate rows and column kinds of one table."""
    numeric = sum(1 for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES))
    text = sum(1 for f in df.schema.fields if isinstance(f.dataType, StringType))
    nulls = [F.when(F.col(c).isNull(), 1).otherwise(0) for c in df.columns]
    null_cells = nulls[0]
    for n in nulls[1:]:
        null_cells = null_cells + n
    groups = df.select(*fingerprint(df, df.columns), null_cells.cast("bigint").alias("_nulls")).groupBy("_a", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_nulls").alias("_nulls"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
        "null_cells",
        "duplicate_rows",
        F.lit(numeric).cast("bigint").alias("numeric_columns"),
        F.lit(text).cast("bigint").alias("text_columns"),
    )


def value_frequencies(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Frequency of every value of some columns as stored, null included, in one pass."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(cells).alias("_c")).groupBy("_c.column_name", "_c.value").agg(
        F.count(F.lit(1)).alias("frequency")
    ).select(F.lit(table).alias("table_name"), "column_name", "value", "frequency")


def numeric_extents(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Least and greatest non-null value as double, and the null count, of some columns in one pass."""
    extents = [F.struct(F.lit(c).alias("column_name"), F.min(c).cast("double").alias("min_value"),
                        F.max(c).cast("double").alias("max_value"), F.count_if(F.col(c).isNull()).alias("null_count")) for c in columns]
    return df.agg(F.array(*extents).alias("_e")).select(F.explode("_e").alias("_e")).select(F.lit(table).alias("table_name"), "_e.*")


def file_inventory(scan: DataFrame) -> DataFrame:
    """Rows and stored bytes of a file-based scan, from its hidden file metadata.

    No data column is read: rows come from file footers and sizes from the
    file listing. Grouping by file counts each file's size once.
    """
    per_file = scan.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("file_size").alias("_bytes")
    )
    return per_file.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )

