"""Join helpers.

Every enrichment in the marts is a left join onto a table that is unique on
the join key. When uniqueness is promised by the source (a primary key), a
plain left join is used and the grain check of the mart contract catches any
violation. When it is not promised, ``unique_lookup`` makes the right side
unique by aggregation, so a repeated key can never multiply rows, and any
repeated key fails the job when its value is read.

No join here forces a broadcast: Spark's size-checked planning (and AQE's
runtime statistics) broadcast a side only when it is measured to be small,
and fall back to a sort-merge join, with AQE splitting skewed partitions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_unique(df: DataFrame, key: str, unique: bool = True) -> DataFrame:
    """``df`` with its column ``key`` marked as unique, or as not known to be, for the joins below to rely on.

    The mark is column metadata. It outlives selections and filters, but also
    joins, unions and writes, so set it anew on every table that is read to be looked up.
    """
    return df.withMetadata(key, {**df.schema[key].metadata, "unique": unique})


def _is_unique(df: DataFrame, key: str) -> bool:
    return df.schema[key].metadata.get("unique", False)


def unique_lookup(df: DataFrame, key: str, columns: Sequence[str], what: str) -> DataFrame:
    """``df`` reduced to one row per non-null ``key``, failing on a repeated key.

    The aggregation is partial on the map side, so a key held by a large share
    of the rows still leaves each task with one row per key. When a key repeats,
    reading any of ``columns`` raises an error naming ``what``. A key that is
    known to be unique needs no aggregation.
    """
    if _is_unique(df, key):
        return df.select(key, *columns)
    rows = F.count(F.lit(1)).alias("_rows")
    keyed = df.filter(F.col(key).isNotNull())
    if len(columns) == 1:
        agg = keyed.groupBy(key).agg(rows, F.min(columns[0]).alias("_value"))
        picked = {columns[0]: F.col("_value")}
    else:
        agg = keyed.groupBy(key).agg(rows, F.min(F.struct(*columns)).alias("_value"))
        picked = {c: F.col("_value")[c] for c in columns}
    message = F.concat(F.lit(f"{what}: key {key} = "), F.col(key).cast("string"), F.lit(" repeats"))
    return agg.select(
        key,
        *[_guard(F.col("_rows") > 1, message, value).alias(name) for name, value in picked.items()],
    )


def lookup_join(left: DataFrame, right: DataFrame, key: str, what: str) -> DataFrame:
    """Left enrichment that fails, rather than add rows, when the right key repeats.

    Every column of ``right`` other than the key is looked up; left rows with
    no match keep nulls. The right side is reduced to one row per key first,
    so the result always has exactly the left side's rows.
    """
    columns = [c for c in right.columns if c != key]
    return left.join(unique_lookup(right, key, columns, what), key, "left")


def one_to_one_join(left: DataFrame, right: DataFrame, key: str, what: str) -> DataFrame:
    """``lookup_join`` that also fails when a non-null key repeats on the left.

    Left keys are counted with a partial aggregate and the count is checked on
    every output row, so a repeated left key raises instead of passing through.
    """
    if _is_unique(left, key):
        return lookup_join(left, right, key, what)
    message = F.concat(F.lit(f"{what}: left key {key} = "), F.col(key).cast("string"), F.lit(" repeats"))
    left_keys = left.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_left_rows"))
    checked = left_keys.select(key, _guard(F.col("_left_rows") > 1, message, F.lit(True)).alias("_left_unique"))
    joined = lookup_join(left, right, key, what).join(checked, key, "left")
    return joined.filter(F.col("_left_unique").isNull() | F.col("_left_unique")).drop("_left_unique")


def _guard(repeated: Column, message: Column, value: Column) -> Column:
    return F.when(repeated, F.raise_error(message)).otherwise(value)


def orphan_rows(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                allow_nulls: bool = False) -> DataFrame:
    """Child rows whose reference matches no parent key.

    A null reference is an orphan unless ``allow_nulls``. Null references never
    enter the join, so a large share of null keys cannot pile into one task.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    present = child.filter(F.col(child_column).isNotNull())
    unmatched = present.join(keys, present[child_column] == keys["_parent_key"], "left_anti")
    if allow_nulls:
        return unmatched
    return unmatched.unionByName(child.filter(F.col(child_column).isNull()))
