"""Ranked top-k without a global window.

``orderBy().limit(k)`` plans as a distributed top-k (each task keeps a heap of
k rows). The k survivors are then numbered inside one small aggregate,
instead of a window over an unpartitioned frame.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, k: int, order: Sequence[Column], sort_key: Sequence[Column],
                 rank_column: str = "rank", first_only: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in a ``rank_column``.

    ``sort_key`` must sort ascending in the same order as ``order`` (for
    example the negated measure, then the tie-breaking id); it is used only
    to number the k kept rows. ``first_only`` names a column by whose value
    rows are sorted first; only rows with the first row's value are kept.
    """
    columns = df.columns
    top = df.orderBy(*order).limit(k)
    packed = top.select(F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(sort_key)], *columns).alias("_row"))
    packed = packed.agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    if first_only:
        packed = packed.select(F.filter("_rows", lambda r: r[first_only] == F.get("_rows", F.lit(0))[first_only]).alias("_rows"))
    ranked = packed.select(F.posexplode("_rows").alias("_pos", "_row"))
    return ranked.select(
        (F.col("_pos") + 1).cast("bigint").alias(rank_column), *[F.col("_row")[c].alias(c) for c in columns]
    )
