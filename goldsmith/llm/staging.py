"""Intermediate tables, written once to the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldsmith.sources.tables import shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The rows are computed once, however often the result is used, and a lost
    executor costs only its own running tasks. Every call takes a new folder;
    the folder lives as long as the shared folder's owner keeps it.
    """
    path = f"{shared_dir(df.sparkSession)}/goldsmith-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_columns(step: Callable) -> Callable:
    """For steps that take ``docs`` first and return its rows: no column of theirs gets in the way.

    Helper columns begin with ``_``. Columns of ``docs`` that do so too, or that
    Spark would need quotes for, have another name meanwhile. One that the
    result adds replaces its namesake.
    """
    @wraps(step)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        own = {c: f"own:{i}" for i, c in enumerate(docs.columns) if c.startswith("_") or "." in c or "`" in c}
        result = step(docs.withColumnsRenamed(own), *args, **options)
        replaced = [own[c] for c in own if c in result.columns]
        return result.drop(*replaced).withColumnsRenamed({v: k for k, v in own.items()}) if own else result
    return run


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")
