"""Full history of a table that is always delivered whole."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.plans.pipeline import replace_copy
from goldsmith.sources.tables import Lake, exists


def apply_snapshot(spark: SparkSession, lake: Lake, name: str, delivery: DataFrame, key: str, on: date) -> DataFrame:
    """Bring the stored history of table ``name`` up to date with its delivery of date ``on``; returns the history.

    One row per version of a key: version (from 1), the delivered columns, valid_from,
    valid_to and is_current. A version begins when a key appears, reappears or
    has another value in any column, nulls being equal, and ends when it changes
    or is missing. So the versions with valid_from <= d and no valid_to up to d
    are the delivery of date d. Closed versions never change.

    Deliveries come in order of their dates; one that is applied again changes
    nothing. ``key`` is unique and never null.
    """
    path = f"{lake.root}/history/{name}"
    columns = [c for c in delivery.columns if c != key]
    today = delivery.select(F.col(key), F.struct(*columns).alias("_new"))
    if not exists(spark, path):
        schema = f"{key} long, version long, {delivery.select(*columns).schema.toDDL()}, valid_from date, valid_to date, is_current boolean"
        history = spark.createDataFrame([], schema)
    else:
        history = spark.read.parquet(path)
        latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if latest and latest > on:
            raise ValueError(f"{name} already has a delivery of {latest}, after {on}")
    last = history.groupBy(key).agg(F.max("version").alias("_last"))
    current = history.where("is_current").select(key, F.struct(*columns).alias("_old"))
    news = (today.join(current, key, "full").where(~F.col("_new").eqNullSafe(F.col("_old")))
            .join(last, key, "left").select(key, "_new", F.col("_old").isNotNull().alias("_closes"), "_last"))
    begun = news.where("_new IS NOT NULL").select(
        key, (F.coalesce("_last", F.lit(0)) + 1).cast("long").alias("version"), "_new.*", F.lit(on).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    ended = F.col("is_current") & F.coalesce("_closes", F.lit(False))
    kept = history.join(news.where("_closes").select(key, "_closes"), key, "left").withColumns({
        "valid_to": F.when(ended, F.lit(on)).otherwise(F.col("valid_to")), "is_current": F.col("is_current") & ~ended}).drop("_closes")
    replace_copy(kept.unionByName(begun), lake, path)
    return spark.read.parquet(path)
