"""Keep the stored invoice mart up to date without rebuilding it.

Every delivery of invoices, lines and payments is stored beside the earlier
ones, and counts from the moment it is recorded as complete; the latest delivery
of a row counts. Only the invoices that a delivery touches are computed anew,
from their own rows.

Below ``deliveries`` in the lake, ``rows/<table>/delivery=<id>`` holds what came,
``complete`` one record for each delivery whose rows were all written, and
``applied`` one for each delivery that the mart contains.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldsmith.plans.marts import INVOICE_FINANCIAL_COLUMNS, invoice_financial
from goldsmith.plans.pipeline import swap_in
from goldsmith.sources.catalog import TABLES
from goldsmith.sources.tables import Lake, exists, layer_path

DELIVERED = ("invoices", "invoice_items", "payments")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _recorded(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries recorded in ``folder``: number and id."""
    schema = "number long, delivery string"
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def _record(spark: SparkSession, folder: str, number: int, delivery: str) -> None:
    spark.createDataFrame([(number, delivery)], "number long, delivery string").coalesce(1).write.mode("append").parquet(folder)


def _last(records: DataFrame) -> int:
    return records.agg(F.max("number")).first()[0] or 0


def apply_delivery(spark: SparkSession, lake: Lake, delivery: Mapping[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Add a delivery to the lake's invoice mart; returns the invoices that changed.

    ``delivery`` has Silver rows of invoices, invoice_items and payments; a row
    whose key came before replaces the earlier one. Lines and payments may come
    before their invoice. One row per invoice that is new (``inserted``) or has
    any other value than before (``updated``), with its status and balance then
    and now. Applying a delivery again changes nothing.

    A run may stop at any point. Until all rows of its delivery are written they
    don't count; from then on the next run, with the same or another delivery,
    brings the mart up to date with them as well. Runs must not overlap.
    """
    root = f"{lake.root}/deliveries"
    number, name_of_this = _last(_recorded(spark, f"{root}/complete")) + 1, uuid.uuid4().hex
    for name in DELIVERED:
        delivery[name].write.parquet(f"{root}/rows/{name}/delivery={name_of_this}")
    _record(spark, f"{root}/complete", number, name_of_this)
    complete, applied = _recorded(spark, f"{root}/complete"), _last(_recorded(spark, f"{root}/applied"))
    rows = {name: spark.read.option("basePath", f"{root}/rows/{name}").schema(f"{delivery[name].schema.toDDL()}, delivery string")
            .parquet(f"{root}/rows/{name}").join(complete, "delivery") for name in DELIVERED}

    def same_keys(name: str, chosen: DataFrame) -> DataFrame:
        """All versions of the rows in ``chosen``."""
        return rows[name].join(chosen.select(TABLES[name].key).distinct(), TABLES[name].key, "left_semi")

    # The invoices that new rows belong to, and those that any earlier version of them belonged to.
    touched = _union([same_keys(name, rows[name].where(F.col("number") > applied)).select("invoice_id")
                      for name in DELIVERED]).filter("invoice_id IS NOT NULL").distinct()

    def latest(name: str) -> DataFrame:
        """Rows that belong to touched invoices now. A row's newest version decides, whatever invoice it names."""
        newest = F.max("number").over(Window.partitionBy(TABLES[name].key))
        ever = same_keys(name, rows[name].join(touched, "invoice_id", "left_semi"))
        return (ever.withColumn("_newest", newest).filter("number = _newest")
                .join(touched, "invoice_id", "left_semi").drop("number", "delivery", "_newest"))

    work = f"{lake.root}/_staging/invoice-update-{uuid.uuid4().hex}"
    invoice_financial(*[latest(name) for name in DELIVERED], customers).write.parquet(f"{work}/fresh")
    fresh, live = spark.read.parquet(f"{work}/fresh"), layer_path(lake.gold, "invoice_financial")
    before = spark.read.parquet(live) if exists(spark, live) else fresh.limit(0)

    whole = F.struct(*INVOICE_FINANCIAL_COLUMNS)
    old = before.select(F.col("invoice_id").alias("_id"), whole.alias("_old"))
    changes = fresh.withColumn("_new", whole).join(old, F.col("invoice_id") == F.col("_id"), "left").filter(
        ~F.col("_new").eqNullSafe(F.col("_old"))).select(
        "invoice_id", F.when(F.col("_id").isNull(), "inserted").otherwise("updated").alias("change"),
        F.col("_old.invoice_status").alias("old_invoice_status"), "invoice_status",
        F.col("_old.balance_amount").alias("old_balance_amount"), "balance_amount")
    changes.write.parquet(f"{work}/changes")
    before.join(fresh.select("invoice_id"), "invoice_id", "left_anti").unionByName(fresh).select(
        *INVOICE_FINANCIAL_COLUMNS).write.parquet(f"{work}/mart")
    swap_in(spark, lake, f"{work}/mart", live)
    _record(spark, f"{root}/applied", number, name_of_this)
    return spark.read.parquet(f"{work}/changes")
