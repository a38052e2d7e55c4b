"""Readers for raw tables and for the Bronze, Silver and Gold layers."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from goldsmith.sources.catalog import LISTS, TABLES


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as ``{root}/{name}.parquet`` (a file or a folder).

    The table is read with its declared schema, never inferred: only declared
    columns are exposed, in declared order, and planning needs no file footer.
    """
    return spark.read.schema((TABLES.get(name) or LISTS[name]).schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, layer_root: str, name: str) -> DataFrame:
    """A table written by this library into its layer; fails if it is missing."""
    return spark.read.parquet(layer_path(layer_root, name))


def layer_path(layer_root: str, name: str) -> str:
    """Raw tables live under their domain (``bronze/billing/invoices``); marts
    directly under their layer (``gold/invoice_financial``)."""
    if name in TABLES:
        return f"{layer_root.rstrip('/')}/{TABLES[name].domain}/{name}"
    return f"{layer_root.rstrip('/')}/{name}"


class RawSource:
    """Lazily reads the raw tables of one delivery folder, each once."""

    #: Delivered tables that the catalog doesn't know; here they have to be named.
    others: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.root, name)
        return self._frames[name]

    def read(self, name: str) -> DataFrame:
        return self[name]

    def stored(self, name: str) -> DataFrame:
        """The table with every column that any of its files has, declared or not.

        Spark merges the schemas of all files; rows of files without a column
        have null there. It raises an error if files store a column under different types.
        """
        return self.spark.read.option("mergeSchema", "true").parquet(f"{self.root.rstrip('/')}/{name}.parquet")


def exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, taken from ``spark.checkpoint.dir``.

    On a cluster the setting names storage every executor can reach. Only a
    local session without the setting gets a fresh private folder, which is
    then also registered as its checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="goldsmith-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@dataclass(frozen=True)
class Lake:
    """Folders of the Bronze, Silver and Gold layers under one root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @staticmethod
    def fresh(spark: SparkSession) -> "Lake":
        """A new lake in the shared folder, so concurrent runs never share files."""
        return Lake(f"{shared_dir(spark)}/goldsmith-lake/run-{uuid.uuid4().hex}")
