"""The batch medallion run: Bronze, Silver, the quality gate, gated marts.

Each stage reads only what the previous stage wrote, and every finished write
takes the place of the previous copy, so a rerun is a full, idempotent rebuild.
Replaced copies are kept under ``_replaced`` in the lake; a write that fails
leaves the live copy as it was. Only small report rows are collected to the
driver; data never is.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from goldsmith.functions.expr import unparseable
from goldsmith.operators.joins import known_unique
from goldsmith.plans import contracts
from goldsmith.plans.gold import GoldModel
from goldsmith.plans.parallel import run_all
from goldsmith.plans.quality import QualityGateFailed, blocking_failures, quality_gate_report
from goldsmith.plans.reconcile import semi_join_count
from goldsmith.plans.silver import silver_table
from goldsmith.sources.catalog import REPAIRS, TABLES
from goldsmith.sources.csv import CsvSource
from goldsmith.sources.jdbc import JdbcTarget, replace_table, verify_loaded
from goldsmith.sources.tables import Lake, RawSource, exists, layer_path


log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """A pipeline stage did not reconcile or validate."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_tables(writes: dict[str, Callable[[], None]], max_concurrent: int = 8) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Submitting them together lets small tables run beside large ones instead
    of queueing behind them.
    """
    run_all(writes, max_concurrent)


def _rows_to_frame(spark: SparkSession, rows: list[Row], ddl: str) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], ddl)


def swap_in(spark: SparkSession, lake: Lake, staged: str, live: str) -> None:
    """Move a finished copy to its live place; the one it replaces is kept under ``_replaced``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    new, old = path(staged), path(live)
    kept = path(f"{lake.root}/_replaced/{old.getName()}-{uuid.uuid4().hex}")
    fs = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(old.getParent())
    fs.mkdirs(kept.getParent())
    if fs.exists(old) and not fs.rename(old, kept):
        raise StageFailed(f"could not set {live} aside")
    if not fs.rename(new, old):
        raise StageFailed(f"could not move the new copy to {live}")


def replace_copy(df: DataFrame, lake: Lake, live: str) -> None:
    """Write ``df`` in full beside the live copy, then let it take that one's place."""
    staged = f"{lake.root}/_staging/{uuid.uuid4().hex}"
    df.write.parquet(staged)
    swap_in(df.sparkSession, lake, staged, live)


def _key_marker(spark: SparkSession, lake: Lake, name: str):
    """The file that records, inside a Silver copy, that its key is unique; it goes when the copy is replaced."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{layer_path(lake.silver, name)}/_unique_{TABLES[name].key}")


def record_unique_key(spark: SparkSession, lake: Lake, name: str) -> None:
    """Note that the key of a written Silver table was found unique and never null."""
    marker = _key_marker(spark, lake, name)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


class WrittenLayers:
    """Bronze and Silver tables as written in a lake.

    Silver keys that were proven unique are marked as such, so that joins needn't prove it again.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self._silver: dict[str, DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        return self.spark.read.parquet(layer_path(self.lake.bronze, name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._silver:
            table = self.spark.read.parquet(layer_path(self.lake.silver, name))
            if name in TABLES:
                table = known_unique(table, TABLES[name].key, exists(self.spark, _key_marker(self.spark, self.lake, name).toString()))
            self._silver[name] = table
        return self._silver[name]


BRONZE_REPORT = (
    "table_name string, raw_rows bigint, bronze_rows bigint, raw_columns bigint, bronze_columns bigint, "
    "is_valid boolean"
)


def _unlike_declared(name: str, stored: DataFrame) -> list[str]:
    """Declared columns that a raw table lacks or stores under another type."""
    if name not in TABLES:
        return []
    types = dict(stored.dtypes)
    return [f"{f.name} is {types.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
            for f in TABLES[name].schema if types.get(f.name) != f.dataType.simpleString()]


def bronze_ingest(raw: RawSource | CsvSource, lake: Lake, fail: bool = True, others: Sequence[str] = (),
                  tables: Sequence[str] = tuple(TABLES)) -> DataFrame:
    """Copy raw tables unchanged into Bronze and reconcile rows and columns.

    Every column that any file of a table has is copied, declared or not, one
    folder per table, replacing the previous copy. ``others`` names further tables of
    the delivery that the catalog doesn't know; they are copied the same way, as
    are those that a CSV delivery is found to hold. ``tables`` names the catalog's
    tables that the delivery has, by default all.

    Raises ``StageFailed`` before anything is written when a declared column is
    missing or has another type, and afterwards when a copy does not reconcile;
    with ``fail`` false the report shows either instead. Files that store one
    column under different types can't be copied as one table and always fail.
    """
    spark = raw.spark
    stored, clashes = {}, {}
    for name in dict.fromkeys([*tables, *raw.others, *others]):
        try:
            stored[name] = raw.stored(name)
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            clashes[name] = str(error).partition("SQLSTATE")[0]
    if clashes:
        raise StageFailed(f"files of one table store a column under different types: {clashes}")
    unlike = {name: _unlike_declared(name, stored[name]) for name in stored}
    if fail and any(unlike.values()):
        raise StageFailed(f"raw tables differ from their declared columns: { {k: v for k, v in unlike.items() if v} }")
    write_tables({
        name: (lambda name=name: replace_copy(stored[name], lake, layer_path(lake.bronze, name)))
        for name in stored
    })
    # Every table's rows, tagged by side, feed one grouped count.
    written = {name: spark.read.parquet(layer_path(lake.bronze, name)) for name in stored}
    sides = []
    for name in stored:
        sides.append(stored[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_raw"), F.lit(0).alias("_bronze")))
        sides.append(written[name].select(F.lit(name).alias("table_name"), F.lit(0).alias("_raw"), F.lit(1).alias("_bronze")))
    counts = {
        r["table_name"]: r
        for r in _union(sides).groupBy("table_name").agg(
            F.sum("_raw").alias("raw_rows"), F.sum("_bronze").alias("bronze_rows")
        ).collect()
    }
    rows = []
    for name in stored:
        raw_rows = counts[name]["raw_rows"] if name in counts else 0
        bronze_rows = counts[name]["bronze_rows"] if name in counts else 0
        raw_columns, bronze_columns = len(stored[name].columns), len(written[name].columns)
        rows.append((name, raw_rows, bronze_rows, raw_columns, bronze_columns,
                     raw_rows == bronze_rows and raw_columns == bronze_columns and not unlike[name]))
    if fail and not all(r[-1] for r in rows):
        raise StageFailed("bronze copy does not reconcile with the raw tables")
    return spark.createDataFrame(rows, BRONZE_REPORT)


SILVER_REPORT = (
    "table_name string, bronze_rows bigint, silver_rows bigint, time_columns bigint, unparseable_values bigint, "
    "repaired_rows bigint"
)


def silver_transform(spark: SparkSession, lake: Lake, others: Sequence[str] = ()) -> DataFrame:
    """Type every Bronze table into Silver, one folder per table, keeping every row.

    Undeclared columns, and the tables named in ``others``, pass unchanged.
    """
    layers = WrittenLayers(spark, lake)
    write_tables({
        name: (lambda name=name: replace_copy(silver_table(name, layers.bronze(name)), lake, layer_path(lake.silver, name)))
        for name in [*TABLES, *others]
    })
    # Bronze rows carry their unparseable-text count, Silver rows their repair
    # flag; one grouped aggregate then reports every table.
    sides = []
    for name, t in TABLES.items():
        unparsed = reduce(lambda a, b: a + b, [unparseable(c).cast("int") for c in t.time_columns], F.lit(0))
        sides.append(layers.bronze(name).select(
            F.lit(name).alias("table_name"), F.lit(1).alias("_bronze"), F.lit(0).alias("_silver"),
            unparsed.alias("_unparseable"), F.lit(0).alias("_repaired")))
        rule = REPAIRS.get(name)
        repaired = (~F.col(rule.repair_flag)).cast("int") if rule else F.lit(0)
        sides.append(layers[name].select(
            F.lit(name).alias("table_name"), F.lit(0).alias("_bronze"), F.lit(1).alias("_silver"),
            F.lit(0).alias("_unparseable"), repaired.alias("_repaired")))
    counts = {
        r["table_name"]: r
        for r in _union(sides).groupBy("table_name").agg(
            F.sum("_bronze").alias("bronze_rows"), F.sum("_silver").alias("silver_rows"),
            F.sum("_unparseable").alias("unparseable_values"), F.sum("_repaired").alias("repaired_rows"),
        ).collect()
    }
    rows = []
    for name, t in TABLES.items():
        c = counts.get(name)
        values = [c[k] if c else 0 for k in ("bronze_rows", "silver_rows", "unparseable_values", "repaired_rows")]
        rows.append((name, values[0], values[1], len(t.time_columns), values[2], values[3]))
    return spark.createDataFrame(rows, SILVER_REPORT)


GATE_REPORT = "rule string, table_name string, column_name string, severity string, failed_rows bigint, is_valid boolean"


def quality_gate(spark: SparkSession, lake: Lake, fail: bool = True) -> DataFrame:
    """Run every rule on the written layers, write the report, then decide.

    All rules run without stopping early. The report is written to the lake
    before the decision; a failing blocking rule then raises
    ``QualityGateFailed`` (unless ``fail`` is false). Warnings never block.
    """
    report = quality_gate_report(WrittenLayers(spark, lake))
    rows = report.collect()
    for r in rows:
        if r["rule"] == "check_primary_key" and r["is_valid"]:
            record_unique_key(spark, lake, r["table_name"])
    frame = _rows_to_frame(spark, rows, GATE_REPORT)
    replace_copy(frame.coalesce(1), lake, f"{lake.root}/reports/quality_gate")
    if fail and blocking_failures(rows):
        raise QualityGateFailed(f"{len(blocking_failures(rows))} blocking rules failed")
    return frame


@dataclass(frozen=True)
class MartSpec:
    name: str
    key: str
    label: str  # names the grain counters of the contract row
    driving: str
    contract: Callable[..., DataFrame] | None


MART_ORDER: tuple[MartSpec, ...] = (
    MartSpec("academic_performance", "enrollment_id", "enrollment", "enrollments", contracts.contract_academic),
    MartSpec("invoice_financial", "invoice_id", "invoice", "invoices", contracts.contract_invoice),
    MartSpec("product_sales", "invoice_item_id", "invoice_item", "invoice_items", contracts.contract_sales),
    MartSpec("subscription_portfolio", "subscription_id", "subscription", "subscriptions",
             contracts.contract_subscription),
    MartSpec("crm_opportunity", "opportunity_id", "opportunity", "opportunities", contracts.contract_opportunity),
    MartSpec("crm_lead", "lead_id", "lead", "leads", contracts.contract_lead),
    MartSpec("student_360", "student_id", "student", "students", None),
)


def driving_table(model: GoldModel, spec: MartSpec) -> DataFrame:
    return model.leads if spec.driving == "leads" else model.silver[spec.driving]


def _contract(model: GoldModel, spec: MartSpec, write_to: str) -> DataFrame:
    mart = model.mart(spec.name)
    if spec.name == "student_360":
        s = model.silver
        totals = semi_join_count(s["customers"], s["invoices"], s["subscriptions"], s["enrollments"])
        return contracts.contract_student(mart, s["students"], totals, write_to)
    return spec.contract(mart, driving_table(model, spec), write_to)


PUBLISH_REPORT = (
    "mart string, expected_rows bigint, rows bigint, distinct_keys bigint, contract_valid boolean, published boolean"
)


def publish_mart(model: GoldModel, spec: MartSpec, lake: Lake, target: JdbcTarget | None) -> tuple:
    """Build, validate and, only when valid, publish one mart.

    The mart is built once, into a staging folder of the lake, and its rules are
    counted meanwhile. Rows and keys are then counted in that copy, and only a copy that
    passes takes the live one's place. So a failed build, write or contract leaves the live mart
    as it was. Without a database target only the Parquet copy is published.
    """
    spark = model.silver["students"].sparkSession
    staged, live = f"{lake.root}/_staging/{spec.name}-{uuid.uuid4().hex}", layer_path(lake.gold, spec.name)
    contract = _contract(model, spec, staged).first()
    mart = spark.read.parquet(staged)
    model.use(spec.name, mart)  # later marts reuse the stored copy
    expected = contract["expected_rows"]
    rows = contract["actual_rows"]
    null_keys = contract[f"null_{spec.label}_ids"]
    duplicated = contract[f"duplicated_{spec.label}_ids"]
    distinct_keys = rows - duplicated - (1 if null_keys > 0 else 0)
    valid = bool(contract["is_valid"])
    published = valid and rows == distinct_keys == expected
    if published:
        swap_in(spark, lake, staged, live)
        mart = spark.read.parquet(live)
        model.use(spec.name, mart)
        if target is not None:
            replace_table(mart, target, spec.name, spec.key)
            loaded = verify_loaded(spark, target, spec.name, spec.key, expected).first()
            published = bool(loaded["is_valid"])
    return (spec.name, expected, rows, distinct_keys, valid, published)


def gated_publish(model: GoldModel, lake: Lake, target: JdbcTarget | None = None) -> DataFrame:
    """Publish each of the seven marts in order, each only if its contract passes."""
    spark = model.silver["students"].sparkSession
    rows = [publish_mart(model, spec, lake, target) for spec in MART_ORDER]
    return spark.createDataFrame(rows, PUBLISH_REPORT)


STAGE_REPORT = "stage string, status string, rows bigint"


class RunLock:
    """At most one run per lake.

    Each run creates its own marker file under ``_runs/`` in the lake, then
    looks for markers of other runs; if a live one exists it removes its own
    marker and gives up. A run renews its marker every ``renewal`` seconds for as
    long as it works. A marker that missed five renewals belongs to a run that
    died and is ignored, never removed. Each run removes only the marker it made.
    """

    def __init__(self, spark: SparkSession, lake: Lake, renewal: float = 30):
        jvm = spark.sparkContext._jvm
        self._dir = jvm.org.apache.hadoop.fs.Path(f"{lake.root}/_runs")
        self._fs = self._dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._own = jvm.org.apache.hadoop.fs.Path(self._dir, f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex}")
        self._renewal = renewal
        self._done = threading.Event()
        self._held = False

    def _renew(self) -> None:
        while not self._done.wait(self._renewal):
            self._fs.create(self._own, True).close()

    def __enter__(self) -> "RunLock":
        self._fs.mkdirs(self._dir)
        if not self._fs.createNewFile(self._own):
            raise StageFailed("could not create the run marker")
        self._held = True
        now = time.time()
        for status in self._fs.listStatus(self._dir):
            if status.getPath().getName() == self._own.getName():
                continue
            if now - status.getModificationTime() / 1000 < 5 * self._renewal:
                self.__exit__()
                raise StageFailed("another run holds this lake")
        self._renewer = threading.Thread(target=self._renew, daemon=True)
        self._renewer.start()
        return self

    def __exit__(self, *exc) -> None:
        self._done.set()
        if self._held:
            if hasattr(self, "_renewer"):
                self._renewer.join()
            self._fs.delete(self._own, False)
            self._held = False


def end_to_end_run(raw: RawSource | CsvSource, lake: Lake, leads: DataFrame, target: JdbcTarget | None = None) -> DataFrame:
    """Bronze, Silver, the gate and the seven marts, in order, one run at a time.

    A stage runs only when every earlier stage succeeded; after the first
    failure the rest are skipped. The run restarts from the raw tables, so a
    rerun after a stop or failure rebuilds the same outputs.
    """
    spark = raw.spark
    report: list[tuple] = []
    failed = False

    def stage(name: str, work: Callable[[], int | None]) -> None:
        nonlocal failed
        if failed:
            report.append((name, "skipped", None))
            return
        try:
            rows = work()
        except Exception:  # whatever stops a stage, the report names it and the rest is skipped
            log.exception("stage %s failed", name)
            failed = True
            report.append((name, "failed", None))
            return
        if rows is None:
            failed = True
            report.append((name, "failed", None))
        else:
            report.append((name, "succeeded", rows))

    with RunLock(spark, lake):
        stage("bronze_ingest", lambda: sum(r["bronze_rows"] for r in bronze_ingest(raw, lake).collect()))
        stage("silver_transform", lambda: sum(r["silver_rows"] for r in silver_transform(spark, lake, raw.others).collect()))
        stage("quality_gate", lambda: (quality_gate(spark, lake), 0)[1])
        model = GoldModel(WrittenLayers(spark, lake), leads)
        for spec in MART_ORDER:
            def publish(spec=spec):
                name, expected, rows, keys, valid, published = publish_mart(model, spec, lake, target)
                return rows if published else None
            stage(spec.name, publish)
    return spark.createDataFrame(report, STAGE_REPORT)


MART_INVENTORY_REPORT = (
    "mart string, grain string, expected_rows bigint, actual_rows bigint, exists boolean, matches boolean"
)


def stored_marts(spark: SparkSession, lake: Lake) -> dict[str, DataFrame | None]:
    """The published marts of a lake; None for those that are missing."""
    return {spec.name: spark.read.parquet(path) if exists(spark, path := layer_path(lake.gold, spec.name)) else None for spec in MART_ORDER}


def mart_inventory(marts: dict[str, DataFrame | None], driving: dict[str, DataFrame]) -> DataFrame:
    """Each expected mart: does it exist, and does its row count match its driving table?"""
    parts = []
    for spec in MART_ORDER:
        expected = driving[spec.driving].agg(F.count(F.lit(1)).alias("expected_rows"))
        mart = marts.get(spec.name)
        if mart is None:
            actual = expected.select(F.lit(None).cast("bigint").alias("actual_rows"), F.lit(False).alias("exists"))
        else:
            actual = mart.agg(F.count(F.lit(1)).alias("actual_rows")).select("actual_rows", F.lit(True).alias("exists"))
        parts.append(expected.crossJoin(actual).select(
            F.lit(spec.name).alias("mart"), F.lit(spec.driving).alias("grain"), "expected_rows", "actual_rows",
            "exists", (F.col("exists") & F.coalesce(F.col("actual_rows") == F.col("expected_rows"), F.lit(False)))
            .alias("matches"),
        ))
    return _union(parts)

