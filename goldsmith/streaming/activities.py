"""Continuous ingestion of activity files, and a live per-opportunity summary.

Both jobs are Structured Streaming queries over a landing folder where new
files arrive. Progress (which files were read) and state (which activities
were seen, the running aggregates) live in the checkpoint folder, so a
stopped job resumes where it left off.

* ``start_bronze_ingest`` appends each new file's rows unchanged to Bronze.
  The file sink commits every micro-batch in its own log, so a restart never
  writes a batch twice and readers never see a half-written one.
* ``start_activity_summary`` keeps ``activity_pivot`` current. Re-delivered
  copies are dropped by ``activity_id`` with no watermark: a late row is
  never discarded for lateness, at the price of keeping seen ids in the
  state store (use the RocksDB provider at scale). Each micro-batch emits the
  new values of the opportunities it touched. They become one folder of a
  change log, which appears only when it is complete; a replayed batch finds
  its folder there and adds nothing, so the log is exactly-once.
  ``read_activity_summary`` returns the latest row per opportunity, and
  ``compact_activity_summary`` spares readers the log up to that point.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goldsmith.functions.expr import parse_time
from goldsmith.sources.catalog import ACTIVITY_TYPES, TABLES

ACTIVITY_SCHEMA = TABLES["activities"].schema


def activity_file_stream(spark: SparkSession, landing_dir: str, file_format: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New activity files below ``landing_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(ACTIVITY_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("nullValue", "NA")
    return reader.load(landing_dir)


def start_bronze_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
                        file_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Append newly arrived activity files to the Bronze folder, exactly once.

    With ``available_now`` the query processes everything that has arrived and
    stops; otherwise it keeps running on a processing-time trigger.
    """
    writer = (
        activity_file_stream(spark, landing_dir, file_format)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_dir)


def summary_updates(activities: DataFrame) -> DataFrame:
    """Streaming per-opportunity aggregates over deduplicated activities."""
    linked = activities.filter(F.col("opportunity_id").isNotNull())
    unique = linked.dropDuplicates(["activity_id"])
    parsed = unique.withColumn("occurred_at", parse_time("occurred_at"))
    return parsed.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("activity_count"),
        *[F.sum(F.when(F.col("type") == t, 1).otherwise(0)).cast("bigint").alias(f"{t}_activity_count")
          for t in ACTIVITY_TYPES],
        F.min("occurred_at").alias("first_activity_at"),
        F.max("occurred_at").alias("last_activity_at"),
    )


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers n for which ``folder`` holds a folder named prefix + n."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def _write_whole(df: DataFrame, table_dir: str, name: str) -> None:
    """Write a folder of the table that appears only when it is complete, and only once."""
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged, final = path(f"{table_dir}/_staging/{uuid.uuid4().hex}"), path(f"{table_dir}/{name}")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        return
    df.write.parquet(staged.toString())
    fs.mkdirs(final.getParent())
    if not fs.rename(staged, final):
        raise RuntimeError(f"could not move the finished rows to {final.toString()}")


def _write_changes(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_whole(batch, table_dir, f"batch_id={batch_id}")
    return write


def start_activity_summary(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                           file_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Keep the per-opportunity activity summary current as files arrive."""
    writer = (
        summary_updates(activity_file_stream(spark, landing_dir, file_format))
        .writeStream.outputMode("update")
        .foreachBatch(_write_changes(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SUMMARY_COLUMNS = (
    ["opportunity_id", "activity_count"]
    + [f"{t}_activity_count" for t in ACTIVITY_TYPES]
    + ["first_activity_at", "last_activity_at"]
)


SUMMARY_SCHEMA = (
    "opportunity_id bigint, activity_count bigint, "
    + ", ".join(f"{t}_activity_count bigint" for t in ACTIVITY_TYPES)
    + ", first_activity_at timestamp_ntz, last_activity_at timestamp_ntz"
)


def read_activity_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest summary row of every opportunity: the last compacted state and the batches after it."""
    compacted = _numbered(spark, f"{table_dir}/_compacted", "upto-")
    done = compacted[-1] if compacted else -1
    later = [n for n in _numbered(spark, table_dir, "batch_id=") if n > done]
    rows = spark.createDataFrame([], f"{SUMMARY_SCHEMA}, batch_id bigint")
    if compacted:
        state = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{table_dir}/_compacted/upto-{done}")
        rows = rows.unionByName(state.withColumn("batch_id", F.lit(done).cast("bigint")))
    if later:
        log = spark.read.schema(f"{SUMMARY_SCHEMA}, batch_id bigint").option("basePath", table_dir)
        rows = rows.unionByName(log.parquet(*[f"{table_dir}/batch_id={n}" for n in later]))
    latest = rows.groupBy("opportunity_id").agg(F.max_by(F.struct(*SUMMARY_COLUMNS[1:]), "batch_id").alias("last"))
    return latest.select("opportunity_id", "last.*")


def compact_activity_summary(spark: SparkSession, table_dir: str) -> str:
    """Store the current summary as a plain Parquet table and return its folder.

    Readers start from it and skip the log before it, so what they read grows
    with the opportunities and the latest batches only. Nothing is deleted.
    """
    batches = _numbered(spark, table_dir, "batch_id=")
    name = f"_compacted/upto-{batches[-1] if batches else -1}"
    _write_whole(read_activity_summary(spark, table_dir), table_dir, name)
    return f"{table_dir}/{name}"
