"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldsmith.llm.staging import keeps_columns, stage

#: No source is repeated more often than this.
MOST = 3
#: Documents of a source that draw together.
DRAW = 100_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the total size among the sources by weight: one row for each source.

    Sources in order of code points, null last, weigh 1, 2, 3, 1, 2, 3 and so
    on. A target stops at three times its source's size, and what is left over
    goes to the others by weight, until none is above. ``sizes`` has source,
    size and documents.
    """
    all_sources = Window.partitionBy()
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    fuller = by_need.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
               .withColumn("need", MOST * F.col("size") / F.col("weight")))
    # Taking the sources with the least room for their weight as full, how much a unit of weight gets:
    level = ((F.sum("size").over(all_sources) - F.coalesce(F.sum(MOST * F.col("size")).over(fuller), F.lit(0)))
             / (F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))))
    found = weighed.withColumn("nth", F.row_number().over(by_need)).withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("need") * (1 + 1e-12), F.struct("nth", "level"))).over(all_sources)["level"])
    return found.select("source", F.col("size").alias("source_size"), "documents",
                        F.least(MOST * F.col("size"), F.col("weight") * F.col("level")).cast("double").alias("target"))


def mixing_plan(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, tag, size, source_size, target, copies.

    A source's rate is its target over its size, at most 3. Each document is
    taken floor(rate) times, plus once more with a probability equal to the
    rate's fraction. The documents of a source, sorted by size, draw along one
    line from a random start that a hash fixes: each has just that probability,
    and large and small documents get their fair share, so that even a small
    source comes near its target. Very large sources draw in parts.

    Size is the number of words between ASCII white space, zero for null. Empty
    documents keep their row and follow the same rate. Equal rows draw one by one. Reruns
    agree. Other columns are ignored.
    """
    words = F.size(F.split(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""), r"[\x20\x09-\x0D]+"))
    empty = ~F.coalesce(F.col("text").cast("string"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    sized = stage(docs.select("doc_id", F.col("source").cast("string").alias("source"), F.hash("text").alias("tag"),
                              F.when(empty, 0).otherwise(words).cast("long").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")))
    joined = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    part = F.pmod(F.xxhash64("doc_id", "tag"), F.ceil(F.col("documents") / DRAW))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "part"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    line = Window.partitionBy("source", "part").orderBy("size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "tag")
    at = F.col("start") + F.col("fraction") * F.col("nth")
    return (joined.withColumn("part", part).withColumn("rate", rate).withColumn("start", start)
            .withColumn("fraction", F.col("rate") - F.floor("rate")).withColumn("nth", F.row_number().over(line))
            .withColumn("copies", F.floor("rate") + F.floor(at) - F.floor(at - F.col("fraction")))
            .select("doc_id", "tag", "size", "source_size", "target", F.least("copies", F.lit(MOST)).cast("int").alias("copies")))


@keeps_columns
def mix_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed collection: each row of ``docs`` as often as ``mixing_plan`` takes it."""
    plan = (mixing_plan(docs, seed).groupBy(F.col("doc_id").alias("_doc"), F.col("tag").alias("_tag"))
            .agg(F.sort_array(F.collect_list("copies")).alias("_copies")))
    once = Window.partitionBy("_doc", "_tag").orderBy("_doc")
    joined = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.hash("text") == F.col("_tag")))
    single = joined.where("size(_copies) = 1").withColumn("_n", F.col("_copies")[0])
    repeated = joined.where("size(_copies) > 1").withColumn("_nth", F.row_number().over(once)).withColumn(
        "_n", F.col("_copies")[F.col("_nth") - 1]).drop("_nth")
    both = single.unionByName(repeated).where("_n > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return both.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each document's part in a mix of all sources."""
    plan = mixing_plan(spark.read.parquet(f"{root}/documents.parquet"))
    return plan.selectExpr("doc_id", "size", "source_size", "target", "size * copies AS taken", "copies")
