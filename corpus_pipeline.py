"""Turn raw documents into a training corpus.

Five stages, in order: drop texts of low quality, keep one document of each
near-duplicate group, drop documents that hold benchmark items, blank out
secrets, and mix the sources to their target weights. Each stage takes and
returns a table of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.decontamination import find_leaks
from goldsmith.llm.mixing import mix_documents
from goldsmith.llm.quality_classifier import GOOD, learning_labels, score_quality, train_classifier
from goldsmith.llm.secrets import redact_secrets
from goldsmith.llm.simhash import one_of_each_group
from goldsmith.llm.staging import keeps_columns, stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    model = train_classifier(docs, learning_labels(spark.read.parquet(f"{root}/labels.parquet")))
    good = keeps_columns(lambda rows: score_quality(rows, model).where(f"_score >= {GOOD}").drop("_score"))
    return good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    clean = keeps_columns(lambda rows: find_leaks(rows, benchmark).where("size(_leaks) = 0").drop("_leaks"))
    return clean(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in redacted.columns else redacted


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", blank_out_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``{root}/documents.parquet``; labels and benchmark lie beside it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
