"""Score text quality with gradient-boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.boosting import Forest, train
from goldsmith.llm.staging import keeps_columns, text_bytes

#: Labelled documents to learn from, at most: those with the smallest hash of their doc_id.
MOST_LABELS = 50_000
#: From this score on a document counts as good.
GOOD = 0.7

FEATURES = ("log_bytes", "words", "letters", "capitals", "digits", "spaces", "line_ends", "beyond_ascii", "stops", "commas",
            "exclamations", "symbols", "bars", "other_signs", "word_length", "distinct_words", "distinct_lines", "repeated_triples")


def _byte_classes() -> np.ndarray:
    """For each class of bytes a row that is 1 where the byte belongs to it."""
    groups = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", range(128, 256), b".?", b",;:", b"!", b"#*$%&<>", b"|"]
    table = np.zeros((len(groups) + 1, 256), np.int64)
    for i, group in enumerate(groups):
        table[i, list(group)] = 1
    table[-1] = 1 - table[:-1].sum(0)
    return table


_CLASSES = _byte_classes()


def text_features(text: bytes) -> list[float]:
    """Statistics of one whole text, in the order of ``FEATURES``; mostly shares, zero if it is empty."""
    n, words = max(1, len(text)), text.split()
    small, capital, digit, space, end, high, stop, comma, loud, symbol, bar, other = (
        _CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)).tolist()
    count, lines = max(1, len(words)), text.split(b"\n")
    triples = len(set(zip(words, words[1:], words[2:])))
    return [np.log1p(len(text)), np.log1p(len(words)), (small + capital + high) / n, capital / max(1, small + capital), digit / n, space / n, end / n,
            high / n, stop / count, comma / count, loud / count, symbol / count, bar / count, other / count, (n - space - end) / count,
            len(set(words)) / count, len(set(lines)) / len(lines), 1 - triples / max(1, len(words) - 2) if len(words) > 2 else 0.0]


def _measure(batches):
    for batch in batches:
        rows = [text_features(x.as_py()) for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], names=["label", "features"])


def train_classifier(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> Forest:
    """Learn from at most ``most`` labelled documents; only their statistics reach the driver.

    ``labels`` has doc_id and quality, 0 or 1; other values and nulls are
    skipped, and of several labels for one document the lowest counts.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.min("quality").cast("int").alias("label")).orderBy(F.xxhash64("_doc"), "_doc").limit(most))
    rows = (docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc"))
            .select("label", "text").mapInArrow(_measure, "label int, features array<double>").toArrow())
    features = np.array(rows.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T)  # the same trees, however Spark returned the rows
    return train(features[order], rows.column("label").to_numpy()[order])


def _score(model):
    def run(batches):
        for batch in batches:
            rows = [text_features(x.as_py()) for x in batch.column("_text")]
            score = model.value.probability(np.array(rows, float).reshape(-1, len(FEATURES)))
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], pa.array(score)],
                                             names=[*[batch.schema.names[i] for i in kept], "_score"])
    return run


@keeps_columns
def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """``docs`` with ``_score``, the probability that a text is good. Only ``text`` is looked at.

    Null and empty texts are scored like any other. All rows and columns stay.
    """
    schema = docs.withColumn("_score", F.lit(0.0)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("_text", text_bytes()).mapInArrow(_score(shared), schema)


def learning_labels(labels: DataFrame) -> DataFrame:
    """Three of four labels; the others are held out to measure the result."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from the labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_classifier(docs, learning_labels(spark.read.parquet(f"{root}/labels.parquet")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= GOOD).cast("int").alias("predicted"))
