"""Rearrange texts so that a model learns to fill in a missing middle."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.staging import text_bytes

#: Strings that announce a text's prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percentage of texts that stay as they are, and of the others that begin with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20

#: A word or any other character, as often as they come; the match keeps where each one ended.
_UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


def cut_points(text: str, first: int, second: int) -> tuple[int, int, int]:
    """How many words and other characters ``text`` has, and where to cut it between two of them.

    The draws choose one of the places before, between and after these units;
    the smaller place comes first.
    """
    ends = _UNITS.fullmatch(text).ends(1)
    n = len(ends)
    places = sorted((first % (n + 1), second % (n + 1)))
    return n, *[ends[place - 1] if place else 0 for place in places]


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must stay recognisable whatever text stands between them."""
    overlap = any(a[-i:] == b[:i] for a in marks for b in marks for i in range(1, min(len(a), len(b))))
    if not all(marks) or overlap or any(a in b for a, b in permutations(marks, 2)):
        raise ValueError(f"marks must not be empty, overlap or hold one another: {marks}")


def _rearrange(seed: int, marks: tuple[str, str, str], plain: int, suffix_first: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary())])
    before, after, between = marks

    def one(doc, text: str):
        digest = sha256(f"{seed}:{'null' if doc is None else doc}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        n, a, b = cut_points(text, *draws[:2])
        if not text or draws[2] % 100 >= 100 - plain or any(mark in text for mark in marks):
            return doc, n, "plain", None, None, text
        if draws[3] % 100 < suffix_first:
            return doc, n, "spm", a, b - a, "".join((after, text[b:], before, text[:a], between, text[a:b]))
        return doc, n, "psm", a, b - a, "".join((before, text[:a], after, text[b:], between, text[a:b]))

    def run(batches):
        for batch in batches:
            # Bytes that are no UTF-8 pass through unchanged, each as one character.
            rows = [one(doc.as_py(), text.as_py().decode(errors="surrogateescape"))
                    for doc, text in zip(batch.column("doc_id"), batch.column("text"))]
            *columns, outputs = zip(*rows) if rows else [()] * 6
            outputs = [x.encode(errors="surrogateescape") for x in outputs]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*columns, outputs], schema.types)], schema=schema)
    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, marks: tuple[str, str, str] = MARKS, plain: int = PLAIN,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Cut each text in three and put its middle last, behind ``marks``.

    Cuts fall only between words of ASCII letters and other characters. What
    happens to a document hangs on its doc_id and ``seed`` alone, so reruns
    agree and rows that share a doc_id share their draws. Returns doc_id, n (the
    number of units), form, prefix_chars, middle_chars and output:

    - ``psm``: prefix, suffix, middle;
    - ``spm``: suffix, prefix, middle, for ``suffix_first`` of a hundred;
    - ``plain``: the text unchanged, for ``plain`` of a hundred and for every
      text that is null (taken as empty), empty or holds a mark.

    A null doc_id draws like the text ``null``. Other columns are ignored.
    """
    _check_marks(marks)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(
        _rearrange(seed, marks, plain, suffix_first),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary",
    ).withColumn("output", F.col("output").cast("string"))


def restored_text(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from before ``fill_in_middle``, from its output and form alone."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document was rearranged, with digests of the result and of the text restored from it."""
    return fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))
