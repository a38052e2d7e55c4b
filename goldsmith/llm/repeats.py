"""Find every window of a text collection that occurs more than once.

Comparing all windows would shuffle many times the text. The search works on
passages instead: runs of neighbouring windows that share an anchor (see
``anchors``). It has three steps.

1. Each task cuts its documents into passages, settles copies inside its own
   batch, and sends on one small row for each different passage.
2. Rows meet by anchor. Whole passages that repeat are settled by their hash.
   Most text has anchors of its own and drops out here.
3. Passages that share an anchor but differ elsewhere may still have windows
   in common. Only their text is fetched, and a matcher compares it exactly.

An anchor shared by very many different passages is split: each of its windows
then meets its equals under its own hash, so no task has to hold the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from goldsmith.llm.anchors import anchor_runs
from goldsmith.llm.staging import stage, text_bytes

_PASSAGE = pa.schema([("doc_id", pa.int64()), ("tag", pa.int32()), ("anchor", pa.int64()),
                      ("content", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                      ("offset", pa.int32()), ("state", pa.int8())])
_PASSAGE_DDL = ("doc_id long, tag int, anchor long, content long, start int, windows int, "
                "offset int, state byte")
_OPEN_DDL = "doc_id long, tag int, anchor long, start int, windows int, offset int, passage binary"
_FOUND_DDL = "doc_id long, tag int, start int, windows int"
_FOUND = pa.schema([("doc_id", pa.int64()), ("tag", pa.int32()), ("start", pa.int32()),
                    ("windows", pa.int32())])

#: States of a passage row: not judged yet; known to repeat; judged, to be removed.
FRESH, REPEATED, SETTLED = 0, 1, 2


@dataclass(frozen=True)
class Search:
    """What to look for.

    ``read`` turns a document's bytes into an array of symbols and the bytes
    that stand for them, ``width`` bytes to a symbol. ``first_stays`` keeps the
    earliest occurrence (by doc_id, then place) instead of removing all.
    ``match`` takes passages of one table, complete for each anchor and in the
    order of their occurrence, and returns the row and the place of each window
    that has an equal (with ``first_stays``: an earlier equal).
    """

    window: int
    gram: int
    read: Callable[[bytes], tuple[np.ndarray, bytes]]
    width: int
    first_stays: bool
    match: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    max_contexts: int = 20_000


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, text as bytes, and a tag that tells apart rows with one doc_id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tag"),
                       text_bytes().alias("text"))


def _column(batch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _order_key(batch) -> np.ndarray:
    """doc_id as a sort key, null after all others."""
    return batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _cut(search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, contents, rows = [], [], []
            for row, text in enumerate(batch.column("text")):
                symbols, raw = search.read(text.as_py())
                anchor, place, first, last = anchor_runs(symbols, search.window, search.gram)
                if not len(anchor):
                    continue
                w = search.width
                ends = ((last + search.window) * w).tolist()
                contents += [xxh64_intdigest(raw[a:b]) for a, b in zip((first * w).tolist(), ends)]
                parts.append((anchor, first, last - first + 1, place - first))
                rows.append(np.full(len(anchor), row))
            if not parts:
                continue
            anchor, start, windows, offset = (np.concatenate(x) for x in zip(*parts))
            row, content = np.concatenate(rows), np.array(contents, np.uint64)
            doc = _order_key(batch)[row]
            order = np.lexsort((start, doc, content, anchor))
            same = np.r_[False, (content[order][1:] == content[order][:-1])
                         & (anchor[order][1:] == anchor[order][:-1])]
            state = np.zeros(len(order), np.int8)
            if search.first_stays:
                head = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
                later = (doc[order] != doc[order][head]) | (start[order] != start[order][head])
                state[order] = np.where(same & later, SETTLED, FRESH)
            else:
                state[order] = np.where(same, SETTLED, np.where(np.r_[same[1:], False], REPEATED, FRESH))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), batch.column("tag").take(pa.array(row)),
                pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                pa.array(offset.astype(np.int32)), pa.array(state)], schema=_PASSAGE)
    return run


def _judge(passages: DataFrame, search: Search) -> DataFrame:
    """Settle whole passages; mark those whose anchor has other passages as open."""
    fresh = passages.where(F.col("state") != SETTLED)
    equal = Window.partitionBy("anchor", "content")
    ranked = equal.orderBy(F.col("doc_id").asc_nulls_last(), "start")
    near = Window.partitionBy("anchor")
    judged = (fresh.withColumn("nth", F.rank().over(ranked))
              .withColumn("row", F.row_number().over(ranked))
              .withColumn("removed", F.col("nth") > 1 if search.first_stays else
                          (F.count(F.lit(1)).over(equal) > 1) | (F.max("state").over(equal) == REPEATED))
              .withColumn("contexts", F.sum((F.col("row") == 1).cast("int")).over(near))
              .withColumn("open", (F.col("contexts") > 1) & (F.col("nth" if search.first_stays else "row") == 1)))
    return judged.where("removed or open").select(
        "doc_id", "tag", "start", "windows", "removed",
        F.when(F.col("open"), F.struct("anchor", "start", "windows", "offset",
                                       (F.col("contexts") > search.max_contexts).alias("split"))).alias("open"))


def _fetch(search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, schema = search.width, None
        for batch in batches:
            out = []
            for doc, tag, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text", "open"))):
                _, raw = search.read(text)
                for x in wanted:
                    a, n = x["start"], x["windows"]
                    if x["split"]:
                        for i in range(a, a + n):
                            key = xxh64_intdigest(raw[i * w:(i + search.window) * w], x["anchor"] & 0xFFFFFFFF)
                            out.append((doc, tag, key - (1 << 63), i, 1, 0, None))
                    else:
                        out.append((doc, tag, x["anchor"], a, n, x["offset"], raw[a * w:(a + n - 1 + search.window) * w]))
            schema = schema or pa.schema([("doc_id", pa.int64()), ("tag", pa.int32()), ("anchor", pa.int64()), ("start", pa.int32()),
                                          ("windows", pa.int32()), ("offset", pa.int32()), ("passage", pa.binary())])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def _complete(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables in which no value of ``key``, by which the rows are sorted, is cut off."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = _column(batch, key)
        cut = int(np.flatnonzero(values == values[-1])[0]) if len(values) else 0
        if cut or (held and _column(held[-1], key)[-1] != values[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        if len(values):
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _compare(search: Search):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete(batches, "anchor"):
            whole = table.column("passage").is_valid().to_numpy()
            rows, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            if whole.any():
                at = np.flatnonzero(whole)
                row, place = search.match(table.take(pa.array(at)).combine_chunks())
                rows.append(at[row])
                places.append(place)
            if not whole.all():  # single windows of a split anchor, equal under one key
                at = np.flatnonzero(~whole)
                key, doc, start = _column(table, "anchor")[at], _order_key(table)[at], _column(table, "start")[at]
                head = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], np.arange(len(at)), 0))
                if search.first_stays:
                    hit = (doc != doc[head]) | (start != start[head])
                else:
                    hit = np.bincount(head, minlength=len(at))[head] > 1
                rows.append(at[hit])
                places.append(start[hit])
            row, place = np.concatenate(rows), np.concatenate(places)
            if len(row):
                yield pa.RecordBatch.from_arrays([
                    pa.array(table.column("doc_id").take(pa.array(row)).to_pylist(), pa.int64()),
                    pa.array(_column(table, "tag")[row].astype(np.int32)), pa.array(place.astype(np.int32)),
                    pa.array(np.ones(len(row), np.int32))], schema=_FOUND)
    return run


def repeated_windows(docs: DataFrame, search: Search) -> DataFrame:
    """Per document with any: doc_id, tag and ``found``, a list of (start, windows).

    ``docs`` comes from ``identified``. Each entry stands for that many windows,
    one after another, that repeat in the sense of ``search``.
    """
    passages = docs.mapInArrow(_cut(search), _PASSAGE_DDL)
    passages = stage(passages, "passages")
    judged = stage(_judge(passages, search), "judged")
    wanted = judged.where("open is not null").groupBy("doc_id", "tag").agg(F.collect_set("open").alias("open"))
    compared = (join_by_document(docs, wanted, "inner")
                .mapInArrow(_fetch(search), _OPEN_DDL)
                .repartition("anchor")
                .sortWithinPartitions("anchor", F.col("doc_id").asc_nulls_last(), "start")
                .mapInArrow(_compare(search), _FOUND_DDL))
    settled = passages.where(F.col("state") == SETTLED)
    rows = [x.select("doc_id", "tag", "start", "windows") for x in (settled, judged.where("removed"), compared)]
    return (rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("doc_id", "tag")
            .agg(F.collect_list(F.struct("start", "windows")).alias("found")))


def join_by_document(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on doc_id, where null equals null, and tag."""
    right = other.withColumnsRenamed({"doc_id": "_doc", "tag": "_tag"})
    return docs.join(right, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("tag") == F.col("_tag")), how).drop("_doc", "_tag")


def covered(found, window: int, n: int) -> np.ndarray:
    """Per symbol of a document of length ``n``, whether a found window covers it."""
    change = np.zeros(n + 1, np.int32)
    if found:
        start = np.array([x["start"] for x in found])
        end = start + np.array([x["windows"] for x in found]) - 1 + window
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0
