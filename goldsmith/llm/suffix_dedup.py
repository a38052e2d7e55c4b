"""Remove every long byte string that occurs more than once in a collection.

The strings that may match are ordered column by column. All passages around
one anchor are laid out so that the anchor stands in the same columns. Each
round inserts one more symbol of every passage, from right to left, and updates
two arrays: the order of the passages by what follows that column, and the
length of the common prefix of neighbours in that order. This is the positional
form of the collection's Burrows-Wheeler transform: a round costs one stable
sort by the new symbol, however many rounds came before. A window repeats when
a neighbour shares a prefix at least as long as the window.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from goldsmith.llm.repeats import Search, covered, identified, join_by_document, repeated_windows

GRAM = 32


def column_order_matches(symbols: np.ndarray, group: np.ndarray, window: int) -> np.ndarray:
    """Where a window starts that another row of the same group has in the same columns.

    ``symbols`` holds a row for each passage and -1 where it has no symbol;
    ``group`` is sorted.
    """
    n, columns = symbols.shape
    order, shared = np.arange(n), np.zeros(n, np.int32)  # shared[i]: prefix in common with the row before
    matches = np.zeros((n, columns), bool)
    by_column = np.ascontiguousarray(symbols.T)
    base = group.astype(np.int64) * 512
    for k in range(columns - 1, -1, -1):
        key = (base + by_column[k])[order]
        turn = np.argsort(key, kind="stable")
        rank, key = turn, key[turn]
        same = np.r_[False, (key[1:] == key[:-1])] & (by_column[k][order[turn]] >= 0)
        updated = np.where(same, shared[rank] + 1, 0)
        apart = np.flatnonzero(same & np.r_[False, rank[1:] != rank[:-1] + 1])
        if len(apart):  # others stood in between: their shortest common prefix counts
            low, high = rank[apart - 1] + 1, rank[apart] + 1
            bounds = np.stack([low, high], 1).ravel()
            updated[apart] = np.minimum.reduceat(np.r_[shared, 0], bounds)[::2] + 1
        order, shared = order[turn], updated.astype(np.int32)
        long = shared >= window
        matches[order[long | np.r_[long[1:], False]], k] = True
    return matches


def _match(window: int):
    def run(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        offset = table.column("offset").to_numpy()
        start = table.column("start").to_numpy()
        anchor = table.column("anchor").to_numpy()
        group = np.cumsum(np.r_[False, anchor[1:] != anchor[:-1]])
        left = window - GRAM  # an anchor has at most that many symbols before it
        symbols = np.full((len(offset), left + window), -1, np.int16)
        for i, passage in enumerate(table.column("passage").to_pylist()):
            at = left - offset[i]
            symbols[i, at:at + len(passage)] = np.frombuffer(passage, np.uint8)
        row, column = np.nonzero(column_order_matches(symbols, group, window))
        return row, column - left + offset[row] + start[row]
    return run


def _strip(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary())])

    def run(batches):
        for batch in batches:
            out = []
            for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
                gone = covered(found, window, len(text))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if found else text
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((doc, len(text), len(text) - len(kept), spans, kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Documents without the bytes of any ``window``-byte string that occurs twice.

    All occurrences go, the first included, in one document or several.
    Strings are judged on the input, overlaps included, and never cross
    documents. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and ``kept``, the remaining bytes, which may end inside a character.

    A null text is empty. Texts shorter than the window stay whole. A repeated
    row counts as a copy: both lose their text. Other columns are ignored.
    """
    docs = identified(docs)
    search = Search(window, GRAM, lambda text: (np.frombuffer(text, np.uint8), text), 1, False, _match(window))
    found = repeated_windows(docs, search)
    return join_by_document(docs, found, "left").mapInArrow(
        _strip(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much text repeats elsewhere, and a digest of the rest."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
