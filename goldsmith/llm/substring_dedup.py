"""Remove word sequences that an earlier document already holds.

Reference passages are kept in suffix automata, and later passages stream
through them for their matching statistics: the length of the longest reference
string that ends at each word. Where it reaches the window, the words go.

One automaton over the whole collection would not fit a task, and sending every
shard of it to every document would cost documents times shards. So passages are
sharded by content: equal windows always share an anchor (see ``repeats``), and
an automaton holds the passages around one anchor. Documents visit only the
automata that can match them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from goldsmith.llm.repeats import Search, covered, identified, join_by_document, repeated_windows

GRAM = 4


class SuffixAutomaton:
    """Recognises every substring of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, edges: dict) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _target(self, state: int, symbol) -> int:
        """The state for ``state`` + ``symbol``; split off if longer strings share it."""
        old = self.next[state][symbol]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(symbol) == old:
            self.next[state][symbol] = new
            state = self.link[state]
        return new

    def add(self, sequence: Sequence) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._target(last, symbol)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            while last >= 0 and symbol not in self.next[last]:
                self.next[last][symbol] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._target(last, symbol)
            last = new

    def matching_statistics(self, sequence: Sequence) -> list[int]:
        """For each place, the length of the longest known string that ends there."""
        state, matched, out = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                matched += 1
            out.append(matched)
        return out


def read_words(text: bytes) -> tuple[np.ndarray, bytes]:
    """A 64-bit symbol for each word between ASCII white space, and their bytes."""
    words = np.array([xxh64_intdigest(w) for w in text.split()], np.uint64)
    return words, words.tobytes()


def _match(window: int):
    def run(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        anchor, doc, start = (table.column(c).to_pylist() for c in ("anchor", "doc_id", "start"))
        rows, places, seen, same_place = [], [], None, []
        for i, passage in enumerate(table.column("passage").to_pylist()):
            words = np.frombuffer(passage, np.uint64).tolist()
            if not i or anchor[i] != anchor[i - 1]:
                seen, same_place = None, []
            elif (doc[i], start[i]) != (doc[i - 1], start[i - 1]):
                seen = seen or SuffixAutomaton()
                for earlier in same_place:
                    seen.add(earlier)
                same_place = []
            if seen:
                hits = [end - window + 1 for end, n in enumerate(seen.matching_statistics(words)) if n >= window]
                rows += [i] * len(hits)
                places += [start[i] + hit for hit in hits]
            if words not in same_place:
                same_place.append(words)
        return np.array(rows, np.int64), np.array(places, np.int64)
    return run


def _strip(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def run(batches):
        for batch in batches:
            out = []
            for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found"))):
                words = text.split()
                kept = words
                if found:
                    kept = [w for w, gone in zip(words, covered(found, window, len(words)).tolist()) if not gone]
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the words of any ``window``-word sequence seen earlier.

    Earlier means in a document with a smaller doc_id (null comes last), or
    further up in the same one; the first occurrence stays. Words lie between
    ASCII white space and are compared unchanged. Sequences are judged on the
    input and never cross documents. Returns doc_id, n_words, n_removed and
    ``kept``, the remaining words joined by single spaces.

    A null or empty text has no words. Rows that repeat a doc_id and its text are
    neither earlier nor later than each other where their sequences start at the
    same word. Other columns are ignored.
    """
    docs = identified(docs)
    found = repeated_windows(docs, Search(window, GRAM, read_words, 8, True, _match(window)))
    return join_by_document(docs, found, "left").mapInArrow(
        _strip(window), "doc_id long, n_words long, n_removed long, kept string")


def repeated_word_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words an earlier one already had, and a digest of the rest."""
    cleaned = remove_repeated_words(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
