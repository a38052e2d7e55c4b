"""Find benchmark items that leaked into a text collection, verbatim or paraphrased.

1. Documents are cut into overlapping passages, seen as TF-IDF vectors over the
   telling words of the benchmark. A randomised SVD over the passages of the
   whole collection gives a latent space: each task adds up its part of the
   sketch, and Spark adds up the parts.
2. Each passage meets all items in that space, long ones in parts. There, words
   that stand together in the collection are close, so a paraphrase is found that
   uses other words of the same topic. The space holds only what is common,
   though. So a passage is a candidate if it is close to an item in the latent
   space, or in the words themselves.
3. A candidate counts if the longest common subsequence of words covers enough
   of the item, or somewhat less and the item's answer is there as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.staging import keeps_columns, text_bytes

#: Passages have twice as many words as this and start that far apart.
STEP = 24
#: Random directions that the sketch looks in.
RANDOM = 64
#: Words by which a passage is compared with an item: those of the item that are rarest.
TELLING = 16
#: Least cosine of a candidate by its words.
COSINE = 0.45
#: Least cosine by topic: half of each side's length lies in the latent space, in one direction.
LATENT = 0.25
#: Least share of an item's words in common, in order: on its own, and if the answer is found.
VERBATIM, PARAPHRASE = 0.8, 0.6
#: An item's answer is its last words.
ANSWER = 5
#: So many of the most frequent telling words are added up by matrix products.
FREQUENT = 192
#: Sums are sent in blocks of so many words.
BLOCK = 64
#: Items, or parts of long ones, that are looked for together, about: they have to fit every task.
TOGETHER = 1000

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without punctuation."""
    return text.translate(_PLAIN).split()


@dataclass(frozen=True)
class Items:
    """The benchmark: ids, words, and the number of each word that counts."""

    ids: list
    words: list[list[bytes]]
    terms: dict[bytes, int]

    @staticmethod
    def of(rows: list[tuple]) -> "Items":
        words = [plain_words(text) for _, text in rows]
        return Items([i for i, _ in rows], words, {w: i for i, w in enumerate(sorted({w for item in words for w in item}))})

    def parts(self) -> list[tuple[int, list[bytes]]]:
        """What passages are compared with: (item, words), where a long item gives overlapping parts of a passage's length."""
        return [(i, words[at:at + 2 * STEP] if len(words) > 3 * STEP else words)
                for i, words in enumerate(self.words)
                for at in (range(0, len(words) - STEP, STEP) if len(words) > 3 * STEP else [0])]

    def telling(self, passages: np.ndarray, most: int = TELLING) -> tuple["Items", np.ndarray]:
        """Only the words of each part that the fewest passages have, and their counts.

        Words that no passage has tell nothing: a reworded leak may have replaced them.
        """
        count = {w: passages[i] for w, i in self.terms.items() if passages[i]}
        rare = sorted({w for _, part in self.parts() for w in sorted(count.keys() & part, key=lambda w: (count[w], w))[:most]})
        return Items(self.ids, self.words, {w: i for i, w in enumerate(rare)}), np.array([count[w] for w in rare], float)

    def vectors(self, weights: np.ndarray) -> np.ndarray:
        """A row of length one for each part."""
        parts = self.parts()
        out = np.zeros((len(parts), len(self.terms)))
        for i, (_, words) in enumerate(parts):
            own = [self.terms[w] for w in set(words) if w in self.terms]
            out[i, own] = weights[own]
        return out / np.maximum(1e-30, np.linalg.norm(out, axis=1, keepdims=True))


def _passages(texts: list[bytes], terms: dict[bytes, int]):
    """(step, term) of every word that counts, each once in a step, and each document's first step."""
    words = b" \0 ".join([b"", *[t.translate(_PLAIN) for t in texts]]).split()
    numbers = np.fromiter(map({**terms, b"\0": -2}.get, words, repeat(-1)), np.int64, len(words))
    begins, hits = np.flatnonzero(numbers == -2), np.flatnonzero(numbers >= 0)
    lengths = np.diff(np.r_[begins, len(words)]) - 1
    starts = np.r_[0, np.cumsum(lengths // STEP + 2)[:-1]]  # an empty step keeps documents apart
    doc = np.searchsorted(begins, hits) - 1
    step = starts[doc] + (hits - begins[doc] - 1) // STEP
    code = np.unique(step * len(terms) + numbers[hits]) if len(hits) else hits
    return code // max(1, len(terms)), code % max(1, len(terms)), starts


def _add_runs(rows: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Sums of the row runs that begin at ``heads``: all their first rows, then all second ones, and so on."""
    lengths, total, nth = np.diff(np.r_[heads, len(rows)]), rows[heads], 1
    while len(longer := np.flatnonzero(lengths > nth)):
        if len(longer) < 8:  # a few long runs are left
            for i in longer:
                total[i] += rows[heads[i] + nth:heads[i] + lengths[i]].sum(0)
            break
        total[longer] += rows[heads[longer] + nth]
        nth += 1
    return total


class _Hits:
    """The matrix of steps and words, one where a step has a word.

    A few frequent words make most of the ones. Their columns are kept dense.
    """

    def __init__(self, step: np.ndarray, term: np.ndarray, weights: np.ndarray):
        self.frequent = np.argsort(weights, kind="stable")[:FREQUENT]
        column = np.full(len(weights), -1)
        column[self.frequent] = np.arange(len(self.frequent))
        self.at, row = np.unique(step, return_inverse=True)
        dense = column[term] >= 0
        self.dense = np.zeros((len(self.at), len(self.frequent)), np.float32)
        self.dense[row[dense], column[term[dense]]] = 1
        self.row, self.term = row[~dense], term[~dense]

    def passages(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the words' rows for each passage: a step and the one after it."""
        total = self.dense @ rows[self.frequent]
        heads = np.flatnonzero(np.diff(self.row, prepend=-1))
        if len(heads):
            total[self.row[heads]] += _add_runs(rows[self.term], heads)
        follows = np.flatnonzero(self.at[1:] == self.at[:-1] + 1)
        passages = total.copy()
        passages[follows] += total[follows + 1]
        return passages

    def add_words(self, total: np.ndarray, passages: np.ndarray, weights: np.ndarray) -> None:
        """Add to each word's row of ``total`` the weighted rows of the passages that begin with a step that has it."""
        total[self.frequent] += weights[self.frequent, None] * (self.dense.T @ passages)
        order = np.argsort(self.term, kind="stable")
        heads = np.flatnonzero(np.diff(self.term[order], prepend=-1))
        if len(heads):
            own = self.term[order][heads]
            total[own] += weights[own, None] * _add_runs(passages[self.row[order]], heads)


def _groups(batch, most: int = 1 << 21):
    """Row ranges of a batch with a bounded amount of text."""
    texts, start, size = batch.column("_text").to_pylist(), 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > most:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def _gather(terms: dict[bytes, int], weights: np.ndarray | None, look: np.ndarray | None):
    """Each task's part of a sum over all passages, in blocks of words.

    Without weights: how many passages have each word. With weights: A'A times
    ``look``, where A has a row of weighted words for each passage.
    """
    schema = pa.schema([("block", pa.int32()), ("sums", pa.list_(pa.float64()))])

    def run(batches):
        total = np.zeros((len(terms), 1 if look is None else look.shape[1]))
        test = None if look is None else (look * weights[:, None]).astype(np.float32)
        for batch in batches:
            for _, texts in _groups(batch):
                step, term, _ = _passages(texts, terms)
                if test is None:
                    total[:, 0] += np.bincount(term, minlength=len(terms))
                elif len(step):
                    hits = _Hits(step, term, weights)
                    hits.add_words(total, hits.passages(test), weights)
        for i in range(0, len(terms), BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([i // BLOCK], pa.int32()), pa.array([total[i:i + BLOCK].ravel()], schema[1].type)], schema=schema)
    return run


def _add_up(batches):
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(batch.column("block").to_pylist(), batch.column("sums")):
            sums[block] = sums.get(block, 0) + values.values.to_numpy()
    for block, values in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([values])], names=["block", "sums"])


def _total(texts: DataFrame, terms: dict[bytes, int], weights: np.ndarray | None = None, look: np.ndarray | None = None) -> np.ndarray:
    kind = "block int, sums array<double>"
    parts = texts.mapInArrow(_gather(terms, weights, look), kind).repartition("block").mapInArrow(_add_up, kind).toArrow().sort_by("block")
    values, width = [x.values.to_numpy() for x in parts.column("sums")], 1 if look is None else look.shape[1]
    return np.concatenate(values).reshape(-1, width) if values else np.zeros((len(terms), width))


@dataclass(frozen=True)
class Space:
    """What passages are compared by.

    Weights of the telling words, their latent vectors, the latent vectors of
    the items' parts, and each word's share in the parts.
    """

    idf: np.ndarray
    words: np.ndarray
    items: np.ndarray
    shares: np.ndarray

    def cosines(self, hits: "_Hits") -> tuple[np.ndarray, np.ndarray]:
        """Of every passage with every part: by words, and in the latent space.

        Both are relative to the whole lengths. So a part of which the latent
        space keeps little is close to nothing there.
        """
        sums, latent = hits.passages(np.c_[self.words, self.shares, self.idf ** 2]), self.words.shape[1]
        length = np.sqrt(sums[:, -1:])
        return sums[:, latent:-1] / length, sums[:, :latent] @ self.items.T / length


def latent_space(texts: DataFrame, items: Items) -> tuple[Items, Space]:
    """Randomised SVD of the TF-IDF matrix of all passages, in two passes over the texts.

    The first counts passages. A word's weight grows with the logarithm of its
    rarity, so that the few rarest words of an item, which a paraphrase may
    replace, do not outweigh all others. The second sketches the matrix, and the
    space gets its strongest directions. Returns the items with their telling
    words, and the space.
    """
    passages = _total(texts, items.terms)[:, 0]
    items, count = items.telling(passages)
    idf = np.log1p(passages.max(initial=0) / count)
    own = items.vectors(idf)
    look = np.random.default_rng(11).standard_normal((len(idf), RANDOM))
    sketch = _total(texts, items.terms, idf, look)
    values, turn = np.linalg.eigh((look.T @ sketch + sketch.T @ look) / 2)
    sound = values > 1e-6 * max(values.max(initial=0), 1e-30)
    vectors = np.linalg.svd(sketch @ (turn[:, sound] / np.sqrt(values[sound])), full_matrices=False)[0] if sound.any() else np.zeros((len(idf), 1))
    return items, Space(*[x.astype(np.float32) for x in (idf, idf[:, None] * vectors, own @ vectors, (own * idf).T)])


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit for each place in ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def overlap(item: list[bytes], words: list[bytes], start: int, telling: dict) -> float:
    """Share of an item's words found in order near ``start``; zero if too few for a leak."""
    if not item:
        return 0.0
    near = range(max(0, start - len(item)), min(len(words), start + 2 * STEP + len(item)))
    own = {w: i for i, w in enumerate(item) if w in telling}
    shifts = sorted(i - own[words[i]] for i in near if words[i] in own)
    if not shifts:
        return 0.0
    slack = 2 + len(item) // 5
    # Where the item would begin if most of its telling words are in place:
    begin = max(shifts, key=lambda s: np.searchsorted(shifts, s + slack, "right") - np.searchsorted(shifts, s - slack))
    part = words[max(0, begin - slack):max(0, begin + len(item) + slack)]
    share = common_subsequence(item, part) / len(item)
    answer = item[-ANSWER:]
    return share if share >= VERBATIM or share >= PARAPHRASE and common_subsequence(answer, part) == len(answer) else 0.0


def _search(shared, latent: float):
    def run(batches):
        items, space = shared.value
        whole = [i for i, _ in items.parts()]
        for batch in batches:
            found: list[dict[int, float]] = [{} for _ in range(batch.num_rows)]
            for first, texts in _groups(batch):
                step, term, starts = _passages(texts, items.terms)
                if not len(step):
                    continue
                hits = _Hits(step, term, space.idf)
                at, (by_words, by_topic) = hits.at, space.cosines(hits)
                words: dict[int, list[bytes]] = {}
                for passage, item in sorted({(p, whole[part]) for p, part in np.argwhere((by_words >= COSINE) | (by_topic >= latent)).tolist()}):
                    doc = int(np.searchsorted(starts, at[passage], "right")) - 1
                    if doc not in words:
                        words[doc] = plain_words(texts[doc])
                    share = overlap(items.words[item], words[doc], int(at[passage] - starts[doc]) * STEP, items.terms)
                    if share > found[first + doc].get(item, 0):
                        found[first + doc][item] = share
            before = batch.column("_leaks").to_pylist()
            leaks = [old + [{"item_id": items.ids[i], "overlap": s} for i, s in sorted(x.items())] for old, x in zip(before, found)]
            names = [n for n in batch.schema.names if n not in ("_text", "_leaks")]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(leaks, _LEAKS)], names=[*names, "_leaks"])
    return run


_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())]))
_LEAKS_DDL = "array<struct<item_id: bigint, overlap: double>>"


@keeps_columns
def find_leaks(docs: DataFrame, benchmark: DataFrame, together: int = TOGETHER, latent: float = LATENT) -> DataFrame:
    """``docs`` with ``_leaks``, the benchmark items each text holds: (item_id, overlap).

    ``overlap`` is the share of the item's words found in order. Case and
    punctuation do not count. ``benchmark`` (item_id, text) is a query set; a
    large one is looked for in blocks of about ``together`` items or parts of long
    ones, each with a latent space of its own, in which candidates need a cosine of
    at least ``latent``. Null and empty texts hold nothing, null and empty
    items are in no text, and equal items are all reported. All rows and columns
    of ``docs`` stay; only ``text`` is looked at.
    """
    queries = benchmark.select(F.col("item_id").cast("long"), text_bytes().alias("text")).where("octet_length(text) > 0")
    parts = queries.agg(F.sum(F.greatest(F.lit(1), F.size(F.split(F.col("text").cast("string"), r"\s+")) / STEP))).first()[0] or 0
    blocks = max(1, math.ceil(parts / together))
    texts, found = docs.select(text_bytes().alias("_text")), docs.withColumn("_leaks", F.expr(f"cast(array() AS {_LEAKS_DDL})"))
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items, space = latent_space(texts, Items.of(sorted(((r[0], bytes(r[1])) for r in rows), key=str)))
        shared = docs.sparkSession.sparkContext.broadcast((items, space))
        found = found.withColumn("_text", text_bytes()).mapInArrow(_search(shared, latent), found.schema)
    return found


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", F.explode("_leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.overlap")
