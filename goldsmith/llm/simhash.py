"""SimHash near-duplicates: fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from goldsmith.llm.components import connected_components
from goldsmith.llm.repeats import identified
from goldsmith.llm.staging import keeps_columns, stage

SEED = 42
BITS = 64
#: A bucket with more fingerprints is compared in tiles of about this many.
TILE = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The bits set in over half of the hashes of a text's word shingles."""
    words = text.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = max(1, len(words) - shingle + 1)
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in
                       zip(starts[:last].tolist(), ends[-last:].tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def _fingerprints(shingle: int):
    schema = pa.schema([("doc_id", pa.int64()), ("tag", pa.int32()), ("bits", pa.int64())])

    def run(batches):
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), pa.array(bits.view(np.int64))], schema=schema)
    return run


def _block_masks(distance: int) -> list[int]:
    """Masks of which at least one hides every difference between close fingerprints.

    Fingerprints are split into twice as many blocks as bits may differ. Close
    ones then agree in at least half of the blocks, so each choice of half the
    blocks is a mask. Half of the bits in every key keep buckets small.
    """
    blocks = max(2, 2 * distance)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(x) for x in combinations(block, blocks - distance)] if distance else [(1 << BITS) - 1]


def _popcount(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x)


def _links(distance: int):
    """Links that connect each bucket's close fingerprints, without listing all pairs."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def root(parent, x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def of(bits: np.ndarray, bucket: np.ndarray):
        """Compare each row with the next, the one after that, and so on while any share a bucket."""
        parent, found = {}, []
        at, step = np.arange(len(bits)), 1
        while len(at := at[at + step < len(bits)]) and len(at := at[bucket[at] == bucket[at + step]]):
            close = at[_popcount(bits[at] ^ bits[at + step]) <= distance]
            for i in close.tolist():
                a, b = root(parent, parent.setdefault(i, i)), root(parent, parent.setdefault(i + step, i + step))
                if a != b:
                    parent[b] = a
                    found.append((i, i + step))
            step += 1
        return found

    def run(batches):
        held = None
        for batch in _then_none(batches):
            rows = None if batch is None else [batch.column(c).to_numpy() for c in ("key", "tile", "bits")]
            if held is not None:
                rows = held if rows is None else [np.concatenate(x) for x in zip(held, rows)]
            if rows is None or not len(rows[0]):
                continue
            change = np.r_[True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])]
            cut = len(change) if batch is None else int(np.flatnonzero(change)[-1])
            bits = rows[2][:cut].view(np.uint64)
            if found := of(bits, np.cumsum(change[:cut])):
                a, b = (rows[2][list(x)] for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)
            held = [x[cut:] for x in rows]
    return run


def _then_none(items):
    yield from items
    yield None


def close_fingerprints(bits: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the distinct values of ``bits`` that connect all pairs within ``distance``.

    Only as many links come out as connect the close values of a bucket; the
    others would not change any group. Large buckets are cut into tiles, each
    with two parts of the bucket, so that every pair still meets in some tile.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _block_masks(distance)])
    keyed = (bits.select("bits", F.posexplode(masks).alias("mask", "m"))
             .select("bits", F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("m"))).alias("key")))
    size = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("bits"), "parts").cast("int")
    tiles = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                                  lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other)))
    return (keyed.join(size, "key").select("key", "bits", tiles.alias("tile"))
            .repartition("key", "tile").sortWithinPartitions("key", "tile", "bits")
            .mapInArrow(_links(distance), "a long, b long"))


def _grouped(docs: DataFrame, distance: int, shingle: int) -> DataFrame:
    """Each row's doc_id, tag and bits, with ``component``, which names its group, and its smallest doc_id."""
    prints = stage(identified(docs).mapInArrow(_fingerprints(shingle), "doc_id long, tag int, bits long"), "fingerprints")
    distinct = stage(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(distinct.select("bits"), distance))
    named = (distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
             .withColumn("component", F.coalesce("component", "bits")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("bits", "component", "component_id"), "bits")


def near_duplicates(docs: DataFrame, distance: int = 3, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` bits.

    Texts are lower-cased (A-Z) and cut into shingles of ``shingle`` words
    between ASCII white space; a shorter text is one shingle. Links chain: a
    group holds everything reachable. Returns doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id of the group.

    Null and empty texts have fingerprint zero and link like any other. Rows
    that repeat a doc_id each get a row. A group whose doc_ids are all null has
    a null component_id. Other columns are ignored.
    """
    return _grouped(docs, distance, shingle).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


@keeps_columns
def one_of_each_group(docs: DataFrame, distance: int = 3, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id, null last."""
    groups = _grouped(docs, distance, shingle)
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    stays = groups.groupBy("component").agg(F.min_by(F.struct("doc_id", "tag"), F.struct(last, "tag")).alias("_key")).select("_key")
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tag")))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return keyed.join(stays, "_key").withColumn("_nth", nth).where("_nth = 1").select(*[f"`{c}`" for c in docs.columns])


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
