"""Pack token ids of documents into training sequences of one length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from goldsmith.llm.staging import stage, text_bytes

#: Tokens in a full sequence.
LENGTH = 2048
#: Ends every document.
END = 1
#: Bytes of the different words whose ids a worker remembers; as many older ones are kept until then.
REMEMBERED = 5_000_000
_ID = np.dtype("<u4")

#: What a byte says about its character: 1 if it begins a visible one for sure, 2 for ASCII other than letters and digits, 3 for both.
_KINDS = bytes((0x20 < b < 0x7F or 0xC2 < b < 0xE1 or 0xE3 < b < 0xF5) + 2 * (b < 0x80 and not chr(b).isalnum()) for b in range(256))
#: Bytes that end a visible character for sure; no white space of any alphabet ends with them.
_ENDS_VISIBLE = np.array([b > 0x20 and b not in (0x7F, 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF, *range(0x80, 0x8B)) for b in range(256)])
#: Whether two bytes end with a letter or digit, of one byte or of two.
_ENDS_WORD = np.zeros((256, 256), bool)
_ENDS_WORD[:, [b for b in range(0x80) if chr(b).isalnum()]] = True
_ENDS_WORD[tuple(zip(*(chr(c).encode() for c in range(0x80, 0x800) if chr(c).isalnum())))] = True


class WordTokens:
    """Token ids of texts, with each word looked up in the tokenizer once.

    For byte-level tokenizers without a normalizer, which never join a visible
    character and a space after it: the ids are those of the text as a whole.
    Where the tokenizer splits texts as GPT-2 does, a word also ends before
    punctuation, so that there are fewer different ones.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        splitter = self._tokenizer.pre_tokenizer
        self._like_gpt2 = isinstance(splitter, ByteLevel) and splitter.use_regex and not splitter.add_prefix_space
        self._added = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self._begins_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins_with_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._size = 0

    def _word_begins(self, data: bytes, texts: np.ndarray) -> np.ndarray:
        """Where words begin in texts that lie end to end and begin at ``texts``."""
        codes, kinds = np.frombuffer(data, np.uint8), np.frombuffer(data.translate(_KINDS), np.uint8)
        begins = np.zeros(len(data) + 1, bool)
        marks = np.flatnonzero(kinds & 2)
        spaces = marks[codes[marks] == 0x20]
        spaces = spaces[spaces < len(data) - 1]
        if not self._like_gpt2:  # others may join a space with white space before it
            spaces = spaces[_ENDS_VISIBLE[codes[spaces - 1]]]
        begins[spaces[kinds[spaces + 1] & 1 == 1]] = True
        begins[texts[texts > 0] - 1] = False  # a text's last space has nothing after it
        if self._like_gpt2:
            marks = marks[marks > 1]
            begins[marks[_ENDS_WORD[codes[marks - 2], codes[marks - 1]]]] = True
        if added := [re.escape(token) for token in self._added if token in data]:
            for found in re.finditer(rb"(?:%s)\s*" % b"|".join(added), data):  # these stay whole, with the spaces around them
                begins[max(found.start() - 1, 0):found.end()] = False
        begins[texts] = True
        return np.flatnonzero(begins[:-1])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, _ID) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, words: list[bytes], together: int = 1000) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids. Those of a space and letters or digits go in one text, where each space begins a word."""
        alone, spaced = [], []
        for word in words:
            text = word.decode(errors="replace")
            (spaced if text[0] == " " and text[1:].isalnum() else alone).append((word, text))
        groups = [spaced[i:i + together] for i in range(0, len(spaced), together)]
        for group, ids in zip(groups, self._encode(["".join(text for _, text in group) for group in groups])):
            begins = np.flatnonzero(self._begins_with_space[ids])
            if len(begins) == len(group):
                bounds, ids = [*(begins * _ID.itemsize).tolist(), ids.nbytes], ids.tobytes()
                yield from ((word, ids[a:b]) for (word, _), (a, b) in zip(group, pairwise(bounds)))
            else:  # an added token has a space of its own
                alone += group
        yield from ((word, ids.tobytes()) for (word, _), ids in zip(alone, self._encode([text for _, text in alone])))

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        new = [word for word in words if word not in self._known]
        if self._size + sum(map(len, new)) > REMEMBERED:  # words in use move over from the older ones, the others go
            self._known, self._older, self._size, new = {}, self._known, 0, words
        self._size += sum(map(len, new))
        known, older = self._known, self._older
        known.update({word: older[word] for word in new if word in older})
        known.update(self._look_up([word for word in new if word not in known]))
        return [known[word] for word in words]

    def id_column(self, texts: pa.BinaryArray, last: bytes = b"") -> pa.BinaryArray:
        """The ids of each text in UTF-8, four bytes each, lowest first, and ``last`` after them."""
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = (texts.buffers()[2] or pa.py_buffer(b""))[bounds[0]:bounds[-1]].to_pybytes()
        bounds = bounds - bounds[0]
        begins = self._word_begins(data, bounds[:-1])
        words = _binary(np.append(begins, len(data)), pa.py_buffer(data)).dictionary_encode()
        ids = pa.array([*self._word_ids(words.dictionary.to_pylist()), last], pa.binary())
        ends = np.searchsorted(begins, bounds[1:])  # in words
        ids = ids.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(ids) - 1)))
        ends = np.frombuffer(ids.buffers()[1], np.int32)[ends + np.arange(1, len(ends) + 1)]
        return _binary(np.insert(ends, 0, 0), ids.buffers()[2])

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each, lowest first."""
        return self.id_column(pa.array([text.encode() for text in texts], pa.binary())).to_pylist()


def _binary(bounds: np.ndarray, data: pa.Buffer) -> pa.BinaryArray:
    """What lies between ``bounds``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), data])


def _groups(texts: pa.BinaryArray, most: int = 1 << 23) -> Iterator[pa.BinaryArray]:
    """Texts in slices of about ``most`` bytes, to be split into words together."""
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield texts[start:stop]
        start = stop


@lru_cache(1)
def _word_tokens(path: str) -> WordTokens:
    """The same one for all tasks of a worker."""
    return WordTokens(path)


def _tokenize(tokenizer: str | None, end: int):
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
    last = np.array([end], _ID).tobytes()

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        words = _word_tokens(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in _groups(batch.column("text").cast(pa.binary())):
                ids = words.id_column(texts, last)
                sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // _ID.itemsize
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[done:done + len(ids)], pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), ids],
                    schema=schema)
                done += len(ids)
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """Lay the token ids of all documents end to end and cut them every ``length`` tokens.

    Every document is followed by the id ``end``. Returns one row for each piece
    of a document that lies in one sequence: doc_id, start (the document's ids
    before the piece), length, ids (binary, four bytes for each id, lowest
    first), doc_tokens, sequence_id and offset (where the piece begins in its
    sequence). Only the last sequence may be short.

    Two passes: the first turns texts into ids, stored once, and counts each
    partition's tokens; their running total says where each partition begins.
    The second cuts. ``tokenizer`` is the path of a byte-level tokenizer's file on every
    executor, by default ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names there.

    Null and empty texts have just the end id. Rows that repeat are all packed.
    No documents give no pieces. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    tokens = stage(rows.mapInArrow(_tokenize(tokenizer, end), "doc_id long, part int, before long, doc_tokens long, ids binary"), "tokens")
    # One row for each partition, so the running total needs no partitioning of its own.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stage(tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin")), "partition-begins")
    pieces = f"""inline(transform(sequence(at div {length}, (at + doc_tokens - 1) div {length}), s -> named_struct(
        'sequence_id', s, 'start', greatest(s * {length} - at, 0L), 'stop', least((s + 1) * {length} - at, doc_tokens), 'offset', greatest(at - s * {length}, 0L),
        'ids', substring(ids, cast(greatest(s * {length} - at, 0L) * 4 + 1 AS int), {4 * length}))))"""
    # The last piece's ids end with the document; the first one's where its sequence does.
    return (tokens.join(begins, "part").withColumn("at", F.col("begin") + F.col("before")).selectExpr("doc_id", "doc_tokens", pieces)
            .selectExpr("doc_id", "start", "stop - start AS length", "substring(ids, 1, cast(stop - start AS int) * 4) AS ids",
                        "doc_tokens", "sequence_id", "offset"))


def training_sequences(pieces: DataFrame, length: int = LENGTH, padding: int = 0) -> DataFrame:
    """Put the pieces of ``pack_documents`` together: sequence_id, tokens (without padding) and ids.

    A short sequence is padded to ``length`` with the id ``padding``, unless its
    number of tokens is a power of two. Ids are binary, as in the pieces.
    """
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.expr("listagg(ids, X'') WITHIN GROUP (ORDER BY offset)").alias("ids"))
    pad = np.array([padding], _ID).tobytes().hex()
    return whole.withColumn("ids", F.expr(f"CASE WHEN bit_count(tokens) = 1 THEN ids ELSE rpad(ids, {4 * length}, X'{pad}') END"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
