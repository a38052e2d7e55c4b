import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from goldsmith.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


TEXTS = ["", None, "one", "It's here, isn't it?  Two  spaces\n and\tmore ", " leading", "naïve Straße 東京 🎉 x y z \x85 \x1c a",
         "ends <|endoftext|> with it", "<|endoftext|> a", "word " * 9000, "x" * 5000, "1234 5678 !? #$ a1 b2", "repeated", "repeated"]


def test_words_give_the_ids_of_the_whole_text(tokenizer_file):
    whole, words = Tokenizer.from_file(tokenizer_file), packing.WordTokens(tokenizer_file)

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet="ab'st 1!é東🎉\n\t  \x1c\x85_<|>") | st.text())
    def same(text):
        (ids,) = words.ids([text])
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    same()


def test_texts_side_by_side_give_their_own_ids(tokenizer_file):
    whole, words = Tokenizer.from_file(tokenizer_file), packing.WordTokens(tokenizer_file)
    part = st.sampled_from(["<|endoftext|>", " ", "\n", "a", "é", "했다", "'s", ", ", "\xa0", "12", "²", "»", "."])

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(part).map("".join)))
    def same(texts):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.ids(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]

    same()


def test_every_character_beside_words_and_punctuation(tokenizer_file):
    whole, words = Tokenizer.from_file(tokenizer_file), packing.WordTokens(tokenizer_file)
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}, {c}! {c}a 1{c}.{c}\n" for c in characters[i:i + 500]) for i in range(0, len(characters), 500)]
    for ids, text in zip(words.ids(texts), texts):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_tokenizer_that_splits_otherwise(tokenizer_file, tmp_path):
    whole = Tokenizer.from_file(tokenizer_file)
    whole.pre_tokenizer = Sequence([Split(Regex(r"\s+|\S+"), "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
    whole.save(str(tmp_path / "tokenizer.json"))
    texts = [text or "" for text in TEXTS] + ["a\n b, c.  d\xa0 e\u3000 f 했다 g", "x, y! z"]
    ids = packing.WordTokens(str(tmp_path / "tokenizer.json")).ids(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_punctuation_makes_no_new_words(tokenizer_file, monkeypatch):
    words, encoded = packing.WordTokens(tokenizer_file), []
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    words.ids(["A house, a house. A house; a house: a house! A (house) a house"])
    assert "".join(encoded).count(" house") == 1


def packed(spark, length, parts=5):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(parts)
    return packing.pack_documents(docs, length=length)


@pytest.mark.parametrize("length", [2048, 7, 1])
def test_each_id_lies_in_one_piece(spark, tokenizer_file, length):
    whole = Tokenizer.from_file(tokenizer_file)
    rows = packed(spark, length).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert 1 <= r.length == len(r.ids) // 4
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in enumerate(TEXTS):
        pieces, ids = sorted(documents[doc], key=lambda r: r.start), whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert sorted(sequences) == list(range(len(sequences)))
    for s, pieces in sequences.items():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        total = sum(r.length for r in pieces)
        assert total == length or s == max(sequences) and total < length


def test_training_sequences(spark):
    pieces = packed(spark, 2048).cache()
    by_place = {(r.sequence_id, r.offset): r.ids for r in pieces.collect()}
    rows = packing.training_sequences(pieces, padding=50256).orderBy("sequence_id").collect()
    for r in rows:
        ids = b"".join(by_place[k] for k in sorted(by_place) if k[0] == r.sequence_id)
        assert r.ids[:4 * r.tokens] == ids and len(r.ids) == 4 * 2048
        assert set(np.frombuffer(r.ids[4 * r.tokens:], "<u4").tolist()) <= {50256}
    assert [r.tokens for r in rows[:-1]] == [2048] * (len(rows) - 1)
    short = spark.createDataFrame([(9, 0, 3, bytes(12)), (9, 3, 1, bytes(4))], "sequence_id long, offset long, length long, ids binary")
    assert [(r.tokens, r.ids) for r in packing.training_sequences(short).collect()] == [(4, bytes(16))]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert packing.pack_documents(docs.limit(0)).collect() == []
    (row,) = packing.pack_documents(docs).collect()
    assert (row.doc_id, row.length, zlib.crc32(row.ids)) == (None, 1, zlib.crc32(b"\x01\0\0\0"))
