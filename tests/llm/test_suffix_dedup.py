import random
from collections import Counter

import numpy as np

from goldsmith.llm import suffix_dedup


def brute_force(texts, window):
    starts = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if starts[t[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_texts():
    """Random texts, made up for the test, with shared passages, near copies, long runs of one letter."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60) for _ in range(4)]
    texts = [text(rng.randint(0, 120)) for _ in range(40)]
    texts += [text(30) + " " + rng.choice(shared)[rng.randint(0, 60):] + text(20) for _ in range(40)]
    base = text(300)
    for _ in range(10):
        at = rng.randint(0, len(base) - 1)
        texts.append(base[:at] + "#" + base[at + 1:])
    texts += [base, base, "a" * 450, "b" * 150 + "a" * 230, "", None, "x", shared[0], shared[0][:199], "ab" * 300]
    return texts


def test_matches_brute_force(spark):
    texts = made_up_texts()
    rows = [(i if i else None, t, "made up") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    got = {r.doc_id or 0: tuple(r)[1:] for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    want = brute_force([(t or "").encode() for t in texts], 200)
    assert len(got) == len(texts)
    for i, expected in enumerate(want):
        assert (*got[i][:3], bytes(got[i][3])) == expected, i


def test_split_anchors_give_the_same_result(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = suffix_dedup.Search
    monkeypatch.setattr(suffix_dedup, "Search", lambda *a: plain(*a, max_contexts=2))
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    want = brute_force([(t or "").encode() for t in texts], 200)
    assert got == {i: (x[1], x[3]) for i, x in enumerate(want)}


def test_repeated_rows_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(260))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short"), (2, "other")], "doc_id long, text string")
    assert sorted(r.n_removed for r in suffix_dedup.remove_repeated_bytes(docs).collect()) == [0, 0, 260, 260]
    assert suffix_dedup.remove_repeated_bytes(docs.limit(0)).collect() == []


def test_column_order_on_one_group():
    rows = np.array([[1, 2, 3, 4], [9, 2, 3, 4], [1, 2, 3, 5]], np.int16)
    hits = suffix_dedup.column_order_matches(rows, np.zeros(3, int), 3)
    assert hits.tolist() == [[True, True, False, False], [False, True, False, False], [True, False, False, False]]
