import random
from collections import defaultdict

import pytest

from goldsmith.llm import mixing


def slow_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / max(1e-9, sum(weight[s] for s in order if s not in full))
        more = {s for s in order if s not in full and level * weight[s] > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else level * weight[s] for s in order}
        full |= more


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100},
    {"a": 1, "b": 2, "c": 900, None: 50, "": 7, "é": 0, "Z": 400},
    {"one": 5}, {"a": 0, "b": 0},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, size long, documents long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(slow_targets(sizes))


def made_up_docs(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([1, 5, 30, 200]), rng.choice(["a", "b", "b", "b", "c", None]), 0.5) for i in range(900)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, rate double")


def test_mix_comes_near_its_targets(spark):
    rows, docs = made_up_docs(spark)
    plan = mixing.mixing_plan(docs).collect()
    source = {r[0]: r[2] for r in rows}
    taken, target = defaultdict(int), {}
    for r in plan:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
    for s in target:
        assert taken[s] == pytest.approx(target[s], rel=0.05)
    again = mixing.mixing_plan(docs.repartition(5)).collect()
    assert sorted(plan) == sorted(again)


def test_documents_are_repeated_by_plan(spark):
    rows, docs = made_up_docs(spark)
    copies = {r.doc_id: r.copies for r in mixing.mixing_plan(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    seen = defaultdict(int)
    for r in mixed.collect():
        seen[r.doc_id] += 1
        assert tuple(r) == rows[r.doc_id]
    assert seen == {i: n for i, n in copies.items() if n}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a b", None), (1, "a b", None), (2, "", "x")], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).collect()
    assert sorted(r.size for r in plan) == [0, 0, 2, 2]
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in plan)
    assert mixing.mixing_plan(docs.limit(0)).collect() == []
    assert mixing.mix_documents(docs.limit(0)).collect() == []
