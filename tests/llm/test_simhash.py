import random
import re

import pytest
import xxhash

from goldsmith.llm import simhash
from goldsmith.llm.components import connected_components


def slow_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node of each, by repeated relaxation."""
    name, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in linked:
            if name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return name


def made_up_texts():
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choice("abcÀE") for _ in range(4)) for _ in range(n))
    texts = [text(rng.randint(0, 60)) for _ in range(60)]
    base = text(400).split()
    for _ in range(40):
        copy = list(base)
        copy[rng.randrange(400)] = "x"
        texts.append(" ".join(copy))
    return texts + ["", None, "  \n", "one", "One", "one two", "a b c", texts[0]]


@pytest.mark.parametrize("tile", [4096, 3])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    names = components(range(len(texts)), pairs)
    assert got == {i: (f"{prints[i]:016x}", names[i]) for i in range(len(texts))}


def test_every_close_pair_meets_in_a_bucket():
    rng = random.Random(2)
    masks = simhash._block_masks(3)
    assert len(masks) == 20
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(difference & m == 0 for m in masks)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, ""), (4, None), (4, None), (None, "some other words here")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.fingerprint == "0" * 16, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert rows[1:] == [(0, True, 4), (4, True, 4), (4, True, 4)]
    assert rows[0][1:] == (False, None)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "", "a"), (4, None, "b"), (4, None, "c"), (None, "some other words here", "d"), (9, "more words", None), (9, "quite another text", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _note string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert got == [(0, "some other words here"), (4, ""), (9, "more words"), (9, "quite another text")]


def test_components_of_a_long_chain(spark):
    rng = random.Random(4)
    nodes = list(range(-50, 150))
    order = nodes[:120]
    rng.shuffle(order)
    links = list(zip(order, order[1:])) + [(130, n) for n in range(131, 145)] + [(146, 146)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(nodes, links)
    assert got == {n: want[n] for a, b in links if a != b for n in (a, b)}
