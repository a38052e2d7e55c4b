import random
import re

from goldsmith.llm import substring_dedup


def brute_force(rows, window):
    """rows in order of doc_id; returns kept words by doc_id."""
    seen, out = set(), {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        out[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def made_up_rows():
    """Random words, made up for the test, with shared passages, near copies and repeats."""
    rng = random.Random(3)
    text = lambda n: rng.choice([" ", "\n", "\t"]).join(rng.choice("abcdefgh") + str(rng.randint(0, 40)) for _ in range(n))
    shared = [text(50).split() for _ in range(3)]
    texts = [text(rng.randint(0, 90)) for _ in range(40)]
    texts += [text(15) + " " + " ".join(rng.choice(shared)[rng.randint(0, 25):]) + "\n" + text(9) for _ in range(40)]
    base = text(200).split()
    for _ in range(12):
        copy = list(base)
        copy[rng.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3 + ["a " * 70, "a b " * 40, "", None, "one", "é x " * 25, " ".join(shared[0][:19])]
    rng.shuffle(texts)
    return list(enumerate(texts))


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in df.collect()}


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, -i) for i, t in rows], "doc_id long, text string, anchor long").repartition(4)
    assert result(substring_dedup.remove_repeated_words(docs)) == brute_force(rows, 20)


def test_split_anchors_give_the_same_result(spark, monkeypatch):
    rows, plain = made_up_rows(), substring_dedup.Search
    monkeypatch.setattr(substring_dedup, "Search", lambda *a: plain(*a, max_contexts=2))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(substring_dedup.remove_repeated_words(docs)) == brute_force(rows, 20)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, None)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.remove_repeated_words(docs).collect())
    assert removed == [(0, 0), (0, 30), (7, 0), (7, 0)]
    assert substring_dedup.remove_repeated_words(docs.limit(0)).collect() == []


def test_repeated_rows_keep_what_no_other_document_had_before(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(7, " ".join(words)), (9, " ".join(["x"] + words[10:50] + ["y"])), (12, " ".join(words[:30]))]
    alone = brute_force(rows, 20)
    docs = spark.createDataFrame([rows[0]] + rows, "doc_id long, text string")
    assert result(substring_dedup.remove_repeated_words(docs)) == alone
    assert sorted(r.n_removed for r in substring_dedup.remove_repeated_words(docs).collect()) == [0, 0, 30, 40]


def test_automaton_matching_statistics():
    automaton = substring_dedup.SuffixAutomaton()
    rng = random.Random(1)
    known = ["".join(rng.choice("ab") for _ in range(12)) for _ in range(6)]
    for text in known:
        automaton.add(text)
    query = "".join(rng.choice("abc") for _ in range(200))
    want = [max(n for n in range(i + 2) if any(query[i + 1 - n:i + 1] in k for k in known)) for i in range(len(query))]
    assert automaton.matching_statistics(query) == want
