import os
import random
import re
from collections import Counter

from goldsmith.llm import quality_rules


def slow_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_brute_force(spark):
    rng = random.Random(9)
    pieces = ["a", "b", "é", "the", "#", "<x>", "\n", "\n", "\t", "\x0b", "long-word", " ", "\xa0", "a|b"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 80))) for _ in range(120)]
    texts += [None, "", " \n ", "x", "a b", "a b c", "a b c a", "a b c a b c", "a " * 3000, "one\r\ntwo\r\none\r\n",
              "fine words of staff", "f f", "f\nf\nff", "\x0ca b\x0c", "u000C n r t"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    rows = quality_rules.text_statistics(docs).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: slow_statistics(t) for i, t in enumerate(texts)}


def test_accuracies_are_recovered(spark):
    rng = random.Random(1)
    right = {"a": 0.95, "b": 0.8, "c": 0.65, "d": 0.9}
    rows = []
    for _ in range(6000):
        good = 1 if rng.random() < 0.7 else -1
        rows.append(tuple((good if rng.random() < p else -good) if rng.random() < 0.8 else 0 for p in right.values()))
    votes = spark.createDataFrame([(*k, n) for k, n in Counter(rows).items()], "a int, b int, c int, d int, n long")
    share, found = quality_rules.rule_accuracies(votes, list(right))
    assert abs(share - 0.7) < 0.05
    assert all(abs(x - p) < 0.06 for r, p in right.items() for x in found[r])


def test_verdicts_agree_with_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality AS label")
    judged = quality_rules.quality_verdicts(spark, root).join(labels, "doc_id").where("not base_failed").collect()
    kept = {label: [r.kept for r in judged if r.label == label] for label in (0, 1)}
    assert sum(kept[1]) >= 0.97 * len(kept[1])
    assert sum(kept[0]) <= 0.05 * len(kept[0])


def test_several_rules_decide(spark):
    """Made-up votes: one rule against a document is outvoted, two are not, and a clean collection loses nothing."""
    names = list(quality_rules.RULES)
    clean = {(1,) * 7: 900, (1, 1, 1, -1, 1, 1, 1): 30, (1, 1, 1, 1, -1, 1, 1): 20, (1, -1, 1, 1, 1, 1, 1): 5}
    bad = {(-1, -1, 1, 1, 1, 1, 1): 30, (-1, -1, -1, 1, 1, 1, 1): 20, (-1, 1, -1, -1, 1, 1, 1): 10}

    def kept(groups):
        votes = spark.createDataFrame([(*k, n) for k, n in groups.items()], ", ".join(f"{r} int" for r in names) + ", n long")
        sure = quality_rules.posterior(*quality_rules.rule_accuracies(votes, names))
        return {tuple(r)[:7] for r in votes.where(f"{sure} >= 0.5").collect()}

    assert kept(clean) == set(clean)
    assert kept(clean | bad) == set(clean)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [(r.base_failed, r.kept) for r in quality_rules.judge_quality(docs).collect()] == [(True, False)] * 3
    assert quality_rules.judge_quality(docs.limit(0)).collect() == []
