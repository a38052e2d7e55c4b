import os

import numpy as np

from goldsmith.llm import quality_classifier as classifier
from goldsmith.llm.boosting import train


def walk(forest, row):
    """One row through the trees, node by node."""
    total, inner = forest.base, forest.feature.shape[1]
    for t in range(len(forest.value)):
        node = 0
        while node < inner:
            node = 2 * node + (2 if row[forest.feature[t, node]] > forest.threshold[t, node] else 1)
        total += forest.value[t, node - inner]
    return 1 / (1 + np.exp(-total))


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(int)
    forest = train(x[:2000], y[:2000])
    p = forest.probability(x)
    assert ((p[2000:] > 0.5) == y[2000:]).mean() > 0.97
    assert np.allclose(p[:50], [walk(forest, row) for row in x[:50]])


def test_one_label_or_none():
    assert np.allclose(train(np.zeros((0, 3)), np.zeros(0, int)).probability(np.zeros((2, 3))), 0.5)
    assert train(np.zeros((9, 3)), np.ones(9, int)).probability(np.zeros((1, 3)))[0] > 0.9


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = classifier.quality_scores(spark, root).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 100
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "a b c", 3)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (2, None), (None, 0)], "doc_id long, quality int")
    model = classifier.train_classifier(docs, labels)
    scored = classifier.score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "label", "_score"]
    assert sorted(r.label for r in scored.collect()) == [1, 2, 2, 3]
    assert classifier.score_quality(docs.limit(0), classifier.train_classifier(docs.limit(0), labels)).collect() == []
