import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, root), "test")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.5 * sizes[0]
    assert docs.where("text like '%[REDACTED]%'").count()


def test_odd_tables(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    corpus_pipeline.run(spark, root).collect()
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_columns_of_any_name_are_kept(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    names = ["tag", "size", "source_size", "target", "copies", "label", "key", "bits", "component", "part", "span", "sure", "features", "a.b", "a`b",
             "_text", "_doc", "_tag", "_key", "_nth", "_n", "_copies", "_copy", "_spans", "_score", "_leaks", "_source"]
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(150).select("*", *[F.lit(n).alias(n) for n in names])
    docs = corpus_pipeline.stage(docs, "test")
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, root), "test")
        assert docs.columns[5:] == names, name
        assert [tuple(r) for r in docs.select(*[F.col("`" + n.replace("`", "``") + "`") for n in names]).distinct().collect()] == [tuple(names)], name
