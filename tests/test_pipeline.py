"""The layered run: Bronze, Silver, the gate and gated publishing."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from goldsmith.plans import pipeline
from goldsmith.plans.gold import GoldModel
from goldsmith.plans.quality import QualityGateFailed
from goldsmith.plans.silver import silver_from_raw
from goldsmith.sources.catalog import LEADS, TABLES
from goldsmith.sources.tables import Lake, RawSource


@pytest.fixture()
def lake(spark):
    return Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"))


def made_up_leads(spark):
    rows = [(i, "First", "Last", f"l{i}@x.test", "web", ["new", "lost"][i % 2], 40, dt.datetime(2024, 1, 1))
            for i in range(20)]
    return spark.createDataFrame(rows, LEADS.schema)


def test_bronze_copies_and_reruns_identically(spark, small_dir, lake):
    first = sorted(tuple(r) for r in pipeline.bronze_ingest(RawSource(spark, small_dir), lake).collect())
    again = sorted(tuple(r) for r in pipeline.bronze_ingest(RawSource(spark, small_dir), lake).collect())
    assert first == again and all(r[-1] for r in first)
    written = spark.read.parquet(f"{lake.bronze}/billing/payments")
    assert written.count() == RawSource(spark, small_dir)["payments"].count()
    assert dict(written.dtypes)["paid_at"] == "string"


def test_gate_writes_its_report_then_fails(spark, small_dir, lake):
    pipeline.bronze_ingest(RawSource(spark, small_dir), lake)
    silver = {r["table_name"]: r for r in pipeline.silver_transform(spark, lake).collect()}
    assert silver["subscriptions"]["repaired_rows"] > 0
    assert all(r["bronze_rows"] == r["silver_rows"] for r in silver.values())
    with pytest.raises(QualityGateFailed):
        pipeline.quality_gate(spark, lake)
    report = spark.read.parquet(f"{lake.root}/reports/quality_gate")
    assert report.filter("severity = 'blocking' AND NOT is_valid").count() > 0
    assert report.filter("rule = 'check_weight_sums'").first()["severity"] == "warning"


def test_only_valid_marts_are_published(spark, small_dir, lake):
    pipeline.bronze_ingest(RawSource(spark, small_dir), lake)
    pipeline.silver_transform(spark, lake)
    model = GoldModel(pipeline.WrittenLayers(spark, lake), made_up_leads(spark))
    report = {r["mart"]: r for r in pipeline.gated_publish(model, lake).collect()}
    assert report["crm_lead"]["contract_valid"] and report["crm_lead"]["published"]
    assert spark.read.parquet(f"{lake.gold}/crm_lead").count() == 20
    for name, r in report.items():
        published_copy = os.path.exists(f"{lake.gold}/{name}")
        assert published_copy == r["published"]
        if not r["contract_valid"]:
            assert not r["published"]


def test_a_failed_write_leaves_the_published_mart(spark, small_dir, lake):
    model = GoldModel(silver_from_raw(spark, small_dir), made_up_leads(spark))
    spec = next(s for s in pipeline.MART_ORDER if s.name == "crm_lead")
    assert pipeline.publish_mart(model, spec, lake, None)[-1]
    model.use("crm_lead", model.crm_lead.withColumn("email", F.raise_error(F.lit("made up for the test")).cast("string")))
    with pytest.raises(Exception, match="made up for the test"):
        pipeline.publish_mart(model, spec, lake, None)
    assert spark.read.parquet(f"{lake.gold}/crm_lead").count() == 20


def test_end_to_end_stops_at_the_failed_gate(spark, small_dir, lake):
    report = pipeline.end_to_end_run(RawSource(spark, small_dir), lake, made_up_leads(spark))
    rows = [tuple(r) for r in report.collect()]
    assert [r[1] for r in rows[:3]] == ["succeeded", "succeeded", "failed"]
    assert all(r[1] == "skipped" and r[2] is None for r in rows[3:])
    assert len(rows) == 10
    assert os.listdir(f"{lake.root}/_runs") == []


def test_one_run_at_a_time(spark, lake):
    with pipeline.RunLock(spark, lake):
        with pytest.raises(pipeline.StageFailed):
            with pipeline.RunLock(spark, lake):
                pass
    with pipeline.RunLock(spark, lake):
        pass


def delivery(spark, small_dir, root, **changed):
    """A folder with all raw tables, some of them changed for the test."""
    for name in TABLES:
        table = RawSource(spark, small_dir)[name].limit(40)
        changed.get(name, lambda t: t)(table).write.parquet(f"{root}/{name}.parquet")
    return RawSource(spark, str(root))


def test_bronze_keeps_columns_and_tables_that_nobody_declared(spark, small_dir, lake, tmp_path):
    raw = delivery(spark, small_dir, tmp_path, students=lambda t: t.withColumn("phone", F.lit("123")))
    spark.range(3).write.parquet(f"{tmp_path}/rooms.parquet")
    report = {r["table_name"]: r for r in pipeline.bronze_ingest(raw, lake, others=["rooms"]).collect()}
    assert (report["students"]["raw_columns"], report["students"]["bronze_columns"]) == (8, 8)
    assert spark.read.parquet(f"{lake.bronze}/university/students").first()["phone"] == "123"
    assert report["rooms"]["bronze_rows"] == 3 and spark.read.parquet(f"{lake.bronze}/rooms").count() == 3


def test_a_missing_column_fails_the_copy(spark, small_dir, lake, tmp_path):
    raw = delivery(spark, small_dir, tmp_path, students=lambda t: t.drop("country"))
    with pytest.raises(pipeline.StageFailed, match="country"):
        pipeline.bronze_ingest(raw, lake)
    report = {r["table_name"]: r["is_valid"] for r in pipeline.bronze_ingest(raw, lake, fail=False).collect()}
    assert not report.pop("students") and all(report.values())


def test_bronze_keeps_a_column_that_only_some_files_have(spark, small_dir, lake, tmp_path):
    raw = delivery(spark, small_dir, tmp_path)
    students = f"{tmp_path}/students.parquet"
    spark.read.parquet(students).limit(3).withColumn("phone", F.lit("123")).write.mode("append").parquet(students)
    report = {r["table_name"]: r for r in pipeline.bronze_ingest(raw, lake).collect()}["students"]
    assert (report["raw_rows"], report["bronze_rows"], report["raw_columns"], report["bronze_columns"]) == (43, 43, 8, 8)
    copy = spark.read.parquet(f"{lake.bronze}/university/students")
    assert copy.where("phone = '123'").count() == 3 and copy.where("phone IS NULL").count() == 40


def test_wrong_types_fail_the_copy(spark, small_dir, lake, tmp_path):
    raw = delivery(spark, small_dir, tmp_path, students=lambda t: t.withColumn("student_id", F.col("student_id").cast("string")))
    with pytest.raises(pipeline.StageFailed, match="student_id is string, not bigint"):
        pipeline.bronze_ingest(raw, lake)
    report = {r["table_name"]: r["is_valid"] for r in pipeline.bronze_ingest(raw, lake, fail=False, tables=["students", "courses"]).collect()}
    assert report == {"students": False, "courses": True}
    students = f"{tmp_path}/students.parquet"
    RawSource(spark, small_dir)["students"].limit(3).write.mode("append").parquet(students)
    with pytest.raises(pipeline.StageFailed, match="different types"):
        pipeline.bronze_ingest(raw, lake, fail=False)


def test_any_error_ends_up_in_the_report(spark, small_dir, lake, monkeypatch):
    def broken(*args):
        raise ValueError("made up for the test")
    monkeypatch.setattr(pipeline, "silver_transform", broken)
    report = pipeline.end_to_end_run(RawSource(spark, small_dir), lake, made_up_leads(spark)).collect()
    assert [r["status"] for r in report] == ["succeeded", "failed"] + ["skipped"] * 8


def test_a_long_run_keeps_its_lake_and_a_dead_one_frees_it(spark, lake):
    with pipeline.RunLock(spark, lake, renewal=0.3):
        time.sleep(3)
        with pytest.raises(pipeline.StageFailed):
            pipeline.RunLock(spark, lake, renewal=0.3).__enter__()
    os.makedirs(f"{lake.root}/_runs", exist_ok=True)
    with open(f"{lake.root}/_runs/dead", "w"):
        pass
    time.sleep(2.5)
    with pipeline.RunLock(spark, lake, renewal=0.3):
        pass


def test_layer_reader_finds_written_tables_and_fails_on_missing_ones(spark, small_dir, lake):
    from pyspark.errors import AnalysisException

    from goldsmith.sources.tables import read_layer
    pipeline.bronze_ingest(RawSource(spark, small_dir), lake)
    assert read_layer(spark, lake.bronze, "payments").count() == RawSource(spark, small_dir)["payments"].count()
    with pytest.raises(AnalysisException):
        read_layer(spark, lake.bronze, "professors")


def test_proven_keys_need_no_proof_in_joins(spark, small_dir, lake):
    pipeline.bronze_ingest(RawSource(spark, small_dir), lake)
    pipeline.silver_transform(spark, lake)
    aggregates = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")
    portfolio = lambda: GoldModel(pipeline.WrittenLayers(spark, lake)).subscription_portfolio
    before, rows = aggregates(portfolio()), sorted(portfolio().collect(), key=str)
    pipeline.quality_gate(spark, lake, fail=False)
    assert aggregates(portfolio()) == before - 2  # customers and products
    assert sorted(portfolio().collect(), key=str) == rows
    # A new copy isn't proven yet, and a repeated key still fails.
    twice = pipeline.WrittenLayers(spark, lake)["products"]
    pipeline.replace_copy(twice.unionByName(twice), lake, f"{lake.silver}/billing/products")
    with pytest.raises(Exception, match="repeats"):
        portfolio().collect()


def test_a_missing_mart_is_listed(spark, lake):
    spark.range(3).write.parquet(f"{lake.gold}/crm_lead")
    driving = {spec.driving: spark.range(3) for spec in pipeline.MART_ORDER}
    rows = {r["mart"]: (r["actual_rows"], r["exists"], r["matches"]) for r in pipeline.mart_inventory(pipeline.stored_marts(spark, lake), driving).collect()}
    assert rows.pop("crm_lead") == (3, True, True) and set(rows.values()) == {(None, False, False)}
