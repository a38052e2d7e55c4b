"""The one-command run."""

import datetime as dt
import tempfile

from goldsmith.__main__ import main
from goldsmith.sources.catalog import LEADS


def test_run_reports_every_stage_and_fails_at_the_gate(spark, small_dir, capsys):
    work = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    # Made-up leads for the test.
    rows = [(i, "First", "Last", f"l{i}@x.test", "web", "new", 10, dt.datetime(2024, 1, 1)) for i in range(5)]
    spark.createDataFrame(rows, LEADS.schema).write.parquet(f"{work}/leads")
    status = main(["run", "--raw", small_dir, "--lake", f"{work}/lake", "--leads", f"{work}/leads"], spark=spark)
    out = capsys.readouterr().out.splitlines()
    assert status == 1
    assert [line.split()[0] for line in out][:3] == ["bronze_ingest", "silver_transform", "quality_gate"]
    assert out[2].split()[1] == "failed" and len(out) == 10


def test_clean_delivery_runs_through_and_publishes_every_mart(spark, capsys):
    from goldsmith.sources.catalog import TABLES

    # Made-up, internally consistent rows: every blocking rule passes.
    clean = {
        "students": [(1, "Ana", "Ruiz", "ana@x.test", "2000-01-01", "2024-01-01 00:00:00", "Peru")],
        "courses": [(10, "C-10", "Course", 3, "Science", 7)],
        "enrollments": [(100, 1, 10, 20241, "2024-01-02 00:00:00", "completed")],
        "grades": [(1000, 100, 80.0, 1.0, "2024-02-01 00:00:00")],
        "customers": [(5, 1, "Bea", "Soto", "bea@x.test", "Peru", "2024-01-01 00:00:00", "smb")],
        "products": [(7, "SKU-7", "Plan", "tutoring", 10.0, True)],
        "subscriptions": [(70, 5, 7, "active", "2024-01-01", "2024-06-01")],
        "invoices": [(50, 5, "2024-01-01 00:00:00", "2024-01-31", "paid", "USD", 20.0)],
        "invoice_items": [(500, 50, 7, 2, 10.0, 20.0)],
        "payments": [(5000, 50, 20.0, "2024-01-10 00:00:00")],
        "opportunities": [(60, 3, "Deal", "won", 100.0, "2024-01-01 00:00:00", "2024-02-01")],
        "activities": [(600, 1, 60, "call", "2024-01-05 00:00:00")],
    }
    work = tempfile.mkdtemp(prefix="cli-clean-", dir="/tmp")
    for name, rows in clean.items():
        spark.createDataFrame(rows, TABLES[name].schema).write.parquet(f"{work}/raw/{name}.parquet")
    leads = [(1, "Cal", "Vera", "cal@x.test", "web", "converted", 70, dt.datetime(2024, 1, 1))]
    spark.createDataFrame(leads, LEADS.schema).write.parquet(f"{work}/leads")
    status = main(["run", "--raw", f"{work}/raw", "--lake", f"{work}/lake", "--leads", f"{work}/leads"], spark=spark)
    report = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert status == 0
    assert all(r[1] == "succeeded" for r in report), report
    assert [r[0] for r in report][3:] == ["academic_performance", "invoice_financial", "product_sales",
                                         "subscription_portfolio", "crm_opportunity", "crm_lead", "student_360"]
    assert spark.read.parquet(f"{work}/lake/gold/student_360").count() == 1
