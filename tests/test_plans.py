"""Physical plans: no Python in the hot path, pruned scans, stable results."""

import pytest

from goldsmith.plans import jobs

JOBS = ["billing_by_currency", "invoice_financial", "product_sales", "student_360", "check_foreign_key",
        "column_profile", "grade_breakdowns", "top_products"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert forbidden not in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.billing_by_currency(spark, small_dir))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "invoices.parquet" in line]
    assert scans and all("due_at" not in s for s in scans)


@pytest.mark.parametrize("name", ["billing_by_currency", "invoice_financial", "student_360", "activity_pivot",
                                  "check_primary_key", "column_profile"])
def test_results_do_not_depend_on_partition_count(spark, small_dir, name):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return sorted((tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect()), key=repr)
    try:
        assert run(3) == run(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_scale_settings_size_partitions_from_the_input():
    from goldsmith.session import scale_settings
    small = scale_settings(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.files.maxPartitionBytes"]) <= 512 * 1024 * 1024


# Jobs that write layers or collect small reports run eagerly; the rest only plan.
EAGER = {"bronze_ingest", "silver_transform", "quality_gate", "gated_publish", "end_to_end_run", "mart_inventory",
         "insights", "measures_overview", "check_date_order", "check_numeric_range",
         "check_date_parsing", "reconcile_row_counts"}


def lazy_jobs():
    import inspect
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in EAGER:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "raw_root"]:
            names.append(name)
    return names


def test_no_window_runs_over_an_unpartitioned_frame(spark, small_dir):
    import re
    window = re.compile(r"Window \[.*?\], \[(.*?)\], \[")
    checked = 0
    for name in lazy_jobs():
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        for partition_spec in window.findall(text):
            assert partition_spec.strip(), f"{name} has a window without a partition"
            checked += 1
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert forbidden not in text, f"{name} plans {forbidden}"
    assert checked >= 1


@pytest.mark.parametrize("name, scans", [("top_products", 4), ("numeric_extents", 7), ("check_foreign_key", 12)])
def test_tables_are_scanned_once(spark, small_dir, name, scans):
    text = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") <= scans


def grouping_keys(df) -> list[str]:
    import re
    return re.findall(r"Aggregate\(keys=\[(.*?)\]", plan_text(df))


@pytest.mark.parametrize("name, beside", [("top_products", "product_name"), ("measures_by_selection", "chosen_department")])
def test_different_invoices_are_grouped_by_few_columns(spark, small_dir, name, beside):
    by_invoice = [keys for keys in grouping_keys(getattr(jobs, name)(spark, small_dir)) if "invoice_id" in keys]
    assert by_invoice and all(beside not in keys for keys in by_invoice)


def test_a_profile_scans_columns_one_by_one(spark, small_dir):
    import re
    scans = re.findall(r"ReadSchema: struct<(.*?)>", plan_text(jobs.column_profile(spark, small_dir)))
    assert scans and all("," not in columns for columns in scans)
