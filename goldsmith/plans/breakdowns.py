"""Dashboard breakdowns: measures under slicers, grouping sets and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldsmith.functions.expr import count_true, count_where, exact, exact_sum0, ratio, round2, rows
from goldsmith.operators.rank import top_k_ranked


def sliced_measures(academic_performance: DataFrame, invoice_financial: DataFrame) -> DataFrame:
    """Billing measures of each department's students, per currency.

    The academic slicer filters invoices through the student: a department's
    students are the distinct (department, student) pairs, and each pair
    brings its invoices once. Money stays within one currency.
    """
    pairs = (
        academic_performance.filter(F.col("department").isNotNull() & F.col("student_id").isNotNull())
        .select("department", "student_id")
        .distinct()
    )
    # One row per student, with a few numbers for each currency.
    billed = (
        invoice_financial.filter(F.col("student_id").isNotNull() & F.col("currency").isNotNull())
        .groupBy("student_id", "currency")
        .agg(
            rows().alias("invoices"),
            F.sum(exact("invoice_total")).alias("invoiced"),
            count_where("invoice_status = 'overdue'").alias("overdue"),
            count_true("is_outstanding").alias("outstanding"),
        )
        .groupBy("student_id")
        .agg(F.collect_list(F.struct("currency", "invoices", "invoiced", "overdue", "outstanding")).alias("_billed"))
    )
    # Each pair gives a row without currency besides, which counts the student.
    figures = (
        pairs.join(billed, "student_id", "left")
        .select("department", F.explode(F.expr("concat(array(NULL), coalesce(_billed, array()))")).alias("_b"))
        .groupBy("department", "_b.currency")
        .agg(
            rows().alias("_pairs"),
            F.sum("_b.invoices").alias("invoices"),
            round2(F.coalesce(F.sum("_b.invoiced").cast("double"), F.lit(0.0))).alias("invoiced_amount"),
            F.sum("_b.overdue").alias("overdue_invoices"),
            F.sum("_b.outstanding").alias("outstanding_invoices"),
        )
    )
    students = F.max(F.when(F.col("currency").isNull(), F.col("_pairs"))).over(Window.partitionBy("department"))
    return figures.withColumn("students", students).filter("currency IS NOT NULL").select(
        "department", "currency", "students", "invoices", "invoiced_amount", "overdue_invoices",
        "outstanding_invoices",
    )


def grade_breakdowns(academic_performance: DataFrame) -> DataFrame:
    """Grades by course, by semester and by professor, in one grouping-sets pass."""
    keys = {"course": "course_id", "semester": "semester_id", "professor": "professor_id"}
    grouped = academic_performance.groupingSets([[c] for c in keys.values()], *keys.values()).agg(
        rows().alias("enrollments"),
        count_true("has_grades").alias("graded_enrollments"),
        F.avg("normalized_grade").alias("average_grade"),
        F.count_distinct(
            F.when(F.col("enrollment_status") == "active", F.col("student_id"))
        ).alias("active_students"),
        F.grouping_id(*keys.values()).alias("_gid"),
    )
    # grouping_id sets a bit for every key that is rolled up: the one key kept
    # in a set is the only zero bit.
    n = len(keys)
    grouping = F.lit(None).cast("string")
    group_id = F.lit(None).cast("bigint")
    for i, (name, column) in enumerate(keys.items()):
        kept = F.col("_gid") == ((1 << n) - 1) ^ (1 << (n - 1 - i))
        grouping = F.when(kept, F.lit(name)).otherwise(grouping)
        group_id = F.when(kept, F.col(column)).otherwise(group_id)
    return (
        grouped.select(
            grouping.alias("grouping"),
            group_id.alias("group_id"),
            "enrollments",
            "graded_enrollments",
            (F.col("enrollments") - F.col("graded_enrollments")).alias("ungraded_enrollments"),
            "average_grade",
            "active_students",
        )
        .filter(F.col("group_id").isNotNull())
    )


def department_course_matrix(academic_performance: DataFrame) -> DataFrame:
    """Enrollments and grade by department and course, with subtotals and a total."""
    grouped = academic_performance.rollup("department", "course_id").agg(
        rows().alias("enrollments"),
        F.avg("normalized_grade").alias("average_grade"),
        F.grouping_id("department", "course_id").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("course"))
        .when(F.col("_gid") == 1, F.lit("department"))
        .otherwise(F.lit("total"))
    )
    return grouped.select(level.alias("level"), "department", "course_id", "enrollments", "average_grade")


def top_dropout_courses(academic_performance: DataFrame, k: int = 10) -> DataFrame:
    """Courses with the most dropped enrollments, at least one each."""
    per_course = (
        academic_performance.filter(F.col("course_id").isNotNull())
        .groupBy("course_id", "course_code", "department")
        .agg(
            count_where("enrollment_status = 'dropped'").alias("dropped_enrollments"),
            rows().alias("enrollments"),
        )
        .filter(F.col("dropped_enrollments") > 0)
        .withColumn("dropout_rate", ratio("dropped_enrollments", "enrollments"))
    )
    return top_k_ranked(
        per_course,
        k,
        order=[F.col("dropped_enrollments").desc(), F.col("course_id").asc()],
        sort_key=[-F.col("dropped_enrollments"), F.col("course_id")],
    ).select("rank", "course_id", "course_code", "department", "dropped_enrollments", "enrollments", "dropout_rate")


def sales_by_category(product_sales: DataFrame) -> DataFrame:
    """Sales per product category within each currency."""
    return (
        product_sales.filter(F.col("currency").isNotNull())
        .groupBy("currency", "product_category")
        .agg(
            rows().alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            round2(exact_sum0("line_total")).alias("sales_amount"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def open_opportunities_by_stage(crm_opportunity: DataFrame) -> DataFrame:
    """Open pipeline by stage, split by activity coverage. Amounts have no currency."""
    return (
        crm_opportunity.filter(F.col("is_open"))
        .groupBy("stage", "has_activities")
        .agg(
            rows().alias("opportunities"),
            round2(exact_sum0("amount")).alias("total_amount"),
            F.avg("amount").alias("average_amount"),
        )
    )


def student_segments(student_360: DataFrame) -> DataFrame:
    return student_360.groupBy("customer_segment", "has_active_subscription").agg(
        rows().alias("students"),
        F.avg("courses_completed").alias("average_completed_courses"),
        F.avg("average_normalized_grade").alias("average_grade"),
    )


def grade_by_product_category(subscription_portfolio: DataFrame, student_360: DataFrame) -> DataFrame:
    """Academic results of students by the product categories they subscribe to."""
    pairs = (
        subscription_portfolio.filter(F.col("student_id").isNotNull() & F.col("product_category").isNotNull())
        .select("student_id", "product_category")
        .distinct()
    )
    matched = pairs.join(
        student_360.select("student_id", "average_normalized_grade", "courses_completed"), "student_id"
    )
    return matched.groupBy("product_category").agg(
        rows().alias("students"),
        F.count("average_normalized_grade").alias("graded_students"),
        F.avg("average_normalized_grade").alias("average_grade"),
        F.avg("courses_completed").alias("average_completed_courses"),
    )


def grade_band(grade) -> F.Column:
    return (
        F.when(grade.isNull(), F.lit("no grade"))
        .when(grade < 60, F.lit("below 60"))
        .when(grade < 70, F.lit("60 to 70"))
        .when(grade < 80, F.lit("70 to 80"))
        .otherwise(F.lit("80 and above"))
    )


def billing_by_academic_outcome(student_360: DataFrame) -> DataFrame:
    """Students' invoices by academic grade band."""
    return (
        student_360.groupBy(grade_band(F.col("average_normalized_grade")).alias("grade_band"))
        .agg(
            rows().alias("students"),
            count_true("has_overdue_invoices").alias("students_with_overdue"),
            F.coalesce(F.sum("invoice_count"), F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce(F.sum("overdue_invoice_count"), F.lit(0)).cast("bigint").alias("overdue_invoices"),
            F.coalesce(F.sum("outstanding_invoice_count"), F.lit(0)).cast("bigint").alias("outstanding_invoices"),
        )
        .withColumn("overdue_rate", ratio("overdue_invoices", "invoices"))
    )
