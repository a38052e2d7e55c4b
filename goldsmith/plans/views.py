"""Views that follow one customer, student, account or product category over time.

Running figures are taken over rows already reduced to one per period, so a
key that holds a large share of all rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldsmith.functions.expr import count_true, exact_sum0, ratio, round2, rows


def statement_entries(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice, and every payment with the customer and currency of its invoice; payments are negative.

    Invoices without customer or currency are left out, and so are their
    payments. A payment delivered twice counts once.
    """
    billed = invoices.filter("customer_id IS NOT NULL AND currency IS NOT NULL")
    header = billed.select("invoice_id", "customer_id", "currency")
    paid = payments.filter("invoice_id IS NOT NULL").dropDuplicates(["payment_id"]).join(header, "invoice_id")
    return billed.select(
        "customer_id", "currency", F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"),
        F.col("issued_at").alias("entry_at"), round2("total").alias("amount"),
    ).unionByName(paid.select(
        "customer_id", "currency", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"),
        F.col("paid_at").alias("entry_at"), round2(-F.col("amount")).alias("amount"),
    ))


def customer_statement(entries: DataFrame) -> DataFrame:
    """The entries of each customer in time order, with the running balance.

    Entries without a time come first; at equal times invoices precede payments.
    Balances never mix currencies. Each month's opening balance is found first,
    from monthly sums, and entries are then added up within their month. So the
    entries are read twice: store them first if they are costly to make.
    """
    entries = entries.withColumns({
        "_cents": F.expr("coalesce(CAST(rint(amount * 100) AS DECIMAL(20,0)), 0)"),
        "_month": F.expr("coalesce(year(entry_at) * 12 + month(entry_at), -1)"),
    })
    account = ["customer_id", "currency"]
    before = Window.partitionBy(*account).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = entries.groupBy(*account, "_month").agg(F.sum("_cents").alias("_sum")).select(
        *account, "_month", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_opening"))
    so_far = Window.partitionBy(*account, "_month").orderBy(
        F.col("entry_at").asc_nulls_first(), "entry_type", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    balance = (F.col("_opening") + F.sum("_cents").over(so_far)).cast("double") / 100
    return entries.join(opening, [*account, "_month"]).select(
        *account, "entry_type", "entry_id", "entry_at", "amount", balance.alias("balance"))


def academic_transcript(academic_performance: DataFrame) -> DataFrame:
    """Credits and credit-weighted grade of each student per semester, and up to it.

    Enrollments without student or semester are left out. Only rows with a grade
    and credits count in an average, which is null without any. A course taken
    twice counts twice.
    """
    graded = "normalized_grade IS NOT NULL AND credits > 0"
    terms = academic_performance.filter("student_id IS NOT NULL AND semester_id IS NOT NULL").groupBy("student_id", "semester_id").agg(
        rows().alias("enrollments"),
        F.expr("coalesce(sum(credits), 0)").alias("credits_attempted"),
        F.expr("coalesce(sum(credits) FILTER (WHERE enrollment_status = 'completed'), 0)").alias("credits_earned"),
        F.expr(f"sum(normalized_grade * credits) FILTER (WHERE {graded})").alias("_points"),
        F.expr(f"sum(credits) FILTER (WHERE {graded})").alias("_weight"),
    )
    so_far = Window.partitionBy("student_id").orderBy("semester_id").rowsBetween(Window.unboundedPreceding, 0)
    return terms.select(
        "student_id", "semester_id", "enrollments", "credits_attempted", "credits_earned",
        (F.col("_points") / F.col("_weight")).alias("term_average"),
        F.sum("credits_earned").over(so_far).alias("cumulative_credits_earned"),
        (F.sum("_points").over(so_far) / F.sum("_weight").over(so_far)).alias("cumulative_average"),
    )


def account_360(crm_opportunity: DataFrame, opportunity_contacts: DataFrame) -> DataFrame:
    """One row per account: its opportunities, contacts and activities.

    A contact on several opportunities of an account counts once. Amounts carry
    no currency.
    """
    owned = crm_opportunity.filter("account_id IS NOT NULL")
    figures = owned.groupBy("account_id").agg(
        rows().alias("opportunities"),
        count_true("is_open").alias("open_opportunities"),
        count_true("is_won").alias("won_opportunities"),
        count_true("is_lost").alias("lost_opportunities"),
        round2(exact_sum0(F.when(F.col("is_open"), F.col("amount")))).alias("open_amount"),
        round2(exact_sum0(F.when(F.col("is_won"), F.col("amount")))).alias("won_amount"),
        F.sum("activity_count").alias("activity_count"),
        F.max("last_activity_at").alias("last_activity_at"),
    )
    contacts = (
        opportunity_contacts.filter("contact_id IS NOT NULL").join(owned.select("opportunity_id", "account_id"), "opportunity_id")
        .groupBy("account_id").agg(F.count_distinct("contact_id").alias("contact_count"))
    )
    return figures.join(contacts, "account_id", "left").select(
        "account_id", "opportunities", "open_opportunities", "won_opportunities", "lost_opportunities",
        ratio(F.col("won_opportunities"), F.col("won_opportunities") + F.col("lost_opportunities")).alias("win_rate"),
        "open_amount", "won_amount", F.coalesce("contact_count", F.lit(0)).alias("contact_count"),
        "activity_count", "last_activity_at",
    )


def subscription_movement(subscription_portfolio: DataFrame) -> DataFrame:
    """Monthly roll-forward per product category: opening, started, ended, closing.

    Only dates decide, not the status; subscriptions without a start are left
    out. Every category has every month between the first and the last movement
    of all, quiet months included. Subscriptions without a category are a group
    of their own.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    dated = subscription_portfolio.filter("start_date IS NOT NULL")
    moves = (
        dated.select("product_category", F.explode(F.array(
            F.struct(month("start_date").alias("month"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
            F.struct(month("end_date").alias("month"), F.lit(0).alias("started"), F.lit(1).alias("ended")))).alias("move"))
        .select("product_category", "move.*").filter("month IS NOT NULL")
        .groupBy("product_category", "month").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    span = moves.agg(F.min("month").alias("first"), F.max("month").alias("last"))  # one row
    quiet = moves.select("product_category").distinct().crossJoin(F.broadcast(span)).select(
        "product_category", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"),
        F.lit(0).alias("started"), F.lit(0).alias("ended"))
    monthly = moves.unionByName(quiet).groupBy("product_category", "month").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("product_category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("started") - F.col("ended")).over(so_far)
    return monthly.withColumn("closing", closing).select(
        "product_category", "month", (F.col("closing") - F.col("started") + F.col("ended")).alias("opening"),
        "started", "ended", "closing")


def dashboard_slices(academic_performance: DataFrame, invoice_financial: DataFrame, subscription_portfolio: DataFrame,
                     product_sales: DataFrame) -> DataFrame:
    """Figures for every selection of semester, department, enrollment status and currency.

    A null in one of the four columns means that nothing is selected there. The
    first three choose enrollments, and with them students; subscriptions,
    invoices and sales follow those students. A currency narrows invoices and
    sales only, and amounts are given only with one.

    Enrollments are counted per student first, so that only those counts are
    multiplied by the eight ways to leave selections open.
    """
    chosen = ["semester_id", "department", "enrollment_status"]
    members = academic_performance.groupBy(*chosen, "student_id").agg(rows().alias("enrollments"))
    for c in chosen:
        members = members.withColumn(c, F.explode(F.array_distinct(F.array(F.col(c), F.lit(None)))))
    members = members.groupBy(*chosen, "student_id").agg(F.sum("enrollments").alias("enrollments"))

    known = "student_id IS NOT NULL"
    subscribed = subscription_portfolio.filter(known).groupBy("student_id").agg(
        rows().alias("subscriptions"), count_true("is_active").alias("active_subscriptions"))
    exact = lambda c: f"CAST({c} AS DECIMAL(28,6))"
    billed = invoice_financial.filter(known).selectExpr(
        "student_id", "currency", "1 AS invoices", "CAST(coalesce(invoice_status = 'overdue', false) AS INT) AS overdue_invoices",
        "0L AS units_sold", f"{exact('invoice_total')} AS invoiced_amount", f"{exact('0')} AS sales_amount")
    sold = product_sales.filter(known).selectExpr(
        "student_id", "currency", "0 AS invoices", "0 AS overdue_invoices", "quantity AS units_sold",
        f"{exact('0')} AS invoiced_amount", f"{exact('line_total')} AS sales_amount")
    sums = ["invoices", "overdue_invoices", "units_sold", "invoiced_amount", "sales_amount"]
    add_up = [F.sum(c).alias(c) for c in sums]
    traded = billed.unionByName(sold).groupBy("student_id", "currency").agg(*add_up)

    counts = ["enrollments", "students", "subscriptions", "active_subscriptions"]
    in_all = traded.groupBy("student_id").agg(*add_up[:3])
    everything = members.join(subscribed, "student_id", "left").join(in_all, "student_id", "left").groupBy(*chosen).agg(
        F.sum("enrollments").alias("enrollments"), F.count("student_id").alias("students"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*counts[2:], *sums[:3])])
    by_currency = members.join(traded.filter("currency IS NOT NULL"), "student_id").groupBy(*chosen, "currency").agg(*add_up)
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in chosen]
    narrowed = by_currency.alias("a").join(everything.select(*chosen, *counts).alias("b"), same).select(
        *[f"a.{c}" for c in chosen], "currency", *counts,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in sums[:3]],
        *[round2(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in sums[3:]])
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    return everything.select(
        *chosen, null("string", "currency"), *counts, *sums[:3], *[null("double", c) for c in sums[3:]]).unionByName(narrowed)


def student_retention(enrollments: DataFrame, semesters: DataFrame) -> DataFrame:
    """How many students of each starting semester are enrolled again in every later one.

    A student starts in the first listed semester with an enrollment of any
    status. Every later semester has a row, also where nobody returned. Only
    the short list of semesters is joined with itself.
    """
    listed = semesters.select("semester_id", F.col("code").alias("semester_code"),
                              F.row_number().over(Window.orderBy("semester_id")).alias("_nth"))
    attended = enrollments.where("student_id IS NOT NULL").join(listed, "semester_id").groupBy("student_id").agg(
        F.min("semester_id").alias("cohort_semester_id"), F.collect_set("semester_id").alias("_semesters"))
    counts = attended.select("cohort_semester_id", F.explode("_semesters").alias("semester_id")).groupBy("cohort_semester_id", "semester_id").agg(
        rows().alias("retained_students"))
    cohorts = (counts.where("cohort_semester_id = semester_id").select("semester_id", F.col("retained_students").alias("cohort_students"))
               .join(listed, "semester_id").withColumnsRenamed({"semester_id": "cohort_semester_id", "semester_code": "cohort_code", "_nth": "_start"}))
    every = cohorts.join(listed, F.col("_nth") >= F.col("_start")).join(counts, ["cohort_semester_id", "semester_id"], "left")
    return every.select(
        "cohort_semester_id", "semester_id", "cohort_code", "semester_code", (F.col("_nth") - F.col("_start")).cast("bigint").alias("semesters_later"),
        "cohort_students", F.coalesce("retained_students", F.lit(0)).alias("retained_students")).withColumn(
        "retention_rate", F.col("retained_students") / F.col("cohort_students"))


def products_bought_together(invoice_items: DataFrame, products: DataFrame) -> DataFrame:
    """For every two products that share an invoice: how often, and how much more than by chance.

    An invoice's products are brought together first and equal baskets counted,
    so pairs are listed once for each different basket. A basket is at most as
    long as the list of products.
    """
    baskets = (invoice_items.where("invoice_id IS NOT NULL AND product_id IS NOT NULL").groupBy("invoice_id")
               .agg(F.sort_array(F.collect_set("product_id")).alias("basket")).groupBy("basket").agg(rows().alias("invoices")))
    pairs = F.expr("inline(flatten(transform(basket, (a, i) -> transform(slice(basket, i + 2, size(basket)), b -> named_struct('product_a', a, 'product_b', b)))))")
    together = baskets.select("invoices", pairs).groupBy("product_a", "product_b").agg(F.sum("invoices").alias("invoices_together"))
    single = baskets.select("invoices", F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.sum("invoices").alias("invoices"))
    named = single.join(products.select("product_id", "name"), "product_id", "left")
    side = lambda x: named.select(F.col("product_id").alias(f"product_{x}"), F.col("name").alias(f"name_{x}"), F.col("invoices").alias(f"invoices_{x}"))
    total = baskets.agg(F.sum("invoices").alias("_all"))  # one row
    return together.join(side("a"), "product_a").join(side("b"), "product_b").crossJoin(F.broadcast(total)).selectExpr(
        "product_a", "product_b", "name_a", "name_b", "invoices_a", "invoices_b", "invoices_together", "invoices_together / _all AS support",
        "invoices_together / invoices_a AS confidence_a_b", "invoices_together / invoices_b AS confidence_b_a",
        "(invoices_together / invoices_a) / (invoices_b / _all) AS lift")
