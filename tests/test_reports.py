"""Reports on hand-made rows."""

import datetime as dt

from goldsmith.operators import profile
from goldsmith.plans import jobs, kpis

DAY = dt.datetime(2024, 5, 10)


def invoices(spark, *rows):
    ddl = ("invoice_id long, currency string, invoice_total double, due_at timestamp_ntz, is_outstanding boolean, has_payments boolean, "
           "last_payment_at timestamp_ntz, customer_id long, outstanding_amount double")
    return spark.createDataFrame(rows, ddl)


def test_payment_timeliness(spark):
    hours = lambda h: DAY + dt.timedelta(hours=h)
    paid = {1: [(100.0, hours(20))], 2: [(100.0, hours(-50)), (5.0, hours(200))], 3: [(60.0, hours(0)), (40.0, hours(49))], 4: [(10.0, hours(0))], 5: []}
    mart = invoices(spark, *[(i, "EUR", 100.0, DAY, i > 3, bool(p), p[-1][1] if p else None, i, 0.0) for i, p in paid.items()])
    payments = spark.createDataFrame([(10 * i + k, i, a, t) for i, p in paid.items() for k, (a, t) in enumerate(p)],
                                     "payment_id long, invoice_id long, amount double, paid_at timestamp_ntz")
    row = kpis.payment_timeliness(mart, payments.union(payments)).first().asDict()
    assert row == {"currency": "EUR", "invoices": 5, "paid_on_time": 2, "paid_late": 1, "part_paid": 1, "unpaid": 1,
                   "on_time_rate": 2 / 3, "average_days_late": 2.0}


def test_invoice_aging(spark):
    days = [None, 0, 1, 30, 31, 60, 61, 90, 91, -4]
    mart = invoices(spark, *[(i, "EUR", 1.0, None if d is None else DAY - dt.timedelta(days=d), True, False, None, 7, 1.25) for i, d in enumerate(days)],
                    (50, "EUR", 1.0, DAY, False, True, DAY, 7, 0.0), (51, None, 1.0, DAY, True, True, DAY, 7, 9.0))
    got = {r["age_band"]: (r["invoices"], r["customers"], r["outstanding_amount"]) for r in kpis.invoice_aging(mart, "2024-05-10").collect()}
    assert got == {"no_due_date": (1, 1, 1.25), "over_90": (1, 1, 1.25), **dict.fromkeys(["not_due", "1-30", "31-60", "61-90"], (2, 1, 2.5))}


def test_zero_is_one_value(spark):
    table = spark.createDataFrame([(0.0,), (-0.0,), (None,)], "x double")
    assert profile.cells({"t": table}).where("value is not null").select("value").distinct().count() == 1


def test_unused_lookups_are_not_read(spark, small_dir):
    plan = jobs.billing_by_currency(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "external_ref" not in plan and "invoice_id" in plan
