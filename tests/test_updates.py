"""The invoice mart follows its deliveries, whatever order rows come in."""

import pytest

from goldsmith.plans.marts import invoice_financial
from goldsmith.plans.silver import silver_table
from goldsmith.plans.updates import DELIVERED, apply_delivery
from goldsmith.sources.catalog import TABLES
from goldsmith.sources.tables import Lake


def test_late_and_corrected_rows(spark, tmp_path):
    lake = Lake(str(tmp_path))
    table = lambda name, rows: silver_table(name, spark.createDataFrame(rows, TABLES[name].schema))
    customers = table("customers", [{"customer_id": 4}])

    def deliver(invoices=(), payments=()):
        rows = {"invoices": table("invoices", list(invoices)), "payments": table("payments", list(payments)), "invoice_items": table("invoice_items", [])}
        return {r["invoice_id"]: tuple(r)[1:] for r in apply_delivery(spark, lake, rows, customers).collect()}

    one, two = ({"invoice_id": i, "customer_id": 4, "total": 10.0, "status": "pending"} for i in (1, 2))
    payment = {"payment_id": 9, "invoice_id": 2, "amount": 4.0}
    assert deliver([one], [payment]) == {1: ("inserted", None, "pending", None, 10.0)}
    assert deliver([two]) == {2: ("inserted", None, "pending", None, 6.0)}  # its payment came first
    moved = {**payment, "invoice_id": 1}
    assert deliver(payments=[moved]) == {1: ("updated", "pending", "pending", 10.0, 6.0), 2: ("updated", "pending", "pending", 6.0, 10.0)}
    assert deliver(payments=[moved]) == {}
    assert spark.read.parquet(f"{lake.gold}/invoice_financial").count() == 2


ONE, TWO = ({"invoice_id": i, "customer_id": 4, "total": 10.0, "status": "pending"} for i in (1, 2))
LINE = {"invoice_item_id": 5, "invoice_id": 1, "quantity": 1, "line_total": 10.0}
PAID = {"payment_id": 9, "invoice_id": 1, "amount": 4.0}


class Deliveries:
    """Applies deliveries and compares the mart with one built from the latest version of every row."""

    def __init__(self, spark, root):
        self.spark, self.lake, self.latest = spark, Lake(str(root)), {name: {} for name in DELIVERED}
        self.customers = silver_table("customers", spark.createDataFrame([{"customer_id": 4}], TABLES["customers"].schema))

    def _silver(self, rows):
        return {name: silver_table(name, self.spark.createDataFrame(rows.get(name, []), TABLES[name].schema)) for name in DELIVERED}

    def deliver(self, **rows):
        apply_delivery(self.spark, self.lake, self._silver(rows), self.customers).collect()
        for name, some in rows.items():
            self.latest[name].update({r[TABLES[name].key]: r for r in some})

    def assert_rebuilt(self):
        whole = self._silver({name: list(rows.values()) for name, rows in self.latest.items()})
        expected = invoice_financial(*[whole[name] for name in DELIVERED], self.customers).collect()
        assert sorted(self.spark.read.parquet(f"{self.lake.gold}/invoice_financial").collect()) == sorted(expected)


def test_a_row_that_moved_or_lost_its_invoice_counts_once(spark, tmp_path):
    d = Deliveries(spark, tmp_path)
    d.deliver(invoices=[ONE, TWO], invoice_items=[LINE], payments=[PAID])
    d.deliver(payments=[{**PAID, "invoice_id": 2}])
    d.assert_rebuilt()
    d.deliver(invoices=[{**ONE, "status": "overdue"}])  # only the invoice that the payment left long ago
    d.assert_rebuilt()
    d.deliver(payments=[{**PAID, "invoice_id": None}])
    d.assert_rebuilt()
    d.deliver(invoices=[{**TWO, "status": "paid"}])
    d.assert_rebuilt()


@pytest.mark.parametrize("writes, retry", [*[(n, True) for n in range(8)], (3, False), (4, False), (7, False)])
def test_a_run_stopped_after_any_write(spark, tmp_path, monkeypatch, writes, retry):
    """After a stop, the same delivery comes again, or another one; the mart equals a rebuild either way."""
    d = Deliveries(spark, tmp_path)
    d.deliver(invoices=[ONE], payments=[PAID])
    from pyspark.sql.readwriter import DataFrameWriter

    class Stopped(Exception):
        pass

    whole, done = DataFrameWriter.parquet, []

    def parquet(self, path, *args, **kwargs):
        if len(done) == writes:
            raise Stopped
        done.append(path)
        whole(self, path, *args, **kwargs)

    second = {"invoices": [TWO], "invoice_items": [LINE], "payments": [{**PAID, "amount": 6.0}]}
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    with pytest.raises(Stopped):
        d.deliver(**second)
    monkeypatch.undo()
    if retry:
        d.deliver(**second)
    else:
        if any("complete" in path for path in done):
            for name, rows in second.items():
                d.latest[name].update({r[TABLES[name].key]: r for r in rows})
        d.deliver(invoices=[{**ONE, "status": "paid"}])
    d.assert_rebuilt()
