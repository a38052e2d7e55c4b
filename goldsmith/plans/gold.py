"""Lazy access to the Silver tables and Gold marts of one source."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from goldsmith.plans import marts
from goldsmith.plans.silver import SilverSource, silver_from_raw


class GoldModel:
    """Builds each mart at most once per model, as a lazy plan.

    ``leads`` is optional: the lead mart needs a leads table, which is not
    part of the raw delivery.
    """

    def __init__(self, silver: SilverSource, leads: DataFrame | None = None):
        self.silver = silver
        self.leads = leads

    @staticmethod
    def from_raw(spark: SparkSession, raw_root: str, leads: DataFrame | None = None) -> "GoldModel":
        return GoldModel(silver_from_raw(spark, raw_root), leads)

    @cached_property
    def academic_performance(self) -> DataFrame:
        s = self.silver
        return marts.academic_performance(s["enrollments"], s["courses"], s["customers"], s["grades"])

    @cached_property
    def invoice_financial(self) -> DataFrame:
        s = self.silver
        return marts.invoice_financial(s["invoices"], s["invoice_items"], s["payments"], s["customers"])

    @cached_property
    def product_sales(self) -> DataFrame:
        s = self.silver
        return marts.product_sales(s["invoice_items"], s["invoices"], s["products"], s["customers"])

    @cached_property
    def subscription_portfolio(self) -> DataFrame:
        s = self.silver
        return marts.subscription_portfolio(s["subscriptions"], s["products"], s["customers"])

    @cached_property
    def crm_opportunity(self) -> DataFrame:
        s = self.silver
        return marts.crm_opportunity(s["opportunities"], s["activities"])

    @cached_property
    def crm_lead(self) -> DataFrame:
        if self.leads is None:
            raise ValueError("the lead mart needs a leads table")
        return marts.crm_lead(self.leads)

    @cached_property
    def student_360(self) -> DataFrame:
        s = self.silver
        return marts.student_360(
            s["students"], s["customers"], self.academic_performance, self.invoice_financial,
            self.subscription_portfolio,
        )

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``df`` as mart ``name`` from now on, for example a stored copy."""
        self.__dict__[name] = df
