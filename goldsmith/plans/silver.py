"""Silver: every Bronze row, with text times parsed and inverted ends repaired."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from goldsmith.operators.clean import coerce_times, repair_date_order
from goldsmith.sources.catalog import REPAIRS, TABLES
from goldsmith.sources.tables import RawSource


def silver_table(name: str, bronze: DataFrame) -> DataFrame:
    """Type one Bronze table. Tables without a rule pass through unchanged."""
    table = TABLES.get(name)
    if table is None:
        return bronze
    df = coerce_times(bronze, table.time_columns)
    rule = REPAIRS.get(name)
    if rule is not None:
        df = repair_date_order(df, rule.start_column, rule.end_column, rule.repair_flag)
    return df


class SilverSource:
    """Silver tables computed lazily from a source of Bronze (or raw) tables."""

    def __init__(self, bronze: Callable[[str], DataFrame]):
        self._bronze = bronze
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = silver_table(name, self._bronze(name))
        return self._frames[name]

    def bronze(self, name: str) -> DataFrame:
        return self._bronze(name)


def silver_from_raw(spark: SparkSession, raw_root: str) -> SilverSource:
    raw = RawSource(spark, raw_root)
    return SilverSource(raw.read)


def silver_subscriptions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Subscriptions with parsed dates and day-level repair of inverted ends."""
    return silver_from_raw(spark, raw_root)["subscriptions"]


def silver_opportunities(spark: SparkSession, raw_root: str) -> DataFrame:
    """Opportunities with parsed times and day-level repair of inverted closes."""
    return silver_from_raw(spark, raw_root)["opportunities"]
