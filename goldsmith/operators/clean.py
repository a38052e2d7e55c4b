"""Cleaning operators: type text times and repair inverted date pairs.

Bad values are never dropped: unparseable text becomes null and an inverted
end is nulled with a quality flag, so every source row survives.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldsmith.functions.expr import parse_time, quoted


def coerce_times(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed text time columns in place; unparseable text becomes null."""
    return df.withColumns({c: parse_time(c) for c in columns})


def repair_date_order(df: DataFrame, start: str, end: str, flag_column: str) -> DataFrame:
    """Null an end that falls on an earlier calendar day than its start.

    The flag is true when either value is null or the end day is on or after
    the start day. Only days are compared, so an end earlier on the same day
    is kept and flagged valid.
    """
    s, e = quoted(start), quoted(end)
    valid = f"({s} IS NULL OR {e} IS NULL OR to_date({e}) >= to_date({s}))"
    # Both expressions read the input row, so the end is tested before it is nulled.
    return df.withColumns({
        flag_column: F.expr(valid),
        end: F.expr(f"CASE WHEN {valid} THEN {e} END"),
    })
