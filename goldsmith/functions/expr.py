"""Column helpers shared by every layer.

All helpers build JVM-side expressions, so they stay inside whole-stage
codegen. None of them collects data or calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text time is valid when it reads YYYY-MM-DD, optionally followed by one
# space or a 'T' and HH:MM:SS, and names a real calendar date and time.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"

# Money and weights are summed exactly: each double is first taken at six
# decimal places, so sums do not depend on partitioning or row order.
EXACT_TYPE = "decimal(28,6)"

MICROS_PER_DAY = 86_400_000_000

# Helpers given column names build one SQL expression: a single call into the
# JVM instead of one per operator, which keeps planning fast for wide reports.


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def parse_time(c: Column | str) -> Column:
    """Text time to a zone-less timestamp; anything else becomes null.

    The shape is checked first so that row order or locale never changes
    the result; the cast then rejects impossible dates such as 2023-02-30.
    """
    if isinstance(c, str):
        return F.expr(_parse_sql(c))
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def _parse_sql(name: str) -> str:
    q = quoted(name)
    pattern = TIME_TEXT_PATTERN.replace("\\", "\\\\")
    return f"CASE WHEN {q} RLIKE '{pattern}' THEN try_cast({q} AS TIMESTAMP_NTZ) END"


def unparseable(c: Column | str) -> Column:
    """True for a non-null text that does not parse (empty text included)."""
    if isinstance(c, str):
        return F.expr(f"{quoted(c)} IS NOT NULL AND ({_parse_sql(c)}) IS NULL")
    return c.isNotNull() & parse_time(c).isNull()


def round2(c: Column | str) -> Column:
    """Round to cents: halves to even on the double times 100.

    Adding 0.0 turns a negative zero into a positive one.
    """
    if isinstance(c, str):
        return F.expr(f"rint(CAST({quoted(c)} AS DOUBLE) * 100) / 100 + 0.0")
    return F.rint(c.cast("double") * 100) / 100 + F.lit(0.0)


def exact(c: Column | str) -> Column:
    """A double taken at six decimal places, for exact arithmetic."""
    return col_of(c).cast(EXACT_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of the non-null values, as a double; null when none."""
    return F.sum(exact(c)).cast("double")


def exact_sum0(c: Column | str) -> Column:
    """Exact sum of the non-null values, as a double; 0 when none."""
    if isinstance(c, str):
        return F.expr(f"coalesce(CAST(sum(CAST({quoted(c)} AS {EXACT_TYPE})) AS DOUBLE), 0.0)")
    return F.coalesce(exact_sum(c), F.lit(0.0))


def flag(predicate: Column) -> Column:
    """A predicate whose null result counts as false. Apply before any negation."""
    return F.coalesce(predicate, F.lit(False))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double")),
        F.lit(0.0),
    )


def count_true(c: Column | str) -> Column:
    """Number of rows where the boolean is true (null counts as false)."""
    if isinstance(c, str):
        return F.expr(f"count_if(coalesce({quoted(c)}, false))")
    return F.count_if(flag(c))


def count_where(condition: str) -> Column:
    """Number of rows where an SQL condition holds (null counts as false)."""
    return F.expr(f"count_if(coalesce({condition}, false))")


def rows() -> Column:
    """Number of rows."""
    return F.expr("count(1)")


def share_where(condition: str) -> Column:
    """Fraction of rows where an SQL condition holds; 0 without rows."""
    return F.expr(f"coalesce(try_divide(CAST(count_if(coalesce({condition}, false)) AS DOUBLE), count(1)), 0.0)")


def clamp_at_zero(c: Column | str) -> Column:
    """max(x, 0) that keeps null, unlike greatest()."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c) + F.lit(0.0)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from start to end in whole days, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("bigint")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space, last name; null when either part is null."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))
