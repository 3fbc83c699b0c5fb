"""Scalar column expressions of the analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from budgetscope.config import PREFIX_DIVISOR


def code_prefix(code: Column | str) -> Column:
    """Two-digit group prefix of an item code: floor(code / 100000).

    ``floor`` rounds toward minus infinity like integer division in the
    method; SQL ``div`` would truncate negative codes instead.
    """
    return F.floor(F.col(code) / F.lit(PREFIX_DIVISOR)) if isinstance(code, str) \
        else F.floor(code / F.lit(PREFIX_DIVISOR))


def cents(amount: Column | str) -> Column:
    """An amount in whole cents, as a long.

    Amounts are two-decimal currency values.  Summing whole cents is exact
    and independent of the order in which partitions are combined, so
    totals and the thresholds compared with them do not change with the
    partitioning.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.round(col * F.lit(100.0)).cast("bigint")


def from_cents(total: Column | str) -> Column:
    """Cents back to currency, as a double (correctly rounded)."""
    col = F.col(total) if isinstance(total, str) else total
    return col.cast("double") / F.lit(100.0)


def exact_sum(amount: Column | str) -> Column:
    """Sum of non-null amounts, exact to the cent; 0 when there is none."""
    return from_cents(F.coalesce(F.sum(cents(amount)), F.lit(0)))


def log_spending(real: Column | str) -> Column:
    """ln(real + 1); null when real + 1 <= 0."""
    col = F.col(real) if isinstance(real, str) else real
    shifted = col + F.lit(1.0)
    return F.when(shifted > 0, F.log(shifted))


def guarded_share(part: Column, whole: Column) -> Column:
    """part / whole when whole > 0, otherwise 0 (null part stays null)."""
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def safe_ratio(part: Column, whole: Column) -> Column:
    """part / whole, null when whole is 0 or null."""
    return F.try_divide(part, whole)


def headcount_pct(flag: Column) -> Column:
    """Percentage (0-100) of rows where ``flag`` holds, as an aggregate."""
    return F.lit(100.0) * F.avg(flag.cast("double"))


def utc_date(timestamp: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))
