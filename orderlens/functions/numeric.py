"""Rounding and summation helpers.

Two rounding rules are in use.  Report queries round half away from zero; model
and KPI figures round half to even.  Both scale, round to an integer and scale
back, which gives the same digits as a decimal engine would on the printed
value.  Adding 0.0 turns a negative zero into zero.

Money and scores are summed as decimals: the sum is then exact and does not
depend on the order in which partitions are added, so reruns and engines agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even (banker's rounding) to ``places`` decimals."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum as a double; null when every input is null."""
    return F.sum(_col(c).cast(SUM_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values from an exact sum; null when there are none."""
    return exact_sum(c) / F.count(_col(c))
