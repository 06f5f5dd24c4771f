"""Strict parsing of order and ship times typed as text.

Accepted shapes (the whole trimmed text must match one):

* ``M/d/yyyy H:mm``, ``M/d/yyyy H:mm:ss`` and ``M/d/yyyy`` -- month first, with
  or without leading zeros;
* ``yyyy-MM-dd HH:mm:ss`` -- ISO, month and day with or without a leading zero.

Anything else, and any impossible calendar value (month 31, 30 February,
hour 25, second 60), gives null.  Nothing is guessed: a bare ``12:30`` or a day-first
``31/12/2023 08:00`` is null.  The shape check is a regular expression and the
assembly ``try_make_timestamp_ntz``, both evaluated inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_whitespace

MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-5][0-9])?)?$"
ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"
#: A bare ISO day, read as midnight where a source is known to write such.
ISO_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
SEPARATORS = "[-/: ]"


def _assemble(trimmed: Column, parts: Column, iso_days: bool = False) -> Column:
    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).cast("int")

    def opt(i: int) -> Column:
        return F.coalesce(part(i), F.lit(0))

    month_first = F.try_make_timestamp_ntz(part(3), part(1), part(2), opt(4), opt(5), opt(6))
    iso = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return (
        F.when(trimmed.rlike(MONTH_FIRST), month_first)
        .when(trimmed.rlike(ISO), iso)
        .when(trimmed.rlike(ISO_DAY) & F.lit(iso_days), F.try_make_timestamp_ntz(part(1), part(2), part(3), *[F.lit(0)] * 3))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def parse_timestamp(c: Column) -> Column:
    """Parse text to ``timestamp_ntz`` in one expression; null when it matches no accepted shape."""
    s = strip_whitespace(c)
    return _assemble(s, F.split(s, SEPARATORS))


def parse_timestamp_columns(df: DataFrame, columns: Sequence[str], iso_days: bool = False) -> DataFrame:
    """Parse several text columns in place.

    The trimmed text and its parts are projected once per column before the
    shape checks, so they are not recomputed inside every branch.
    """
    helpers: dict[str, Column] = {}
    for c in columns:
        helpers[f"_s_{c}"] = strip_whitespace(F.col(c))
    staged = df.withColumns(helpers)
    staged = staged.withColumns({f"_p_{c}": F.split(F.col(f"_s_{c}"), SEPARATORS) for c in columns})
    parsed = staged.withColumns({c: _assemble(F.col(f"_s_{c}"), F.col(f"_p_{c}"), iso_days) for c in columns})
    return parsed.drop(*[f"_s_{c}" for c in columns], *[f"_p_{c}" for c in columns])
