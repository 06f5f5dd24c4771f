"""Cleaning of landed order lines.

The order matters: copies are dropped first, then dates are parsed, numeric gaps
are filled with medians taken over the de-duplicated rows, and finally text is
filled and trimmed.  Rows that differ only in padding or case survive
de-duplication, because the comparison happens before trimming.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.quantiles import column_statistics
from orderlens.functions.text import strip_whitespace
from orderlens.functions.timeparse import parse_timestamp_columns
from orderlens.sources.order_lines import LABEL_COLUMNS, LINE_VERSION_KEY, ORDER_LINE_COLUMNS

IMPUTED_COLUMNS = ("sales", "quantity", "profit")
DATE_COLUMNS = ("order_date", "ship_date")
#: The profile of a column in a table without rows.
NO_VALUES = {"n": 0, "nulls": 0, "median": None, "sum": None, "sumsq": None}


def drop_duplicate_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in every column (null equals null).

    When the caller knows a key that identifies copies, passing it makes the
    shuffle hash only the key; the kept row is the same because copies are equal.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Order lines with copies removed; corrections (another ingested_at) are kept."""
    return drop_duplicate_rows(lines, LINE_VERSION_KEY)


def drop_copies_by_line(lines: DataFrame) -> DataFrame:
    """As ``drop_duplicate_lines``, for jobs that need every column: whole lines are dealt by ``line_id`` before they are sorted.

    They are then sorted once, in small parts, and choosing a line's latest version needs no further shuffle.
    """
    return drop_duplicate_lines(lines.repartition("line_id"))


def parse_date_columns(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS, iso_days: bool = False) -> DataFrame:
    """Parse text time columns to ``timestamp_ntz``; unreadable text becomes null.  ``iso_days`` also takes bare ISO days.

    Columns that hold times already stay as they are.
    """
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    return parse_timestamp_columns(df, texts, iso_days) if texts else df


def column_profile(df: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS, moments: Sequence[str] = ()) -> dict[str, dict]:
    """Per column its n, nulls, median and, for ``moments``, sum and sumsq; see ``column_statistics``."""
    found = {r["column"]: r.asDict() for r in column_statistics(df, columns, moments=moments).collect()}
    return {c: found.get(c, NO_VALUES) for c in columns}


def median_fill_values(
    df: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS
) -> dict[str, float | None]:
    """Exact interpolated median of each column over all rows of ``df``."""
    return {c: p["median"] for c, p in column_profile(df, columns).items()}


def filled_moments(profile: dict, fill: float | None) -> tuple[float | None, float | None]:
    """Mean and sample deviation of a column after its nulls are filled with ``fill``.

    Derived exactly from the profile's sums: k filled nulls add k*fill and
    k*fill^2.  The deviation is None with fewer than two values.
    """
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        n, total, squares = profile["n"], profile["sum"] or Decimal(0), profile["sumsq"] or Decimal(0)
        if fill is not None and profile["nulls"]:
            f = Decimal(fill)
            n += profile["nulls"]
            total += profile["nulls"] * f
            squares += profile["nulls"] * f * f
        if n == 0:
            return None, None
        mean = total / n
        if n < 2:
            return float(mean), None
        var = (squares - total * total / n) / (n - 1)
        return float(mean), float(max(var, Decimal(0)).sqrt())


def risk_moments(profile: dict[str, dict]) -> tuple:
    """Mean and deviation of quantity and of sales, gaps filled with the medians, as risk scores need them."""
    return tuple(m for c in ("quantity", "sales") for m in filled_moments(profile[c], profile[c]["median"]))


@dataclass(frozen=True)
class CleanLines:
    """Clean lines plus the whole-table statistics that later features need."""

    lines: DataFrame
    fills: dict
    risk_stats: tuple


def clean_with_stats(deduped: DataFrame) -> CleanLines:
    """Clean lines, their medians, and the filled moments of quantity and sales."""
    profile = column_profile(deduped, IMPUTED_COLUMNS, moments=("quantity", "sales"))
    fills = {c: p["median"] for c, p in profile.items()}
    return CleanLines(clean_lines(deduped, fills), fills, risk_moments(profile))


def impute_medians(
    df: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS, fills: dict[str, float | None] | None = None
) -> DataFrame:
    """Fill nulls with the column median; the columns become double.

    A column with no value at all stays null.
    """
    fills = fills if fills is not None else median_fill_values(df, columns)
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(fills[c]).cast("double")) for c in columns}
    )


def fill_and_trim(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, fill: str = "Unknown") -> DataFrame:
    """Fill null text with ``fill``, then strip Unicode white space from both ends.

    A value of only white space becomes the empty string, not ``fill``.
    """
    return df.withColumns({c: strip_whitespace(F.coalesce(F.col(c), F.lit(fill))) for c in columns})


def clean_lines(deduped: DataFrame, fills: dict[str, float | None] | None = None) -> DataFrame:
    """De-duplicated order lines -> analysis-ready lines (dates parsed, gaps filled, text trimmed)."""
    parsed = parse_date_columns(deduped)
    imputed = impute_medians(parsed, IMPUTED_COLUMNS, fills)
    return fill_and_trim(imputed).select(*ORDER_LINE_COLUMNS)


def unfilled(deduped: DataFrame) -> DataFrame:
    """Clean lines whose numeric gaps stay open."""
    return clean_lines(deduped, dict.fromkeys(IMPUTED_COLUMNS))


NUMERIC_AUDIT_COLUMNS = (
    "line_id",
    "order_id",
    "line_number",
    "customer_id",
    "product_id",
    "sales",
    "quantity",
    "discount_rate",
    "profit",
)


def cleaning_audit(
    raw: DataFrame, deduped: DataFrame, numeric: Sequence[str] = NUMERIC_AUDIT_COLUMNS
) -> DataFrame:
    """What cleaning did, as ``(metric, column, value)`` rows.

    Table-wide rows (null column): rows_loaded, columns_loaded,
    duplicates_removed, rows_kept.  Per numeric column: nulls_filled (nulls after
    de-duplication) and median (over the de-duplicated rows).
    """
    spark = raw.sparkSession
    loaded = raw.count()
    profile = column_profile(deduped, numeric)
    kept = max(p["n"] + p["nulls"] for p in profile.values())
    rows = [
        ("rows_loaded", None, float(loaded)),
        ("columns_loaded", None, float(len(raw.columns))),
        ("duplicates_removed", None, float(loaded - kept)),
        ("rows_kept", None, float(kept)),
    ]
    for c in numeric:
        rows.append(("nulls_filled", c, float(profile[c]["nulls"])))
        rows.append(("median", c, profile[c]["median"]))
    return spark.createDataFrame(rows, "metric string, column string, value double")
