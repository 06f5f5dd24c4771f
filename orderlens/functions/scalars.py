"""Whole-table figures used inside row expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def scalar_columns(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row aggregate as a scalar subquery.

    Spark runs the aggregate once (sibling scalars over one aggregate are
    merged) and substitutes the values into the outer plan, so no row of the
    outer input is joined or moved.
    """
    return {c: one_row.select(c).scalar() for c in one_row.columns}
