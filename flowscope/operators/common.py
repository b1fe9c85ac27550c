"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction),
    so it is broadcast and the join adds no shuffle and no extra rows.
    """
    return df.join(F.broadcast(one_row), on=F.lit(True), how="inner")


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.when(denominator != 0, F.lit(100.0) * numerator / denominator)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator)
