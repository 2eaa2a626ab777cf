"""Analysis calendar: the horizon filter and 7-day week buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANCHOR = "2025-01-01"
"""First day of the analysis horizon (a Wednesday)."""

WEEKS = 40
"""Length of the analysis horizon in weeks (280 days)."""


def horizon_end(anchor: str = ANCHOR, weeks: int = WEEKS) -> str:
    """First day after the horizon, as ISO text."""
    return (dt.date.fromisoformat(anchor) + dt.timedelta(days=7 * weeks)).isoformat()


def horizon_filter(df: DataFrame, anchor: str = ANCHOR, weeks: int = WEEKS,
                   date_col: str = "date") -> DataFrame:
    """Rows with ``anchor <= date < anchor + 7 * weeks``.

    The bounds are date literals on the stored column, so the filter reaches
    the Parquet scan as a pushed predicate.
    """
    c = F.col(date_col)
    return df.filter((c >= F.lit(anchor).cast("date")) & (c < F.lit(horizon_end(anchor, weeks)).cast("date")))


def week_index(date_col: Column | str = "date", anchor: str = ANCHOR) -> Column:
    """1-based 7-day bucket counted from ``anchor``; not ISO weeks."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.floor(F.datediff(c, F.lit(anchor).cast("date")) / F.lit(7)) + 1).cast("int")


def day_of_week(date_col: Column | str = "date") -> Column:
    """Weekday, Monday 0 to Sunday 6."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.weekday(c).cast("int")
