"""DuckDB spellings of the cell-reading rules, used to state queries in SQL.

These mirror :mod:`traywise.functions.parsing` so that a query's SQL form
can be run by DuckDB over the same Parquet tables and compared with the
Spark result.
"""

from __future__ import annotations

# Outer white space as Python's str.strip() sees it.
_SPACE = r"[\s\p{Z}\x{0b}\x{85}\x{1c}-\x{1f}]"

# A plain decimal: optional sign, digits with optional point and fraction or
# point and digits, optional exponent.
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def decimal_or_null(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_DECIMAL}') THEN TRY_CAST({x} AS DOUBLE) END)"


def currency(text: str = "text", num: str = "num") -> str:
    cleaned = f"regexp_replace({strip(text)}, '[,$]', '', 'g')"
    return f"coalesce({num}, {decimal_or_null(cleaned)})"


def metric(text: str = "text", num: str = "num") -> str:
    cleaned = strip(f"regexp_replace({text}, '[,$%]', '', 'g')")
    return f"coalesce({num}, {decimal_or_null(cleaned)})"


def is_month_day(text: str = "text") -> str:
    return f"coalesce(regexp_full_match({strip(text)}, '[0-9]{{1,2}}/[0-9]{{1,2}}'), false)"


def month_day_date(text: str = "text", year: int = 2025) -> str:
    s = strip(text)
    m = f"TRY_CAST(regexp_extract({s}, '^([0-9]{{1,2}})/([0-9]{{1,2}})$', 1) AS INTEGER)"
    d = f"TRY_CAST(regexp_extract({s}, '^([0-9]{{1,2}})/([0-9]{{1,2}})$', 2) AS INTEGER)"
    return (f"(CASE WHEN {is_month_day(text)} THEN "
            f"TRY_CAST(printf('%04d-%02d-%02d', {year}, {m}, {d}) AS DATE) END)")


def cell_date(text: str = "text", ts: str = "ts", year: int = 2025) -> str:
    return f"coalesce(CAST({ts} AS DATE), {month_day_date(text, year)})"


def is_date_like(text: str = "text", ts: str = "ts") -> str:
    return f"({ts} IS NOT NULL OR {is_month_day(text)})"


def label_is(text: str, label: str, ignore_case: bool = True) -> str:
    if ignore_case:
        return f"coalesce(lower({strip(text)}) = '{label.lower()}', false)"
    return f"coalesce({strip(text)} = '{label}', false)"


_WEEK_YEAR = r"(?i)Week\s*(\d{1,2})\s*[, -]?\s*(\d{4})"


def report_week(file: str = "file") -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({file}, '{_WEEK_YEAR}', 1), '') AS INTEGER)"


def report_year(file: str = "file") -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({file}, '{_WEEK_YEAR}', 2), '') AS INTEGER)"


def week_index(date: str = "date", anchor: str = "2025-01-01") -> str:
    return f"CAST(floor(datediff('day', DATE '{anchor}', {date}) / 7.0) + 1 AS INTEGER)"


def in_horizon(date: str = "date", anchor: str = "2025-01-01", end: str = "2025-10-08") -> str:
    return f"({date} >= DATE '{anchor}' AND {date} < DATE '{end}')"
