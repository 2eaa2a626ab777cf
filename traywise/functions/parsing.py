"""Column expressions that read spreadsheet cell values.

Every rule here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per cell.

A decoded cell has exactly one of ``text`` (string), ``num`` (double;
booleans are 1/0) and ``ts`` (timestamp, for date cells).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it (the characters str.strip() removes):
# tab, line feed, vertical tab, form feed, carriage return, the four separator
# controls 0x1c-0x1f, space, next line, no-break space, and the Unicode spaces
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal: optional sign, digits with optional point and fraction or
# point and digits, optional exponent. Excludes nan, inf, 1_000, 1d, (12.5), 5%.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text dates written as month/day with one or two digits each.
MONTH_DAY = r"^([0-9]{1,2})/([0-9]{1,2})$"

# Report week and year in a file name, first match, any case.
WEEK_YEAR = r"(?i)Week\s*(\d{1,2})\s*[, -]?\s*(\d{4})"

# Year given to month/day text dates, which do not state one.
TEXT_DATE_YEAR = 2025


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space, Unicode white space included (no regular expression)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def _decimal_or_null(s: Column) -> Column:
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def currency_text(text: Column | str) -> Column:
    """Money text as a number: stripped, every ``,`` and ``$`` removed.

    ``'$1,840.20'`` is 1840.2 and ``' -35.0'`` is -35; ``''``, ``'-'``,
    ``'--'``, ``'n/a'``, ``'5%'`` and ``'(12.50)'`` are null.
    """
    return _decimal_or_null(F.regexp_replace(strip(text), "[,$]", ""))


def metric_text(text: Column | str) -> Column:
    """Report metric text as a number: ``,``, ``$`` and ``%`` dropped, not rescaled.

    ``'2.42%'`` is 2.42, ``'-$17.50'`` is -17.5, ``'#DIV/0!'`` is null.
    """
    return _decimal_or_null(strip(F.regexp_replace(col_(text), "[,$%]", "")))


def currency_value(text: Column | str = "text", num: Column | str = "num") -> Column:
    """A cell as money: numeric cells as they are, text by :func:`currency_text`."""
    return F.coalesce(col_(num), currency_text(text))


def metric_value(text: Column | str = "text", num: Column | str = "num") -> Column:
    """A cell as a report metric: numeric cells as they are, text by :func:`metric_text`."""
    return F.coalesce(col_(num), metric_text(text))


def is_month_day(text: Column | str) -> Column:
    """True for text that, stripped, is ``M/D`` with one or two digits each."""
    return F.coalesce(strip(text).rlike(MONTH_DAY), F.lit(False))


def month_day_date(text: Column | str, year: int = TEXT_DATE_YEAR) -> Column:
    """``M/D`` text as a date in ``year``; null for impossible days such as 2/29."""
    s = strip(text)
    month = F.regexp_extract(s, MONTH_DAY, 1)
    day = F.regexp_extract(s, MONTH_DAY, 2)
    iso = F.format_string("%04d-%02d-%02d", F.lit(year), month.cast("int"), day.cast("int"))
    return F.when(s.rlike(MONTH_DAY), F.try_to_date(iso, "yyyy-MM-dd"))


def is_date_like(text: Column | str = "text", ts: Column | str = "ts") -> Column:
    """A date cell, or ``M/D`` text (impossible days included)."""
    return col_(ts).isNotNull() | is_month_day(text)


def cell_date(text: Column | str = "text", ts: Column | str = "ts",
              year: int = TEXT_DATE_YEAR, allow_text: bool = True) -> Column:
    """A cell as a calendar date.

    Date cells keep their own date (time of day dropped). With ``allow_text``
    ``M/D`` text is read in ``year``; anything else is null.
    """
    from_ts = F.to_date(col_(ts))
    if not allow_text:
        return from_ts
    return F.coalesce(from_ts, month_day_date(text, year))


def label_is(text: Column | str, label: str, ignore_case: bool = True) -> Column:
    """True when the stripped text equals ``label`` (in any case by default)."""
    s = strip(text)
    if ignore_case:
        return F.coalesce(F.lower(s) == F.lit(label.lower()), F.lit(False))
    return F.coalesce(s == F.lit(label), F.lit(False))


def report_week(file: Column | str) -> Column:
    """Week number from a report file name (first ``Week N YYYY`` match), else null."""
    return F.regexp_extract(col_(file), WEEK_YEAR, 1).try_cast("int")


def report_year(file: Column | str) -> Column:
    """Year from a report file name (first ``Week N YYYY`` match), else null."""
    return F.regexp_extract(col_(file), WEEK_YEAR, 2).try_cast("int")
