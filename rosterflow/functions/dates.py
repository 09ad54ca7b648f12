"""Partial-date text handling: the extracts hold dates as ``yyyyMMdd``,
``yyyyMM`` or ``yyyy`` text (and stray other shapes), compared as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DIGITS_8_6_4 = r"^(\d{8}|\d{6}|\d{4})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_date(c) -> Column:
    """8- or 6-digit text unchanged, 4-digit text padded with ``01``; NULL for
    anything else (blank included)."""
    c = _col(c)
    return (F.when(c.rlike(r"^\d{4}$"), F.concat(c, F.lit("01")))
            .when(c.rlike(r"^(\d{8}|\d{6})$"), c))


def pad_date(c, width: int = 6) -> Column:
    """Pad date text that is already known to be 4, 6 or 8 digits: 4 digits
    get ``01`` (``0101`` when ``width`` is 8), 6 digits get ``01`` when
    ``width`` is 8. Cheap string operations only, so it can be referenced many
    times without repeating a regular expression."""
    c = _col(c)
    n = F.length(c)
    if width == 6:
        return F.concat(c, F.when(n == 4, F.lit("01")).otherwise(F.lit("")))
    return F.concat(c, F.when(n == 4, F.lit("0101")).when(n == 6, F.lit("01")).otherwise(F.lit("")))


def padded_date8(c) -> Column:
    """Like ``padded_date`` but always eight characters: 6 digits get ``01``,
    4 digits get ``0101``."""
    c = _col(c)
    return (F.when(c.rlike(r"^\d{4}$"), F.concat(c, F.lit("0101")))
            .when(c.rlike(r"^\d{6}$"), F.concat(c, F.lit("01")))
            .when(c.rlike(r"^\d{8}$"), c))


def date_readable(c) -> Column:
    """True when the text is an 8-, 6- or 4-digit date."""
    return F.coalesce(_col(c).rlike(DIGITS_8_6_4), F.lit(False))


def month_index(month_text) -> Column:
    """``yyyyMM`` text to a month number (year * 12 + month - 1)."""
    m = _col(month_text)
    return (F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 5, 2).cast("int") - 1)


def month_text(index) -> Column:
    """Month number back to ``yyyyMM`` text."""
    i = _col(index)
    return F.concat(F.lpad(F.floor(i / 12).cast("string"), 4, "0"),
                    F.lpad(((i % 12) + 1).cast("string"), 2, "0"))


def real_month_index(padded) -> Column:
    """Month number of a padded date whose month is 01..12, else NULL."""
    p = _col(padded)
    mm = F.substring(p, 5, 2).cast("int")
    return F.when((mm >= 1) & (mm <= 12), month_index(p))


def first_month_before(padded, day: str = "31") -> Column:
    """First real month ``m`` with ``padded < m || day`` (text comparison).

    For a start date this is the first month-end at which a post is held: a
    start on the 31st counts from the next month. Months 00 and 13..99 are
    ordered as text would order them.
    """
    p = _col(padded)
    year = F.substring(p, 1, 4).cast("int")
    mm = F.substring(p, 5, 2).cast("int")
    dd = F.substring(p, 7, 2)
    bump = F.when((F.length(p) == 8) & (dd >= F.lit(day)), 1).otherwise(0)
    return (F.when(mm == 0, year * 12)
            .when(mm > 12, (year + 1) * 12)
            .otherwise(year * 12 + mm - 1 + bump))


def first_month_not_before(padded, day: str = "31") -> Column:
    """First real month ``m`` with ``m || day >= padded`` (text comparison).

    For an end date this is the first month-end at which a post is no longer
    held: the post counts only at month-ends strictly before its end.
    """
    p = _col(padded)
    year = F.substring(p, 1, 4).cast("int")
    mm = F.substring(p, 5, 2).cast("int")
    dd = F.substring(p, 7, 2)
    bump = F.when((F.length(p) == 8) & (dd > F.lit(day)), 1).otherwise(0)
    return (F.when(mm == 0, year * 12)
            .when(mm > 12, (year + 1) * 12)
            .otherwise(year * 12 + mm - 1 + bump))


def valid_calendar_date(c) -> Column:
    """``yyyyMMdd`` text that is a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))
