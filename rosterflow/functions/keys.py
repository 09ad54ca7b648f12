"""Deterministic row keys and audit columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Character.isWhitespace, so tabs and ideographic spaces count as blank.
BLANK_PATTERN = r"^\p{javaWhitespace}*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def row_key(*cols) -> Column:
    """Upper-case hex SHA-1 of the fields joined with no separator (UTF-8).

    NULL fields count as empty; the key is NULL when every field is blank.
    """
    cs = [_col(c) for c in cols]
    all_blank = F.lit(True)
    for c in cs:
        all_blank = all_blank & is_blank(c)
    joined = F.concat_ws("", *[F.coalesce(c, F.lit("")) for c in cs])
    return F.when(~all_blank, F.upper(F.sha1(joined.cast("binary"))))


def audit_text(run_ts: datetime | str | Column) -> Column:
    """A run timestamp as audit text ``yyyy/MM/dd HH:mm:ss``; one constant per run.

    ``run_ts`` is a ``datetime`` or ISO text (``2026-06-30 08:00:00``), or a timestamp
    column where one run loads rows of several times.
    """
    if isinstance(run_ts, Column):
        return F.date_format(run_ts, "yyyy/MM/dd HH:mm:ss")
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts)
    return F.lit(run_ts.strftime("%Y/%m/%d %H:%M:%S"))
