"""Table-level conforming steps: each adds or rewrites columns of a whole
DataFrame with built-in expressions (no per-row Python)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.dates import padded_date
from rosterflow.functions.keys import audit_text, row_key
from rosterflow.functions.text import name_initials, recode, yes_no_flag


def add_row_key(df: DataFrame, cols: list[str], out: str = "row_key") -> DataFrame:
    """Upper-case SHA-1 of the fields joined with no separator; NULL when all
    are blank."""
    return df.withColumn(out, row_key(*cols))


def add_name_initials(df: DataFrame, col: str = "name", out: str = "name_initials",
                      overrides: dict[str, str] | None = None) -> DataFrame:
    """Pinyin-initial search key of a name column."""
    return df.withColumn(out, name_initials(col, overrides))


def recode_flags(df: DataFrame, cols: list[str]) -> DataFrame:
    """Yes/no text to '1' (exactly 是) or '2' (anything else)."""
    for c in cols:
        df = df.withColumn(c, yes_no_flag(c))
    return df


def recode_values(df: DataFrame, col: str, mapping: dict[str, str], default: str | None = "",
                  out: str | None = None) -> DataFrame:
    """Literal recode of exact values; other values get ``default``."""
    return df.withColumn(out or col, recode(col, mapping, default))


def add_resource_path(df: DataFrame, col: str, template: str, out: str) -> DataFrame:
    """A path built from a column with a ``%s`` template."""
    return df.withColumn(out, F.format_string(template, F.col(col)))


def add_audit_times(df: DataFrame, run_ts: datetime | str, updated: bool = True) -> DataFrame:
    """``created_at`` (and ``updated_at``) as the run's time text; one value per run."""
    ts = audit_text(run_ts)
    df = df.withColumn("created_at", ts)
    return df.withColumn("updated_at", ts) if updated else df


def add_month_key(df: DataFrame, col: str, out: str) -> DataFrame:
    """``yyyyMM`` of an 8-, 6- or 4-digit date text (a bare year is January);
    NULL for anything else."""
    return df.withColumn(out, F.substring(padded_date(col), 1, 6))


def explode_entries(df: DataFrame, col: str, sep: str = "|", out: str = "entry",
                    position: str | None = None) -> DataFrame:
    """One row per ``sep``-separated entry: trailing empty entries go, inner
    ones stay, an empty or NULL field gives one empty entry. With ``position``
    the entry number (from 1) is kept too."""
    import re
    s = F.coalesce(F.col(col), F.lit(""))
    parts = F.split(F.regexp_replace(s, re.escape(sep) + "+$", ""), re.escape(sep), -1)
    others = [c for c in df.columns if c != col]
    if position:
        return (df.select(*others, F.posexplode(parts).alias("__pos", out))
                .withColumn(position, (F.col("__pos") + 1).cast("int")).drop("__pos"))
    return df.select(*others, F.explode(parts).alias(out))


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str], cols: list[str],
                lookup_on: str | list[str] | None = None, how: str = "left",
                broadcast: bool = False) -> DataFrame:
    """Join ``cols`` of ``lookup`` onto ``df`` by equal keys (left by default);
    a key present several times in the lookup gives a row for each. Set
    ``broadcast`` only for a lookup whose size has been checked."""
    on = [on] if isinstance(on, str) else list(on)
    lookup_on = on if lookup_on is None else ([lookup_on] if isinstance(lookup_on, str) else list(lookup_on))
    renamed = [f"__lk_{i}" for i in range(len(on))]
    lk = lookup.select(*[F.col(k).alias(r) for k, r in zip(lookup_on, renamed)], *cols)
    if broadcast:
        lk = F.broadcast(lk)
    cond = None
    for left, right in zip(on, renamed):
        c = df[left] == lk[right]
        cond = c if cond is None else cond & c
    return df.join(lk, cond, how).drop(*renamed)
