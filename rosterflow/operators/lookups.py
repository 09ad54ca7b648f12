"""Lookup joins against dimension tables (dictionary, units, badges).

Dimension tables are broadcast only after a bounded count proves them small;
anything larger is left to a shuffle join, which adaptive execution may still
convert at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large. It runs anew each time, since tables grow.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows; otherwise return it
    unchanged so the join shuffles (and adaptive execution may still pick a
    broadcast at run time from measured sizes)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def distinct_units(units: DataFrame) -> DataFrame:
    """Unit rows once each: rows sharing a unit_code are copies, so a plain
    distinct (a hash aggregate) removes them."""
    return units.distinct()


def dictionary_slice(dictionary: DataFrame, domain: str, label_col: str = "label",
                     code_col: str = "code") -> DataFrame:
    """Label-to-code table of one dictionary domain."""
    return (dictionary.filter(F.col("domain") == domain)
            .select(F.col("label").alias(label_col), F.col("code").alias(code_col)))


def encode_label(df: DataFrame, dictionary: DataFrame, label_col: str, domain: str,
                 code_col: str, required: bool = False, broadcast: bool | None = None) -> DataFrame:
    """Add ``code_col``: the code of ``label_col`` in ``domain`` by exact match.

    Unknown labels give NULL, or drop the row when ``required``. (domain,
    label) is unique in the dictionary, so the join never multiplies rows.
    The slice is broadcast when the dictionary's size has been checked
    (``broadcast`` None checks it here).
    """
    if broadcast is None:
        broadcast = fits_broadcast(dictionary)
    lut_label = f"__label_{code_col}"
    lut = dictionary_slice(dictionary, domain, lut_label, code_col)
    if broadcast:
        lut = F.broadcast(lut)
    how = "inner" if required else "left"
    return df.join(lut, df[label_col] == lut[lut_label], how).drop(lut_label)


def encode_labels(df: DataFrame, dictionary: DataFrame, spec, required=()) -> DataFrame:
    """Apply ``encode_label`` for each (label_col, domain, code_col) in
    ``spec``; labels in ``required`` drop rows they cannot encode. The
    dictionary's size is checked once for all of them."""
    small = fits_broadcast(dictionary)
    for label_col, domain, code_col in spec:
        df = encode_label(df, dictionary, label_col, domain, code_col,
                          required=label_col in required, broadcast=small)
    return df


def same_drop(lookup: DataFrame) -> list[str]:
    """``drop_id`` where a lookup holds rows of several file drops, each for its own drop."""
    return ["drop_id"] if "drop_id" in lookup.columns else []


def badge_lookup(badges: DataFrame) -> DataFrame:
    """One badge per exact person_id: the greatest when a person has several.

    Aggregated before the join (partial aggregation map-side), so a person
    with many badge rows never multiplies the joined table.
    """
    return badges.groupBy("person_id", *same_drop(badges)).agg(F.max("badge").alias("badge"))


def with_badge(df: DataFrame, badges: DataFrame) -> DataFrame:
    """Left-join the badge of each row's person_id (NULL when none). The badge
    table grows with staff, so the join is left to Spark's size-based choice."""
    from rosterflow.operators.conform import lookup_join
    return lookup_join(df, badge_lookup(badges), ["person_id", *same_drop(badges)], ["badge"])


def with_unit(df: DataFrame, units: DataFrame, how: str = "inner",
              cols=("unit_code", "unit_short_name")) -> DataFrame:
    """Join units by exact unit_name; a name under two codes gives a row for each."""
    from rosterflow.operators.conform import lookup_join
    on = ["unit_name", *same_drop(units)]
    lut = units.select(*on, *cols).distinct()
    return lookup_join(df, lut, on, list(cols), how=how, broadcast=fits_broadcast(lut))
