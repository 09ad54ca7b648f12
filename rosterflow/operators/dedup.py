"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: of differing rows sharing it, the greatest when
    compared column by column in ``columns`` order (NULL lowest).

    A grouped ``max`` over a struct aggregates partially before the shuffle, so
    a key repeated a million times costs one row per map task, not one task.
    """
    columns = columns or df.columns
    # Rows compared have the same key, so it is not shuffled a second time with the values.
    values = [c for c in columns if c != key]
    if not values:
        return df.select(*columns).distinct()
    best = df.groupBy(key).agg(F.max(F.struct(*values)).alias("__best"))
    return best.select(*[F.col(c) if c == key else F.col("__best")[c].alias(c) for c in columns])


def latest_per_key(df: DataFrame, key: str, order_cols: list[str], columns: list[str],
                   insert_only: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_cols`` (then the
    greatest remaining columns, so ties resolve deterministically).

    The last of ``order_cols`` numbers the rows of one delivery, those before it order
    deliveries. ``insert_only`` columns keep the value that the first delivery of the key
    ended with, as if deliveries were merged one after another.
    """
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c) for c in columns])
    if not insert_only:
        best = df.groupBy(key).agg(F.max(packed).alias("__best"))
        return best.select(*[F.col("__best")[c].alias(c) for c in columns])
    first = F.struct(*order_cols[:-1], (-F.col(order_cols[-1])).alias("__last"), *insert_only)
    best = df.groupBy(key).agg(F.max(packed).alias("__best"), F.min(first).alias("__first"))
    return best.select(*[F.col("__first" if c in insert_only else "__best")[c].alias(c) for c in columns])
