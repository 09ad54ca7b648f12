"""Running numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.session import store


def numbered(rows: DataFrame, keys: list[str], order: list[str], first: str | None = None,
             blocks: int = 256, about: DataFrame | None = None) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each group of ``keys`` (which hold no nulls).

    Rows are numbered by the integer column ``first``, if given, and from there by
    blocks that a hash of ``order`` fills evenly. Only a block is ever sorted in one
    task; the counts of the blocks before it give its first number. The numbers
    depend on the rows alone, so a task that runs again numbers them alike. Columns of
    ``about``, one row per group, reach the rows by way of the blocks, so that rows
    never meet in one task by their group.
    """
    rows = (rows.withColumn("__first", F.col(first) if first else F.lit(0))
            .withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks))))
    block = [*keys, "__first", "__block"]
    before = Window.partitionBy(*keys).orderBy("__first", "__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*block).agg(F.count(F.lit(1)).alias("__n"))
              .select(*block, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    if about is not None:
        starts = starts.join(about, keys)
    inside = F.row_number().over(Window.partitionBy(*block).orderBy(*order)) - 1
    return (rows.withColumn("__inside", inside).join(starts, block)
            .withColumn("number", F.col("__start") + F.col("__inside"))
            .drop("__first", "__block", "__start", "__inside"))


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``number``: the place of each row among all rows in the given order, from 0.

    Nulls come first. Ranges of the order are sorted side by side, and the counts of the
    ranges before it give a range its first number. Rows that are equal in all of ``order``
    stand in any order. The rows are written once, since a range must not change afterwards.
    """
    placed = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__id", F.monotonically_increasing_id()), "in-order")
    # The number of the task is in the upper bits.
    part, inside = F.shiftright("__id", 33), F.col("__id").bitwiseAND(2**33 - 1)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))  # a row per task
              .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    return (placed.join(F.broadcast(starts), part == F.col("__part"))
            .withColumn("number", F.col("__start") + inside).drop("__id", "__part", "__start"))
