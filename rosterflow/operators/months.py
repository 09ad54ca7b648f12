"""Month calendars and month-end interval counting.

A post is held over a half-open range of month numbers ``[first, stop)``.
Counting posts per key and month-end is done with +1/-1 deltas (see
``plans.staffing.appointment_events``), a grouped sum and a running sum per
key, then expanded only over the months where the count is positive. Work is proportional to the number of posts plus the number of
output rows, never posts times months, and the per-key window sees at most one
row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_index, month_text
from rosterflow.operators.lookups import bounded_broadcast


def month_calendar(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Gap-free calendar of ``yyyyMM`` months from ``first`` to ``last``."""
    lo = int(first[:4]) * 12 + int(first[4:6]) - 1
    hi = int(last[:4]) * 12 + int(last[4:6]) - 1
    return spark.range(lo, hi + 1, numPartitions=1).select(month_text(F.col("id")).alias("month"))


class Calendar:
    """A calendar table prepared for joins: month text, month number, bounds.

    The calendar may have gaps; only its months appear in results, but posts
    that start earlier still count toward them.
    """

    def __init__(self, calendar: DataFrame, month_col: str = "month"):
        months = (calendar.select(F.col(month_col).cast("string").alias("month"))
                  .filter(F.col("month").rlike(r"^\d{4}(0[1-9]|1[0-2])$"))
                  .distinct()
                  .withColumn("idx", month_index("month")))
        self.months = bounded_broadcast(months)
        bounds = months.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).first()
        self.lo = bounds["lo"]
        self.hi = bounds["hi"]

    @property
    def empty(self) -> bool:
        return self.lo is None


def expand_running(deltas: DataFrame, cal: Calendar, keys: list[str], out: str,
                   carry: list[str] | None = None) -> DataFrame:
    """Running sum of ``d`` per key over month numbers, expanded to the calendar
    months where it is positive. ``carry`` columns are kept only on the month
    of their own delta row (0 elsewhere)."""
    carry = carry or []
    w = Window.partitionBy(*keys).orderBy("idx")
    seg = (deltas
           .withColumn("running", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("next_idx", F.lead("idx").over(w))
           .filter(F.col("running") > 0))
    last = F.least(F.coalesce(F.col("next_idx") - 1, F.lit(cal.hi)), F.lit(cal.hi))
    expanded = seg.select(*keys, "running", "idx", *carry,
                          F.explode(F.sequence(F.col("idx"), last)).alias("m"))
    carried = [F.when(F.col("m") == F.col("idx"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
               for c in carry]
    expanded = expanded.select(*keys, F.col("m").alias("idx"),
                               F.col("running").cast("bigint").alias(out), *carried)
    return (expanded.join(cal.months, "idx")
            .select("month", *keys, out, *carry))
