"""Monthly staffing report: headcount, arrivals and departures per unit.

Rules (dates are text, compared as text):

* A date is 8 digits ``yyyyMMdd``, 6 digits ``yyyyMM`` or 4 digits ``yyyy``
  (padded with ``01`` to six). Any other non-blank start or end, or a blank
  start, excludes the appointment from every count.
* Units are matched by exact ``unit_name``; unknown names are dropped and a
  name listed under two unit codes counts under each.
* With ``B = month || '31'``, a post counts toward headcount when its status is
  exactly serving and ``start < B``, or exactly ended and ``start < B < end``
  (a blank end never counts). So a start on the 31st enters headcount the next
  month, and an ended post is not counted in its end month.
* Arrivals count appointments whose start month is the month, departures those
  whose non-blank end month is the month, whatever their status.
* Counts are of rows, repeats included; a report row exists only where the
  headcount is positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import (date_readable, first_month_before, first_month_not_before,
                                        pad_date, padded_date, real_month_index)
from rosterflow.functions.keys import is_blank, row_key
from rosterflow.operators.lookups import bounded_broadcast, with_unit
from rosterflow.operators.months import Calendar, expand_running

SERVING = "在任"  # status text of a post currently held
ENDED = "已免"    # status text of a post that has been ended

REPORT_COLUMNS = ["row_key", "month", "unit_code", "unit_short_name",
                  "headcount", "arrivals", "departures"]


def dated_appointments(appointments: DataFrame, units: DataFrame) -> DataFrame:
    """Appointments with a known unit and readable dates.

    Adds ``unit_code``, ``start_key`` (padded start) and ``end_key`` (padded
    end, NULL when the end is blank).
    """
    # Filter on the raw text first (one pattern test per field), then pad with
    # cheap string operations, so later references never repeat the patterns.
    end_blank = is_blank("end_date")
    readable = date_readable("start_date") & (end_blank | date_readable("end_date"))
    a = appointments.filter(readable).withColumn("end_blank", end_blank)
    a = with_unit(a, units, "inner", cols=("unit_code",))
    return (a.withColumn("start_key", pad_date("start_date"))
            .withColumn("end_key", F.when(~F.col("end_blank"), pad_date("end_date")))
            .drop("end_blank"))


def rejected_appointments(appointments: DataFrame) -> DataFrame:
    """Appointments whose dates cannot be read, with the reason (the quarantine)."""
    start_bad = padded_date("start_date").isNull()
    end_bad = ~is_blank("end_date") & padded_date("end_date").isNull()
    return (appointments
            .withColumn("reason", F.when(is_blank("start_date"), F.lit("blank start"))
                        .when(start_bad, F.lit("unreadable start"))
                        .when(end_bad, F.lit("unreadable end")))
            .filter(F.col("reason").isNotNull()))


def held_spans(dated: DataFrame) -> DataFrame:
    """Add the month range ``[first_idx, stop_idx)`` over which each post is held
    at month-end (``stop_idx`` NULL when open); drop posts never held."""
    status = F.col("status")
    first = first_month_before("start_key")
    stop = first_month_not_before("end_key")
    spans = (dated.withColumn("first_idx", first)
             .withColumn("stop_idx", F.when(status == ENDED, stop)))
    held = ((status == SERVING)
            | ((status == ENDED) & F.col("stop_idx").isNotNull()
               & (F.col("stop_idx") > F.col("first_idx"))))
    return spans.filter(held)


def monthly_headcount(appointments: DataFrame, units: DataFrame, calendar: DataFrame,
                      by: list[str] | None = None) -> DataFrame:
    """Posts held at each calendar month-end per unit (and ``by`` columns)."""
    cal = as_calendar(calendar)
    keys = ["unit_code", *(by or [])]
    dated = dated_appointments(appointments, units)
    if cal.empty:
        return dated.sparkSession.createDataFrame(
            [], ", ".join(["month string"] + [f"{k} string" for k in keys] + ["headcount bigint"]))
    events = appointment_events(dated, cal, keys, moves=False)
    return expand_running(events, cal, keys, "headcount")


def _month_counts(dated: DataFrame, key_col: str, cal: Calendar, out: str) -> DataFrame:
    months = F.substring(F.col(key_col), 1, 6)
    counted = (dated.filter(F.col(key_col).isNotNull())
               .groupBy(months.alias("month"), "unit_code").agg(F.count(F.lit(1)).alias(out)))
    return counted.join(cal.months.select("month"), "month")


def monthly_arrivals(appointments: DataFrame, units: DataFrame, calendar: DataFrame) -> DataFrame:
    """Appointments starting in each calendar month per unit, any status."""
    cal = Calendar(calendar)
    return _month_counts(dated_appointments(appointments, units), "start_key", cal, "arrivals")


def monthly_departures(appointments: DataFrame, units: DataFrame, calendar: DataFrame) -> DataFrame:
    """Appointments with a non-blank end in each calendar month per unit, any status."""
    cal = Calendar(calendar)
    return _month_counts(dated_appointments(appointments, units), "end_key", cal, "departures")


def active_months(appointments: DataFrame, units: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per appointment and calendar month-end at which it is held.

    The output is inherently posts times months; each post expands only over
    its own clamped range, so no appointments-by-calendar product is formed.
    """
    cal = Calendar(calendar)
    spans = held_spans(dated_appointments(appointments, units))
    if cal.empty:
        return spans.select("person_id", "unit_code", "title", "start_date", "end_date",
                            "status", F.lit(None).cast("string").alias("month")).limit(0)
    s = spans.filter((F.col("stop_idx").isNull() | (F.col("stop_idx") > F.lit(cal.lo)))
                     & (F.col("first_idx") <= F.lit(cal.hi)))
    last = F.least(F.coalesce(F.col("stop_idx") - 1, F.lit(cal.hi)), F.lit(cal.hi))
    rows = s.select("person_id", "unit_code", "title", "start_date", "end_date", "status",
                    F.explode(F.sequence(F.greatest(F.col("first_idx"), F.lit(cal.lo)), last)).alias("idx"))
    return (rows.join(cal.months, "idx")
            .select("person_id", "unit_code", "title", "start_date", "end_date", "status", "month"))


def appointment_events(dated: DataFrame, cal: Calendar, keys: list[str] | None = None,
                       moves: bool = True) -> DataFrame:
    """Per (keys, month number) in the calendar range: the net change of
    headcount ``d`` and, with ``moves``, the ``arrivals`` and ``departures``
    counts. ``keys`` defaults to the unit code.

    Every appointment emits its headcount deltas and its arrival and departure
    months as events, summed per (unit, month) with partial aggregation. The
    result is additive: events of new appointments can be summed into it.
    """
    keys = keys or ["unit_code"]
    status = F.col("status")
    # Month numbers are computed once here and only referenced below.
    base = dated.select(
        *keys, "status",
        first_month_before("start_key").alias("first"),
        F.when(status == ENDED, first_month_not_before("end_key")).alias("stop"),
        real_month_index("start_key").alias("arr"),
        real_month_index("end_key").alias("dep"))
    first, stop = F.col("first"), F.col("stop")
    held = ((status == SERVING)
            | ((status == ENDED) & stop.isNotNull() & (stop > first)))
    overlaps = held & (stop.isNull() | (stop > F.lit(cal.lo))) & (first <= F.lit(cal.hi))
    h_first = F.when(overlaps, F.greatest(first, F.lit(cal.lo)))
    h_stop = F.when(overlaps, stop)

    def ev(idx, dh, da, dd):
        return F.struct(idx.alias("idx"), F.lit(dh).alias("dh"), F.lit(da).alias("da"), F.lit(dd).alias("dd"))

    kinds = [ev(h_first, 1, 0, 0), ev(h_stop, -1, 0, 0)]
    if moves:
        kinds += [ev(F.col("arr"), 0, 1, 0), ev(F.col("dep"), 0, 0, 1)]
    events = (base.select(*keys, F.explode(F.array(*kinds)).alias("e"))
              .select(*keys, "e.*")
              .filter(F.col("idx").between(cal.lo, cal.hi)))
    sums = [F.sum("dh").alias("d")]
    if moves:
        sums += [F.sum("da").alias("arrivals"), F.sum("dd").alias("departures")]
    return events.groupBy(*keys, "idx").agg(*sums)


def measures_from_events(events: DataFrame, cal: Calendar) -> DataFrame:
    """Headcount (running sum of ``d``), arrivals and departures per calendar
    month and unit, for months with a positive headcount."""
    return expand_running(events, cal, ["unit_code"], "headcount", carry=["arrivals", "departures"])


def as_calendar(calendar) -> Calendar:
    """A prepared ``Calendar`` from a calendar DataFrame (or one already prepared)."""
    return calendar if isinstance(calendar, Calendar) else Calendar(calendar)


def report_measures(appointments: DataFrame, units: DataFrame, calendar) -> DataFrame:
    """Headcount, arrivals and departures per calendar month and unit, from one
    scan and one aggregation of the appointments."""
    cal = as_calendar(calendar)
    dated = dated_appointments(appointments, units)
    if cal.empty:
        return dated.sparkSession.createDataFrame(
            [], "month string, unit_code string, headcount bigint, arrivals bigint, departures bigint")
    return measures_from_events(appointment_events(dated, cal), cal)


def report_rows(measures: DataFrame, units: DataFrame) -> DataFrame:
    """Report rows: measures with the unit's short name and the row key."""
    names = bounded_broadcast(units.select("unit_code", "unit_short_name").distinct())
    return (measures.join(names, "unit_code", "left")
            .withColumn("row_key", row_key("month", "unit_code"))
            .select(*REPORT_COLUMNS))


def staffing_report(appointments: DataFrame, units: DataFrame, calendar) -> DataFrame:
    """The monthly staffing report keyed by SHA-1 of month and unit code."""
    return report_rows(report_measures(appointments, units, calendar), units)


def restatements(base: DataFrame, drops: DataFrame, order: DataFrame, units: DataFrame, calendar) -> DataFrame:
    """What each drop changes in the report, with the counts before and after it.

    ``base`` are the appointments reported first, ``drops`` those of later drops with their
    drop_id, and ``order`` gives each drop's load_order. Counts are null where the report has
    no row, which is where the headcount is 0. Only units that a drop touches are looked at:
    a row per unit, drop that touches it, and month.
    """
    cal = as_calendar(calendar)
    counts = ["headcount", "arrivals", "departures"]
    schema = "drop_id string, load_order int, month string, unit_code string, " + ", ".join(f"{c}_{side} bigint" for c in counts for side in ("before", "after"))
    if cal.empty:
        return base.sparkSession.createDataFrame([], schema)
    order = order.select("drop_id", "load_order")
    new = (appointment_events(dated_appointments(drops, units), cal, ["drop_id", "unit_code"])
           .join(bounded_broadcast(order), "drop_id").drop("drop_id"))
    touched = new.select("unit_code", "load_order").distinct()
    first = (appointment_events(dated_appointments(base, units), cal)
             .join(touched.select("unit_code").distinct(), "unit_code", "left_semi").withColumn("load_order", F.lit(0)))
    months = F.explode(F.sequence(F.lit(cal.lo), F.lit(cal.hi))).alias("idx")
    loads = touched.unionByName(touched.select("unit_code", F.lit(0).alias("load_order")).distinct())
    events = loads.select("*", months).join(first.unionByName(new), ["unit_code", "load_order", "idx"], "left").na.fill(0)
    so_far = Window.partitionBy("unit_code", "load_order").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    loaded = Window.partitionBy("unit_code", "idx").orderBy("load_order")
    upto = events.withColumn("headcount", F.sum("d").over(so_far)).withColumns(
        {c: F.sum(c).over(loaded.rowsBetween(Window.unboundedPreceding, 0)) for c in counts})
    shown = upto.withColumns({c: F.when(F.col("headcount") > 0, F.col(c)) for c in counts[1:] + counts[:1]})
    sides = shown.select("unit_code", "load_order", "idx", *[F.lag(c).over(loaded).alias(f"{c}_before") for c in counts],
                         *[F.col(c).alias(f"{c}_after") for c in counts])
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in counts]
    return (sides.filter((F.col("load_order") > 0) & ~(same[0] & same[1] & same[2])).join(cal.months, "idx")
            .join(bounded_broadcast(order), "load_order")
            .select(*[F.col(part.split()[0]) for part in schema.split(", ")]))
