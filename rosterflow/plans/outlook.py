"""Where staffing is heading: months until a unit reaches its quota, and how long ranks take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import padded_date, real_month_index
from rosterflow.operators.lookups import distinct_units
from rosterflow.plans.analytics import quota_number
from rosterflow.plans.staffing import appointment_events, as_calendar, dated_appointments


def unit_vacancy_forecast(appointments: DataFrame, units: DataFrame, year: DataFrame) -> DataFrame:
    """Months until each unit's headcount reaches its quota if it goes on changing as in ``year``,
    a calendar of the last twelve months.

    One aggregate gives it all: changes of headcount up to the last month add up to the
    headcount then, those before the calendar being counted in its first month.
    """
    moves = (appointment_events(dated_appointments(appointments, units), as_calendar(year)).groupBy("unit_code")
             .agg(F.sum("d").alias("headcount"), F.sum(F.col("arrivals") - F.col("departures")).alias("net_arrivals")))
    quota = quota_number("admin_quota") + quota_number("service_quota")
    known = (distinct_units(units).select("unit_code", quota.cast("long").alias("quota")).join(moves, "unit_code", "left")
             .select("unit_code", F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"), "quota",
                     F.coalesce("net_arrivals", F.lit(0)).cast("long").alias("net_arrivals")))
    # Whole numbers throughout: 12 * missing / net_arrivals, rounded up.
    return known.withColumn("months_to_quota", F.expr("""
        CASE WHEN quota = headcount THEN 0L
             WHEN sign(quota - headcount) = sign(net_arrivals)
             THEN (12 * abs(quota - headcount) + abs(net_arrivals) - 1) DIV abs(net_arrivals) END"""))


def rank_promotion_latency(persons: DataFrame, ranks: DataFrame) -> DataFrame:
    """Median and 90th-percentile months from starting work to each rank, per year of starting.

    Grants are counted per latency first, so the running count of a group sees one row
    for each latency however many grants there are.
    """
    def month(c: str):
        return real_month_index(padded_date(c))

    started = (persons.select("person_id", month("work_start_date").alias("start"))
               .groupBy("person_id").agg(F.min("start").alias("start")).filter("start IS NOT NULL"))
    grants = (ranks.select("person_id", "rank_label", month("approved_date").alias("month"))
              .filter("month IS NOT NULL").distinct())
    group = ["cohort_year", "rank_label"]
    counts = (grants.join(started, "person_id")
              .groupBy(F.lpad(F.floor(F.col("start") / 12).cast("string"), 4, "0").alias("cohort_year"), "rank_label",
                       (F.col("month") - F.col("start")).alias("latency")).agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy(*group)
    so_far = whole.orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("upto", F.sum("n").over(so_far)).withColumn("grants", F.sum("n").over(whole))

    def least_covering(percent: int):
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("grants"), F.col("latency"))).cast("int")

    return reached.groupBy(*group).agg(F.sum("n").alias("grants"), least_covering(50).alias("median_months"),
                                       least_covering(90).alias("p90_months"))
