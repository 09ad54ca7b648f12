"""How long people stay in service and in a rank, and how long posts stand empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_index, month_text, padded_date, real_month_index
from rosterflow.operators.lookups import with_unit
from rosterflow.plans.analytics import dated8, held_on
from rosterflow.plans.keys_and_labels import month_key
from rosterflow.plans.staffing import ENDED, SERVING


def last_index(month: str) -> int:
    return int(month[:4]) * 12 + int(month[4:]) - 1


def readable_month(c: str) -> Column:
    return real_month_index(padded_date(c))


def staff_retention_curve(persons: DataFrame, exits: DataFrame, last_month: str) -> DataFrame:
    """Share of each year's new staff still in service after so many months (Kaplan-Meier).

    People still in service in ``last_month`` count as at risk up to then. They are counted
    per cohort and time first, so the running product sees one row for each month of service.
    """
    last = F.lit(last_index(last_month))
    started = persons.groupBy("person_id").agg(F.min(readable_month("work_start_date")).alias("start")).filter("start IS NOT NULL")
    left = exits.groupBy("person_id").agg(F.min(readable_month("exit_date")).alias("left"), F.lit(True).alias("has_exit"))
    gone = F.coalesce(F.col("left") <= last, F.lit(False))
    times = (started.join(left, "person_id", "left").filter("has_exit IS NULL OR left IS NOT NULL")
             .select(F.lpad(F.floor(F.col("start") / 12).cast("string"), 4, "0").alias("cohort_year"), gone.alias("gone"),
                     (F.when(gone, F.col("left")).otherwise(last) - F.col("start")).cast("int").alias("months"))
             .filter("months >= 0").groupBy("cohort_year", "months")
             .agg(F.count(F.lit(1)).alias("people"), F.sum(F.col("gone").cast("long")).alias("leavers")))
    cohort = Window.partitionBy("cohort_year").orderBy("months")
    at_risk = times.withColumn("at_risk", F.sum("people").over(cohort.rowsBetween(0, Window.unboundedFollowing)))
    staying = F.product(1 - F.col("leavers") / F.col("at_risk")).over(cohort.rowsBetween(Window.unboundedPreceding, 0))
    return (at_risk.select("cohort_year", "months", "at_risk", "leavers", staying.alias("staying")).filter("leavers > 0"))


def promotion_waiting_list(ranks: DataFrame, appointments: DataFrame, units: DataFrame, day: str) -> DataFrame:
    """How long serving people have waited in their rank, against everyone promoted out of it.

    Waits are counted per rank and length; the share of shorter ones is a running sum over these.
    """
    last = last_index(day[:6])
    grants = (ranks.select("person_id", "rank_label", readable_month("approved_date").alias("month"))
              .filter((F.col("month") <= last) & (F.col("rank_label") != "")).distinct())
    waits = grants.withColumn("next", F.lead("month").over(Window.partitionBy("person_id").orderBy("month", "rank_label")))
    serving = held_on(dated8(appointments, units), day).select("person_id").distinct()
    waiting = (waits.filter("next IS NULL").join(serving, "person_id", "left_semi")
               .select("person_id", "rank_label", month_text("month").alias("since"), (F.lit(last) - F.col("month")).alias("waiting_months")))
    ended = waits.filter("next IS NOT NULL").select("rank_label", (F.col("next") - F.col("month")).alias("waiting_months"), F.lit(1).alias("n"))
    asked = waiting.select("rank_label", "waiting_months", F.lit(0).alias("n"))
    of_rank = Window.partitionBy("rank_label")
    shares = (ended.unionByName(asked).groupBy("rank_label", "waiting_months").agg(F.sum("n").alias("n"))
              .select("rank_label", "waiting_months", F.sum("n").over(of_rank).alias("promotions"),
                      F.coalesce(F.sum("n").over(of_rank.orderBy("waiting_months").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shorter")))
    return (waiting.join(shares, ["rank_label", "waiting_months"])
            .select("person_id", "rank_label", "since", F.col("waiting_months").cast("int").alias("waiting_months"), "promotions",
                    F.when(F.col("promotions") > 0, F.col("shorter") / F.col("promotions")).alias("share_shorter")))


def post_vacancies(appointments: DataFrame, units: DataFrame, last_month: str) -> DataFrame:
    """Months in which a post, a title in a unit, stood empty between two holders.

    Of the terms that start in one month only the latest end matters, so the search for gaps
    sees one row per post and month.
    """
    last, post = last_index(last_month), ["unit_code", "title"]
    held = with_unit(appointments.filter("title <> ''"), units, "inner", cols=("unit_code",))
    month = lambda c: month_index(month_key(c))
    # Ended posts without a readable end have none, and drop out below.
    end = F.when(F.col("status") == SERVING, F.lit(last)).when(F.col("status") == ENDED, F.when(month("end_date") > last, last).otherwise(month("end_date")))
    terms = held.select(*post, "person_id", month("start_date").alias("start"), end.alias("end")).filter("start <= end")
    in_order = Window.partitionBy(*post).orderBy("start")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    gaps = (terms.groupBy(*post, "start").agg(F.max("end").alias("end"))
            .select(*post, (F.max("end").over(upto)).alias("before"), F.lead("start").over(in_order).alias("after"))
            .filter("after > before + 1"))
    people = F.array_sort(F.collect_set("person_id"))
    left = terms.groupBy(*post, F.col("end").alias("before")).agg(people.alias("left_by"))
    taken = terms.groupBy(*post, F.col("start").alias("after")).agg(people.alias("taken_over_by"))
    return (gaps.join(left, [*post, "before"]).join(taken, [*post, "after"])
            .select(*post, month_text(F.col("before") + 1).alias("first_month"), month_text(F.col("after") - 1).alias("last_month"),
                    (F.col("after") - F.col("before") - 1).cast("int").alias("months"), "left_by", "taken_over_by"))


def unit_name_repairs(appointments: DataFrame, units: DataFrame) -> DataFrame:
    """Names in appointments that no unit has, with the units whose names are most similar.

    Distances are counted in characters, white space aside. The units, a fixed list of a few
    hundred, come along with every unknown name.
    """
    bare = lambda c: F.regexp_replace(c, r"[ \t\n\r\x{A0}\x{3000}]", "")
    known = units.groupBy("unit_code").agg(F.collect_set(bare(F.col("unit_name"))).alias("a"), F.collect_set(bare(F.col("unit_short_name"))).alias("b"))
    known = [(r["unit_code"], name) for r in known.collect() for name in {*r["a"], *r["b"]}]
    unknown = (appointments.groupBy("unit_name").agg(F.count(F.lit(1)).alias("rows")).filter(bare(F.col("unit_name")) != "")
               .join(units.select("unit_name"), "unit_name", "left_anti"))
    names = F.array(*[F.struct(F.lit(code).alias("code"), F.lit(name).alias("name")) for code, name in known]) if known else \
        F.array().cast("array<struct<code: string, name: string>>")
    measured = unknown.withColumn("found", F.transform(names, lambda u: F.struct(F.levenshtein(bare(F.col("unit_name")), u["name"]).alias("away"), u["code"].alias("code"))))
    nearest = F.array_min(F.transform("found", lambda u: u["away"]))
    return (measured.withColumn("distance", nearest)
            .select("unit_name", "rows", "distance", F.array_sort(F.array_distinct(F.transform(
                F.filter("found", lambda u: u["away"] == F.col("distance")), lambda u: u["code"]))).alias("candidates")))
