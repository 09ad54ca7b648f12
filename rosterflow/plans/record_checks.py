"""Checks of personnel records against each other.

Repeated appointments, dates that contradict each other, posts that a career
history does not mention, and relatives who serve together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import date_readable, month_index, month_text
from rosterflow.functions.keys import is_blank
from rosterflow.plans.careers import OPEN_END, dated_entries
from rosterflow.plans.keys_and_labels import month_key
from rosterflow.plans.staffing import ENDED, SERVING

#: Lengths of date text: yyyy, yyyyMM, yyyyMMdd.
DATE_LENGTHS = (4, 6, 8)


def digest(*cols: Column) -> Column:
    """A key of 16 bytes for rows; NULL and empty text differ."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*cols)), 256)), 1, 16)


def duplicate_appointments(appointments: DataFrame) -> DataFrame:
    """Per unit name, rows that repeat another exactly, and distinct rows that differ from
    another one of the same person and unit only where one of the two is blank.

    Rows are not compared in pairs. A row knows which columns are filled in it and in
    other rows of its person and unit; two rows match when they agree in the columns that
    both fill, so those values make a key that matching rows share. Repeats and columns are
    found by short digests; whole rows move once, to those of their person and unit.
    """
    same = ["person_id", "unit_name"]
    others = [c for c in appointments.columns if c not in same]
    filled = reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(F.coalesce(F.col(c), F.lit("")) != "", F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        for i, c in enumerate(others)])
    group = digest(*map(F.col, same)).alias("group")
    rows = (appointments.select("unit_name", digest(*map(F.col, appointments.columns)).alias("row"), group, filled.alias("filled"))
            .groupBy("row", "group", "filled", "unit_name").agg(F.count(F.lit(1)).alias("n")))
    exact = rows.groupBy("unit_name").agg(F.sum(F.col("n") - 1).alias("exact_repeats"))

    shapes = (rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.collect_set("filled").alias("shapes"))
              .filter("n > 1").drop("n"))
    pairs = (appointments.withColumn("group", group).join(shapes, "group").withColumn("filled", filled)
             .withColumn("row", F.xxhash64(digest(*map(F.col, appointments.columns)))).withColumn("shape", F.explode("shapes")))
    both = F.col("filled").bitwiseAND(F.col("shape"))
    values = [F.when(both.bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).alias(c) for i, c in enumerate(others)]
    keyed = pairs.select("unit_name", "row", "filled", digest(
        F.col("group"), F.least("filled", "shape").alias("__low"), F.greatest("filled", "shape").alias("__high"),
        *values).alias("key"), (F.col("filled") == F.col("shape")).alias("alike"))
    # Between rows with the same columns filled, any other row is a match; else it takes one of each shape.
    matched = (keyed.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last"), F.min("filled").alias("lo"),
                                        F.max("filled").alias("hi"), F.max("alike").alias("alike"))
               .filter("(alike AND first < last) OR lo < hi").select("key"))
    near = (keyed.join(matched, "key", "left_semi").select("unit_name", "row").distinct()
            .groupBy("unit_name").agg(F.count(F.lit(1)).alias("near_repeats")))
    near = near.withColumnRenamed("unit_name", "__unit")
    return (exact.join(near, F.col("unit_name").eqNullSafe(F.col("__unit")), "left")
            .select("unit_name", "exact_repeats", F.coalesce("near_repeats", F.lit(0)).alias("near_repeats"))
            .filter("exact_repeats > 0 OR near_repeats > 0"))


def date_bounds(rows: DataFrame, col: str, prefix: str) -> DataFrame:
    """Per person, the earliest and latest date among those of each length.

    Text of one length sorts the same however far it is cut, so these few values
    answer comparisons with all dates of the person.
    """
    dates = rows.filter(date_readable(col))
    return dates.groupBy("person_id").agg(*[
        agg(F.when(F.length(col) == n, F.col(col))).alias(f"{prefix}_{name}{n}")
        for n in DATE_LENGTHS for name, agg in (("min", F.min), ("max", F.max))])


def compared(date: str, other: str, before: bool) -> Column:
    """Whether a date is before (or after) another, both cut to the shorter; NULL without one."""
    a = F.substring(F.col(date), F.lit(1), F.length(other))
    b = F.substring(F.col(other), F.lit(1), F.length(date))
    return F.when(date_readable(date), a < b if before else a > b)


def service_record_conflicts(persons: DataFrame, appointments: DataFrame, ranks: DataFrame,
                             awards: DataFrame, exits: DataFrame) -> DataFrame:
    """Records per person that contradict the dates of starting work or leaving service."""
    work, left = date_bounds(persons, "work_start_date", "work"), date_bounds(exits, "exit_date", "exit")

    def every(date: str, prefix: str, before: bool) -> Column:
        tests = [compared(date, f"{prefix}_{'min' if before else 'max'}{n}", before) for n in DATE_LENGTHS]
        return F.coalesce(*tests).isNotNull() & reduce(and_, [F.coalesce(t, F.lit(True)) for t in tests])

    def some_later(date: str, prefix: str) -> Column:
        return reduce(or_, [F.coalesce(compared(date, f"{prefix}_max{n}", True), F.lit(False)) for n in DATE_LENGTHS])

    def at_fault(rows: DataFrame, bounds: list[DataFrame], rules: dict[str, Column]) -> DataFrame:
        columns = rows.columns
        for b in bounds:
            rows = rows.join(b, "person_id", "left")
        hits = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in rules.items()]))
        return (rows.withColumn("__rules", hits).filter(F.size("__rules") > 0).select(*columns, "__rules").distinct()
                .select("person_id", F.explode("__rules").alias("rule"))
                .groupBy("person_id", "rule").agg(F.count(F.lit(1)).alias("records")))

    posts = at_fault(appointments, [work, left], {
        "post_before_work": every("start_date", "work", True),
        "post_after_exit": every("start_date", "exit", False),
        "open_post_after_exit": (F.col("status") == SERVING) & some_later("start_date", "exit")})
    return (posts.unionByName(at_fault(ranks, [left], {"rank_after_exit": every("approved_date", "exit", False)}))
            .unionByName(at_fault(awards, [left], {"award_after_exit": every("approved_date", "exit", False)})))


def career_post_reconciliation(persons: DataFrame, appointments: DataFrame, last_month: str) -> DataFrame:
    """Months in post, up to ``last_month`` (yyyyMM), that no career entry of the person covers.

    Periods become changes per person and month; running sums of these tell which
    stretches of months are in post and which are in a career entry.
    """
    last = F.lit(int(last_month[:4]) * 12 + int(last_month[4:]) - 1)

    def career_month(c: str) -> Column:
        return F.when(F.col(c).rlike(r"^\d{4}\.(0[1-9]|1[0-2])$"), month_index(F.translate(c, ".", "")))

    careers = dated_entries(persons, marker=None).select(
        "person_id", career_month("start").alias("first"),
        F.when(F.col("end") == OPEN_END, last).otherwise(career_month("end")).alias("last"),
        F.lit(0).alias("post"), F.lit(1).alias("career"))
    start, end = (month_index(month_key(c)) for c in ("start_date", "end_date"))
    posts = (appointments.join(persons.select("person_id").distinct(), "person_id", "left_semi")
             .select("person_id", start.alias("first"),
                     F.when(F.col("status") == SERVING, last).when(F.col("status") == ENDED, end).alias("last"),
                     F.lit(1).alias("post"), F.lit(0).alias("career")))
    # least() passes over NULL, so periods without an end must go first.
    periods = (careers.unionByName(posts).filter("first IS NOT NULL AND last IS NOT NULL")
               .withColumn("last", F.least("last", last)).filter("first <= last"))
    changes = F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("by")),
                      F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("by")))
    per_month = (periods.select("person_id", "post", "career", F.explode(changes).alias("c"))
                 .groupBy("person_id", F.col("c.month").alias("month"))
                 .agg(F.sum(F.col("c.by") * F.col("post")).alias("post"),
                      F.sum(F.col("c.by") * F.col("career")).alias("career")))
    in_order = Window.partitionBy("person_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (per_month.select("person_id", "month", F.sum("post").over(so_far).alias("posts"),
                                  F.sum("career").over(so_far).alias("careers"),
                                  (F.lead("month").over(in_order) - F.col("month")).alias("months"))
                 .filter("posts > 0"))
    unexplained = F.col("careers") == 0
    return (stretches.groupBy("person_id")
            .agg(F.sum("months").cast("long").alias("post_months"),
                 F.sum(F.when(unexplained, F.col("months")).otherwise(0)).cast("long").alias("unexplained_months"),
                 F.min(F.when(unexplained, F.col("month"))).alias("first"))
            .select("person_id", "post_months", "unexplained_months", month_text("first").alias("first_unexplained")))


def relatives_in_service(family: DataFrame, persons: DataFrame, posts: DataFrame) -> DataFrame:
    """Serving people whose declared relatives may serve too, with the units where both hold posts.

    posts: person_id and unit_code of the posts held. Relatives are found by exact name; birth
    dates of different precision agree when the shorter one begins the longer.
    """
    serving = posts.groupBy("person_id").agg(F.collect_set("unit_code").alias("units"))
    declared = (family.filter(~is_blank("relative_name"))
                .select("person_id", "relative_name", "relation_label", F.col("birth_date").alias("declared_birth"))
                .distinct().join(serving, "person_id"))
    staff = (persons.filter(~is_blank("name"))
             .select(F.col("person_id").alias("relative_id"), F.col("name").alias("relative_name"), "birth_date").distinct()
             .join(serving.select(F.col("person_id").alias("relative_id"), F.col("units").alias("relative_units")),
                   "relative_id"))
    a = F.substring("birth_date", F.lit(1), F.length("declared_birth"))
    b = F.substring("declared_birth", F.lit(1), F.length("birth_date"))
    agree = F.when(date_readable("birth_date") & date_readable("declared_birth"), a == b)
    return (declared.join(staff, "relative_name").filter("person_id != relative_id")
            .withColumn("agree", agree).filter(F.coalesce("agree", F.lit(True)))
            .groupBy("person_id", "relative_id", "relation_label")
            .agg(F.max(F.coalesce("agree", F.lit(False))).alias("confirmed"),
                 F.first("units").alias("units"), F.first("relative_units").alias("relative_units"))
            .select("person_id", "relative_id", "relation_label", "confirmed",
                    F.array_sort(F.array_intersect("units", "relative_units")).alias("shared_units")))
