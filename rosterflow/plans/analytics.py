"""Workforce analytics over the extracts: summaries, data-quality checks and
point-in-time views.

Every job is a grouped aggregation or a join on the natural keys (person,
unit, month); per-person windows only see one person's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import date_readable, pad_date, padded_date8, valid_calendar_date
from rosterflow.functions.keys import is_blank
from rosterflow.operators.lookups import bounded_broadcast, distinct_units, with_badge, with_unit
from rosterflow.plans.staffing import ENDED, SERVING

UNKNOWN = "unknown"
# Age bands of the age profile: (upper bound exclusive, label), then the top band.
AGE_BANDS = [(30, "<30"), (40, "30-39"), (50, "40-49"), (60, "50-59")]
TOP_AGE_BAND = "60+"
# ISO 7064 MOD 11-2 weights of the first 17 ID characters, and the check
# character for each remainder 0..10.
ID_WEIGHTS = [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2]
ID_CHECK_CHARS = "10X98765432"
QUOTA_SUFFIX = "人"  # "persons" suffix some quota texts carry


def year_or_unknown(c) -> F.Column:
    """First four characters when they are digits, else 'unknown'."""
    y = F.substring(F.col(c), 1, 4)
    return F.when(y.rlike(r"^\d{4}$"), y).otherwise(F.lit(UNKNOWN))


def quota_number(c) -> F.Column:
    """Quota text minus one trailing 人 as an integer; blank or unreadable NULL."""
    t = F.regexp_replace(F.col(c), QUOTA_SUFFIX + "$", "")
    return F.when(t.rlike(r"^\d+$"), t.cast("long"))


def normalised_id(c) -> F.Column:
    """A national ID with a final lower-case x read as X."""
    return F.regexp_replace(F.col(c), "x$", "X")


def award_summary(awards: DataFrame) -> DataFrame:
    """Distinct award rows per year and category: rows, people, revoked."""
    d = awards.distinct().withColumn("year", year_or_unknown("approved_date"))
    return d.groupBy("year", "category").agg(
        F.count(F.lit(1)).alias("awards"),
        F.countDistinct("person_id").alias("people"),
        F.sum((~is_blank("revoked_date")).cast("long")).alias("revoked"))


def exit_summary(exits: DataFrame) -> DataFrame:
    """Distinct people leaving per year and exit type."""
    return (exits.withColumn("year", year_or_unknown("exit_date"))
            .groupBy("year", "exit_type").agg(F.countDistinct("person_id").alias("people")))


def duplicate_person_ids(persons: DataFrame) -> DataFrame:
    """National IDs recorded under two or more names (names sorted)."""
    pairs = persons.select("person_id", "name").distinct()
    return (pairs.groupBy("person_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
            .filter(F.size("names") >= 2))


def badge_conflicts(badges: DataFrame) -> DataFrame:
    """People with several badges and badges held by several people."""
    pairs = badges.select(normalised_id("person_id").alias("person_id"), "badge").distinct()
    people = (pairs.groupBy("person_id").agg(F.array_sort(F.collect_list("badge")).alias("values"))
              .filter(F.size("values") >= 2)
              .select(F.lit("person").alias("kind"), F.col("person_id").alias("subject"), "values"))
    shared = (pairs.groupBy("badge").agg(F.array_sort(F.collect_list("person_id")).alias("values"))
              .filter(F.size("values") >= 2)
              .select(F.lit("badge").alias("kind"), F.col("badge").alias("subject"), "values"))
    return people.unionByName(shared)


def orphan_history_rows(persons: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per history table: rows and distinct IDs without an exact match in persons."""
    known = persons.select("person_id").distinct()
    parts = []
    for name, df in tables.items():
        orphans = df.select("person_id").join(known, "person_id", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("rows"),
                                 F.countDistinct("person_id").alias("people"))
                     .select(F.lit(name).alias("source"), "rows", "people"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_number_check(persons: DataFrame) -> DataFrame:
    """Well-formedness, MOD 11-2 check character and embedded birth date of
    each distinct (person_id, birth_date)."""
    d = persons.select("person_id", "birth_date").distinct()
    pid = F.col("person_id")
    well = F.coalesce(pid.rlike(r"^\d{17}[\dXx]$"), F.lit(False))
    total = None
    for i, w in enumerate(ID_WEIGHTS):
        term = F.substring(pid, i + 1, 1).try_cast("int") * w
        total = term if total is None else total + term
    check_char = F.substring(F.lit(ID_CHECK_CHARS), (total % 11) + 1, 1)
    check_ok = well & (F.upper(F.substring(pid, 18, 1)) == check_char)
    embedded = F.substring(pid, 7, 8)
    birth = F.col("birth_date")
    birth_ok = F.when(F.coalesce(birth.rlike(r"^\d{8}$"), F.lit(False)),
                      F.coalesce((embedded == birth) & valid_calendar_date(embedded).isNotNull(),
                                 F.lit(False)))
    return d.select("person_id", "birth_date", well.alias("well_formed"),
                    F.when(well, check_ok).otherwise(F.lit(False)).alias("check_ok"),
                    birth_ok.alias("birth_ok"))


def person_dossier(persons: DataFrame, appointments: DataFrame, ranks: DataFrame,
                   awards: DataFrame, family: DataFrame) -> DataFrame:
    """One nested record per person: names, posts, ranks, award and relative
    counts. Each part is aggregated per person first, so the joins are
    one-to-one on person_id."""
    # Every person row has a name, so the names aggregate also lists the people.
    # Each part is one aggregate on person_id (sets deduplicate map-side), and
    # the joins reuse that partitioning.
    names = persons.groupBy("person_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    post = F.struct("unit_name", "title", "start_date", "end_date", "status")
    posts = appointments.groupBy("person_id").agg(F.array_sort(F.collect_set(post)).alias("posts"))
    rank_sorted = ranks.groupBy("person_id").agg(
        F.array_sort(F.collect_set(F.struct("approved_date", "rank_label"))).alias("r"))
    ranks_out = rank_sorted.select("person_id", F.transform("r", lambda x: F.struct(
        x["rank_label"].alias("rank_label"), x["approved_date"].alias("approved_date"))).alias("ranks"))
    award_n = awards.distinct().groupBy("person_id").agg(F.count(F.lit(1)).alias("awards"))
    family_n = family.distinct().groupBy("person_id").agg(F.count(F.lit(1)).alias("relatives"))
    post_type = "array<struct<unit_name:string,title:string,start_date:string,end_date:string,status:string>>"
    rank_type = "array<struct<rank_label:string,approved_date:string>>"
    out = (names.join(posts, "person_id", "left")
           .join(ranks_out, "person_id", "left").join(award_n, "person_id", "left")
           .join(family_n, "person_id", "left"))
    return out.select(
        "person_id",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        F.coalesce("posts", F.array().cast(post_type)).alias("posts"),
        F.coalesce("ranks", F.array().cast(rank_type)).alias("ranks"),
        F.coalesce("awards", F.lit(0)).cast("long").alias("awards"),
        F.coalesce("relatives", F.lit(0)).cast("long").alias("relatives"))


def dated8(appointments: DataFrame, units: DataFrame) -> DataFrame:
    """Appointments with a known unit and readable dates, padded to eight
    characters (``start8``, ``end8``; the end NULL when blank)."""
    end_blank = is_blank("end_date")
    readable = date_readable("start_date") & (end_blank | date_readable("end_date"))
    a = appointments.filter(readable).withColumn("end_blank", end_blank)
    a = with_unit(a, units, "inner", cols=("unit_code",))
    return (a.withColumn("start8", pad_date("start_date", 8))
            .withColumn("end8", F.when(~F.col("end_blank"), pad_date("end_date", 8)))
            .drop("end_blank"))


def held_on(df: DataFrame, day: str) -> DataFrame:
    """Rows held on ``day`` (yyyyMMdd): serving and started, or ended after it."""
    d = F.lit(day)
    held = (((F.col("status") == SERVING) & (F.col("start8") <= d))
            | ((F.col("status") == ENDED) & (F.col("start8") <= d) & F.col("end8").isNotNull()
               & (d < F.col("end8"))))
    return df.filter(held)


CURRENT_POST_COLUMNS = ["person_id", "name", "badge", "unit_code", "title", "start_date",
                        "end_date", "status"]


def current_posts(appointments: DataFrame, units: DataFrame, badges: DataFrame, day: str) -> DataFrame:
    """Who holds which post on ``day``: a row for each appointment, exactly repeated ones once."""
    held = held_on(dated8(appointments, units), day)
    return with_badge(held.distinct(), badges).select(*CURRENT_POST_COLUMNS)


def leadership_posts(appointments: DataFrame, units: DataFrame) -> DataFrame:
    """Serving leadership posts per unit against head plus deputy quota."""
    u = distinct_units(units)
    leaders = (appointments.filter((F.col("status") == SERVING) & (F.col("is_leadership_post") == "是"))
               .distinct())
    counted = (with_unit(leaders, units, "inner", cols=("unit_code",))
               .groupBy("unit_code").agg(F.count(F.lit(1)).alias("leaders")))
    quota = quota_number("head_quota") + quota_number("deputy_quota")
    out = u.select("unit_code", quota.alias("quota")).join(counted, "unit_code", "left")
    leaders_n = F.coalesce("leaders", F.lit(0)).cast("long")
    return out.select("unit_code", leaders_n.alias("leaders"), F.col("quota").cast("long").alias("quota"),
                      F.when(F.col("quota").isNotNull(), leaders_n > F.col("quota")).alias("over"))


def unit_staffing_vs_quota(appointments: DataFrame, units: DataFrame, day: str) -> DataFrame:
    """Posts held on ``day`` per unit against administrative plus service quota."""
    held = (held_on(dated8(appointments, units), day)
            .groupBy("unit_code").agg(F.count(F.lit(1)).alias("held")))
    u = distinct_units(units)
    quota = quota_number("admin_quota") + quota_number("service_quota")
    out = u.select("unit_code", "unit_short_name", quota.alias("quota")).join(held, "unit_code", "left")
    held_n = F.coalesce("held", F.lit(0)).cast("long")
    return out.select("unit_code", "unit_short_name", held_n.alias("held"),
                      F.col("quota").cast("long").alias("quota"),
                      (F.col("quota") - held_n).cast("long").alias("gap"))


def unit_transfers(appointments: DataFrame, units: DataFrame) -> DataFrame:
    """Moves between units: consecutive appointments of a person (by padded
    start, unit, title) in different units, counted per year of the later start."""
    d = dated8(appointments, units).select("person_id", "start8", "unit_code", "title").distinct()
    w = Window.partitionBy("person_id").orderBy("start8", "unit_code", "title")
    moves = (d.withColumn("from_unit", F.lag("unit_code").over(w))
             .filter(F.col("from_unit").isNotNull() & (F.col("from_unit") != F.col("unit_code"))))
    return (moves.groupBy(F.substring("start8", 1, 4).alias("year"), "from_unit",
                          F.col("unit_code").alias("to_unit"))
            .agg(F.count(F.lit(1)).alias("moves")))


def ended_tenures(appointments: DataFrame, units: DataFrame) -> DataFrame:
    """Ended posts with two real 8-digit dates, end not before start, and the
    tenure in days; units by exact name."""
    a = appointments.filter(F.col("status") == ENDED)
    s, e = valid_calendar_date("start_date"), valid_calendar_date("end_date")
    a = a.withColumn("tenure", F.datediff(e, s)).filter(F.col("tenure") >= 0)
    return with_unit(a, units, "inner", cols=("unit_code",))


def tenure_stats(appointments: DataFrame, units: DataFrame) -> DataFrame:
    """Tenure in days of ended posts per unit: count, mean, min, max."""
    return ended_tenures(appointments, units).groupBy("unit_code").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("tenure").alias("mean_days"),
        F.min("tenure").cast("int").alias("min_days"), F.max("tenure").cast("int").alias("max_days"))


def turnover_by_year(report: DataFrame) -> DataFrame:
    """Yearly departures per unit against average month-end headcount."""
    y = report.groupBy("unit_code", F.substring("month", 1, 4).alias("year")).agg(
        F.sum("departures").alias("departures"), F.sum("headcount").alias("hc"))
    avg = F.col("hc") / F.lit(12.0)
    return y.select("unit_code", "year", F.col("departures").cast("long").alias("departures"),
                    avg.alias("avg_headcount"),
                    F.when(avg != 0, F.col("departures") / avg).alias("turnover"))


def age_band(age) -> F.Column:
    expr = F.when(age.isNull(), F.lit(UNKNOWN))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(TOP_AGE_BAND))


def age_profile(appointments: DataFrame, units: DataFrame, persons: DataFrame, day: str) -> DataFrame:
    """Age bands of people holding posts on ``day``, per unit."""
    people = held_on(dated8(appointments, units), day).select("person_id", "unit_code").distinct()
    births = (persons.filter(valid_calendar_date("birth_date").isNotNull())
              .groupBy("person_id").agg(F.min("birth_date").alias("birth")))
    b = F.col("birth")
    age = (F.lit(int(day[:4])) - F.substring(b, 1, 4).cast("int")
           - F.when(F.lit(day[4:]) < F.substring(b, 5, 4), 1).otherwise(0))
    return (people.join(births, "person_id", "left")
            .groupBy("unit_code", age_band(age).alias("band"))
            .agg(F.count(F.lit(1)).alias("people")))


def headcount_by_district(headcount: DataFrame, units: DataFrame) -> DataFrame:
    """Monthly headcount rolled up to districts and the whole bureau (NULL
    district) with the number of units counted."""
    districts = bounded_broadcast(distinct_units(units).select("unit_code", "district_label"))
    joined = headcount.join(districts, "unit_code", "left")
    rolled = (joined.rollup("month", "district_label")
              .agg(F.sum("headcount").cast("long").alias("headcount"),
                   F.countDistinct("unit_code").alias("units"),
                   F.grouping("month").alias("g_month")))
    return rolled.filter(F.col("g_month") == 0).drop("g_month")


def unit_hierarchy_paths(units: DataFrame) -> DataFrame:
    """Each unit's chain of parents to the root: depth, root and path of codes;
    ``broken`` when the chain hits an unknown code or loops. A code listed
    twice uses its greatest reports_to."""
    from rosterflow.operators.graphs import parent_chains
    edges = units.groupBy("unit_code").agg(F.max("reports_to").alias("parent"))
    chains = parent_chains(edges.withColumnRenamed("unit_code", "node"))
    return chains.select(F.col("node").alias("unit_code"), "depth", F.col("path")[0].alias("root_code"),
                         "path", "broken")


def headcount_hierarchy_rollup(headcount: DataFrame, paths: DataFrame) -> DataFrame:
    """Headcount of each unit and everything beneath it, per month."""
    ancestors = paths.select("unit_code", F.explode(F.array_distinct("path")).alias("ancestor"))
    return (headcount.join(bounded_broadcast(ancestors), "unit_code")
            .groupBy("month", F.col("ancestor").alias("unit_code"))
            .agg(F.sum("headcount").cast("long").alias("total"))
            .filter(F.col("total") > 0))


def identity_clusters(persons: DataFrame, badges: DataFrame) -> DataFrame:
    """Person IDs linked through shared badges, grouped into clusters."""
    from rosterflow.operators.graphs import connected_components
    nodes = (persons.select(normalised_id("person_id").alias("node"))
             .union(badges.select(normalised_id("person_id").alias("node"))).distinct())
    groups = badges.select(normalised_id("person_id").alias("node"), F.col("badge").alias("group"))
    comps = connected_components(nodes, groups)
    return comps.select(F.col("node").alias("person_id"), F.col("component").alias("cluster"), "size")


def approx_tenure_quantiles(appointments: DataFrame, units: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile tenure of ended posts per unit from mergeable
    quantile sketches (rank error about 1/accuracy of the posts)."""
    t = ended_tenures(appointments, units)
    q = F.percentile_approx("tenure", [0.5, 0.9], accuracy)
    return (t.groupBy("unit_code").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
            .select("unit_code", "posts", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days")))


def approx_distinct_people_per_unit(appointments: DataFrame, units: DataFrame,
                                    exact_below: int = 2000, rsd: float = 0.02) -> DataFrame:
    """Distinct people ever appointed per unit: a HyperLogLog estimate (about
    2% relative error), replaced by an exact count for units whose estimate is
    below ``exact_below``, so small units are always exact."""
    a = with_unit(appointments.select("person_id", "unit_name"), units, "inner", cols=("unit_code",))
    est = a.groupBy("unit_code").agg(F.approx_count_distinct("person_id", rsd).alias("est"))
    small = est.filter(F.col("est") < exact_below).select("unit_code")
    exact = (a.join(bounded_broadcast(small), "unit_code", "left_semi")
             .select("unit_code", "person_id").distinct()
             .groupBy("unit_code").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "unit_code", "left")
            .select("unit_code", F.coalesce("exact", "est").cast("long").alias("people")))


def approx_top_titles(appointments: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent post titles per unit with their counts. Counts
    per (unit, title) are exact (partial aggregation keeps the shuffle to one
    row per title and task), so every estimate bound holds trivially."""
    a = with_unit(appointments.select("unit_name", "title"), units, "inner", cols=("unit_code",))
    counts = a.groupBy("unit_code", "title").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("unit_code").orderBy(F.desc("rows"), F.asc_nulls_last("title"))
    return (counts.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= k)
            .select("unit_code", "title", "rows"))


def _date8(c) -> F.Column:
    return padded_date8(c)


def rank_progression(ranks: DataFrame) -> DataFrame:
    """Average whole months spent in each rank before a person's next grant."""
    d = (ranks.select("person_id", "rank_label", "approved_date").distinct()
         .withColumn("d8", _date8("approved_date")).filter(F.col("d8").isNotNull()))
    w = Window.partitionBy("person_id").orderBy("d8", "rank_label")
    months = F.substring("d8", 1, 4).cast("int") * 12 + F.substring("d8", 5, 2).cast("int")
    steps = (d.withColumn("m", months).withColumn("next_m", F.lead("m").over(w))
             .filter(F.col("next_m").isNotNull()))
    return steps.groupBy("rank_label").agg(
        F.count(F.lit(1)).alias("steps"), F.avg(F.col("next_m") - F.col("m")).alias("mean_months"))


def month_end_text(idx) -> F.Column:
    """Last day of a month number as yyyyMMdd text."""
    first = F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
    return F.date_format(F.last_day(first), "yyyyMMdd")


def _first_month_ending_on_or_after(d8) -> F.Column:
    """First real month whose last day is >= the 8-character date text."""
    year = F.substring(d8, 1, 4).cast("int")
    mm = F.substring(d8, 5, 2).cast("int")
    own = year * 12 + mm - 1
    return (F.when(mm == 0, year * 12)
            .when(mm > 12, (year + 1) * 12)
            .when(d8 <= month_end_text(own), own)
            .otherwise(own + 1))


def rank_at_month_end(ranks: DataFrame, calendar: DataFrame) -> DataFrame:
    """People holding each rank at each calendar month-end.

    A person's grants of one rank may overlap, so each (person, rank) first gives the
    months in which holding it begins and ends; these are summed per rank and month.
    """
    from rosterflow.operators.months import Calendar, expand_running
    cal = Calendar(calendar)
    end_blank = is_blank("end_date")
    spans = (ranks.withColumn("a8", _date8("approved_date"))
             .withColumn("e8", F.when(~end_blank, _date8("end_date")))
             .filter(F.col("a8").isNotNull() & (end_blank | F.col("e8").isNotNull()))
             .select("person_id", "rank_label",
                     _first_month_ending_on_or_after(F.col("a8")).alias("first"),
                     _first_month_ending_on_or_after(F.col("e8")).alias("stop"))
             .filter(F.col("stop").isNull() | ((F.col("stop") > F.col("first")) & (F.col("stop") > F.lit(cal.lo))))
             .withColumn("first", F.greatest("first", F.lit(cal.lo))))
    ends = F.array(F.struct(F.col("first").alias("idx"), F.lit(1).alias("d")),
                   F.struct(F.col("stop").alias("idx"), F.lit(-1).alias("d")))
    grants = (spans.select("person_id", "rank_label", F.explode(ends).alias("e"))
              .select("person_id", "rank_label", "e.*").filter(F.col("idx") <= F.lit(cal.hi))
              .groupBy("person_id", "rank_label", "idx").agg(F.sum("d").alias("d")))
    so_far = Window.partitionBy("person_id", "rank_label").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    held = grants.withColumn("now", F.sum("d").over(so_far)).withColumn("before", F.col("now") - F.col("d"))
    changes = (held.withColumn("d", (F.col("now") > 0).cast("int") - (F.col("before") > 0).cast("int"))
               .filter("d != 0").groupBy("rank_label", "idx").agg(F.sum("d").alias("d")))
    return expand_running(changes, cal, ["rank_label"], "people")


def education_mix(people: DataFrame, education: DataFrame) -> DataFrame:
    """Highest education level (smallest non-blank level code) of the given
    (person_id, unit_code) pairs, counted per unit and level."""
    best = (education.filter(~is_blank("level_code"))
            .groupBy("person_id").agg(F.min(F.struct("level_code", "level")).alias("b"))
            .select("person_id", F.col("b.level").alias("level"), F.lit(True).alias("has_row")))
    # A person with no usable row is 'unknown'; a best row without text keeps NULL.
    level = F.when(F.col("has_row").isNull(), F.lit(UNKNOWN)).otherwise(F.col("level"))
    return (people.join(best, "person_id", "left")
            .groupBy("unit_code", level.alias("level"))
            .agg(F.count(F.lit(1)).alias("people")))
