"""Job entry points: each reads the extracts of one data folder and returns
the job's result as a DataFrame. Parameters that a scheduler would pass (the
run time, the report calendar, a reference date) have defaults so that every
job can run from a folder alone.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.months import month_calendar
from rosterflow.plans import (analytics, careers, drops, keys_and_labels, outlook, pipelines, record_checks,
                              service, staffing)
from rosterflow.session import new_work_dir
from rosterflow.sources.delimited import extract_rejects as reject_lines
from rosterflow.sources.delimited import parse_extract_lines as parse_lines
from rosterflow.sources.snapshots import merge_into_snapshot, read_snapshot, write_snapshot
from rosterflow.sources.tables import Extracts

# Default report calendar and reference date of the analytics jobs.
CALENDAR_FIRST = "201901"
CALENDAR_LAST = "202606"
REFERENCE_DATE = "20260630"
# Default run time stamped on conformed rows.
DEFAULT_RUN_TS = datetime(2026, 6, 30, 8, 0, 0)
# Default run time of rows loaded from file drops.
DROP_RUN_TS = datetime(2026, 12, 31, 8, 0, 0)


def default_calendar(spark: SparkSession) -> DataFrame:
    return month_calendar(spark, CALENDAR_FIRST, CALENDAR_LAST)


def staffing_report(spark: SparkSession, data_dir: str, calendar: DataFrame | None = None) -> DataFrame:
    """Monthly headcount, arrivals and departures per unit (the report table)."""
    src = Extracts(spark, data_dir)
    cal = calendar if calendar is not None else default_calendar(spark)
    return staffing.staffing_report(src.appointments, src.units, cal)


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts held at each month-end per unit."""
    src = Extracts(spark, data_dir)
    return staffing.monthly_headcount(src.appointments, src.units, default_calendar(spark))


def monthly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments starting in each calendar month per unit."""
    src = Extracts(spark, data_dir)
    return staffing.monthly_arrivals(src.appointments, src.units, default_calendar(spark))


def monthly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments ending in each calendar month per unit."""
    src = Extracts(spark, data_dir)
    return staffing.monthly_departures(src.appointments, src.units, default_calendar(spark))


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per appointment and calendar month-end at which it is held."""
    src = Extracts(spark, data_dir)
    return staffing.active_months(src.appointments, src.units, default_calendar(spark))


def _publish(spark: SparkSession, df: DataFrame, table: str, target: str | None,
             insert_only: list[str] | None = None, update_cols: list[str] | None = None) -> DataFrame:
    """Upsert a conformed table into its keyed snapshot table on row_key and
    return the table as read back. Without a target the table goes to a fresh
    folder below the shared checkpoint folder."""
    path = target or new_work_dir(spark, table)
    return merge_into_snapshot(df, path, "row_key", insert_only=insert_only, update_cols=update_cols)


def person_master(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                  target: str | None = None) -> DataFrame:
    """Keyed person master, upserted with created_at insert-only."""
    src = Extracts(spark, data_dir)
    df = pipelines.person_master(src.persons, src.code_dictionary, src.badges, run_ts)
    return _publish(spark, df, "person_master", target, insert_only=["created_at"])


def appointment_history(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                        target: str | None = None) -> DataFrame:
    """Keyed appointment table."""
    src = Extracts(spark, data_dir)
    df = pipelines.appointment_history(src.appointments, src.units, src.badges, run_ts)
    return _publish(spark, df, "appointment_history", target, insert_only=["created_at"])


def rank_history(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                 target: str | None = None) -> DataFrame:
    """Keyed rank table."""
    src = Extracts(spark, data_dir)
    df = pipelines.rank_history(src.ranks, src.code_dictionary, src.badges, run_ts)
    return _publish(spark, df, "rank_history", target, insert_only=["created_at"])


def education_history(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                      target: str | None = None) -> DataFrame:
    """Keyed education table."""
    src = Extracts(spark, data_dir)
    df = pipelines.education_history(src.education, src.badges, run_ts)
    return _publish(spark, df, "education_history", target, insert_only=["created_at"])


def award_history(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                  target: str | None = None) -> DataFrame:
    """Keyed award and sanction table."""
    src = Extracts(spark, data_dir)
    df = pipelines.award_history(src.awards, src.badges, run_ts)
    return _publish(spark, df, "award_history", target, insert_only=["created_at"])


def exit_records(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                 target: str | None = None) -> DataFrame:
    """Keyed exit table."""
    src = Extracts(spark, data_dir)
    df = pipelines.exit_records(src.exits, src.badges, run_ts)
    return _publish(spark, df, "exit_records", target, insert_only=["created_at"])


def family_relations(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                     target: str | None = None) -> DataFrame:
    """Keyed family table."""
    src = Extracts(spark, data_dir)
    df = pipelines.family_relations(src.family, src.code_dictionary, src.badges, run_ts)
    return _publish(spark, df, "family_relations", target, insert_only=["created_at"])


def unit_master(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                target: str | None = None) -> DataFrame:
    """Keyed unit table; unit_name is insert-only."""
    src = Extracts(spark, data_dir)
    df = pipelines.unit_master(src.units, src.unit_codes, run_ts)
    return _publish(spark, df, "unit_master", target, insert_only=["unit_name", "created_at"])


def unit_quotas(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                target: str | None = None) -> DataFrame:
    """Keyed quota table."""
    src = Extracts(spark, data_dir)
    df = pipelines.unit_quotas(src.units, run_ts)
    return _publish(spark, df, "unit_quotas", target, insert_only=["created_at"])


def career_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every career history split into its numbered entries."""
    return careers.career_entries(Extracts(spark, data_dir).persons)


def career_timeline(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Dated career rows per person, upserted into the career table."""
    src = Extracts(spark, data_dir)
    df = careers.career_timeline(src.persons, src.badges)
    return _publish(spark, df, "career_timeline", target)


def career_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in months between consecutive career entries."""
    return careers.career_gaps(Extracts(spark, data_dir).persons)


def name_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinyin-initial search key of every distinct name."""
    return keys_and_labels.name_initials(Extracts(spark, data_dir).persons)


def row_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row key of every distinct person identity (name and ID)."""
    return keys_and_labels.row_key_index(Extracts(spark, data_dir).persons)


def label_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels the code dictionary does not know, per source column."""
    src = Extracts(spark, data_dir)
    tables = {"persons": src.persons, "ranks": src.ranks, "family": src.family}
    return keys_and_labels.label_code_audit(tables, src.code_dictionary)


def appointment_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment dates as month keys with validity flags."""
    return keys_and_labels.appointment_month_keys(Extracts(spark, data_dir).appointments)


def complete_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every file drop."""
    return drops.complete_drops(Extracts(spark, data_dir).drop_lines)


def parse_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract lines of all drops as positional fields, headers dropped."""
    return parse_lines(Extracts(spark, data_dir).drop_lines)


def extract_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Quarantine of lines too short for their layout, written as a table."""
    rejects = reject_lines(Extracts(spark, data_dir).drop_lines)
    path = target or new_work_dir(spark, "extract_rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def archive_drops(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw lines of complete drops archived by load stamp and drop."""
    lines = Extracts(spark, data_dir).drop_lines
    rows = drops.archive_rows(lines, drops.complete_drops(lines))
    path = target or new_work_dir(spark, "archive")
    drops.write_archive(rows, path)
    # Read with the declared schema so partition values stay text (stamps, ids).
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def qualification_history(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                          target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Keyed qualification table from the A06 files of all drops; their lines
    that are too short are written to the quarantine folder."""
    src = Extracts(spark, data_dir)
    short = reject_lines(src.drop_lines.filter(F.col("file_name") == "A06.csv"))
    short.write.parquet(quarantine or new_work_dir(spark, "qualification_rejects"))
    df = drops.qualification_history(src.drop_lines, src.badges, run_ts)
    return _publish(spark, df, "qualification_history", target, insert_only=["created_at"])


def merge_drop_persons(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                       drop_run_ts=DROP_RUN_TS, target: str | None = None) -> DataFrame:
    """Person master from the extract, then the person rows of all complete
    drops applied in completion order, written as the table's next version."""
    src = Extracts(spark, data_dir)
    path = target or new_work_dir(spark, "person_master")
    master = pipelines.person_master(src.persons, src.code_dictionary, src.badges, run_ts)
    write_snapshot(master, path)
    rows = drops.drop_person_rows(src.drop_lines, src.code_dictionary, src.badges, drop_run_ts)
    merged = drops.merge_drop_persons(read_snapshot(spark, path), rows)
    return spark.read.parquet(write_snapshot(merged, path))


def person_change_log(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                      drop_run_ts=DROP_RUN_TS) -> DataFrame:
    """Which person fields each complete drop changes."""
    src = Extracts(spark, data_dir)
    master = pipelines.person_master(src.persons, src.code_dictionary, src.badges, run_ts)
    rows = drops.drop_person_rows(src.drop_lines, src.code_dictionary, src.badges, drop_run_ts)
    return drops.person_change_log(master, rows)


def person_versions(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS,
                    drop_run_ts=DROP_RUN_TS) -> DataFrame:
    """Every version of each person's master record as complete drops change it."""
    src = Extracts(spark, data_dir)
    master = pipelines.person_master(src.persons, src.code_dictionary, src.badges, run_ts)
    return drops.person_versions(master, drops.drop_person_rows(src.drop_lines, src.code_dictionary, src.badges,
                                                                drop_run_ts))


def drop_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order and line counts of every complete drop, computed in batch."""
    return drops.drop_load_log(Extracts(spark, data_dir).drop_lines)


def full_extract_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the first complete drop into every keyed table and the report;
    returns each target table's row count."""
    from rosterflow.streaming.drops import DropContext
    from rosterflow.streaming.drops import full_extract_load as load_one
    src = Extracts(spark, data_dir)
    root = warehouse or new_work_dir(spark, "full_load")
    ctx = DropContext(state_dir=f"{root}/state", warehouse=f"{root}/warehouse",
                      dictionary=src.code_dictionary, units=src.units, unit_codes=src.unit_codes)
    return load_one(src.drop_lines, ctx)


def _private_database(name: str):
    from rosterflow.sources.jdbc import embedded_derby
    return embedded_derby(f"{name}_{uuid.uuid4().hex[:12]}")


def jdbc_upsert(spark: SparkSession, data_dir: str, first_run_ts=DEFAULT_RUN_TS,
                second_run_ts=DROP_RUN_TS, database=None) -> DataFrame:
    """Upsert the person master into a database table twice (two run times);
    created_at keeps the first run's time. Without a database an in-memory
    one private to this process is used."""
    from rosterflow.sources.jdbc import jdbc_upsert as upsert_rows
    src = Extracts(spark, data_dir)
    db = database or _private_database("person")
    upsert_rows(pipelines.person_master(src.persons, src.code_dictionary, src.badges, first_run_ts),
                db, "person_master", "row_key", insert_only=["created_at"])
    second = pipelines.person_master(src.persons, src.code_dictionary, src.badges, second_run_ts)
    return upsert_rows(second, db, "person_master", "row_key", insert_only=["created_at"])


def jdbc_append(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS, database=None) -> DataFrame:
    """Append the unit quota rows to a database table twice and read it back."""
    from rosterflow.sources.jdbc import jdbc_append as append_rows
    from rosterflow.sources.jdbc import jdbc_scan
    db = database or _private_database("quota")
    rows = pipelines.unit_quotas(Extracts(spark, data_dir).units, run_ts)
    append_rows(rows, db, "unit_quotas")
    append_rows(rows, db, "unit_quotas")
    return jdbc_scan(spark, db, "unit_quotas").select(*rows.columns)


def jdbc_reload(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS, database=None) -> DataFrame:
    """Load the unit master into a database table, then truncate and reload it."""
    from rosterflow.sources.jdbc import jdbc_reload as reload_rows
    from rosterflow.sources.jdbc import jdbc_scan
    src = Extracts(spark, data_dir)
    db = database or _private_database("unit")
    rows = pipelines.unit_master(src.units, src.unit_codes, run_ts)
    reload_rows(rows, db, "unit_master")
    reload_rows(rows, db, "unit_master")
    return jdbc_scan(spark, db, "unit_master").select(*rows.columns)


def staffing_report_load(spark: SparkSession, data_dir: str, calendar: DataFrame | None = None,
                         target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The report job end to end: quarantine appointments whose dates cannot
    be read, compute the report over the calendar (e.g. read from the
    database's month table) and upsert it on row_key, counts only. Returns the
    report table as read back."""
    src = Extracts(spark, data_dir)
    root = new_work_dir(spark, "staffing")
    staffing.rejected_appointments(src.appointments).write.parquet(
        quarantine or f"{root}/quarantine")
    cal = calendar if calendar is not None else default_calendar(spark)
    report = staffing.staffing_report(src.appointments, src.units, cal)
    return merge_into_snapshot(report, target or f"{root}/report", "row_key",
                               update_cols=["headcount", "arrivals", "departures"])


def award_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards and sanctions per year and category."""
    return analytics.award_summary(Extracts(spark, data_dir).awards)


def exit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """People leaving per year and exit type."""
    return analytics.exit_summary(Extracts(spark, data_dir).exits)


def duplicate_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """National IDs recorded under more than one name."""
    return analytics.duplicate_person_ids(Extracts(spark, data_dir).persons)


def badge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with several badges and badges shared by several people."""
    return analytics.badge_conflicts(Extracts(spark, data_dir).badges)


def orphan_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose person ID is missing from the person extract."""
    src = Extracts(spark, data_dir)
    names = ["appointments", "ranks", "education", "awards", "exits", "family", "badges"]
    return analytics.orphan_history_rows(src.persons, {n: src.table(n) for n in names})


def id_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """National ID validity: form, check character, embedded birth date."""
    return analytics.id_number_check(Extracts(spark, data_dir).persons)


def person_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per person for search and display."""
    src = Extracts(spark, data_dir)
    return analytics.person_dossier(src.persons, src.appointments, src.ranks, src.awards, src.family)


def leadership_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving leadership posts per unit against head plus deputy quota."""
    src = Extracts(spark, data_dir)
    return analytics.leadership_posts(src.appointments, src.units)


def unit_staffing_vs_quota(spark: SparkSession, data_dir: str, day: str = REFERENCE_DATE) -> DataFrame:
    """Posts held on a date per unit against its quota."""
    src = Extracts(spark, data_dir)
    return analytics.unit_staffing_vs_quota(src.appointments, src.units, day)


def current_posts(spark: SparkSession, data_dir: str, day: str = REFERENCE_DATE) -> DataFrame:
    """Who holds which post on a date."""
    src = Extracts(spark, data_dir)
    return analytics.current_posts(src.appointments, src.units, src.badges, day)


def unit_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of people between units per year."""
    src = Extracts(spark, data_dir)
    return analytics.unit_transfers(src.appointments, src.units)


def tenure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure of ended posts per unit."""
    src = Extracts(spark, data_dir)
    return analytics.tenure_stats(src.appointments, src.units)


def turnover_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly departures per unit against average headcount."""
    return analytics.turnover_by_year(staffing_report(spark, data_dir))


def age_profile(spark: SparkSession, data_dir: str, day: str = REFERENCE_DATE) -> DataFrame:
    """Age bands of post holders per unit on a date."""
    src = Extracts(spark, data_dir)
    return analytics.age_profile(src.appointments, src.units, src.persons, day)


def headcount_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount per district and for the whole bureau."""
    src = Extracts(spark, data_dir)
    return analytics.headcount_by_district(monthly_headcount(spark, data_dir), src.units)


def monthly_staffing_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount per unit and post title."""
    src = Extracts(spark, data_dir)
    hc = staffing.monthly_headcount(src.appointments, src.units, default_calendar(spark), by=["title"])
    return hc.select("month", "unit_code", "title", "headcount")


def unit_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's chain of parents to the root."""
    return analytics.unit_hierarchy_paths(Extracts(spark, data_dir).units)


def headcount_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount of each unit including the units beneath it."""
    src = Extracts(spark, data_dir)
    return analytics.headcount_hierarchy_rollup(monthly_headcount(spark, data_dir),
                                                analytics.unit_hierarchy_paths(src.units))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person IDs linked through shared badges, as clusters."""
    src = Extracts(spark, data_dir)
    return analytics.identity_clusters(src.persons, src.badges)


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile tenure per unit."""
    src = Extracts(spark, data_dir)
    return analytics.approx_tenure_quantiles(src.appointments, src.units)


def approx_distinct_people_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people ever appointed per unit."""
    src = Extracts(spark, data_dir)
    return analytics.approx_distinct_people_per_unit(src.appointments, src.units)


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent post titles per unit."""
    src = Extracts(spark, data_dir)
    return analytics.approx_top_titles(src.appointments, src.units)


def rank_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average months in each rank before the next grant."""
    return analytics.rank_progression(Extracts(spark, data_dir).ranks)


def rank_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """People holding each rank at each month-end."""
    return analytics.rank_at_month_end(Extracts(spark, data_dir).ranks, default_calendar(spark))


def education_mix(spark: SparkSession, data_dir: str, day: str = REFERENCE_DATE) -> DataFrame:
    """Highest education level of post holders per unit."""
    src = Extracts(spark, data_dir)
    people = current_posts(spark, data_dir, day).select("person_id", "unit_code").distinct()
    return analytics.education_mix(people, src.education)


def exit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit probability of every person, from a model trained on recorded exits."""
    from rosterflow.plans.exit_risk import exit_prediction as predict
    src = Extracts(spark, data_dir)
    return predict(src.persons, src.appointments, src.ranks, src.awards, src.exits,
                   reference_year=int(REFERENCE_DATE[:4]))


def load_text_extracts(spark: SparkSession, folder: str, warehouse: str | None = None,
                       run_ts=DEFAULT_RUN_TS, calendar: DataFrame | None = None) -> DataFrame:
    """Full load from a folder of delimited extracts (``A01.csv`` ... ``B01.csv``,
    ``badges.csv``, ``unit_codes.csv`` and the ``;``-separated
    ``dictionary.csv``): every conformed table and the staffing report are
    upserted into ``warehouse``, short lines go to ``extract_rejects``.
    Returns one row per target table with its row count."""
    from rosterflow.sources.delimited import read_extract
    from rosterflow.sources.layouts import (DICTIONARY_LAYOUT, DICTIONARY_SEPARATOR, LAYOUTS,
                                            UNIT_CODES_LAYOUT)
    root = (warehouse or new_work_dir(spark, "text_load")).rstrip("/")
    base = folder.rstrip("/")
    ext, rejects = {}, []
    for name, layout in LAYOUTS.items():
        rows, bad = read_extract(spark, f"{base}/{name}", layout)
        ext[layout.table] = rows
        rejects.append(bad.withColumn("file_name", F.lit(name)))
    dictionary, _ = read_extract(spark, f"{base}/{DICTIONARY_LAYOUT.file_name}", DICTIONARY_LAYOUT,
                                 sep=DICTIONARY_SEPARATOR)
    unit_codes, _ = read_extract(spark, f"{base}/{UNIT_CODES_LAYOUT.file_name}", UNIT_CODES_LAYOUT)
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    all_rejects.write.mode("overwrite").parquet(f"{root}/extract_rejects")
    badges = ext["badges"]
    tables = {
        "person_master": (pipelines.person_master(ext["persons"], dictionary, badges, run_ts), ["created_at"]),
        "appointment_history": (pipelines.appointment_history(ext["appointments"], ext["units"], badges, run_ts),
                                ["created_at"]),
        "rank_history": (pipelines.rank_history(ext["ranks"], dictionary, badges, run_ts), ["created_at"]),
        "qualification_history": (pipelines.qualification_history(ext["qualifications"], badges, run_ts),
                                  ["created_at"]),
        "education_history": (pipelines.education_history(ext["education"], badges, run_ts), ["created_at"]),
        "award_history": (pipelines.award_history(ext["awards"], badges, run_ts), ["created_at"]),
        "exit_records": (pipelines.exit_records(ext["exits"], badges, run_ts), ["created_at"]),
        "family_relations": (pipelines.family_relations(ext["family"], dictionary, badges, run_ts),
                             ["created_at"]),
        "career_timeline": (careers.career_timeline(ext["persons"], badges), []),
        "unit_master": (pipelines.unit_master(ext["units"], unit_codes, run_ts), ["unit_name", "created_at"]),
        "unit_quotas": (pipelines.unit_quotas(ext["units"], run_ts), ["created_at"]),
    }
    counts = []
    for table, (df, insert_only) in tables.items():
        merged = merge_into_snapshot(df, f"{root}/{table}", "row_key", insert_only=insert_only)
        counts.append(merged.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows"))
    cal = calendar if calendar is not None else default_calendar(spark)
    report = staffing.staffing_report(ext["appointments"], ext["units"], cal)
    merged = merge_into_snapshot(report, f"{root}/staffing_report", "row_key",
                                 update_cols=["headcount", "arrivals", "departures"])
    counts.append(merged.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("staffing_report").alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def appointment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments the staffing report cannot use, with the reason: a blank
    or unreadable start, or an unreadable end."""
    src = Extracts(spark, data_dir)
    return staffing.rejected_appointments(src.appointments).select(
        "person_id", "unit_name", "title", "start_date", "end_date", "status", "reason")


def duplicate_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment rows per unit that repeat another, exactly or but for blank fields."""
    return record_checks.duplicate_appointments(Extracts(spark, data_dir).appointments)


def service_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts before work began; posts, ranks and awards after leaving service."""
    src = Extracts(spark, data_dir)
    return record_checks.service_record_conflicts(src.persons, src.appointments, src.ranks, src.awards, src.exits)


def career_post_reconciliation(spark: SparkSession, data_dir: str, last_month: str = CALENDAR_LAST) -> DataFrame:
    """Months in post that no entry of the person's career history accounts for."""
    src = Extracts(spark, data_dir)
    return record_checks.career_post_reconciliation(src.persons, src.appointments, last_month)


def relatives_in_service(spark: SparkSession, data_dir: str, day: str = REFERENCE_DATE) -> DataFrame:
    """Serving staff whose declared relatives may serve too, and the units they share."""
    src = Extracts(spark, data_dir)
    posts = analytics.held_on(analytics.dated8(src.appointments, src.units), day).select("person_id", "unit_code")
    return record_checks.relatives_in_service(src.family, src.persons, posts)


def unit_vacancy_forecast(spark: SparkSession, data_dir: str, first: str = "202507",
                          last: str = CALENDAR_LAST) -> DataFrame:
    """Months until each unit reaches its quota at the net arrivals of the year from ``first`` to ``last``."""
    src = Extracts(spark, data_dir)
    return outlook.unit_vacancy_forecast(src.appointments, src.units, month_calendar(spark, first, last))


def rank_promotion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from starting work to each rank, per year of starting."""
    src = Extracts(spark, data_dir)
    return outlook.rank_promotion_latency(src.persons, src.ranks)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffing figures that each complete drop changes in the report, with old and new values."""
    src = Extracts(spark, data_dir)
    order = drops.load_order(drops.complete_drops(src.drop_lines))
    return staffing.restatements(src.appointments, drops.drop_extract(src.drop_lines, "A02.csv", order), order, src.units,
                                 default_calendar(spark))


def table_version_retention(spark: SparkSession, data_dir: str, keep_days: int = 30, table: str | None = None) -> DataFrame:
    """Merge every complete drop into the person table, then remove the versions nobody can still need."""
    src = Extracts(spark, data_dir)
    master = pipelines.person_master(src.persons, src.code_dictionary, src.badges, DEFAULT_RUN_TS)
    rows = drops.drop_person_rows(src.drop_lines, src.code_dictionary, src.badges, DROP_RUN_TS)
    order = drops.load_order(drops.complete_drops(src.drop_lines))
    return drops.merge_and_expire(master, rows, order, table or new_work_dir(spark, "person-versions"), keep_days)


def staff_retention_curve(spark: SparkSession, data_dir: str, last_month: str = CALENDAR_LAST) -> DataFrame:
    """Share of each year's new staff still in service after any number of months."""
    src = Extracts(spark, data_dir)
    return service.staff_retention_curve(src.persons, src.exits, last_month)


def promotion_waiting_list(spark: SparkSession, data_dir: str, day: str = REFERENCE_DATE) -> DataFrame:
    """Time that serving people have waited in their rank, compared with past promotions out of it."""
    src = Extracts(spark, data_dir)
    return service.promotion_waiting_list(src.ranks, src.appointments, src.units, day)


def post_vacancies(spark: SparkSession, data_dir: str, last_month: str = CALENDAR_LAST) -> DataFrame:
    """Months in which posts stood empty between two holders."""
    src = Extracts(spark, data_dir)
    return service.post_vacancies(src.appointments, src.units, last_month)


def unit_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit names that the report cannot match, with the most similar units."""
    src = Extracts(spark, data_dir)
    return service.unit_name_repairs(src.appointments, src.units)
