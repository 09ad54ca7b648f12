"""Conformed, keyed tables built from the extracts.

Each pipeline adds the person's badge, audit times and a SHA-1 row key,
replaces labels by dictionary codes where the target table wants codes, and
keeps one row per key (the greatest, compared column by column in output
order). The results are upserted into their keyed tables by ``row_key``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.conform import (add_audit_times, add_name_initials, add_resource_path,
                                          add_row_key, lookup_join, recode_flags, recode_values)
from rosterflow.operators.dedup import greatest_per_key, latest_per_key
from rosterflow.operators.lookups import (bounded_broadcast, distinct_units, encode_labels,
                                          same_drop, with_badge)

PHOTO_TEMPLATE = "/res/j_header/%s.jpg"  # photo path of a person, by person_id
DISTRICT_RECODE = {"云南昆明盘龙": "530103"}  # district label recoded to its region code

PERSON_COLUMNS = ["row_key", "name", "person_id", "badge", "sex_code", "birth_date", "origin_code",
                  "birthplace_code", "ethnicity_code", "health_code", "work_start_date",
                  "affiliation_code", "affiliation_date", "status_code", "specialty", "home_unit",
                  "name_initials", "photo_path", "created_at"]
# (label column, dictionary domain, code column) of the person master; sex is required.
PERSON_CODES = [
    ("sex_label", "xb", "sex_code"),
    ("origin_label", "xzdq", "origin_code"),
    ("birthplace_label", "xzdq", "birthplace_code"),
    ("ethnicity_label", "mz", "ethnicity_code"),
    ("health_label", "p_jkzk", "health_code"),
    ("affiliation_label", "zzmm", "affiliation_code"),
    ("status_label", "jy_ryzt", "status_code"),
]
APPOINTMENT_COLUMNS = ["row_key", "name", "badge", "person_id", "unit_code", "unit_short_name",
                       "is_leadership_member", "member_type", "title", "is_leadership_post",
                       "post_order", "team_order", "start_date", "start_doc", "selection_method",
                       "is_exceptional", "status", "end_date", "end_doc", "change_reason",
                       "output_flag", "primary_post", "created_at", "updated_at"]
APPOINTMENT_FLAGS = ["is_leadership_member", "is_leadership_post", "is_exceptional"]
RANK_COLUMNS = ["row_key", "name", "person_id", "badge", "rank_label", "rank_code", "approved_date",
                "approval_doc", "end_date", "status", "created_at", "updated_at"]
QUALIFICATION_COLUMNS = ["row_key", "name", "person_id", "badge", "qualification", "category",
                         "obtained_date", "route", "assessor", "created_at", "updated_at"]
EDUCATION_COLUMNS = ["row_key", "name", "person_id", "badge", "level", "enrolled_date",
                     "graduated_date", "study_length", "school", "major", "major_category",
                     "degree_name", "degree", "degree_date", "created_at", "updated_at"]
AWARD_COLUMNS = ["row_key", "name", "person_id", "badge", "award", "category", "approved_date",
                 "authority", "authority_level", "revoked_date", "created_at", "updated_at"]
EXIT_COLUMNS = ["row_key", "name", "person_id", "badge", "exit_type", "exit_date", "destination",
                "approved_by", "created_at", "updated_at"]
FAMILY_COLUMNS = ["row_key", "name", "person_id", "badge", "relative_name", "relation_label",
                  "relation_code", "birth_date", "affiliation_code", "employer", "created_at",
                  "updated_at"]
UNIT_COLUMNS = ["row_key", "unit_name", "unit_short_name", "unit_code", "district_code",
                "external_code", "sort_order", "created_at", "updated_at"]
UNIT_SOURCE_COLUMNS = ["unit_name", "unit_short_name", "unit_code", "district_label", "reports_to",
                       "grade", "category", "admin_quota", "service_quota", "section_leader_quota",
                       "head_quota", "deputy_quota", "remarks"]
QUOTA_COLUMNS = ["row_key", "unit_code", "admin_quota", "service_quota", "section_leader_quota",
                 "head_quota", "deputy_quota", "created_at", "updated_at"]

# Key fields hashed into each table's row_key, in order.
KEY_FIELDS = {
    "person_master": ["name", "person_id"],
    "appointment_history": ["person_id", "unit_name", "start_date", "end_date", "title"],
    "rank_history": ["person_id", "rank_label", "approved_date"],
    "qualification_history": ["person_id", "qualification"],
    "education_history": ["person_id", "level_code", "enrolled_date", "school"],
    "award_history": ["person_id", "approved_date"],
    "exit_records": ["person_id", "exit_date"],
    "family_relations": ["person_id", "relative_name", "relation_label"],
    "unit_master": ["unit_code"],
    "unit_quotas": ["unit_code"],
}


def with_codes(df: DataFrame, dictionary: DataFrame, spec, required: set[str] | None = None) -> DataFrame:
    """Add each spec's code column by dictionary lookup (see ``encode_labels``)."""
    return encode_labels(df, dictionary, spec, required=required or set())


def keyed(df: DataFrame, key_fields: list[str], columns: list[str],
          order_by: list[str] | None = None, insert_only: tuple[str, ...] = ("created_at",)) -> DataFrame:
    """Add the row key and keep one row per key: the greatest in ``columns``
    order, or with ``order_by`` (for rows from file drops) the latest by those
    columns, with the ``insert_only`` columns of the key's first drop."""
    df = add_row_key(df, key_fields)
    if order_by:
        return latest_per_key(df, "row_key", order_by, columns, insert_only)
    return greatest_per_key(df, "row_key", columns)


def audited(df: DataFrame, run_ts, updated: bool = True) -> DataFrame:
    return add_audit_times(df, run_ts, updated)


def person_master(persons: DataFrame, dictionary: DataFrame, badges: DataFrame,
                  run_ts: datetime | str, order_by: list[str] | None = None) -> DataFrame:
    """Staff extract to the person master: seven labels to codes (an unknown
    sex label drops the person), badge, name initials, photo path, creation
    time and row key of name and person_id."""
    df = conform_persons(persons, dictionary, badges, run_ts)
    if order_by:
        return latest_per_key(df, "row_key", order_by, PERSON_COLUMNS, ("created_at",))
    return greatest_per_key(df, "row_key", PERSON_COLUMNS)


def conform_persons(persons: DataFrame, dictionary: DataFrame, badges: DataFrame,
                    run_ts: datetime | str) -> DataFrame:
    """Person rows with codes, badge, initials, photo path, created_at and
    row_key, before one row per key is chosen (other columns pass through)."""
    df = with_codes(persons, dictionary, PERSON_CODES, required={"sex_label"})
    df = with_badge(df, badges)
    df = add_name_initials(df, "name")
    df = add_resource_path(df, "person_id", PHOTO_TEMPLATE, "photo_path")
    df = audited(df, run_ts, updated=False)
    return add_row_key(df, KEY_FIELDS["person_master"])


def appointment_history(appointments: DataFrame, units: DataFrame, badges: DataFrame,
                        run_ts: datetime | str, order_by: list[str] | None = None) -> DataFrame:
    """Post appointments with unit code and short name by exact unit name (a
    name under two codes gives a row each), yes/no flags as 1/2, badge, audit
    times and row key."""
    on = ["unit_name", *same_drop(units)]
    lut = distinct_units(units).select(*on, "unit_code", "unit_short_name")
    df = lookup_join(appointments, bounded_broadcast(lut), on, ["unit_code", "unit_short_name"])
    df = recode_flags(df, APPOINTMENT_FLAGS)
    df = audited(with_badge(df, badges), run_ts)
    return keyed(df, KEY_FIELDS["appointment_history"], APPOINTMENT_COLUMNS, order_by)


def rank_history(ranks: DataFrame, dictionary: DataFrame, badges: DataFrame,
                 run_ts: datetime | str, order_by: list[str] | None = None) -> DataFrame:
    """Rank grants with the rank label's code (label kept), badge, audit times, key."""
    df = with_codes(ranks, dictionary, [("rank_label", "jy_zwjb", "rank_code")])
    df = audited(with_badge(df, badges), run_ts)
    return keyed(df, KEY_FIELDS["rank_history"], RANK_COLUMNS, order_by)


def qualification_history(qualifications: DataFrame, badges: DataFrame,
                          run_ts: datetime | str, order_by: list[str] | None = None) -> DataFrame:
    """Professional qualifications with badge, audit times and key."""
    df = audited(with_badge(qualifications, badges), run_ts)
    return keyed(df, KEY_FIELDS["qualification_history"], QUALIFICATION_COLUMNS, order_by)


def education_history(education: DataFrame, badges: DataFrame, run_ts: datetime | str,
                      order_by: list[str] | None = None) -> DataFrame:
    """Education records; level_code only enters the key."""
    df = audited(with_badge(education, badges), run_ts)
    return keyed(df, KEY_FIELDS["education_history"], EDUCATION_COLUMNS, order_by)


def award_history(awards: DataFrame, badges: DataFrame, run_ts: datetime | str,
                  order_by: list[str] | None = None) -> DataFrame:
    """Awards and sanctions together; two on one person and date share a key."""
    df = audited(with_badge(awards, badges), run_ts)
    return keyed(df, KEY_FIELDS["award_history"], AWARD_COLUMNS, order_by)


def exit_records(exits: DataFrame, badges: DataFrame, run_ts: datetime | str,
                 order_by: list[str] | None = None) -> DataFrame:
    """Exits from service with badge, audit times and key."""
    df = audited(with_badge(exits, badges), run_ts)
    return keyed(df, KEY_FIELDS["exit_records"], EXIT_COLUMNS, order_by)


def family_relations(family: DataFrame, dictionary: DataFrame, badges: DataFrame,
                     run_ts: datetime | str, order_by: list[str] | None = None) -> DataFrame:
    """Family members: relation code (label kept), affiliation code (label
    dropped), badge, audit times, key."""
    df = with_codes(family, dictionary, [("relation_label", "p_jtgx", "relation_code"),
                                         ("affiliation_label", "zzmm", "affiliation_code")])
    df = audited(with_badge(df, badges), run_ts)
    return keyed(df, KEY_FIELDS["family_relations"], FAMILY_COLUMNS, order_by)


def unit_master(units: DataFrame, unit_codes: DataFrame, run_ts: datetime | str,
                order_by: list[str] | None = None) -> DataFrame:
    """Units with district recode, external code and sort order (several
    crosswalk rows give a row each), audit times and key of unit_code."""
    codes = unit_codes.select(F.col("unit_code").alias("__code"), "external_code", "sort_order")
    df = distinct_units(units)
    df = df.join(bounded_broadcast(codes), df["unit_code"] == F.col("__code"), "left").drop("__code")
    df = recode_values(df, "district_label", DISTRICT_RECODE, "", out="district_code")
    df = audited(df, run_ts)
    return keyed(df, KEY_FIELDS["unit_master"], UNIT_COLUMNS, order_by, ("unit_name", "created_at"))


def unit_quotas(units: DataFrame, run_ts: datetime | str,
                order_by: list[str] | None = None) -> DataFrame:
    """Each unit's five staffing quotas, as text, keyed by unit_code."""
    df = audited(distinct_units(units), run_ts)
    return keyed(df, KEY_FIELDS["unit_quotas"], QUOTA_COLUMNS, order_by)
