"""Positional layouts of the delimited extracts (zero-based field positions).

Each extract is comma-separated text with a header line and no quoting. A
layout names the positions the pipelines read; other positions are ignored.
``width`` is the least number of fields a usable line has.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    file_name: str
    table: str
    width: int
    fields: tuple[tuple[int, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for _, n in self.fields]


LAYOUTS = {
    "A01.csv": Layout("A01.csv", "persons", 29, (
        (0, "name"), (1, "person_id"), (2, "sex_label"), (3, "birth_date"), (4, "origin_label"),
        (5, "birthplace_label"), (7, "ethnicity_label"), (8, "health_label"), (9, "work_start_date"),
        (11, "affiliation_label"), (12, "affiliation_date"), (16, "status_label"), (18, "specialty"),
        (20, "home_unit"), (28, "career_text"))),
    "A02.csv": Layout("A02.csv", "appointments", 19, tuple(enumerate((
        "name", "person_id", "unit_name", "is_leadership_member", "member_type", "title",
        "is_leadership_post", "post_order", "team_order", "start_date", "start_doc",
        "selection_method", "is_exceptional", "status", "end_date", "end_doc", "change_reason",
        "output_flag", "primary_post")))),
    "A05.csv": Layout("A05.csv", "ranks", 8, (
        (0, "name"), (1, "person_id"), (3, "rank_label"), (4, "approved_date"),
        (5, "approval_doc"), (6, "end_date"), (7, "status"))),
    "A06.csv": Layout("A06.csv", "qualifications", 7, tuple(enumerate((
        "name", "person_id", "qualification", "category", "obtained_date", "route", "assessor")))),
    "A08.csv": Layout("A08.csv", "education", 14, (
        (0, "name"), (1, "person_id"), (2, "level"), (3, "level_code"), (4, "degree_name"),
        (5, "degree"), (6, "enrolled_date"), (7, "graduated_date"), (8, "degree_date"),
        (9, "school"), (10, "major"), (11, "major_category"), (13, "study_length"))),
    "A14.csv": Layout("A14.csv", "awards", 9, (
        (0, "name"), (1, "person_id"), (2, "award"), (3, "category"), (4, "approved_date"),
        (5, "authority"), (6, "authority_level"), (8, "revoked_date"))),
    "A30.csv": Layout("A30.csv", "exits", 6, tuple(enumerate((
        "name", "person_id", "exit_type", "exit_date", "destination", "approved_by")))),
    "A36.csv": Layout("A36.csv", "family", 7, tuple(enumerate((
        "name", "person_id", "relative_name", "relation_label", "birth_date", "affiliation_label",
        "employer")))),
    "B01.csv": Layout("B01.csv", "units", 19, (
        (0, "unit_name"), (1, "unit_short_name"), (2, "unit_code"), (3, "district_label"),
        (4, "reports_to"), (5, "grade"), (6, "category"), (8, "admin_quota"), (9, "service_quota"),
        (15, "section_leader_quota"), (16, "head_quota"), (17, "deputy_quota"), (18, "remarks"))),
    "badges.csv": Layout("badges.csv", "badges", 2, ((0, "person_id"), (1, "badge"))),
}

# Reference files of a full extract: the code dictionary is ';'-separated.
DICTIONARY_LAYOUT = Layout("dictionary.csv", "code_dictionary", 8, (
    (4, "entry_id"), (5, "label"), (6, "domain"), (7, "code")))
DICTIONARY_SEPARATOR = ";"
UNIT_CODES_LAYOUT = Layout("unit_codes.csv", "unit_codes", 5, (
    (0, "entry_id"), (1, "unit_code"), (2, "external_code"), (4, "sort_order")))

# Files a drop must hold before it is loaded; A15 and A99 are required but not parsed.
REQUIRED_FILES = ("A01.csv", "A02.csv", "A05.csv", "A06.csv", "A08.csv", "A14.csv", "A15.csv",
                  "A30.csv", "A36.csv", "A99.csv", "B01.csv", "badges.csv")
PARSED_FILES = tuple(LAYOUTS)
