import pytest

from rosterflow import jobs
from rosterflow.plans.record_checks import duplicate_appointments
from tests.oracle import assert_matches, read_sql

NAMES = ["duplicate_appointments", "service_record_conflicts", "career_post_reconciliation", "relatives_in_service",
         "unit_vacancy_forecast", "rank_promotion_latency"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(jobs, name)(spark, odd), odd, read_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_matches(getattr(jobs, name)(spark, sf001), sf001, read_sql(name))


def test_blank_fields_match_anything_but_not_through_a_third_row(spark):
    # Made-up appointments: b lacks the title, so it matches a and c, which do not match each other.
    rows = [("p", "u", "chief", "x"), ("p", "u", "chief", "x"), ("p", "u", None, "x"), ("p", "u", "clerk", "x"),
            ("q", "u", "chief", ""), ("q", "u", "chief", None), ("q", "v", " ", "x"), ("q", "v", "clerk", "x"),
            ("p", None, "", "x"), ("p", None, "chief", "")]
    df = spark.createDataFrame(rows, "person_id string, unit_name string, title string, status string")
    assert {tuple(r) for r in duplicate_appointments(df).collect()} == {("u", 1, 5), (None, 0, 2)}


def test_rows_are_not_grouped_by_all_their_columns(spark, odd):
    plan = duplicate_appointments(spark.read.parquet(f"{odd}/appointments.parquet"))._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert exchanged and not any("primary_post" in line for line in exchanged)


def test_person_versions_end_in_the_merged_master(spark, odd):
    versions = [r.asDict() for r in jobs.person_versions(spark, odd).collect()]
    record = list(versions[0])[5:]
    by_key = {}
    for v in sorted(versions, key=lambda v: v["version"]):
        by_key.setdefault(v["row_key"], []).append(v)
    merged = {r.row_key: [r[c] for c in record] for r in jobs.merge_drop_persons(spark, odd).collect() if r.row_key}
    assert {k: [v[-1][c] for c in record] for k, v in by_key.items()} == merged
    assert any(len(v) > 1 for v in by_key.values())
    for chain in by_key.values():
        assert [v["version"] for v in chain] == list(range(1, len(chain) + 1)) and chain[-1]["valid_to"] is None
        for a, b in zip(chain, chain[1:]):
            assert a["valid_to"] == b["valid_from"] and [a[c] for c in record] != [b[c] for c in record]
