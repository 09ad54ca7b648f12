import pytest

from rosterflow import jobs
from rosterflow.sources.snapshots import merge_into_snapshot, read_snapshot, upsert
from tests.oracle import assert_matches, read_sql

TABLES = ["appointment_history", "rank_history", "education_history", "award_history",
          "exit_records", "family_relations", "unit_master", "unit_quotas"]


@pytest.mark.parametrize("name", TABLES)
def test_conformed_tables_match_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_matches(getattr(jobs, name)(spark, folder), folder, read_sql(name))


def test_person_master_matches_sql_apart_from_initials(spark, odd):
    df = jobs.person_master(spark, odd).drop("name_initials")
    assert_matches(df, odd, read_sql("person_master_coded"))


def test_upsert_golden(spark, tmp_path):
    schema = "k string, name string, v int"
    target = spark.createDataFrame([("a", "old", 1), ("b", "old", 1), ("c", "old", 1)], schema)
    source = spark.createDataFrame([("a", "new", 2, 1), ("b", "new", None, 1), ("d", "new", 3, 1),
                                    ("d", "new", 4, 2)], schema + ", seq int")
    merged = upsert(target, source, "k", update_cols=["v"], order_by=["seq"])
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("a", "old", 2), ("b", "old", None), ("c", "old", 1), ("d", "new", 4)]


def test_snapshot_merge_twice_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    src = spark.createDataFrame([("a", "x", "t0"), ("b", "y", "t0")], "row_key string, v string, created_at string")
    merge_into_snapshot(src, path, "row_key", insert_only=["created_at"])
    src2 = spark.createDataFrame([("a", "z", "t1"), ("c", "w", "t1")], "row_key string, v string, created_at string")
    merge_into_snapshot(src2, path, "row_key", insert_only=["created_at"])
    again = merge_into_snapshot(src2, path, "row_key", insert_only=["created_at"])
    want = [("a", "z", "t0"), ("b", "y", "t0"), ("c", "w", "t1")]
    assert sorted(tuple(r) for r in again.collect()) == want
    assert sorted(tuple(r) for r in read_snapshot(spark, path).collect()) == want
