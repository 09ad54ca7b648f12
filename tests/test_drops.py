import pytest
from pyspark.sql import functions as F

from rosterflow import jobs
from tests.oracle import assert_matches, read_sql


@pytest.mark.parametrize("name", ["complete_drops", "parse_extract_lines", "extract_rejects",
                                  "archive_drops", "qualification_history"])
def test_drop_jobs_match_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_matches(getattr(jobs, name)(spark, folder), folder, read_sql(name))


LINES = "drop_id string, file_name string, arrived_at timestamp, line_no bigint, line string"


def _drop(spark, rows):
    from datetime import datetime
    out = [(d, f, datetime.fromisoformat(t), n, line) for d, f, t, n, line in rows]
    return spark.createDataFrame(out, LINES)


def test_header_bom_and_short_rows(spark):
    # Made-up extract lines for the test, with a BOM, a repeated header and a short row.
    rows = [("d1", "A30.csv", "2026-01-01 10:00:00", 1, "﻿XM,JMSFHM,TCFS,TCSJ,TCHQX,PZDW"),
            ("d1", "A30.csv", "2026-01-01 10:00:00", 2, "a,1,退休,20200101,,"),
            ("d1", "A30.csv", "2026-01-01 10:00:00", 3, "XM,JMSFHM,TCFS,TCSJ,TCHQX,PZDW"),
            ("d1", "A30.csv", "2026-01-01 10:00:00", 4, "b,2,\"x,y\""),
            ("d1", "A30.csv", "2026-01-02 10:00:00", 4, "b,2,\"x,y\"")]
    lines = _drop(spark, rows)
    from rosterflow.sources.delimited import extract_rejects, parse_extract_lines
    parsed = {r.line_no: r.fields for r in parse_extract_lines(lines).collect()}
    assert parsed == {2: ["a", "1", "退休", "20200101", "", ""], 4: ["b", "2", "\"x", "y\""]}
    rejects = [(r.line_no, r.field_count, r.expected) for r in extract_rejects(lines).collect()]
    assert rejects == [(4, 4, 6)]


def test_load_log_counts(spark, odd):
    log = jobs.drop_load_log(spark, odd)
    assert log.filter(F.col("load_order").isNull()).count() == 0
    orders = sorted(r.load_order for r in log.collect())
    assert orders == list(range(1, len(orders) + 1))


def test_merge_drop_persons_keeps_created_at(spark, odd):
    merged = jobs.merge_drop_persons(spark, odd)
    master = jobs.person_master(spark, odd)
    assert merged.count() >= master.count()
    keys = master.select("row_key", "created_at")
    joined = merged.join(keys.withColumnRenamed("created_at", "c0"), "row_key")
    assert joined.filter(F.col("created_at") != F.col("c0")).count() == 0
    changes = jobs.person_change_log(spark, odd)
    assert set(changes.columns) == {"drop_id", "row_key", "is_new", "changed"}


def test_person_change_log_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(jobs.person_change_log(spark, folder), folder, read_sql("person_change_log"))


def test_short_qualification_lines_are_quarantined(spark, odd, tmp_path):
    path = str(tmp_path / "short")
    jobs.qualification_history(spark, odd, quarantine=path)
    short = {(r.drop_id, r.file_name, r.line_no) for r in spark.read.parquet(path).collect()}
    every = {(r.drop_id, r.file_name, r.line_no) for r in jobs.extract_rejects(spark, odd).collect()}
    assert short == {r for r in every if r[1] == "A06.csv"}
