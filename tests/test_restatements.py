import os

import pytest

from rosterflow import jobs
from rosterflow.sources.snapshots import read_snapshot, stored_versions
from tests.oracle import assert_matches, read_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_matches(jobs.report_restatements(spark, data), data, read_sql("report_restatements"))


def test_old_versions_go_and_kept_ones_stay_readable(spark, sf001, tmp_path):
    table = str(tmp_path / "persons")
    rows = {r["version"]: r for r in jobs.table_version_retention(spark, sf001, 30, table).collect()}
    folders = {int(name.split("=")[1]) - 1 for name in os.listdir(table) if name.startswith("version=")}
    kept = {v for v, r in rows.items() if r["kept"]}
    assert folders == kept and max(rows) in kept and len(kept) < len(rows)
    counts = {r[0] - 1: r[1] for r in stored_versions(spark, table, [v + 1 for v in kept]).where("row_key IS NOT NULL").groupBy("version").count().collect()}
    assert counts == {v: rows[v]["people"] for v in kept}
    people = [rows[v]["people"] for v in sorted(rows)]
    assert people == sorted(people)
    merged = jobs.merge_drop_persons(spark, sf001)
    newest = read_snapshot(spark, table)
    assert newest.select(merged.columns).exceptAll(merged).isEmpty() and newest.count() == merged.count()
