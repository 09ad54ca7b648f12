from rosterflow.sources.delimited import read_extract, read_extract_folder
from rosterflow.sources.layouts import LAYOUTS
from rosterflow.sources.snapshots import upsert


def test_text_round_trip_keeps_blanks_and_rejects_short_rows(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    header = "XM,JMSFHM,TCFS,TCSJ,TCHQX,PZDW"
    # Made-up exit rows for the test: a blank last field, a repeated header,
    # a short row and a quoted comma (which still splits).
    text = "\n".join([header, "甲,P1,退休,20200101,x,", header, "乙,P2", "丙,P3,\"a,b\",2020,y,z"])
    (folder / "A30.csv").write_text(text + "\n", encoding="utf-8")
    rows, rejects = read_extract(spark, str(folder / "A30.csv"), LAYOUTS["A30.csv"])
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("丙", "P3", "\"a", "b\"", "2020", "y"), ("甲", "P1", "退休", "20200101", "x", "")]
    assert [(r.line, r.field_count, r.expected) for r in rejects.collect()] == [("乙,P2", 2, 6)]
    tables = read_extract_folder(spark, str(folder))
    assert set(tables) == {"exits"} and tables["exits"].count() == 2


def test_upsert_twice_equals_once(spark):
    schema = "k string, v string"
    t = spark.createDataFrame([("a", "1"), ("b", "2")], schema)
    s = spark.createDataFrame([("b", "3"), ("c", None)], schema)
    once = upsert(t, s, "k")
    twice = upsert(once, s, "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from rosterflow import jobs
    base = sorted(map(tuple, jobs.staffing_report(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, jobs.staffing_report(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_scan_delimited_keeps_blanks(spark, tmp_path):
    from rosterflow.sources.delimited import scan_delimited
    path = tmp_path / "units.txt"
    path.write_text("a;b;;\n;x;y;\n", encoding="utf-8")
    rows = [r.fields for r in scan_delimited(spark, str(path), sep=";").collect()]
    assert sorted(rows) == [["", "x", "y", ""], ["a", "b", "", ""]]


def test_build_session_turns_on_adaptive_execution(spark):
    from rosterflow.session import build_session
    session = build_session(app_name="rosterflow-tests")
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
