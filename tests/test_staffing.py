from pyspark.sql import functions as F

from rosterflow import jobs
from rosterflow.plans import staffing


def test_active_months_count_to_headcount(spark, sf001):
    expanded = jobs.active_months(spark, sf001).groupBy("month", "unit_code").agg(
        F.count(F.lit(1)).alias("headcount"))
    head = jobs.monthly_headcount(spark, sf001)
    assert sorted(expanded.collect()) == sorted(head.select("month", "unit_code", "headcount").collect())


def test_golden_report(spark):
    # Made-up appointments for the test, one per staffing rule.
    rows = [
        ("P001", "Alpha", "20180601", "在任", ""),
        ("P001", "Alpha", "20190310", "在任", ""),
        ("P002", "Alpha", "20190131", "在任", ""),
        ("P003", "Alpha", "201902", "已免", "20190331"),
        ("P004", "Alpha", "20190105", "在任", "20190220"),
        ("P005", "Beta", "20190115", "已免", "201903"),
        ("P006", "Beta", "20190201", "已免", ""),
        ("P007", "Gamma", "20190101", "在任", ""),
    ]
    appts = spark.createDataFrame(rows, "person_id string, unit_name string, start_date string, status string, end_date string")
    units = spark.createDataFrame([("Alpha", "U1", "A"), ("Beta", "U2", "B")],
                                  "unit_name string, unit_code string, unit_short_name string")
    cal = spark.createDataFrame([(m,) for m in ["201901", "201902", "201903", "201904"]], "month string")
    got = {(r.month, r.unit_code): (r.headcount, r.arrivals, r.departures)
           for r in staffing.staffing_report(appts, units, cal).collect()}
    assert got == {
        ("201901", "U1"): (2, 2, 0), ("201902", "U1"): (4, 1, 1), ("201903", "U1"): (4, 1, 1),
        ("201904", "U1"): (4, 0, 0), ("201901", "U2"): (1, 1, 0), ("201902", "U2"): (1, 1, 0),
    }


def test_calendar_with_gaps(spark, sf001):
    gap = spark.createDataFrame([("201903",), ("202001",), ("202512",)], "month string")
    full = jobs.staffing_report(spark, sf001)
    part = jobs.staffing_report(spark, sf001, calendar=gap)
    want = sorted(r for r in full.collect() if r.month in {"201903", "202001", "202512"})
    assert sorted(part.collect()) == want
