import os
import time

from pyspark.sql import functions as F
from rosterflow.sources.delimited import  read_extract
from rosterflow.sources.layouts import LAYOUTS
from rosterflow.sources.tables import Extracts
from rosterflow.streaming.drops import DropContext, drop_units


def counts(report):
    return {(r["month"], r["unit_code"]): (r["headcount"], r["arrivals"], r["departures"]) for r in report.collect()}


def test_changed_unit_replaces_the_old_one(spark, sf001):
    src = Extracts(spark, sf001)
    unit = src.units.first()
    width = LAYOUTS["B01.csv"].width
    fields = [""] * width
    for i, name in LAYOUTS["B01.csv"].fields:
        fields[i] = unit[name] or ""
    changed = ["99" if dict(LAYOUTS["B01.csv"].fields).get(i) == "admin_quota" else f for i, f in enumerate(fields)]
    lines = spark.createDataFrame([("d", "B01.csv", 2, changed)], "drop_id string, file_name string, line_no long, fields array<string>")
    lines = lines.withColumn("arrived_at", F.current_timestamp())
    units = drop_units(lines, DropContext("", "", src.code_dictionary, src.units, src.unit_codes), ["d"])
    assert [r["admin_quota"] for r in units.filter(F.col("unit_code") == unit["unit_code"]).collect()] == ["99"]


def test_extract_of_many_part_files_reads_back_equal(spark, sf001, tmp_path):
    layout = LAYOUTS["A30.csv"]
    names = [name for _, name in layout.fields]
    exits = Extracts(spark, sf001).exits.select(names).na.fill("")
    header = spark.range(1).select(F.lit(",".join(names)).alias("line"))
    body = exits.repartition(5).select(F.concat_ws(",", *names).alias("line"))
    header.union(body).write.text(str(tmp_path / "A30.csv"))
    rows, rejects = read_extract(spark, str(tmp_path / "A30.csv"), layout)
    assert rejects.isEmpty() and sorted(map(tuple, rows.select(names).collect())) == sorted(map(tuple, exits.collect()))
