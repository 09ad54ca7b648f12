import os

import pytest
from pyspark.sql import functions as F

from rosterflow.sources.tables import read_table
from rosterflow.streaming.drops import read_landing
from rosterflow.streaming.overdue import overdue_drops, watch_deadlines
from tests.oracle import assert_matches

SQL = os.path.join(os.path.dirname(os.path.dirname(__file__)), "rosterflow", "streaming", "overdue_drops.sql")


@pytest.mark.parametrize("folder,files", [("sf0.001", 1), ("odd", 7)])
def test_overdue_drops_match_sql(spark, data_root, tmp_path, folder, files):
    """Read in order of arrival, one day's files or several in a batch, with a restart in the middle."""
    data, landing, out, checkpoint = os.path.join(data_root, folder), *[str(tmp_path / n) for n in ("landing", "out", "checkpoint")]
    lines = read_table(spark, data, "drop_lines").select("drop_id", "file_name", "arrived_at", "line_no", "line")
    days = [r[0] for r in lines.select(F.to_date("arrived_at").alias("day")).distinct().orderBy("day").collect()]
    for half in (days[:len(days) // 2], days[len(days) // 2:]):
        for day in half:
            lines.filter(F.to_date("arrived_at") == day).coalesce(1).write.mode("append").parquet(landing)
        watch_deadlines(spark, read_landing(spark, landing, files), out, checkpoint).awaitTermination()
    reports = spark.read.parquet(out)
    assert reports.count() <= 2 * reports.select("drop_id").distinct().count()
    with open(SQL, encoding="utf-8") as file:
        assert_matches(overdue_drops(spark, out), data, file.read())
