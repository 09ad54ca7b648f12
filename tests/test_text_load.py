from pyspark.sql import functions as F

from rosterflow import jobs
from rosterflow.sources.tables import read_table
from tests.oracle import assert_matches, read_sql


def _write_text(df, layout, path, sep=","):
    """Write a table as headered delimited text in the layout's positions."""
    width = layout.width
    by_pos = dict(layout.fields)
    cols = [F.coalesce(F.col(by_pos[i]), F.lit("")) if i in by_pos else F.lit("") for i in range(width)]
    header = sep.join(f"F{i}" for i in range(width))
    body = df.select(F.concat_ws(sep, *cols).alias("value"))
    lines = df.sparkSession.createDataFrame([(header,)], "value string").union(body).coalesce(1)
    lines.write.mode("overwrite").text(path)


def test_appointment_rejects_sql(spark, odd):
    assert_matches(jobs.appointment_rejects(spark, odd), odd, read_sql("appointment_rejects"))
