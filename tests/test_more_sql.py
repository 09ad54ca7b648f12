import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rosterflow.sources.snapshots import read_snapshot
from rosterflow.sources.tables import Extracts, read_table
from rosterflow.streaming.staffing_stream import ReportStream, run_report_stream
from tests.oracle import assert_matches

STREAM_SQL = os.path.join(os.path.dirname(os.path.dirname(__file__)), "rosterflow", "streaming")


def stream_sql(name):
    with open(os.path.join(STREAM_SQL, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


@pytest.fixture(scope="module")
def landing(tmp_path_factory, odd):
    """The odd drop_lines table as one Parquet file per delivery, in arrival order."""
    folder = tmp_path_factory.mktemp("landing")
    df = pq.read_table(os.path.join(odd, "drop_lines.parquet")).to_pandas()
    keys = ["arrived_at", "drop_id", "file_name"]
    schema = pa.schema([("drop_id", pa.string()), ("file_name", pa.string()), ("arrived_at", pa.timestamp("us")),
                        ("line_no", pa.int64()), ("line", pa.string())])
    for i, (key, part) in enumerate(df.sort_values(keys + ["line_no"]).groupby(keys, sort=True)):
        path = folder / f"{i:06d}.parquet"
        cols = part[["drop_id", "file_name", "arrived_at", "line_no", "line"]]
        pq.write_table(pa.Table.from_pandas(cols, preserve_index=False).cast(schema), path)
        os.utime(path, (key[0].timestamp(), key[0].timestamp()))
    return str(folder)


def test_streaming_report_matches_sql(spark, odd, landing, tmp_path):
    src = Extracts(spark, odd)
    ctx = ReportStream(appointments=src.appointments, units=src.units, state_dir=str(tmp_path / "state"),
                       report_path=str(tmp_path / "report"))
    run_report_stream(spark, landing, ctx, str(tmp_path / "ckpt"), max_files_per_trigger=20).awaitTermination()
    assert_matches(read_snapshot(spark, ctx.report_path), odd, stream_sql("streaming_staffing_report"))
