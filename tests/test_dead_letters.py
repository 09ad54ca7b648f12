from datetime import datetime

from rosterflow.streaming.dead_letters import dead_letters

LINES = "drop_id string, file_name string, arrived_at timestamp_ntz, line_no bigint, line string"


def test_reasons(spark):
    t = datetime(2026, 1, 1, 9, 0, 0)
    a02_header = ",".join(f"C{i}" for i in range(19))
    good = ",".join(["甲", "P1", "某所"] + [""] * 6 + ["20200101"] + [""] * 3 + ["在任", ""] + [""] * 4)
    bad_date = ",".join(["乙", "P2", "某所"] + [""] * 6 + ["2020-01-01"] + [""] * 3 + ["在任", ""] + [""] * 4)
    # Made-up drop lines for the test: a BOM header, a good row, a bad date,
    # a short row, a stray file and a required attachment that is not parsed.
    rows = [
        ("d1", "A02.csv", t, 1, "﻿" + a02_header),
        ("d1", "A02.csv", t, 2, good),
        ("d1", "A02.csv", t, 3, bad_date),
        ("d1", "A02.csv", t, 4, "丙,P3"),
        ("d1", "A02.csv", t, 5, a02_header),
        ("d1", "notes.tmp", t, 1, "x"),
        ("d1", "notes.tmp", t, 2, "y"),
        ("d1", "A15.csv", t, 1, "h"),
        ("d1", "A15.csv", t, 2, "anything"),
    ]
    got = sorted((r.file_name, r.line_no, r.reason)
                 for r in dead_letters(spark.createDataFrame(rows, LINES)).collect())
    assert got == [("A02.csv", 3, "unparsable date: start_date"), ("A02.csv", 4, "short row"),
                   ("notes.tmp", 1, "unknown file"), ("notes.tmp", 2, "unknown file")]
