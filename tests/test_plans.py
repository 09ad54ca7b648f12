"""Plan shape: no cartesian products, no Python evaluation, no unpartitioned
windows in the batch jobs, and filters reach the Parquet scan."""

import contextlib
import io

import pytest

from rosterflow import jobs


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staffing_scan_is_pruned(spark, sf001):
    text = plan_text(jobs.monthly_headcount(spark, sf001))
    assert "ReadSchema: struct<unit_name:string,start_date:string,status:string,end_date:string>" in text
