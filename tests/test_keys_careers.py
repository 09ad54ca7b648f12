import pytest

from rosterflow import jobs
from tests.oracle import assert_matches, read_sql


def test_career_gaps_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(jobs.career_gaps(spark, folder), folder, read_sql("career_gaps"))
