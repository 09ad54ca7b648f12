import contextlib
import io
import uuid

import pytest

from rosterflow import jobs


def test_person_master_upsert_twice_keeps_created_at(spark, odd):
    out = jobs.jdbc_upsert(spark, odd)
    master = jobs.person_master(spark, odd)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, master.collect()))


def test_append_twice_and_reload_once(spark, sf001):
    appended = jobs.jdbc_append(spark, sf001)
    quotas = jobs.unit_quotas(spark, sf001)
    assert appended.count() == 2 * quotas.count()
    assert appended.distinct().count() == quotas.count()
    reloaded = jobs.jdbc_reload(spark, sf001)
    assert sorted(map(tuple, reloaded.collect())) == sorted(map(tuple, jobs.unit_master(spark, sf001).collect()))
