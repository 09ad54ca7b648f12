import re

import pytest

from rosterflow import jobs
from rosterflow.sources.tables import Extracts
from tests.oracle import assert_matches, read_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["staff_retention_curve", "promotion_waiting_list", "post_vacancies"])
def test_matches_sql(spark, name, folder, request):
    data = request.getfixturevalue(folder)
    assert_matches(getattr(jobs, name)(spark, data), data, read_sql(name))


def distance(a, b):
    """Edits between two texts, row by row of the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_name_repairs_match_a_plain_search(spark, odd):
    src, bare = Extracts(spark, odd), lambda name: re.sub("[ \t\n\r\u00a0\u3000]", "", name)
    units = src.units.collect()
    names = [r["unit_name"] for r in src.appointments.collect()]
    want = {}
    for name in {n for n in names if n and bare(n)} - {u["unit_name"] for u in units}:
        away = [(min(distance(bare(name), bare(u[c])) for c in ("unit_name", "unit_short_name")), u["unit_code"]) for u in units]
        want[name] = (names.count(name), min(away)[0], sorted({code for d, code in away if d == min(away)[0]}))
    got = {r["unit_name"]: tuple(r)[1:] for r in jobs.unit_name_repairs(spark, odd).collect()}
    assert got == want and any(row[1] == 0 for row in want.values())
