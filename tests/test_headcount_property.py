"""Headcount from deltas equals the plain definition on random, odd date texts."""

import random
from collections import Counter

from rosterflow.plans import staffing

SERVING, ENDED = "在任", "已免"


def _random_date(rng):
    kind = rng.random()
    year = rng.choice([2017, 2018, 2019, 2020])
    month = rng.choice(["00", "01", "02", "06", "11", "12", "13", "99"])
    day = rng.choice(["01", "15", "28", "30", "31", "32", "99"])
    if kind < 0.5:
        return f"{year}{month}{day}"
    if kind < 0.75:
        return f"{year}{month}"
    if kind < 0.85:
        return f"{year}"
    return rng.choice(["", " ", "2019-01-05", "abc", None, "2019.1"])


def _brute(rows, months):
    def pad(t):
        if t is None:
            return None
        if len(t) == 4 and t.isdigit():
            return t + "01"
        if len(t) in (6, 8) and t.isdigit():
            return t
        return None

    out = Counter()
    for unit, start, status, end in rows:
        s = pad(start)
        end_blank = end is None or end.strip() == ""
        e = None if end_blank else pad(end)
        if s is None or (not end_blank and e is None):
            continue
        for m in months:
            b = m + "31"
            held = (status == SERVING and s < b) or (status == ENDED and e is not None and s < b < e)
            if held:
                out[(m, unit)] += 1
    return out


def test_deltas_equal_definition(spark):
    rng = random.Random(11)
    # Made-up appointments for the test.
    rows = [(rng.choice(["A", "B", "C"]), _random_date(rng), rng.choice([SERVING, ENDED, ENDED, "x"]),
             _random_date(rng)) for _ in range(400)]
    months = [f"{y}{m:02d}" for y in (2018, 2019, 2020) for m in range(1, 13)]
    calendar = spark.createDataFrame([(m,) for m in months if m not in ("201905", "202002")], "month string")
    appts = spark.createDataFrame(rows, "unit_name string, start_date string, status string, end_date string")
    units = spark.createDataFrame([(u, f"U{u}", u) for u in "ABC"],
                                  "unit_name string, unit_code string, unit_short_name string")
    got = {(r.month, r.unit_code): r.headcount
           for r in staffing.monthly_headcount(appts, units, calendar).collect()}
    cal = [r.month for r in calendar.collect()]
    want = {(m, f"U{u}"): n for (m, u), n in _brute(rows, cal).items()}
    assert got == want
    report = {(r.month, r.unit_code): r.headcount
              for r in staffing.staffing_report(appts, units, calendar).collect()}
    assert report == want
