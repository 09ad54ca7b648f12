from collections import defaultdict

import pytest

from rosterflow import jobs
from tests.oracle import duck_rows

EXACT = ["award_summary", "exit_summary", "duplicate_person_ids", "badge_conflicts",
         "orphan_history_rows", "id_number_check", "leadership_posts", "unit_staffing_vs_quota",
         "current_posts", "unit_transfers", "tenure_stats", "turnover_by_year", "age_profile",
         "headcount_by_district", "monthly_staffing_by_title", "unit_hierarchy_paths",
         "rank_progression", "rank_at_month_end", "education_mix", "person_dossier", "approx_top_titles"]


def test_identity_clusters_against_union_find(spark, odd):
    _, persons = duck_rows(odd, "SELECT DISTINCT regexp_replace(person_id, 'x$', 'X') FROM persons")
    _, badges = duck_rows(odd, "SELECT DISTINCT regexp_replace(person_id, 'x$', 'X'), badge FROM badges")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (p,) in persons:
        find(p)
    by_badge = defaultdict(list)
    for p, b in badges:
        find(p)
        by_badge[b].append(p)
    for members in by_badge.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    want = sorted((n, min(c), len(c)) for c in comps.values() for n in c)
    got = sorted(tuple(r) for r in jobs.identity_clusters(spark, odd).collect())
    assert got == want


def test_hierarchy_rollup_sums_subtrees(spark, sf001):
    paths = {r.unit_code: r.path for r in jobs.unit_hierarchy_paths(spark, sf001).collect()}
    head = jobs.monthly_headcount(spark, sf001).collect()
    want = defaultdict(int)
    for r in head:
        for anc in set(paths[r.unit_code]):
            want[(r.month, anc)] += r.headcount
    got = {(r.month, r.unit_code): r.total for r in jobs.headcount_hierarchy_rollup(spark, sf001).collect()}
    assert got == {k: v for k, v in want.items() if v > 0}


def test_person_dossier_brute_force(spark, odd):
    _, ids = duck_rows(odd, "SELECT DISTINCT person_id FROM persons")
    _, posts = duck_rows(odd, "SELECT DISTINCT person_id, unit_name, title, start_date, end_date, status FROM appointments")
    got = {r.person_id: r for r in jobs.person_dossier(spark, odd).collect()}
    assert set(got) == {i for (i,) in ids}
    want_posts = defaultdict(list)
    for p in posts:
        want_posts[p[0]].append(tuple(p[1:]))
    for pid, row in got.items():
        have = [tuple(x) for x in row.posts]
        assert sorted(have, key=lambda t: tuple((v is not None, v) for v in t)) == have
        assert sorted(have, key=repr) == sorted(want_posts.get(pid, []), key=repr)


def test_approximate_jobs_within_bounds(spark, sf01):
    _, exact = duck_rows(sf01, """
      SELECT u.unit_code, count(DISTINCT a.person_id) FROM appointments a
      JOIN (SELECT DISTINCT unit_name, unit_code FROM units) u ON a.unit_name = u.unit_name GROUP BY 1""")
    est = {r.unit_code: r.people for r in jobs.approx_distinct_people_per_unit(spark, sf01).collect()}
    for unit, n in exact:
        assert est[unit] == n if n < 1000 else abs(est[unit] - n) <= 0.05 * n
    _, tenures = duck_rows(sf01, """
      SELECT u.unit_code, list(date_diff('day', strptime(start_date, '%Y%m%d'), strptime(end_date, '%Y%m%d')))
      FROM appointments a JOIN (SELECT DISTINCT unit_name, unit_code FROM units) u ON a.unit_name = u.unit_name
      WHERE status = '已免' AND try_strptime(start_date, '%Y%m%d') IS NOT NULL AND regexp_full_match(start_date, '\\d{8}')
        AND try_strptime(end_date, '%Y%m%d') IS NOT NULL AND regexp_full_match(end_date, '\\d{8}')
        AND end_date >= start_date GROUP BY 1""")
    q = {r.unit_code: r for r in jobs.approx_tenure_quantiles(spark, sf01).collect()}
    for unit, values in tenures:
        values = sorted(values)
        n = len(values)
        assert q[unit].posts == n
        for p, v in ((0.5, q[unit].p50_days), (0.9, q[unit].p90_days)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
    top = jobs.approx_top_titles(spark, sf01).collect()
    _, counts = duck_rows(sf01, """
      SELECT u.unit_code, a.title, count(*) FROM appointments a
      JOIN (SELECT DISTINCT unit_name, unit_code FROM units) u ON a.unit_name = u.unit_name GROUP BY 1, 2""")
    total = defaultdict(int)
    truth = {}
    for unit, title, n in counts:
        total[unit] += n
        truth[(unit, title)] = n
    listed = defaultdict(set)
    for r in top:
        listed[r.unit_code].add(r.title)
        assert abs(r.rows - truth[(r.unit_code, r.title)]) <= 0.01 * total[r.unit_code]
    for (unit, title), n in truth.items():
        if n > 0.1 * total[unit] and len([t for (u, t), m in truth.items() if u == unit and m > 0.1 * total[unit]]) <= 5:
            assert title in listed[unit]


def test_overlapping_grants_of_a_rank_count_a_person_once(spark):
    from rosterflow.operators.months import month_calendar
    from rosterflow.plans.analytics import rank_at_month_end
    rows = [("p", "r", "20200115", "20200510"), ("p", "r", "20200301", "20200701"), ("p", "r", "20200301", "20200701"),
            ("q", "r", "2019", "20200201"), ("q", "r", "20200601", ""), (None, "r", "20200401", "20200501")]
    ranks = spark.createDataFrame(rows, "person_id string, rank_label string, approved_date string, end_date string")
    got = {r.month: r.people for r in rank_at_month_end(ranks, month_calendar(spark, "202001", "202008")).collect()}
    assert got == {"202001": 2, "202002": 1, "202003": 1, "202004": 2, "202005": 1, "202006": 2, "202007": 1, "202008": 1}
