"""Overlap joins, sketched ticket counts and robust trends against plain calculations."""

import datetime as dt
from random import Random

import pandas as pd

from menucast.operators.intervals import overlap_join
from menucast.plans.reports import TICKET_LINES_SQL, category_reach
from menucast.plans.trends import median_slope
from frames import duck


def test_each_overlapping_pair_appears_once(spark):
    random, day = Random(4), lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    period = lambda: (start := random.randrange(-700, 700), start + random.choice([-1, 0, 3, 40, 500]))
    left = [(random.randrange(3), i, *map(day, period())) for i in range(80)]
    right = [(random.randrange(3), i, *map(day, period())) for i in range(80)]
    joined = overlap_join(spark.createDataFrame(left, 'key int, l int, start date, `end` date'),
                          spark.createDataFrame(right, 'key int, r int, `from` date, `to` date'), "key")
    expected = [(i, j) for k, i, a, b in left for m, j, c, d in right if k == m and a <= b and c <= d and a <= d and c <= b]
    assert sorted((r.l, r.r) for r in joined.collect()) == sorted(expected)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_sketched_ticket_counts_are_close_to_exact_ones(spark, sf0001):
    exact = duck(sf0001, f"""
        WITH l AS (SELECT DISTINCT year(sale_date) AS year, category, sale_id FROM ({TICKET_LINES_SQL}) WHERE sale_date IS NOT NULL AND category IS NOT NULL),
        n AS (SELECT year(sale_date) AS year, category, COUNT(*) AS lines FROM ({TICKET_LINES_SQL}) GROUP BY ALL),
        c AS (SELECT DISTINCT year, category FROM l)
        SELECT a.year, a.category AS category_a, b.category AS category_b,
               (SELECT COUNT(DISTINCT sale_id) FROM l WHERE l.year = a.year AND l.category IN (a.category, b.category)) AS tickets,
               (SELECT SUM(lines) FROM n WHERE n.year = a.year AND n.category IN (a.category, b.category)) AS lines
        FROM c a JOIN c b ON a.year = b.year AND a.category < b.category""")
    found = {(r.year, r.category_a, r.category_b): r for r in category_reach(spark, sf0001).collect()}
    assert set(found) == set(zip(exact.year, exact.category_a, exact.category_b))
    off = []
    for row in exact.itertuples():
        r = found[row.year, row.category_a, row.category_b]
        assert r.lines == row.lines
        off.append(abs(r.tickets - row.tickets) / row.tickets)
    assert sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_one_mistyped_week_barely_moves_a_trend():
    weeks = pd.Series([0, 1, 2, 3])
    assert median_slope(weeks, pd.Series([10.0, 12, 1000, 16])) == 2
    steady = pd.Series([10.0 + 2 * i for i in range(60)])
    spiked = steady.copy()
    spiked[30] = 1000
    assert abs(median_slope(pd.Series(range(60)), spiked) - 2) < 0.05
    assert median_slope(weeks[:1], pd.Series([5.0])) is None
