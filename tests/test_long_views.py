"""Survival of edits, turning points, certainty of election effects, editors per period and attack sessions.

Each against a plain loop or known truth; histories and logs are made up.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from revlens.operators import approx, detect, sessions, trends, turning
from revlens.streaming import attack_sessions

LOG = "page_title string, party_group string, contributor_ip string, contributor_username string, time timestamp"


@pytest.mark.parametrize("parts", [2, 3, 16])
def test_first_restorations_of_nested_spans(spark, parts):
    """One row per position however many spans hold it, with the earliest known time of their ends."""
    at = lambda day: datetime(2020, 1, 1) + timedelta(days=day)
    spans = [("A", k, 600 - k, None if k % 5 == 0 else at(600 - k)) for k in range(1, 290)] + [("A", 700, 702, None), ("B", 1, 40, at(3)), ("B", 20, 70, at(1))]
    expected = {}
    for page, a, b, t in spans:
        for pos in range(a + 1, b):
            expected[page, pos] = min(filter(None, (expected.get((page, pos)), t)), default=None)
    got = detect.first_restorations(spark.createDataFrame(spans, "page_title string, prev_pos long, pos long, restoring_ts timestamp"), parts).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted((*k, t) for k, t in expected.items())


def plain_division(x, shortest, penalty):
    m = len(x)
    price = penalty * np.mean(np.diff(x) ** 2) / 2 * math.log(m)
    options = [c for k in range(m // shortest) for c in combinations(range(shortest, m - shortest + 1), k) if all(b - a >= shortest for a, b in zip(c, c[1:]))]
    return list(min(options, key=lambda c: (round(sum(((p - p.mean()) ** 2).sum() for p in np.split(x, c)) + price * len(c), 8), len(c))))


def test_divisions_against_all_others():
    rng = np.random.default_rng(3)
    found = 0
    for _ in range(60):
        x = np.repeat(rng.integers(0, 4, 4), 5) + rng.normal(0, 0.3, 20)
        got = turning.cheapest_division(x, 4, 3.0)
        assert got == plain_division(x, 4, 3.0)
        found += len(got)
    assert found > 30
    assert turning.cheapest_division(np.full(60, 2.0)) == [] and turning.cheapest_division(np.zeros(5)) == []


def test_turning_points_finds_a_planted_shift(spark):
    months = [date(2010 + i // 12, i % 12 + 1, 1) for i in range(60)]
    rows = [("P", "Democrat", None, "x", datetime(m.year, m.month, 2 + k)) for i, m in enumerate(months) for k in range(3 + i % 2 if i < 25 else 20 - i % 2)]
    rows += [("Q", "Other", None, "x", datetime(m.year, m.month, 5)) for m in months]
    got = [tuple(r) for r in turning.party_turning_points(spark.createDataFrame(rows, LOG)).collect()]
    assert got == [("Democrat", months[25], 3.48, pytest.approx(20 - 18 / 35))]
    assert turning.party_turning_points(spark.createDataFrame([], LOG)).count() == 0


def test_election_bounds_match_a_direct_resampling(spark):
    rng = np.random.default_rng(8)
    day = datetime(2012, 11, 6)
    pages = [(f"page {i}", int(rng.integers(0, 9)), int(rng.integers(0, 14))) for i in range(60)] + [("busy", 5, 90)]
    rows = [(p, "Other", None, "x", day + timedelta(days=s * int(rng.integers(1, 80)))) for p, a, b in pages for s, n in ((-1, a), (1, b)) for _ in range(n)]
    v = spark.createDataFrame(rows, LOG)
    (got,) = turning.election_effect_certainty(v, trends.election_calendar(spark)).collect()
    counts = np.array([p[1:] for p in pages])
    drawn = rng.poisson(1, (40_000, len(pages))) @ counts
    change = 100 * (drawn[:, 1] - drawn[:, 0]) / drawn[:, 0]
    assert got.change_pct == pytest.approx(100 * (counts[:, 1].sum() / counts[:, 0].sum() - 1))
    for bound, below in ((got.low_pct, (change < got.low_pct).mean()), (got.high_pct, (change > got.high_pct).mean())):
        assert bound is not None and 0.015 < below < 0.035


def test_no_bound_when_nothing_came_before(spark):
    v = spark.createDataFrame([("p", "Other", None, "x", datetime(2012, 11, 7))], LOG)
    (got,) = turning.election_effect_certainty(v, trends.election_calendar(spark)).collect()
    assert (got.change_pct, got.low_pct, got.high_pct) == (None, None, None)


def test_editors_of_every_period(spark):
    rng = np.random.default_rng(9)
    rows = [("p", "Other", None, f"e{int(rng.zipf(1.3)) % 60_000}", datetime(2015 + m // 12, m % 12 + 1, 3)) for m in [0, 1, 2, 5, 9, 14] for _ in range(int(rng.integers(5, 9000)))]
    got = approx.editors_over_any_period(approx.monthly_editors(spark.createDataFrame(rows + rows[:50], LOG))).collect()
    months = sorted({r[4].date().replace(day=1) for r in rows})
    assert sorted((r[0], r[1]) for r in got) == [(a, b) for a in months for b in months if a <= b]
    for a, b, n in got:
        real = len({r[3] for r in rows if a <= r[4].date().replace(day=1) <= b})
        assert abs(n - real) <= max(1, 0.05 * real)


def plain_sessions(rows):
    pages = defaultdict(list)
    for page, time, who in rows:
        pages[page].append((time, who))
    for page, edits in pages.items():
        edits.sort()
        runs = [[edits[0]]]
        for a, b in zip(edits, edits[1:]):
            if b[0] - a[0] > timedelta(minutes=60):
                runs.append([])
            runs[-1].append(b)
        yield from ((page, r[0][0], r[-1][0], len(r), len({w for _, w in r})) for r in runs)


def made_up_attacks(n=300):
    rng = np.random.default_rng(10)
    return [(f"page {int(rng.integers(0, 3))}", datetime(2020, 1, 1) + timedelta(minutes=20 * int(rng.integers(0, 900))), f"u:{int(rng.integers(0, 9))}") for _ in range(n)]


@pytest.mark.parametrize("hot_rows", [10**6, 10])
def test_sessions(spark, hot_rows):
    rows = made_up_attacks()
    got = sessions.attack_sessions(spark.createDataFrame(rows, attack_sessions.STORED), hot_rows=hot_rows).collect()
    assert sorted(map(tuple, got)) == sorted(plain_sessions(rows))
