"""Skew-safe ordered helpers against plain computations on random inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.operators.ordered import largest_gap, prefix_sum, previous_in_group

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

groups_and_values = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50).map(float))),
    min_size=1, max_size=60,
)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30), st.integers(1, 5)), min_size=1, max_size=50))
def test_prefix_sum_split_keys_match_window(spark, rows):
    df = spark.createDataFrame([(k, o, i, w) for i, (k, o, w) in enumerate(rows)], "k string, o long, i long, w long")
    order = [F.col("o"), F.col("i")]
    for weight in (None, "w"):
        plain = prefix_sum(df, ["k"], order, weight, "before", hot_rows=10**9)
        split = prefix_sum(df, ["k"], order, weight, "before", partitions=3, hot_rows=2)
        a = sorted((r.i, r.before) for r in plain.collect())
        b = sorted((r.i, r.before) for r in split.collect())
        assert a == b
        expected = []
        for k in {k for k, _, _ in rows}:
            mine = sorted((o, i, w) for i, (kk, o, w) in enumerate(rows) if kk == k)
            run = 0
            for o, i, w in mine:
                expected.append((i, run))
                run += 1 if weight is None else w
        assert a == sorted(expected)


@SETTINGS
@given(seq=st.lists(st.sampled_from(["p", "q", "r"]), min_size=1, max_size=40))
def test_previous_in_group_across_buckets(spark, seq):
    df = spark.createDataFrame([("t", h, p) for p, h in enumerate(seq, start=1)], "k string, h string, pos long")
    got = previous_in_group(df, ["k", "h"], "pos", [], bucket_size=4)
    last, want = {}, []
    for p, h in enumerate(seq, start=1):
        want.append((p, last.get(h)))
        last[h] = p
    assert sorted((r.pos, r.prev_pos) for r in got.collect()) == want


@SETTINGS
@given(secs=st.lists(st.one_of(st.none(), st.integers(0, 10_000)), min_size=0, max_size=40))
def test_largest_gap_matches_sorted_walk(spark, secs):
    df = spark.createDataFrame([(s,) for s in secs], "s long").select(F.timestamp_seconds("s").alias("t"))
    got = [(r.gap_start, r.gap_end, r.seconds) for r in largest_gap(df, "t", partitions=3).collect()]
    xs = sorted(s for s in secs if s is not None)
    gaps = [(b - a, a, b) for a, b in zip(xs, xs[1:])]
    if not gaps:
        assert got == []
        return
    best = max(gaps, key=lambda g: (g[0], -g[1]))
    assert len(got) == 1
    start, end, seconds = got[0]
    assert seconds == best[0]
    assert int(start.timestamp()) == best[1] and int(end.timestamp()) == best[2]
