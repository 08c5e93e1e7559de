"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.functions.editorfn import vandal_id
from revlens.operators import approx, trends


@pytest.fixture(params=["small", "odd"])
def v(request, spark):
    root = request.getfixturevalue(request.param)
    return trends.vandalism_rows(spark.read.parquet(f"{root}/revert_log.parquet"))


def test_quantiles_within_one_percent_of_rank(v):
    got = {r.party: (r.p50_hours, r.p90_hours) for r in approx.approx_party_restoration(v).collect()}
    hours = v.where(F.col("restoration_time_seconds").isNotNull()).select(
        "party_group", (F.col("restoration_time_seconds") / 3600.0).alias("h")).toPandas()
    for party, (p50, p90) in got.items():
        xs = np.sort(hours.loc[hours.party_group == party, "h"].to_numpy())
        if len(xs) == 0:
            assert p50 is None and p90 is None
            continue
        for q, value in ((0.5, p50), (0.9, p90)):
            lo, hi = np.searchsorted(xs, value, "left"), np.searchsorted(xs, value, "right")
            target = q * (len(xs) - 1)
            slack = 0.01 * len(xs) + 1
            assert lo - slack <= target <= hi + slack, (party, q)


def test_distinct_editors_within_five_percent(v):
    got = {r.party_group: r.editors for r in approx.approx_distinct_editors(v).collect()}
    exact = {r.party_group: r.n for r in v.groupBy("party_group").agg(F.count_distinct(vandal_id()).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n + 1


def test_heavy_hitters_bounds(v):
    got = {r.page_title: r.n for r in approx.heavy_hitters(v, "page_title", share=0.01, error=0.001).collect()}
    total = v.count()
    exact = {r.page_title: r.n for r in v.groupBy("page_title").count().withColumnRenamed("count", "n").collect()}
    for page, n in exact.items():
        if n >= 0.01 * total:
            assert page in got
    for page, n in got.items():
        assert exact[page] - 0.001 * total <= n <= exact[page]
        assert exact[page] >= 0.009 * total
