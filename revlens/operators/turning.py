"""Lasting changes in the monthly vandalism of a party, and how certain an election's effect is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.constants import ELECTION_WINDOW_DAYS
from revlens.functions.timefn import month_start
from revlens.operators.joins import with_totals
from revlens.operators.trends import election_proximity, party_frame

SHORTEST = 12  # months of a part
PENALTY = 3.0
RESAMPLES = 4000

# Chances of drawing 0, 1, 2, ... from the Poisson distribution with mean 1, added up.
POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 20)]))


def cheapest_division(x: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the parts after the first begin in the cheapest division of a series.

    A division costs the squared distances from each part's mean, plus
    ``penalty`` * s * ln(len(x)) per part after the first; s is half the mean
    squared difference of neighbours.  Running sums give the cost of any part
    at once.  Among equally cheap divisions one with the fewest parts counts.
    """
    m = len(x)
    if m < 2 * shortest:
        return []
    price = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(m)
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, parts, last = np.full(m + 1, np.inf), np.zeros(m + 1, int), np.zeros(m + 1, int)
    cost[0] = -price
    for end in range(shortest, m + 1):
        start = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        each = np.round(cost[start] + spread + price, 9)
        best = np.lexsort((parts[start], each))[0]
        cost[end], parts[end], last[end] = each[best], parts[best] + 1, best
    found, at = [], m
    while last[at]:
        at = int(last[at])
        found.append(at)
    return found[::-1]


def party_turning_points(v: DataFrame) -> DataFrame:
    """Months in which a party's vandalism lastingly changes its level, with the mean rows a month before and after.

    Each party's months, few even over decades, are divided in one task.
    """
    months = v.where("time IS NOT NULL").groupBy("party_group", month_start(F.col("time")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    ends = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = with_totals(party_frame(v.sparkSession).select(F.col("party").alias("party_group")), ends)
    every = every.select("party_group", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    series = every.join(months, ["party_group", "month"], "left").fillna(0, ["n"])

    def divide(party: pd.DataFrame) -> pd.DataFrame:
        party = party.sort_values("month")
        n = party["n"].to_numpy(float)
        starts = cheapest_division(np.log1p(n))
        level = [part.mean() for part in np.split(n, starts)]
        return pd.DataFrame({"party_group": party["party_group"].iloc[0], "month": party["month"].iloc[starts], "level_before": level[:-1], "level_after": level[1:]})

    return series.groupBy("party_group").applyInPandas(divide, "party_group string, month date, level_before double, level_after double")


def election_effect_certainty(v: DataFrame, elections: DataFrame, days: int = ELECTION_WINDOW_DAYS, resamples: int = RESAMPLES) -> DataFrame:
    """``change_pct`` of each election, and the bounds of its middle 95% when pages are drawn anew.

    In each resample every page counts a Poisson number of times, with all its
    rows.  The draws follow from the page's name, so reruns agree, and tasks
    add up their own pages for all resamples at once.  An infinite bound, where
    only the days before had no rows, is null.
    """
    real = election_proximity(v, elections, days).select("year", "election_date", "change_pct")
    near = elections.select("year", "election_date", F.explode(F.sequence(F.date_sub("election_date", days), F.date_add("election_date", days - 1))).alias("day"))
    rows = v.where("time IS NOT NULL").groupBy("page_title", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(near), "day")
    before = F.col("day") < F.col("election_date")
    pages = rows.groupBy("year", "page_title").agg(F.sum(F.when(before, F.col("n")).otherwise(0)).alias("before"), F.sum(F.when(before, 0).otherwise(F.col("n"))).alias("after"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            counts = np.stack([batch["before"].to_numpy(), batch["after"].to_numpy()])
            for i, (year, seed) in enumerate(zip(batch["year"].to_pylist(), batch["seed"].to_pylist())):
                times = np.searchsorted(POISSON, np.random.default_rng(seed & (1 << 63) - 1).random(resamples), side="right")
                sums.setdefault(year, np.zeros((2, resamples), np.int64))
                sums[year] += counts[:, i, None] * times
        for year, (old, new) in sums.items():
            yield pa.record_batch({"year": pa.array(np.full(resamples, year, np.int32)), "resample": pa.array(np.arange(resamples)), "before": pa.array(old), "after": pa.array(new)})

    drawn = pages.select("year", F.xxhash64("page_title").alias("seed"), "before", "after").mapInArrow(draw, "year int, resample long, before long, after long")
    drawn = drawn.groupBy("year", "resample").agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where("before > 0 OR after > 0")
    change = F.when(F.col("before") > 0, 100.0 * (F.col("after") - F.col("before")) / F.col("before")).otherwise(float("inf"))
    bound = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY change)")
    finite = lambda c: F.when(F.col(c) < float("inf"), F.col(c)).alias(c)
    bounds = drawn.withColumn("change", change).groupBy("year").agg(bound(0.025).alias("low_pct"), bound(0.975).alias("high_pct"))
    return real.join(bounds, "year", "left").select("year", "election_date", "change_pct", finite("low_pct"), finite("high_pct"))
