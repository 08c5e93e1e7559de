"""Approximate reports for inputs too large for exact answers.

* quantiles: Spark's ``percentile_approx`` (a mergeable quantile summary);
* distinct editors: HyperLogLog++ (``approx_count_distinct``), and sketches
  kept per month that answer any span of months;
* heavy-hitter pages: a Misra-Gries summary per partition, merged by a
  shuffle on the page key.  Counts are never over-estimated and are
  under-estimated by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.constants import PARTIES
from revlens.functions.editorfn import vandal_id
from revlens.functions.timefn import month_start
from revlens.operators.joins import with_totals
from revlens.operators.trends import party_frame


def approx_party_restoration(v: DataFrame, accuracy: int = 10_000, parties: Sequence[str] = PARTIES) -> DataFrame:
    """p50 and p90 restoration hours per party; rank error about 1 / ``accuracy``."""
    h = v.select(F.col("party_group").alias("party"), (F.col("restoration_time_seconds") / 3600.0).alias("h"))
    q = h.where(F.col("h").isNotNull()).groupBy("party").agg(
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("_q"))
    p = party_frame(v.sparkSession, parties).join(q, "party", "left").orderBy("party_order")
    return p.select("party", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def approx_distinct_editors(v: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct editors per party, HyperLogLog++ with relative standard deviation ``rsd``."""
    return v.groupBy("party_group").agg(F.approx_count_distinct(vandal_id(), rsd).alias("editors")).orderBy("party_group")


# 2**14 registers: a relative standard deviation of 0.8%.
SKETCH_SIZE = 14


def monthly_editors(v: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One HyperLogLog sketch of the reverted editors per month: ``month``, ``sketch``."""
    month = month_start(F.col("time")).alias("month")
    return v.where("time IS NOT NULL").groupBy(month).agg(F.hll_sketch_agg(vandal_id(), F.lit(size)).alias("sketch"))


def editors_over_any_period(months: DataFrame) -> DataFrame:
    """About how many distinct editors each span of months had, from the sketches of :func:`monthly_editors` alone.

    Each month's sketch goes to every month that a span can begin with, where
    running unions give one result per end.  The table of sketches has one row
    per month, so all spans of decades are some ten thousand rows.
    """
    all_months = months.agg(F.collect_set("month").alias("starts"))
    spans = with_totals(months, all_months).withColumn("from_month", F.explode(F.filter("starts", lambda m: m <= F.col("month"))))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    editors = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
    return spans.select("from_month", F.col("month").alias("to_month"), editors.alias("editors"))


def _misra_gries(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for pdf in batches:
            for item, c in pdf[key].value_counts(dropna=False).items():
                counters[item] = counters.get(item, 0) + int(c)
                if len(counters) > 4 * k:
                    counters = _shrink(counters, k)
        counters = _shrink(counters, k)
        yield pd.DataFrame({key: list(counters.keys()), "c": list(counters.values())}, columns=[key, "c"])

    return summarize


def _shrink(counters: dict, k: int) -> dict:
    """Keep at most ``k`` counters, subtracting the (k+1)-th largest from all."""
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return {i: c - cut for i, c in counters.items() if c > cut}


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with lower-bound counts.

    Each partition keeps a Misra-Gries summary of k = ceil(1/error) counters
    (under-count at most error × its rows).  Summaries are merged by summing
    per key and cutting at the (k+1)-th largest sum, a bounded global step of
    at most k × partitions rows.  Keys whose estimate reaches share - error
    are reported, so every key at or above ``share`` appears.
    """
    k = int(1 / error + 0.999999)
    schema = f"{key} string, c long"
    part = df.select(F.col(key).cast("string").alias(key)).mapInPandas(_misra_gries(key, k), schema)
    merged = part.groupBy(key).agg(F.sum("c").alias("c"))
    cut = merged.select(F.col("c")).orderBy(F.desc("c")).offset(k).limit(1).agg(F.max("c").alias("_cut"))
    merged = with_totals(merged, cut).withColumn("n", F.col("c") - F.coalesce(F.col("_cut"), F.lit(0)))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    out = with_totals(merged.where(F.col("n") > 0), total)
    keep = F.col("n") >= F.lit(share - error) * F.col("_total")
    return out.where(keep).select(key, F.col("n").cast("long").alias("n")).orderBy(F.desc("n"), key)



