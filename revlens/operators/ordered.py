"""Order-dependent operators that stay balanced when one key is huge.

A window partitioned by a page title sends a whole page to one task.  These
helpers first find the keys too large for one task (one aggregate); those are
range-partitioned on the full sort key, so a hot key is split over many tasks,
and the pieces are stitched with small per-partition summaries.  Every other
key keeps the cheaper single-shuffle window plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import materialize, shuffle_partitions

_PID = "_pid"


# Rows of one key that a single task may rank with a plain window.
HOT_KEY_ROWS = 1_000_000

# Positions per bucket when looking back within a group.
POSITION_BUCKET = 1 << 16


@dataclass(frozen=True)
class Total:
    """How the rows before a row are put together: in one slice, across slices, and without any row."""

    of: Callable[[str], Column]
    join: Callable[[Column, Column], Column]
    none: float | None
    kind: str = "long"


SUM = Total(F.sum, lambda a, b: a + b, 0)
MAX = Total(F.max, F.greatest, None)
PRODUCT = Total(F.product, lambda a, b: a * b, 1.0, "double")


def prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str | None,
    out: str,
    partitions: int | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``out``: the total ``weight`` of rows before this one within ``keys``.

    Key columns must not be null.  With ``weight=None`` each row weighs 1, so
    ``out + 1`` is the row's 1-based position.  ``order`` must be a total
    order within a key for the result to be deterministic.

    Keys with at most ``hot_rows`` rows are ranked by an ordinary window (one
    task per key, bounded by ``hot_rows``).  Larger keys are split over many
    tasks.  The hot-key list has at most
    rows / ``hot_rows`` entries, so broadcasting it is bounded.
    """
    return _before(df, keys, order, weight, out, partitions, hot_rows, SUM)


def prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    partitions: int | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the rows before this one within ``keys``, null if there is none.

    Skewed keys are split over tasks as in :func:`prefix_sum`.
    """
    return _before(df, keys, order, value, out, partitions, hot_rows, MAX)


def prefix_product(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    factor: str,
    out: str,
    partitions: int | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``out``: the product of ``factor`` over the rows before this one within ``keys``, 1 if there is none.

    Skewed keys are split over tasks as in :func:`prefix_sum`.
    """
    return _before(df, keys, order, factor, out, partitions, hot_rows, PRODUCT)


def _before(df, keys, order, weight, out, partitions, hot_rows, total: Total) -> DataFrame:
    if keys:
        # At most rows / hot_rows keys can be hot, so this list is small by construction.
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        hot_rows_found = sizes.where(F.col("_n") > hot_rows).select(*keys).collect()
        if not hot_rows_found:
            return _prefix_by_window(df, keys, order, weight, out, total)
        hot = df.sparkSession.createDataFrame(hot_rows_found, sizes.select(*keys).schema)
        cold = df.join(F.broadcast(hot), list(keys), "left_anti")
        warm = df.join(F.broadcast(hot), list(keys), "left_semi")
        return _prefix_by_window(cold, keys, order, weight, out, total).unionByName(
            _prefix_ranged(warm, keys, order, weight, out, partitions, total))
    if df.count() <= hot_rows:
        return _prefix_by_window(df, keys, order, weight, out, total)
    return _prefix_ranged(df, keys, order, weight, out, partitions, total)


def _prefix_by_window(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: str | None, out: str, total: Total) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(o) if isinstance(o, str) else o for o in order])
    if weight is None:
        return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))
    before = F.coalesce(total.of(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(total.none))
    return df.withColumn(out, before.cast(total.kind))


def _prefix_ranged(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str | None,
    out: str,
    partitions: int | None,
    total: Total,
) -> DataFrame:
    """:func:`prefix_sum` or :func:`prefix_max` for keys too large for one task.

    Rows are range-partitioned on keys and order together, so one key is
    spread over many partitions; each partition ranks its own slice of a key,
    and a per-(key, partition) summary, which is small, supplies the offset of
    the slices before it.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    sort_cols = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o for o in order]
    # The partition id is written with the rows: the ranking and the summary
    # must see the same assignment even if a stage is recomputed.
    ranged = materialize(df.repartitionByRange(n, *sort_cols).withColumn(_PID, F.spark_partition_id()), "ranged")
    local_w = Window.partitionBy(_PID, *keys).orderBy(*[c for c in sort_cols[len(keys):]])
    if weight is None:
        local = F.row_number().over(local_w) - 1
        block_weight = F.count(F.lit(1))
    else:
        local = F.coalesce(total.of(weight).over(local_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(total.none))
        block_weight = total.of(weight)
    ranked = ranged.withColumn("_local", local.cast(total.kind))
    blocks = ranged.groupBy(*keys, _PID).agg(block_weight.cast(total.kind).alias("_bw"))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_off", F.coalesce(total.of("_bw").over(before), F.lit(total.none))).drop("_bw")
    offsets = offsets.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(_PID).alias("_opid"), "_off")
    cond = ranked[_PID] == offsets["_opid"]
    for i, k in enumerate(keys):
        cond = cond & (ranked[k] == offsets[f"_k{i}"])
    joined = ranked.join(offsets, cond, "inner")
    return joined.withColumn(out, total.join(F.col("_off"), F.col("_local")).cast(total.kind)).drop(
        _PID, "_local", "_off", "_opid", *[f"_k{i}" for i in range(len(keys))]
    )


def previous_in_group(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    carry: Sequence[str],
    bucket_size: int = POSITION_BUCKET,
) -> DataFrame:
    """For each row, the ``pos`` and ``carry`` columns of the previous row of its group.

    ``pos`` must be a long, unique within a group; keys must not be null.  Rows are cut into buckets
    of ``bucket_size`` positions so one group never lands in one task; the
    first row of a bucket takes the last row of the nearest earlier bucket of
    the same group, found from a per-bucket summary.  Adds ``prev_<pos>`` and
    ``prev_<c>`` for each carried column, null on a group's first row.
    """
    b = F.floor(F.col(pos) / F.lit(bucket_size)).cast("long")
    d = df.withColumn("_bucket", b)
    w = Window.partitionBy(*keys, "_bucket").orderBy(pos)
    d = d.withColumn(f"prev_{pos}", F.lag(pos).over(w))
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    if df.where(F.col(pos) >= bucket_size).isEmpty():
        return d.drop("_bucket")  # every group fits in its first bucket
    last = F.max_by(F.struct(F.col(pos), *[F.col(c) for c in carry]), F.col(pos))
    tails = d.groupBy(*keys, "_bucket").agg(last.alias("_last"))
    tails = tails.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")))
    tails = tails.where(F.col("_carry").isNotNull()).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_bucket").alias("_tb"), "_carry"
    )
    cond = d["_bucket"] == tails["_tb"]
    for i, k in enumerate(keys):
        cond = cond & (d[k] == tails[f"_k{i}"])
    j = d.join(tails, cond & d[f"prev_{pos}"].isNull(), "left")
    out = j.withColumn(f"prev_{pos}", F.coalesce(F.col(f"prev_{pos}"), F.col(f"_carry.{pos}")))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_carry").isNotNull(), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_bucket", "_carry", "_tb", *[f"_k{i}" for i in range(len(keys))])


def dense_index(
    df: DataFrame, order: Sequence[str], out: str, partitions: int | None = None, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """0-based rank of each row in a total ``order`` over the whole table."""
    return prefix_sum(df, [], order, None, out, partitions, hot_rows)


def largest_gap(df: DataFrame, ts: str, partitions: int | None = None) -> DataFrame:
    """The longest silence between consecutive values of timestamp ``ts``.

    Distinct instants are range-partitioned; each partition finds its own
    gaps, and the edges between partitions are closed from per-partition
    minima and maxima.  One row (gap_start, gap_end, seconds), the earliest
    gap winning ties; a zero gap when all values are equal; empty when there
    are fewer than two values.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    t = df.where(F.col(ts).isNotNull()).groupBy(F.unix_micros(F.col(ts)).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(t.repartitionByRange(n, "_s").withColumn(_PID, F.spark_partition_id()), "instants")
    inner = ranged.withColumn("_prev", F.lag("_s").over(Window.partitionBy(_PID).orderBy("_s"))).where(
        F.col("_prev").isNotNull()
    ).select(F.col("_prev").alias("a"), F.col("_s").alias("b"))
    edges = ranged.groupBy(_PID).agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    edges = edges.withColumn("_prev_hi", F.lag("_hi").over(Window.orderBy(_PID))).where(F.col("_prev_hi").isNotNull())
    edges = edges.select(F.col("_prev_hi").alias("a"), F.col("_lo").alias("b"))
    ends = ranged.agg(F.min("_s").alias("a"), F.max("_s").alias("b"), F.sum("_n").alias("_n"))
    equal = ends.where((F.col("a") == F.col("b")) & (F.col("_n") > 1)).select("a", "b")
    gaps = inner.unionByName(edges).unionByName(equal).withColumn("_len", F.col("b") - F.col("a"))
    best = gaps.orderBy(F.desc("_len"), F.asc("a")).limit(1)
    return best.select(
        F.timestamp_micros("a").alias("gap_start"),
        F.timestamp_micros("b").alias("gap_end"),
        F.floor(F.col("_len") / F.lit(1_000_000)).cast("long").alias("seconds"),
    )
