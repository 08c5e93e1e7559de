"""Editor reports over vandalism rows.

One per-editor table (:func:`editor_table`) carries every per-editor figure
the reports need, built by a single partial + final aggregate on
``vandal_id``; the reports are small aggregates over it.  Segments ('all',
'anonymous', 'registered') are produced by emitting each editor under two
labels and grouping once, not by one query per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.constants import PARTIES
from revlens.functions.editorfn import with_editor
from revlens.functions.timefn import seconds_between
from revlens.operators.joins import lookup, with_totals
from revlens.operators.stats import exact_quantiles
from revlens.operators.trends import _ratio, party_frame

SHARE_COLUMNS = tuple(p.lower() for p in PARTIES)


def identify_editors(v: DataFrame) -> DataFrame:
    """Add vandal_id, is_anon and is_bot to each row."""
    return with_editor(v)


def editor_table(v: DataFrame) -> DataFrame:
    """One row per editor: counts, first and last edit, span, pages, parties and shares."""
    e = with_editor(v)
    per_party = [F.count_if(F.col("party_group") == p).alias(f"n_{p.lower()}") for p in PARTIES]
    pages = e.groupBy("vandal_id", "page_title").agg(F.count(F.lit(1)).alias("_c"))
    uniq = pages.groupBy("vandal_id").agg(F.count(F.lit(1)).alias("unique_pages"))
    t = e.groupBy("vandal_id").agg(
        F.count(F.lit(1)).alias("edit_count"),
        F.first("is_anon").alias("is_anon"),
        F.first("is_bot").alias("is_bot"),
        F.min("time").alias("first_edit"),
        F.max("time").alias("last_edit"),
        *per_party,
    )
    t = t.join(uniq, "vandal_id")
    parties_hit = sum((F.col(f"n_{p.lower()}") > 0).cast("long") for p in PARTIES)
    t = t.withColumn("unique_parties", parties_hit)
    t = t.withColumn("active_span_seconds", seconds_between(F.col("last_edit"), F.col("first_edit")))
    for p in PARTIES:
        t = t.withColumn(p.lower(), F.col(f"n_{p.lower()}") / F.col("edit_count"))
    return t.withColumn("hhi", sum(F.col(s) * F.col(s) for s in SHARE_COLUMNS))


def editor_profiles(t: DataFrame) -> DataFrame:
    """The profile columns of the per-editor table."""
    return t.select(
        "vandal_id", "edit_count", "is_anon", "is_bot", "first_edit", "last_edit",
        "active_span_seconds", "unique_pages", "unique_parties",
    )


def party_focus(t: DataFrame) -> DataFrame:
    """The party shares and concentration index of the per-editor table."""
    return t.select("vandal_id", "edit_count", *SHARE_COLUMNS, "hhi")


def _segments(t: DataFrame) -> DataFrame:
    seg = F.explode(F.array(F.lit("all"), F.when(F.col("is_anon"), "anonymous").otherwise("registered")))
    return t.withColumn("segment", seg)


_SEGMENTS = ("all", "anonymous", "registered")


def _segment_frame(t: DataFrame) -> DataFrame:
    return t.sparkSession.createDataFrame([(s, i) for i, s in enumerate(_SEGMENTS)], "segment string, _so int")


def editor_census(t: DataFrame) -> DataFrame:
    """Editors and rows per category (total, anonymous, registered, bot, human), with shares of the total."""
    cats = F.explode(F.array(
        F.lit("total"),
        F.when(F.col("is_anon"), "anonymous").otherwise("registered"),
        F.when(~F.col("is_anon") & F.col("is_bot"), "bot"),
        F.when(~F.col("is_anon") & ~F.col("is_bot"), "human"),
    ))
    c = t.select(cats.alias("category"), "edit_count").where(F.col("category").isNotNull())
    agg = c.groupBy("category").agg(F.count(F.lit(1)).alias("editors"), F.sum("edit_count").cast("long").alias("edits"))
    names = t.sparkSession.createDataFrame(
        [(n, i) for i, n in enumerate(("total", "anonymous", "registered", "bot", "human"))], "category string, _o int")
    totals = t.agg(F.count(F.lit(1)).alias("_te"), F.sum("edit_count").alias("_tr"))
    out = with_totals(names.join(agg, "category", "left"), totals)
    return out.orderBy("_o").select(
        "category",
        F.coalesce("editors", F.lit(0)).cast("long").alias("editors"),
        F.coalesce("edits", F.lit(0)).cast("long").alias("edits"),
        _ratio(100 * F.coalesce("editors", F.lit(0)), F.col("_te"), None).alias("editors_pct"),
        _ratio(100 * F.coalesce("edits", F.lit(0)), F.col("_tr"), None).alias("edits_pct"),
    )


def edit_count_stats(t: DataFrame) -> DataFrame:
    """Count, mean, exact quartiles and maximum of rows per editor."""
    q = exact_quantiles(t, [], "edit_count", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    a = t.agg(F.count(F.lit(1)).alias("editors"), F.avg("edit_count").alias("mean"), F.max("edit_count").alias("max"))
    return with_totals(a, q).select("editors", "mean", "q1", "median", "q3", F.col("max").cast("long").alias("max"))


THRESHOLDS = (("1", 1, True), ("2+", 2, False), ("5+", 5, False), ("10+", 10, False), ("50+", 50, False), ("100+", 100, False))


def edit_count_thresholds(t: DataFrame) -> DataFrame:
    """Editors with exactly one row and with at least 2, 5, 10, 50 and 100 rows, with shares."""
    aggs = [F.count(F.lit(1)).alias("_all")]
    for name, k, exact in THRESHOLDS:
        cond = (F.col("edit_count") == k) if exact else (F.col("edit_count") >= k)
        aggs.append(F.count_if(cond).alias(f"b{k}"))
    a = t.agg(*aggs)
    stack = ", ".join(f"'{name}', {i}, b{k}" for i, (name, k, _) in enumerate(THRESHOLDS))
    long = a.selectExpr("_all", f"stack({len(THRESHOLDS)}, {stack}) as (bucket, _o, n)")
    return long.orderBy("_o").select("bucket", F.col("n").cast("long").alias("n"), _ratio(100 * F.col("n"), F.col("_all"), None).alias("pct"))


def edit_count_histogram(t: DataFrame, bins: int = 49) -> DataFrame:
    """Editors per log-spaced bin of edit count: edges 10^(k·log10(M+1)/bins)."""
    spark = t.sparkSession
    counts = t.groupBy("edit_count").agg(F.count(F.lit(1)).alias("_e"))
    top = t.agg(F.log10(F.max("edit_count") + 1).alias("_stop"))
    step = F.col("_stop") / F.lit(float(bins))

    def edge(k):
        return F.when(k >= bins, F.pow(F.lit(10.0), F.col("_stop"))).otherwise(F.pow(F.lit(10.0), k * step))

    c = with_totals(counts, top)
    guess = F.least(F.greatest(F.floor(F.log10("edit_count") / step) + 1, F.lit(1)), F.lit(bins)).cast("int")
    c = c.withColumn("_g", guess)
    fixed = (
        F.when((F.col("_g") > 1) & (F.col("edit_count") < edge(F.col("_g") - 1)), F.col("_g") - 1)
        .when((F.col("_g") < bins) & (F.col("edit_count") >= edge(F.col("_g"))), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    per_bin = c.withColumn("bin", fixed.cast("int")).groupBy("bin").agg(F.sum("_e").alias("n"))
    grid = with_totals(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), top)
    out = grid.join(per_bin, "bin", "left").orderBy("bin")
    return out.select(
        "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def party_loyalty(t: DataFrame) -> DataFrame:
    """One-party and multi-party editors per segment (all, anonymous, registered)."""
    s = _segments(t)
    a = s.groupBy("segment").agg(
        F.count_if(F.col("unique_parties") == 1).alias("single"),
        F.count_if(F.col("unique_parties") > 1).alias("cross"),
        F.count(F.lit(1)).alias("_n"),
    )
    out = _segment_frame(t).join(a, "segment", "left").orderBy("_so")
    return out.select(
        "segment",
        F.coalesce("single", F.lit(0)).cast("long").alias("single"),
        F.coalesce("cross", F.lit(0)).cast("long").alias("cross"),
        _ratio(100 * F.col("single"), F.col("_n"), None).alias("single_pct"),
        _ratio(100 * F.col("cross"), F.col("_n"), None).alias("cross_pct"),
    )


def single_party_targets(t: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """The party each one-party editor hits, counted per party and zero-filled."""
    one = t.where(F.col("unique_parties") == 1)
    target = F.coalesce(*[F.when(F.col(f"n_{p.lower()}") > 0, F.lit(p)) for p in parties])
    c = one.groupBy(target.alias("party")).agg(F.count(F.lit(1)).alias("n"))
    total = one.agg(F.count(F.lit(1)).alias("_t"))
    out = with_totals(party_frame(t.sparkSession, parties).join(c, "party", "left"), total).orderBy("party_order")
    n = F.coalesce("n", F.lit(0))
    return out.select("party", n.cast("long").alias("n"), _ratio(100 * n, F.col("_t"), None).alias("pct"))


def focus_summary(t: DataFrame) -> DataFrame:
    """Editors, mean and exact median HHI per segment."""
    s = _segments(t)
    a = s.groupBy("segment").agg(F.count(F.lit(1)).alias("editors"), F.avg("hhi").alias("mean_hhi"))
    med = exact_quantiles(s, ["segment"], "hhi", {"median_hhi": 0.5})
    out = _segment_frame(t).join(a, "segment", "left").join(med, "segment", "left").orderBy("_so")
    return out.select("segment", F.coalesce("editors", F.lit(0)).cast("long").alias("editors"), "mean_hhi", "median_hhi")


def frequent_editor_mix(t: DataFrame, min_edits: int = 5, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Mean and median party shares of editors with at least ``min_edits`` rows; empty if none qualify."""
    q = t.where(F.col("edit_count") >= min_edits)
    stack = ", ".join(f"'{p}', {i}, `{p.lower()}`" for i, p in enumerate(parties))
    long = q.selectExpr(f"stack({len(parties)}, {stack}) as (party, party_order, share)")
    a = long.groupBy("party", "party_order").agg(F.count(F.lit(1)).alias("editors"), F.avg("share").alias("mean_share"))
    med = exact_quantiles(long, ["party"], "share", {"median_share": 0.5})
    return a.join(med, "party", "left").orderBy("party_order").select(
        "party", F.col("editors").cast("long").alias("editors"), "mean_share", "median_share")


def activity_span(t: DataFrame) -> DataFrame:
    """Active-span statistics of editors with two or more rows, per segment."""
    s = _segments(t)
    all_n = s.groupBy("segment").agg(F.count(F.lit(1)).alias("_all"))
    m = s.where(F.col("edit_count") >= 2)
    span = F.col("active_span_seconds")
    a = m.groupBy("segment").agg(
        F.count(F.lit(1)).alias("editors"), F.avg(span).alias("mean"), F.max(span).alias("max"),
        F.count_if(span <= 86400).alias("one_day"), F.count_if(span > 365.25 * 86400).alias("long_term"),
    )
    q = exact_quantiles(m, ["segment"], "active_span_seconds", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = _segment_frame(t).join(all_n, "segment", "left").join(a, "segment", "left").join(q, "segment", "left")
    ed = F.coalesce("editors", F.lit(0))
    return out.orderBy("_so").select(
        "segment", ed.cast("long").alias("editors"), _ratio(100 * ed, F.col("_all"), None).alias("pct_of_all"),
        "mean", "q1", "median", "q3", F.col("max").cast("double").alias("max"),
        F.coalesce("one_day", F.lit(0)).cast("long").alias("one_day"),
        F.coalesce("long_term", F.lit(0)).cast("long").alias("long_term"),
    )


def page_diversity(t: DataFrame) -> DataFrame:
    """Mean and median distinct pages per editor, and editors with 1, 2-5 and over 5 pages."""
    p = F.col("unique_pages")
    a = t.agg(
        F.avg(p).alias("mean_pages"), F.count_if(p == 1).alias("one_page"),
        F.count_if((p >= 2) & (p <= 5)).alias("two_to_five"), F.count_if(p > 5).alias("over_five"),
    )
    med = exact_quantiles(t, [], "unique_pages", {"median_pages": 0.5})
    return with_totals(a, med).select("mean_pages", "median_pages", "one_page", "two_to_five", "over_five")


def top_registered(t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` registered editors (bots included) with the most rows, ties by id."""
    order = [F.desc("edit_count"), F.asc("vandal_id")]
    top = t.where(~F.col("is_anon")).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "vandal_id", "is_bot", "edit_count", "unique_pages", "first_edit", "last_edit",
        *[F.col(f"n_{p.lower()}").cast("long").alias(p.lower()) for p in PARTIES],
    )


def top_pages_per_editor(v: DataFrame, editors: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most hit pages of each listed editor (a bounded top-k list)."""
    e = with_editor(v)
    chosen = editors.select("vandal_id")
    counts = lookup(e, chosen, "vandal_id", "left_semi").groupBy("vandal_id", "page_title").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("vandal_id").orderBy(F.desc("n"), F.asc("page_title"))
    r = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return r.select("vandal_id", "rank", "page_title", "n").orderBy("vandal_id", "rank")


def hourly_profile(v: DataFrame) -> DataFrame:
    """Rows per UTC hour for each editor type, all 24 hours listed, with the share of that type."""
    spark = v.sparkSession
    e = with_editor(v).where(F.col("time").isNotNull())
    c = e.groupBy("is_anon", F.hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, h) for a in (False, True) for h in range(24)], "is_anon boolean, hour int")
    g = grid.join(c, ["is_anon", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    tot = F.sum("n").over(Window.partitionBy("is_anon"))  # 24 rows per type
    return g.withColumn("pct", _ratio(100 * F.col("n"), tot)).orderBy("is_anon", "hour")


def hourly_extremes(hourly: DataFrame) -> DataFrame:
    """Busiest and quietest hour per editor type; the earliest hour wins ties."""
    return hourly.groupBy("is_anon").agg(
        F.min_by("hour", F.struct(-F.col("n"), F.col("hour"))).alias("peak_hour"),
        F.max("n").alias("peak_n"),
        F.min_by("hour", F.struct(F.col("n"), F.col("hour"))).alias("low_hour"),
        F.min("n").alias("low_n"),
    ).orderBy("is_anon")


def compare_editor_types(t: DataFrame) -> DataFrame:
    """Per editor type: editors, rows, mean and median rows, pages, HHI, one-edit share and span.

    Both types are listed; one without editors has zero counts and null means.
    """
    multi = F.col("edit_count") >= 2
    a = t.groupBy("is_anon").agg(
        F.count(F.lit(1)).alias("editors"), F.sum("edit_count").cast("long").alias("edits"),
        F.avg("edit_count").alias("mean_edits"), F.avg("unique_pages").alias("mean_pages"),
        F.avg("hhi").alias("mean_hhi"),
        (100.0 * F.count_if(F.col("edit_count") == 1) / F.count(F.lit(1))).alias("one_edit_pct"),
        F.avg(F.when(multi, F.col("active_span_seconds"))).alias("mean_span_seconds"),
    )
    med = exact_quantiles(t, ["is_anon"], "edit_count", {"median_edits": 0.5})
    both = t.sparkSession.createDataFrame([(False,), (True,)], "is_anon boolean")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("editors", "edits")]
    return both.join(a, "is_anon", "left").join(med, "is_anon", "left").orderBy("is_anon").select(
        "is_anon", *counts, "mean_edits", "median_edits", "mean_pages", "mean_hhi", "one_edit_pct",
        "mean_span_seconds",
    )


# An editor who comes back after a longer gap than this counts as returning.
RETURN_GAP_SECONDS = 30 * 86400


def editor_return_rate(v: DataFrame) -> DataFrame:
    """Editors with two consecutive rows more than 30 days apart, per editor type.

    Rows less than the gap apart share a period or lie in neighbouring ones,
    so each editor is reduced to the first and last time per period before
    its times are put in order.
    """
    e = with_editor(v)
    at = F.unix_micros("time")
    gap = RETURN_GAP_SECONDS * 1_000_000
    periods = e.where(F.col("time").isNotNull()).groupBy("vandal_id", F.floor(at / gap).alias("period")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    before = F.lag("last").over(Window.partitionBy("vandal_id").orderBy("first"))
    back = periods.withColumn("gap", F.col("first") - before).where(F.col("gap") > gap).select("vandal_id").distinct().withColumn("back", F.lit(True))
    n = e.select("vandal_id", "is_anon").distinct().join(back, "vandal_id", "left").groupBy("is_anon").agg(
        F.count(F.lit(1)).alias("editors"), F.count("back").alias("returning"))
    types = v.sparkSession.createDataFrame([(False,), (True,)], "is_anon boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return types.join(n, "is_anon", "left").orderBy("is_anon").select(
        "is_anon", count("editors"), count("returning"), (100 * F.col("returning") / F.col("editors")).alias("return_pct"))
