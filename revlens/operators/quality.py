"""Coverage and data-quality checks of extracted revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.constants import REVERT_KEYWORDS
from revlens.functions.timefn import iso_instant, month_start
from revlens.operators.cohort import latest_titles
from revlens.operators.joins import with_totals
from revlens.operators.ordered import prefix_sum


def shard_stats(revisions: DataFrame) -> DataFrame:
    """Distinct titles and rows per shard."""
    return revisions.groupBy("shard").agg(
        F.count_distinct("page_title").alias("pages"), F.count(F.lit(1)).alias("revisions")).orderBy("shard")


def matched_titles(revisions: DataFrame) -> DataFrame:
    """Distinct page titles."""
    return revisions.select("page_title").distinct()


def reconcile_titles(titles: DataFrame, revisions: DataFrame) -> DataFrame:
    """found / missing / unexpected, fused into one full outer join."""
    exp = latest_titles(titles).select(F.col("wikipedia_title").alias("_e"), "type", "wikidata_id")
    got = matched_titles(revisions).select(F.col("page_title").alias("_x"))
    j = exp.join(got, exp["_e"] == got["_x"], "full_outer")
    status = F.when(F.col("_e").isNull(), "unexpected").when(F.col("_x").isNull(), "missing").otherwise("found")
    return j.select(F.coalesce("_e", "_x").alias("title"), status.alias("status"), "type", "wikidata_id")


def coverage_summary(titles: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row of title counts, revision total and coverage percentage (0 when nothing is expected)."""
    r = reconcile_titles(titles, revisions).agg(
        F.count_if(F.col("status") != "unexpected").alias("expected"),
        F.count_if(F.col("status") == "found").alias("found"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "unexpected").alias("unexpected"),
    )
    n = revisions.agg(F.count(F.lit(1)).alias("revisions"))
    out = with_totals(r, n)
    pct = F.coalesce(F.try_divide(100.0 * F.col("found"), F.col("expected").cast("double")), F.lit(0.0))
    return out.select("expected", "found", "missing", "unexpected", "revisions", pct.alias("coverage_pct"))


def pages_by_revisions(revisions: DataFrame, titles: DataFrame, n: int = 20) -> DataFrame:
    """Titles with the most and the fewest rows, each list largest first."""
    counts = revisions.groupBy(F.col("page_title").alias("title")).agg(F.count(F.lit(1)).alias("n"))
    kinds = latest_titles(titles).select(F.col("wikipedia_title").alias("_t"), F.col("type").alias("_type"))
    out = []
    for end, pick in (("top", [F.desc("n"), F.asc("title")]), ("bottom", [F.asc("n"), F.asc("title")])):
        chosen = counts.orderBy(*pick).limit(n)
        rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("title"))).cast("int")
        out.append(chosen.select(F.lit(end).alias("end"), rank.alias("rank"), "title", "n"))
    both = out[0].unionByName(out[1])
    # Only the (at most 2n) chosen titles are looked up, so the broadcast side stays small.
    chosen_titles = F.broadcast(both.select(F.col("title").alias("_t")).distinct())
    kinds = kinds.join(chosen_titles, "_t", "left_semi")
    j = both.join(F.broadcast(kinds), both["title"] == kinds["_t"], "left")
    return j.select("end", "rank", "title", "n", F.coalesce("_type", F.lit("?")).alias("type")).orderBy("end", "rank")


def watchlist_check(names: Sequence[str], titles: DataFrame, revisions: DataFrame) -> DataFrame:
    """For each name: NOT IN LIST, FOUND or MISSING, with its revision count."""
    spark = titles.sparkSession
    w = spark.createDataFrame([(x, i) for i, x in enumerate(names)], "name string, _o int")
    listed = titles.select(F.col("wikipedia_title").alias("_l")).join(
        F.broadcast(w.select(F.col("name").alias("_l"))), "_l", "left_semi").distinct()
    counts = revisions.join(w.select(F.col("name").alias("page_title")), "page_title", "left_semi").groupBy(
        "page_title").agg(F.count(F.lit(1)).alias("_n"))
    j = w.join(listed, w["name"] == listed["_l"], "left").join(counts, w["name"] == counts["page_title"], "left")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    status = F.when(F.col("_l").isNull(), "NOT IN LIST").when(n > 0, "FOUND").otherwise("MISSING")
    return j.select("name", status.alias("status"), n.alias("n")).orderBy("name")


def null_profile(df: DataFrame) -> DataFrame:
    """Percentage of nulls per column, one row per column."""
    cols = df.columns
    a = df.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _{i}" for i, c in enumerate(cols))
    long = a.selectExpr("_all", f"stack({len(cols)}, {stack}) as (column_name, _nulls)")
    pct = F.try_divide(100.0 * F.col("_nulls"), F.col("_all").cast("double"))
    return long.select("column_name", pct.alias("null_pct"))


def keyword_rates(revisions: DataFrame, keywords: Sequence[str] = REVERT_KEYWORDS) -> DataFrame:
    """Per keyword, comments containing it and their share of non-null comments."""
    low = F.lower(F.col("comment"))
    a = revisions.agg(F.count("comment").alias("_den"), *[F.count_if(low.contains(k)).alias(f"_{i}") for i, k in enumerate(keywords)])
    stack = ", ".join(f"'{k}', {i}, _{i}" for i, k in enumerate(keywords))
    long = a.selectExpr("_den", f"stack({len(keywords)}, {stack}) as (keyword, _o, n)")
    pct = F.coalesce(F.try_divide(100.0 * F.col("n"), F.col("_den").cast("double")), F.lit(0.0))
    return long.orderBy("_o").select("keyword", F.col("n").cast("long").alias("n"), pct.alias("pct"))


def recurring_hashes(revisions: DataFrame) -> DataFrame:
    """Per page, hashes seen on more than one row and the largest repeat count."""
    h = revisions.where(F.col("text_sha1").isNotNull() & (F.col("text_sha1") != ""))
    per = h.groupBy("page_title", "text_sha1").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    return per.groupBy("page_title").agg(F.count(F.lit(1)).alias("n_hashes"), F.max("_c").alias("max_repeats"))


def byte_deltas(revisions: DataFrame) -> DataFrame:
    """Size change from the parent revision (the row whose id is this row's parent_id).

    Parents are first reduced to one row per id, so the join key is unique
    on that side; an id repeated with different sizes has no defined parent size.
    """
    parents = revisions.where(F.col("revision_id").isNotNull()).groupBy(F.col("revision_id").alias("_pid")).agg(
        F.min("text_bytes").alias("_lo"), F.max("text_bytes").alias("_hi"))
    parents = parents.select("_pid", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("_pbytes"))
    rows = revisions.select("revision_id", "parent_id", "text_bytes")
    # Every page's first revision has no parent; those rows skip the join instead of all
    # hashing to the one partition of the null key.
    orphans = rows.where(F.col("parent_id").isNull()).select(
        "revision_id", "parent_id", F.lit(None).cast("long").alias("byte_delta"))
    j = rows.where(F.col("parent_id").isNotNull()).join(parents, F.col("parent_id") == F.col("_pid"), "left")
    deltas = j.select("revision_id", "parent_id", (F.col("text_bytes") - F.col("_pbytes")).alias("byte_delta"))
    return deltas.unionByName(orphans)


def edit_mix(revisions: DataFrame) -> DataFrame:
    """Percentages of anonymous and of minor edits."""
    return revisions.agg(
        F.try_divide(100.0 * F.count("contributor_ip"), F.count(F.lit(1)).cast("double")).alias("anon_pct"),
        F.try_divide(100.0 * F.count_if(F.col("is_minor")), F.count(F.lit(1)).cast("double")).alias("minor_pct"),
    )


def revision_frequency(revisions: DataFrame) -> DataFrame:
    """Rows per page and month of a parseable timestamp."""
    t = revisions.withColumn("_t", iso_instant("timestamp")).where(F.col("_t").isNotNull())
    return t.groupBy("page_title", month_start(F.col("_t")).alias("period")).agg(F.count(F.lit(1)).alias("n"))


def title_lists(titles: DataFrame, revisions: DataFrame) -> DataFrame:
    """Lines of the matched-title list and of the missing-title list (title, type, id)."""
    r = reconcile_titles(titles, revisions)
    matched = r.where(F.col("status") == "found").select(F.lit("matched").alias("list"), "title", F.col("title").alias("line"))
    missing = r.where(F.col("status") == "missing").select(
        F.lit("missing").alias("list"), "title",
        F.concat_ws("\t", "title", F.coalesce("type", F.lit("")), F.coalesce("wikidata_id", F.lit(""))).alias("line"))
    lines = matched.unionByName(missing)
    numbered = prefix_sum(lines, ["list"], ["title"], None, "_before")
    return numbered.select("list", (F.col("_before") + 1).alias("line_no"), "line")


def lookup_titles(titles: DataFrame) -> DataFrame:
    t = latest_titles(titles)
    return t.select("wikipedia_title", "wikidata_id", "type", F.coalesce("description", F.lit("")).alias("description"))

