"""Dump pages → cohort filter → one flat row per revision.

The cohort filter runs on page rows before the revision lists are exploded,
so pages outside the cohort are never flattened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.constants import MAIN_NAMESPACE_NAME
from revlens.functions.textfn import blank_to_null, strip, to_long
from revlens.operators.joins import lookup


def shard_name(file_name) -> F.Column:
    """Trailing digits of the file name without .xml.gz / .xml.bz2 / .xml, else that base name."""
    base = F.regexp_replace(file_name, r"\.xml(\.gz|\.bz2)?$", "")
    digits = F.regexp_extract(base, r"(\d+)$", 1)
    return F.when(digits != "", digits).otherwise(base)


def flatten_revisions(pages: DataFrame) -> DataFrame:
    """One row per element of each page's revision list (15 columns with ``shard``)."""
    r = pages.select(
        "file_name", "title", "id", "redirect", F.explode("revision").alias("r")
    )
    c = F.col("r")
    return r.select(
        F.coalesce(to_long("id"), F.lit(0)).cast("long").alias("page_id"),
        strip("title").alias("page_title"),
        F.col("redirect").isNotNull().alias("is_redirect"),
        F.col("redirect._title").alias("redirect_target"),
        to_long(c["id"]).alias("revision_id"),
        to_long(c["parentid"]).alias("parent_id"),
        blank_to_null(c["timestamp"]).alias("timestamp"),
        blank_to_null(c["contributor"]["username"]).alias("contributor_username"),
        to_long(c["contributor"]["id"]).alias("contributor_id"),
        blank_to_null(c["contributor"]["ip"]).alias("contributor_ip"),
        blank_to_null(c["comment"]).alias("comment"),
        c["minor"].isNotNull().alias("is_minor"),
        to_long(c["text"]["_bytes"]).alias("text_bytes"),
        F.coalesce(blank_to_null(c["text"]["_sha1"]), blank_to_null(c["sha1"])).alias("text_sha1"),
        shard_name(F.col("file_name")).alias("shard"),
    )


def cohort_titles(titles: DataFrame) -> DataFrame:
    """Distinct cohort titles, as the one column a page filter joins on."""
    return titles.select(F.col("wikipedia_title").alias("_cohort_title")).distinct()


def filter_to_cohort(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Pages whose stripped title equals a cohort title exactly; repeats stay."""
    t = cohort_titles(titles)
    return lookup(pages, t, strip(pages["title"]) == t["_cohort_title"], "left_semi")


def ingest_summary(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Pages scanned, pages matched and revisions kept per file, plus a total row."""
    t = cohort_titles(titles)
    flagged = lookup(pages, t, strip(pages["title"]) == t["_cohort_title"], "left")
    matched = F.col("_cohort_title").isNotNull()
    n_rev = F.coalesce(F.size("revision"), F.lit(0))
    n_rev = F.when(n_rev < 0, 0).otherwise(n_rev)
    out = flagged.rollup("file_name").agg(
        F.count(F.lit(1)).alias("pages_scanned"),
        F.count_if(matched).alias("pages_matched"),
        F.sum(F.when(matched, n_rev).otherwise(0)).cast("long").alias("revisions_kept"),
    )
    return out.orderBy(F.col("file_name").asc_nulls_last())


def page_inventory(pages: DataFrame, first: int = 3) -> DataFrame:
    """Each page with its revision count and the ids of its first ``first`` revisions."""
    revs = F.coalesce(F.col("revision"), F.array())
    return pages.select(
        "file_name", "title", "ns", "id",
        F.col("redirect").isNotNull().alias("is_redirect"),
        F.size(revs).cast("int").alias("revision_count"),
        F.transform(F.slice(revs, 1, first), lambda x: x["id"]).alias("first_revision_ids"),
    )


def dump_catalog(site_info: DataFrame) -> DataFrame:
    """One row per namespace of each dump; the unnamed main namespace gets a label."""
    ns = site_info.select("file_name", "sitename", "dbname", "generator", F.explode("namespaces.namespace").alias("n"))
    name = F.col("n._VALUE")
    return ns.select(
        "file_name", "sitename", "dbname", "generator",
        F.col("n._key").cast("int").alias("ns_key"),
        F.col("n._case").alias("ns_case"),
        F.when(name.isNull() | (name == ""), F.lit(MAIN_NAMESPACE_NAME)).otherwise(name).alias("ns_name"),
    )
