"""Dump ingest: cohort pages → revision shards, with resumable shard writes.

A finished ingest records each shard it wrote, with its row count, in a small
manifest beside the shards.  A resumed run trusts only shards whose folder
still holds exactly the recorded rows and rewrites every other shard in
place (dynamic partition overwrite), so a partial shard is replaced, never
appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.textfn import blank_to_null
from revlens.operators import ingest as ops
from revlens.operators.joins import lookup, sized_broadcast
from revlens.schemas import SHARDED_REVISIONS
from revlens.session import materialize, work_path
from revlens.sources.dimensions import flatten_bindings
from revlens.sources.dumps import archived_records, dump_records, parse_pages, record_revisions, record_title
from revlens.sources.sinks import fs_glob, list_shards, write_shards, write_text_lines
from revlens.sources.tables import read_table

MANIFEST = "_manifest"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_dumps")


def _titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_titles")


def flatten_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of every dump page, no title filter."""
    return ops.flatten_revisions(_pages(spark, root))


def filter_to_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Dump pages whose stripped title is a cohort title."""
    return ops.filter_to_cohort(_pages(spark, root), _titles(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pages scanned, pages matched and revisions kept per dump file, plus a total."""
    return ops.ingest_summary(_pages(spark, root), _titles(spark, root))


def page_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each dump page with its revision count and its first revision ids."""
    return ops.page_inventory(_pages(spark, root))


def dump_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Site metadata and namespaces of each dump file."""
    return ops.dump_catalog(read_table(spark, root, "site_info"))


def read_bindings(spark: SparkSession, root: str) -> DataFrame:
    """Saved endpoint responses (as read from their JSON files), one row per binding."""
    return flatten_bindings(read_table(spark, root, "query_bindings"))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All revision shards under a folder, with their shard column."""
    return spark.read.schema(SHARDED_REVISIONS).parquet(folder)


def _record(spark: SparkSession, folder: str, shards: DataFrame) -> None:
    shards.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/{MANIFEST}")


def _manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    if not fs_glob(spark, f"{folder}/{MANIFEST}/*.parquet"):
        return None
    records = spark.read.parquet(f"{folder}/{MANIFEST}")
    return records.groupBy("shard").agg(F.max_by("rows", "recorded_at").alias("rows"))


def ingest_pages(pages: DataFrame, titles: DataFrame, folder: str) -> DataFrame:
    """Filter pages to the cohort, flatten and write one shard per source file.

    Returns pages scanned and matched per file (plus a total row).
    """
    spark = pages.sparkSession
    revisions = ops.flatten_revisions(ops.filter_to_cohort(pages, titles))
    write_shards(revisions, folder)
    counts = read_shards(spark, folder).groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    _record(spark, folder, counts)
    return ops.ingest_summary(pages, titles)


def ingest_records(records: DataFrame, titles: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """Raw page records → cohort revision shards under ``folder``, in one pass over the XML.

    Pages are matched on their decoded title before parsing.  One narrow
    staged table keeps every page's file and match flag, and the raw text of
    matched pages only; the per-file report and the parse both read it, so
    the dumps are read once.

    Saves and returns the report (``<folder>-report``): pages scanned and
    matched and revisions kept per file, plus a total row.  The matched titles
    are saved in order (``<folder>-titles``).
    """
    spark = records.sparkSession
    rec = records.withColumn("_title", record_title(F.col("value")))
    t = ops.cohort_titles(titles)
    flagged = lookup(rec, t, rec["_title"] == t["_cohort_title"], "left")
    matched = F.col("_cohort_title").isNotNull()
    # A page counts once, however many records hold its revisions.
    page = F.col("value").isNotNull() & (F.col("part") == 0)
    staged = materialize(
        flagged.select("file_name", page.alias("page"), matched.alias("matched"), "_cohort_title", F.when(matched, F.col("value")).alias("value")),
        "dump-records",
    )
    revisions = ops.flatten_revisions(parse_pages(staged.where(F.col("matched"))))
    write_shards(revisions.withColumn("redirect_target", blank_to_null("redirect_target")), folder)
    counts = read_shards(spark, folder).groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    _record(spark, folder, counts)
    report, found = f"{folder.rstrip('/')}-report", f"{folder.rstrip('/')}-titles"
    staged.rollup("file_name").agg(
        F.count_if("page").alias("pages_scanned"),
        F.count_if(F.col("page") & F.col("matched")).alias("pages_matched"),
        F.sum(F.when(F.col("matched"), record_revisions(F.col("value"))).otherwise(0)).cast("long").alias("revisions_kept"),
    ).write.mode(mode).parquet(report)
    write_text_lines(staged.where("matched").select("_cohort_title").distinct(), found, "_cohort_title", "_cohort_title")
    return spark.read.parquet(report).orderBy(F.col("file_name").asc_nulls_last())


def ingest_xml_dumps(spark: SparkSession, paths: list[str] | str, titles: DataFrame, folder: str, mode: str = "errorifexists") -> DataFrame:
    """:func:`ingest_records` of dump files named by path or pattern; a path that matches nothing is an error."""
    return ingest_records(dump_records(spark, paths), titles, folder, mode)


def ingest_dump_archives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the raw dumps held in ``xml_dump_files``, packed or not; returns the shard rows.

    The report and the matched titles are saved beside the shards, see :func:`ingest_records`.
    """
    folder = out or work_path(spark, "shards")
    ingest_records(archived_records(read_table(spark, root, "xml_dump_files")), _titles(spark, root), folder)
    return read_shards(spark, folder)


def ingest_dump_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the saved dump pages of cohort titles as shards; returns the shard rows.

    The pages scanned and matched per file are saved beside them, in ``<out>-report``.
    """
    folder = out or work_path(spark, "shards")
    ingest_pages(_pages(spark, root), _titles(spark, root), folder).write.parquet(f"{folder.rstrip('/')}-report")
    return read_shards(spark, folder)


def resume_ingest(pages: DataFrame, titles: DataFrame, folder: str) -> DataFrame:
    """Finish an interrupted ingest into ``folder``; returns all shard rows.

    Complete shards (present in the manifest with an equal row count on disk)
    are kept; every other shard of the input is rewritten whole.
    """
    spark = pages.sparkSession
    shard_of_page = pages.withColumn("_shard", ops.shard_name(F.col("file_name")))
    wanted = shard_of_page.select("_shard").distinct()
    done = None
    manifest = _manifest(spark, folder)
    if manifest is not None and list_shards(spark, folder):
        on_disk = read_shards(spark, folder).groupBy("shard").agg(F.count(F.lit(1)).alias("_disk"))
        done = manifest.join(on_disk, "shard").where(F.col("rows") == F.col("_disk")).select(F.col("shard").alias("_shard"))
    # Written out before any shard is replaced: it is computed from the shards on disk.
    todo = materialize(wanted if done is None else wanted.join(done, "_shard", "left_anti"), "shards-to-redo")
    redo_pages = shard_of_page.join(sized_broadcast(todo), "_shard", "left_semi").drop("_shard")
    revisions = ops.flatten_revisions(ops.filter_to_cohort(redo_pages, titles))
    write_shards(revisions, folder)
    rewritten = revisions.select("shard").distinct()
    counts = read_shards(spark, folder).join(rewritten, "shard", "left_semi").groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"))
    _record(spark, folder, counts)
    return read_shards(spark, folder)


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _blank_sql(c: str) -> str:
    return f"nullif({_strip_sql(c)}, '')"


_COHORT = "(SELECT DISTINCT wikipedia_title FROM wiki_titles)"
_SHARD = ("CASE WHEN regexp_extract(regexp_replace(file_name, '\\.xml(\\.gz)?$', ''), '(\\d+)$', 1) <> '' "
          "THEN regexp_extract(regexp_replace(file_name, '\\.xml(\\.gz)?$', ''), '(\\d+)$', 1) "
          "ELSE regexp_replace(file_name, '\\.xml(\\.gz)?$', '') END")


def _flatten_sql(where: str) -> str:
    return f"""
SELECT coalesce(try_cast({_blank_sql('id')} AS BIGINT), 0) AS page_id, {_strip_sql('title')} AS page_title,
       redirect IS NOT NULL AS is_redirect, redirect._title AS redirect_target,
       try_cast({_blank_sql('r.id')} AS BIGINT) AS revision_id, try_cast({_blank_sql('r.parentid')} AS BIGINT) AS parent_id,
       {_blank_sql('r."timestamp"')} AS "timestamp", {_blank_sql('r.contributor.username')} AS contributor_username,
       try_cast({_blank_sql('r.contributor.id')} AS BIGINT) AS contributor_id, {_blank_sql('r.contributor.ip')} AS contributor_ip,
       {_blank_sql('r."comment"')} AS comment, r.minor IS NOT NULL AS is_minor,
       try_cast({_blank_sql('r."text"._bytes')} AS BIGINT) AS text_bytes,
       coalesce({_blank_sql('r."text"._sha1')}, {_blank_sql('r.sha1')}) AS text_sha1, {_SHARD} AS shard
FROM (SELECT *, unnest(revision) AS r FROM page_dumps WHERE {where})"""


FLATTEN_REVISIONS_SQL = _flatten_sql("true")
INGEST_DUMP_HISTORY_SQL = _flatten_sql(f"{_strip_sql('title')} IN {_COHORT}")
FILTER_TO_COHORT_SQL = f"SELECT * FROM page_dumps WHERE {_strip_sql('title')} IN {_COHORT}"
INGEST_SUMMARY_SQL = f"""
WITH p AS (SELECT file_name, {_strip_sql('title')} IN {_COHORT} AS m, coalesce(len(revision), 0) AS n FROM page_dumps)
SELECT file_name, count(*) AS pages_scanned, count(*) FILTER (m) AS pages_matched,
       coalesce(sum(n) FILTER (m), 0)::BIGINT AS revisions_kept
FROM p GROUP BY ROLLUP (file_name)"""
PAGE_INVENTORY_SQL = """
SELECT file_name, title, ns, id, redirect IS NOT NULL AS is_redirect, CAST(coalesce(len(revision), 0) AS INTEGER) AS revision_count,
       coalesce(list_transform(revision[1:3], lambda x: x.id), []) AS first_revision_ids
FROM page_dumps"""
DUMP_CATALOG_SQL = """
SELECT file_name, sitename, dbname, generator, n._key AS ns_key, n._case AS ns_case,
       CASE WHEN n._VALUE IS NULL OR n._VALUE = '' THEN '(main/article)' ELSE n._VALUE END AS ns_name
FROM (SELECT *, unnest(namespaces.namespace) AS n FROM site_info)"""
READ_BINDINGS_SQL = """
SELECT file_name, CAST(pos - 1 AS INTEGER) AS position, regexp_extract(b['item'].value, '[^/]*$', 0) AS wikidata_id,
       b['articleTitle'].value AS article_title, coalesce(b['description'].value, '') AS description,
       b['partyLabel'].value AS party_label
FROM (SELECT file_name, unnest(results.bindings) AS b, unnest(range(1, len(results.bindings) + 1)) AS pos FROM query_bindings)"""
