"""Coverage and data-quality jobs over the title list and the extracted revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import quality as ops
from revlens.session import materialize, work_path
from revlens.sources.sinks import write_text_lines
from revlens.sources.tables import read_table

# Titles spot-checked by the watchlist report.
WATCHLIST = ("Orrin Vantasquel", "Hester Belmidol", "Céleste Ñatorlin (politician)", "Nobody Listed")


def _rev(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "revision_rows")


def _titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_titles")


def shard_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles and revision rows per shard."""
    return ops.shard_stats(_rev(spark, root))


def matched_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles present in the extracted revisions."""
    return ops.matched_titles(_rev(spark, root))


def reconcile_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each expected or extracted title as found, missing or unexpected."""
    return ops.reconcile_titles(_titles(spark, root), _rev(spark, root))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of found, missing and unexpected titles, total revisions and the coverage percentage."""
    return ops.coverage_summary(_titles(spark, root), _rev(spark, root))


def pages_by_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The titles with the most and with the fewest revisions, with their type."""
    return ops.pages_by_revisions(_rev(spark, root), _titles(spark, root))


def watchlist_check(spark: SparkSession, root: str, names: Sequence[str] = WATCHLIST) -> DataFrame:
    """Whether each watched title is listed and extracted, with its revision count."""
    return ops.watchlist_check(names, _titles(spark, root), _rev(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of null values in each revision column."""
    return ops.null_profile(_rev(spark, root))


def keyword_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-null edit comments containing each revert keyword."""
    return ops.keyword_rates(_rev(spark, root))


def recurring_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose content hashes occur on more than one revision, and how often."""
    return ops.recurring_hashes(_rev(spark, root))


def byte_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Each revision's size change from its parent revision."""
    return ops.byte_deltas(_rev(spark, root))


def edit_mix(spark: SparkSession, root: str) -> DataFrame:
    """Shares of anonymous and of minor edits."""
    return ops.edit_mix(_rev(spark, root))


def revision_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Revisions per page and calendar month."""
    return ops.revision_frequency(_rev(spark, root))


def title_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The saved title list as a lookup, the last line of a repeated title winning."""
    return ops.lookup_titles(_titles(spark, root))


def write_title_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the matched and missing title lists as text files; returns their lines."""
    lines = materialize(ops.title_lists(_titles(spark, root), _rev(spark, root)), "title-lists")
    folder = out or work_path(spark, "title-lists")
    for name in ("matched", "missing"):
        write_text_lines(lines.where(lines["list"] == name), f"{folder}/{name}")
    return lines


_LATEST = """t AS (SELECT wikipedia_title, arg_max(wikidata_id, row_num) AS wikidata_id, arg_max(type, row_num) AS type,
                 arg_max(description, row_num) AS description FROM wiki_titles GROUP BY 1)"""
_RECONCILE = f"""WITH {_LATEST}
, x AS (SELECT DISTINCT page_title FROM revision_rows)
, r AS (SELECT coalesce(t.wikipedia_title, x.page_title) AS title,
               CASE WHEN t.wikipedia_title IS NULL THEN 'unexpected' WHEN x.page_title IS NULL THEN 'missing' ELSE 'found' END AS status,
               t.type, t.wikidata_id
        FROM t FULL OUTER JOIN x ON t.wikipedia_title = x.page_title)
"""

SHARD_STATS_SQL = "SELECT shard, count(DISTINCT page_title) AS pages, count(*) AS revisions FROM revision_rows GROUP BY 1"
MATCHED_TITLES_SQL = "SELECT DISTINCT page_title FROM revision_rows"
RECONCILE_TITLES_SQL = _RECONCILE + "SELECT * FROM r"
COVERAGE_SUMMARY_SQL = _RECONCILE + """
SELECT count(*) FILTER (status <> 'unexpected') AS expected, count(*) FILTER (status = 'found') AS found,
       count(*) FILTER (status = 'missing') AS missing, count(*) FILTER (status = 'unexpected') AS unexpected,
       (SELECT count(*) FROM revision_rows) AS revisions,
       coalesce(100.0 * count(*) FILTER (status = 'found') / nullif(count(*) FILTER (status <> 'unexpected'), 0), 0) AS coverage_pct
FROM r"""
PAGES_BY_REVISIONS_SQL = f"""WITH {_LATEST}
, c AS (SELECT page_title AS title, count(*) AS n FROM revision_rows GROUP BY 1)
, top AS (SELECT * FROM c ORDER BY n DESC, title LIMIT 20)
, bottom AS (SELECT * FROM c ORDER BY n ASC, title LIMIT 20)
, u AS (SELECT 'top' AS "end", * FROM top UNION ALL SELECT 'bottom', * FROM bottom)
SELECT "end", CAST(row_number() OVER (PARTITION BY "end" ORDER BY n DESC, title) AS INTEGER) AS rank, title, n,
       coalesce(t.type, '?') AS type
FROM u LEFT JOIN t ON t.wikipedia_title = u.title"""
WATCHLIST_CHECK_SQL = """
WITH w AS (SELECT * FROM (VALUES ('Orrin Vantasquel'), ('Hester Belmidol'), ('Céleste Ñatorlin (politician)'), ('Nobody Listed')) w(name))
SELECT name,
       CASE WHEN name NOT IN (SELECT wikipedia_title FROM wiki_titles) THEN 'NOT IN LIST'
            WHEN name IN (SELECT page_title FROM revision_rows) THEN 'FOUND' ELSE 'MISSING' END AS status,
       (SELECT count(*) FROM revision_rows r WHERE r.page_title = w.name) AS n
FROM w"""
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER ({c} IS NULL) / count(*) AS null_pct FROM revision_rows"
    for c in ("page_id", "page_title", "is_redirect", "redirect_target", "revision_id", "parent_id", '"timestamp"',
              "contributor_username", "contributor_id", "contributor_ip", "comment", "is_minor", "text_bytes",
              "text_sha1", "shard")
).replace("'\"timestamp\"'", "'timestamp'")
KEYWORD_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS keyword, count(*) FILTER (contains(lower(comment), '{k}')) AS n, "
    f"coalesce(100.0 * count(*) FILTER (contains(lower(comment), '{k}')) / nullif(count(comment), 0), 0) AS pct FROM revision_rows"
    for k in ("revert", "rvv", "rv/v", "undid", "rollback", "vandal")
)
RECURRING_HASHES_SQL = """
WITH c AS (SELECT page_title, text_sha1, count(*) AS n FROM revision_rows WHERE text_sha1 IS NOT NULL AND text_sha1 <> ''
           GROUP BY 1, 2 HAVING count(*) > 1)
SELECT page_title, count(*) AS n_hashes, max(n) AS max_repeats FROM c GROUP BY 1"""
BYTE_DELTAS_SQL = """
WITH p AS (SELECT revision_id, CASE WHEN min(text_bytes) = max(text_bytes) THEN min(text_bytes) END AS b
           FROM revision_rows WHERE revision_id IS NOT NULL GROUP BY 1)
SELECT r.revision_id, r.parent_id, r.text_bytes - p.b AS byte_delta FROM revision_rows r LEFT JOIN p ON p.revision_id = r.parent_id"""
EDIT_MIX_SQL = """
SELECT 100.0 * count(contributor_ip) / count(*) AS anon_pct, 100.0 * count(*) FILTER (is_minor) / count(*) AS minor_pct
FROM revision_rows"""
REVISION_FREQUENCY_SQL = """
WITH t AS (SELECT page_title, try_cast(regexp_replace(regexp_replace(trim("timestamp"), '[zZ]$', ''), '^(\\d{4}-\\d{2}-\\d{2}) ', '\\1T') AS TIMESTAMP) AS ts
           FROM revision_rows)
SELECT page_title, CAST(date_trunc('month', ts) AS DATE) AS period, count(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1, 2"""
TITLE_LOOKUP_SQL = f"WITH {_LATEST} SELECT wikipedia_title, wikidata_id, type, coalesce(description, '') AS description FROM t"
WRITE_TITLE_LISTS_SQL = _RECONCILE + """
SELECT 'matched' AS list, row_number() OVER (ORDER BY title) AS line_no, title AS line FROM r WHERE status = 'found'
UNION ALL
SELECT 'missing', row_number() OVER (ORDER BY title), title || chr(9) || coalesce(type, '') || chr(9) || coalesce(wikidata_id, '')
FROM r WHERE status = 'missing'"""
