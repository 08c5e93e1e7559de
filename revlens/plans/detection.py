"""Revert detection jobs over the revision and party tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import detect as ops
from revlens.operators import signals, survival, trends
from revlens.plans.sqlparts import PARTY_LIST, iso_sql
from revlens.schemas import REVERT_EVENTS
from revlens.session import materialize, work_path
from revlens.sources.tables import read_table, typed
from revlens.sources.sinks import write_events


def _revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "revision_rows")


def _parties(spark: SparkSession, root: str) -> DataFrame:
    return ops.party_lookup(read_table(spark, root, "party_map"))


def typed_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every revision with its timestamp parsed as a UTC instant."""
    return typed(_revisions(spark, root))


def sequence_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every revision with its 1-based position in its title's history."""
    return ops.sequence_revisions(_revisions(spark, root))


def _sequenced(spark: SparkSession, root: str) -> DataFrame:
    return ops.staged_history(_revisions(spark, root))


def find_reverts(spark: SparkSession, root: str) -> DataFrame:
    """Spans closed by a revision whose hash last occurred more than one position back."""
    spans = ops.find_reverts(_sequenced(spark, root))
    return spans.select("page_title", "prev_pos", "pos", "restored_revision_id", "restoring_revision_id")


def expand_reverted(spark: SparkSession, root: str) -> DataFrame:
    """Each revision strictly inside each span, once per span, with its latency."""
    seq = _sequenced(spark, root)
    rows = ops.expand_reverted(materialize(ops.find_reverts(seq), "spans"), seq)
    return rows.select("page_title", "span_pos", "revision_id", "pos", "restoration_time_seconds")


def corroborate_reverts(spark: SparkSession, root: str) -> DataFrame:
    """Each span with 'both' when the restorer's comment names a revert, else 'sha1_revert'."""
    return ops.corroborate(ops.find_reverts(_sequenced(spark, root))).select("page_title", "pos", "detection_method")


def number_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each span with a dense 0-based id ordered by title and position."""
    return ops.number_groups(ops.find_reverts(_sequenced(spark, root))).select("page_title", "pos", "vandalism_group_id")


def attach_party(spark: SparkSession, root: str) -> DataFrame:
    """Each revision's party group by exact title, 'Other' when unlisted."""
    rev = _revisions(spark, root).select("revision_id", "page_title")
    return ops.attach_party(rev, _parties(spark, root))


def revert_span_depths(spark: SparkSession, root: str) -> DataFrame:
    """Spans per party by the number of revisions they undo, with the share of the party's spans."""
    spans = ops.find_reverts(_sequenced(spark, root))
    return ops.span_depths(spans, _parties(spark, root))


def edit_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of each party's edits that outlives any time, counting edits that still stand."""
    return survival.edit_survival(survival.edit_lifetimes(_revisions(spark, root)), _parties(spark, root))


def party_gap_at_equal_activity(spark: SparkSession, root: str) -> DataFrame:
    """Whether a party's pages are reverted more than equally busy pages of all parties."""
    return signals.party_gap_at_equal_activity(_revisions(spark, root), _parties(spark, root))


def detect_blanking_and_spam(spark: SparkSession, root: str) -> DataFrame:
    """Edits that suddenly shrink or swell a page and are undone at once, and whether their hash gives them away."""
    return signals.blanking_and_spam(_revisions(spark, root))


def detect_events(spark: SparkSession, root: str) -> DataFrame:
    """Revert events of the revision table, not yet written."""
    return ops.detect_vandalism(_revisions(spark, root), _parties(spark, root))


def detect_vandalism(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Detect reverts and write the 20-column revert events table.

    ``out`` defaults to a new folder under the shared checkpoint folder.  The
    written table is returned.
    """
    path = out or work_path(spark, "revert_events")
    write_events(detect_events(spark, root), path)
    return spark.read.schema(REVERT_EVENTS).parquet(path)


def restoration_rows(spark: SparkSession, root: str) -> DataFrame:
    """One restoration row per revert span, with the restored revision and method."""
    return ops.restoration_rows(ops.find_reverts(_sequenced(spark, root)), _parties(spark, root))


def detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of one detection run."""
    sequenced = _sequenced(spark, root)
    spans = materialize(ops.find_reverts(sequenced), "spans")
    return ops.detection_summary(_revisions(spark, root), spans, sequenced)


def party_vandalism_and_restoration(spark: SparkSession, root: str) -> DataFrame:
    """Which party's pages are reverted most, and how fast they are restored, from raw revisions."""
    # Only the party and the latency of vandalism rows are kept, so the written table stays narrow.
    columns = ("event_type", "timestamp", "restoration_time_seconds", "party_group")
    events = ops.detect_vandalism(_revisions(spark, root), _parties(spark, root), group_ids=False, columns=columns)
    v = materialize(trends.vandalism_rows(events).drop("timestamp", "time"), "party-latency")
    counts = trends.party_counts(v).select("party", "n")
    hours = trends.party_restoration(v)
    order = trends.party_frame(spark)
    return order.join(counts, "party").join(hours, "party").orderBy("party_order").select(
        "party", "n", "mean_hours", "median_hours")


def _sequenced_sql(source: str = "revision_rows") -> str:
    cols = ("page_id, is_redirect, redirect_target, parent_id, contributor_username, contributor_id, "
            "contributor_ip, comment, is_minor, text_bytes, text_sha1")
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols.split(", "))
    return f"""
s AS (
  SELECT *, {iso_sql('"timestamp"')} AS ts,
         row_number() OVER (PARTITION BY page_title ORDER BY "timestamp" ASC NULLS FIRST,
                            revision_id ASC NULLS FIRST, {order}) AS pos
  FROM {source})
, h AS (
  SELECT *, lag(pos) OVER (PARTITION BY page_title, text_sha1 ORDER BY pos) AS prev_pos
  FROM s WHERE text_sha1 IS NOT NULL AND text_sha1 <> '')
, spans AS (
  SELECT page_title, prev_pos, pos, ts AS rts, revision_id AS restoring_revision_id,
         CASE WHEN regexp_matches(lower(coalesce(comment, '')), 'revert|rvv|rv/v|undid|rollback|vandal')
              THEN 'both' ELSE 'sha1_revert' END AS detection_method
  FROM h WHERE prev_pos IS NOT NULL AND pos - prev_pos > 1)
"""


# Revert events stated directly: positions by window, spans by lag, members by range join.
DETECT_VANDALISM_SQL = "WITH " + _sequenced_sql() + """
, pm AS (SELECT wikipedia_title, arg_max(party_group, row_num) AS party_group FROM party_map GROUP BY 1)
, members AS (
  SELECT s.*, sp.pos AS span_pos, sp.rts, sp.detection_method,
         (SELECT r.revision_id FROM s r WHERE r.page_title = sp.page_title AND r.pos = sp.prev_pos) AS restored
  FROM spans sp JOIN s ON s.page_title = sp.page_title AND s.pos > sp.prev_pos AND s.pos <= sp.pos)
SELECT page_id, m.page_title, is_redirect, redirect_target, revision_id, parent_id, "timestamp",
       contributor_username, contributor_id, contributor_ip, comment, is_minor, text_bytes, text_sha1,
       CASE WHEN pos = span_pos THEN 'restoration' ELSE 'vandalism' END AS event_type,
       dense_rank() OVER (ORDER BY m.page_title, span_pos) - 1 AS vandalism_group_id,
       CASE WHEN pos = span_pos THEN restored END AS restored_to_revision_id,
       CASE WHEN pos < span_pos THEN epoch(rts) - epoch(ts) END AS restoration_time_seconds,
       detection_method, coalesce(pm.party_group, 'Other') AS party_group
FROM members m LEFT JOIN pm ON pm.wikipedia_title = m.page_title
"""

FIND_REVERTS_SQL = "WITH " + _sequenced_sql() + """
SELECT sp.page_title, sp.prev_pos, sp.pos, r.revision_id AS restored_revision_id, sp.restoring_revision_id
FROM spans sp JOIN s r ON r.page_title = sp.page_title AND r.pos = sp.prev_pos
"""

EXPAND_REVERTED_SQL = "WITH " + _sequenced_sql() + """
SELECT s.page_title, sp.pos AS span_pos, s.revision_id, s.pos, epoch(sp.rts) - epoch(s.ts) AS restoration_time_seconds
FROM spans sp JOIN s ON s.page_title = sp.page_title AND s.pos > sp.prev_pos AND s.pos < sp.pos
"""

CORROBORATE_REVERTS_SQL = "WITH " + _sequenced_sql() + "SELECT page_title, pos, detection_method FROM spans"

NUMBER_GROUPS_SQL = "WITH " + _sequenced_sql() + """
SELECT page_title, pos, row_number() OVER (ORDER BY page_title, pos) - 1 AS vandalism_group_id FROM spans
"""

RESTORATION_ROWS_SQL = "WITH ev AS (" + DETECT_VANDALISM_SQL + """)
SELECT page_title, revision_id, restored_to_revision_id, detection_method, party_group
FROM ev WHERE event_type = 'restoration'
"""

DETECTION_SUMMARY_SQL = "WITH ev AS (" + DETECT_VANDALISM_SQL + """)
SELECT (SELECT count(*) FROM revision_rows) AS revisions,
       (SELECT count(DISTINCT page_title) FROM revision_rows) AS pages,
       count(DISTINCT page_title) FILTER (event_type = 'vandalism') AS pages_with_vandalism,
       count(DISTINCT vandalism_group_id) AS groups,
       count(*) FILTER (event_type = 'vandalism') AS vandalism_rows,
       count(*) FILTER (event_type = 'restoration') AS restoration_rows,
       count(DISTINCT revision_id) FILTER (event_type = 'vandalism') AS flagged_revisions
FROM ev
"""

PARTY_VANDALISM_AND_RESTORATION_SQL = "WITH ev AS (" + DETECT_VANDALISM_SQL + f""")
, v AS (SELECT party_group, CASE WHEN restoration_time_seconds >= 0 THEN restoration_time_seconds END / 3600.0 AS h
        FROM ev WHERE event_type = 'vandalism')
SELECT party, count(v.party_group) AS n, avg(h) AS mean_hours, median(h) AS median_hours
FROM {PARTY_LIST} LEFT JOIN v ON v.party_group = pl.party
GROUP BY party, party_order ORDER BY party_order
"""

ATTACH_PARTY_SQL = """
WITH pm AS (SELECT wikipedia_title, arg_max(party_group, row_num) AS party_group FROM party_map GROUP BY 1)
SELECT r.revision_id, r.page_title, coalesce(pm.party_group, 'Other') AS party_group
FROM revision_rows r LEFT JOIN pm ON pm.wikipedia_title = r.page_title
"""

TYPED_REVISIONS_SQL = f"SELECT *, {iso_sql('\"timestamp\"')} AS timestamp_dt FROM revision_rows"

SEQUENCE_REVISIONS_SQL = """
SELECT *, row_number() OVER (PARTITION BY page_title ORDER BY "timestamp" ASC NULLS FIRST, revision_id ASC NULLS FIRST,
  page_id NULLS FIRST, is_redirect NULLS FIRST, redirect_target NULLS FIRST, parent_id NULLS FIRST,
  contributor_username NULLS FIRST, contributor_id NULLS FIRST, contributor_ip NULLS FIRST, comment NULLS FIRST,
  is_minor NULLS FIRST, text_bytes NULLS FIRST, text_sha1 NULLS FIRST, shard NULLS FIRST) AS pos
FROM revision_rows
"""

# Spans per party and depth, from the same span definition as detection.
REVERT_SPAN_DEPTHS_SQL = "WITH " + _sequenced_sql() + """
, pm AS (SELECT wikipedia_title, arg_max(party_group, row_num) AS party_group FROM party_map GROUP BY 1)
, d AS (SELECT coalesce(pm.party_group, 'Other') AS party_group, pos - prev_pos - 1 AS depth
        FROM spans LEFT JOIN pm ON pm.wikipedia_title = spans.page_title)
SELECT party_group, depth, count(*) AS spans,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY party_group) AS pct_of_party
FROM d GROUP BY party_group, depth
"""
