"""Editor reports over the revert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import editors as ops
from revlens.plans.sqlparts import EDITOR_ROWS_CTE, PARTY_LIST, SEGMENT_LIST, SEGMENTED_EDITORS
from revlens.plans.trends import vandalism
from revlens.session import materialize


def editor_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-editor table all editor reports read (written once, read many times)."""
    return materialize(ops.editor_table(vandalism(spark, root)), "editors")


def identify_editors(spark: SparkSession, root: str) -> DataFrame:
    """Each vandalism row's editor id, with anonymous and bot flags."""
    return ops.identify_editors(vandalism(spark, root)).select("revision_id", "vandal_id", "is_anon", "is_bot")


def editor_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per editor: rows, first and last edit, active span, distinct pages and parties."""
    return ops.editor_profiles(editor_table(spark, root))


def editor_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of editors who come back after more than 30 days, to tell one-off vandals from returning ones."""
    return ops.editor_return_rate(vandalism(spark, root))


def party_focus(spark: SparkSession, root: str) -> DataFrame:
    """Per editor: share of rows per party and the concentration index (HHI)."""
    return ops.party_focus(editor_table(spark, root))


def editor_census(spark: SparkSession, root: str) -> DataFrame:
    """Editors and their rows as total, anonymous, registered, bot and human."""
    return ops.editor_census(editor_table(spark, root))


def edit_count_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, quartiles and maximum of vandalism rows per editor."""
    return ops.edit_count_stats(editor_table(spark, root))


def edit_count_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Editors with exactly one row and with at least 2, 5, 10, 50 and 100 rows."""
    return ops.edit_count_thresholds(editor_table(spark, root))


def edit_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Editors per log-spaced bin of their row count."""
    return ops.edit_count_histogram(editor_table(spark, root))


def party_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Editors hitting one party versus several, overall and by editor type."""
    return ops.party_loyalty(editor_table(spark, root))


def single_party_targets(spark: SparkSession, root: str) -> DataFrame:
    """Which party the one-party editors hit."""
    return ops.single_party_targets(editor_table(spark, root))


def focus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median concentration index, overall and by editor type."""
    return ops.focus_summary(editor_table(spark, root))


def frequent_editor_mix(spark: SparkSession, root: str) -> DataFrame:
    """Average party shares of editors with at least five rows."""
    return ops.frequent_editor_mix(editor_table(spark, root))


def activity_span(spark: SparkSession, root: str) -> DataFrame:
    """How long editors with two or more rows stay active, overall and by type."""
    return ops.activity_span(editor_table(spark, root))


def page_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages per editor: mean, median and size buckets."""
    return ops.page_diversity(editor_table(spark, root))


def top_registered(spark: SparkSession, root: str) -> DataFrame:
    """The registered editors with the most rows, bots included, with per-party counts."""
    return ops.top_registered(editor_table(spark, root))


def top_pages_per_editor(spark: SparkSession, root: str) -> DataFrame:
    """The most hit pages of each of the busiest registered editors."""
    top = ops.top_registered(editor_table(spark, root))
    return ops.top_pages_per_editor(vandalism(spark, root), top)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC hour of day for anonymous and registered editors."""
    return ops.hourly_profile(vandalism(spark, root))


def hourly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Busiest and quietest UTC hour of each editor type."""
    return ops.hourly_extremes(ops.hourly_profile(vandalism(spark, root)))


def compare_editor_types(spark: SparkSession, root: str) -> DataFrame:
    """Anonymous and registered editors side by side."""
    return ops.compare_editor_types(editor_table(spark, root))


E = EDITOR_ROWS_CTE

IDENTIFY_EDITORS_SQL = E + "SELECT revision_id, vandal_id, is_anon, is_bot FROM e2"

EDITOR_PROFILES_SQL = E + """
SELECT vandal_id, edit_count, is_anon, is_bot, first_edit, last_edit, active_span_seconds, unique_pages, unique_parties FROM f"""

PARTY_FOCUS_SQL = E + "SELECT vandal_id, edit_count, democrat, republican, libertarian, other, hhi FROM f"

EDITOR_CENSUS_SQL = E + """
, c AS (SELECT 'total' AS category, edit_count FROM f
        UNION ALL SELECT CASE WHEN is_anon THEN 'anonymous' ELSE 'registered' END, edit_count FROM f
        UNION ALL SELECT 'bot', edit_count FROM f WHERE NOT is_anon AND is_bot
        UNION ALL SELECT 'human', edit_count FROM f WHERE NOT is_anon AND NOT is_bot)
, names AS (SELECT * FROM (VALUES ('total', 0), ('anonymous', 1), ('registered', 2), ('bot', 3), ('human', 4)) n(category, o))
SELECT names.category, count(c.edit_count) AS editors, coalesce(sum(c.edit_count), 0)::BIGINT AS edits,
       100.0 * count(c.edit_count) / nullif((SELECT count(*) FROM f), 0) AS editors_pct,
       100.0 * coalesce(sum(c.edit_count), 0) / nullif((SELECT sum(edit_count) FROM f), 0) AS edits_pct
FROM names LEFT JOIN c ON c.category = names.category GROUP BY names.category, o ORDER BY o"""

EDIT_COUNT_STATS_SQL = E + """
SELECT count(*) AS editors, avg(edit_count) AS mean, quantile_cont(edit_count, 0.25) AS q1,
       quantile_cont(edit_count, 0.5) AS median, quantile_cont(edit_count, 0.75) AS q3, max(edit_count) AS max FROM f"""

EDIT_COUNT_THRESHOLDS_SQL = E + """
, b AS (SELECT * FROM (VALUES ('1', 1, true, 0), ('2+', 2, false, 1), ('5+', 5, false, 2), ('10+', 10, false, 3),
                              ('50+', 50, false, 4), ('100+', 100, false, 5)) b(bucket, k, exact, o))
SELECT bucket, count(f.vandal_id) AS n, 100.0 * count(f.vandal_id) / nullif((SELECT count(*) FROM f), 0) AS pct
FROM b LEFT JOIN f ON (b.exact AND f.edit_count = b.k) OR (NOT b.exact AND f.edit_count >= b.k)
GROUP BY bucket, o ORDER BY o"""

EDIT_COUNT_HISTOGRAM_SQL = E + """
, s AS (SELECT log10(max(edit_count) + 1) AS stop FROM f)
, bins AS (SELECT CAST(k AS INTEGER) AS bin,
                  CASE WHEN k - 1 >= 49 THEN pow(10, stop) ELSE pow(10, (k - 1) * (stop / 49)) END AS lo,
                  CASE WHEN k >= 49 THEN pow(10, stop) ELSE pow(10, k * (stop / 49)) END AS hi
           FROM range(1, 50) r(k), s)
SELECT bin, lo, hi, count(f.vandal_id) AS n
FROM bins LEFT JOIN f ON f.edit_count >= bins.lo AND (f.edit_count < bins.hi OR (bins.bin = 49 AND f.edit_count <= bins.hi))
GROUP BY bin, lo, hi ORDER BY bin"""

PARTY_LOYALTY_SQL = E + f"""
SELECT sl.segment, count(*) FILTER (unique_parties = 1) AS single, count(*) FILTER (unique_parties > 1) AS "cross",
       100.0 * count(*) FILTER (unique_parties = 1) / nullif(count(s.vandal_id), 0) AS single_pct,
       100.0 * count(*) FILTER (unique_parties > 1) / nullif(count(s.vandal_id), 0) AS cross_pct
FROM {SEGMENT_LIST} LEFT JOIN {SEGMENTED_EDITORS} s ON s.segment = sl.segment GROUP BY sl.segment, so ORDER BY so"""

SINGLE_PARTY_TARGETS_SQL = E + f"""
, one AS (SELECT CASE WHEN n_democrat > 0 THEN 'Democrat' WHEN n_republican > 0 THEN 'Republican'
                      WHEN n_libertarian > 0 THEN 'Libertarian' ELSE 'Other' END AS party FROM f WHERE unique_parties = 1)
SELECT pl.party, count(one.party) AS n, 100.0 * count(one.party) / nullif((SELECT count(*) FROM one), 0) AS pct
FROM {PARTY_LIST} LEFT JOIN one ON one.party = pl.party GROUP BY pl.party, party_order ORDER BY party_order"""

FOCUS_SUMMARY_SQL = E + f"""
SELECT sl.segment, count(s.vandal_id) AS editors, avg(hhi) AS mean_hhi, median(hhi) AS median_hhi
FROM {SEGMENT_LIST} LEFT JOIN {SEGMENTED_EDITORS} s ON s.segment = sl.segment GROUP BY sl.segment, so ORDER BY so"""

FREQUENT_EDITOR_MIX_SQL = E + """
, q AS (SELECT * FROM f WHERE edit_count >= 5)
, l AS (SELECT 'Democrat' AS party, 0 AS o, democrat AS share FROM q UNION ALL SELECT 'Republican', 1, republican FROM q
        UNION ALL SELECT 'Libertarian', 2, libertarian FROM q UNION ALL SELECT 'Other', 3, other FROM q)
SELECT party, count(*) AS editors, avg(share) AS mean_share, median(share) AS median_share FROM l GROUP BY party, o ORDER BY o"""

ACTIVITY_SPAN_SQL = E + f"""
, s AS {SEGMENTED_EDITORS}
, a AS (SELECT segment, count(*) AS n_all FROM s GROUP BY 1)
, m AS (SELECT segment, count(*) AS editors, avg(active_span_seconds) AS mean,
               quantile_cont(active_span_seconds, 0.25) AS q1, quantile_cont(active_span_seconds, 0.5) AS median,
               quantile_cont(active_span_seconds, 0.75) AS q3, max(active_span_seconds) AS max,
               count(*) FILTER (active_span_seconds <= 86400) AS one_day,
               count(*) FILTER (active_span_seconds > 365.25 * 86400) AS long_term
        FROM s WHERE edit_count >= 2 GROUP BY 1)
SELECT sl.segment, coalesce(m.editors, 0) AS editors, 100.0 * coalesce(m.editors, 0) / a.n_all AS pct_of_all,
       mean, q1, median, q3, max, coalesce(one_day, 0) AS one_day, coalesce(long_term, 0) AS long_term
FROM {SEGMENT_LIST} LEFT JOIN a ON a.segment = sl.segment LEFT JOIN m ON m.segment = sl.segment ORDER BY so"""

PAGE_DIVERSITY_SQL = E + """
SELECT avg(unique_pages) AS mean_pages, median(unique_pages) AS median_pages,
       count(*) FILTER (unique_pages = 1) AS one_page, count(*) FILTER (unique_pages BETWEEN 2 AND 5) AS two_to_five,
       count(*) FILTER (unique_pages > 5) AS over_five FROM f"""

TOP_REGISTERED_SQL = E + """
SELECT CAST(row_number() OVER (ORDER BY edit_count DESC, vandal_id) AS INTEGER) AS rank, vandal_id, is_bot, edit_count,
       unique_pages, first_edit, last_edit, n_democrat AS democrat, n_republican AS republican,
       n_libertarian AS libertarian, n_other AS other
FROM f WHERE NOT is_anon ORDER BY edit_count DESC, vandal_id LIMIT 10"""

TOP_PAGES_PER_EDITOR_SQL = E + """
, top AS (SELECT vandal_id FROM f WHERE NOT is_anon ORDER BY edit_count DESC, vandal_id LIMIT 10)
, c AS (SELECT vandal_id, page_title, count(*) AS n FROM e2 WHERE vandal_id IN (SELECT vandal_id FROM top) GROUP BY 1, 2)
, r AS (SELECT vandal_id, CAST(row_number() OVER (PARTITION BY vandal_id ORDER BY n DESC, page_title) AS INTEGER) AS rank,
               page_title, n FROM c)
SELECT * FROM r WHERE rank <= 5"""

HOURLY_PROFILE_SQL = E + """
, g AS (SELECT a AS is_anon, CAST(h AS INTEGER) AS hour FROM (VALUES (false), (true)) x(a), range(0, 24) r(h))
, c AS (SELECT is_anon, hour(time) AS hour, count(*) AS n FROM e2 WHERE time IS NOT NULL GROUP BY 1, 2)
, j AS (SELECT g.is_anon, g.hour, coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON c.is_anon = g.is_anon AND c.hour = g.hour)
SELECT is_anon, hour, n, coalesce(100.0 * n / nullif(sum(n) OVER (PARTITION BY is_anon), 0), 0) AS pct FROM j"""

HOURLY_EXTREMES_SQL = "WITH hp AS (" + HOURLY_PROFILE_SQL + """)
SELECT is_anon, arg_min(hour, (-n, hour)) AS peak_hour, max(n) AS peak_n, arg_min(hour, (n, hour)) AS low_hour, min(n) AS low_n
FROM hp GROUP BY is_anon ORDER BY is_anon"""

COMPARE_EDITOR_TYPES_SQL = E + """
SELECT is_anon, count(*) AS editors, sum(edit_count)::BIGINT AS edits, avg(edit_count) AS mean_edits,
       median(edit_count) AS median_edits, avg(unique_pages) AS mean_pages, avg(hhi) AS mean_hhi,
       100.0 * count(*) FILTER (edit_count = 1) / count(*) AS one_edit_pct,
       avg(active_span_seconds) FILTER (edit_count >= 2) AS mean_span_seconds
FROM f GROUP BY is_anon ORDER BY is_anon"""

EDITOR_RETURN_RATE_SQL = E + """
, g AS (SELECT vandal_id, epoch(time) - lag(epoch(time)) OVER (PARTITION BY vandal_id ORDER BY time) AS gap FROM e2 WHERE time IS NOT NULL)
, r AS (SELECT DISTINCT vandal_id FROM g WHERE gap > 2592000)
SELECT a.is_anon, count(t.vandal_id) AS editors, count(r.vandal_id) AS returning,
       100.0 * count(r.vandal_id) / nullif(count(t.vandal_id), 0) AS return_pct
FROM (VALUES (false), (true)) a(is_anon) LEFT JOIN t ON t.is_anon = a.is_anon LEFT JOIN r ON r.vandal_id = t.vandal_id
GROUP BY a.is_anon ORDER BY a.is_anon"""
