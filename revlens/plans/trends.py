"""Party, time and page reports over the revert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import approx, turning
from revlens.operators import trends as ops
from revlens.plans.sqlparts import PARTY_LIST, VANDALISM_ROWS_CTE, iso_sql
from revlens.schemas import EVENT_COLUMNS
from revlens.session import materialize
from revlens.sources.tables import read_table


def vandalism(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism rows of the revert log, cleaned and with a parsed time."""
    return ops.vandalism_rows(read_table(spark, root, "revert_log"))


def clean_vandalism_rows(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism rows only, all 20 columns, negative latencies nulled."""
    return vandalism(spark, root).select(*EVENT_COLUMNS)


def since_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Rows at or after 2008-01-01 and rows before it; unknown times in neither."""
    return ops.since_counts(vandalism(spark, root))


def restorers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Who restores pages each year and how fast, to test whether bots made the defence faster."""
    return ops.restorers_by_year(read_table(spark, root, "revert_log"))


def vandalism_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a page's vandalism jumps far above its usual level, to hold against that day's news."""
    return ops.vandalism_spikes(vandalism(spark, root))


def party_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a party's vandalism lastingly changes level, to test a cut chosen by hand."""
    return turning.party_turning_points(vandalism(spark, root))


def election_effect_certainty(spark: SparkSession, root: str) -> DataFrame:
    """How certain each election's effect is when pages are taken as a sample, so that one busy page can't make it."""
    return turning.election_effect_certainty(vandalism(spark, root), ops.election_calendar(spark))


def editors_over_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reverted editors in every span of months, from one saved summary per month."""
    return approx.editors_over_any_period(materialize(approx.monthly_editors(vandalism(spark, root)), "monthly-editors"))


def party_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism rows per party, with the most and least hit party flagged."""
    return ops.party_counts(vandalism(spark, root))


def party_restoration(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median restoration hours per party."""
    return ops.party_restoration(vandalism(spark, root))


def top_months(spark: SparkSession, root: str) -> DataFrame:
    """The busiest calendar months by vandalism rows."""
    return ops.top_months(vandalism(spark, root))


def top_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The busiest Monday-to-Sunday weeks by vandalism rows."""
    return ops.top_weeks(vandalism(spark, root))


def longest_gap(spark: SparkSession, root: str) -> DataFrame:
    """The longest quiet period between consecutive vandalism rows."""
    return ops.longest_gap(vandalism(spark, root))


def election_proximity(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism rows in the 90 days before and after each election day."""
    return ops.election_proximity(vandalism(spark, root), ops.election_calendar(spark))


def most_vandalized(spark: SparkSession, root: str) -> DataFrame:
    """Pages with the most vandalism rows."""
    return ops.most_vandalized(vandalism(spark, root))


def least_vandalized(spark: SparkSession, root: str) -> DataFrame:
    """Pages with the fewest vandalism rows among those with any."""
    return ops.least_vandalized(vandalism(spark, root))


def restoration_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Pages restored fastest and slowest by median latency."""
    return ops.restoration_ranking(vandalism(spark, root))


def method_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Share of vandalism rows per detection method."""
    return ops.method_breakdown(vandalism(spark, root))


def method_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Per party, the share of vandalism rows whose revert the restoring comment also names."""
    return ops.method_by_party(vandalism(spark, root))


def contributor_split(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism rows with an IP and with a username, counted independently."""
    return ops.contributor_split(vandalism(spark, root))


def party_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism rows per month and per quarter, one column per party."""
    return ops.party_time_series(vandalism(spark, root))


def normalized_rates(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism per article of each party against its share of articles."""
    return ops.normalized_rates(vandalism(spark, root), read_table(spark, root, "party_map"))


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Vandalism rows per calendar month across years, with the peak and low months."""
    return ops.seasonality(vandalism(spark, root))


V = VANDALISM_ROWS_CTE

CLEAN_VANDALISM_ROWS_SQL = V + "SELECT * EXCLUDE (time) FROM v"

SINCE_CUTOFF_SQL = V + """
SELECT count(*) FILTER (time >= TIMESTAMP '2008-01-01') AS kept,
       count(*) FILTER (time < TIMESTAMP '2008-01-01') AS excluded FROM v"""

PARTY_COUNTS_SQL = V + f"""
, c AS (SELECT party, party_order, count(v.party_group) AS n FROM {PARTY_LIST} LEFT JOIN v ON v.party_group = pl.party
        GROUP BY party, party_order)
SELECT party, n, coalesce(100.0 * n / nullif(sum(n) OVER (), 0), 0) AS pct,
       row_number() OVER (ORDER BY n DESC, party_order) = 1 AS is_most,
       row_number() OVER (ORDER BY n ASC, party_order) = 1 AS is_least
FROM c ORDER BY party_order"""

PARTY_RESTORATION_SQL = V + f"""
SELECT party, avg(restoration_time_seconds / 3600.0) AS mean_hours, median(restoration_time_seconds / 3600.0) AS median_hours
FROM {PARTY_LIST} LEFT JOIN v ON v.party_group = pl.party GROUP BY party, party_order ORDER BY party_order"""

TOP_MONTHS_SQL = V + """
, c AS (SELECT strftime(time, '%Y-%m') AS month, count(*) AS n FROM v WHERE time IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, month) AS INTEGER) AS rank, month, n FROM c
ORDER BY n DESC, month LIMIT 5"""

TOP_WEEKS_SQL = V + """
, c AS (SELECT strftime(date_trunc('week', time), '%Y-%m-%d') || '/' || strftime(date_trunc('week', time) + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
               count(*) AS n FROM v WHERE time IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, week) AS INTEGER) AS rank, week, n FROM c
ORDER BY n DESC, week LIMIT 5"""

LONGEST_GAP_SQL = V + """
, g AS (SELECT lag(time) OVER (ORDER BY time) AS gap_start, time AS gap_end FROM v WHERE time IS NOT NULL)
SELECT gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS seconds,
       CAST(floor((epoch(gap_end) - epoch(gap_start)) / 86400) AS BIGINT) AS days
FROM g WHERE gap_start IS NOT NULL ORDER BY seconds DESC, gap_start LIMIT 1"""

ELECTION_PROXIMITY_SQL = V + """
, el AS (SELECT CAST(y AS INTEGER) AS year,
               make_date(y, 11, 1) + CAST((2 - dayofweek(make_date(y, 11, 1)) + 7) % 7
                 + CASE WHEN dayofweek(make_date(y, 11, 1)) = 2 THEN 7 ELSE 0 END AS INTEGER) AS election_date
         FROM range(2002, 2025, 2) t(y))
, c AS (SELECT year, election_date,
               count(*) FILTER (time >= CAST(election_date AS TIMESTAMP) - INTERVAL 90 DAY AND time < CAST(election_date AS TIMESTAMP)) AS n_before,
               count(*) FILTER (time >= CAST(election_date AS TIMESTAMP) AND time < CAST(election_date AS TIMESTAMP) + INTERVAL 90 DAY) AS n_after
        FROM el LEFT JOIN v ON true GROUP BY year, election_date)
SELECT year, election_date, n_before, n_after,
       CASE WHEN n_before > 0 THEN 100.0 * (n_after - n_before) / n_before END AS change_pct
FROM c WHERE n_before > 0 OR n_after > 0 ORDER BY year"""

_PAGE_COUNTS = V + ", c AS (SELECT page_title, party_group, count(*) AS n FROM v GROUP BY 1, 2)\n"

MOST_VANDALIZED_SQL = _PAGE_COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, page_title, party_group) AS INTEGER) AS rank, page_title, party_group, n
FROM c ORDER BY n DESC, page_title, party_group LIMIT 10"""

LEAST_VANDALIZED_SQL = _PAGE_COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY n ASC, page_title, party_group) AS INTEGER) AS rank, page_title, party_group, n
FROM c ORDER BY n ASC, page_title, party_group LIMIT 10"""

RESTORATION_RANKING_SQL = V + """
, p AS (SELECT page_title, count(*) AS events, median(restoration_time_seconds / 3600.0) AS median_hours
        FROM v GROUP BY 1 HAVING count(*) >= 5 AND median(restoration_time_seconds / 3600.0) IS NOT NULL)
(SELECT 'fastest' AS "end", CAST(row_number() OVER (ORDER BY median_hours, page_title) AS INTEGER) AS rank,
        page_title, median_hours, events FROM p ORDER BY median_hours, page_title LIMIT 5)
UNION ALL
(SELECT 'slowest', CAST(row_number() OVER (ORDER BY median_hours DESC, page_title) AS INTEGER),
        page_title, median_hours, events FROM p ORDER BY median_hours DESC, page_title LIMIT 5)"""

METHOD_BREAKDOWN_SQL = V + """
SELECT detection_method, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM v GROUP BY 1"""

METHOD_BY_PARTY_SQL = V + f"""
SELECT party, count(v.party_group) AS n, count(*) FILTER (detection_method = 'both') AS corroborated,
       100.0 * count(*) FILTER (detection_method = 'both') / nullif(count(v.party_group), 0) AS corroborated_pct
FROM {PARTY_LIST} LEFT JOIN v ON v.party_group = pl.party GROUP BY party, party_order ORDER BY party_order"""

CONTRIBUTOR_SPLIT_SQL = V + """
SELECT count(*) AS rows, count(contributor_ip) AS with_ip, count(contributor_username) AS with_username,
       100.0 * count(contributor_ip) / nullif(count(*), 0) AS ip_pct,
       100.0 * count(contributor_username) / nullif(count(*), 0) AS username_pct FROM v"""

PARTY_TIME_SERIES_SQL = V + """
, g AS (SELECT 'month' AS grain, CAST(date_trunc('month', time) AS DATE) AS period, party_group FROM v WHERE time IS NOT NULL
        UNION ALL
        SELECT 'quarter', CAST(date_trunc('quarter', time) AS DATE), party_group FROM v WHERE time IS NOT NULL)
SELECT grain, period,
       count(*) FILTER (party_group = 'Democrat') AS democrat, count(*) FILTER (party_group = 'Republican') AS republican,
       count(*) FILTER (party_group = 'Libertarian') AS libertarian, count(*) FILTER (party_group = 'Other') AS other
FROM g GROUP BY 1, 2"""

NORMALIZED_RATES_SQL = V + f"""
, a AS (SELECT party_group, count(*) AS articles FROM party_map GROUP BY 1)
, n AS (SELECT party_group, count(*) AS n FROM v GROUP BY 1)
SELECT party, coalesce(a.articles, 0) AS articles, coalesce(n.n, 0) AS n,
       coalesce(coalesce(n.n, 0) / nullif(coalesce(a.articles, 0), 0), 0) AS per_article,
       coalesce(100.0 * coalesce(a.articles, 0) / nullif((SELECT count(*) FROM party_map), 0), 0) AS pct_articles,
       coalesce(100.0 * coalesce(n.n, 0) / nullif((SELECT count(*) FROM v), 0), 0) AS pct_vandalism
FROM {PARTY_LIST} LEFT JOIN a ON a.party_group = pl.party LEFT JOIN n ON n.party_group = pl.party ORDER BY party_order"""

SEASONALITY_SQL = V + """
, t AS (SELECT * FROM v WHERE time IS NOT NULL)
, m AS (SELECT m AS month, monthname(make_date(2000, m, 1)) AS name FROM range(1, 13) r(m))
, c AS (SELECT month(time) AS month, count(*) AS total FROM t GROUP BY 1)
, y AS (SELECT max(year(time)) - min(year(time)) + 1 AS years FROM t)
, j AS (SELECT CAST(m.month AS INTEGER) AS month, m.name, coalesce(c.total, 0) AS total FROM m LEFT JOIN c ON c.month = m.month)
SELECT month, name, total, coalesce(total / (SELECT years FROM y), 0) AS avg_per_year,
       total > 0 AND row_number() OVER (ORDER BY CASE WHEN total > 0 THEN total END DESC NULLS LAST, month) = 1 AS is_peak,
       total > 0 AND row_number() OVER (ORDER BY CASE WHEN total > 0 THEN total END ASC NULLS LAST, month) = 1 AS is_low
FROM j ORDER BY month"""


def restoration_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean and median restoration hours per party and year."""
    return ops.restoration_by_year(vandalism(spark, root))


RESTORATION_BY_YEAR_SQL = V + """
, t AS (SELECT party_group AS party, CAST(year(time) AS INTEGER) AS year, restoration_time_seconds / 3600.0 AS h
        FROM v WHERE time IS NOT NULL)
SELECT party, year, count(*) AS n, avg(h) AS mean_hours, median(h) AS median_hours FROM t GROUP BY party, year"""


def approx_party_restoration(spark: SparkSession, root: str) -> DataFrame:
    """p50 and p90 restoration hours per party from a quantile summary."""
    return approx.approx_party_restoration(vandalism(spark, root))


def approx_distinct_editors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct editors per party from HyperLogLog++ sketches."""
    return approx.approx_distinct_editors(vandalism(spark, root))


def approx_page_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Pages with at least 1% of vandalism rows, from Misra-Gries summaries."""
    return approx.heavy_hitters(vandalism(spark, root), "page_title", share=0.01, error=0.001)

STREAM_PARTY_COUNTS_SQL = V + """
SELECT party_group, CAST(date_trunc('month', time) AS DATE) AS month, count(*) AS n FROM v WHERE time IS NOT NULL GROUP BY 1, 2"""

VANDALISM_SPIKES_SQL = V + """
, d AS (SELECT page_title, CAST(time AS DATE) AS day, count(*) AS n FROM v WHERE time IS NOT NULL GROUP BY ALL)
, p AS (SELECT a.page_title, a.day, a.n, coalesce(sum(b.n), 0)::BIGINT AS prior
        FROM d a LEFT JOIN d b ON a.page_title IS NOT DISTINCT FROM b.page_title AND b.day >= a.day - 90 AND b.day < a.day
        GROUP BY ALL)
SELECT * FROM p WHERE n >= 5 AND 18 * n > prior"""

RESTORERS_BY_YEAR_SQL = V + f"""
, d AS (SELECT vandalism_group_id AS g, max(restoration_time_seconds) / 3600.0 AS hours FROM v GROUP BY ALL)
, r AS (SELECT CAST(year({iso_sql('"timestamp"')}) AS INTEGER) AS year, vandalism_group_id AS g,
               CASE WHEN contributor_ip IS NOT NULL THEN 'anonymous' WHEN contributor_username ILIKE '%bot%' THEN 'bot' ELSE 'human' END AS restorer
        FROM revert_log WHERE event_type = 'restoration')
SELECT year, restorer, count(*) AS restorations, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS pct, median(hours) AS median_hours
FROM r LEFT JOIN d ON r.g = d.g WHERE year IS NOT NULL GROUP BY year, restorer"""
