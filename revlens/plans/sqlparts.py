"""SQL fragments shared by the DuckDB statements of the reports."""

# A timestamp string read as an ISO-8601 instant ('T' or space, optional Z).
def iso_sql(col: str) -> str:
    """DuckDB expression reading a timestamp string as an ISO-8601 instant, null when malformed."""
    return (
        "CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?') "
        "THEN try_cast(regexp_replace(trim({c}), 'Z$', '') AS TIMESTAMP) END"
    ).format(c=col)


# Vandalism rows of the revert log with cleaned latency and parsed time.
VANDALISM_ROWS_CTE = f"""
WITH v AS (
  SELECT * REPLACE (CASE WHEN restoration_time_seconds >= 0 THEN restoration_time_seconds END
                    AS restoration_time_seconds),
         {iso_sql('"timestamp"')} AS time
  FROM revert_log WHERE event_type = 'vandalism')
"""

# Vandalism rows plus editor ids and flags.
EDITOR_ROWS_CTE = VANDALISM_ROWS_CTE + """
, e AS (
  SELECT *,
         CASE WHEN contributor_ip IS NOT NULL THEN 'ip:' || contributor_ip
              ELSE 'u:' || coalesce(contributor_username, 'None') END AS vandal_id,
         contributor_ip IS NOT NULL AS is_anon
  FROM v)
, e2 AS (
  SELECT *, (NOT is_anon) AND contains(lower(substr(vandal_id, 3)), 'bot') AS is_bot FROM e)
, t AS (
  SELECT vandal_id, count(*) AS edit_count, any_value(is_anon) AS is_anon, any_value(is_bot) AS is_bot,
         min(time) AS first_edit, max(time) AS last_edit,
         epoch(max(time)) - epoch(min(time)) AS active_span_seconds,
         count(DISTINCT page_title) AS unique_pages, count(DISTINCT party_group) AS unique_parties,
         count(*) FILTER (party_group = 'Democrat') AS n_democrat,
         count(*) FILTER (party_group = 'Republican') AS n_republican,
         count(*) FILTER (party_group = 'Libertarian') AS n_libertarian,
         count(*) FILTER (party_group = 'Other') AS n_other
  FROM e2 GROUP BY vandal_id)
, f AS (
  SELECT *, n_democrat / edit_count AS democrat, n_republican / edit_count AS republican,
         n_libertarian / edit_count AS libertarian, n_other / edit_count AS other,
         (n_democrat*n_democrat + n_republican*n_republican + n_libertarian*n_libertarian + n_other*n_other)
           / (edit_count*edit_count) AS hhi
  FROM t)
"""

PARTY_LIST = "(VALUES ('Democrat', 0), ('Republican', 1), ('Libertarian', 2), ('Other', 3)) AS pl(party, party_order)"
SEGMENT_LIST = "(VALUES ('all', 0), ('anonymous', 1), ('registered', 2)) AS sl(segment, so)"
# Each editor once under 'all' and once under its type.
SEGMENTED_EDITORS = """(SELECT 'all' AS segment, * FROM f UNION ALL
  SELECT CASE WHEN is_anon THEN 'anonymous' ELSE 'registered' END, * FROM f)"""
