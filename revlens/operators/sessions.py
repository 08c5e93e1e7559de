"""Attack sessions: runs of vandalism on a page without a longer pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ordered import HOT_KEY_ROWS, prefix_sum, previous_in_group
from revlens.session import materialize

PAUSE_MINUTES = 60

# Microseconds of a page's history that one task looks back through at a time.
STRETCH = 90 * 86_400_000_000


def attack_sessions(rows: DataFrame, pause_minutes: int = PAUSE_MINUTES, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``page_title``, ``session_start``, ``session_end``, ``edits`` and ``editors`` of each session.

    ``rows`` holds ``page_title``, ``time`` and ``vandal_id``.  An edit joins
    the session of the one before it on the page if at most ``pause_minutes``
    lie between them; a session may be a single edit and has no greatest
    length.  Pages with very many edits are split over tasks.
    """
    rows = rows.withColumn("t", F.unix_micros("time"))
    times = previous_in_group(rows.select("page_title", "t").distinct(), ["page_title"], "t", [], STRETCH)
    begins = F.coalesce(F.col("t") - F.col("prev_t") > pause_minutes * 60_000_000, F.lit(True)).cast("int")
    times = prefix_sum(times.select("page_title", "t", begins.alias("begins")), ["page_title"], ["t"], "begins", "earlier", hot_rows=hot_rows)
    times = materialize(times.select("page_title", "t", (F.col("earlier") + F.col("begins")).alias("session")), "session-times")
    found = rows.join(times, ["page_title", "t"]).groupBy("page_title", "session").agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.count(F.lit(1)).alias("edits"), F.count_distinct("vandal_id").alias("editors"))
    return found.drop("session")
