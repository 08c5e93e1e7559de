"""Plan shape: fact-row jobs run inside the JVM, with no Python UDF, Cartesian product or nested-loop join."""

from __future__ import annotations

import pytest

from revlens.operators import detect
from revlens.plans import coverage, detection, editors, ingest, trends
from revlens.sources.tables import read_table

FACT_JOBS = [
    detection.sequence_revisions, detection.find_reverts, detection.expand_reverted, detection.detect_events,
    detection.detection_summary, detection.revert_span_depths, ingest.ingest_dump_history, ingest.ingest_summary,
    trends.party_counts, trends.party_restoration, trends.election_proximity, trends.restoration_ranking,
    trends.method_breakdown, trends.normalized_rates, trends.seasonality, trends.longest_gap,
    editors.editor_profiles, editors.editor_census, editors.edit_count_stats, editors.activity_span,
    editors.top_pages_per_editor, coverage.byte_deltas, coverage.coverage_summary, coverage.pages_by_revisions,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_slow_operators(spark, small, job):
    text = plan_text(job(spark, small))
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


def test_scan_prunes_columns(spark, small):
    text = plan_text(trends.party_counts(spark, small))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("comment" not in line for line in read)
    assert "EqualTo(event_type,vandalism)" in text


def test_broadcast_only_below_the_row_bound(spark):
    from revlens.operators.joins import lookup

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(lookup(big, small, "k", "left", max_rows=10))
    # Without Spark's own size-based choice, only the row bound could ask for a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(lookup(big, small, "k", "left", max_rows=9))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_span_members_are_not_broadcast(spark, small):
    """Files of spans are small, the rows listed from them are not."""
    assert "BroadcastHashJoin" not in plan_text(detection.expand_reverted(spark, small))


def test_covered_positions_are_not_broadcast(spark, small):
    history = detect.staged_history(read_table(spark, small, "revision_rows"))
    inside = detect.covered_positions(detect.find_reverts(history))
    assert "BroadcastHashJoin" not in plan_text(inside.join(history, ["page_title", "pos"]))
