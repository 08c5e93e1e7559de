"""Long spans, narrow staged tables, and reports on logs that lack a kind of row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import detect, editors, ordered, trends
from revlens.plans import pipeline


def test_segments_do_not_change_the_members(spark, odd):
    revisions = spark.read.parquet(f"{odd}/revision_rows.parquet")
    history = detect.staged_history(revisions)
    spans = detect.find_reverts(history)
    found = [sorted(map(tuple, detect.expand_reverted(spans, history, True, segment=n).select("page_title", "span_pos", "pos").collect()))
             for n in (1, 3, 1 << 12)]
    assert found[0] and found[0] == found[1] == found[2]


def test_staged_history_is_narrow(spark, odd):
    history = detect.staged_history(spark.read.parquet(f"{odd}/revision_rows.parquet"))
    assert set(history.columns) == {"page_title", "pos", "revision_id", "text_sha1", "timestamp_dt", "keyword_hit"}


def test_equal_times_leave_a_gap_of_zero(spark):
    noon = dt.datetime(2020, 1, 1, 12)
    two = spark.createDataFrame([(noon,), (noon,)], "t timestamp")
    assert [r["seconds"] for r in ordered.largest_gap(two, "t").collect()] == [0]
    assert ordered.largest_gap(two.limit(1), "t").count() == 0


def test_both_editor_types_are_listed(spark, small):
    log = spark.read.parquet(f"{small}/revert_log.parquet").where("contributor_ip IS NULL")
    rows = editors.compare_editor_types(editors.editor_table(trends.vandalism_rows(log))).collect()
    assert [(r["is_anon"], r["editors"] > 0) for r in rows] == [(False, True), (True, False)]
    assert rows[1]["edits"] == 0 and rows[1]["mean_edits"] is None


def test_publishing_a_log_without_vandalism(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/revert_log.parquet").where(F.col("event_type") == "restoration")
    index = pipeline.publish(log, {"party_counts": lambda e: trends.party_counts(e.v)}, str(tmp_path / "out"), pipeline.ERA_COUNTS)
    assert {(r["report"], r["era"]) for r in index.collect()} == {
        ("party_counts", "all_time"), ("party_counts", "since_cutoff"), ("era_counts", "all_time")}
