"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

from revlens.__main__ import main


def test_runs_a_job(spark, small, tmp_path):
    out = str(tmp_path / "party_counts")
    assert main(["party_counts", small, out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["party", "n", "pct", "is_most", "is_least"] and got.count() == 4


def test_refresh_saves_the_dump_catalog(spark, small, tmp_path):
    out = str(tmp_path / "index")
    assert main(["refresh_from_dumps", small, out]) == 0
    sizes = {r.report: r.rows for r in spark.read.parquet(out).where("era = 'all_time'").collect()}
    assert sizes["dump_catalog"] > 0 and {"titles", "revert_events", "party_counts", "editor_census"} <= set(sizes)
