"""Published report tables equal the reports run directly, for all time and from the cutoff."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.operators import trends
from revlens.plans import pipeline
from tests.compare import norm


def rows(df):
    # Doubles to 9 significant digits: a sum's last bits depend on the order rows are added in.
    return sorted(tuple(repr(norm(x)) for x in r) for r in df.collect())


def test_published_tables_equal_direct_reports(spark, small, tmp_path):
    events = spark.read.parquet(f"{small}/revert_log.parquet")
    party_map = spark.read.parquet(f"{small}/party_map.parquet")
    reports = pipeline.trend_reports(party_map)
    editor_reports = {k: pipeline.EDITOR_REPORTS[k] for k in ("editor_census", "activity_span", "top_registered")}
    out = str(tmp_path / "reports")
    index = pipeline.publish(events, {**reports, **editor_reports}, out, pipeline.EDITOR_REPORTS_ALL_TIME)
    v = trends.vandalism_rows(events)
    eras = {"all_time": pipeline.Era(v), "since_cutoff": pipeline.Era(trends.since(v))}
    for name, fn in {**reports, **editor_reports}.items():
        saved = spark.read.parquet(f"{out}/{name}")
        for era, data in eras.items():
            got = saved.where(F.col("era") == era).drop("era")
            assert rows(got) == rows(fn(data).select(*got.columns)), (name, era)
    for name, fn in pipeline.EDITOR_REPORTS_ALL_TIME.items():
        saved = spark.read.parquet(f"{out}/{name}")
        assert {r.era for r in saved.select("era").distinct().collect()} == {"all_time"}
        assert rows(saved.drop("era")) == rows(fn(pipeline.Era(v)).select(*saved.drop("era").columns))
    listed = {(r.report, r.era) for r in index.collect()}
    assert ("party_counts", "since_cutoff") in listed and ("hourly_profile", "all_time") in listed
