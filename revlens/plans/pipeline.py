"""End-to-end jobs: publish every report for both eras, and refresh from dumps."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.constants import ERA_CUTOFF
from revlens.operators import cohort, detect, editors, ingest, trends
from revlens.session import materialize, work_path
from revlens.sources.sinks import combine_shards, write_dimension, write_events, write_shards
from revlens.sources.tables import read_table

class Era:
    """The vandalism rows of one era, and the per-editor table built from them once, when first needed."""

    def __init__(self, v: DataFrame):
        self.v = v
        self._editors: DataFrame | None = None
        self._lock = threading.Lock()

    @property
    def editors(self) -> DataFrame:
        with self._lock:
            if self._editors is None:
                self._editors = materialize(editors.editor_table(self.v), "editors")
            return self._editors


Report = Callable[[Era], DataFrame]


def trend_reports(party_map: DataFrame) -> dict[str, Report]:
    """The party, time and page reports, keyed by the name of the table each is saved as."""
    spark = party_map.sparkSession
    calendar = trends.election_calendar(spark)
    return {
        "party_counts": lambda e: trends.party_counts(e.v),
        "party_restoration": lambda e: trends.party_restoration(e.v),
        "top_months": lambda e: trends.top_months(e.v),
        "top_weeks": lambda e: trends.top_weeks(e.v),
        "longest_gap": lambda e: trends.longest_gap(e.v),
        "election_proximity": lambda e: trends.election_proximity(e.v, calendar),
        "most_vandalized": lambda e: trends.most_vandalized(e.v),
        "least_vandalized": lambda e: trends.least_vandalized(e.v),
        "restoration_ranking": lambda e: trends.restoration_ranking(e.v),
        "method_breakdown": lambda e: trends.method_breakdown(e.v),
        "contributor_split": lambda e: trends.contributor_split(e.v),
        "party_time_series": lambda e: trends.party_time_series(e.v),
        "normalized_rates": lambda e: trends.normalized_rates(e.v, party_map),
        "seasonality": lambda e: trends.seasonality(e.v),
        "restoration_by_year": lambda e: trends.restoration_by_year(e.v),
        "method_by_party": lambda e: trends.method_by_party(e.v),
    }


EDITOR_REPORTS: dict[str, Report] = {
    "editor_profiles": lambda e: editors.editor_profiles(e.editors),
    "party_focus": lambda e: editors.party_focus(e.editors),
    "editor_census": lambda e: editors.editor_census(e.editors),
    "edit_count_stats": lambda e: editors.edit_count_stats(e.editors),
    "edit_count_thresholds": lambda e: editors.edit_count_thresholds(e.editors),
    "edit_count_histogram": lambda e: editors.edit_count_histogram(e.editors),
    "party_loyalty": lambda e: editors.party_loyalty(e.editors),
    "single_party_targets": lambda e: editors.single_party_targets(e.editors),
    "focus_summary": lambda e: editors.focus_summary(e.editors),
    "frequent_editor_mix": lambda e: editors.frequent_editor_mix(e.editors),
    "activity_span": lambda e: editors.activity_span(e.editors),
    "page_diversity": lambda e: editors.page_diversity(e.editors),
    "top_registered": lambda e: editors.top_registered(e.editors),
    "top_pages_per_editor": lambda e: editors.top_pages_per_editor(e.v, editors.top_registered(e.editors)),
    "compare_editor_types": lambda e: editors.compare_editor_types(e.editors),
}
# Hour-of-day reports are made for all time only.
EDITOR_REPORTS_ALL_TIME: dict[str, Report] = {
    "hourly_profile": lambda e: editors.hourly_profile(e.v),
    "hourly_extremes": lambda e: editors.hourly_extremes(editors.hourly_profile(e.v)),
}
# How many rows the later era keeps and leaves out, counted over all time.
ERA_COUNTS: dict[str, Report] = {"era_counts": lambda e: trends.since_counts(e.v)}

# Reports written at the same time.  Each is a small aggregate over the same written rows, so
# running several at once keeps the cluster busy between their short stages.
CONCURRENT_REPORTS = 4


def publish(
    events: DataFrame,
    reports: dict[str, Report],
    out: str,
    all_time_only: dict[str, Report] | None = None,
    cutoff: str = ERA_CUTOFF,
    concurrency: int = CONCURRENT_REPORTS,
) -> DataFrame:
    """Run each report over all time and from ``cutoff`` and save it under ``out/<name>``.

    The vandalism rows are written once and re-read by every report; each
    saved table carries an ``era`` column.  Reports run ``concurrency`` at a
    time; each writes only its own folder.  Returns (report, era, rows, path).
    """
    spark = events.sparkSession
    # Written once, partitioned by year, so the later era reads only the years it can hold.
    path = work_path(spark, "vandalism")
    rows = trends.vandalism_rows(events).withColumn("_year", F.year("time"))
    rows.hint("rebalance", "_year").write.partitionBy("_year").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)  # without rows there is no file to read the columns from
    v = stored.drop("_year")
    later = stored.where(F.col("_year") >= int(cutoff[:4])).drop("_year")
    eras = {"all_time": Era(v), "since_cutoff": Era(trends.since(later, cutoff))}
    plan = [(name, fn, list(eras)) for name, fn in reports.items()]
    plan += [(name, fn, ["all_time"]) for name, fn in (all_time_only or {}).items()]

    def write(item) -> DataFrame:
        name, fn, era_names = item
        path = f"{out.rstrip('/')}/{name}"
        for i, era in enumerate(era_names):
            fn(eras[era]).withColumn("era", F.lit(era)).write.mode("overwrite" if i == 0 else "append").parquet(path)
        saved = spark.read.parquet(path).groupBy("era").agg(F.count(F.lit(1)).alias("rows"))
        return saved.select(F.lit(name).alias("report"), "era", "rows", F.lit(path).alias("path"))

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        index = list(pool.map(write, plan))
    result = index[0]
    for part in index[1:]:
        result = result.unionByName(part)
    return result


def publish_trend_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save every party, time and page report of the revert log for both eras."""
    events = read_table(spark, root, "revert_log")
    return publish(events, trend_reports(read_table(spark, root, "party_map")), out or work_path(spark, "trend-reports"), ERA_COUNTS)


def publish_editor_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save every editor report of the revert log for both eras (hourly ones for all time)."""
    events = read_table(spark, root, "revert_log")
    return publish(events, EDITOR_REPORTS, out or work_path(spark, "editor-reports"), EDITOR_REPORTS_ALL_TIME)


def refresh(
    pages: DataFrame,
    claims: DataFrame,
    sitelinks: DataFrame,
    descriptions: DataFrame,
    labels: DataFrame,
    site_info: DataFrame,
    out: str,
) -> DataFrame:
    """Graph → cohort and party dimension → cohort pages → shards → events → reports.

    Everything is written under ``out``, with a catalog of the dumps' sites and
    namespaces; returns the index of saved tables.
    """
    spark = pages.sparkSession
    ingest.dump_catalog(site_info).write.mode("overwrite").parquet(f"{out}/dump_catalog")
    titles = materialize(cohort.build_cohort_titles(claims, sitelinks, descriptions), "titles")
    write_dimension(titles, f"{out}/titles", "wikipedia_title")
    parties = materialize(cohort.build_party_dimension(titles.withColumn("row_num", F.lit(0)), claims, labels), "parties")
    write_dimension(parties, f"{out}/parties", "wikipedia_title")
    write_shards(ingest.flatten_revisions(ingest.filter_to_cohort(pages, titles)), f"{out}/shards")
    revisions = combine_shards(spark, f"{out}/shards", f"{out}/revisions")
    write_events(detect.detect_vandalism(revisions, parties.select("wikipedia_title", "party_group")), f"{out}/revert_events")
    events = spark.read.parquet(f"{out}/revert_events")
    a = publish(events, trend_reports(parties), f"{out}/reports", ERA_COUNTS)
    b = publish(events, EDITOR_REPORTS, f"{out}/reports", EDITOR_REPORTS_ALL_TIME)
    tables = spark.createDataFrame(
        [(n, "all_time", f"{out}/{n}") for n in ("dump_catalog", "titles", "parties", "shards", "revisions", "revert_events")],
        "report string, era string, path string")
    sizes = {
        "dump_catalog": spark.read.parquet(f"{out}/dump_catalog").count(), "titles": titles.count(), "parties": parties.count(),
        "shards": spark.read.parquet(f"{out}/shards").count(), "revisions": revisions.count(), "revert_events": events.count(),
    }
    counts = spark.createDataFrame(list(sizes.items()), "report string, rows long")
    return tables.join(counts, "report").select("report", "era", "rows", "path").unionByName(a).unionByName(b)


def refresh_from_dumps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole chain from the saved dump pages and graph tables of ``root``."""
    t = {n: read_table(spark, root, n) for n in ("page_dumps", "kg_claims", "kg_sitelinks", "kg_descriptions", "kg_labels", "site_info")}
    return refresh(t["page_dumps"], t["kg_claims"], t["kg_sitelinks"], t["kg_descriptions"], t["kg_labels"], t["site_info"],
                   out or work_path(spark, "refresh"))
