"""Revert detection over per-page revision histories.

A revision whose content hash last occurred more than one position earlier on
the same page restores that earlier revision; every revision strictly in
between was reverted.  Spans nest and overlap and are never de-duplicated, so
a revision inside several spans is listed once per span.

Every step is balanced under skew: positions come from a range-partitioned
prefix sum, the previous occurrence of a hash from position buckets, and the
span members from an equi-join of spans and blocks of neighbouring revisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.constants import OTHER_PARTY, REVERT_KEYWORDS
from revlens.functions.textfn import contains_any
from revlens.functions.timefn import iso_instant, seconds_between
from revlens.operators.joins import lookup, with_totals
from revlens.operators.ordered import HOT_KEY_ROWS, POSITION_BUCKET, dense_index, prefix_max, prefix_sum, previous_in_group
from revlens.schemas import EVENT_COLUMNS, REVISION_COLUMNS
from revlens.session import materialize
from revlens.sources.tables import latest_by_row

KEY = "page_title"

# Most positions of a span that are listed in one array.
SPAN_SEGMENT = 1 << 12

# Stretches of a page that make up the next longer one.
STRETCH_PARTS = 16

# Neighbouring revisions of a page that are joined to spans as one row.
MEMBER_BLOCK = 64


def position_order(columns: Sequence[str]) -> list:
    """Timestamp string (nulls first), then revision id, then every other column."""
    first = ["timestamp", "revision_id"]
    rest = [c for c in columns if c not in first and c != KEY and c != "timestamp_dt"]
    return [F.col(c).asc_nulls_first() for c in first + rest]


def sequence_revisions(revisions: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``pos``: 1-based position of each row in its title's history.

    Titles with more than ``hot_rows`` rows are ranked over many tasks.
    """
    ranked = prefix_sum(revisions, [KEY], position_order(revisions.columns), None, "_before", hot_rows=hot_rows)
    return ranked.withColumn("pos", F.col("_before") + 1).drop("_before")


def staged_history(
    revisions: DataFrame, keep: Sequence[str] = (), keywords: Sequence[str] = REVERT_KEYWORDS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Positioned revisions, written once with the columns detection needs and those in ``keep``."""
    sequenced = sequence_revisions(revisions.withColumn("timestamp_dt", iso_instant("timestamp")), hot_rows)
    flagged = sequenced.withColumn("keyword_hit", contains_any("comment", keywords))
    needed = [KEY, "pos", "revision_id", "text_sha1", "timestamp_dt", "keyword_hit"]
    return materialize(flagged.select(*dict.fromkeys([*needed, *keep])), "sequenced")


def find_reverts(
    sequenced: DataFrame, keywords: Sequence[str] = REVERT_KEYWORDS, bucket_size: int = POSITION_BUCKET
) -> DataFrame:
    """One row per span: a revision whose hash last occurred more than one position back.

    Columns: page_title, prev_pos, pos, restored_revision_id,
    restoring_revision_id, plus the restorer's parsed time and whether its
    comment carries a revert keyword.
    """
    if "timestamp_dt" not in sequenced.columns:
        sequenced = sequenced.withColumn("timestamp_dt", iso_instant("timestamp"))
    if "keyword_hit" not in sequenced.columns:
        sequenced = sequenced.withColumn("keyword_hit", contains_any("comment", keywords))
    hashed = sequenced.where(F.col("text_sha1").isNotNull() & (F.col("text_sha1") != "")).select(
        KEY, "text_sha1", "pos", "revision_id",
        F.col("timestamp_dt").alias("restoring_ts"),
        "keyword_hit",
    )
    prev = previous_in_group(hashed, [KEY, "text_sha1"], "pos", ["revision_id"], bucket_size)
    return prev.where(F.col("prev_pos").isNotNull() & (F.col("pos") - F.col("prev_pos") > 1)).select(
        KEY, "prev_pos", "pos",
        F.col("prev_revision_id").alias("restored_revision_id"),
        F.col("revision_id").alias("restoring_revision_id"),
        "restoring_ts", "keyword_hit",
    )


def corroborate(spans: DataFrame) -> DataFrame:
    """Add ``detection_method``: 'both' when the restorer's comment names a revert."""
    return spans.withColumn("detection_method", F.when(F.col("keyword_hit"), "both").otherwise("sha1_revert"))


def number_groups(spans: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``vandalism_group_id``: dense 0-based rank of (page_title, pos)."""
    return dense_index(spans, [KEY, "pos"], "vandalism_group_id", hot_rows=hot_rows)


def span_positions(spans: DataFrame, segment: int = SPAN_SEGMENT) -> DataFrame:
    """One row per position strictly inside each span; the span's own ``pos`` becomes ``span_pos``.

    Longer spans than ``segment`` positions are first cut up and dealt out
    anew, so a span of any length is many small arrays on many tasks.
    """
    ends = spans.withColumnRenamed("pos", "span_pos").withColumn("_last", F.col("span_pos") - 1).where(F.col("prev_pos") < F.col("_last"))
    if spans.where(F.col("pos") - F.col("prev_pos") > segment).isEmpty():
        found = ends.withColumn("pos", F.explode(F.sequence(F.col("prev_pos") + 1, "_last"))).drop("_last")
    else:
        segments = ends.withColumn("_from", F.explode(F.sequence(F.col("prev_pos") + 1, F.col("_last"), F.lit(segment).cast("long")))).repartition(KEY, "_from")
        found = segments.withColumn(
            "pos", F.explode(F.sequence("_from", F.least("_last", F.col("_from") + F.lit(segment - 1))))).drop("_from", "_last")
    # The planner takes these rows for as few as the spans, and would broadcast them in a join.
    return found.hint("merge")


def span_members(spans: DataFrame, rows: DataFrame, include_last: bool = False, block: int = MEMBER_BLOCK) -> DataFrame:
    """Each of ``rows`` strictly inside each span (and its last one, if asked), once per span; the span's own ``pos`` becomes ``span_pos``.

    ``rows`` must hold the positions of a page from 1 without gaps.  Spans meet
    blocks of ``block`` positions and are listed row by row only after that,
    so what is shuffled does not grow with the length of overlapping spans.
    """
    def block_of(pos: Column) -> Column:
        return F.floor(pos / F.lit(block)).cast("long")

    fields = ["pos", *[c for c in rows.columns if c not in (KEY, "pos")]]
    blocks = rows.groupBy(KEY, block_of(F.col("pos")).alias("_block")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_rows"))
    last = F.col("span_pos") if include_last else F.col("span_pos") - 1
    parts = spans.withColumnRenamed("pos", "span_pos").withColumn("_last", last).where(F.col("prev_pos") < F.col("_last"))
    parts = parts.withColumn("_block", F.explode(F.sequence(block_of(F.col("prev_pos") + 1), block_of(F.col("_last")))))
    # The planner takes the parts for as few as the spans, and would broadcast them.
    met = parts.hint("merge").join(blocks, [KEY, "_block"])
    start = F.greatest(F.col("prev_pos") + 1, F.col("_block") * block)
    size = F.least(F.col("_last"), F.col("_block") * block + (block - 1)) - start + 1
    inside = F.slice("_rows", (start - F.get("_rows", F.lit(0))["pos"] + 1).cast("int"), size.cast("int"))
    kept = [c for c in parts.columns if c not in ("_last", "_block")]
    return met.select(*kept, F.explode(inside).alias("_row")).select(*kept, *[F.col("_row")[c].alias(c) for c in fields])


def expand_reverted(
    spans: DataFrame, sequenced: DataFrame, include_restorer: bool = False, segment: int = MEMBER_BLOCK
) -> DataFrame:
    """Join every position strictly inside a span (and the restorer, if asked) to its revision.

    Adds ``span_pos`` and ``restoration_time_seconds`` (restorer's time minus
    this revision's, null when either is unknown) to the revision columns.
    """
    if "timestamp_dt" not in sequenced.columns:
        sequenced = sequenced.withColumn("timestamp_dt", iso_instant("timestamp"))
    joined = span_members(spans, sequenced.drop("keyword_hit"), include_restorer, segment)
    latency = F.when(F.col("pos") < F.col("span_pos"), seconds_between(F.col("restoring_ts"), F.col("timestamp_dt")))
    return joined.withColumn("restoration_time_seconds", latency)


def covered_positions(spans: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``page_title`` and ``pos`` of every revision inside at least one span, each once.

    Spans nest and overlap.  In the order of their beginnings, each span only
    adds what lies behind the furthest end so far, so a page gives no more
    rows than it has revisions, however many spans hold them.
    """
    known = prefix_max(spans.select(KEY, "prev_pos", "pos"), [KEY], ["prev_pos", "pos"], "pos", "_end", hot_rows=hot_rows)
    rest = known.withColumn("prev_pos", F.greatest("prev_pos", F.col("_end") - 1)).where(F.col("pos") - F.col("prev_pos") > 1)
    return span_positions(materialize(rest.drop("_end"), "covered-spans")).select(KEY, "pos")


def first_restorations(spans: DataFrame, parts: int = STRETCH_PARTS) -> DataFrame:
    """``page_title``, ``pos`` and the earliest ``restoring_ts`` of every position inside at least one span, each once.

    A span is cut into aligned stretches of 1, ``parts``, ``parts`` squared and
    so on positions.  Equal stretches are merged before they are cut into
    shorter ones, so the rows grow with the spans and the revisions inside
    them, not with the length of overlapping spans.
    """
    def run(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))

    longest = spans.agg(F.max(F.col("pos") - F.col("prev_pos"))).first()[0] or 1
    start, end, cuts = F.col("prev_pos") + 1, F.col("pos"), []
    while longest:
        inner, outer = F.ceil(start / parts), F.floor(end / parts)  # whole stretches of the next length
        cuts.append(F.concat(run(start, F.least(inner * parts, end)), run(F.greatest(inner, outer) * parts, end)))
        start, end, longest = inner, outer, longest // parts
    found = None
    for cut in reversed(cuts):
        stretches = spans.select(KEY, F.explode(cut).alias("at"), "restoring_ts")
        if found is not None:
            shorter = F.explode(F.sequence(F.col("at") * parts, F.col("at") * parts + (parts - 1)))
            stretches = stretches.union(found.select(KEY, shorter.alias("at"), "restoring_ts"))
        found = stretches.groupBy(KEY, "at").agg(F.min("restoring_ts").alias("restoring_ts"))
    return found.withColumnRenamed("at", "pos")


def party_lookup(party_map: DataFrame) -> DataFrame:
    """Title → party group, from the latest line of each title."""
    return latest_by_row(party_map.select("wikipedia_title", "party_group", "row_num"), "wikipedia_title").select(
        "wikipedia_title", "party_group"
    )


def attach_party(df: DataFrame, parties: DataFrame, other: str = OTHER_PARTY) -> DataFrame:
    """Add ``party_group`` by exact title, defaulting to ``other``."""
    dim = parties.select(F.col("wikipedia_title").alias("_title"), F.col("party_group").alias("_party"))
    j = lookup(df, dim, df[KEY] == dim["_title"], "left")
    return j.withColumn("party_group", F.coalesce(F.col("_party"), F.lit(other))).drop("_title", "_party")


def detect_vandalism(
    revisions: DataFrame,
    parties: DataFrame,
    keywords: Sequence[str] = REVERT_KEYWORDS,
    sequenced: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
    bucket_size: int = POSITION_BUCKET,
    group_ids: bool = True,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Revert events: vandalism rows and one restoration row per span, with the given ``columns``.

    ``parties`` is a (wikipedia_title, party_group) lookup.  ``sequenced``
    may pass in already-positioned revisions.  ``hot_rows`` and
    ``bucket_size`` say when a page is split over several tasks.  With
    ``group_ids=False`` the dense span numbering (a global ranking) is
    skipped and ``vandalism_group_id`` is null, for reports that never read it.
    """
    if sequenced is None:
        kept = [c for c in REVISION_COLUMNS if c in columns]
        sequenced = staged_history(revisions.select(*REVISION_COLUMNS), kept, keywords, hot_rows)
    # Spans feed both the numbering and the expansion; written once, the look-back shuffle runs once.
    spans = materialize(corroborate(find_reverts(sequenced, keywords, bucket_size)), "spans")
    if group_ids:
        spans = number_groups(spans, hot_rows)
    else:
        spans = spans.withColumn("vandalism_group_id", F.lit(None).cast("long"))
    # A span lies on one page, so the party is looked up once per span.
    rows = expand_reverted(attach_party(spans, parties), sequenced, include_restorer=True)
    restoring = F.col("pos") == F.col("span_pos")
    events = (
        rows.withColumn("event_type", F.when(restoring, "restoration").otherwise("vandalism"))
        .withColumn("restored_to_revision_id", F.when(restoring, F.col("restored_revision_id")))
    )
    return events.select(*columns)


def restoration_rows(spans: DataFrame, parties: DataFrame) -> DataFrame:
    """One row per span: the restoring and the restored revision, the method and the party."""
    return attach_party(corroborate(spans), parties).select(
        KEY, F.col("restoring_revision_id").alias("revision_id"), F.col("restored_revision_id").alias("restored_to_revision_id"),
        "detection_method", "party_group")


def span_depths(spans: DataFrame, parties: DataFrame) -> DataFrame:
    """How many revisions each revert undoes: spans per party and depth (pos - prev_pos - 1)."""
    depth = (F.col("pos") - F.col("prev_pos") - 1).alias("depth")
    d = attach_party(spans.select(KEY, depth), parties)
    counts = d.groupBy("party_group", "depth").agg(F.count(F.lit(1)).alias("spans"))
    per_party = Window.partitionBy("party_group")  # one row per distinct depth of a party
    share = 100.0 * F.col("spans") / F.sum("spans").over(per_party)
    return counts.select("party_group", "depth", "spans", share.alias("pct_of_party"))


def detection_summary(revisions: DataFrame, spans: DataFrame, sequenced: DataFrame) -> DataFrame:
    """One row of control totals for a detection run.

    All but the distinct flagged revisions follow from the spans' ends.
    """
    rev = revisions.agg(
        F.count(F.lit(1)).alias("revisions"), F.count_distinct(KEY).alias("pages")
    )
    counts = spans.agg(
        F.count_distinct(KEY).alias("pages_with_vandalism"),
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum(F.col("pos") - F.col("prev_pos") - 1), F.lit(0)).cast("long").alias("vandalism_rows"),
        F.count(F.lit(1)).alias("restoration_rows"),
    )
    flagged = covered_positions(spans).join(sequenced.select(KEY, "pos", "revision_id"), [KEY, "pos"]).agg(F.count_distinct("revision_id").alias("flagged_revisions"))
    return with_totals(with_totals(rev, counts), flagged)
