"""What revert spans say beyond single events: pages compared at equal activity, and sudden changes of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.detect import KEY, attach_party, covered_positions, find_reverts, sequence_revisions, staged_history
from revlens.operators.ordered import HOT_KEY_ROWS, previous_in_group
from revlens.operators.trends import party_frame
from revlens.schemas import REVISION_COLUMNS
from revlens.session import materialize


def party_gap_at_equal_activity(revisions: DataFrame, parties: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Reverted revisions per party against what equally busy pages of all parties have.

    Pages are equally busy when their numbers of revisions lie between the same
    powers of two.  A page is expected to have the mean of its class.
    """
    seq = staged_history(revisions, hot_rows=hot_rows)
    inside = covered_positions(materialize(find_reverts(seq), "spans"), hot_rows).groupBy(KEY).agg(F.count(F.lit(1)).alias("reverted"))
    pages = seq.groupBy(KEY).agg(F.count(F.lit(1)).alias("edits")).join(inside, KEY, "left").fillna(0, ["reverted"])
    # The length in binary digits is exact where a logarithm may round.
    pages = materialize(attach_party(pages, parties).withColumn("activity", F.length(F.bin("edits"))), "page-activity")
    usual = pages.groupBy("activity").agg(F.avg("reverted").alias("usual"))  # one row per power of two
    found = pages.join(F.broadcast(usual), "activity").groupBy("party_group").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("reverted").alias("reverted"), F.sum("usual").alias("expected"))
    every = party_frame(revisions.sparkSession).select(F.col("party").alias("party_group")).join(found, "party_group", "left").fillna(0)
    return every.withColumn("ratio", F.try_divide("reverted", "expected"))


def blanking_and_spam(revisions: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Edits that halve or double a page's size and are undone by the next edit.

    The size after the next edit differs from that before by a tenth at most.
    Repeated rows count once.  ``found_by_hash`` tells whether a revert span
    holds the edit too.
    """
    copy = F.xxhash64(*REVISION_COLUMNS).alias("copy")
    seq = staged_history(revisions.select(*REVISION_COLUMNS, copy), ["copy"], hot_rows=hot_rows)
    inside = covered_positions(materialize(find_reverts(seq), "spans"), hot_rows)
    caught = seq.join(inside, [KEY, "pos"]).select(KEY, "revision_id", "copy").distinct().withColumn("found_by_hash", F.lit(True))
    once = sequence_revisions(revisions.select(*REVISION_COLUMNS).distinct(), hot_rows).select(KEY, "pos", "revision_id", "text_bytes", copy)
    once = materialize(once, "distinct-revisions")
    before = previous_in_group(once, [KEY], "pos", ["text_bytes"]).drop("prev_pos").withColumnRenamed("prev_text_bytes", "bytes_before")
    after = previous_in_group(before, [KEY], "pos", ["revision_id", "text_bytes", "bytes_before", "copy"])
    edits = after.select(
        KEY, F.col("prev_revision_id").alias("revision_id"), F.col("prev_bytes_before").alias("bytes_before"), F.col("prev_text_bytes").alias("bytes"),
        F.col("text_bytes").alias("bytes_after"), F.col("prev_copy").alias("copy"))
    kind = F.when(2 * F.col("bytes") < F.col("bytes_before"), "blanking").when(F.col("bytes") > 2 * F.col("bytes_before"), "spam")
    undone = 10 * F.abs(F.col("bytes_after") - F.col("bytes_before")) <= F.col("bytes_before")
    edits = edits.withColumn("kind", kind).where(undone & F.col("kind").isNotNull())
    return edits.join(caught, [KEY, "revision_id", "copy"], "left").fillna(False, ["found_by_hash"]).select(
        KEY, "revision_id", "kind", "bytes_before", "bytes", "bytes_after", "found_by_hash")
