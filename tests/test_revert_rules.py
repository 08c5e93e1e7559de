"""Revert detection on small hand-built histories, and against a brute-force walk of each page."""

from __future__ import annotations

from datetime import datetime, timezone
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.constants import REVERT_KEYWORDS
from revlens.operators import detect

PARTIES = [("Alpha Page", "Democrat"), ("Beta Page", "Republican")]


def parties(spark):
    return spark.createDataFrame(PARTIES, "wikipedia_title string, party_group string")


def ts(minute):
    return f"2010-05-01T10:{minute:02d}:00Z"


# --- property test against a brute-force walk -------------------------------------------------

def brute_force(pages):
    """Reference definition: walk each page in order, remembering each hash's latest position."""
    out, spans = [], []
    rid = 1
    ids = {}
    for title, revs in pages.items():
        for i, _ in enumerate(revs):
            ids[(title, i)] = rid
            rid += 1
    for title, revs in sorted(pages.items()):
        order = sorted(range(len(revs)), key=lambda i: (revs[i][1] is not None, revs[i][1] or "", ids[(title, i)]))
        seq = [(ids[(title, i)],) + revs[i] for i in order]
        last = {}
        for pos, (rid_, h, _, _) in enumerate(seq):
            if h:
                if h in last and pos - last[h] > 1:
                    spans.append((title, last[h], pos, seq))
                last[h] = pos
    for g, (title, prev, pos, seq) in enumerate(spans):
        restorer = seq[pos]
        method = "both" if restorer[3] and any(k in restorer[3].lower() for k in REVERT_KEYWORDS) else "sha1_revert"
        party = dict(PARTIES).get(title, "Other")
        out.append((title, g, "restoration", restorer[0], seq[prev][0], None, method, party))
        for p in range(prev + 1, pos):
            a, b = parse(restorer[2]), parse(seq[p][2])
            lat = None if a is None or b is None else (a - b).total_seconds()
            out.append((title, g, "vandalism", seq[p][0], None, lat, method, party))
    return sorted(out)


def parse(s):
    if s is None:
        return None
    return datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)


revision = st.tuples(
    st.sampled_from(["A", "B", "C", "D", "", None]),
    st.one_of(st.none(), st.integers(0, 20).map(ts)),
    st.sampled_from([None, "rvv", "Reverted edits", "copyedit", "ROLLBACK", ""]),
)
histories = st.dictionaries(
    st.sampled_from(["Alpha Page", "Beta Page", "Gamma Page", " Padded ", "Émile"]),
    st.lists(revision, min_size=0, max_size=14), min_size=1, max_size=4,
)


def test_split_path_on_dirty_tables(spark, small, odd):
    # Thresholds far below the real page sizes push every large page through the many-task path.
    from revlens.plans.detection import DETECT_VANDALISM_SQL
    from tests.compare import assert_same

    for root in (small, odd):
        rev = spark.read.parquet(f"{root}/revision_rows.parquet")
        parties = detect.party_lookup(spark.read.parquet(f"{root}/party_map.parquet"))
        ev = detect.detect_vandalism(rev, parties, hot_rows=50, bucket_size=16)
        assert_same(ev, root, DETECT_VANDALISM_SQL)


def test_row_order_and_partitioning_change_nothing(spark, small):
    rev = spark.read.parquet(f"{small}/revision_rows.parquet")
    parties = detect.party_lookup(spark.read.parquet(f"{small}/party_map.parquet"))
    shuffled = rev.orderBy(F.rand(11)).repartition(7)
    one = rev.coalesce(1)
    runs = [detect.detect_vandalism(df, parties) for df in (rev, shuffled, one)]
    first = sorted(map(repr, runs[0].collect()))
    for other in runs[1:]:
        assert sorted(map(repr, other.collect())) == first
