"""Streams fed in several files with a restart in between end equal to the batch result."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from revlens.streaming import party_counts


def split_into_files(spark, df, folder, n):
    """Write ``df`` as ``n`` Parquet files in random row order; returns their paths, sorted."""
    df.orderBy(F.rand(7)).repartition(n).write.parquet(str(folder))
    return sorted(str(p) for p in folder.glob("part-*.parquet"))


def feed(files, source):
    source.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def comparable(df):
    cols = [c for c in df.columns if c != "vandalism_group_id"]
    return sorted((tuple(repr(v) for v in r) for r in df.select(*cols).collect()))


def test_party_counts_stream_restarts_and_equals_batch(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/revert_log.parquet")
    files = split_into_files(spark, log, tmp_path / "all", 4)
    source, sink, ckpt = tmp_path / "source", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    feed(files[:2], source)
    party_counts.run(spark, str(source), sink, ckpt, files_per_batch=1)
    feed(files[2:], source)
    got = party_counts.run(spark, str(source), sink, ckpt, files_per_batch=1)
    want = party_counts.party_month_counts(log)
    assert sorted(tuple(map(repr, r)) for r in got.collect()) == sorted(tuple(map(repr, r)) for r in want.collect())
