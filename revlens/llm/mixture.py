"""Mixing corpus sources to target weights, block by block.

The words of each source form one stream, cut into blocks of fixed length.
The mix is a row of slots, dealt over output shards; each shard draws how many
of its slots every source gets, and a source's slots run through its blocks in
a pseudorandom order, a new order for every pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.words import mix, split_words, text_bytes
from revlens.operators.joins import lookup
from revlens.session import materialize
from revlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
LEAST_BLOCKS = 500  # a source too small for so many blocks has shorter ones, so that it still meets its target
SHARD_SLOTS = 4096
MAX_PASSES = 3
SEED = 20_240_611

# Documents of a source whose places are counted by one task.
_RUN_DOCS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), passes: int = MAX_PASSES) -> DataFrame:
    """Words each source should give, and the length of its blocks: ``source``, ``source_size``, ``target``, ``number``, ``width``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size; none gives more than ``passes`` times its own size,
    and what is cut off is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy()  # one row per source
    numbered = totals.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    d = numbered.withColumn("w", weight).withColumn("cap", F.lit(float(passes)) * F.col("source_size"))
    d = d.withColumn("_level", F.col("cap") / F.col("w"))
    # By rising cap per weight: the first source that stays below its cap sets the words per weight for the rest.
    order = Window.orderBy("_level", "number")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    d = d.withColumn("_share", (F.sum("source_size").over(every) - capped) / left)
    share = F.min_by(F.when(F.col("_share") <= F.col("_level"), F.col("_share")),
                     F.when(F.col("_share") <= F.col("_level"), F.struct("_level", "number"))).over(every)
    width = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    return d.select("source", "source_size", F.least("cap", share * F.col("w")).alias("target"), "number", width.alias("width"))


def place_documents(docs: DataFrame) -> DataFrame:
    """Each document's ``size`` in words and the ``start`` of its words in its source's stream.

    Written once, so that every later step sees the same places.  Has one row
    per input row, with ``row`` as its key and ``text_key`` to find its text.
    """
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = materialize(sizes.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    # A source's documents are placed in runs, so that a large source is many tasks' work.
    runs = max(1, sizes.count() // _RUN_DOCS)
    sizes = sizes.withColumn("_run", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(runs)))
    totals = sizes.groupBy("source", "_run").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("_s"), F.col("_run").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("source", "_run").orderBy("doc_id", "text_key", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("_at", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(totals, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_run") == F.col("_r")))
    return materialize(placed.select("row", "doc_id", "text_key", "source", "size", (F.col("_base") + F.col("_at")).alias("start")), "mix-places")


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``key``, sends each index.

    A Feistel network permutes the next larger power of four; indexes that
    leave the range go through it again until they are back inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        x = out[open_]
        left, right = x >> half, x & low
        for step in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 8 + step) % (1 << 63))) & low)
        out[open_] = x = (left << half) | right
        open_ = open_[x >= n]
    return out.astype(np.int64)


def draw_slots(targets: DataFrame, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """The blocks the mix takes: ``number`` of the source, ``block``, ``pass``, ``shard``, ``slot``.

    Every shard draws its source counts from the multinomial of the targets.
    Draws past a source's share are left out, and what a source still lacks
    then goes to further shards, so that each source gives its target.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / F.col("width"))
    shares = targets.where("source_size > 0").select(
        "number", blocks.alias("blocks"), F.round(F.col("target") / F.col("source_size") * blocks).cast("long").alias("slots"))
    rows = shares.where("slots > 0").orderBy("number").collect()  # three numbers per source
    schema = "number long, block long, pass int, shard long, slot int"
    if not rows:
        return spark.createDataFrame([], schema)
    number, n_blocks, slots = (np.array([r[k] for r in rows], dtype=np.int64) for k in range(3))
    shards = max(1, int(slots.sum()) // shard_slots)
    odds = slots / slots.sum()

    def draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = np.concatenate([np.random.default_rng([seed, s]).multinomial(shard_slots, odds) for s in batch["id"].to_pylist()] or [[]])
            yield pa.record_batch({
                "shard": pa.array(np.repeat(batch["id"].to_numpy(), len(odds))), "source": pa.array(np.tile(np.arange(len(odds)), len(batch))),
                "drawn": pa.array(drawn.astype(np.int64))})

    counts = spark.range(shards).mapInArrow(draws, "shard long, source long, drawn long")
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    limits = spark.createDataFrame([(i, int(s)) for i, s in enumerate(slots)], "source long, slots long")
    counts = counts.withColumn("first", F.coalesce(F.sum("drawn").over(before), F.lit(0))).join(F.broadcast(limits), "source")
    kept = counts.select("shard", "source", "first", F.least("drawn", F.col("slots") - F.col("first")).alias("n")).where("n > 0")
    lacking = counts.groupBy("source").agg(F.sum("drawn").alias("first"), F.first("slots").alias("slots")).where("first < slots")
    piece = F.explode(F.sequence("first", F.col("slots") - 1, F.lit(shard_slots)))
    lacking = lacking.select("source", "slots", piece.alias("first")).select(
        (F.lit(shards) + F.floor(F.col("first") / shard_slots)).alias("shard"), "source", "first", F.least(F.lit(shard_slots), F.col("slots") - F.col("first")).alias("n"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, source, first, n in zip(*(c.to_pylist() for c in batch.columns)):
                ranks, size = np.arange(first, first + n), int(n_blocks[source])
                passes = ranks // size
                block = np.empty(n, np.int64)
                for p in np.unique(passes):
                    block[passes == p] = permuted(ranks[passes == p] % size, size, seed + int(number[source]) * 1000 + int(p))
                yield pa.record_batch({
                    "number": pa.array(np.full(n, number[source])), "block": pa.array(block), "pass": pa.array(passes.astype(np.int32)),
                    "shard": pa.array(np.full(n, shard)), "slot": pa.array(np.arange(n, dtype=np.int32))})

    return kept.unionByName(lacking).select("shard", "source", "first", "n").repartition("shard").mapInArrow(fill, schema)


def mix_blocks(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """What the mix takes of each document: ``row``, ``pass``, ``shard``, ``slot``, ``from_word``, ``to_word`` (exclusive).

    Slots and document pieces meet on the source and block number.
    """
    at = lookup(placed.where("size > 0"), targets.select(F.col("source").alias("_s"), "number", "width"), F.col("source").eqNullSafe(F.col("_s")), "inner")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / F.col("width")), F.floor((end - 1) / F.col("width")))
    pieces = at.select("row", "number", "start", "size", "width", F.explode(blocks).alias("block")).select(
        "row", "number", "block",
        F.greatest(F.lit(0), F.col("block") * F.col("width") - F.col("start")).alias("from_word"),
        F.least(F.col("size"), (F.col("block") + 1) * F.col("width") - F.col("start")).alias("to_word"))
    # Slots are made in Python, so Spark would take them for a small table and broadcast them.
    return draw_slots(targets).hint("merge").join(pieces, ["number", "block"]).select("row", "pass", "shard", "slot", "from_word", "to_word")


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it.

    Null texts have size 0; documents without words are never taken; repeated
    rows are documents of their own.  Columns other than ``doc_id``, ``text``
    and ``source`` are ignored.
    """
    placed = place_documents(docs)
    targets = materialize(source_targets(placed), "mix-targets")
    taken = mix_blocks(placed, targets).groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    told = lookup(placed, targets.drop("width").withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "inner")
    return told.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of ``docs`` and each text cut to the words taken.

    A document taken whole keeps its text as it is; one taken in several
    passes comes once for each.  ``n_chars``, if present, follows the text.
    """
    placed = place_documents(docs)
    targets = materialize(source_targets(placed), "mix-targets")
    taken = mix_blocks(placed, targets).groupBy("row", "pass").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("_parts"), F.sum(F.col("to_word") - F.col("from_word")).alias("_n"))
    keys = taken.join(placed.select("row", "doc_id", "text_key", "size"), "row").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.when(F.col("_n") < F.col("size"), F.col("_parts")).alias("_parts"))
    one = docs.withColumn("_text_key", F.xxhash64("text"))
    if not placed.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        one = one.dropDuplicates(["doc_id", "_text_key"])
    joined = one.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
    cut = joined.withColumn("text", _cut_text(F.col("text"), F.col("_parts")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def _cut_text(text: Column, parts: Column) -> Column:
    """The words of ``text`` in the given word ranges, with the white space between them; the whole text when ``parts`` is null."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        out = []
        for t, r in zip(texts, ranges):
            if r is not None:
                raw = t.encode()
                w = split_words(*text_bytes(pa.array([t])))
                merged: list[list[int]] = []
                for x in r:
                    a, b = x["from_word"], x["to_word"]
                    if merged and merged[-1][1] == a:
                        merged[-1][1] = b
                    else:
                        merged.append([a, b])
                t = "\n".join(raw[w.start[a]:w.end[b - 1]].decode() for a, b in merged)
            out.append(t)
        return pd.Series(out)

    return F.when(parts.isNull(), text).otherwise(cut(text, parts))


def mix_sources(spark, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixture_report(read_table(spark, root, "documents"))
