"""Near-duplicate documents by weighted MinHash over word shingles.

A document is a weighted set: its runs of five words, each weighing as often
as it occurs.  DartMinHash (Christiani, 2020) throws darts, placed by hashing
alone, at the region each shingle's weight covers, and keeps the earliest dart
of every coordinate.  Two documents agree in a coordinate with a probability
equal to their weighted Jaccard similarity.  Documents that agree in a band of
coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.words import blocks, mix, runs, split_words, text_bytes
from revlens.operators.joins import lookup
from revlens.session import materialize
from revlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5

# Documents of a bucket that are compared with one another; in larger buckets, each is compared with a few pivots.
SMALL_BUCKET = 12

# Text that a block of a family of overlapping buckets holds.
FAMILY_BLOCK_BYTES = 1 << 20

_MEETINGS = 1 << 22  # shared shingles counted at a time
_FIRST_RANK = 2.0 ** -5  # darts below this rank are thrown together
_NONE = np.uint64(2**64 - 1)
_LOW48 = np.uint64((1 << 48) - 1)


def weighted_shingles(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of consecutive texts: the text, a 48-bit hash and how often it occurs."""
    keys, weight = np.unique((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)), return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & _LOW48, weight


def _poisson(u: np.ndarray, mean: float) -> np.ndarray:
    """Poisson counts from uniform 64-bit values."""
    top = int(mean + 12 * np.sqrt(mean) + 12)
    k = np.arange(top)
    logs = k * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(np.arange(1, top)))])
    return np.searchsorted(np.cumsum(np.exp(logs)), (u >> np.uint64(11)) * 2.0**-53, side="right")


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart in each of ``size`` coordinates for ``n`` weighted sets; sets without elements have none.

    Weight and rank are cut into cells that double in width.  A cell's darts
    depend on its element and place alone, so sets that share weight share
    darts.  Ranks are thrown in rising order until every coordinate is filled.
    """
    out = np.full((n, size), _NONE)
    flat = out.reshape(-1)
    open_ = np.bincount(text, minlength=n) > 0
    low, high, step = 0.0, _FIRST_RANK, 0
    while open_.any():
        active = open_[text]
        of, e, w = text[active], element[active], weight[active]
        base, width, layer = 0, 1, 0  # weights from base to base + width
        while len(of):
            cell = mix(e + np.uint64((step * 64 + layer + 1) << 48))
            count = _poisson(cell, width * (high - low))
            hit = np.flatnonzero(count)
            k = count[hit]
            at = np.repeat(hit, k)
            number = np.arange(len(at)) - np.repeat(np.cumsum(k) - k, k)
            dart = mix(cell[at] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            more = mix(dart)
            inside = base + width * ((dart >> np.uint64(32)) * 2.0**-32) < w[at]
            rank = low + (high - low) * ((dart & np.uint64(0xFFFFFFFF)) * 2.0**-32)
            value = ((rank * 2.0**28).astype(np.uint64) << np.uint64(24)) | (more & np.uint64(0xFFFFFF))
            place = of[at] * size + ((more >> np.uint64(24)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(flat, place[inside], value[inside])
            base, width, layer = base + width, base + width, layer + 1
            heavy = w > base
            of, e, w = of[heavy], e[heavy], w[heavy]
        open_ &= (out == _NONE).any(axis=1)
        low, high, step = high, 2 * high, step + 1
    return out


def signatures(column: pa.Array) -> np.ndarray:
    """Band keys of each text of a string column, ``BANDS`` per text; 0 for texts without words."""
    keys = np.zeros((len(column), BANDS), np.uint64)
    for row, w in blocks(column):
        hashes, text = runs(w, SHINGLE_WORDS)
        n = len(w.bounds) - 1
        darts = dart_signatures(*weighted_shingles(text, hashes), n).reshape(n, BANDS, ROWS)
        key = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + darts[:, :, i])
        keys[row:row + n] = np.where((w.counts > 0)[:, None], key | np.uint64(1), 0)
    return keys


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    w = split_words(*text_bytes(pa.array([a, b])))
    hashes, text = runs(w, SHINGLE_WORDS)
    of, element, weight = weighted_shingles(text, hashes)
    elements, at = np.unique(element, return_inverse=True)
    both = np.zeros((2, len(elements)), np.int64)
    both[of, at] = weight
    return float(both.min(axis=0).sum() / max(both.max(axis=0).sum(), 1))


def _banded(texts: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = signatures(batch["text"]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.reshape(-1)))
            yield pa.record_batch([batch["doc_id"], batch["key"], lists], names=["doc_id", "key", "bands"])

    return texts.mapInArrow(sign, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, key long, bands array<long>")


def _bucket_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare among rows (``bucket``, ``node``), and the members of large buckets.

    Small buckets give all their pairs.  In a large one, each member meets a
    pivot, the bucket's first node in a fixed order.  Buckets of one group
    mostly share their pivots, so the pairs grow with the group's size.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("node", F.xxhash64("node")).alias("pivot")).where("n > 1")
    small = members.join(sizes.where(F.col("n") <= SMALL_BUCKET).select("bucket"), "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("node")).alias("all"))
    pairs = small.select("all", F.posexplode("all").alias("i", "a")).select("a", F.explode(F.slice("all", F.col("i") + 2, F.lit(SMALL_BUCKET))).alias("b"))
    large = members.join(sizes.where(F.col("n") > SMALL_BUCKET).select("bucket", "pivot"), "bucket")
    stars = large.where("node != pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
    return pairs.union(stars), large.select("bucket", "node")


def compared_candidates(nodes: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compared pairs of nodes that agree in a band, the buckets too large for all their pairs, and the texts of both.

    Of large buckets with the same members, one is returned (``bucket``, ``node``).
    """
    banded = nodes.select("node", F.explode("bands").alias("bucket")).where("bucket != 0")
    pairs, large = _bucket_pairs(banded)
    pairs, large = materialize(pairs.distinct(), "pairs"), materialize(large, "large-buckets")
    used = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    wanted = materialize(lookup(texts, used, "key", "left_semi").dropDuplicates(["key"]), "compared-texts")
    members = large.groupBy("bucket").agg(F.bit_xor(F.xxhash64("node")).alias("members"), F.count(F.lit(1)).alias("n"))
    crowded = large.join(members.groupBy("members", "n").agg(F.min("bucket").alias("bucket")), "bucket", "left_semi")
    return materialize(compare_pairs(pairs, wanted), "compared"), crowded.select("bucket", "node"), wanted


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the ``similarity`` of their texts (``key``, ``text``)."""
    together = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [similarity(x.as_py(), y.as_py()) for x, y in zip(batch["text_a"], batch["text_b"])]
            yield pa.record_batch([batch["a"], batch["b"], pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    return together.mapInArrow(compare, "a long, b long, similarity double")


def open_members(buckets: DataFrame, compared: DataFrame, threshold: float) -> DataFrame:
    """Rows of ``buckets`` that may have a link which their pivot does not show.

    One minus the similarity is a metric: a member much closer to its pivot
    than any text that is not similar to the pivot has no link to such texts.
    """
    pivots = buckets.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("pivot"))
    met = buckets.join(pivots, "bucket").where("node != pivot").select("bucket", "node", F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
    met = materialize(met.join(compared, ["a", "b"]).select("bucket", "node", "similarity"), "pivot-similarities")
    outside = met.where(F.col("similarity") < threshold).groupBy("bucket").agg(F.max("similarity").alias("nearest"))
    return met.join(outside, "bucket").where(F.col("similarity") <= F.col("nearest") + (1 - threshold) + 1e-9).select("bucket", "node")


def _meetings(members: DataFrame) -> DataFrame:
    """``members`` (``family``, ``node``, ``text`` and more) once for every two blocks of a family that they belong to."""
    sizes = members.groupBy("family").agg(F.ceil(F.sum(F.octet_length("text") + 200) / FAMILY_BLOCK_BYTES).alias("n"))
    own = members.join(sizes, "family").withColumn("own", F.pmod(F.xxhash64("node"), "n"))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", *members.columns)


def _alike(table: pa.Table, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of the ``left`` block, and the other rows of the ``right`` one whose texts are similar to its own."""
    found = []
    for row, w in blocks(table["text"]):
        of, element, weight = weighted_shingles(*runs(w, SHINGLE_WORDS)[::-1])
        found.append((of + row, element, weight))
    of, element, weight = (np.concatenate(x) for x in zip(*found))
    n, own = len(table), table["own"].to_numpy()
    size = np.bincount(of, weights=weight, minlength=n)
    right = np.flatnonzero(own[of] == table["right"][0].as_py())
    right = right[np.argsort(element[right], kind="stable")]
    first = np.searchsorted(element[right], element)
    count = np.searchsorted(element[right], element, side="right") - first
    bounds = np.searchsorted(of, np.arange(n + 1))
    for i in np.flatnonzero(own == table["left"][0].as_py()):
        mine = np.arange(bounds[i], bounds[i + 1])
        shared = np.zeros(n)
        for part in np.split(mine, np.flatnonzero(np.diff(np.cumsum(count[mine]) // _MEETINGS)) + 1):
            k = count[part]
            at = right[np.repeat(first[part] - (np.cumsum(k) - k), k) + np.arange(k.sum())]
            shared += np.bincount(of[at], weights=np.minimum(weight[at], np.repeat(weight[part], k)), minlength=n)
        shared[i] = 0
        yield i, np.flatnonzero(shared / np.maximum(size + size[i] - shared, 1) >= threshold)


def _links_in_block(table: pa.Table, threshold: float) -> pa.Table:
    """One link for each text of the ``left`` block and each other component it is similar to in the ``right`` one."""
    node, root = table["node"].to_numpy(), table["root"].to_numpy()
    a, b = [], []
    for i, alike in _alike(table, threshold):
        alike = alike[root[alike] != root[i]]
        alike = alike[np.unique(root[alike], return_index=True)[1]]
        a.append(np.full(len(alike), node[i]))
        b.append(node[alike])
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _counts_in_block(table: pa.Table, threshold: float) -> pa.Table:
    """How many texts of the other block each text is similar to; a block that meets itself counts its own."""
    near, apart = np.zeros(len(table), np.int64), table["left"][0] != table["right"][0]
    for i, alike in _alike(table, threshold):
        near[i] += len(alike)
        if apart:
            near[alike] += 1
    some = np.flatnonzero(near)
    return pa.table({"key": table["node"].to_numpy()[some], "near": near[some]})


def count_links(buckets: DataFrame, compared: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``key`` and ``near``: to how many other texts each text is similar.

    Overlapping ``buckets`` form a family, all of whose texts are compared with
    one another; they are counted where they meet, so a large group of similar
    texts gives no row per pair.  All other pairs are in ``compared``.
    """
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"))
    overlaps = connected_components(buckets.join(hubs, "bucket").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    families = buckets.select("node").distinct().join(overlaps.toDF("node", "family"), "node", "left").withColumn("family", F.coalesce("family", "node"))
    families = materialize(families, "families")
    inside = _meetings(families.join(texts.toDF("node", "text"), "node")).groupBy("family", "left", "right").applyInArrow(
        lambda t: _counts_in_block(t, threshold), "key long, near long")
    links = compared.where(F.col("similarity") >= threshold).join(families.toDF("a", "_a"), "a", "left").join(families.toDF("b", "_b"), "b", "left")
    links = links.where(F.col("_a").isNull() | F.col("_b").isNull() | (F.col("_a") != F.col("_b")))
    ends = links.select(F.explode(F.array("a", "b")).alias("key"), F.lit(1).cast("long").alias("near"))
    return inside.union(ends).groupBy("key").agg(F.sum("near").alias("near"))


def link_buckets(buckets: DataFrame, compared: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The links of ``compared``, and those that join similar members of ``buckets`` which are still in different components.

    ``compared`` holds each member's similarity to its bucket's pivot.  What
    the pivots leave open is compared in full: overlapping buckets form a
    family, whose texts are cut into blocks, and every two blocks meet in a task.
    """
    links = materialize(compared.where(F.col("similarity") >= threshold).select("a", "b"), "near-links")
    left = open_members(buckets, compared, threshold).join(connected_components(links), "node", "left")
    left = materialize(left.withColumn("root", F.coalesce("root", "node")), "open-members")
    mixed = left.groupBy("bucket").agg(F.min("node").alias("hub"), F.min("root").alias("r"), F.max("root").alias("s")).where("r != s").select("bucket", "hub")
    left = materialize(left.join(mixed, "bucket").select("node", "root", "hub").distinct(), "open-members")
    if left.isEmpty():
        return links
    families = connected_components(left.select(F.col("node").alias("a"), F.col("hub").alias("b"))).toDF("node", "family")
    members = left.select("node", "root").distinct().join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    members = materialize(members.join(texts.toDF("node", "text"), "node"), "family-texts")
    more = _meetings(members).groupBy("family", "left", "right").applyInArrow(lambda t: _links_in_block(t, threshold), "a long, b long")
    return materialize(links.union(more).distinct(), "near-links")


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, every_link: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_links``, ``component_id``, ``kept``.

    Documents with the same text, and those whose similarity was found to
    reach ``threshold``, share a component, named after its smallest document
    id; that document is kept.  ``n_links`` counts the other documents with
    the same text and the different texts it is directly similar to.  Without
    ``every_link``, the texts of large groups are only compared until the group
    is joined, and ``n_links`` counts the links found on the way.
    Texts of fewer than five words are one shingle.  Null texts and texts
    without words are like nothing and always kept.  Rows that repeat a
    document id keep one row each; ids may not be null.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    signed = materialize(_banded(texts), "signatures")
    worded = signed.where(F.element_at("bands", 1) != 0)
    nodes = worded.groupBy(F.col("key").alias("node")).agg(F.first("bands").alias("bands"))
    compared, crowded, wanted = compared_candidates(nodes, texts.select("key", "text"))
    links = link_buckets(crowded, compared, wanted, threshold)
    if every_link:
        counts = count_links(crowded, compared, wanted, threshold)
    else:
        counts = links.select(F.col("a").alias("key")).union(links.select("b")).groupBy("key").agg(F.count(F.lit(1)).alias("near"))
    groups = worded.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first")).join(counts, "key", "left")
    groups = groups.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = materialize(groups, "text-groups")
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    # Only texts with a copy or a link need looking up.
    linked = groups.where("copies > 1 OR near > 0").join(least, "root").select("key", "copies", "near", "component_id")
    worded_key = F.when(F.element_at("bands", 1) != 0, F.col("key"))
    told = signed.select("doc_id", worded_key.alias("key")).join(linked, "key", "left")
    component = F.coalesce("component_id", "doc_id")
    return told.select(
        "doc_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("near", F.lit(0))).alias("n_links"), component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, the one with the smallest id.

    Of rows that repeat that id, one stays.
    """
    found = materialize(near_duplicates(docs, threshold, every_link=False), "near-duplicates")
    gone = found.where("NOT kept").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti")
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def find_near_duplicates(spark, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
