"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors whose cosine reaches the threshold lie within a small distance of
each other.  After a rotation, the coordinates are cut into blocks, and each
block gets its share of the squared distance.  Two such vectors are then
within the share in at least one block, so a range join on every block finds
all of them.  What the joins propose is verified in full.  Crowded cells are
cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.words import mix
from revlens.operators.joins import lookup
from revlens.session import materialize
from revlens.sources.tables import read_table

COSINE = 0.98
BLOCKS = 8
CELL_VECTORS = 5_000  # about as many vectors of one label share a grid cell, or a block of a crowded one

_SLACK = 1e-9  # for rounding in the rotation
_PAIRS = 50_000  # verified at a time


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block holds more of the variance than its share."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _unit(vectors: pa.Array) -> np.ndarray:
    v = np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)
    return v / np.linalg.norm(v / np.abs(v).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(v).max(axis=1, keepdims=True)


def _budget(cosine: float, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The coordinates of each block and its share of the largest squared distance."""
    parts = np.array_split(np.arange(size), min(BLOCKS, size))
    return parts, np.array([(2 - 2 * cosine) * len(p) / size + _SLACK for p in parts])


def _cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """Each vector once in its own grid cell of every block, and as a visitor in cells within reach.

    The grid uses the first ``axes`` coordinates of a block, more for labels
    with more vectors.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                turned = _unit(rows["embedding"]) @ rotation(int(size))
                axes = rows["axes"].to_numpy()
                for b, (part, budget) in enumerate(zip(*_budget(cosine, int(size)))):
                    reach = np.sqrt(budget)
                    at, cell, home = np.arange(len(rows)), np.full(len(rows), b, np.uint64), np.ones(len(rows), bool)
                    for axis in range(min(len(part), int(axes.max()))):
                        x = turned[at, part[axis]]
                        own = np.floor(x / (4 * reach))
                        used = axes[at] > axis
                        near = [(own, used | True, home)]
                        for side in (-1, 1):
                            near.append((own + side, used & (np.floor((x + side * reach) / (4 * reach)) == own + side), np.zeros(len(at), bool)))
                        cell = np.concatenate([mix(cell[ok] * np.uint64(31) + np.where(used[ok], to[ok], 0).astype(np.int64).astype(np.uint64)) for to, ok, _ in near])
                        at, home = np.concatenate([at[ok] for _, ok, _ in near]), np.concatenate([h[ok] for _, ok, h in near])
                    taken = rows.take(pa.array(at))
                    yield pa.record_batch([
                        taken["label"], taken["size"], pa.array(np.full(len(at), b, np.int32)), pa.array(cell.view(np.int64)),
                        pa.array(home), taken["key"], taken["copies"], taken["embedding"]], names=CELL_COLUMNS)

    return vectors.mapInArrow(spread, "label int, size int, block int, cell long, home boolean, key long, copies long, embedding array<float>")


CELL_COLUMNS = ["label", "size", "block", "cell", "home", "key", "copies", "embedding"]


def _meetings(cells: DataFrame) -> DataFrame:
    """``cells`` with the part (``own``) of its cell that each vector is in, once for each two parts (``left``, ``right``) that meet.

    A cell has one part for about every ``CELL_VECTORS`` vectors.
    """
    place = ["label", "size", "block", "cell"]
    crowded = cells.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / CELL_VECTORS).cast("int").alias("parts")).where("parts > 1")
    crowded = materialize(crowded, "crowded-cells")
    if crowded.isEmpty():
        return cells.select("*", *[F.lit(0).alias(c) for c in ("own", "left", "right")])
    parts = F.coalesce("parts", F.lit(1))
    own = lookup(cells, crowded, place).withColumn("own", F.pmod(F.xxhash64("key"), parts).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.select(*CELL_COLUMNS, "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))


def _links_in_cell(table: pa.Table, cosine: float) -> pa.Table:
    """Per linked vector: a vector of its component, and, if it is at home in the cell, how many it links with.

    Where two parts of a cell meet, only vectors of different parts are
    compared.  A pair within the budget of an earlier block is left to that
    block, so that it counts once.
    """
    size, block = table["size"][0].as_py(), table["block"][0].as_py()
    unit = _unit(table["embedding"].combine_chunks())
    turned = unit @ rotation(size)
    parts, budgets = _budget(cosine, size)
    key, copies = table["key"].to_numpy(), table["copies"].to_numpy()
    home, own = table["home"].to_numpy(), table["own"].to_numpy()
    left, right = table["left"][0].as_py(), table["right"][0].as_py()
    root = np.arange(len(key))
    links, linked_any = np.zeros(len(key), np.int64), np.zeros(len(key), bool)

    def within(rows: np.ndarray, others: np.ndarray, b: int) -> np.ndarray:
        x, y = turned[np.ix_(rows, parts[b])], turned[np.ix_(others, parts[b])]
        return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T <= budgets[b]

    turns = [(np.flatnonzero(home & (own == a)), np.flatnonzero(own == b)) for a, b in {(left, right), (right, left)}]
    for rows, others in ((mine[start:start + 512], others) for mine, others in turns for start in range(0, len(mine), 512)):
        linked = within(rows, others, block) & (rows[:, None] != others)
        if not linked.any():
            continue
        for b in range(block):
            linked &= ~within(rows, others, b)
        i, j = np.nonzero(linked)
        j = others[j]
        good = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", unit[rows[i[k:k + _PAIRS]]], unit[j[k:k + _PAIRS]]) >= cosine for k in range(0, len(i), _PAIRS))])
        i, j = i[good], j[good]
        n = np.bincount(i, weights=copies[j], minlength=len(rows)).astype(np.int64)
        first = np.searchsorted(i, np.arange(len(rows) + 1))
        for r in np.flatnonzero(n):
            mates = np.append(j[first[r]:first[r + 1]], rows[r])
            groups = np.unique(root[mates])
            if len(groups) > 1:
                root[np.isin(root, groups)] = groups[0]
            linked_any[mates] = True
        links[rows] = n
    return pa.table({"key": key[linked_any], "links": links[linked_any], "mate": key[root[linked_any]]})


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors (``vec_id``, ``embedding``, ``label``) link when their labels are
    equal and not null and their cosine is at least ``cosine``.  Vectors that
    are null, empty or zero, or hold null or non-finite values, link with
    nothing.  Equal vectors are compared once.  A component is named after its
    smallest id, and the vector with that id is kept.
    """
    e = F.col("embedding")
    usable = F.coalesce((F.size(e) > 0) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", e.cast("array<float>").alias("embedding"), F.col("label").cast("int").alias("label"))
    rows = rows.withColumn("key", F.when(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.xxhash64("label", "embedding")))
    distinct = materialize(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    # Each further axis leaves about two thirds of a cell's vectors.
    per_label = distinct.groupBy("label").agg(F.greatest(F.lit(1), F.ceil(F.log(F.count(F.lit(1)) / CELL_VECTORS) / 0.4)).cast("int").alias("axes"))
    cells = _cells(distinct.join(per_label, "label").withColumn("size", F.size("embedding")), cosine)
    links = materialize(_meetings(cells).groupBy("label", "size", "block", "cell", "left", "right").applyInArrow(lambda t: _links_in_cell(t, cosine), "key long, links long, mate long"), "vector-links")
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("mate").alias("b"))).withColumnRenamed("node", "key")
    groups = distinct.select("key", "first", "copies").join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(roots, "key", "left")
    groups = groups.withColumn("root", F.coalesce("root", "key"))
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("key", "copies", "links", "component_id")
    told = rows.select("vec_id", "key").join(named, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return told.select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), component.alias("component_id"),
                       F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def find_similar_vectors(spark, root: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return similar_vectors(read_table(spark, root, "embeddings"))
