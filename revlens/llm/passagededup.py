"""Removes passages that repeat between documents, wherever they begin and end.

A window is 50 consecutive words.  Each window has a minimiser: the least
hash of the 8-word runs in it.  Neighbouring windows mostly have the same one,
so they travel together, as one piece of text, to where all windows with that
minimiser meet.  Equal windows have equal minimisers, so sorting the windows
there finds every repetition.  Minimisers that only one document has are left
out beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.marks import Marks
from revlens.llm.words import Words, runs, slices, split_words, text_bytes, whole_texts
from revlens.session import materialize
from revlens.sources.tables import read_table

WINDOW = 50
RUN = 8  # words hashed together for minimisers
CROWD = 100_000  # pieces with the same minimiser that one task sorts at once; windows of more common ones are counted apart
LIST = 256  # repeated windows of a crowded minimiser that travel in one row

PIECE = "key long, doc_id long, text_key long, start long, words string"
RANGE = "doc_id long, text_key long, first long, last long"


@dataclass
class Pieces:
    """Runs of neighbouring windows with the same minimiser: first word, first word of the last window, key."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


def _pieces(w: Words) -> Pieces:
    """Cut whole texts into pieces; texts of fewer than ``WINDOW`` words have none."""
    hashes, _ = runs(Words(w.hashes, np.zeros(len(w.hashes), np.int64), w.start, w.end, np.array([len(w.hashes)]), w.data, w.bounds), RUN)
    n = len(w.hashes) - WINDOW + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none.view(np.uint64))
    least, width, size = hashes, 1, WINDOW - RUN + 1
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[size - width:size - width + n])
    whole = np.flatnonzero(w.text[:n] == w.text[WINDOW - 1:])
    key, text = least[whole], w.text[whole]
    new = np.ones(len(whole) + 1, bool)
    new[1:-1] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return Pieces(whole[at[:-1]], whole[at[1:] - 1], key[at[:-1]])


def _blocks(column: pa.Array) -> Iterator[tuple[int, Words]]:
    data, bounds = text_bytes(column)
    for row, to in whole_texts(bounds):
        yield row, split_words(data[bounds[row]:bounds[to]], bounds[row:to + 1] - bounds[row], fold=False)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The minimiser of each piece, and its document."""
    for batch in batches:
        doc = batch["doc_id"].to_numpy()
        found = [(p.key, doc[row + w.text[p.first]]) for row, w in _blocks(batch["text"]) for p in [_pieces(w)]]
        if found:
            yield pa.record_batch({"key": pa.array(np.concatenate([k for k, _ in found]).view(np.int64)), "doc_id": pa.array(np.concatenate([d for _, d in found]))})


def _pack(shared, crowded, crowds: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces whose minimiser several documents may have, crowded ones or the others."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_key = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for row, w in _blocks(batch["text"]):
                p = _pieces(w)
                wanted = np.flatnonzero(shared.value.has(p.key) & (crowded.value.has(p.key) == crowds))
                first, last = p.first[wanted], p.last[wanted]
                text = w.text[first]
                begin = (np.cumsum(w.counts) - w.counts)[text]
                yield pa.record_batch({
                    "key": pa.array(p.key[wanted].view(np.int64)), "doc_id": pa.array(doc[row + text]), "text_key": pa.array(text_key[row + text]),
                    "start": pa.array(first - begin), "words": slices(w.data, w.start[first], w.end[last + WINDOW - 1]).cast(pa.string())})

    return pack


def _windows(pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece and place in its document of every window."""
    hashes, of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, w in _blocks(pieces["words"]):
        h, text = runs(w, WINDOW)
        hashes.append(h)
        of.append(text + row)
    piece = np.concatenate(of)
    place = np.arange(len(piece)) - np.searchsorted(piece, piece) + pieces["start"].to_numpy()[piece]
    return np.concatenate(hashes), piece, place


def _ranges(pieces: pa.RecordBatch, piece: np.ndarray, place: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    """Words that repeated windows cover, as ranges."""
    piece, place = piece[repeated], place[repeated]
    new = np.ones(len(piece) + 1, bool)
    new[1:-1] = (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)
    at = np.flatnonzero(new)
    of = pa.array(piece[at[:-1]])
    return pa.record_batch({"doc_id": pieces["doc_id"].take(of), "text_key": pieces["text_key"].take(of), "first": pa.array(place[at[:-1]]), "last": pa.array(place[at[1:] - 1] + WINDOW)})


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows among pieces sorted by minimiser; holds one minimiser and one batch at a time."""
    def repeated(pieces: pa.RecordBatch) -> pa.RecordBatch:
        hashes, piece, place = _windows(pieces)
        doc = pieces["doc_id"].to_numpy()[piece]
        order = np.lexsort((doc, hashes))
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]
        earliest = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.zeros(len(order), bool)
        later[order] = doc[order] > earliest
        return _ranges(pieces, piece, place, later)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        key = batch["key"].to_numpy()
        edge = int(np.searchsorted(key, key[-1]))
        if edge or (held and held[-1]["key"][0].as_py() != key[0]):
            yield repeated(pa.Table.from_batches([*held, batch.slice(0, edge)]).combine_chunks().to_batches()[0])
            held = []
        held.append(batch.slice(edge))
    if held:
        yield repeated(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each batch, with their least and greatest document."""
    for batch in batches:
        hashes, piece, _ = _windows(batch)
        if len(hashes):
            doc = batch["doc_id"].to_numpy()[piece]
            order = np.lexsort((doc, hashes))
            start = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
            end = np.append(start[1:], len(order)) - 1
            yield pa.record_batch({"key": batch["key"].take(pa.array(piece[order[start]])), "seen": pa.array(hashes[order[start]].view(np.int64)), "least": pa.array(doc[order[start]]), "most": pa.array(doc[order[end]])})


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the windows of pieces that ``known`` lists with an earlier document."""
    for batch in batches:
        known = pc.list_flatten(batch["known"])
        seen, first = np.unique(known.field("seen").to_numpy().view(np.uint64), return_index=True)
        least = known.field("least").to_numpy()[first]
        hashes, piece, place = _windows(batch)
        if len(seen) and len(hashes):
            at = np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)
            yield _ranges(batch, piece, place, (seen[at] == hashes) & (batch["doc_id"].to_numpy()[piece] > least[at]))


def _crowded_ranges(pieces: DataFrame) -> DataFrame:
    """Repeated windows of minimisers that too many pieces share for one task.

    Windows are first counted on their own, adding up within tasks; only
    repeated ones come back to the pieces, in lists.
    """
    seen = pieces.mapInArrow(_apart, "key long, seen long, least long, most long").groupBy("key", "seen").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    seen = materialize(seen.where("least < most").select("key", "seen", "least"), "repeated-windows")
    lists = seen.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / LIST).alias("lists"))
    known = seen.join(lists, "key").groupBy("key", F.pmod("seen", "lists").alias("list")).agg(F.collect_list(F.struct("seen", "least")).alias("known"))
    return pieces.join(known.drop("list"), "key").mapInArrow(_look_up, RANGE)


def repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``ranges`` of words that an earlier document has too.

    A range (``first``, ``last``: from 0, ``last`` exclusive) is covered by
    windows of ``WINDOW`` words that also occur in a document with a smaller
    ``doc_id``, a whole number.  Words are runs of characters other than white
    space, compared exactly.  Ranges of a document may overlap.

    Texts that are null or shorter than a window, rows without an id, and rows
    that only repeat within the same id give nothing.  An empty table gives an
    empty result, and further columns play no part.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    keys = texts.select("doc_id", "text").mapInArrow(_keys, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count(F.lit(1)).alias("pieces"))
    keys = materialize(keys.where("least < most").select("key", "pieces"), "shared-minimisers")
    shared = spark.sparkContext.broadcast(Marks(keys))
    crowds = Marks(keys.where(F.col("pieces") > crowd))
    crowded = spark.sparkContext.broadcast(crowds)
    pieces = texts.mapInArrow(_pack(shared, crowded, False), PIECE).repartition("key").sortWithinPartitions("key")
    found = pieces.mapInArrow(_sort, RANGE)
    if crowds.any():
        found = found.union(_crowded_ranges(materialize(texts.mapInArrow(_pack(shared, crowded, True), PIECE), "crowded-pieces")))
    return found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the words outside of all ranges, joined by spaces."""
    for batch in batches:
        ranges = pc.list_flatten(batch["_ranges"])
        of = pc.list_parent_indices(batch["_ranges"]).to_numpy()
        first, last = ranges.field("first").to_numpy(), ranges.field("last").to_numpy()
        kept, words, removed = [], [], []
        for row, w in _blocks(batch["text"]):
            begin = np.cumsum(w.counts) - w.counts
            a, b = np.searchsorted(of, [row, row + len(w.counts)])
            depth = np.zeros(len(w.hashes) + 1, np.int64)
            np.add.at(depth, begin[of[a:b] - row] + first[a:b], 1)
            np.add.at(depth, begin[of[a:b] - row] + last[a:b], -1)
            stay = np.cumsum(depth[:-1]) == 0
            n = np.bincount(w.text[stay], minlength=len(w.counts))
            spelt = slices(w.data, w.start[stay], w.end[stay])
            offsets = pa.array(np.append(0, np.cumsum(n)).astype(np.int64))
            kept.append(pc.binary_join(pa.LargeListArray.from_arrays(offsets, spelt), pa.scalar(" ", pa.large_string())).cast(pa.string()))
            words.append(w.counts)
            removed.append(w.counts - n)
        if kept:
            out = {"_words": pa.array(np.concatenate(words)), "_removed": pa.array(np.concatenate(removed)), "_kept": pa.concat_arrays(kept)}
            yield pa.record_batch({"_row": batch["_row"]} | out)


def cut_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``n_removed`` and ``kept``: the text without repeated passages.

    The words that stay are joined by one space; see
    :func:`repeated_passages` for what goes.  A null text counts as empty.  The
    other columns are fields of ``row``, so their names never clash.
    """
    found = repeated_passages(docs, crowd).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), F.col("ranges").alias("_ranges"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"), "text")
    joined = rows.join(found, (F.col("_row.doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_text_key")), "left")
    joined = joined.select("_row", "text", F.coalesce("_ranges", F.array().cast("array<struct<first:bigint,last:bigint>>")).alias("_ranges"))
    kind = joined.schema["_row"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"_row {kind}, _words long, _removed long, _kept string").toDF("row", "n_words", "n_removed", "kept")


def dedup_passages(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cut_repeated_passages` of all ``documents``, told by ``doc_id``, ``n_words``, ``n_removed`` and the hash of what stays."""
    cut = cut_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
