"""Line deduplication across documents, exact and within one word.

Lines are near duplicates when one edit turns one into the other: a word
changed, added or left out.  Deleting each word of a line in turn gives its
deletion neighbourhood; two lines within one edit share a variant, so equal
variant hashes find them.  The earliest line of the corpus stays.

Two lines within one edit also agree in their first or in their last half.
So only lines that share a half with another line need their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import _BASE, _INVERSE, _powers, mix, slices, split_words, text_bytes, whole_texts
from revlens.session import materialize
from revlens.sources.tables import read_table

MIN_WORDS = 5  # shorter lines are left alone: one edit changes too much of them

_FIRST, _LAST = np.uint64(0x51), np.uint64(0x52)


class Lines:
    """The lines of consecutive texts with at least ``MIN_WORDS`` words, and hashes of any run of a line's words."""

    def __init__(self, column: pa.Array):
        data, bounds = text_bytes(column)
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.unique(np.concatenate([bounds, breaks]))
        if len(starts) < 2:
            starts = np.array([0, 0])
        w = split_words(data, starts)
        text = np.searchsorted(bounds, starts[:-1], side="right") - 1
        number = np.arange(len(text)) - np.searchsorted(starts[:-1], bounds[text])
        long = w.counts >= MIN_WORDS
        ends = np.cumsum(w.counts)
        self.text, self.number, self.size = text[long], number[long], w.counts[long]
        self.first = (ends - w.counts)[long]
        self.start, self.end = starts[:-1][long], starts[1:][long]
        self.data = data
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hashes * _powers(_BASE, len(w.hashes)), dtype=np.uint64)])
        self.back = _powers(_INVERSE, len(w.hashes) + 1)

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of the words from a to b (exclusive), the same wherever the run stands."""
        return (self.sums[b] - self.sums[a]) * self.back[a]

    def whole(self) -> np.ndarray:
        return mix(self.run(self.first, self.first + self.size))

    def halves(self) -> np.ndarray:
        """Four keys per line: its first and last half among lines of up to its length, and of up to one word more."""
        keys = []
        for size in (self.size, self.size + 1):
            half = size // 2
            end = self.first + self.size
            for side, h in ((_FIRST, self.run(self.first, self.first + half)), (_LAST, self.run(end - (size - half), end))):
                keys.append(mix(h * np.uint64(31) + size.astype(np.uint64) * np.uint64(256) + side))
        return np.stack(keys, axis=1)

    def variants(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, place and hash of each of the ``lines`` without its first, second, ... word, and of the whole line as place -1."""
        size, first = self.size[lines], self.first[lines]
        of = np.repeat(np.arange(len(lines)), size)
        place = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        at, end = first[of] + place, (first + size)[of]
        steps = _powers(_BASE, int(size.max(initial=0)) + 1)
        cut = mix(self.run(first[of], at) + self.run(at + 1, end) * steps[place])
        whole = mix(self.run(first, first + size))
        return np.append(lines[of], lines), np.append(place, np.full(len(lines), -1)), np.append(cut, whole)


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether changing, adding or leaving out one word at most turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _line_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """Runs of whole texts, and their lines."""
    for batch in batches:
        for row, to in whole_texts(text_bytes(batch["text"])[1]):
            part = batch.slice(row, to - row)
            yield part, Lines(part["text"])


def _scan(texts: DataFrame) -> DataFrame:
    """Every long line: its document ``row``, ``number``, ``line`` hash and half keys."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _line_blocks(batches):
            halves = found.halves().view(np.int64) if len(found.text) else np.zeros((0, 4), np.int64)
            yield pa.record_batch({
                "doc_id": part["doc_id"].take(pa.array(found.text)), "text_key": part["text_key"].take(pa.array(found.text)), "number": pa.array(found.number),
                "line": pa.array(found.whole().view(np.int64)), "halves": pa.FixedSizeListArray.from_arrays(pa.array(halves.reshape(-1)), 4).cast(pa.list_(pa.int64()))})

    return texts.mapInArrow(lines, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, number long, line long, halves array<long>")


def _expand(texts: DataFrame) -> DataFrame:
    """Variants of the lines whose numbers a text lists in ``numbers``; the variant of the whole line has place -1."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _line_blocks(batches):
            numbers = pc.list_flatten(part["numbers"]).to_numpy().astype(np.int64)
            most = int(max(numbers.max(initial=0), found.number.max(initial=0))) + 1
            wanted = pc.list_parent_indices(part["numbers"]).to_numpy() * most + numbers
            line, place, keys = found.variants(np.flatnonzero(np.isin(found.text * most + found.number, wanted)))
            spelt = pa.array(np.where(place < 0, np.cumsum(place < 0) - 1, 0), mask=place >= 0)
            whole = line[place < 0]
            words = slices(found.data, found.start[whole], found.end[whole]).cast(pa.string()).take(spelt)
            yield pa.record_batch({"line": pa.array(found.whole().view(np.int64)[line]), "variant": pa.array(keys.view(np.int64)), "place": pa.array(place), "words": words})

    return texts.mapInArrow(expand, "line long, variant long, place long, words string")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop: ``doc_id``, ``text_key`` (hash of the text) and ``number``, the line's place in it from 0.

    A line goes if an earlier line of the corpus has the same words or is
    within one edit, in the order of document id and line number.  Lines with
    fewer than five words stay.  Case of A-Z and white space do not count.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    lines = materialize(_scan(texts), "lines")
    place = F.struct("doc_id", "text_key", "number")
    distinct = materialize(lines.groupBy("line").agg(F.min(place).alias("first"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("copies")), "distinct-lines")
    halves = distinct.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least != most").select("half")
    near = halves.join(shared, "half", "left_semi").select("line").distinct()
    near = distinct.select("line", "first").join(near, "line", "left_semi")
    numbers = near.groupBy(F.col("first.text_key").alias("text_key")).agg(F.collect_set("first.number").alias("numbers"))
    once = texts.select("text", "text_key").join(numbers, "text_key").dropDuplicates(["text_key"])
    variants = materialize(_expand(once).join(distinct.select("line", "first"), "line"), "line-variants")
    me = F.struct("first", "line")
    # The earliest line for each variant: left by deleting the same place, by deleting any place, or being the variant itself.
    same = variants.where("place >= 0").groupBy("variant", "place").agg(F.min(me).alias("earlier"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    cut, full = (variants.where(c).groupBy("variant").agg(F.min(me).alias("earlier")) for c in ("place >= 0", "place < 0"))
    pairs = variants.where("place >= 0").join(same, ["variant", "place"]).select("line", "first", "earlier").union(
        variants.where("place < 0").join(cut, "variant").select("line", "first", "earlier")).union(
        variants.where("place >= 0").join(full, "variant").select("line", "first", "earlier"))
    pairs = pairs.where(F.col("earlier.first") < F.col("first")).select("line", F.col("earlier.line").alias("other")).distinct()
    spelt = variants.where("place < 0").select("line", F.split(F.trim(F.regexp_replace(F.translate("words", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+", " ")), " ").alias("w"))
    met = pairs.join(spelt, "line").join(spelt.toDF("other", "v"), "other")
    # One edit: the words before and after the first difference agree.
    n, m = F.size("w"), F.size("v")
    same_start = F.coalesce(F.array_position(F.zip_with("w", "v", lambda a, b: ~a.eqNullSafe(b)), True) - 1, F.least(n, m)).cast("int")
    same_start = F.when(F.array_contains(F.zip_with("w", "v", lambda a, b: ~a.eqNullSafe(b)), True), same_start).otherwise(F.least(n, m))
    rest = lambda c, size, other: F.slice(c, same_start + 1 + F.when(size >= other, 1).otherwise(0), F.greatest(size, F.lit(1)))
    alike = materialize(met.where((F.abs(n - m) <= 1) & (rest("w", n, m) == rest("v", m, n))).select("line").distinct(), "near-lines")
    gone = distinct.join(alike.withColumn("near", F.lit(True)), "line", "left").where("near OR copies > 1").select("line", "first", F.coalesce("near", F.lit(False)).alias("near"))
    return lines.join(gone, "line").where(F.col("near") | (place != F.col("first"))).select("doc_id", "text_key", "number")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from each text; line breaks around them go too."""
    gone = repeated_lines(docs).groupBy("doc_id", "text_key").agg(F.collect_set("number").alias("_gone"))
    gone = gone.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_key", "_text_key")
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_key")), "left")
    kept = F.array_join(F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.when(~F.array_contains("_gone", i.cast("long")), x)), lambda x: x.isNotNull()), "\n")
    return joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)


def find_repeated_lines(spark, root: str) -> DataFrame:
    """Per document, the lines that repeat earlier ones: ``doc_id``, ``n_repeated``, ``lines``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("number")).alias("lines"))
    told = docs.select("doc_id").distinct().join(found, "doc_id", "left")
    return told.select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_repeated"), F.coalesce("lines", F.array().cast("array<bigint>")).alias("lines"))
