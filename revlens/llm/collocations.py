"""Phrases of two to five words that occur more often than their parts let expect, per language.

Phrases are counted length by length.  A phrase can only be frequent if the
phrase without its last and that without its first word are, so each pass over
the texts looks at pairs of frequent shorter phrases.  The most frequent of
these have ranks: a pair of ranks is a cell of a large table, cut into tiles.
A tile that many pairs fall into is counted at once by position, the others by
sorting the cells that occur.  Pairs without ranks are counted by hash.  What
proves frequent gets ranks of its own for the next length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.marks import Marks
from revlens.llm.words import _BASE, HashIndex, Words, mix, slices, split_words, text_bytes, whole_texts
from revlens.session import materialize
from revlens.sources.tables import read_table

MIN_COUNT = 100
LONGEST = 5  # words of a phrase
TOP = 2000  # phrases returned per language
RANKS = 1 << 16  # phrases of one length that make up at least this part of all words have a rank, so there are no more of them
TILE = 1 << 10  # ranks along each side of a tile
DENSE = TILE * TILE // 16  # pairs from which a tile is counted by position
HELD = 1 << 21  # pairs, or distinct phrases, that a task gathers before it counts them or hands them on

COUNTS = "lang string, phrase string, n long"

# A-Z lowered; ends of pieces become line feeds, white space between words becomes a space.
_TEXT = np.arange(256, dtype=np.uint8)
_TEXT[65:91] += 32
_TEXT[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 10
_TEXT[9] = 32


def _salt(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _keys(hashes: np.ndarray, salt: np.ndarray, length: int) -> np.ndarray:
    """A key for the ``length`` words from each place on; ``salt`` tells languages apart."""
    n = max(0, len(hashes) - length + 1)
    total = salt[:n].copy()
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)


def _phrase_keys(langs: list[str], phrases: pa.Array, length: int) -> np.ndarray:
    """The keys of whole phrases."""
    salts = {lang: _salt(lang) for lang in set(langs)}
    w = split_words(*text_bytes(phrases))
    salt = np.repeat(np.array([salts[lang] for lang in langs], np.uint64), length)
    return _keys(w.hashes, salt, length)[::length]


@dataclass
class Frequent:
    """What tasks know of the frequent phrases of one length."""

    length: int
    langs: list[str]  # of the ranked phrases, most frequent first
    phrases: list[str]
    marks: Marks  # of all frequent phrases; a wrong mark costs time, not correctness

    def index(self) -> HashIndex:
        return HashIndex(_phrase_keys(self.langs, pa.array(self.phrases, pa.string()), self.length) if self.phrases else np.zeros(0, np.uint64))


class Tiles:
    """Counts pairs of ranks."""

    def __init__(self) -> None:
        self.pairs: list[np.ndarray] = []
        self.waiting = 0
        self.cells = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        side = RANKS // TILE
        self.pairs.append((((left // TILE) * side + right // TILE) * TILE + left % TILE) * TILE + right % TILE)
        self.waiting += len(left)
        if self.waiting >= HELD:
            self.count()

    def count(self) -> None:
        if not self.waiting:
            return
        pairs = np.concatenate(self.pairs)
        tile = pairs // (TILE * TILE)
        size = np.bincount(tile)
        cells, counts = [self.cells], [self.counts]
        for t in np.flatnonzero(size >= DENSE):
            n = np.bincount(pairs[tile == t] - t * TILE * TILE, minlength=TILE * TILE)
            hit = np.flatnonzero(n)
            cells.append(hit + t * TILE * TILE)
            counts.append(n[hit])
        few, n = np.unique(pairs[size[tile] < DENSE], return_counts=True)
        self.cells, self.counts = _add_up(np.concatenate([*cells, few]), np.concatenate([*counts, n]))
        self.pairs, self.waiting = [], 0

    def take(self, shorter: Frequent) -> Iterator[pa.RecordBatch]:
        """The counts so far, spelt out; they start anew."""
        self.count()
        tile, cell = np.divmod(self.cells, TILE * TILE)
        left = pa.array(tile // (RANKS // TILE) * TILE + cell // TILE)
        right = pa.array(tile % (RANKS // TILE) * TILE + cell % TILE)
        last = pa.array([p[p.rfind(" ") + 1:] for p in shorter.phrases], pa.string())
        phrase = pc.binary_join_element_wise(pa.array(shorter.phrases, pa.string()).take(left), last.take(right), " ")
        yield pa.record_batch({"lang": pa.array(shorter.langs, pa.string()).take(left), "phrase": phrase, "n": pa.array(self.counts)})
        self.cells, self.counts = self.cells[:0], self.counts[:0]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[start], np.add.reduceat(counts[order], start) if len(keys) else counts


class Spelt:
    """Counts phrases without ranks, by key."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.langs: list[np.ndarray] = []
        self.phrases: list[pa.Array] = []
        self.size = 0

    def add(self, w: Words, lang: np.ndarray, at: np.ndarray, keys: np.ndarray, length: int) -> None:
        """Count the phrases that begin at the words ``at``."""
        if not len(at):
            return
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        word = (at[first][:, None] + np.arange(length)).ravel()
        end = w.end[word] + (np.arange(len(word)) % length < length - 1)  # with the space that follows, but for the last word
        self.keys.append(found)
        self.counts.append(n)
        self.langs.append(lang[w.text[at[first]]])
        self.phrases.append(slices(w.data, w.start[word], end, length))
        self.size += len(found)

    def merge(self) -> None:
        keys = np.concatenate(self.keys)
        found, first = np.unique(keys, return_index=True)
        self.counts = [_add_up(keys, np.concatenate(self.counts))[1]]
        self.keys, self.langs = [found], [np.concatenate(self.langs)[first]]
        self.phrases = [pa.concat_arrays(self.phrases).take(pa.array(first))]
        self.size = len(found)

    def take(self, names: dict[str, int]) -> Iterator[pa.RecordBatch]:
        if self.size:
            self.merge()
            batch = pa.record_batch({"lang": pa.array(list(names), pa.string()).take(pa.array(self.langs[0])), "phrase": self.phrases[0].cast(pa.string()), "n": pa.array(self.counts[0])})
            self.clear()
            for i in range(0, len(batch), 100_000):
                yield batch.slice(i, 100_000)


def _count(length: int, known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count phrases of ``length`` words in whole texts; for single words also all words of a language, under a null phrase."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = known.value if known else None
        ranks = shorter.index() if shorter else None
        tiles, spelt = Tiles(), Spelt()
        names: dict[str, int] = {}
        total = np.zeros(0, np.int64)
        for batch in batches:
            lang = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.int64)
            salts = np.array([_salt(x) for x in names], np.uint64)
            total = np.append(total, np.zeros(len(names) - len(total), np.int64))
            data, bounds = text_bytes(batch["text"])
            for row, to in whole_texts(bounds):
                w = split_words(_TEXT[data[bounds[row]:bounds[to]]], bounds[row:to + 1] - bounds[row])
                of = lang[row:to]
                salt = salts[of[w.text]]
                if shorter is None:
                    total += np.bincount(of, weights=w.counts, minlength=len(names)).astype(np.int64)
                    spelt.add(w, of, np.arange(len(w.hashes)), _keys(w.hashes, salt, 1), 1)
                elif len(w.hashes) >= length:
                    piece = np.cumsum(w.data == 10)[w.start]
                    keys = _keys(w.hashes, salt, length - 1)
                    maybe = shorter.marks.has(keys)
                    n = len(w.hashes) - length + 1
                    at = np.flatnonzero(maybe[:n] & maybe[1:] & (piece[:n] == piece[length - 1:]) & (w.text[:n] == w.text[length - 1:]))
                    left, right = ranks.find(keys[at]), ranks.find(keys[at + 1])
                    ranked = (left >= 0) & (right >= 0)
                    tiles.add(left[ranked], right[ranked])
                    at = at[~ranked]
                    spelt.add(w, of, at, mix(keys[at] * np.uint64(_BASE) + keys[at + 1]), length)
                if spelt.size > HELD:
                    spelt.merge()
                    if spelt.size > HELD // 2:
                        yield from spelt.take(names)
                if len(tiles.cells) > HELD:
                    yield from tiles.take(shorter)
        yield from spelt.take(names)
        if shorter:
            yield from tiles.take(shorter)
        else:
            yield pa.record_batch({"lang": pa.array(list(names), pa.string()), "phrase": pa.nulls(len(names), pa.string()), "n": pa.array(total)})

    return count


def _frequent(counts: DataFrame, length: int, words: int) -> Frequent:
    """What the next pass needs to know: at most ``RANKS`` phrases, and marks for all."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": pa.array(_phrase_keys(batch["lang"].to_pylist(), batch["phrase"], length).view(np.int64))})

    marks = Marks(counts.select("lang", "phrase").mapInArrow(keys, "key long"))
    ranked = counts.where(F.col("n") >= -(-words // RANKS)).collect()
    ranked.sort(key=lambda r: (-r["n"], r["lang"], r["phrase"]))
    return Frequent(length, [r["lang"] for r in ranked], [r["phrase"] for r in ranked], marks)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``LONGEST`` words that occurs ``min_count`` times in its language (``lang``, ``phrase``, ``size``, ``n``), and the words of each language (``lang``, ``n``)."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    total, found, known = None, [], None
    for length in range(1, LONGEST + 1):
        counts = texts.mapInArrow(_count(length, known), COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        counts = materialize(counts.where((F.col("n") >= min_count) | F.col("phrase").isNull()), f"phrases-{length}")
        if length == 1:
            total = counts.where("phrase IS NULL").select("lang", "n")
            words = total.agg(F.sum("n")).first()[0] or 0
            counts = counts.where("phrase IS NOT NULL")
        found.append(counts.select("lang", "phrase", F.lit(length).alias("size"), "n"))
        if length < LONGEST:
            known = spark.sparkContext.broadcast(_frequent(counts, length, words))
    every = found[0]
    for counts in found[1:]:
        every = every.union(counts)
    return every, total


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lowered (A-Z), cut into pieces at ``. , ; : ! ?`` and line ends,
    and into words at spaces and tabs.  A phrase of 2 to ``LONGEST`` words that
    occurs ``a`` >= ``min_count`` times is cut in two where
    floor(1000 * a * n / (l * r)) is lowest: ``l`` and ``r`` count its parts,
    ``n`` all words of the language.  That is its score.  A phrase that never
    occurs outside a longer one is left out.

    Null texts hold no words, a null language reads as ``und``, repeated rows
    count each time, equal scores go by ``a`` and then by the phrase's bytes,
    an empty table gives an empty result, and further columns play no part.
    """
    counts, total = phrase_counts(docs, min_count)
    phrases = counts.where("size > 1")
    words = F.split("phrase", " ")
    longer = phrases.where("size > 2").select("lang", "n", F.explode(F.array(
        F.array_join(F.slice(words, 1, F.col("size") - 1), " "), F.array_join(F.slice(words, 2, F.col("size") - 1), " "))).alias("phrase"))
    within = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = phrases.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"), F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(total, "lang")
    score = F.expr("(1000 * CAST(a AS DECIMAL(18,0)) * CAST(n AS DECIMAL(17,0))) DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    rows = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return rows.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """:func:`collocations` of all ``documents``."""
    return collocations(read_table(spark, root, "documents"))
