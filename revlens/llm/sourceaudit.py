"""How far the word use of a language's sources differs, and which words set each source apart.

Every task folds whole documents into stripes: per language and term, the
number of documents that hold it and its occurrences per source.  Stripes of
equal terms are then sorted together and added up, and each finished stripe
gives its share of all divergences at once.  No count is ever kept per pair of
sources and term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.words import Words, slices, split_words, text_bytes, whole_texts
from revlens.session import materialize
from revlens.sources.tables import read_table

MIN_DOCS = 30  # documents of a language that must hold a term
TOP = 50  # terms listed per source
SCALE = 1_000_000_000  # shares are whole numbers of billionths
SMOOTHING = 5  # added to each count
HELD = 1 << 20  # counts a task gathers before it hands them on
CELLS = 1 << 20  # of the term by source tables that are worked on at a time

STRIPE = "lang string, term string, docs long, sources array<string>, counts array<long>"
FOUND = "lang string, source string, part string, item string, value long"

# Letters of terms: A-Z lowered, a-z and every byte of a character beyond ASCII; the rest parts them.
_TERMS = np.full(256, 32, np.uint8)
_TERMS[128:] = np.arange(128, 256)
_TERMS[97:123] = _TERMS[65:91] = np.arange(97, 123)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


class Stripes:
    """The counts of one task, by term and (language, source) group."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.clear()

    def clear(self) -> None:
        self.terms: list[np.ndarray] = []
        self.spelt: list[pa.Array] = []
        self.counts: list[np.ndarray] = []  # columns: term hash, group, documents, occurrences
        self.size = 0

    def add(self, w: Words, group: np.ndarray) -> None:
        """Count the terms of whole texts, whose groups ``group`` names."""
        if not len(w.hashes):
            return
        terms, first, at = np.unique(w.hashes, return_index=True, return_inverse=True)
        texts = len(w.counts)
        held, n = np.unique(at * texts + w.text, return_counts=True)
        key = held // texts * len(self.groups) + group[held % texts]
        order = np.argsort(key, kind="stable")
        start = _starts(key[order])
        key = key[order][start]
        self.terms.append(terms)
        self.spelt.append(slices(w.data, w.start[first], w.end[first]))
        self.counts.append(np.stack([terms[key // len(self.groups)].view(np.int64), key % len(self.groups), np.diff(start, append=len(order)), np.add.reduceat(n[order], start)]))
        self.size += len(key)

    def merge(self) -> None:
        """Add up what several blocks counted."""
        terms, first = np.unique(np.concatenate(self.terms), return_index=True)
        self.terms, self.spelt = [terms], [pa.concat_arrays(self.spelt).take(pa.array(first))]
        counts = np.concatenate(self.counts, axis=1)
        counts = counts[:, np.lexsort(counts[:2])]
        start = _starts(counts[0], counts[1])
        self.counts = [np.concatenate([counts[:2, start], np.add.reduceat(counts[2:], start, axis=1)])]
        self.size = len(start)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row per language and term; the task's counts start anew."""
        if not self.size:
            return
        self.merge()
        names = list(self.groups)
        langs = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in names))}
        lang_of = np.array([langs[lang] for lang, _ in names])
        (term, group, docs, n), = self.counts
        order = np.lexsort((group, lang_of[group], term))
        term, group, docs, n = term[order], group[order], docs[order], n[order]
        start = _starts(term, lang_of[group])
        offsets = pa.array(np.append(start, len(term)).astype(np.int32))
        batch = pa.record_batch({
            "lang": pa.array(list(langs), pa.string()).take(pa.array(lang_of[group[start]])),
            "term": self.spelt[0].take(pa.array(np.searchsorted(self.terms[0], term[start].view(np.uint64)))).cast(pa.string()),
            "docs": pa.array(np.add.reduceat(docs, start)),
            "sources": pa.ListArray.from_arrays(offsets, pa.array([s for _, s in names], pa.string()).take(pa.array(group))),
            "counts": pa.ListArray.from_arrays(offsets, pa.array(n))})
        self.clear()
        for i in range(0, len(batch), 50_000):
            yield batch.slice(i, 50_000)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to stripes."""
    found = Stripes()
    for batch in batches:
        pairs = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist()))
        group = np.array([found.groups.setdefault(p, len(found.groups)) for p in pairs], np.int64)
        data, bounds = text_bytes(batch["text"])
        for row, to in whole_texts(bounds):
            found.add(split_words(_TERMS[data[bounds[row]:bounds[to]]], bounds[row:to + 1] - bounds[row]), group[row:to])
            if found.size > HELD:
                found.merge()
                if found.size > HELD // 2:
                    yield from found.rows()
    yield from found.rows()


def _combine(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add up neighbouring stripes of the same term."""
    differs = lambda name: pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
    new = np.append(True, differs("lang") | differs("term"))
    start, of = np.flatnonzero(new), np.cumsum(new) - 1
    sources = pc.list_flatten(batch["sources"]).dictionary_encode()
    code = sources.indices.to_numpy().astype(np.int64)
    key = of[pc.list_parent_indices(batch["sources"]).to_numpy()] * len(sources.dictionary) + code
    order = np.argsort(key, kind="stable")
    first = _starts(key[order])
    counts = np.add.reduceat(pc.list_flatten(batch["counts"]).to_numpy()[order], first)
    key = key[order][first]
    offsets = pa.array(np.searchsorted(key, np.arange(len(start) + 1) * len(sources.dictionary)).astype(np.int32))
    at = pa.array(start)
    return pa.record_batch({
        "lang": batch["lang"].take(at), "term": batch["term"].take(at), "docs": pa.array(np.add.reduceat(batch["docs"].to_numpy(), start)),
        "sources": pa.ListArray.from_arrays(offsets, sources.dictionary.take(pa.array(key % len(sources.dictionary)))),
        "counts": pa.ListArray.from_arrays(offsets, pa.array(counts))})


def _merge(min_docs: int):
    """Stripes sorted by term to one stripe for each term in at least ``min_docs`` documents; holds one batch at a time."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch.cast(last.schema)]).combine_chunks().to_batches()[0]
            batch = _combine(batch)
            last = batch.slice(len(batch) - 1)
            done = batch.slice(0, len(batch) - 1)
            yield done.filter(pc.greater_equal(done["docs"], min_docs))
        if last is not None:
            yield last.filter(pc.greater_equal(last["docs"], min_docs))

    return merge


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the kept terms per language and source, added up batch by batch."""
    for batch in batches:
        table = pa.table({"lang": batch["lang"].take(pc.list_parent_indices(batch["sources"])), "source": pc.list_flatten(batch["sources"]), "n": pc.list_flatten(batch["counts"])})
        yield from table.group_by(["lang", "source"]).aggregate([("n", "sum")]).select(["lang", "source", "n_sum"]).rename_columns(["lang", "source", "n"]).combine_chunks().to_batches()


def share(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), by long division in steps that fit 64 bits."""
    whole = np.asarray(total, np.int64) + SMOOTHING * terms
    out, left = np.divmod(count + SMOOTHING, whole)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def _diverge(groups: dict[str, tuple[list[str], np.ndarray, int]]):
    """Finished stripes to each task's part of all divergences, and its foremost terms of each source."""
    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                names, totals, size = groups[lang]
                rows = batch.filter(pc.equal(batch["lang"], lang))
                sums = apart.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                step = max(1, CELLS // len(names))
                for part in (rows.slice(i, step) for i in range(0, len(rows), step)):
                    counts = np.zeros((len(part), len(names)), np.int64)
                    source = pc.index_in(pc.list_flatten(part["sources"]), pa.array(names, pa.string())).to_numpy()
                    counts[pc.list_parent_indices(part["sources"]).to_numpy(), source] = pc.list_flatten(part["counts"]).to_numpy()
                    p = share(counts, totals, size)
                    above = p - share(counts.sum(axis=1), int(totals.sum()), size)[:, None]
                    for i, name in enumerate(names):
                        sums[i] += np.abs(p - p[:, i:i + 1]).sum(axis=0)
                        at = np.flatnonzero((counts[:, i] > 0) & (above[:, i] > 0))
                        if len(at) > TOP:  # ties with the last place stay
                            at = at[above[at, i] >= np.partition(above[at, i], -TOP)[-TOP]]
                        yield _rows(lang, name, "term", part["term"].take(pa.array(at)), above[at, i])
        for lang, sums in apart.items():
            names = groups[lang][0]
            for i, name in enumerate(names):
                other = np.delete(np.arange(len(names)), i)
                yield _rows(lang, name, "pair", pa.array(names, pa.string()).take(pa.array(other)), sums[i, other])

    return diverge


def _rows(lang: str, source: str, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    fixed = {k: pa.array([v] * len(item), pa.string()) for k, v in (("lang", lang), ("source", source), ("part", part))}
    return pa.record_batch(fixed | {"item": item, "value": pa.array(value, pa.int64())})


def divergences(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: the largest differences first.

    Part ``pair`` holds every other source of the language and the sum, over
    the language's kept terms, of the differences between both sources'
    shares; part ``term`` the up to ``TOP`` terms whose share in the source
    exceeds that in the whole language most.  Terms are runs of letters, A-Z
    lowered; those in fewer than ``min_docs`` documents of the language don't
    count.  Shares are smoothed and in billionths.

    Null text, language or source reads as an empty one.  Sources without
    terms take part with empty counts, repeated rows count each time, an empty
    table gives an empty result, and further columns play no part.  The
    language and source names, fewer than the rows of the result, pass through
    the driver.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = docs.mapInArrow(_fold, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = materialize(stripes.mapInArrow(_merge(min_docs), STRIPE), "term-stripes")
    totals = kept.mapInArrow(_totals, "lang string, source string, n long").groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    named = docs.groupBy("lang", "source").agg(F.lit(0).alias("n")).select("lang", "source", "n").union(totals).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    by_lang: dict[str, list] = {}
    for r in named.orderBy("lang", "source").collect():
        by_lang.setdefault(r["lang"], []).append((r["source"], r["n"]))
    groups = {lang: ([s for s, _ in rows], np.array([n for _, n in rows], np.int64), sizes.get(lang, 0)) for lang, rows in by_lang.items()}

    def every_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, source in zip(batch["lang"].to_pylist(), batch["source"].to_pylist()):
                others = pa.array([s for s in groups[lang][0] if s != source], pa.string())
                yield _rows(lang, source, "pair", others, np.zeros(len(others), np.int64))

    found = kept.mapInArrow(_diverge(groups), FOUND).union(named.select("lang", "source").mapInArrow(every_pair, FOUND))
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """:func:`divergences` of all ``documents``."""
    return divergences(read_table(spark, root, "documents"))
