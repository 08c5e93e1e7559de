"""Benchmark passages in a corpus, found by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies counted
over the whole corpus.  The passages are dealt into groups of bounded size,
and randomised SVDs, run in parallel, give each group its latent space.  Every
window of every document that holds enough of a group's rarest words is placed
in the group's space, and passages with a high cosine are its candidates.  So
how well a passage is found does not depend on how many others there are.  A candidate is confirmed by the longest common subsequence of
words: long enough for a copy, or, for a paraphrase, fairly long and holding
the passage's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.words import HashIndex, Words, blocks, letters_only, split_words, text_bytes
from revlens.session import materialize
from revlens.sources.tables import read_table

WINDOW = 64  # words; windows start every half window
GROUP = 256  # passages that share a latent space, which has as many dimensions
ITEMS_AT_ONCE = 10_000  # benchmark passages searched in one pass over the corpus
SIGNALS = 8  # the rarest words of each passage
SHARED = 3  # of these a window must hold
COSINE = 0.4
COPIED, PARAPHRASED = 0.8, 0.6  # share of a passage's words found in order
ANSWER_WORDS = 3


def window_counts(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many half windows of the corpus each term occurs, and how many there are."""
    index = docs.sparkSession.sparkContext.broadcast(HashIndex(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, windows = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for _, w in blocks(batch["text"], letters=True):
                window, n, _ = _half_windows(w)
                at = index.value.find(w.hashes)
                pairs = np.unique(window[at >= 0] * len(terms) + at[at >= 0])
                found += np.bincount(pairs % len(terms), minlength=len(terms))
                windows += n
        yield pa.record_batch({"term": pa.array(np.append(np.flatnonzero(found), -1)), "n": pa.array(np.append(found[found > 0], windows))})

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # one row per term
    term, n = sums["term"].to_numpy(), sums["n"].to_numpy()
    out = np.zeros(len(terms), np.int64)
    out[term[term >= 0]] = n[term >= 0]
    return out, int(n[term < 0].sum())


def _half_windows(w: Words) -> tuple[np.ndarray, int, np.ndarray]:
    """The half window of each word, how many there are, and the first of each text, with the end last."""
    half = WINDOW // 2
    per_text = -(-w.counts // half)
    first = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(len(w.text)) - (np.cumsum(w.counts) - w.counts)[w.text]
    return first[w.text] + place // half, int(first[-1]), first


def latent_space(rows: np.ndarray, rounds: int = 2) -> np.ndarray:
    """The right singular vectors of ``rows``, as many as there are rows at most, by a randomised SVD."""
    n, terms = rows.shape
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((terms, min(n + 16, terms))))[0]
    for _ in range(rounds + 1):
        basis, values, _ = np.linalg.svd(rows.T @ (rows @ basis), full_matrices=False)
    return basis[:, values > 1e-9 * max(values.max(initial=0), 1e-300)][:, :n]


@dataclass
class Group:
    """Passages with a latent space of their own."""

    items: np.ndarray  # places of the pieces in the benchmark
    place: np.ndarray  # of each term of the benchmark among the group's terms, or -1
    idf: np.ndarray
    signal: np.ndarray  # whether a term is among the rarest of a passage
    space: np.ndarray  # terms x dimensions
    latent: np.ndarray  # passages x dimensions, unit length

    def near(self, window: np.ndarray, term: np.ndarray, n: int, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows and passages that are close, from each window's distinct terms: window, passage, cosine."""
        term = self.place[term]
        window, term = window[term >= 0], term[term >= 0]
        rich = np.bincount(window, weights=self.signal[term], minlength=n) > shared - 1
        window, term = window[rich[window]], term[rich[window]]
        kept, row = np.unique(window, return_inverse=True)
        vectors = np.zeros((len(kept), len(self.idf)), np.float32)
        vectors[row, term] = self.idf[term]
        latent = vectors @ self.space
        cosine = latent @ self.latent.T / np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None]
        i, item = np.nonzero(cosine >= COSINE)
        return kept[i], self.items[item], cosine[i, item]


def group_passages(spark: SparkSession, sparse: list[np.ndarray], idf: np.ndarray, rarest: list[np.ndarray]) -> list[Group]:
    """Deal passages, given by their terms, into groups, and find the latent space of each in a task of its own."""
    parts = np.array_split(np.arange(len(sparse)), -(-len(sparse) // GROUP))
    used = [np.unique(np.concatenate([sparse[i] for i in part])) for part in parts]
    unit = [idf[t] / np.linalg.norm(idf[t]) for t in sparse]

    def solve(table: pa.Table) -> pa.Table:
        rows = np.zeros((len(table), table["terms"][0].as_py()))
        for row, term, weight in zip(rows, table["term"].to_pylist(), table["weight"].to_pylist()):
            row[term] = weight
        return pa.table({"part": table["part"][:1], "space": pa.array([latent_space(rows).astype(np.float32).tobytes()], pa.binary())})

    frame = spark.createDataFrame(
        [(g, len(used[g]), np.searchsorted(used[g], sparse[i]).tolist(), unit[i].tolist()) for g, part in enumerate(parts) for i in part],
        "part int, terms int, term array<int>, weight array<double>")
    groups = []
    for r in frame.groupBy("part").applyInArrow(solve, "part int, space binary").toLocalIterator():
        items, terms = parts[r["part"]], used[r["part"]]
        place = np.full(len(idf), -1, np.int32)
        place[terms] = np.arange(len(terms))
        space = np.frombuffer(r["space"], np.float32).reshape(len(terms), -1)
        latent = np.stack([unit[i] @ space[place[sparse[i]]] for i in items])
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        signal = np.isin(terms, np.concatenate([rarest[i] for i in items]))
        groups.append(Group(items, place, idf[terms].astype(np.float32), signal, space, latent.astype(np.float32)))
    return groups


@dataclass
class Benchmark:
    """A block of benchmark passages, ready for searching."""

    items: list[int]
    words: list[np.ndarray]  # hashes of each passage's words
    piece_of: np.ndarray  # the passage of each piece
    answers: list[np.ndarray]
    index: HashIndex
    signal: np.ndarray  # whether a term is among the rarest of a passage
    shared: int
    groups: list[Group]

    def candidates(self, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows and passages that are close: text, first word, passage, cosine."""
        at = self.index.find(w.hashes)
        half, n, first = _half_windows(w)
        rare = np.flatnonzero((at >= 0) & self.signal[at])
        likely = np.bincount(half[rare], minlength=n + 1)
        likely = likely[:-1] + likely[1:] > self.shared - 1  # repeats count here, so no rich window is missed
        near = likely.copy()
        near[1:] |= likely[:-1]
        known = np.flatnonzero((at >= 0) & near[half])
        terms = len(self.signal)
        pairs = np.unique(np.concatenate([half[known], np.maximum(half[known] - 1, first[w.text[known]])]) * terms + np.tile(at[known], 2))
        if not len(pairs):
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0),)
        window, item, cosine = (np.concatenate(x) for x in zip(*(g.near(pairs // terms, pairs % terms, n, self.shared) for g in self.groups)))
        text = np.searchsorted(first, window, side="right") - 1
        return text, (window - first[text]) * (WINDOW // 2), self.piece_of[item], cosine

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, bool]:
        """The share of a passage's words that ``words`` holds in order, and whether its answer is there."""
        passage = self.words[item]
        row = np.zeros(len(words) + 1, np.int64)
        for h in passage:
            row[1:] = np.maximum(row[1:], np.where(words == h, row[:-1] + 1, 0))
            np.maximum.accumulate(row, out=row)
        answer = self.answers[item]
        runs = [words[i:len(words) - len(answer) + 1 + i] == a for i, a in enumerate(answer)] if len(words) >= len(answer) else []
        return row[-1] / max(len(passage), 1), bool(runs) and bool(np.logical_and.reduce(runs).any())


def _hashes(texts: list[str]) -> list[np.ndarray]:
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    w = split_words(letters_only(data), bounds)
    return np.split(w.hashes, np.cumsum(w.counts)[:-1])


def prepare(docs: DataFrame, benchmark: DataFrame, part: int, parts: int) -> Benchmark | None:
    """One block of the benchmark with its latent space; None if it holds no words."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
    rows = sorted(rows.select("item_id", "text", answer.alias("answer")).distinct().collect(), key=str)  # about ITEMS_AT_ONCE passages
    words = _hashes([r["text"] for r in rows]) if rows else []
    rows, words = [r for r, w in zip(rows, words) if len(w)], [w for w in words if len(w)]
    if not rows:
        return None
    answers = [a if len(a) else w[-ANSWER_WORDS:] for a, w in zip(_hashes([r["answer"] or "" for r in rows]), words)]
    terms = np.unique(np.concatenate(words))
    counts, windows = window_counts(docs, terms)
    idf = np.log((windows + 1) / (counts + 1)) + 1e-3
    index = HashIndex(terms)
    # Long passages are searched in pieces no longer than a window, and checked as a whole.
    cut = [np.array_split(w, -(-len(w) // WINDOW)) for w in words]
    sparse = [np.unique(index.find(piece)) for pieces in cut for piece in pieces]
    rarest = [t[np.argsort(counts[t], kind="stable")[:SIGNALS]] for t in sparse]
    signal = np.isin(np.arange(len(terms)), np.concatenate(rarest))
    piece_of = np.repeat(np.arange(len(words)), [len(pieces) for pieces in cut])
    return Benchmark([r["item_id"] for r in rows], words, piece_of, answers, index, signal, min(SHARED, *map(len, rarest)),
                     group_passages(docs.sparkSession, sparse, idf, rarest))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document that holds a benchmark passage: ``doc_id``, ``item_id``, ``overlap``, ``cosine``.

    ``benchmark`` has ``item_id`` and ``text``, and may have ``answer``; without
    one, a passage's last words take its place.  Null and empty texts hold no
    passage, and a passage without words is in no document.  Clean documents
    have no row.  Case, punctuation and white space do not count.
    """
    parts = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, overlap double, cosine double"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        block = prepare(docs, benchmark, part, parts)
        if block:
            found = found.union(_search(docs, block, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max("cosine").alias("cosine"))


def _search(docs: DataFrame, block: Benchmark, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = shared.value
        for batch in batches:
            hits = []
            for row, w in blocks(batch["text"], letters=True):
                ends, sure = np.cumsum(w.counts), set()
                for text, start, item, cosine in zip(*(x.tolist() for x in b.candidates(w))):
                    if (text, item) in sure:  # found in full before, as a long passage is in each of its windows
                        continue
                    size = len(b.words[item])
                    low = ends[text] - w.counts[text]
                    share, answered = b.overlap(item, w.hashes[low + max(0, start - size):min(ends[text], low + start + WINDOW + size)])
                    if share >= COPIED or share >= PARAPHRASED and answered:
                        hits.append((row + text, b.items[item], share, cosine))
                        if share == 1:
                            sure.add((text, item))
            if hits:
                rows, items, shares, cosines = zip(*hits)
                yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), pa.array(items), pa.array(shares, pa.float64()), pa.array(cosines, pa.float64())],
                                      names=["doc_id", "item_id", "overlap", "cosine"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows with a null id are kept."""
    found = materialize(find_passages(docs, benchmark), "contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def find_benchmark_passages(spark, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
