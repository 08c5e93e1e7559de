"""Language-model scores from a class-based bigram model (Brown et al., 1992).

Every word belongs to a class.  A text's probability is that of each word's
class after the word before it, times that of the word within its class.

Two clusterings find the classes.  Exchange clustering groups what stands
before a word: each item moves to the class that makes the training text
likeliest, until few move.  The most frequent words are items of their own,
all others share one with the words that end in the same letters.  Then every
word of the corpus, however rare, gets the class whose words follow most
nearly the same classes as it does (Dhillon et al., 2003).  A word seen seldom
leans on the words of its ending.

Counts cover all training texts; only tables of a fixed size travel to the
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.sample import fold
from revlens.llm.words import HashIndex, Words, blocks
from revlens.session import materialize, shuffle_partitions
from revlens.sources.tables import read_table

FREQUENT = 1 << 18  # words whose counts are shipped to every task
CLUSTERED = 760  # frequent words that are told apart as the word before another
ENDINGS = 263  # groups of the other words
CLASSES = 64
ADD = 0.5
ROUNDS = 4  # of moving the frequent words to better classes
LEAN = 8.0  # uses that the words of its ending add to those of a word
_BUCKET_WORDS = 2_000_000  # rare words that one task counts together
_PARTS = 64  # in which the uses of frequent words are added up
_HELD_COUNTS = 2_000_000  # that a task gathers before it passes them on

_ITEMS = CLUSTERED + ENDINGS + 1  # what is clustered; the last is the end of a text, which also stands before its first word


def _ending(w: Words) -> np.ndarray:
    """The group of each word by its last two bytes, punctuation included."""
    last, before = w.data[w.end - 1].astype(np.int64), w.data[np.maximum(w.end - 2, w.start)].astype(np.int64)
    return ((last | 32) * 31 + (before | 32)) % ENDINGS


class Tally:
    """Counts of equal numbers, which arrive in pieces."""

    def __init__(self, dtype: type):
        self.values, self.counts = np.zeros(0, dtype), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []

    def add(self, values: np.ndarray) -> None:
        self.waiting.append(values)
        if len(self.waiting) >= 64:
            self.merge()

    def merge(self) -> None:
        new, n = np.unique(np.concatenate([self.values[:0], *self.waiting]), return_counts=True)
        values, at = np.unique(np.concatenate([self.values, new]), return_inverse=True)
        self.counts = np.bincount(at, weights=np.concatenate([self.counts, n]), minlength=len(values)).astype(np.int64)
        self.values, self.waiting = values, []


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, int]:
    """Hashes of up to ``most`` of the most frequent words, most frequent first, and how many other words there are to count.

    Each task offers the words that make up at least a 2 * ``most``-th of its
    text, so what it sends is bounded; any word as common as that in the whole
    corpus is offered by at least one task.  Words outside the list are still
    counted exactly, elsewhere.
    """
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(np.uint64)
        for batch in batches:
            for _, w in blocks(batch["text"]):
                tally.add(w.hashes)
        tally.merge()
        words, counts = tally.values, tally.counts
        keep = counts * 2 * most >= counts.sum()
        yield pa.record_batch({"word": pa.array([*words[keep].view(np.int64).tolist(), None], pa.int64()), "n": pa.array([*counts[keep].tolist(), int(counts.sum())], pa.int64())})

    offered = texts.select("text").mapInArrow(offer, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    best = offered.orderBy(F.desc("n"), "word").limit(most + 1).toArrow()  # at most `most` numbers, and the total
    words, n = best["word"].combine_chunks(), best["n"].to_numpy()
    named = words.is_valid().to_numpy(zero_copy_only=False)
    return words.drop_null().to_numpy().view(np.uint64), int(n[~named].sum() - n[named].sum())


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = 4) -> np.ndarray:
    """The class of each item, from the counts of item pairs, by the exchange algorithm.

    An item moves to the class with the highest likelihood of the training
    text; the first guess deals items to classes in their given order.
    """
    n = len(bigrams)
    of = np.arange(n) % classes
    into = np.zeros((n, classes))  # item -> class after it
    onto = np.zeros((n, classes))  # class before an item -> item
    member = np.eye(classes)[of]
    into, onto = bigrams @ member, bigrams.T @ member
    pairs = member.T @ into
    itself = np.diag(bigrams).astype(float)
    right, left = bigrams.sum(axis=1).astype(float), bigrams.sum(axis=0).astype(float)

    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-12))

    for _ in range(rounds):
        moved = 0
        for i in np.flatnonzero(right + left):
            a = of[i]
            f, t = into[i].copy(), onto[i].copy()  # pairs of this item with each class
            f[a] -= itself[i]
            t[a] -= itself[i]
            pairs[a] -= f
            pairs[:, a] -= t
            pairs[a, a] -= itself[i]
            rows, cols = pairs.sum(axis=1), pairs.sum(axis=0)
            # The gain of adding the item to each class: changed pairs less changed class totals.
            gain = (h(pairs + f) - h(pairs)).sum(axis=1) + (h(pairs + t[:, None]) - h(pairs)).sum(axis=0)
            own = np.diag(pairs)
            gain += h(own + f + t + itself[i]) + h(own) - h(own + f) - h(own + t)
            gain -= h(rows + right[i]) - h(rows) + h(cols + left[i]) - h(cols)
            b = int(gain.argmax())
            pairs[b] += f
            pairs[:, b] += t
            pairs[b, b] += itself[i]
            if b != a:
                of[i] = b
                column, row = bigrams[:, i], bigrams[i]
                into[:, a] -= column
                into[:, b] += column
                onto[:, a] -= row
                onto[:, b] += row
                moved += 1
        if moved < n // 100:
            break
    return of


def _items(w: Words, at: np.ndarray) -> np.ndarray:
    """What each word is as the word before another: itself, or its ending."""
    return np.where((at >= 0) & (at < CLUSTERED), at, CLUSTERED + _ending(w))


def _sequence(w: Words, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item pairs in text order, ends included, and the text of each pair."""
    second = np.insert(items, np.cumsum(w.counts), _ITEMS - 1)
    first = np.concatenate([[_ITEMS - 1], second[:-1]])
    return first, second, np.repeat(np.arange(len(w.counts)), w.counts + 1)


def _count_words(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Sums per task over training texts: rows of kind ``count`` for frequent words and ends, ``pair`` for item pairs, and ``ending`` with the ending of each frequent word, plus 1."""
    index = texts.sparkSession.sparkContext.broadcast(HashIndex(frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(len(frequent) + 1, np.int64)  # the last counts ends
        ending_of = np.full(len(frequent), -1)
        pairs = np.zeros(_ITEMS * _ITEMS, np.int32)
        for batch in batches:
            for _, w in blocks(batch["text"]):
                at = index.value.find(w.hashes)
                met = at >= 0
                known[:-1] += np.bincount(at[met], minlength=len(frequent))
                known[-1] += len(w.counts)
                ending_of[at[met]] = _ending(w)[met]
                first, second, _ = _sequence(w, _items(w, at))
                np.add.at(pairs, first * _ITEMS + second, 1)
        for kind, sums in (("count", known), ("ending", ending_of + 1), ("pair", pairs)):
            some = np.flatnonzero(sums)
            for a in range(0, len(some), 100_000):
                keys = some[a:a + 100_000]
                yield pa.record_batch({"kind": pa.array([kind] * len(keys)), "key": pa.array(keys, pa.int64()), "n": pa.array(sums[keys], pa.int64())})

    return texts.mapInArrow(count, "kind string, key long, n long")


@dataclass
class Before:
    """What is known of the words before others: the classes of items, and how the classes of words follow them."""

    items: np.ndarray  # the class of each item
    endings: np.ndarray  # how often, of LEAN uses, the words of an ending follow each class
    follow: np.ndarray  # how often words of each class (column) follow each class of items

    def choose(self, uses: np.ndarray, ending: np.ndarray) -> np.ndarray:
        """The class of each word, from how often it follows each class of items and from its ending (the last: none)."""
        usual = (self.follow.sum(axis=1) + ADD) / (self.follow.sum() + ADD * CLASSES)
        likely = np.log((self.follow + usual[:, None]) / (self.follow.sum(axis=0) + 1))
        return ((uses + self.endings[ending]) @ likely).argmax(axis=1).astype(np.uint8)


def _classes_before(pairs: np.ndarray) -> Before:
    items = exchange(pairs)
    member = np.eye(CLASSES)[items]
    after = member.T @ pairs  # how often each item follows each class
    usual = (after.sum(axis=1) + ADD) / (after.sum() + ADD * CLASSES)
    endings = np.vstack([(after[:, CLUSTERED:-1].T + usual), np.zeros(CLASSES)])
    return Before(items, LEAN * endings / np.maximum(endings.sum(axis=1, keepdims=True), 1e-9), after @ member)


RARE = np.dtype([("key", "<i8"), ("ending", "<u2"), ("before", "u1"), ("train", "?")])
USE = np.dtype([("key", "<i8"), ("n", "<i8"), ("cell", "<u2")])
SUMS = np.dtype([("key", "<i8"), ("logs", "<f8"), ("steps", "<f8"), ("known", "<i8")])


def _gather(texts: DataFrame, frequent: np.ndarray, before: Before, buckets: int) -> DataFrame:
    """Which classes each word follows.

    Rows of kind ``frequent`` hold, for one part (``key``) of the frequent
    words, how often each follows each class in training texts.  Rows of kind
    ``rare`` hold, for a run of texts (``n``) and one bucket (``key``), its
    rare words with their text; every bucket sees all uses of its words.
    """
    shared = texts.sparkSession.sparkContext.broadcast((HashIndex(frequent), before.items))
    end = len(frequent)

    def out(kind: str, keys: list[int], numbers: list[int], words: list[bytes], uses: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"kind": pa.array([kind] * len(keys), pa.string()), "key": pa.array(keys, pa.int64()), "n": pa.array(numbers, pa.int64()),
                                "words": pa.array(words, pa.binary()), "uses": pa.array(uses, pa.binary())})

    def followed(tally: Tally) -> pa.RecordBatch:
        tally.merge()
        part = tally.values // CLASSES % _PARTS
        found = [(p, part == p) for p in np.unique(part).tolist()]
        return out("frequent", [p for p, _ in found], [0] * len(found), [tally.values[own].tobytes() for _, own in found], [tally.counts[own].tobytes() for _, own in found])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, classes = shared.value
        tally = Tally(np.int64)
        task = TaskContext.get().partitionId() << 32
        for run, batch in enumerate(batches, task):
            train, row_key = batch["train"].to_numpy(zero_copy_only=False), batch["key"].to_numpy()
            rare_words, rare_uses = [np.zeros(0, np.uint64)], [np.zeros(0, RARE)]
            for row, w in blocks(batch["text"]):
                at = index.find(w.hashes)
                first, _, text = _sequence(w, _items(w, at))
                word = np.insert(at, np.cumsum(w.counts), end)
                tally.add((word * CLASSES + classes[first])[(word >= 0) & train[row + text]])
                rare = at < 0
                record = np.empty(int(rare.sum()), RARE)
                of = row + w.text[rare]
                record["key"], record["train"], record["ending"], record["before"] = row_key[of], train[of], _ending(w)[rare], classes[first[word < 0]]
                rare_words.append(w.hashes[rare])
                rare_uses.append(record)
            if len(tally.values) > _HELD_COUNTS:
                yield followed(tally)
                tally = Tally(np.int64)
            h, record = np.concatenate(rare_words), np.concatenate(rare_uses)
            if len(h):
                bucket = (h >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                h, record, bucket = h[order], record[order], bucket[order]
                cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(h)).tolist()
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield out("rare", bucket[cuts[:-1]].astype(np.int64).tolist(), [run] * len(spans), [h[a:b].tobytes() for a, b in spans], [record[a:b].tobytes() for a, b in spans])
        yield followed(tally)

    return texts.mapInArrow(gather, "kind string, key long, n long, words binary, uses binary")


def _add_uses(table: pa.Table) -> pa.Table:
    """How often each word of a part follows each class; words lie ``_PARTS`` apart."""
    cells = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["words"]])
    counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table["uses"]])
    cells = cells // CLASSES // _PARTS * CLASSES + cells % CLASSES
    n = (int(cells.max(initial=0)) // CLASSES + 1) * CLASSES
    return pa.table({"part": table["key"][:1], "uses": pa.array([np.bincount(cells, weights=counts, minlength=n).astype(np.int64).tobytes()], pa.binary())})


def _cluster(uses: DataFrame, ending: np.ndarray, before: Before) -> tuple[np.ndarray, Before]:
    """The class of each frequent word, and of the end of a text.  Each round moves all words at once."""
    classes = np.zeros(len(ending), np.uint8)
    for _ in range(ROUNDS):
        def move(batches: Iterator[pa.RecordBatch], before: Before = before) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, packed in zip(batch["part"].to_pylist(), batch["uses"].to_pylist()):
                    counts = np.frombuffer(packed, np.int64).reshape(-1, CLASSES)
                    own = before.choose(counts, ending[part::_PARTS][:len(counts)])
                    follow = counts.T @ np.eye(CLASSES, dtype=np.int64)[own]
                    yield pa.record_batch({"part": pa.array([part]), "classes": pa.array([own.tobytes()], pa.binary()), "follow": pa.array([follow.tobytes()], pa.binary())})

        follow = np.zeros((CLASSES, CLASSES))
        for row in uses.mapInArrow(move, "part long, classes binary, follow binary").collect():  # a byte per frequent word, and a table of fixed size per part
            own = np.frombuffer(row["classes"], np.uint8)
            classes[row["part"]::_PARTS][:len(own)] = own
            follow += np.frombuffer(row["follow"], np.int64).reshape(CLASSES, CLASSES)
        before = Before(before.items, before.endings, follow)
    return classes, before


def _classify(table: pa.Table, before: Before) -> pa.Table:
    """Count a bucket's rare words in the training texts and give each its class.

    Per run of texts, one packed row: each use's text, the count of its word,
    and the classes before and of the word.  Rows without a run tell how often
    each class follows each, then the distinct words of each class.
    """
    uses = [np.frombuffer(x.as_py(), RARE) for x in table["uses"]]
    every = np.concatenate(uses)
    unique, first, at = np.unique(np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["words"]]), return_index=True, return_inverse=True)
    own = np.empty(len(unique), np.uint8)
    learn = np.flatnonzero(every["train"])
    learn = learn[np.argsort(at[learn], kind="stable")]
    word, follows = at[learn], every["before"][learn]
    for a in range(0, len(unique), 1 << 14):
        n = min(len(unique) - a, 1 << 14)
        lo, hi = np.searchsorted(word, [a, a + n])
        counts = np.bincount((word[lo:hi] - a) * CLASSES + follows[lo:hi], minlength=n * CLASSES).reshape(n, CLASSES)
        own[a:a + n] = before.choose(counts, every["ending"][first[a:a + n]])
    counts = np.bincount(word, minlength=len(unique))
    use = np.empty(len(every), USE)
    use["key"], use["n"], use["cell"] = every["key"], counts[at], every["before"].astype(np.int64) * CLASSES + own[at]
    totals = np.concatenate([np.bincount(use["cell"][learn], minlength=CLASSES * CLASSES), np.bincount(own[counts > 0], minlength=CLASSES)])
    some = np.flatnonzero(totals)
    ends = np.cumsum([len(u) for u in uses]).tolist()
    packed = [use[a:b].tobytes() for a, b in zip([0, *ends], ends)]
    none = [None] * len(some)
    return pa.table({"run": pa.array([*table["run"].to_pylist(), *none], pa.int64()), "uses": pa.array([*packed, *none], pa.binary()),
                     "cell": pa.array([None] * len(packed) + some.tolist(), pa.int64()), "n": pa.array([None] * len(packed) + totals[some].tolist(), pa.int64())})


def _add_run(table: pa.Table, step: np.ndarray) -> pa.Table:
    """Put together what all buckets say about a run of texts."""
    use = np.concatenate([np.frombuffer(x.as_py(), USE) for x in table["uses"]])
    texts, text = np.unique(use["key"], return_inverse=True)
    sums = np.empty(len(texts), SUMS)
    sums["key"] = texts
    for name, x in (("logs", np.log10(use["n"] + ADD)), ("steps", step.ravel()[use["cell"]]), ("known", use["n"] > 0)):
        sums[name] = np.bincount(text, weights=x, minlength=len(texts))
    return pa.table({name: np.ascontiguousarray(sums[name]) for name in SUMS.names})


@dataclass
class ClassModel:
    """What every task needs to score: tables of fixed size."""

    index: HashIndex  # frequent words
    counts: np.ndarray  # their counts in the training texts, the ends of texts last
    before: np.ndarray  # the class of each item as the word before another
    classes: np.ndarray  # of frequent words and ends
    step: np.ndarray  # log10 of a class's probability after another, less that of the class's size
    tokens: int
    words: int  # distinct, with the end


def _fit(texts: DataFrame, frequent: np.ndarray, buckets: int) -> tuple[ClassModel, DataFrame]:
    """The model, and the uses of rare words, by run of texts."""
    sums = _count_words(texts.where("train"), frequent).groupBy("kind", "key").agg(
        F.when(F.col("kind") == "ending", F.max("n")).otherwise(F.sum("n")).alias("n")).toArrow()  # tables of fixed size
    kind, key, n = sums["kind"].to_numpy(), sums["key"].to_numpy(), sums["n"].to_numpy()
    counts, pairs, ending = np.zeros(len(frequent) + 1, np.int64), np.zeros(_ITEMS * _ITEMS), np.full(len(frequent) + 1, ENDINGS)
    counts[key[kind == "count"]], pairs[key[kind == "pair"]], ending[key[kind == "ending"]] = n[kind == "count"], n[kind == "pair"], n[kind == "ending"] - 1
    before = _classes_before(pairs.reshape(_ITEMS, _ITEMS))
    gathered = materialize(_gather(texts, frequent, before, buckets), "word-uses")
    uses = materialize(gathered.where("kind = 'frequent'").groupBy("key").applyInArrow(_add_uses, "part long, uses binary"), "frequent-words")
    classes, before = _cluster(uses, ending, before)
    rare = gathered.where("kind = 'rare'").select(F.col("key").alias("bucket"), F.col("n").alias("run"), "words", "uses")
    rare = materialize(rare.groupBy("bucket").applyInArrow(lambda table: _classify(table, before), "run long, uses binary, cell long, n long"), "rare-words")
    between, words = before.follow.ravel().copy(), np.bincount(classes[counts > 0], minlength=CLASSES).astype(float)
    for r in rare.where("run IS NULL").groupBy("cell").agg(F.sum("n").alias("n")).collect():  # a table of fixed size
        (between if r["cell"] < len(between) else words)[r["cell"] % len(between)] += r["n"]
    between = between.reshape(CLASSES, CLASSES)
    size = between.sum(axis=0)
    share = (size + ADD) / (size.sum() + ADD * CLASSES)
    after = (between + 10 * share) / (between.sum(axis=1, keepdims=True) + 10)
    step = np.log10(after) - np.log10(size + ADD * (words + 1))
    return ClassModel(HashIndex(frequent), counts, before.items, classes, step, int(between.sum()), int(words.sum())), rare


def score_texts(docs: DataFrame, train: str) -> DataFrame:
    """Class-model and unigram scores of every row of ``docs`` (``doc_id``, ``text``, and the boolean ``train``).

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score`` and ``perplexity``, the last by the class model.
    Null texts read as empty and hold only their end.  Repeated rows are
    scored, and counted in training, each on their own.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.col(train).alias("train"), F.xxhash64("doc_id", "text").alias("key"))
    frequent, others = frequent_words(texts.where("train"))
    buckets = max(shuffle_partitions(spark), others // _BUCKET_WORDS)
    model, rare = _fit(texts, frequent, buckets)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        logs = np.append(np.log10(m.counts + ADD), 0.0)  # the last place is for rare words, which are scored apart
        seen = np.append(m.counts > 0, False)
        for batch in batches:
            tokens, known, common, steps = (np.zeros(len(batch)) for _ in range(4))
            for row, w in blocks(batch["text"]):
                at, n, to = m.index.find(w.hashes), len(w.counts), row + len(w.counts)
                first, _, text = _sequence(w, _items(w, at))
                word = np.insert(at, np.cumsum(w.counts), len(m.counts) - 1)
                frequent = word >= 0
                at = np.where(at < 0, len(logs) - 1, at)
                tokens[row:to] = w.counts + 1
                known[row:to] = np.bincount(w.text, weights=seen[at], minlength=n) + seen[-2]
                common[row:to] = np.bincount(w.text, weights=logs[at], minlength=n) + logs[-2]
                steps[row:to] = np.bincount(text[frequent], weights=m.step[m.before[first[frequent]], m.classes[word[frequent]]], minlength=n)
            yield pa.record_batch([batch["doc_id"], batch["key"], pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(common), pa.array(steps)],
                                  names=["doc_id", "key", "n_tokens", "common_known", "common", "steps"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.select("doc_id", "text", "key").mapInArrow(score, f"doc_id {kind}, key long, n_tokens long, common_known long, common double, steps double")
    scored = materialize(scored, "text-scores")
    # A repeated row's rare words were summed over all its copies.
    copies = scored.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    step = model.step
    sums = rare.where("run IS NOT NULL").select("run", "uses").groupBy("run").applyInArrow(lambda table: _add_run(table, step), "key long, logs double, steps double, known long")
    sums = sums.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("logs", "steps", "known")]).join(copies, "key").select(
        "key", (F.col("logs") / F.col("copies")).alias("logs"), (F.col("steps") / F.col("copies")).alias("rare_steps"), F.expr("known div copies").alias("known"))
    total = F.col("common") + F.coalesce("logs", F.lit(0.0))
    base = float(np.log10(model.tokens + ADD * (model.words + 1)))
    result = total + F.col("steps") + F.coalesce("rare_steps", F.lit(0.0))
    return scored.join(sums, "key", "left").select(
        "doc_id", "n_tokens", (F.col("common_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * base).alias("base_score"), result.alias("score"), F.pow(F.lit(10.0), -result / F.col("n_tokens")).alias("perplexity"))


def score_documents(spark, root: str) -> DataFrame:
    """The class-model score of every document, learnt from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("train", fold("doc_id", 5) != 1)
    scored = score_texts(docs, "train")
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])
