"""Toxicity scoring from weak supervision.

Voters look at a text and vote or abstain: lexicon voters fire on a word or a
word beginning that marks toxic texts in the labelled sample, pattern voters
on its form.  A generative label model estimates how often each voter fires on
toxic and on clean texts, by expectation maximisation over labelled and
unlabelled texts, and how voters go together, so that voters that say the same
thing count once.  Its posterior labels train a linear classifier over the
same signs, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.sample import fold, per_class_sample
from revlens.llm.words import _BASE, _INVERSE, _VALUES, HashIndex, Words, _powers, blocks, mix
from revlens.sources.tables import read_table

SAMPLE_PER_LABEL = 4000
UNLABELLED = 2000
BEGINNINGS = (4, 5, 6)  # bytes of a word's beginning that a lexicon voter may look at
LEXICON = 1024
PATTERNS = 3
_RANGE_BITS = 4
_RANGES = 1 << _RANGE_BITS

_TRIM = np.zeros(256, dtype=bool)
_TRIM[[ord(c) for c in ".,;:!?\"'()[]*-"]] = True


def signs(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of consecutive texts, and the text of each."""
    start, end = w.start, w.end
    for _ in range(3):  # punctuation at the edges of a word
        end = np.where((end - start > 1) & _TRIM[w.data[np.maximum(end - 1, 0)]], end - 1, end) if len(end) else end
    sums = np.zeros(len(w.data) + 1, np.uint64)
    np.cumsum(_VALUES[w.data] * _powers(_BASE, len(w.data)), out=sums[1:])
    back = _powers(_INVERSE, len(w.data))
    found, of = [mix((sums[end] - sums[start]) * back[start])], [w.text]
    for n in BEGINNINGS:
        long = end - start > n
        found.append(mix((sums[start[long] + n] - sums[start[long]]) * back[start[long]] + np.uint64(n)))
        of.append(w.text[long])
    return np.concatenate(found), np.concatenate(of)


def patterns(w: Words) -> np.ndarray:
    """Form of each text: mostly capitals; many exclamation marks; hardly any repeated word."""
    n = len(w.bounds) - 1
    text = np.repeat(np.arange(n), np.diff(w.bounds))
    capitals = np.bincount(text, weights=(w.data >= 65) & (w.data <= 90), minlength=n)
    shouts = np.bincount(text, weights=w.data == 33, minlength=n)
    size = np.maximum(np.diff(w.bounds), 1)
    return np.stack([capitals > 0.3 * size, shouts > 0.05 * size, w.counts < 5], axis=1)


def votes(column: pa.Array, table: HashIndex, n_signs: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: its first row, the (text, sign) pairs present, and the pattern votes."""
    for row, w in blocks(column):
        h, text = signs(w)
        at = table.find(h)
        pairs = np.unique(text[at >= 0] * n_signs + at[at >= 0])
        yield row, pairs // n_signs, pairs % n_signs, patterns(w)


def _vote_matrix(column: pa.Array, hashes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(column), len(hashes) + PATTERNS), np.int8)
    for row, text, sign, form in votes(column, HashIndex(hashes), max(len(hashes), 1)):
        out[row + text, sign] = 1
        out[row:row + len(form), len(hashes):] = form
    return out


def mine_lexicon(column: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the signs that mark toxic texts, the strongest first.

    A sign counts when it is at least four times likelier in toxic texts, and
    when the likelihood ratio of that difference would not arise by chance
    among as many signs as occur in three texts or more.
    """
    found: dict[bool, list[np.ndarray]] = {True: [np.zeros(0, np.uint64)], False: [np.zeros(0, np.uint64)]}
    for row, w in blocks(column):
        h, text = signs(w)
        order = np.lexsort((h, text))
        h, text = h[order], text[order]
        new = np.append(True, (h[1:] != h[:-1]) | (text[1:] != text[:-1])) if len(h) else np.zeros(0, bool)
        marked = toxic[row + text[new]] == 1
        for label, hashes in found.items():
            hashes.append(h[new][marked == label])
    n_bad, n_good = max((toxic == 1).sum(), 1), max((toxic == 0).sum(), 1)
    p = n_bad / (n_bad + n_good)
    common, strong, strength = 0, [], []
    for part in range(_RANGES):  # signs are counted by ranges of their hashes, which takes little memory
        bad, good = (np.concatenate([h[h >> np.uint64(64 - _RANGE_BITS) == part] for h in found[label]]) for label in (True, False))
        unique, at = np.unique(np.concatenate([bad, good]), return_inverse=True)
        bad, good = np.bincount(at[:len(bad)], minlength=len(unique)), np.bincount(at[len(bad):], minlength=len(unique))
        common += int((bad + good > 2).sum())
        lifted = (bad / n_bad) / ((good + 0.5) / n_good) > 4
        unique, bad, good = unique[lifted], bad[lifted], good[lifted]
        df = bad + good
        strong.append(unique)
        strength.append(2 * (bad * np.log(np.maximum(bad, 1e-9) / (df * p)) + good * np.log(np.maximum(good, 1e-9) / (df * (1 - p)))))
    unique, ratio = np.concatenate(strong), np.concatenate(strength)
    marks = np.flatnonzero(ratio > 2 * np.log(max(common, 2)))
    return unique[marks[np.argsort(-ratio[marks], kind="stable")[:LEXICON]]]


def _parts(n: int) -> list[slice]:
    """Blocks of texts, so that only small parts of the votes are held in double precision."""
    return [slice(i, i + 512) for i in range(0, n, 512)]


def label_posteriors(votes_: np.ndarray, known: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The probability that each text is toxic, by a generative model of the votes.

    ``known`` holds 1, 0 or -1 (no label).  Each voter fires with one rate on
    toxic and another on clean texts.  A voter's evidence is divided by the
    number of voters it stands for: the sum of its squared correlations, within
    a class, with all voters.
    """
    seen = known >= 0
    prior = np.clip(known[seen].mean() if seen.any() else 0.1, 0.01, 0.99)
    y = np.where(seen, known, prior).astype(np.float64)
    for _ in range(rounds):
        on, off = y.sum() + 1, (1 - y).sum() + 1
        fired = sum(votes_[part].T @ np.stack([y[part], 1 - y[part]], axis=1) for part in _parts(len(y)))
        hit, false = (fired[:, 0] + 0.5 * prior) / on, (fired[:, 1] + 0.05) / off
        hit, false = np.clip(hit, 1e-5, 1 - 1e-5), np.clip(false, 1e-5, 1 - 1e-5)
        together = np.zeros((votes_.shape[1], votes_.shape[1]))
        for part in _parts(len(y)):
            rest = votes_[part] - np.outer(y[part], hit) - np.outer(1 - y[part], false)
            together += rest.T @ rest
        scale = np.sqrt(np.maximum(np.diag(together), 1e-9))
        shared = ((together / scale[:, None] / scale) ** 2).sum(axis=1)
        fires, silent = np.log(hit / false) / shared, np.log((1 - hit) / (1 - false)) / shared
        logit = np.log(prior / (1 - prior)) + silent.sum() + np.concatenate([votes_[part] @ (fires - silent) for part in _parts(len(y))])
        new = np.where(seen, 0.9 * known + 0.1 / (1 + np.exp(-np.clip(logit, -30, 30))), 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        if np.abs(new - y).max() < 1e-4:
            return new
        y = new
    return y


def fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 12, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps; returns the weights and the constant."""
    ridge = np.full(x.shape[1] + 1, penalty)
    w = np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        slope, curve = -ridge * w, np.diag(ridge)
        for part in _parts(len(y)):
            rows = np.hstack([x[part], np.ones((len(x[part]), 1))])
            p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
            slope += rows.T @ (y[part] - p)
            curve += (rows * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ rows
        w = w + np.clip(np.linalg.solve(curve, slope), -4, 4)
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    table: HashIndex
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        n = len(self.weights) - PATTERNS
        out = np.zeros(len(column))
        for row, text, sign, form in votes(column, self.table, max(n, 1)):
            out[row:row + len(form)] = np.bincount(text, weights=self.weights[sign], minlength=len(form)) + form @ self.weights[n:]
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def fit(column: pa.Array, known: np.ndarray) -> ToxicityModel:
    """Fit on texts held in memory, those with a label (1 or 0) before those without (-1); without any toxic text every score is near 0."""
    if not (known == 1).any() or not (known == 0).any():
        certain = bool((known == 1).any())
        return ToxicityModel(HashIndex(np.zeros(0, np.uint64)), np.zeros(PATTERNS), 5.0 if certain else -5.0)
    labelled = int((known >= 0).sum())
    lexicon = mine_lexicon(column.slice(0, labelled), known[:labelled])
    matrix = _vote_matrix(column, lexicon)
    weights, bias = fit_linear(matrix, label_posteriors(matrix, known))
    return ToxicityModel(HashIndex(lexicon), weights, bias)


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, unlabelled: int = UNLABELLED) -> ToxicityModel:
    """Fit on about ``per_label`` texts of each ``labels.toxic`` value and ``unlabelled`` others.

    Texts with contradicting labels count as toxic; labels other than 0 and 1
    and labels of unknown documents are left out.
    """
    marks = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = per_class_sample(marks, "toxic", "doc_id", per_label)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"), "doc_id")
    others = docs.select("doc_id", "text").join(marks, "doc_id", "left_anti").withColumn("_one", F.lit(1))
    more = per_class_sample(others, "_one", "doc_id", unlabelled).select("text", F.lit(-1).cast("long").alias("toxic"), "doc_id")
    order = [("doc_id", "ascending"), ("text", "ascending")]
    texts = pa.concat_tables([rows.toArrow().sort_by(order).select(["text", "toxic"]).cast(pa.schema([("text", pa.large_string()), ("toxic", pa.int64())])) for rows in (sample, more)])
    model = fit(texts["text"].combine_chunks(), texts["toxic"].to_numpy())
    del texts
    pa.default_memory_pool().release_unused()  # the driver goes on with other work
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: dict[str, Column] | None = None) -> DataFrame:
    """All columns of ``docs`` but the text, or ``keep`` alone, with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*[c.alias(n) for n, c in keep.items()], F.col("text").alias("_text")) if keep else docs.withColumn("_text", F.col("text"))
    names = [c for c in rows.columns if c != "_text"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = shared.value.score(batch["_text"])
            yield pa.record_batch([*(batch[n] for n in names), pa.array(s), pa.array((s >= 0.5).astype(np.int32))], names=[*names, "score", "predicted"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInArrow(scored, f"{kept}, score double, predicted int")


def score_toxicity(spark, root: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    learn = fold("doc_id", 5) != 0
    model = train(docs.where(learn), labels.where(learn))
    return score(docs, model, {"doc_id": F.col("doc_id"), "held_out": fold("doc_id", 5) == 0})


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that the model does not call toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch["text"]) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
