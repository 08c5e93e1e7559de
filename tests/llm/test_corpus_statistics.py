"""Source divergence, phrase mining and passage deduplication against plain loops over small built texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm import collocations, linededup, mixture, passagededup, sourceaudit, tokenfile

SCHEMA = "doc_id long, text string, lang string, source string, term string, key string, row int"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Texts over few words, some copied in part; null, empty and repeated rows; marks, tabs and letters beyond ASCII."""
    rng = np.random.default_rng(5)
    vocabulary = ["the", "The", "of", "été", "naïve", "new", "york", "city", "a1b", "x-y", "İz", "end.", "stop;go", "tab\tbed", "line\nfeed"]
    weights = np.arange(len(vocabulary), 0, -1.0)
    out = []
    for i in range(160):
        text = " ".join(rng.choice(vocabulary, rng.integers(0, 120), p=weights / weights.sum()))
        if i % 5 == 0:
            text += " new york city hall " * 3
        if i % 7 == 3 and len(out) > 9:
            other = out[int(rng.integers(0, len(out)))][1] or ""
            text = text[:150] + " " + " ".join(other.split(" ")[3:90]) + " " + text[150:]
        out.append((i * 3 % 160, text, ["en", "de", None][i % 3 if i % 4 else 0], ["a", "b", None, "é"][i % 4]))
    out += [(500, None, "en", "a"), (501, "", "en", "only-empty"), (502, " \n\t", "fr", "a"), (503, "word " * 400, "en", "b"), (504, "word " * 300, "en", "b"), out[8], out[8]]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "t", "k", 1) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_divergences(rows, min_docs):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, source in counts:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        sources = [s for x, s in counts if x == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        mine, whole = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in sources), Counter()))
        other = {s: shares(counts[lang, s]) for s in sources if s != source}
        pairs = sorted((-sum(abs(mine[t] - p[t]) for t in kept), s.encode()) for s, p in other.items())
        terms = sorted((whole[t] - mine[t], t.encode()) for t in kept if counts[lang, source][t] and mine[t] > whole[t])[:50]
        for part, found in (("pair", pairs), ("term", terms)):
            yield from ((lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.mark.parametrize("held", [sourceaudit.HELD, 40])
def test_divergences(docs, rows, none, monkeypatch, held):
    monkeypatch.setattr(sourceaudit, "HELD", held)
    got = [tuple(r) for r in sourceaudit.divergences(docs, min_docs=12).collect()]
    assert sorted(got) == sorted(plain_divergences(rows, 12))
    assert sourceaudit.divergences(none).collect() == []


def test_shares_of_very_large_counts_are_exact():
    count = np.array([0, 10**13, 4 * 10**12 + 7])
    total = 7 * 10**14
    assert sourceaudit.share(count, total, 10**7).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 5 * 10**7) for c in count]
    assert sourceaudit.share(np.array([12]), 12, 1).tolist() == [1 + 10**9]


def plain_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    for lang, count in counts.items():
        found = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        within = {q[i:j] for q, n in found.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and n >= count[q[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in within:
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            yield lang, i + 1, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("ranks, tile, dense, held", [(1 << 16, 1 << 10, 1 << 16, 1 << 21), (64, 8, 20, 300), (4, 2, 1, 50)])
def test_collocations(docs, rows, none, monkeypatch, ranks, tile, dense, held):
    """With all phrases ranked, and with small tables of ranks, crowded tiles and counts handed on early."""
    for name, value in (("RANKS", ranks), ("TILE", tile), ("DENSE", dense), ("HELD", held)):
        monkeypatch.setattr(collocations, name, value)
    got = [tuple(r) for r in collocations.collocations(docs, min_count=8, top=40).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 8, 40))
    assert collocations.collocations(none).collect() == []


def plain_passages(rows):
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    first = {}
    for doc, text, *_ in rows:
        w = split(text)
        for i in range(len(w) - 49):
            window = tuple(w[i:i + 50])
            first[window] = min(first.get(window, doc), doc)
    for doc, text, *_ in rows:
        w = split(text)
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < doc for j in range(i, i + 50)}
        yield doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("crowd", [passagededup.CROWD, 3, 0])
def test_repeated_passages(docs, rows, none, crowd):
    """With minimisers sorted by task, and with the more common or all of them counted apart."""
    got = [(r["row"]["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in passagededup.cut_repeated_passages(docs, crowd).collect()]
    expected = sorted(plain_passages(rows))
    assert sorted(got) == expected and sum(r[2] > 0 for r in expected) > 10
    assert passagededup.cut_repeated_passages(none).collect() == []


def test_small_sources_meet_their_targets(spark):
    """Three sources of 150 words each with weights 1, 2 and 3: 75, 150 and 225 words."""
    docs = spark.createDataFrame([(10 * s + i, "some words " * 15, "en", f"s{s}", "", "", 0) for s in range(3) for i in range(5)], SCHEMA)
    taken = defaultdict(int)
    for r in mixture.mixture_report(docs).collect():
        assert r["taken"] <= 3 * r["size"]
        taken[r["target"]] += r["taken"]
    assert taken.keys() == {75.0, 150.0, 225.0} and all(abs(n - target) <= 2 for target, n in taken.items())


def test_repeated_lines_match_a_plain_loop(spark):
    """Lines of at least five words that equal an earlier line, or are one changed, added or missing word away from it."""
    rng = np.random.default_rng(2)
    base = [[f"w{x}" for x in rng.integers(0, 30, rng.integers(3, 12))] for _ in range(25)]
    docs = []
    for i in range(40):
        lines = []
        for _ in range(int(rng.integers(1, 6))):
            w = list(base[rng.integers(0, len(base))])
            if rng.random() < 0.4:
                at = int(rng.integers(0, len(w)))
                w[at:at + int(rng.integers(0, 2))] = ["new"] * int(rng.integers(0, 2))
            lines.append(" ".join(w))
        docs.append((i, "\n".join(lines), "en", "a", "", "", 0))
    every = [(i, n, line.split()) for i, text, *_ in docs for n, line in enumerate(text.split("\n")) if len(line.split()) >= linededup.MIN_WORDS]
    expected = {(i, n) for k, (i, n, w) in enumerate(every) if any(linededup.within_one_edit(w, v) for _, _, v in every[:k])}
    got = {(r["doc_id"], r["number"]) for r in linededup.repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == expected and 10 < len(expected) < len(every)


def test_every_latin_letter_is_encoded_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokenfile.WordEncoder(f.read(), 2)
    words = [f"a{chr(c)}b" for c in range(0xC0, 0x250)] + ["İstanbul", "ıĮį"]
    assert encoder._words(words) == [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_documents_are_encoded_in_small_portions():
    """However many documents Spark hands over at once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokenfile.WordEncoder(f.read(), 2)
    n = 3 * tokenfile.HELD_TEXTS + 1
    batch = pa.record_batch({"doc_id": pa.array(range(n)), "text": pa.array(["some words"] * n)})
    out = list(tokenfile.encoded_rows(iter([batch, batch]), encoder))
    assert max(map(len, out)) == tokenfile.HELD_TEXTS
    index = [np.frombuffer(x + b"\0", tokenfile.INDEX_RECORD)[0] for b in out if b["kind"][0].as_py() == "index" for x in b["bytes"].to_pylist()]
    length = len(encoder.tokenizer.encode("some words", add_special_tokens=False).ids) + 1
    assert [tuple(x) for x in index] == [(i % n, i * length) for i in range(2 * n)]
