"""Corpus operators on small built rows: results against plain computations, and defined results for odd rows.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revlens.llm import classlm, decontaminate, langid, linededup, mixture, neardup, pii, tokenfile, toxicity, vectordup
from revlens.llm.words import hash_words, split_words, text_bytes

SCHEMA = "doc_id long, text string, lang string, source string, row long, key string, score double"


def prose(seed: int, n: int, words: int = 400) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, words, n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, copies, a near copy, a repeated row, odd rows, and columns whose names the operators use inside."""
    a, b = prose(1, 200), prose(2, 150)
    near = [*a[:100], "changed", *a[101:]]
    rows = [(1, " ".join(a)), (2, " ".join(near)), (3, " ".join(a)), (4, " ".join(b)), (5, None), (6, ""), (7, " \n "), (8, "two words"),
            (9, " ".join(prose(3, 30_000, 9000))), (10, " ".join(b[:140]) + "\nmail jo@example.org"), (10, " ".join(b[:140]) + "\nmail jo@example.org")]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0, "x", 1.0) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_follow_the_pattern():
    text = "Ab\tc d  É\x0b\x00x\n"
    w = split_words(*text_bytes(pa.array([text, None, "ab"])))
    assert w.counts.tolist() == [4, 0, 1]
    assert [text.encode()[a:b].decode() for a, b in zip(w.start[:4], w.end[:4])] == re.findall(r"[^\x20\x09-\x0D]+", text)
    assert w.hashes[0] == w.hashes[4] == hash_words(["AB"])[0]


def test_near_duplicates(docs, none):
    found = {r["doc_id"]: (r["component_id"], r["n_links"], r["kept"]) for r in neardup.near_duplicates(docs).collect()}
    assert found[1] == (1, 2, True) and found[2] == (1, 1, False) and found[3] == (1, 2, False)
    assert found[4][0] == found[10][0] == 4
    assert all(found[i] == (i, 0, True) for i in (5, 6, 7, 8, 9))
    kept = neardup.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9] and kept.columns == docs.columns
    assert neardup.near_duplicates(none).count() == 0


@pytest.mark.parametrize("block", [1 << 20, 30_000])
def test_crowded_buckets_are_joined_like_all_pairs(spark, monkeypatch, block):
    """Texts on both sides of the threshold in one bucket: chains, a second group and lone texts."""
    base, other, rng = prose(20, 120, 5000), prose(21, 120, 5000), np.random.default_rng(4)
    texts = []
    for start in (base, other):
        for i in range(40):
            words = list(start)
            for at in rng.integers(0, 120, i % 4):
                words[at] = f"new{rng.integers(1 << 30)}"
            texts.append(" ".join(words))
    chain = list(base)
    for i in range(0, 60, 4):  # each text close to the one before, the last far from the first
        chain[i] = f"step{i}"
        texts.append(" ".join(chain))
    texts += [" ".join([*base[:60], *prose(30 + i, 60, 5000)]) for i in range(15)]
    texts = list(dict.fromkeys(texts))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and neardup.similarity(texts[i], texts[j]) >= 0.8:
                root = [root[j] if r == root[i] else r for r in root]
    groups = {frozenset(i for i, r in enumerate(root) if r == g) for g in root}
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    buckets = rows.selectExpr("7L AS bucket", "key AS node")
    monkeypatch.setattr(neardup, "FAMILY_BLOCK_BYTES", block)
    compared = neardup.compare_pairs(neardup._bucket_pairs(buckets)[0], rows)
    links = neardup.link_buckets(buckets, compared, rows, 0.8)
    found = {r["node"]: r["root"] for r in neardup.connected_components(links).collect()}
    assert {frozenset(i for i in range(len(texts)) if found.get(i, i) == g) for g in map(lambda i: found.get(i, i), range(len(texts)))} == groups
    alone = {r["node"]: r["root"] for r in neardup.connected_components(compared.where("similarity >= 0.8")).collect()}
    assert len(groups) > 2 and len({alone.get(i, i) for i in range(len(texts))}) > len(groups)


def test_texts_that_meet_in_one_crowded_bucket_alone_are_linked(spark):
    """Pairs of near copies among unlike texts, all in one bucket and in no other together."""
    texts = [" ".join(prose(50 + i, 100, 5000)) for i in range(20)]
    texts += [f"{t} end" for t in texts[:4]]
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    nodes = spark.createDataFrame([(i, [7, 100 + i]) for i in range(len(texts))], "node long, bands array<long>")
    compared, crowded, wanted = neardup.compared_candidates(nodes, rows)
    assert {tuple(r) for r in neardup.link_buckets(crowded, compared, wanted, 0.8).collect()} == {(i, 20 + i) for i in range(4)}


@pytest.mark.parametrize("block", [1 << 20, 10_000])
def test_links_of_large_groups_are_all_counted(spark, monkeypatch, block):
    """Near copies of one text, some too far from one another, against all pairs."""
    base, texts = prose(70, 150, 5000), []
    for i in range(30):
        words = list(base)
        for k in range(i % 4 + 1):
            words[(7 * i + 31 * k) % 150] = f"new{i}x{k}"
        texts.append(" ".join(words))
    texts += [" ".join(prose(80 + i, 100, 5000)) for i in range(5)]
    alike = np.array([[i != j and neardup.similarity(a, b) >= 0.8 for j, b in enumerate(texts)] for i, a in enumerate(texts)])
    monkeypatch.setattr(neardup, "FAMILY_BLOCK_BYTES", block)
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == dict(enumerate(alike.sum(axis=1).tolist()))
    assert 0 < alike[:30, :30].sum() < 30 * 29


def test_signatures_estimate_weighted_similarity():
    a = prose(5, 300)
    texts = [" ".join(a), " ".join([*a[:150], *prose(6, 150)]), " ".join([*a, *a])]
    w = split_words(*text_bytes(pa.array(texts)))
    from revlens.llm.words import runs

    hashes, text = runs(w, neardup.SHINGLE_WORDS)
    darts = neardup.dart_signatures(*neardup.weighted_shingles(text, hashes), 3, 4000)
    for other in (1, 2):
        assert abs((darts[0] == darts[other]).mean() - neardup.similarity(texts[0], texts[other])) < 0.04


def test_repeated_lines(spark, none):
    rows = [(1, "a b c d e f\nshort line"), (2, "a b c X e f\nshort line\na b c d e f g"), (3, "A  b c d e f\n\nother words are in this line"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r["doc_id"], r["number"]) for r in linededup.repeated_lines(docs).collect()} == {(2, 0), (2, 2), (3, 0)}
    assert dict(linededup.drop_repeated_lines(docs).collect()) == {
        1: rows[0][1], 2: "short line", 3: "\nother words are in this line", 4: None}
    assert linededup.repeated_lines(none).count() == 0


def test_benchmark_passages(spark, docs, none):
    passage = prose(8, 40, 5000)
    hidden = " ".join([*prose(9, 500), *passage, *prose(10, 500)])
    reworded = " ".join([*prose(11, 90), *[w for i, w in enumerate(passage) if i % 5], *prose(12, 90)])
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame([(20, hidden.upper()), (21, reworded)], "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(corpus, items).collect()} == {(20, 1), (21, 1)}
    assert decontaminate.drop_contaminated(corpus, items).count() == corpus.count() - 2
    assert decontaminate.find_passages(none, items).count() == 0
    assert decontaminate.find_passages(corpus, items.limit(0)).count() == 0


def test_copies_are_found_among_many_passages(spark):
    rng = np.random.default_rng(13)
    usual = lambda n: [f"w{i}" for i in (20_000 * rng.random(n) ** 3).astype(int)]
    passages = [usual(n) for n in rng.integers(15, 50, 2500)]
    copies = range(0, 2500, 25)
    corpus = spark.createDataFrame([(i, " ".join([*usual(100), *passages[i], *usual(100)])) for i in copies], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(corpus, items).collect()} == {(i, i) for i in copies}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    v = np.concatenate([base, base[:30] + 0.05 * rng.standard_normal((30, 16)), base[:5]]).astype(np.float32)
    rows = [(i, x.tolist(), i % 60 % 3) for i, x in enumerate(v)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, v[0].tolist(), None), (204, [], 1)]
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(95)[:, None] % 60 % 3 == np.arange(95) % 60 % 3)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vectordup.similar_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(95)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(200, 205))
    assert vectordup.similar_vectors(table.limit(0)).count() == 0


def test_tight_clusters_of_vectors_are_shared_among_tasks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    v = (rng.standard_normal(16) + 0.1 * rng.standard_normal((700, 16))).astype(np.float32)
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    compare = vectordup._links_in_cell

    def bounded(table, cosine):
        assert len(table) <= 300
        return compare(table, cosine)

    monkeypatch.setattr(vectordup, "CELL_VECTORS", 100)
    monkeypatch.setattr(vectordup, "_links_in_cell", bounded)
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vectordup.similar_vectors(table).collect()}
    assert [found[i] for i in range(700)] == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()


def test_mixture_meets_targets(docs, none):
    rows = mixture.mixture_report(docs).collect()
    assert len(rows) == 11 and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sum({r["source_size"]: r["target"] for r in rows if r["size"]}.values()) == pytest.approx(sum(r["size"] for r in rows))
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mixture.mixture_report(none).count() == mixture.mixed_documents(none).count() == 0
    assert sorted(mixture.permuted(np.arange(1000), 1000, 7)) == list(range(1000))


def test_class_model_scores(docs, none):
    from pyspark.sql import functions as F

    scored = classlm.score_texts(docs.withColumn("train", F.lit(True)), "train").collect()
    tokens = {r["doc_id"]: len((r["text"] or "").split()) + 1 for r in docs.collect()}
    assert len(scored) == 11 and all(r["n_tokens"] == r["n_known"] == tokens[r["doc_id"]] for r in scored)
    assert classlm.score_texts(none.withColumn("train", F.lit(True)), "train").count() == 0


@pytest.mark.parametrize("most", [classlm.FREQUENT, 100])
def test_each_word_has_its_own_class(spark, monkeypatch, most):
    """Words of equal count and ending differ by what they follow, also when many others are more frequent."""
    find = classlm.frequent_words
    monkeypatch.setattr(classlm, "frequent_words", lambda texts: find(texts, most))
    common = [(" ".join(f"w{i}" for i in np.random.default_rng(k).permutation(900)), True) for k in range(70)]
    train = [(" ".join([f"left l{i}xa right r{i}xa" for i in range(100, 140)] + [f"left sun{i} right moon{i}" for i in range(20)] * 2), True)] * 60
    asked = [(f"{side} {word}{i}xa", False) for side in ("left", "right") for word in "lr" for i in range(100, 140)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(common + train + asked)], "doc_id long, text string, train boolean")
    scores = {r["doc_id"] - len(common + train): r["score"] for r in classlm.score_texts(docs, "train").collect()}
    left_l, left_r, right_l, right_r = (np.array([scores[i] for i in range(a, a + 40)]) for a in range(0, 160, 40))
    assert (left_l > left_r + 0.3).all() and (right_r > right_l + 0.3).all()


def test_languages(spark, docs, none):
    words = {"aa": ["lumo", "kira", "tesa"], "bb": ["grosch", "pfend", "zwilt"]}
    rows = [(i, " ".join(np.random.default_rng(i).choice(words[k], 30)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    model = langid.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    more = spark.createDataFrame([(1, "tesa kira lumo kira"), (2, "pfend zwilt grosch"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in langid.predict(more, model).collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    assert {r["lang_pred"] for r in langid.predict(docs, langid.train(none)).collect()} == {"und"}


def test_toxicity():
    texts = [" ".join([*prose(i, 40), *(["blarg"] if i % 3 == 0 else [])]) for i in range(120)]
    model = toxicity.fit(pa.array(texts), np.array([int(i % 3 == 0) for i in range(120)]))
    new = [" ".join(prose(900, 40)), " ".join([*prose(901, 40), "Blarg!"]), "", None]
    assert (model.score(pa.array(new)) >= 0.5).tolist() == [False, True, False, False]
    assert (toxicity.fit(pa.array([], pa.string()), np.zeros(0, int)).score(pa.array(["a", None])) < 0.5).all()


def test_toxicity_of_tables(spark, docs, none):
    """Learnt from a table with repeated, missing and contradicting labels; every row gets a score."""
    texts = [(i, " ".join([*prose(i, 40), *(["blarg"] if i % 3 == 0 else [])])) for i in range(150)]
    labels = [(i, int(i % 3 == 0)) for i in range(120)] + [(3, 1), (6, 0), (None, 1), (999, 1), (5, 7), (4, None)]
    table = spark.createDataFrame([*texts, (None, "no id"), texts[0]], "doc_id long, text string")
    model = toxicity.train(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score(table, model, {"doc_id": table["doc_id"]}).collect()}
    assert len(found) == 151 and all(found[i] == int(i % 3 == 0) for i in range(150)) and found[None] == 0
    assert sorted(r["doc_id"] for r in toxicity.keep_clean(docs, model).collect()) == sorted(r["doc_id"] for r in docs.collect())
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.keep_clean(docs, model).count() == docs.count()


def test_base_spans(spark):
    text = "é a@b.co 10.0.0.256 1.2.3.4 4539 1488 0343 6467 +1 (202) 555-0143 x"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = dict(pii.find_spans(docs, pii.NO_MODEL).select("doc_id", pii.span_text(pii.F.col("base"))).collect())
    at = lambda kind, s: f"{kind}:{text.index(s)}:{text.index(s) + len(s)}"
    assert spans[1] == ",".join([at("email", "a@b.co"), at("ip", "1.2.3.4"), at("phone", "+1 (202) 555-0143")])
    assert spans[2] == spans[3] == ""
    assert pii.redact(docs, pii.NO_MODEL).first()["text"].startswith("é <email> 10.0.0.256 <ip>")


def test_unusual_personal_data_is_learnt(spark):
    """All numbers and addresses here are made up for the test."""
    rows = []
    for i in range(400):
        rows += [f"please call 202-555-{1000 + i} today", f"write to jo{i} [at] example [dot] org now", f"part 102-155-{1000 + i} is sold out", f"mail a{i}@example.org"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    spans = dict(pii.find_spans(docs, pii.train(docs)).select("doc_id", pii.span_text(pii.F.col("spans"))).collect())
    assert [spans[i] for i in range(4)] == ["phone:12:24", "email:9:35", "", "email:5:19"]


def test_rare_personal_data_is_learnt_from_a_large_table(spark):
    """All numbers here are made up for the test."""
    rows = [t for i in range(400) for t in (f"please call 202-555-{1000 + i} today", f"part 102-155-{1000 + i} is sold out")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    plain = spark.range(4_000_000).selectExpr("id AS doc_id", "'nothing to see' AS text")
    spans = dict(pii.find_spans(docs, pii.train(docs.union(plain))).select("doc_id", pii.span_text(pii.F.col("spans"))).collect())
    assert [spans[i] for i in range(2)] == ["phone:12:24", ""]


def test_counts_are_of_base_spans(spark, tmp_path):
    """All numbers and addresses here are made up for the test."""
    rows = [t for i in range(400) for t in (f"please call 202-555-{1000 + i} today", f"part 102-155-{1000 + i} is sold out", f"mail a{i}@example.org")]
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in pii.find_personal_data(spark, str(tmp_path)).where("doc_id < 3").collect()}
    assert [found[i]["spans"] for i in range(3)] == ["phone:12:24", "", "email:5:19"]
    assert [(found[i]["n_email"], found[i]["n_phone"]) for i in range(3)] == [(0, 0), (0, 0), (1, 0)]


def test_token_files_round_trip(spark, docs, none, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, folder = Tokenizer.from_file(path), str(tmp_path / "tokens")
    tokenfile.write_token_files(docs, folder, path, 2)
    wanted = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    ids = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for _, t in wanted]
    stored = tokenfile.TokenFolder(spark, folder, 2)
    assert [stored[i].tolist() for i in range(len(stored))] == ids
    rows = sorted(tokenfile.read_token_files(spark, folder, 2).collect(), key=lambda r: r["start"])
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(x, "<u4")) for x in ids]
    tokenfile.write_token_files(none, str(tmp_path / "none"), path, 2)
    assert tokenfile.read_token_files(spark, str(tmp_path / "none"), 2).count() == 0
