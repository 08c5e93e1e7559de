"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with validity checks give the base spans.  They miss data that
is written unusually, or that touches other numbers.  So loose patterns
propose further spans, and gradient-boosted trees judge each proposal by its
format and context.  The trees learn from the corpus itself: a proposal is a
positive example when checksums, valid ranges and the words before it speak
for personal data, whether or not a base pattern matches it.  A proposal is
taken when its score passes the threshold calibrated for its kind on proposals
that no base span covers.

Everything runs as Spark expressions.  The trained trees are unfolded into
CASE expressions, so scoring needs no shuffle and no explode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize
from revlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# The base patterns.  Look-behinds and possessive quantifiers keep their matches and make them linear in the text.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Loose patterns: masked addresses, and numbers of the right length beside other numbers.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(](?:at|@)[\])])\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|[\[(](?:dot|\.)[\])])\x20?[A-Za-z0-9-]{2,63}+){1,4}+",
    "ip": r"(?<![0-9A-Za-z.])[0-9]{1,3}+(?:(?:\.|\[\.\]|\x20\.\x20)[0-9]{1,3}+){3}+(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}(?:[\x20-]?[0-9]{4}){3}|3[0-9]{3}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z])",
}

# Texts without a match hold no proposal.
HINT = r"[0-9@]|[\[(]at"

FEATURES = ("kind", "length", "digits", "letters", "breaks", "brackets", "plus", "checksum", "first", "before", "after", "valid", "named")
PRECISION = 0.9
_CONTEXT = 12
_NAMING = 24  # characters before a proposal that may name its kind

# Words that announce each kind.
NAMES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b",
    "ip": r"(?i)\b(?:ip|ipv4|host|server|address|client|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|telephone|tel|call|mobile|cell|fax|text|ring|whatsapp)\b",
}


def found(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: an array of ``value`` and ``start``, in code points.

    The text between the matches gives their places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"))
    none = F.array().cast("array<struct<value:string,start:int>>")
    walked = F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(x["value"].alias("value"), (acc["at"] + x["gap"]).alias("start")))).alias("out")))
    return F.when(text.rlike(pattern), walked["out"]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def checksum_ok(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    d = F.reverse(_digits(value))
    total = F.aggregate(
        F.transform(F.filter(F.split(d, ""), lambda c: c != ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
            (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int"))),
        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3) & (F.coalesce(p.try_cast("int"), F.when(p.rlike("^0+$"), 0), F.lit(999)) <= 255)),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & checksum_ok(v),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


# Valid ranges of loosely written data: top-level domains are letters, area codes and exchanges start at 2.
_PLAUSIBLE = {
    "email": lambda v: v.rlike(r"[A-Za-z]{2,}$"),
    "ip": lambda v: F.forall(F.split(v, r"[^0-9]+"), lambda p: p.cast("int") <= 255),
    "card": lambda v: checksum_ok(v) & _digits(v).rlike("^[3-6]"),
    "phone": lambda v: _digits(v).rlike("^[0-9]{0,3}[2-9][0-9]{2}[2-9][0-9]{6}$"),
}


def _by_kind(kind: Column, of) -> Column:
    """The value of ``of(name)`` for a span's kind."""
    out = F.when(kind == 0, of(KINDS[0]))
    for i, name in enumerate(KINDS[1:], 1):
        out = out.when(kind == i, of(name))
    return out


def evidence(span: Column) -> Column:
    """Whether a proposal is personal data, judged without the base patterns.

    It must be valid.  A checksum, an unbroken address, or a dot or at sign
    masked by brackets is then enough; anything else needs a word before it
    that names its kind, or, for phone numbers, a leading plus.
    """
    value, x = span["value"], span["x"]
    sure = _by_kind(span["kind"], {
        "email": ~value.contains(" ") | value.rlike(r"[\[(]"), "ip": ~value.contains(" "), "card": F.lit(True), "phone": value.startswith("+")}.get)
    return (x[FEATURES.index("valid")] == 1) & (sure | (x[FEATURES.index("named")] == 1))


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))


def base_spans(text: Column) -> Column:
    """The base spans of a text, by start, then kind."""
    def valid(kind: str) -> Column:
        return F.filter(_spans(found(text, BASE[kind]), kind), lambda s: _VALID[kind](s["value"]))

    return F.array_sort(F.concat(*map(valid, KINDS)))


def _touches(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def proposals(text: Column) -> Column:
    """Spans of the loose patterns with the features that the trees look at."""
    def described(s: Column) -> Column:
        value, kind = s["value"], s["kind"]
        before = F.substring(text, F.greatest(F.lit(1), s["start"] + 1 - _CONTEXT), F.least(F.lit(_CONTEXT), s["start"]))
        after = F.substring(text, s["end"] + 1, F.lit(2))
        naming = F.substring(text, F.greatest(F.lit(1), s["start"] + 1 - _NAMING), F.least(F.lit(_NAMING), s["start"]))
        size = F.length(value)
        return F.struct(
            s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"), value.alias("value"),
            F.array(*[c.cast("double") for c in (
                kind, size, F.length(_digits(value)), F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
                F.length(F.regexp_replace(value, r"[^\x20.-]", "")), F.length(F.regexp_replace(value, r"[^()\[\]]", "")),
                F.contains(value, F.lit("+")), F.when(kind == KINDS.index("card"), checksum_ok(value)).otherwise(False),
                F.coalesce(F.substring(_digits(value), 1, 1).try_cast("int"), F.lit(-1)),
                F.when(before.rlike(r"[0-9][\x20.-]?$"), 1).when(before.rlike(r"[=:#\"']\x20?$"), 2).otherwise(0),
                F.when(after.rlike(r"^[\x20.-]?[0-9]"), 1).when(after.rlike("^[\"'%]"), 2).otherwise(0),
                _by_kind(kind, lambda k: _PLAUSIBLE[k](value)), _by_kind(kind, lambda k: naming.rlike(NAMES[k])))]).alias("x"))
    return F.transform(F.concat(*[_spans(found(text, LOOSE[k]), k) for k in KINDS]), described)


@dataclass
class SpanModel:
    """Scores proposals: boosted trees as SQL, and the score from which each kind is taken."""

    trees: list[tuple[float, str]]
    thresholds: list[float]

    def score(self, x: str) -> str:
        """SQL for the probability that the proposal with the feature array ``x`` is personal data."""
        total = " + ".join(f"{w!r}D * ({t.replace('{x}', x)})" for w, t in self.trees)
        return f"1D / (1D + exp(-2D * ({total})))"


NO_MODEL = SpanModel([], [2.0] * len(KINDS))


def _as_case(node) -> str:
    """A trained tree as a nested CASE expression over the features ``{x}``."""
    if node.subtreeDepth() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    left, right = _as_case(node.leftChild()), _as_case(node.rightChild())
    return f"CASE WHEN {{x}}[{split.featureIndex()}] <= {split.threshold()!r}D THEN {left} ELSE {right} END"


def train(docs: DataFrame) -> SpanModel:
    """Fit the trees on the proposals of one half of all texts and calibrate the thresholds on those of the other half.

    A kind's threshold is the lowest that keeps the share of proposals with
    :func:`evidence` at ``PRECISION`` or more, among those that touch no base
    span, as only they can be added; a kind without one adds nothing.
    """
    text = F.col("text")
    both = docs.where(text.rlike(HINT)).select(base_spans(text).alias("base"), proposals(text).alias("more"), (F.xxhash64("text", F.lit(1)) % 2 == 0).alias("fit"))
    # An outer explode, as a plain one would make the planner look for proposals once more, to leave out texts without any.
    rows = both.select("base", "fit", F.explode_outer("more").alias("s")).where("s IS NOT NULL").select(
        "fit", F.col("s.kind").alias("kind"), F.col("s.x").alias("x"), evidence(F.col("s")).cast("double").alias("label"), _touches(F.col("s"), F.col("base")).alias("covered"))
    rows = materialize(rows, "pii-proposals")
    labels = {r["label"] for r in rows.where("fit").select("label").distinct().collect()}
    if 1.0 not in labels:
        return NO_MODEL
    columns = [F.col("x")[i].alias(name) for i, name in enumerate(FEATURES)]
    model = SpanModel([(1.0, "1.0D")], [])  # where every proposal is personal data
    if len(labels) > 1:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("fit").select("label", *columns))
        fitted = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=7, minInstancesPerNode=5).fit(vectors)._java_obj
        model = SpanModel([(w, _as_case(t.rootNode())) for w, t in zip(fitted.treeWeights(), fitted.trees())], [])
    scored = rows.where("NOT fit AND NOT covered").select("kind", "label", F.expr(model.score("x")).alias("p"))
    levels = F.explode(F.array(*[F.lit(t / 100) for t in range(50, 100, 5)])).alias("t")
    kept = scored.select("*", levels).where("p >= t").groupBy("kind", "t").agg(F.avg("label").alias("precision"))
    best = {r["kind"]: r["t"] for r in kept.where(F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("t").alias("t")).collect()}
    return SpanModel(model.trees, [best.get(k, 2.0) for k in range(len(KINDS))])


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of ``start``, ``kind``, ``end`` and ``value``, by start, then kind.

    ``spans`` holds the base spans and the proposals taken.  A proposal is
    only taken where no base span is, and of overlapping ones the first kind
    wins.  Null texts have no spans.  ``kind`` is a place in ``KINDS``.
    """
    d = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    d = d.withColumn("base", F.when(F.col("_text").rlike("[0-9@]"), base_spans(F.col("_text"))).otherwise(base_spans(F.lit(""))))
    if not model.trees:
        return d.withColumn("spans", F.col("base")).drop("_text")
    d = d.withColumn("_more", F.when(F.col("_text").rlike(HINT), proposals(F.col("_text"))).otherwise(proposals(F.lit(""))))
    limits = ", ".join(f"{t!r}D" for t in model.thresholds)
    taken = F.expr(f"transform(filter(_more, s -> {model.score('s.x')} >= array({limits})[s.kind]), s -> struct(s.start, s.kind, s.end, s.value))")
    d = d.withColumn("_taken", F.filter(taken, lambda s: ~_touches(s, F.col("base"))))
    alone = F.filter("_taken", lambda s: ~F.exists("_taken", lambda o: (o["kind"] < s["kind"]) & (o["start"] < s["end"]) & (s["start"] < o["end"])))
    return d.withColumn("spans", F.array_sort(F.concat("base", alone))).drop("_text", "_more", "_taken")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in angle brackets; overlapping spans become one."""
    d = find_spans(docs, model)
    kinds = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    text = F.col("text")
    walked = F.aggregate("spans", start, lambda a, s: F.when(s["start"] < a["at"], F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(
        F.struct(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(kinds, s["kind"])).alias("out"), s["end"].alias("at"))))
    return d.withColumn("_w", walked).withColumn(
        "text", F.concat(F.col("_w.out"), F.substring(text, F.col("_w.at") + 1, F.length(text)))).drop("_w", "base", "spans")


def find_personal_data(spark, root: str) -> DataFrame:
    """Personal data in every document: base spans counted by kind and as a digest, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    d = find_spans(docs, train(docs))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return d.select("doc_id", *map(count, range(len(KINDS))), F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
