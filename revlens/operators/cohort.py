"""Cohort and party dimension from knowledge-graph statement tables.

Graph patterns become semi-joins over ``claims(subject, property, object,
ordinal)``; the subclass closure is a frontier loop that stops when a round
adds nothing, so cycles terminate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from revlens.functions import constants as K
from revlens.functions.textfn import party_group
from revlens.operators.joins import lookup
from revlens.session import materialize, work_path
from revlens.sources.tables import latest_by_row


def _having(claims: DataFrame, prop: str, objects: Iterable[str] | str) -> DataFrame:
    objs = [objects] if isinstance(objects, str) else list(objects)
    return claims.where((F.col("property") == prop) & F.col("object").isin(objs)).select(F.col("subject").alias("item")).distinct()


def humans(claims: DataFrame) -> DataFrame:
    """Items that are instances of human."""
    return _having(claims, K.P_INSTANCE_OF, K.HUMAN)


def subclass_closures(claims: DataFrame, root_sets: dict[str, Sequence[str]]) -> DataFrame:
    """(root_set, class_id): classes reaching a root of each set by zero or more subclass-of steps.

    All sets walk the hierarchy together, one round per level.  Each round
    joins the new classes' children to the edge table and keeps only those
    unseen in their set.  Every round's new rows are appended to one folder
    under the shared checkpoint folder, which is the closure so far; the plan
    of a round is therefore a few file scans and never grows with the depth
    of the hierarchy.  Cycles end because a class is added to a set once.
    """
    spark = claims.sparkSession
    edges = materialize(
        claims.where(F.col("property") == K.P_SUBCLASS_OF).select(
            F.col("subject").alias("child"), F.col("object").alias("parent")).distinct(),
        "subclass-edges",
    )
    folder = work_path(spark, "closure")
    seeds = sorted({(name, r) for name, roots in root_sets.items() for r in roots})
    spark.createDataFrame(seeds, "root_set string, class_id string").write.parquet(f"{folder}/round=0")
    for k in count(1):
        seen = spark.read.parquet(folder).select("root_set", "class_id")
        frontier = spark.read.parquet(f"{folder}/round={k - 1}")
        step = frontier.join(edges, frontier["class_id"] == edges["parent"]).select(
            "root_set", F.col("child").alias("class_id")).distinct()
        # The round's row count is observed while it is written: one job per round.
        added = Observation(f"closure-round-{k}")
        step.join(seen, ["root_set", "class_id"], "left_anti").observe(added, F.count(F.lit(1)).alias("rows")).write.parquet(
            f"{folder}/round={k}")
        if added.get["rows"] == 0:
            return spark.read.parquet(folder).select("root_set", "class_id")


def subclass_closure(claims: DataFrame, roots: Sequence[str] = K.OFFICE_CLASS_ROOTS) -> DataFrame:
    """Classes reaching a root by zero or more subclass-of steps (roots included)."""
    return subclass_closures(claims, {"roots": roots}).select("class_id")


def cohort_by_occupation(claims: DataFrame) -> DataFrame:
    """Humans with US citizenship and a politician or legislator occupation."""
    h = humans(claims)
    us = _having(claims, K.P_CITIZENSHIP, K.UNITED_STATES)
    occ = _having(claims, K.P_OCCUPATION, K.OCCUPATIONS)
    return h.join(us, "item", "left_semi").join(occ, "item", "left_semi")


def cohort_by_position(claims: DataFrame, offices: Sequence[str] = K.OFFICES) -> DataFrame:
    """Humans who held one of the listed offices (no country test)."""
    return humans(claims).join(_having(claims, K.P_POSITION_HELD, offices), "item", "left_semi")


def cohort_by_position_class(
    claims: DataFrame, roots: Sequence[str] = K.OFFICE_CLASS_ROOTS, classes: DataFrame | None = None
) -> DataFrame:
    """Humans holding a US position whose class reaches one of ``roots``.

    ``classes`` may pass in that closure (a ``class_id`` column) if it is already known.
    """
    classes = subclass_closure(claims, roots) if classes is None else classes
    us_positions = _having(claims, K.P_COUNTRY, K.UNITED_STATES).withColumnRenamed("item", "position")
    held = claims.where(F.col("property") == K.P_POSITION_HELD).select(
        F.col("subject").alias("item"), F.col("object").alias("position"))
    held = held.join(us_positions, "position", "left_semi")
    held = held.join(classes, held["position"] == classes["class_id"], "left_semi")
    return humans(claims).join(held.select("item"), "item", "left_semi")


def cohort_of_parties(claims: DataFrame, root: str = K.POLITICAL_PARTY, classes: DataFrame | None = None) -> DataFrame:
    """US items that are instances of a class reaching the party class (or ``classes``, if given)."""
    classes = subclass_closure(claims, [root]) if classes is None else classes
    inst = claims.where(F.col("property") == K.P_INSTANCE_OF).select(F.col("subject").alias("item"), F.col("object").alias("cls"))
    inst = inst.join(classes, inst["cls"] == classes["class_id"], "left_semi").select("item").distinct()
    return inst.join(_having(claims, K.P_COUNTRY, K.UNITED_STATES), "item", "left_semi")


def attach_articles(items: DataFrame, sitelinks: DataFrame, descriptions: DataFrame, kind: str) -> DataFrame:
    """Items with an English article title, an optional English description and a type."""
    links = sitelinks.where(F.col("site") == K.ENWIKI).select("item", F.col("title").alias("wikipedia_title")).distinct()
    desc = descriptions.where(F.col("lang") == K.ENGLISH).groupBy("item").agg(F.min("description").alias("description"))
    out = items.join(links, "item").join(desc, "item", "left")
    return out.select(
        F.col("item").alias("wikidata_id"), "wikipedia_title", F.lit(kind).alias("type"),
        F.coalesce("description", F.lit("")).alias("description"),
    )


def merge_cohorts(*sources: DataFrame) -> DataFrame:
    """One row per title: the earliest source wins, then the smallest id."""
    tagged = None
    for i, s in enumerate(sources):
        t = s.withColumn("_priority", F.lit(i))
        tagged = t if tagged is None else tagged.unionByName(t)
    best = F.min_by(F.struct("wikidata_id", "type", "description"), F.struct("_priority", "wikidata_id"))
    m = tagged.groupBy("wikipedia_title").agg(best.alias("_b"))
    return m.select("_b.wikidata_id", "wikipedia_title", "_b.type", "_b.description")


def build_cohort_titles(claims: DataFrame, sitelinks: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Politician and party articles of the graph as one typed title list."""
    closures = subclass_closures(claims, {"offices": K.OFFICE_CLASS_ROOTS, "parties": [K.POLITICAL_PARTY]})
    office_classes = closures.where(F.col("root_set") == "offices").select("class_id")
    party_classes = closures.where(F.col("root_set") == "parties").select("class_id")
    a = attach_articles(cohort_by_occupation(claims), sitelinks, descriptions, "politician")
    b = attach_articles(cohort_by_position(claims), sitelinks, descriptions, "politician")
    c = attach_articles(cohort_of_parties(claims, classes=party_classes), sitelinks, descriptions, "party")
    d = attach_articles(cohort_by_position_class(claims, classes=office_classes), sitelinks, descriptions, "politician")
    return merge_cohorts(a, b, c, d)


def latest_titles(titles: DataFrame) -> DataFrame:
    """One row per title from the saved list, the last line winning."""
    cols = [c for c in ("wikidata_id", "type", "description", "row_num") if c in titles.columns]
    return latest_by_row(titles.select("wikipedia_title", *cols), "wikipedia_title")


def affiliations(titles: DataFrame, claims: DataFrame, labels: DataFrame) -> DataFrame:
    """English labels of the parties of each listed politician, with the claim's ordinal."""
    pols = titles.where(F.col("type") == "politician").select(F.col("wikidata_id")).distinct()
    p102 = claims.where(F.col("property") == K.P_PARTY).select(
        F.col("subject").alias("wikidata_id"), F.col("object").alias("party"), "ordinal")
    en = labels.where(F.col("lang") == K.ENGLISH).select(F.col("item").alias("party"), F.col("label").alias("party_raw"))
    return p102.join(pols, "wikidata_id", "left_semi").join(en, "party").select("wikidata_id", "party_raw", "ordinal")


def classify_affiliations(df: DataFrame, column: str = "party_raw", out: str = "party_group") -> DataFrame:
    """Add the party group implied by a label column."""
    return df.withColumn(out, party_group(F.col(column)))


def resolve_affiliation(aff: DataFrame) -> DataFrame:
    """Per politician: the first label of a major group by ordinal, else the first label."""
    g = classify_affiliations(aff, out="_g")
    key = F.struct((F.col("_g") == K.OTHER_PARTY).alias("_o"), F.col("ordinal"), F.col("party_raw"))
    return g.groupBy("wikidata_id").agg(F.min_by("party_raw", key).alias("party_raw"))


def build_party_dimension(titles: DataFrame, claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Every cohort title with a raw party label and a party group."""
    t = latest_titles(titles)
    resolved = resolve_affiliation(affiliations(t, claims, labels))
    j = lookup(t, resolved.withColumnRenamed("wikidata_id", "_id"), t["wikidata_id"] == F.col("_id"), "left")
    raw = (
        F.when(F.col("type") == "party", F.col("wikipedia_title"))
        .when(F.col("type") == "politician", F.coalesce(F.col("party_raw"), F.lit("")))
        .otherwise(F.lit(""))
    )
    out = j.select("wikipedia_title", "wikidata_id", raw.alias("party_raw"))
    return classify_affiliations(out)


def dimension_census(titles: DataFrame, parties: DataFrame) -> DataFrame:
    """Rows per type of the title list and per party group of the party dimension."""
    a = titles.groupBy(F.col("type").alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("dimension", F.lit("type"))
    b = parties.groupBy(F.col("party_group").alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "dimension", F.lit("party_group"))
    return a.unionByName(b).select("dimension", "value", "n").orderBy("dimension", F.desc("n"), "value")
