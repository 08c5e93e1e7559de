"""Cohort rules on small made-up graphs: cyclic closure, source priority, party resolution."""

from __future__ import annotations

from revlens.operators import cohort

CLAIMS = "subject string, property string, object string, ordinal long"


def claims(spark, rows):
    return spark.createDataFrame([(s, p, o, i) for i, (s, p, o) in enumerate(rows)], CLAIMS)


def test_closure_includes_roots_and_survives_cycles(spark):
    g = claims(spark, [
        ("Qb", "P279", "Qa"), ("Qc", "P279", "Qb"), ("Qa", "P279", "Qc"),  # a cycle through the root
        ("Qd", "P279", "Qc"), ("Qd", "P279", "Qc"), ("Qx", "P279", "Qy"),
    ])
    got = sorted(r.class_id for r in cohort.subclass_closure(g, ["Qa"]).collect())
    assert got == ["Qa", "Qb", "Qc", "Qd"]
    both = cohort.subclass_closures(g, {"one": ["Qa"], "two": ["Qy", "Qz"]}).collect()
    assert sorted((r.root_set, r.class_id) for r in both) == [
        ("one", "Qa"), ("one", "Qb"), ("one", "Qc"), ("one", "Qd"), ("two", "Qx"), ("two", "Qy"), ("two", "Qz")]


def test_merge_prefers_earlier_source_then_smaller_id(spark):
    cols = "wikidata_id string, wikipedia_title string, type string, description string"
    first = spark.createDataFrame([("Q9", "Same Title", "politician", "from first")], cols)
    second = spark.createDataFrame([("Q1", "Same Title", "party", "from second"), ("Q3", "Other", "party", ""),
                                    ("Q2", "Other", "party", "")], cols)
    got = sorted(tuple(r) for r in cohort.merge_cohorts(first, second).collect())
    assert got == [("Q2", "Other", "party", ""), ("Q9", "Same Title", "politician", "from first")]


def test_resolve_prefers_first_major_party_label(spark):
    aff = spark.createDataFrame([
        ("Q1", "Green Party", 0), ("Q1", "Republican Party", 1), ("Q1", "Democratic Party", 2),
        ("Q2", "Whig Party", 0), ("Q2", "Free Soil Party", 1),
        ("Q3", "Democratic-Republican Party", 0),
    ], "wikidata_id string, party_raw string, ordinal long")
    got = {r.wikidata_id: r.party_raw for r in cohort.resolve_affiliation(aff).collect()}
    assert got == {"Q1": "Republican Party", "Q2": "Whig Party", "Q3": "Democratic-Republican Party"}
    groups = {r.party_raw: r.party_group for r in cohort.classify_affiliations(aff).collect()}
    assert groups["Democratic-Republican Party"] == "Democrat"
    assert groups["Whig Party"] == "Other" and groups["Green Party"] == "Other"
