"""Prepares a training corpus: from raw documents to token files, in five stages.

Each stage takes the documents that the one before it kept and writes its own
result as Parquet, so a stage can be repeated or inspected alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import decontaminate, mixture, neardup, tokenfile, toxicity
from revlens.llm.sample import fold
from revlens.session import work_path
from revlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from four fifths of the labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    learn = fold("doc_id", 5) != 0
    model = toxicity.train(docs.where(learn), labels.where(learn))
    return toxicity.keep_clean(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, or parts of them, so that each source gives its target."""
    return mixture.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixed documents, and where each document lies in them."""
    return tokenfile.write_and_read(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
