"""Dimension files: saved title and party CSVs, and saved endpoint responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.textfn import last_segment
from revlens.operators.ordered import dense_index
from revlens.schemas import BINDINGS
from revlens.session import prepare


def read_dimension_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """UTF-8 CSV with a header; missing values become ''.

    Adds ``row_num``, the line order, so a later line can win lookups.  Lines
    are numbered across files in file order.
    """
    prepare(spark)
    df = (
        spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
        .option("encoding", "UTF-8").csv(path)
    )
    # A multi-line CSV file is read by one task in line order, so the row id
    # grows with the line; files are ordered by name.
    df = df.fillna("").withColumn("_file", F.col("_metadata.file_name")).withColumn("_mid", F.monotonically_increasing_id())
    return dense_index(df, ["_file", "_mid"], "row_num").drop("_file", "_mid")


def flatten_bindings(saved: DataFrame) -> DataFrame:
    """One row per binding: file_name, 0-based position, id, title, description, party label."""
    b = saved.select("file_name", F.posexplode("results.bindings").alias("position", "b"))
    return b.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        last_segment(F.col("b")["item"]["value"]).alias("wikidata_id"),
        F.col("b")["articleTitle"]["value"].alias("article_title"),
        F.coalesce(F.col("b")["description"]["value"], F.lit("")).alias("description"),
        F.col("b")["partyLabel"]["value"].alias("party_label"),
    )


def read_bindings(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Saved JSON endpoint responses, flattened; ``file_name`` identifies the response."""
    prepare(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.schema(BINDINGS).option("multiLine", True).json(paths)
    return flatten_bindings(raw.select(F.col("_metadata.file_name").alias("file_name"), "results"))
