"""Parquet tables of a data folder, and the typed views the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.timefn import iso_instant
from revlens.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; a missing table is an error."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_pattern(root: str, name: str) -> str:
    """A path pattern matching exactly the table file (the file stream source needs a folder or a pattern)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def typed(df: DataFrame, source: str = "timestamp", target: str = "timestamp_dt") -> DataFrame:
    """Add the parsed UTC timestamp; bad values become null."""
    return df.withColumn(target, iso_instant(source))


def typed_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every revision row with ``timestamp_dt``."""
    return typed(read_table(spark, root, "revision_rows"))


def latest_by_row(df: DataFrame, key: str, order: str = "row_num") -> DataFrame:
    """One row per ``key``: the one with the highest ``order`` (a later line wins)."""
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return df.groupBy(key).agg(best.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
