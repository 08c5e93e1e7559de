"""Editor identity: one id per IP or user name, with anonymous and bot flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vandal_id(ip: str = "contributor_ip", name: str = "contributor_username") -> Column:
    """'ip:<ip>' for anonymous edits, else 'u:<name>'; a missing name is 'None'.

    Names are used as stored, so padded variants are distinct editors.
    """
    return F.when(F.col(ip).isNotNull(), F.concat(F.lit("ip:"), F.col(ip))).otherwise(
        F.concat(F.lit("u:"), F.coalesce(F.col(name), F.lit("None")))
    )


def with_editor(df: DataFrame) -> DataFrame:
    """Add ``vandal_id``, ``is_anon`` and ``is_bot``.

    A bot is a registered editor whose name contains 'bot' in any case.
    """
    vid = vandal_id()
    return (
        df.withColumn("vandal_id", vid)
        .withColumn("is_anon", F.col("contributor_ip").isNotNull())
        .withColumn(
            "is_bot",
            F.col("contributor_ip").isNull() & F.lower(F.substring(F.col("vandal_id"), 3, 1 << 30)).contains("bot"),
        )
    )
