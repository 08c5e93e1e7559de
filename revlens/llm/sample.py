"""Splits and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds``; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def per_class_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, all of the rarer ones, chosen by a hash of ``key``.

    For fitting a classifier on one machine: the result has at most about
    ``per_class`` rows for each distinct label.
    """
    counts = rows.groupBy(label).count().collect()  # one row per label
    share = F.lit(0)
    for r in counts:
        share = F.when(F.col(label) == r[label], int(min(1.0, per_class / r["count"]) * _STEPS)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < share)
