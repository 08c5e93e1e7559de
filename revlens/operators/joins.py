"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows and in bytes of text and numbers, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 32 << 20


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows and ``BROADCAST_BYTE_LIMIT`` bytes.

    Larger inputs are returned unchanged, so the planner falls back to a
    shuffle join (and AQE may still broadcast when runtime sizes allow).
    """
    long = [f.name for f in small.schema if f.dataType.typeName() in ("string", "binary")]
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c in long), F.lit(8 * len(small.columns)))
    size = small.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return F.broadcast(small) if size["rows"] <= max_rows and size["bytes"] <= BROADCAST_BYTE_LIMIT else small


def lookup(
    big: DataFrame,
    small: DataFrame,
    on: Column | str | list,
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows."""
    return big.join(sized_broadcast(small, max_rows), on, how)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (such as grand totals) to every row.

    ``totals`` is evaluated once, as a scalar subquery, and must hold at most
    one row (a global aggregate); more rows are an error.  With no row its
    columns are null.
    """
    packed = totals.select(F.struct(*[F.col(c) for c in totals.columns]).alias("_totals"))
    return df.select("*", packed.scalar().alias("_totals")).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_totals.{c}").alias(c) for c in totals.columns])
