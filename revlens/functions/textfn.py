"""String rules: stripping, empty-to-null, keyword and party tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.constants import OTHER_PARTY, PARTY_RULES, REVERT_KEYWORDS

# Leading or trailing white space, Unicode-aware (Spark's trim only removes spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column | str) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Strip, then turn an empty string into null."""
    return F.nullif(strip(c), F.lit(""))


def to_long(c: Column | str) -> Column:
    """Stripped digits as a long; blank or malformed gives null."""
    return blank_to_null(c).try_cast("bigint")


def contains_any(c: Column | str, words: Iterable[str] = REVERT_KEYWORDS) -> Column:
    """True when the lower-cased text contains any of ``words``; false for null."""
    low = F.lower(_col(c))
    hit = F.lit(False)
    for w in words:
        hit = hit | low.contains(w.lower())
    return F.coalesce(hit, F.lit(False))


def party_group(c: Column | str, rules: Sequence[tuple[str, str]] = PARTY_RULES, other: str = OTHER_PARTY) -> Column:
    """First rule whose substring occurs in the lower-cased label; ``other`` otherwise."""
    low = F.lower(F.coalesce(_col(c), F.lit("")))
    expr = None
    for needle, group in rules:
        cond = low.contains(needle)
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return expr.otherwise(other) if expr is not None else F.lit(other)


def last_segment(c: Column | str, sep: str = "/") -> Column:
    """Text after the last separator (the whole text if there is none)."""
    return F.substring_index(_col(c), sep, -1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
