"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("revision_rows", "page_dumps", "site_info", "wiki_titles", "party_map", "revert_log", "kg_claims",
          "kg_sitelinks", "kg_descriptions", "kg_labels", "query_bindings")


def norm(v):
    """A hashable, engine-neutral form of one value (doubles to 9 significant digits)."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "isoformat"):
        s = str(v)
        s = s[:-6] if s.endswith("+00:00") else s
        return s[:-9] if s.endswith(" 00:00:00") else s
    return v


def rows(pdf: pd.DataFrame, columns) -> Counter:
    return Counter(tuple(repr(norm(x)) for x in rec) for rec in pdf[list(columns)].itertuples(index=False, name=None))


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def assert_same(df, root: str, sql: str) -> None:
    got = df.toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (
        f"columns {list(got.columns)} vs {list(want.columns)}")
    a, b = rows(got, got.columns), rows(want, got.columns)
    if a != b:
        only_spark, only_duck = a - b, b - a
        raise AssertionError(
            f"spark {len(got)} rows, duckdb {len(want)}; spark only {list(only_spark)[:3]}; "
            f"duckdb only {list(only_duck)[:3]}")
