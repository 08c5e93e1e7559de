"""History dumps: XML scans with declared schemas, and saved scans in Parquet."""

from __future__ import annotations

import bz2
import gzip
from collections.abc import Iterator, Sequence
from io import BytesIO
from itertools import chain
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.textfn import blank_to_null
from revlens.operators.joins import lookup
from revlens.schemas import DUMP_PAGE, SITE_INFO
from revlens.session import prepare


def scan_dump(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """One row per ``<page>`` of plain or gzip XML dumps, all leaves as strings.

    Adds ``file_name``.  The schema is declared, so nothing is inferred and a
    missing path is an error.  A gzip file is one task; convert to Parquet once.
    """
    prepare(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.format("xml").schema(DUMP_PAGE).option("rowTag", "page")
        .option("ignoreNamespace", True).option("mode", "FAILFAST").load(paths)
    )
    return df.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f.name) for f in DUMP_PAGE.fields])


def scan_siteinfo(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Site metadata (``<siteinfo>``) of each dump file, with ``file_name``."""
    prepare(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.format("xml").schema(SITE_INFO).option("rowTag", "siteinfo").option("ignoreNamespace", True).load(paths)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f.name) for f in SITE_INFO.fields])


# Text of one page that travels in one record; a page with a longer history is cut between revisions.
PAGE_PIECE_BYTES = 4 << 20

# One record: the text of a page, or of some of its revisions after the page's own head.  ``part`` counts
# them from 0.  A file also gives a record without a value, so that files without pages are still known.
PAGE_RECORD = "file_name string, value string, part int"


def dump_records(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """The raw text of each ``<page>`` of plain, gzip or bzip2 dumps (:data:`PAGE_RECORD`), split on ``</page>``.

    ``paths`` may hold patterns; a path that matches nothing is an error.
    Plain and bzip2 files are split over many tasks (the XML reader reads one
    file in one task); gzip files are one task each.  The text before a page's
    ``<page>`` tag (the site header, white space) is kept in ``value``;
    :func:`parse_pages` skips it.
    """
    prepare(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "</page>").text(paths)
    page = F.when(F.col("value").contains("<page>"), F.col("value"))
    return raw.select(F.col("_metadata.file_name").alias("file_name"), page.alias("value"), F.lit(0).alias("part"))


def _open(name: str, content: bytes) -> IO[bytes]:
    packed = BytesIO(content)
    return gzip.open(packed) if name.endswith(".gz") else bz2.open(packed) if name.endswith(".bz2") else packed


def _page_texts(dump: IO[bytes], piece: int) -> Iterator[tuple[bytes, int]]:
    """Each page's text up to ``</page>``, in parts of about ``piece`` bytes that repeat the page's head."""
    rest, head, part = b"", b"", 0
    while chunk := dump.read(piece):
        *pages, rest = (rest + chunk).split(b"</page>")
        for page in pages:
            yield head + page, part
            head, part = b"", 0
        cut = rest.rfind(b"</revision>") + len(b"</revision>")
        if len(rest) > piece and cut >= len(b"</revision>"):
            yield head + rest[:cut], part
            head = head or rest[rest.index(b"<page>"):rest.index(b"<revision>")]
            rest, part = rest[cut:], part + 1


def archived_records(files: DataFrame, piece: int = PAGE_PIECE_BYTES) -> DataFrame:
    """Like :func:`dump_records`, for dumps held as bytes in a table (``file_name``, ``content``).

    The end of the name tells how a file is packed (``.gz``, ``.bz2`` or not at
    all); packed files may be several streams joined end to end.  Files are
    unpacked bit by bit, so no task holds a whole dump's text.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                name = name.as_py()
                for value, part in chain(_page_texts(_open(name, content.as_py()), piece), [(None, 0)]):
                    yield pa.record_batch({"file_name": [name], "value": pa.array([value], pa.binary()).cast(pa.string()), "part": pa.array([part], pa.int32())})

    return files.select("file_name", "content").repartition("file_name").mapInArrow(unpack, PAGE_RECORD)


def record_title(value) -> F.Column:
    """The decoded, stripped ``<title>`` of a raw page record, null if empty; only titles with entities go through the XML parser."""
    title = F.regexp_extract(value, r"<title[^>]*>([^<]*)</title>", 1)
    parsed = F.from_xml(F.concat(F.lit("<page><title>"), title, F.lit("</title></page>")), "title string")["title"]
    return blank_to_null(F.when(title.contains("&"), parsed).otherwise(title))


def record_revisions(value) -> F.Column:
    """Number of ``<revision>`` elements in a raw page record."""
    return (F.size(F.split(value, "<revision>")) - 1).cast("long")


def parse_pages(records: DataFrame, value: str = "value") -> DataFrame:
    """Parse raw page records into :data:`DUMP_PAGES` rows (file_name, title, ns, id, redirect, revision)."""
    body = F.concat(F.expr(f"substring({value}, instr({value}, '<page>'))"), F.lit("</page>"))
    parsed = records.select("file_name", F.from_xml(body, DUMP_PAGE, {"mode": "FAILFAST"}).alias("p"))
    return parsed.select("file_name", *[F.col(f"p.{f.name}").alias(f.name) for f in DUMP_PAGE.fields])


def scan_dump_records(spark: SparkSession, paths: Sequence[str] | str, titles: DataFrame | None = None) -> DataFrame:
    """Like :func:`scan_dump`, but splittable, and optionally matched on the title before parsing.

    With ``titles`` (a DataFrame with a ``wikipedia_title`` column), pages
    are matched on their decoded, stripped ``<title>`` before any XML is
    parsed, so only cohort pages pay for parsing.
    """
    rec = dump_records(spark, paths).where("value IS NOT NULL")
    if titles is not None:
        wanted = titles.select(F.col("wikipedia_title").alias("_wanted")).distinct()
        rec = rec.withColumn("_title", record_title(F.col("value")))
        rec = lookup(rec, wanted, rec["_title"] == wanted["_wanted"], "left_semi").drop("_title")
    return parse_pages(rec)
