"""Raw dumps held as bytes: every value against Python's own XML parser, packed in one or several streams."""

from __future__ import annotations

import bz2
import gzip
import re
from collections import Counter
from xml.etree import ElementTree

import pytest

from revlens.plans import ingest
from revlens.sources.dumps import archived_records

SPACE = "{http://www.mediawiki.org/xml/export-0.11/}"

# A made-up dump: titles with entities of every kind, a page without id, escaped markup in a comment.
HEAD = '<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.11/"><siteinfo><sitename>Demo</sitename></siteinfo>\n'
PAGES = [f"""<page><title> {title} </title><ns>0</ns>{f"<id>{i}</id>" if i else ""}<redirect title=" Elsewhere &amp; more " />
<revision><id>{10 * i + 1}</id><timestamp>2020-01-01T00:00:00Z</timestamp><contributor deleted="deleted" /><minor/>
<comment> says &lt;/page&gt; &lt;title&gt;x&lt;/title&gt; </comment><text bytes="5" /><sha1>abc</sha1></revision>
<revision><id>{10 * i + 2}</id><parentid>{10 * i + 1}</parentid><timestamp>2020-01-02T00:00:00Z</timestamp><contributor><username>Zoë</username><id>7</id></contributor>
<comment deleted="deleted" /><text bytes="6" sha1="def" /><sha1>def</sha1></revision></page>
""" for i, title in enumerate(["O&#39;Neil", "O&#x27;Hara", "Caf&#233; &amp;amp; Bar", "Łódź", "Unwanted"])]
TITLES = ["O'Neil", "O'Hara", "Café &amp; Bar", "Łódź", "O'Neil", "Absent"]


def unpack(name: str, content: bytes) -> str:
    return (gzip.decompress(content) if name.endswith(".gz") else bz2.decompress(content) if name.endswith(".bz2") else content).decode()


def plain_rows(files, titles):
    """Rows and pages scanned and matched, by Python's parser."""
    scanned, matched = Counter(), Counter()
    rows = []
    told = lambda value: (value or "").strip() or None
    number = lambda value: int(told(value)) if told(value) else None
    for name, content in files:
        shard = re.search(r"(\d+)$", re.sub(r"\.xml(\.gz|\.bz2)?$", "", name))[1]
        for page in ElementTree.fromstring(unpack(name, content)).iter(f"{SPACE}page"):
            scanned[name] += 1
            get = lambda node, path: None if node is None else node.findtext("/".join(SPACE + p for p in path.split("/")))
            title, redirect = told(get(page, "title")), page.find(f"{SPACE}redirect")
            if title not in titles:
                continue
            matched[name] += 1
            for r in page.findall(f"{SPACE}revision"):
                text = r.find(f"{SPACE}text")
                sha = None if text is None else told(text.get("sha1"))
                rows.append((number(get(page, "id")) or 0, title, redirect is not None, None if redirect is None else told(redirect.get("title")),
                             number(get(r, "id")), number(get(r, "parentid")), told(get(r, "timestamp")), told(get(r, "contributor/username")),
                             number(get(r, "contributor/id")), told(get(r, "contributor/ip")), told(get(r, "comment")), r.find(f"{SPACE}minor") is not None,
                             None if text is None else number(text.get("bytes")), sha or told(get(r, "sha1")), shard))
    return rows, scanned, matched


@pytest.fixture(scope="module")
def files():
    first, rest = (HEAD + "".join(PAGES[:2])).encode(), ("".join(PAGES[2:]) + "</mediawiki>").encode()
    return [("demo-1.xml", first + rest), ("demo-2.xml.gz", gzip.compress(first) + gzip.compress(rest)), ("demo-3.xml.bz2", bz2.compress(first) + bz2.compress(rest)),
            ("demo-4.xml.gz", gzip.compress((HEAD + "</mediawiki>").encode()))]


def test_archives_match_a_plain_parse(spark, files, tmp_path):
    titles = spark.createDataFrame([(t,) for t in TITLES], "wikipedia_title string")
    held = spark.createDataFrame(files, "file_name string, content binary")
    rows, scanned, matched = plain_rows(files, TITLES)
    for piece in (1 << 20, 300):  # whole pages, and pages cut between revisions
        out = str(tmp_path / f"shards-{piece}")
        report = ingest.ingest_records(archived_records(held, piece), titles, out).collect()
        got = ingest.read_shards(spark, out)
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows))
        assert {r[0]: tuple(r[1:]) for r in report} == {name: (scanned[name], matched[name], 2 * matched[name]) for name, _ in files} | {None: (15, 12, 24)}
        assert [r[0] for r in spark.read.text(f"{out}-titles").collect()] == sorted(set(TITLES) - {"Absent"})
    assert not (tmp_path / "shards-300" / "shard=4").exists()


def test_files_named_by_a_pattern_give_the_same(spark, files, tmp_path):
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    titles = spark.createDataFrame([(t,) for t in TITLES], "wikipedia_title string")
    ingest.ingest_xml_dumps(spark, str(tmp_path / "demo-*"), titles, str(tmp_path / "out"))
    got = ingest.read_shards(spark, str(tmp_path / "out")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_rows(files, TITLES)[0]))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.ingest_xml_dumps(spark, str(tmp_path / "missing.xml"), titles, str(tmp_path / "none"))


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_dump_tables(spark, request, tables):
    root = request.getfixturevalue(tables)
    files = [tuple(r) for r in spark.read.parquet(f"{root}/xml_dump_files.parquet").select("file_name", "content").collect()]
    titles = {r[0] for r in spark.read.parquet(f"{root}/wiki_titles.parquet").select("wikipedia_title").collect()}
    got = ingest.ingest_dump_archives(spark, root).collect()
    rows, _, _ = plain_rows(files, titles)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows)) and rows
