"""Sources and sinks: XML dumps (plain and gzip), dimension CSV, shards and revert events round-trip."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from revlens.operators import ingest
from revlens.sources.dumps import scan_dump, scan_dump_records, scan_siteinfo

# A made-up two-page history dump: padded and escaped titles, a redirect, a deleted contributor,
# a missing _sha1 (the sibling <sha1> applies), an empty comment and a minor edit.
DUMP = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/" version="0.10">
  <siteinfo>
    <sitename>Wikipedia</sitename><dbname>enwiki</dbname><generator>MediaWiki 1.41</generator>
    <namespaces>
      <namespace key="0" case="first-letter" />
      <namespace key="1" case="first-letter">Talk</namespace>
    </namespaces>
  </siteinfo>
  <page>
    <title>  Jane Example  </title><ns>0</ns><id>12</id>
    <revision>
      <id>100</id><timestamp>2009-04-01T12:00:00Z</timestamp>
      <contributor><username> Some Editor </username><id>7</id></contributor>
      <comment>  first draft </comment>
      <text bytes="120" sha1="aaa" />
    </revision>
    <revision>
      <id>101</id><parentid>100</parentid><timestamp>2009-04-02T12:00:00Z</timestamp>
      <contributor><ip>192.0.2.4</ip></contributor>
      <minor />
      <comment></comment>
      <text bytes="0" />
      <sha1>bbb</sha1>
    </revision>
  </page>
  <page>
    <title>Smith &amp; Party</title><ns>0</ns><id>13</id>
    <redirect title="Smith Party" />
    <revision>
      <id>200</id><timestamp>2010-01-01T00:00:00Z</timestamp>
      <contributor deleted="deleted" />
      <text bytes="5" sha1="ccc" />
    </revision>
  </page>
</mediawiki>
"""


@pytest.fixture()
def dumps(tmp_path):
    plain = tmp_path / "plain" / "enwiki-history7.xml"
    plain.parent.mkdir()
    plain.write_text(DUMP, encoding="utf-8")
    packed = tmp_path / "packed" / "enwiki-history7.xml.gz"
    packed.parent.mkdir()
    with gzip.open(packed, "wt", encoding="utf-8") as fh:
        fh.write(DUMP)
    return str(plain), str(packed)


def flat(spark, path):
    return sorted(tuple(r) for r in ingest.flatten_revisions(scan_dump(spark, path)).collect())


def test_dump_flattens_by_the_rules(spark, dumps):
    rows = flat(spark, dumps[0])
    assert rows == [
        (12, "Jane Example", False, None, 100, None, "2009-04-01T12:00:00Z", "Some Editor", 7, None, "first draft",
         False, 120, "aaa", "7"),
        (12, "Jane Example", False, None, 101, 100, "2009-04-02T12:00:00Z", None, None, "192.0.2.4", None,
         True, 0, "bbb", "7"),
        (13, "Smith & Party", True, "Smith Party", 200, None, "2010-01-01T00:00:00Z", None, None, None, None,
         False, 5, "ccc", "7"),
    ]


def test_gzip_dump_reads_the_same(spark, dumps):
    assert flat(spark, dumps[0]) == flat(spark, dumps[1])


def test_siteinfo(spark, dumps):
    row = scan_siteinfo(spark, dumps[0]).collect()[0]
    assert (row.sitename, row.dbname) == ("Wikipedia", "enwiki")
    spaces = [(n._key, n._VALUE) for n in row.namespaces.namespace]
    assert spaces == [(0, None), (1, "Talk")]


def test_missing_dump_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        scan_dump(spark, str(tmp_path / "absent.xml")).count()


def test_record_reader_matches_xml_reader(spark, dumps):
    for path in dumps:
        a = ingest.flatten_revisions(scan_dump(spark, path))
        b = ingest.flatten_revisions(scan_dump_records(spark, path))
        assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_record_reader_splits_a_large_plain_file(spark, tmp_path):
    page = DUMP[DUMP.index("  <page>"):DUMP.index("  </page>") + len("  </page>\n")]
    head, tail = DUMP[:DUMP.index("  <page>")], "</mediawiki>\n"
    big = tmp_path / "enwiki-history9.xml"
    with open(big, "w", encoding="utf-8") as fh:
        fh.write(head)
        for _ in range(4000):
            fh.write(page)
        fh.write(tail)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        df = scan_dump_records(spark, str(big))
        assert df.rdd.getNumPartitions() > 1
        assert df.count() == 4000
        assert ingest.flatten_revisions(df).count() == 8000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_bzip2_dump_is_split_and_reads_the_same(spark, tmp_path):
    import bz2

    page = DUMP[DUMP.index("  <page>"):DUMP.index("  </page>") + len("  </page>\n")]
    head, tail = DUMP[:DUMP.index("  <page>")], "</mediawiki>\n"
    text = head + page * 6000 + tail
    plain = tmp_path / "enwiki-history3.xml"
    plain.write_text(text, encoding="utf-8")
    packed = tmp_path / "enwiki-history3.xml.bz2"
    packed.write_bytes(bz2.compress(text.encode("utf-8"), compresslevel=1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        a = scan_dump_records(spark, str(packed))
        assert a.rdd.getNumPartitions() > 1
        assert a.count() == 6000
        b = scan_dump_records(spark, str(plain))
        assert sorted(map(repr, ingest.flatten_revisions(a).collect())) == sorted(
            map(repr, ingest.flatten_revisions(b).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
