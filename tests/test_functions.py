"""Column rules on hand-picked values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.functions.editorfn import with_editor
from revlens.functions.textfn import blank_to_null, contains_any, party_group, strip, to_long
from revlens.functions.timefn import duration_label, iso_instant, week_label
from revlens.operators.trends import election_calendar


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_iso_instants(spark):
    got = one_column(spark, [
        "2009-04-01T12:00:00Z", "2009-04-01 12:00:00", " 2009-04-01T12:00:00 ", "2009-04-01T12:00:00.250Z",
        "2009-02-30T00:00:00Z", "2009-04-01T12:00:00+02:00", "2009-04-01", "", None, "yesterday",
    ], iso_instant)
    base = dt.datetime(2009, 4, 1, 12, 0, 0)
    assert got[:4] == [base, base, base, base + dt.timedelta(milliseconds=250)]
    assert got[4:] == [None] * 6


def test_strings(spark):
    assert one_column(spark, ["  a b  ", "\tx ", "", None], strip) == ["a b", "x", "", None]
    assert one_column(spark, ["  ", " z ", None], blank_to_null) == [None, "z", None]
    assert one_column(spark, [" 42 ", "4x", "", None], to_long) == [42, None, None, None]
    hits = one_column(spark, ["Reverted edits", "RV/V", "rollback!", "copyedit", None], contains_any)
    assert hits == [True, True, True, False, False]
    groups = one_column(spark, ["Democratic-Republican Party", "REPUBLICAN", "Libertarian Party", "", None,
                                "Green Party"], party_group)
    assert groups == ["Democrat", "Republican", "Libertarian", "Other", "Other", "Other"]


def test_duration_labels(spark):
    got = one_column(spark, [None, -1.0, 900.0, 0.25 * 86400, 3.5 * 86400, 400 * 86400.0], duration_label, "double")
    # 900 s is exactly 0.25 h: an exact half rounds to even, as Python's "{:.1f}" formatting does.
    assert got == ["N/A", "N/A", "0.2 hours", "6.0 hours", "3.5 days", "1.10 years"]


def test_week_label_runs_monday_to_sunday(spark):
    got = one_column(spark, [dt.datetime(2005, 12, 4, 23, 0), dt.datetime(2005, 12, 5, 0, 0)], week_label, "timestamp")
    assert got == ["2005-11-28/2005-12-04", "2005-12-05/2005-12-11"]


def test_election_days(spark):
    days = {r.year: r.election_date for r in election_calendar(spark).collect()}
    assert sorted(days) == list(range(2002, 2025, 2))
    # 1 November 2016 was a Tuesday, so the election falls a week later.
    assert days[2016] == dt.date(2016, 11, 8) and days[2020] == dt.date(2020, 11, 3)
    assert all(d.weekday() == 1 and 2 <= d.day <= 8 and d.month == 11 for d in days.values())


def test_editor_ids(spark):
    # Made-up contributors: an IP, a padded name, a bot-like name, neither, and both.
    rows = [("192.0.2.1", None), (None, " Padded "), (None, "CleanupBOT"), (None, None), ("192.0.2.9", "Named")]
    df = with_editor(spark.createDataFrame(rows, "contributor_ip string, contributor_username string"))
    got = [(r.vandal_id, r.is_anon, r.is_bot) for r in df.collect()]
    assert got == [("ip:192.0.2.1", True, False), ("u: Padded ", False, False), ("u:CleanupBOT", False, True),
                   ("u:None", False, False), ("ip:192.0.2.9", True, False)]
