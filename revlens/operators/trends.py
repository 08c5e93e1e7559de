"""Party, time and page reports over vandalism rows.

``v`` below is the output of :func:`vandalism_rows`: vandalism events with a
parsed ``time`` and negative latencies turned into null.  All aggregates are
partial + final hash aggregates; rankings use Spark's top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.constants import (
    ELECTION_FIRST_YEAR, ELECTION_LAST_YEAR, ELECTION_WINDOW_DAYS, ERA_CUTOFF, PARTIES,
)
from revlens.functions.timefn import iso_instant, month_start, quarter_start, week_label
from revlens.operators.joins import with_totals
from revlens.operators.ordered import largest_gap
from revlens.operators.stats import exact_quantiles


def vandalism_rows(events: DataFrame) -> DataFrame:
    """Vandalism rows only; a negative latency becomes null; adds ``time``."""
    lat = F.col("restoration_time_seconds")
    return (
        events.where(F.col("event_type") == "vandalism")
        .withColumn("restoration_time_seconds", F.when(lat >= 0, lat))
        .withColumn("time", iso_instant("timestamp"))
    )


def since(v: DataFrame, cutoff: str = ERA_CUTOFF) -> DataFrame:
    """Rows at or after ``cutoff``; unknown times are dropped."""
    return v.where(F.col("time") >= iso_instant(F.lit(cutoff)))


def since_counts(v: DataFrame, cutoff: str = ERA_CUTOFF) -> DataFrame:
    """Rows at or after ``cutoff`` and rows before it; unknown times count in neither."""
    c = iso_instant(F.lit(cutoff))
    return v.agg(F.count_if(F.col("time") >= c).alias("kept"), F.count_if(F.col("time") < c).alias("excluded"))


def party_frame(spark: SparkSession, parties: Sequence[str] = PARTIES) -> DataFrame:
    """The fixed party list with its order."""
    return spark.createDataFrame([(p, i) for i, p in enumerate(parties)], "party string, party_order int")


def _ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(r, F.lit(zero)) if zero is not None else r


def party_counts(v: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Rows per party, zero-filled, with the most and least hit party flagged."""
    counts = v.groupBy(F.col("party_group").alias("party")).agg(F.count(F.lit(1)).alias("n"))
    p = party_frame(v.sparkSession, parties).join(counts, "party", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy()  # four rows
    p = p.withColumn("pct", _ratio(100 * F.col("n"), F.sum("n").over(w)))
    most = F.row_number().over(Window.orderBy(F.desc("n"), "party_order"))
    least = F.row_number().over(Window.orderBy(F.asc("n"), "party_order"))
    p = p.withColumn("is_most", most == 1).withColumn("is_least", least == 1)
    return p.orderBy("party_order").select("party", F.col("n").cast("long").alias("n"), "pct", "is_most", "is_least")


def party_restoration(v: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Mean and exact median restoration hours per party; null without values."""
    hours = v.select(F.col("party_group").alias("party"), (F.col("restoration_time_seconds") / 3600.0).alias("h"))
    means = hours.groupBy("party").agg(F.avg("h").alias("mean_hours"))
    medians = exact_quantiles(hours, ["party"], "h", {"median_hours": 0.5})
    p = party_frame(v.sparkSession, parties).join(means, "party", "left").join(medians, "party", "left")
    return p.orderBy("party_order").select("party", "mean_hours", "median_hours")


def restoration_by_year(v: DataFrame) -> DataFrame:
    """Per party and UTC year of the edit: rows, and mean and exact median restoration hours.

    Rows without a time are left out; latencies that are null (or were
    negative) count as rows but not in the mean and median.
    """
    t = v.where(F.col("time").isNotNull()).select(
        F.col("party_group").alias("party"), F.year("time").alias("year"),
        (F.col("restoration_time_seconds") / 3600.0).alias("h"))
    counts = t.groupBy("party", "year").agg(F.count(F.lit(1)).alias("n"), F.avg("h").alias("mean_hours"))
    medians = exact_quantiles(t, ["party", "year"], "h", {"median_hours": 0.5})
    order = party_frame(v.sparkSession)
    return counts.join(medians, ["party", "year"], "left").join(F.broadcast(order), "party", "left").orderBy(
        "year", F.asc_nulls_last("party_order"), "party").select(
        "party", "year", F.col("n").cast("long").alias("n"), "mean_hours", "median_hours")


def _top(df: DataFrame, label: str, n: int, label_order: Column | None = None) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), label_order if label_order is not None else F.asc(label)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), label_order if label_order is not None else F.asc(label)))
    return top.select(rank.cast("int").alias("rank"), label, "n")


def top_months(v: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest yyyy-MM months, ties by label."""
    m = v.where(F.col("time").isNotNull()).select(F.date_format("time", "yyyy-MM").alias("month"))
    return _top(m, "month", n)


def top_weeks(v: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest Monday-to-Sunday weeks, ties by label."""
    w = v.where(F.col("time").isNotNull()).select(week_label(F.col("time")).alias("week"))
    return _top(w, "week", n)


def longest_gap(v: DataFrame) -> DataFrame:
    """The longest gap between consecutive times, with whole days."""
    g = largest_gap(v, "time")
    return g.withColumn("days", F.floor(F.col("seconds") / 86400).cast("long"))


def election_calendar(
    spark: SparkSession, first: int = ELECTION_FIRST_YEAR, last: int = ELECTION_LAST_YEAR
) -> DataFrame:
    """Election day of each even year: the Tuesday after 1 November (2-8 November)."""
    years = spark.range(first, last + 1, 2).select(F.col("id").cast("int").alias("year"))
    return years.select("year", F.next_day(F.make_date("year", F.lit(11), F.lit(1)), "TUE").alias("election_date"))


def election_proximity(v: DataFrame, elections: DataFrame, days: int = ELECTION_WINDOW_DAYS) -> DataFrame:
    """Rows in the ``days`` before and after each election day (00:00 UTC).

    The interval join is an equi-join on the calendar day: each election is
    expanded to its 2 × ``days`` days, a table bounded by the calendar size.
    """
    span = elections.select(
        "year", "election_date",
        F.explode(F.sequence(F.date_sub("election_date", days), F.date_add("election_date", days - 1))).alias("day"),
    )
    daily = v.where(F.col("time").isNotNull()).groupBy(F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    j = F.broadcast(span).join(daily, "day")
    c = j.groupBy("year", "election_date").agg(
        F.sum(F.when(F.col("day") < F.col("election_date"), F.col("n")).otherwise(0)).cast("long").alias("n_before"),
        F.sum(F.when(F.col("day") >= F.col("election_date"), F.col("n")).otherwise(0)).cast("long").alias("n_after"),
    )
    c = c.where((F.col("n_before") > 0) | (F.col("n_after") > 0))
    change = F.when(F.col("n_before") > 0, 100.0 * (F.col("n_after") - F.col("n_before")) / F.col("n_before"))
    return c.withColumn("change_pct", change).orderBy("year")


def page_counts(v: DataFrame) -> DataFrame:
    """Rows per page and party."""
    return v.groupBy("page_title", "party_group").agg(F.count(F.lit(1)).alias("n"))


def most_vandalized(v: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pages with the most rows, ties by title."""
    order = [F.desc("n"), F.asc("page_title"), F.asc("party_group")]
    top = page_counts(v).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "page_title", "party_group", "n")


def least_vandalized(v: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pages with the fewest rows, ties by title."""
    order = [F.asc("n"), F.asc("page_title"), F.asc("party_group")]
    top = page_counts(v).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "page_title", "party_group", "n")


def restoration_ranking(v: DataFrame, n: int = 5, min_events: int = 5) -> DataFrame:
    """Pages with the fastest and slowest exact median restoration, both ends."""
    events = v.groupBy("page_title").agg(F.count(F.lit(1)).alias("events"))
    hours = v.select("page_title", (F.col("restoration_time_seconds") / 3600.0).alias("h"))
    med = exact_quantiles(hours, ["page_title"], "h", {"median_hours": 0.5})
    pages = events.where(F.col("events") >= min_events).join(med, "page_title")
    out = []
    for end, order in (("fastest", F.asc("median_hours")), ("slowest", F.desc("median_hours"))):
        top = pages.orderBy(order, F.asc("page_title")).limit(n)
        rank = F.row_number().over(Window.orderBy(order, F.asc("page_title"))).cast("int")
        out.append(top.select(F.lit(end).alias("end"), rank.alias("rank"), "page_title", "median_hours", "events"))
    return out[0].unionByName(out[1])


def method_breakdown(v: DataFrame) -> DataFrame:
    """Rows and share per detection method, largest first."""
    counts = v.groupBy("detection_method").agg(F.count(F.lit(1)).alias("n"))
    total = v.agg(F.count(F.lit(1)).alias("_total"))
    return with_totals(counts, total).select("detection_method", "n", _ratio(100 * F.col("n"), F.col("_total")).alias("pct")).orderBy(F.desc("n"), "detection_method")


def method_by_party(v: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Per party: vandalism rows, rows whose revert is also named in the restoring comment, and that share.

    All four parties are listed; the share is null for a party without rows.
    """
    c = v.groupBy(F.col("party_group").alias("party")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("detection_method") == "both").alias("corroborated"))
    p = party_frame(v.sparkSession, parties).join(c, "party", "left").orderBy("party_order")
    n, both = F.coalesce("n", F.lit(0)).cast("long"), F.coalesce("corroborated", F.lit(0)).cast("long")
    return p.select("party", n.alias("n"), both.alias("corroborated"), _ratio(100 * both, n, None).alias("corroborated_pct"))


def contributor_split(v: DataFrame) -> DataFrame:
    """Rows with an IP and rows with a username, counted independently, with shares."""
    a = v.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("contributor_ip").alias("with_ip"),
        F.count("contributor_username").alias("with_username"),
    )
    return a.select(
        "rows", "with_ip", "with_username",
        _ratio(100 * F.col("with_ip"), F.col("rows"), None).alias("ip_pct"),
        _ratio(100 * F.col("with_username"), F.col("rows"), None).alias("username_pct"),
    )


def party_time_series(v: DataFrame, grains: Sequence[str] = ("month", "quarter"), parties: Sequence[str] = PARTIES) -> DataFrame:
    """Rows per period and party, one column per party; empty periods are absent."""
    t = v.where(F.col("time").isNotNull())
    starts = {"month": month_start, "quarter": quarter_start}
    parts = []
    for g in grains:
        parts.append(t.select(F.lit(g).alias("grain"), starts[g](F.col("time")).alias("period"), "party_group"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    piv = u.groupBy("grain", "period").pivot("party_group", list(parties)).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(p), F.lit(0)).cast("long").alias(p.lower()) for p in parties]
    return piv.select("grain", "period", *cols).orderBy("grain", "period")


def normalized_rates(v: DataFrame, party_map: DataFrame, parties: Sequence[str] = PARTIES) -> DataFrame:
    """Vandalism per article of each party against its share of the dimension's rows."""
    articles = party_map.groupBy(F.col("party_group").alias("party")).agg(F.count(F.lit(1)).alias("articles"))
    n = v.groupBy(F.col("party_group").alias("party")).agg(F.count(F.lit(1)).alias("n"))
    p = party_frame(v.sparkSession, parties).join(articles, "party", "left").join(n, "party", "left")
    p = p.withColumn("articles", F.coalesce("articles", F.lit(0))).withColumn("n", F.coalesce("n", F.lit(0)))
    tot_v = v.agg(F.count(F.lit(1)).alias("_tv"))
    all_a = party_map.agg(F.count(F.lit(1)).alias("_ta"))
    p = with_totals(with_totals(p, tot_v), all_a)
    return p.orderBy("party_order").select(
        "party",
        F.col("articles").cast("long").alias("articles"),
        F.col("n").cast("long").alias("n"),
        _ratio(F.col("n"), F.col("articles")).alias("per_article"),
        _ratio(100 * F.col("articles"), F.col("_ta")).alias("pct_articles"),
        _ratio(100 * F.col("n"), F.col("_tv")).alias("pct_vandalism"),
    )


MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")


def seasonality(v: DataFrame) -> DataFrame:
    """Twelve calendar months: totals over all years, yearly average, peak and low."""
    spark = v.sparkSession
    t = v.where(F.col("time").isNotNull())
    totals = t.groupBy(F.month("time").alias("month")).agg(F.count(F.lit(1)).alias("total"))
    years = t.agg((F.max(F.year("time")) - F.min(F.year("time")) + 1).alias("_years"))
    months = spark.createDataFrame([(i + 1, m) for i, m in enumerate(MONTH_NAMES)], "month int, name string")
    m = with_totals(months.join(totals, "month", "left").withColumn("total", F.coalesce("total", F.lit(0))), years)
    hit = F.col("total") > 0
    peak = F.row_number().over(Window.orderBy(F.desc(F.when(hit, F.col("total"))), "month"))
    low = F.row_number().over(Window.orderBy(F.asc_nulls_last(F.when(hit, F.col("total"))), "month"))
    return m.select(
        "month", "name", F.col("total").cast("long").alias("total"),
        _ratio(F.col("total"), F.col("_years")).alias("avg_per_year"),
        (hit & (peak == 1)).alias("is_peak"), (hit & (low == 1)).alias("is_low"),
    ).orderBy("month")


def vandalism_spikes(v: DataFrame) -> DataFrame:
    """Days with at least five rows on a page, and over five times its daily mean of the 90 days before.

    Rows are counted per page and day first, so ordering a page's days is
    little work however often the page is hit.
    """
    days = v.where(F.col("time").isNotNull()).groupBy("page_title", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("page_title").orderBy(F.unix_date("day")).rangeBetween(-90, -1)
    found = days.withColumn("prior", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"))
    return found.where((F.col("n") >= 5) & (18 * F.col("n") > F.col("prior"))).select("page_title", "day", "n", "prior")


def restorers_by_year(events: DataFrame) -> DataFrame:
    """Restorations per year by bots, people and anonymous editors, and how long the oldest damage had stood.

    Takes revert events of both types.  Negative and unknown latencies are
    ignored; restorations without any count, but not in the median.
    """
    damage = vandalism_rows(events).where("restoration_time_seconds IS NOT NULL").groupBy("vandalism_group_id").agg(
        (F.max("restoration_time_seconds") / 3600.0).alias("hours"))
    bot = F.lower("contributor_username").contains("bot")
    who = F.when(F.col("contributor_ip").isNotNull(), "anonymous").when(bot, "bot").otherwise("human")
    rows = events.where(F.col("event_type") == "restoration").withColumn("year", F.year(iso_instant("timestamp"))).where("year IS NOT NULL")
    rows = rows.select("year", who.alias("restorer"), "vandalism_group_id").join(damage, "vandalism_group_id", "left")
    n = rows.groupBy("year", "restorer").agg(F.count(F.lit(1)).alias("restorations"))
    share = 100.0 * F.col("restorations") / F.sum("restorations").over(Window.partitionBy("year"))  # three rows per year
    median = exact_quantiles(rows, ["year", "restorer"], "hours", {"median_hours": 0.5})
    return n.withColumn("pct", share).join(median, ["year", "restorer"], "left").select("year", "restorer", "restorations", "pct", "median_hours")
