"""RSS feed parsing, quarantine and the news table of a day.  All feed
documents here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from issuerscope.functions.columns import iso8601_to_timestamp, query_term, rfc822_to_timestamp
from issuerscope.operators import feeds


def payloads(spark, docs):
    rows = [(i + 1, "ABC.NS", "ABC", dt.datetime(2025, 10, 1, i), d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "fetch_id long, ticker string, query string, fetched_at timestamp, "
                                       "payload string")


def rss(items):
    return '<?xml version="1.0"?><rss version="2.0"><channel><title>x</title>' + "".join(items) + \
           "</channel></rss>"


def test_items_positions_entities_and_dates(spark):
    doc = rss(["<item><title>  A &amp; B </title><link>l1</link><pubDate>Mon, 01 Jan 2024 10:00:00 GMT</pubDate>"
               "</item>",
               "<item><title><![CDATA[C <b> D]]></title><updated>2024-01-02T03:04:05Z</updated></item>",
               "<item><link>l3</link><pubDate>not a date</pubDate></item>"])
    out = feeds.feed_items(payloads(spark, [doc])).orderBy("position").collect()
    assert [(r.position, r.title, r.link) for r in out] == [(1, "  A & B ", "l1"), (2, "C <b> D", None),
                                                           (3, None, "l3")]
    assert out[0].published_utc == dt.datetime(2024, 1, 1, 10)
    assert out[1].published_utc == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert out[2].published_utc is None


def test_closing_tags_quoted_in_a_title_or_comment(spark):
    docs = [rss(["<item><title><![CDATA[how </rss> ends]]></title></item>"]), rss(["<!-- </rss> --><item><title>x</title></item>"]),
            rss(["<item><title>y</title></item>"]) + "<!-- </rss> -->\n", rss(["<item><title>z</title></item>"]) + "more"]
    assert {r.fetch_id: r.title for r in feeds.feed_items(payloads(spark, docs)).collect()} == {1: "how </rss> ends", 2: "x", 3: "y"}
    assert [(r.fetch_id, r.reason) for r in feeds.feed_quarantine(payloads(spark, docs)).collect()] == [(4, "malformed")]


def test_quarantine_reasons(spark):
    docs = [None, "   ", rss(["<item><title>x</title>"])[:60], rss([]), rss(["<item><title>x</title></item>"])]
    out = {r.fetch_id: r.reason for r in feeds.feed_quarantine(payloads(spark, docs)).collect()}
    assert out == {1: "missing", 2: "missing", 3: "malformed", 4: "no_items"}
    assert feeds.feed_items(payloads(spark, docs)).count() == 1


def test_first_200_items_then_recency(spark):
    items = ["<item><title>undated</title></item>"] + \
            [f"<item><title>t{i}</title><pubDate>Wed, 01 Oct 2025 12:00:00 GMT</pubDate></item>" for i in range(200)]
    lexicon = spark.createDataFrame([("gain", 1.9)], "token string, valence double")
    news, quarantine = feeds.news_from_feeds(payloads(spark, [rss(items)]), lexicon, "2025-10-05", 90)
    rows = news.collect()
    assert len(rows) == 199 and quarantine.count() == 0
    assert {r.query for r in rows} == {"ABC"} and {r.link for r in rows} == {""}
    assert {r.date for r in rows} == {dt.date(2025, 10, 1)}


def test_latest_fetch_before_end_of_day_counts(spark):
    early = rss(["<item><title>old</title><pubDate>Wed, 01 Oct 2025 12:00:00 GMT</pubDate></item>"])
    late = rss(["<item><title>new</title><pubDate>Wed, 01 Oct 2025 12:00:00 GMT</pubDate></item>"])
    p = payloads(spark, [early, late]).withColumn(
        "fetched_at", F.when(F.col("fetch_id") == 2, F.lit(dt.datetime(2025, 10, 6, 1))).otherwise(F.col("fetched_at")))
    lexicon = spark.createDataFrame([("gain", 1.9)], "token string, valence double")
    news, _ = feeds.news_from_feeds(p, lexicon, "2025-10-05")
    assert [r.title for r in news.collect()] == ["old"]


def test_scalar_parsers(spark):
    df = spark.createDataFrame([("BRK.B.X", "Tue, 5 Mar 2024 07:08:09 +0530", "2024-03-05T07:08:09+05:30"),
                                ("ABC", "garbage", "2024-03-05T07:08:09.250Z"),
                                ("X.Y", "05 Mar 2024 01:00 EST", "2024-03-05 06:00:00")], "t string, r string, i string")
    out = df.select(query_term("t").alias("q"), rfc822_to_timestamp("r").alias("r"),
                    iso8601_to_timestamp("i").alias("i")).collect()
    assert [r.q for r in out] == ["BRK", "ABC", "X"]
    assert out[0].r == dt.datetime(2024, 3, 5, 1, 38, 9) == out[0].i
    assert out[1].r is None and out[1].i == dt.datetime(2024, 3, 5, 7, 8, 9)
    assert out[2].q == "X" and out[2].r == dt.datetime(2024, 3, 5, 6, 0) == out[2].i
