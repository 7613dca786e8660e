"""RSS feed downloads to headline rows, and the news table of a day.

Payloads are parsed with Spark's built-in ``from_xml``; a document that is
not well formed lands in the corrupt-record column instead of failing the
job.  Element texts keep their spacing; entities and CDATA are resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import iso8601_to_timestamp, query_term, rfc822_to_timestamp, utc_day
from ..functions.sentiment import score_titles

RSS_SCHEMA = ("channel struct<item: array<struct<title: string, link: string, pubDate: string, "
              "updated: string>>>, _corrupt_record string")
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record",
               "mode": "PERMISSIVE"}
FEED_ITEM_LIMIT = 200  # items read per feed, counted before the recency filter


def parse_feeds(payloads: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed RSS document) to each payload row.  It is NULL
    if anything but space, comments and instructions follows the document.
    CDATA sections and comments go first, as they may quote the closing tag."""
    markup = F.regexp_replace("payload", r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>", "")
    after = F.regexp_extract(markup, r"(?s)</rss\s*>(.*)$", 1)
    return payloads.withColumn("_doc", F.when(~F.coalesce(after, F.lit("")).rlike(r"\S"),
                                              F.from_xml("payload", RSS_SCHEMA, XML_OPTIONS)))


def _items(doc: str = "_doc"):
    return F.col(f"{doc}.channel.item")


def feed_items(payloads: DataFrame) -> DataFrame:
    """One row per ``<item>`` of every well-formed feed, numbered 1, 2, ... in
    document order: title, link (NULL when absent) and publication time
    (``pubDate``, else ``updated``, in UTC whole seconds)."""
    parsed = parse_feeds(payloads).where(F.col("_doc._corrupt_record").isNull())
    exploded = parsed.select("fetch_id", "ticker", "query", "fetched_at",
                             F.posexplode(_items()).alias("_pos", "_it"))
    published = F.coalesce(rfc822_to_timestamp(F.col("_it.pubDate")), iso8601_to_timestamp(F.col("_it.updated")))
    return exploded.select("fetch_id", "ticker", "query", "fetched_at",
                           (F.col("_pos") + 1).cast("int").alias("position"),
                           F.col("_it.title").alias("title"), F.col("_it.link").alias("link"),
                           published.alias("published_utc"))


def feed_quarantine(payloads: DataFrame) -> DataFrame:
    """Downloads that give no item, with the first reason that applies:
    ``missing`` (NULL or blank), ``malformed`` (not a well-formed document),
    ``no_items``.  Row-local: no shuffle."""
    parsed = parse_feeds(payloads)
    reason = (F.when(F.col("payload").isNull() | F.col("payload").rlike(r"^\s*$"), F.lit("missing"))
               .when(F.col("_doc").isNull() | F.col("_doc._corrupt_record").isNotNull(), F.lit("malformed"))
               .when(F.coalesce(F.size(_items()), F.lit(0)) <= 0, F.lit("no_items")))
    return (parsed.select("fetch_id", "ticker", "fetched_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def feed_history(payloads: DataFrame) -> DataFrame:
    """Every dated article of all downloads, once for each ticker, with its first and last sighting.

    A link identifies an article; without one, its title and time do.  The
    latest download that holds the article gives title and time.
    """
    title, link = F.coalesce("title", F.lit("")), F.coalesce("link", F.lit(""))
    items = (feed_items(payloads).where(F.col("published_utc").isNotNull())
             .withColumns({"title": title, "link": link})
             .withColumn("_unlinked", F.when(F.col("link") == "", F.struct("title", "published_utc"))))
    newest = F.max_by(F.struct("title", "published_utc"), F.struct("fetched_at", "fetch_id", -F.col("position")))
    articles = items.groupBy("ticker", "link", "_unlinked").agg(
        newest.alias("_newest"), F.count_distinct("fetch_id").alias("downloads"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    return articles.select("ticker", "link", "_newest.*", "downloads", "first_fetched_at", "last_fetched_at")


def latest_fetches(payloads: DataFrame, as_of, tickers=None) -> DataFrame:
    """Each ticker's latest download before the end of ``as_of`` (by fetch
    time, then fetch id)."""
    end = F.to_timestamp(F.date_add(F.lit(as_of).cast("date"), 1))
    p = payloads.where(F.col("fetched_at") < end)
    if tickers is not None:
        p = p.where(F.col("ticker").isin(list(tickers)))
    latest = p.groupBy("ticker").agg(
        F.max_by(F.struct("fetch_id", "query", "fetched_at", "payload"),
                 F.struct("fetched_at", "fetch_id")).alias("_f"))
    return latest.select("_f.fetch_id", "ticker", "_f.query", "_f.fetched_at", "_f.payload")


def news_from_feeds(payloads: DataFrame, lexicon: DataFrame, as_of, lookback_days: int = 90,
                    tickers=None) -> tuple[DataFrame, DataFrame]:
    """The news table as of a day, and the quarantine of the feeds used.

    Per ticker only the latest download counts; its first 200 items (undated
    ones included in the count) are kept, then undated items and items before
    00:00 UTC of ``as_of - lookback_days`` are dropped (no upper bound, no
    de-duplication).  Missing title or link become ``""``; ``query`` is the
    ticker cut at its first dot; ``sentiment`` is the rule-based title score.
    """
    chosen = latest_fetches(payloads, as_of, tickers)
    since = F.to_timestamp(F.date_sub(F.lit(as_of).cast("date"), lookback_days))
    items = (feed_items(chosen)
             .where((F.col("position") <= FEED_ITEM_LIMIT) & F.col("published_utc").isNotNull()
                    & (F.col("published_utc") >= since)))
    items = items.select("fetch_id", "position", "published_utc", "ticker",
                         F.coalesce("title", F.lit("")).alias("title"), F.coalesce("link", F.lit("")).alias("link"))
    scored = score_titles(items, ["fetch_id", "position"], lexicon)
    news = scored.select("published_utc", "ticker", query_term("ticker").alias("query"), "title", "sentiment",
                         "link", utc_day("published_utc").alias("date"))
    return news, feed_quarantine(chosen)
