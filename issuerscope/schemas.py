"""Declared schemas of the landed tables and of the stage tables.

Every read declares its schema instead of inferring it, so a drifted file
fails loudly instead of silently changing a column type.
"""

from pyspark.sql import types as T

from . import CONTRIBUTIONS, FEATURES, TECHNICAL

S, D, TS, DBL, LONG, INT = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ISSUERS = _struct(("ticker", S), ("issuer_name", S), ("country", S), ("exchange", S),
                  ("sector", S), ("listed_on", D), ("delisted_on", D))

QUOTES = _struct(("ticker", S), ("trade_date", D), ("adj_close", DBL), ("close", DBL),
                 ("volume", LONG), ("loaded_at", TS))

HEADLINES = _struct(("item_id", LONG), ("ticker", S), ("query", S), ("title", S), ("link", S),
                    ("published_utc", TS), ("updated_utc", TS), ("sentiment", DBL), ("lang", S),
                    ("fetched_at", TS))

FEED_PAYLOADS = _struct(("fetch_id", LONG), ("ticker", S), ("query", S), ("fetched_at", TS),
                        ("payload", S))

MACRO_PAYLOADS = _struct(("country", S), ("indicator", S), ("fetched_at", TS), ("payload", S))

LEXICON = _struct(("token", S), ("valence", DBL))

RAW_TABLES = {
    "issuers": ISSUERS,
    "quotes": QUOTES,
    "headlines": HEADLINES,
    "feed_payloads": FEED_PAYLOADS,
    "macro_payloads": MACRO_PAYLOADS,
    "lexicon": LEXICON,
}

# Stage tables.
PRICES = _struct(("date", D), ("ticker", S), ("price", DBL))
PRICE_VERSIONS = _struct(("date", D), ("ticker", S), ("price", DBL), ("loaded_at", TS))
MACRO = _struct(("date", D), ("gdp_growth", DBL), ("inflation", DBL))
NEWS = _struct(("published_utc", TS), ("ticker", S), ("query", S), ("title", S),
               ("sentiment", DBL), ("link", S), ("date", D))
NEWS_DAILY = _struct(("ticker", S), ("date", D), ("items", LONG), ("news_sent_mean", DBL),
                     ("news_sent_count", LONG), ("news_sent_neg_rate", DBL))
FEATURE_TABLE = _struct(("date", D), ("ticker", S), ("price", DBL),
                        *[(c, DBL) for c in TECHNICAL],
                        ("gdp_growth", DBL), ("inflation", DBL), ("news_sent_mean", DBL),
                        ("news_sent_count", LONG), ("news_sent_neg_rate", DBL))
LABELED = T.StructType(FEATURE_TABLE.fields + [T.StructField("fwd_ret_30d", DBL, True),
                                               T.StructField("distress", INT, True)])
MODEL = _struct(("feature", S), ("position", INT), ("mean", DBL), ("scale", DBL),
                ("coef_std", DBL), ("coef", DBL), ("intercept", DBL))
SCORES = _struct(("date", D), ("ticker", S), ("price", DBL), *[(c, DBL) for c in CONTRIBUTIONS],
                 ("score", DBL))

assert [f.name for f in FEATURE_TABLE.fields][3:] == FEATURES
