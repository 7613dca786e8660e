"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; every other value (0.0 and infinities included) is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio_minus_one(num: Column, den: Column) -> Column:
    """``num / den - 1`` in doubles; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num, den) - F.lit(1.0)


def query_term(ticker: str | Column) -> Column:
    """News search term of a ticker: the text before its first dot, case kept."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.regexp_extract(t, r"^([^.]*)", 1)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp; the jobs run with session zone UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


# RFC 822 zone names and their UTC offsets.
RFC822_ZONES = {"UT": "+0000", "GMT": "+0000", "Z": "+0000", "UTC": "+0000",
                "EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500",
                "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700"}


def rfc822_to_timestamp(text: str | Column) -> Column:
    """Parse an RFC 822 date such as ``Mon, 01 Jan 2024 10:00:00 GMT``.

    The weekday is ignored (dropped before parsing); the zone names of
    ``RFC822_ZONES`` and numeric offsets such as ``+0530`` are honoured, a
    missing zone is read as UTC; two-digit years lie in 1970 to 2069.  Any other
    text gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    body = F.trim(F.regexp_replace(c, r"^\s*[A-Za-z]{3,},\s*", ""))
    for name, offset in RFC822_ZONES.items():
        body = F.regexp_replace(body, rf"\s+{name}$", f" {offset}")
    body = F.regexp_replace(body, r"\s+", " ")
    body = F.regexp_replace(body, r"^(\d{1,2} [A-Za-z]{3}) ([7-9]\d) ", "$1 19$2 ")
    body = F.regexp_replace(body, r"^(\d{1,2} [A-Za-z]{3}) ([0-6]\d) ", "$1 20$2 ")
    with_offset = F.coalesce(
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm Z")),
    )
    no_offset = F.coalesce(
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss")),
        F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm")),
    )
    return F.date_trunc("second", F.coalesce(with_offset, no_offset))


def iso8601_to_timestamp(text: str | Column) -> Column:
    """Parse an ISO 8601 timestamp (``2024-01-02T03:04:05Z``, with offset or
    fraction); a value without a zone is read as UTC. Unparseable gives NULL."""
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    parsed = F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]X")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
    )
    return F.date_trunc("second", parsed)
