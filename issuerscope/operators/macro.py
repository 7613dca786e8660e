"""Annual macro indicators: payload flattening, pivot and daily step series.

A landed payload is the JSON document an indicator service returned:
``[meta, [{"date": "2020", "value": 1.5, ...}, ...]]``.  Payloads are parsed
as VARIANT, which keeps each JSON value's type, so a year given as a string
and a value given as a number can be told apart from look-alikes.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import MAX_BROADCAST_ROWS, broadcast_if_small

# Indicator codes used by the model and the column each one feeds.
INDICATORS = {
    "NY.GDP.MKTP.KD.ZG": "gdp_growth",  # GDP growth, annual %
    "FP.CPI.TOTL.ZG": "inflation",      # consumer-price inflation, annual %
}
COLUMNS = list(INDICATORS.values())

log = logging.getLogger(__name__)

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _parsed() -> Column:
    return F.try_parse_json("payload")


def _rows_array(v: Column) -> Column:
    """Second element of a top-level array, when that element is an array."""
    return F.try_variant_get(v, "$[1]", "array<variant>")


def _entry_ok(e: Column) -> Column:
    """An element is an entry when it is an object whose ``date`` is a
    four-digit string and whose ``value`` is a JSON number."""
    date_v = F.try_variant_get(e, "$.date", "variant")
    value_v = F.try_variant_get(e, "$.value", "variant")
    value = F.try_variant_get(e, "$.value", "double")
    return ((F.schema_of_variant(date_v) == "STRING")
            & F.try_variant_get(e, "$.date", "string").rlike(r"^[0-9]{4}$")
            & F.schema_of_variant(value_v).rlike(_NUMERIC) & value.isNotNull()
            & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))))


def payload_entries(payloads: DataFrame, keep: tuple = ("country", "indicator", "fetched_at")) -> DataFrame:
    """Flatten payloads to ``(country, indicator, fetched_at, year, value)``.

    Each element that is an entry (see ``_entry_ok``) gives one row; nulls,
    strings, malformed years, non-objects and unusable payloads give nothing
    and raise nothing.  A year listed twice gives two rows.
    """
    elements = payloads.select(*keep, F.explode(_rows_array(_parsed())).alias("e"))
    e = F.col("e")
    return (elements.where(_entry_ok(e))
            .select(*keep, F.try_variant_get(e, "$.date", "string").cast("int").alias("year"),
                    F.try_variant_get(e, "$.value", "double").alias("value")))


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that give no entry, with the first reason that applies:
    ``missing`` (NULL or empty), ``not_json``, ``bad_shape`` (not an array of
    at least two elements whose second is an array), ``no_values``.
    A row-local check: no shuffle."""
    v = _parsed()
    rows = _rows_array(v)
    entries = F.size(F.filter(rows, _entry_ok))
    reason = (F.when(F.col("payload").isNull() | (F.length("payload") == 0), F.lit("missing"))
               .when(v.isNull(), F.lit("not_json"))
               .when(rows.isNull(), F.lit("bad_shape"))
               .when(entries == 0, F.lit("no_values")))
    return (payloads.select("country", "indicator", "fetched_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per ``(country, indicator)`` the latest payload that gives at least one
    entry, so a failed refetch never replaces good data (rows equal in those
    columns and ``fetched_at`` are copies)."""
    usable = payloads.where(F.size(F.filter(_rows_array(_parsed()), _entry_ok)) > 0)
    return (usable.groupBy("country", "indicator")
            .agg(F.max_by("payload", "fetched_at").alias("payload"), F.max("fetched_at").alias("fetched_at")))


def macro_pivot(payloads: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """One row per ``(country, year)`` with the mean GDP growth and inflation
    entries of each indicator's latest payload; a missing indicator is NULL."""
    p = payloads.where(F.col("indicator").isin(list(INDICATORS)))
    if countries is not None:
        p = p.where(F.col("country").isin(countries))
    entries = payload_entries(latest_payloads(p))
    aggs = [F.avg(F.when(F.col("indicator") == code, F.col("value"))).alias(name)
            for code, name in INDICATORS.items()]
    return entries.groupBy("country", "year").agg(*aggs)


def unusable_indicators(payloads: DataFrame, country: str = "IN") -> list[tuple]:
    """Model indicators of ``country`` whose latest download is skipped, as
    ``(indicator, reason)``; ``reason`` is ``no_download`` or why it gives no
    entry.  At most one row per indicator reaches the driver."""
    p = payloads.where((F.col("country") == country) & F.col("indicator").isin(list(INDICATORS)))
    latest = p.groupBy("country", "indicator").agg(
        F.max_by("payload", "fetched_at").alias("payload"), F.max("fetched_at").alias("fetched_at"))
    bad = {r["indicator"]: r["reason"] for r in payload_quarantine(latest).collect()}
    seen = {r["indicator"] for r in latest.select("indicator").collect()}
    return sorted([*bad.items(), *((i, "no_download") for i in INDICATORS if i not in seen)])


def warn_unusable(payloads: DataFrame, country: str = "IN") -> list[tuple]:
    """Log a warning for each model indicator of ``country`` whose latest download is skipped."""
    skipped = unusable_indicators(payloads, country)
    for indicator, reason in skipped:
        log.warning("latest download of macro indicator %s for %s skipped (%s)", indicator, country, reason)
    return skipped


def ingest_macro(payloads: DataFrame, country: str = "IN") -> DataFrame:
    """The macro table of one country: ``(date, gdp_growth, inflation)``, one
    row per year with a value, dated 1 January.  An indicator without
    a usable payload is simply NULL; no indicator at all gives no rows."""
    pivot = macro_pivot(payloads, [country])
    return pivot.select(F.make_date("year", F.lit(1), F.lit(1)).alias("date"), "gdp_growth", "inflation")


def daily_steps(macro: DataFrame, keys: list[str] | None = None, end=None) -> DataFrame:
    """Spread annual rows into one row per calendar day.

    Each day takes the whole latest row dated on or before it, so a NULL cell
    stays NULL for its year and a missing year repeats the previous row.  The
    series ends at the last row's date, or at ``end`` when given (the last row
    carried forward; days after ``end`` are never produced).  The window runs
    over the annual rows only (tens per key), never over the daily output.
    """
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    nxt = F.lead("date").over(w)
    stop = F.coalesce(F.date_sub(nxt, 1), F.lit(end).cast("date") if end is not None else F.col("date"))
    if end is not None:
        stop = F.least(stop, F.lit(end).cast("date"))
    cols = [c for c in macro.columns if c not in keys + ["date"]]
    spans = macro.select(*keys, "date", *cols, stop.alias("_stop")).where(F.col("date") <= F.col("_stop"))
    return spans.select(*keys, F.explode(F.sequence("date", "_stop")).alias("date"), *cols)


def with_publication_lag(macro: DataFrame, days: int) -> DataFrame:
    """Make each annual row visible only ``days`` after its 1 January, so a
    daily series built from it does not look ahead of the figure's release."""
    return macro.withColumn("date", F.date_add("date", days)) if days else macro


def attach_macro(rows: DataFrame, macro_daily: DataFrame | None,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join daily macro values by date (NULL columns when absent).  The
    daily series has one row per day and is broadcast after a size check."""
    if macro_daily is None:
        return rows.withColumn("gdp_growth", F.lit(None).cast("double")) \
                   .withColumn("inflation", F.lit(None).cast("double"))
    side, _ = broadcast_if_small(macro_daily.select("date", "gdp_growth", "inflation"), max_broadcast_rows)
    return rows.join(side, "date", "left").select(*rows.columns, "gdp_growth", "inflation")


def attach_country_macro(rows: DataFrame, issuers: DataFrame, country_daily: DataFrame,
                         max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join each row's macro values from its issuer's own country's daily
    series; NULL when the issuer, its country or that date is unknown."""
    countries = issuers.select("ticker", "country").dropDuplicates(["ticker"])
    cside, _ = broadcast_if_small(countries, max_broadcast_rows)
    mside, _ = broadcast_if_small(country_daily.select("country", "date", "gdp_growth", "inflation"),
                                  max_broadcast_rows)
    with_country = rows.join(cside, "ticker", "left")
    return (with_country.join(mside, ["country", "date"], "left")
            .select(*rows.columns, "gdp_growth", "inflation"))
