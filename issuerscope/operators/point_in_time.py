"""Technical factors and news as they were known at the end of each day.

Every row (ticker, date) is computed from the quotes that had landed by then, so
two rows of one ticker may rest on different versions of the same session, and on
different calendars.  Each ticker's versions are replayed once in landing order;
at the end of each session the last 90 known rows are noted, and all factors are
then computed on these rows together.  The calendar (a row for each session day,
with the day it became known) is the only thing that all tickers share.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import TECHNICAL
from ..functions.columns import nan_to_null
from .common import MAX_BROADCAST_ROWS

#: Rows that the longest window looks at.
WINDOW = 90
OUTPUT = "date date, ticker string, price double, " + ", ".join(f"{c} double" for c in TECHNICAL)


def landed_versions(quotes: DataFrame) -> DataFrame:
    """``(ticker, day, landed, price)``: each session's last version of each landing day, days as numbers.
    Repeated copies are combined before the shuffle."""
    return (quotes.groupBy("ticker", F.unix_date("trade_date").alias("day"), F.unix_date(F.to_date("loaded_at")).alias("landed"))
            .agg(F.max_by(nan_to_null("adj_close"), "loaded_at").alias("price")))


def known_windows(days: np.ndarray, known_from: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sessions known on their own day, and for each the places of the last ``WINDOW`` dates known then
    (-1 where there are fewer)."""
    sessions = np.flatnonzero(known_from <= days)
    places = np.full((len(sessions), WINDOW), -1, np.int32)
    for row, session in enumerate(sessions):
        known = np.flatnonzero(known_from[:session + 1] <= days[session])[-WINDOW:]
        places[row, WINDOW - len(known):] = known
    return sessions, places


def replay(day: np.ndarray, landed: np.ndarray, price: np.ndarray, days: np.ndarray, sessions: np.ndarray,
           places: np.ndarray) -> np.ndarray:
    """One ticker's carried-forward prices in the window of each session, as known at its end."""
    order = np.argsort(landed, kind="stable")
    at, landed, price = np.searchsorted(days, day[order]), landed[order], price[order]
    own = np.full(len(days), np.nan)
    filled = np.full(len(days) + 1, np.nan)  # the last cell stays empty, for places of -1
    windows, done = np.empty(places.shape), 0
    for row, until in enumerate(np.searchsorted(landed, days[sessions], "right")):
        for event in range(done, until):
            here = at[event]
            own[here] = price[event]
            later = np.flatnonzero(~np.isnan(own[here + 1:]))
            end = here + 1 + later[0] if len(later) else len(days)
            before = filled[here - 1] if here else np.nan
            filled[here:end] = before if np.isnan(price[event]) else price[event]
        done = until
        windows[row] = filled[places[row]]
    return windows


def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator) - 1.0


def window_factors(windows: np.ndarray) -> dict[str, np.ndarray]:
    """The technical factors of the last row of each window; NaN where one is undefined."""
    price, week = windows[:, -1], ratio(windows[:, -30:], windows[:, -37:-7])
    count = (~np.isnan(week)).sum(axis=1)
    mean = np.nansum(week, axis=1) / np.maximum(count, 1)
    spread = np.sqrt(np.nansum((week - mean[:, None]) ** 2, axis=1) / np.maximum(count - 1, 1))
    month = ratio(price, windows[:, -31])
    peak = np.fmax.reduce(windows, axis=1)
    return {"ret_7d": week[:, -1], "ret_30d": month, "vol_30d": np.where(count >= 5, spread, np.nan), "mom_30d": month,
            "mdd_90d": ratio(price, peak)}


def ticker_factors(days: np.ndarray, sessions: np.ndarray, places: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def factors(versions: pd.DataFrame) -> pd.DataFrame:
        windows = replay(*(versions[c].to_numpy() for c in ("day", "landed", "price")), days, sessions, places)
        rows = pd.DataFrame({"date": days[sessions].astype("datetime64[D]").astype("datetime64[s]"), "ticker": versions["ticker"].iloc[0],
                             "price": windows[:, -1], **window_factors(windows)}).dropna()
        return rows.assign(date=rows["date"].dt.date)
    return factors


def factors_as_known(quotes: DataFrame) -> DataFrame:
    """Technical factor rows ``(date, ticker, price, ...)`` as they stood at the end (UTC) of their own day.

    A date that no ticker's quotes had reached by its end has no rows.  One shuffle by
    ticker; a ticker has at most a version for each session and landing day.
    """
    versions = landed_versions(quotes)
    known = quotes.groupBy("trade_date").agg(F.min(F.to_date("loaded_at")).alias("known")).select(
        F.unix_date("trade_date").alias("day"), F.unix_date("known").alias("known"))
    calendar = sorted(map(tuple, known.limit(MAX_BROADCAST_ROWS + 1).collect()))
    if len(calendar) > MAX_BROADCAST_ROWS:
        raise ValueError(f"the calendar has more than {MAX_BROADCAST_ROWS} dates")
    days, known_from = np.array(calendar, np.int64).reshape(-1, 2).T
    return versions.groupBy("ticker").applyInPandas(ticker_factors(days, *known_windows(days, known_from)), OUTPUT)


def headlines_as_known(headlines: DataFrame) -> DataFrame:
    """The headlines that had been fetched by the end (UTC) of the day they were published on."""
    return headlines.where(F.to_date("fetched_at") <= F.to_date("published_utc"))
