"""Jobs without a SQL statement, checked against plain-Python computations
over the same tables."""

import datetime as dt
import email.utils
import math
import xml.etree.ElementTree as ET

import duckdb
import numpy as np
import pytest

from issuerscope.functions import sentiment as rules
from issuerscope.plans import jobs

from .conftest import ODD, SF


def parse_feed(payload):
    """Items of a well-formed RSS document, or None when it is not one."""
    if payload is None or not payload.strip():
        return None
    try:
        root = ET.fromstring(payload.encode("utf-8"))
    except ET.ParseError:
        return None
    channel = root.find("channel")
    items = channel.findall("item") if channel is not None else []
    out = []
    for pos, it in enumerate(items, 1):
        def text(tag):
            el = it.find(tag)
            return None if el is None else (el.text or "")
        out.append((pos, text("title"), text("link"), published(text("pubDate"), text("updated"))))
    return out


def published(pub, upd):
    if pub:
        try:
            return email.utils.parsedate_to_datetime(pub).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            pass
    if upd:
        try:
            t = dt.datetime.fromisoformat(upd.strip().replace("Z", "+00:00"))
            if t.tzinfo is not None:
                t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return t.replace(microsecond=0)
        except ValueError:
            pass
    return None


@pytest.mark.parametrize("folder", [SF, ODD])
def test_feed_items_and_quarantine_match_elementtree(spark, folder):
    rows = duckdb.sql(f"SELECT fetch_id, ticker, payload FROM '{folder}/feed_payloads.parquet'").fetchall()
    want_items, want_bad = set(), {}
    for fetch_id, ticker, payload in rows:
        items = parse_feed(payload)
        if payload is None or not payload.strip():
            want_bad[fetch_id] = "missing"
        elif items is None:
            want_bad[fetch_id] = "malformed"
        elif not items:
            want_bad[fetch_id] = "no_items"
        for pos, title, link, pub in items or []:
            want_items.add((fetch_id, ticker, pos, title, link, pub))
    got = {tuple(r) for r in jobs.feed_items(spark, folder).collect()}
    assert got == want_items
    got_bad = {r.fetch_id: r.reason for r in jobs.feed_payload_quarantine(spark, folder).collect()}
    assert got_bad == want_bad


def strip(tok):
    import unicodedata
    def punct(ch):
        return unicodedata.category(ch)[0] in "PS" or (ch.isascii() and not ch.isalnum() and not ch.isspace())
    i, j = 0, len(tok)
    while i < j and punct(tok[i]):
        i += 1
    while j > i and punct(tok[j - 1]):
        j -= 1
    return tok[i:j]


def is_caps(w):
    return w == w.upper() and w != w.lower()


def python_score(title, lexicon):
    words = [w for w in (strip(t) for t in (title or "").split()) if len(w) > 1]
    capdiff = any(is_caps(w) for w in words) and any(not is_caps(w) for w in words)
    lw = [w.lower() for w in words]
    but = lw.index("but") + 1 if "but" in lw else 0
    total, hit = 0.0, False
    for i, w in enumerate(words):
        v = lexicon.get(w.lower())
        if v is None:
            continue
        hit = True
        sign = math.copysign(1.0, v) if v != 0 else 0.0
        if capdiff and is_caps(w):
            v += sign * rules.CAPS_STEP
        boost, negs = 0.0, 0
        for d in (1, 2, 3):
            if i - d < 0:
                continue
            prev = words[i - d]
            p = prev.lower()
            step = rules.BOOSTER_STEP if p in rules.BOOSTERS_UP else (-rules.BOOSTER_STEP if p in rules.BOOSTERS_DOWN
                                                                         else 0.0)
            if step and capdiff and is_caps(prev):
                step += math.copysign(rules.CAPS_STEP, step)
            boost += step * sign * rules.BOOSTER_DISTANCE[d - 1]
            if p.replace("'", "") in rules.NEGATIONS or "n't" in p:
                negs += 1
        v = (v + boost) * rules.NEGATION_FACTOR ** negs
        if but and i + 1 < but:
            v *= rules.BEFORE_BUT
        elif but and i + 1 > but:
            v *= rules.AFTER_BUT
        total += v
    if not hit:
        total = 0.0
    t = title or ""
    bangs = min(t.count("!"), rules.MAX_EXCLAMATIONS)
    q = t.count("?")
    q_amp = rules.MANY_QUESTIONS if q > rules.MAX_QUESTIONS else (q * rules.QUESTION_STEP if q > 1 else 0.0)
    if total:
        total += math.copysign(bangs * rules.EXCLAMATION_STEP + q_amp, total)
    return max(-1.0, min(1.0, total / math.sqrt(total * total + rules.NORM_ALPHA)))


def test_headline_sentiment_matches_plain_python_rules(spark):
    lexicon = dict(duckdb.sql(f"SELECT lower(token), valence FROM '{SF}/lexicon.parquet'").fetchall())
    got = {r.item_id: (r.title, r.sentiment) for r in jobs.headline_sentiment(spark, SF).collect()}
    assert len(got) == duckdb.sql(f"SELECT count(DISTINCT item_id) FROM '{SF}/headlines.parquet'").fetchall()[0][0]
    bad = [(i, t, s, python_score(t, lexicon)) for i, (t, s) in got.items()
           if abs(s - python_score(t, lexicon)) > 1e-9]
    assert not bad, bad[:5]
    scores = np.array([s for _, s in got.values()])
    assert (scores > 0).any() and (scores < 0).any() and (np.abs(scores) <= 1).all()


def test_csv_roundtrip_is_exact(spark):
    back = jobs.csv_roundtrip(spark, SF)
    direct = jobs.build_features(spark, SF).select(*back.columns)
    assert back.schema == direct.schema
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_approximate_reports_within_their_bounds(spark):
    reach = {(r.ticker, r.month): (r.items, r.approx_links) for r in jobs.approx_headline_reach(spark, SF).collect()}
    exact = duckdb.sql(f"""
        WITH items AS (SELECT DISTINCT item_id, ticker, link, published_utc FROM '{SF}/headlines.parquet'
                       WHERE published_utc IS NOT NULL)
        SELECT ticker, CAST(date_trunc('month', published_utc AT TIME ZONE 'UTC') AS DATE) AS m, count(*) AS n,
               count(DISTINCT link) AS links FROM items GROUP BY 1, 2""").fetchall()
    assert len(reach) == len(exact)
    for ticker, month, n, links in exact:
        items, approx = reach[(ticker, month)]
        assert items == n
        assert abs(approx - links) <= (2 if links < 40 else 0.05 * links)
    disp = jobs.return_dispersion(spark, SF).toPandas()
    tech = jobs.technical_factors(spark, SF).toPandas()
    for date, grp in list(tech.groupby("date"))[::50]:
        vals = np.sort(grp.ret_30d.to_numpy())
        row = disp[disp.date == date].iloc[0]
        assert row.n == len(vals)
        for q, v in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            ranks = np.nonzero(vals == v)[0] + 1
            assert np.abs(ranks - math.ceil(q * len(vals))).min() <= max(1, 0.01 * len(vals))


def test_country_macro_uses_each_issuers_country(spark):
    feats = jobs.country_macro_features(spark, SF).toPandas()
    pivot = jobs.macro_pivot(spark, SF).toPandas()
    issuers = duckdb.sql(f"SELECT ticker, country FROM '{SF}/issuers.parquet'").df()
    country = dict(zip(issuers.ticker, issuers.country))
    annual = {}
    for r in pivot.itertuples():
        annual.setdefault(r.country, []).append((dt.date(r.year, 1, 1), r.gdp_growth, r.inflation))
    for rows in annual.values():
        rows.sort()
    for r in feats.sample(400, random_state=2).itertuples():
        series = annual.get(country.get(r.ticker), [])
        prior = [x for x in series if x[0] <= r.date]
        if not series or not prior or r.date > series[-1][0]:
            assert np.isnan(r.gdp_growth) and np.isnan(r.inflation)
        else:
            _, g, i = prior[-1]
            assert (np.isnan(r.gdp_growth) and (g is None or np.isnan(g))) or r.gdp_growth == g
            assert (np.isnan(r.inflation) and (i is None or np.isnan(i))) or r.inflation == i
