"""Peers against pairwise correlations, mentions against a search of every name in every title."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest

from issuerscope.operators import mentions, peers
from issuerscope.plans import jobs, stages
from issuerscope.sources.tables import RawTables

from .conftest import ODD, SF


def plain_peers(table, k, min_rows):
    wide = table.pivot(index="date", columns="ticker", values="ret_7d")
    found = {}
    for a in wide:
        rows = []
        for b in wide:
            both = wide[[a, b]].dropna() if a != b else []
            if len(both) >= min_rows and both[a].nunique() > 1 and both[b].nunique() > 1:
                rows.append((-np.corrcoef(both[a], both[b])[0, 1], b, len(both)))
        found |= {(a, rank): (b, pytest.approx(-corr, abs=1e-9), n) for rank, (corr, b, n) in enumerate(sorted(rows)[:k], 1)}
    return found


@pytest.mark.parametrize("block_size", [2, 512])
def test_peers_equal_pairwise_correlations(spark, block_size):
    technical = stages.technical(RawTables(spark, ODD)).checkpoint()
    got = {(r.ticker, r.rank): (r.peer, r.corr, r.common_rows) for r in peers.issuer_peers(technical, 3, 90, block_size).collect()}
    assert got and got == plain_peers(technical.toPandas(), 3, 90)


def test_constant_returns_and_short_overlaps_have_no_peers(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    pick = np.random.default_rng(1)
    rows = [(day(i), t, float(v)) for t, values in {"A": pick.normal(size=50), "B": pick.normal(size=50), "FLAT": np.full(50, 0.1),
            "TAIL": np.r_[pick.normal(size=20), np.full(30, 0.3)], "SHORT": pick.normal(size=9)}.items() for i, v in enumerate(values)]
    rows += [(day(i), "LATE", float(pick.normal())) for i in range(20, 60)]
    table = pd.DataFrame(rows, columns=["date", "ticker", "ret_7d"])
    got = {(r.ticker, r.rank): (r.peer, r.corr, r.common_rows) for r in peers.issuer_peers(spark.createDataFrame(table), 10, 10).collect()}
    assert got == plain_peers(table, 10, 10) and ("LATE", 3) not in got  # TAIL is constant where LATE has rows
    assert peers.issuer_peers(spark.createDataFrame(table).limit(0)).count() == 0


def plain_mentions(items, names):
    clean = lambda text: " ".join(text.lower().split())
    for item_id, filed, title in set(items):
        for ticker, name in names:
            at = [m.start() for m in re.finditer(f"(?={re.escape(clean(name))})", clean(title))] if clean(name) else []
            ends = [clean(title)[max(i - 1, 0):i] + clean(title)[i + len(clean(name)):][:1] for i in at]
            if any(not any(c.isalnum() for c in around) for around in ends):
                yield item_id, ticker, filed, filed == ticker


def test_mentions_follow_the_rules(spark):
    titles = ["KATO  foods: record profit", "Kato Foodstuffs", "Kato gains", "xKato Foods", "Kato Foods, Kato Foods", "Café & Co. (x)", "Cafe & Co.",
              "a+b is up", "za+b", "!!", "日本Kato Foods", "Group", "x!! !!"]
    names = [("K", " Kato  Foods "), ("K2", "KATO FOODS"), ("C", "Café & Co."), ("P", "A+B"), ("E", "!!"), ("N", "  "), ("G", "Group\\E")]
    items = [(i, "K" if i % 2 else "Z", t) for i, t in enumerate(titles)]
    heads = spark.createDataFrame(items + items[:4], "item_id long, ticker string, title string")
    got = mentions.headline_mentions(heads, spark.createDataFrame(names, "ticker string, issuer_name string")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_mentions(items, names)) and {r.ticker for r in got} == {"K", "K2", "C", "P", "E"}


@pytest.mark.parametrize("folder", [SF, ODD])
def test_mentions_equal_a_full_search(spark, folder):
    raw = RawTables(spark, folder)
    items = list(map(tuple, raw.headlines.select("item_id", "ticker", "title").collect()))
    names = list(map(tuple, raw.issuers.select("ticker", "issuer_name").collect()))
    found = jobs.headline_mentions(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(plain_mentions(items, names))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
