"""Reports on the model and on the news behind it, against plain computations."""

import math
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from issuerscope import CONTRIBUTIONS, FEATURES
from issuerscope.operators import drift, feeds, scoring, warning_review
from issuerscope.plans import jobs, stages
from issuerscope.session import run_folder
from issuerscope.sources.tables import RawTables

from .conftest import ODD, SF
from .test_model import newton_fit

METRICS = ["auc", "f1", "precision", "recall", "accuracy"]


@pytest.fixture(scope="module")
def published(spark):
    """A saved run: its folder and its scores."""
    run = run_folder(spark, "published")
    return run, jobs.score_issuers(spark, SF, saved_run=run).toPandas()


@pytest.fixture(scope="module")
def panel(spark, published):
    """The labelled panel with its scores."""
    rows = stages.labeled(RawTables(spark, SF)).toPandas()
    return rows.merge(published[1][["ticker", "date", "score"]], on=["ticker", "date"]).sort_values(["date", "ticker"], ignore_index=True)


@pytest.fixture(scope="module")
def metrics(spark):
    return jobs.holdout_metrics(spark, SF).first()


def training_rows(panel):
    cases = panel.dropna(subset=FEATURES)
    return cases[:math.floor(0.8 * len(cases))], cases[math.floor(0.8 * len(cases)):]


def stability(past, now):
    """The index from sorted values."""
    past, now = np.sort(past), np.asarray(now)
    edges = [past[-(-k * len(past) // 10) - 1] for k in range(1, 10)]
    shares = [np.maximum(np.bincount(np.searchsorted(edges, side), minlength=10) / len(side), 0.0001) for side in (past, now)]
    return float(((shares[1] - shares[0]) * np.log(shares[1] / shares[0])).sum())


def test_drift_of_every_feature(spark, panel):
    train, _ = training_rows(panel)
    recent = panel[panel.date >= sorted(panel.date.unique())[-90]]
    got = {r.feature: r for r in jobs.model_drift(spark, SF).collect()}
    assert set(got) == {*FEATURES, "score"}
    for name, r in got.items():
        now = recent[name].dropna()
        assert (r.train_rows, r.recent_rows) == (len(train), len(now))
        assert r.recent_null_rate == pytest.approx(1 - len(now) / len(recent))
        assert r.psi == (pytest.approx(stability(train[name], now), abs=1e-9) if len(now) else None)


def test_drift_with_ties_nulls_and_empty_sides(spark):
    values = spark.createDataFrame([(1.0, None, 2.0)] * 7 + [(None, None, 3.0), (5.0, None, 4.0)], "a double, b double, c double")
    got = {r.feature: r for r in drift.distribution_shift(values, values.where("c < 4"), ["a", "b", "c"]).collect()}
    assert (got["a"].train_rows, got["a"].recent_rows, got["a"].recent_null_rate) == (8, 7, 0.125)
    assert got["a"].psi == pytest.approx(stability([1.0] * 7 + [5.0], [1.0] * 7))
    assert (got["b"].train_rows, got["b"].recent_null_rate, got["b"].psi) == (0, 1.0, None)
    assert got["c"].psi == pytest.approx(stability([2.0] * 7 + [3.0, 4.0], [2.0] * 7 + [3.0]))


@pytest.mark.parametrize("folder", [SF, ODD])
def test_history_holds_each_article_once(spark, folder):
    payloads = RawTables(spark, folder).feed_payloads
    seen = defaultdict(list)
    for r in feeds.feed_items(payloads).where("published_utc IS NOT NULL").collect():
        title, link = r.title or "", r.link or ""
        key = (r.ticker, link) if link else (r.ticker, link, title, r.published_utc)
        seen[key].append((r.fetched_at, r.fetch_id, -r.position, title, r.published_utc))
    want = {(key[0], key[1], *max(v)[3:], len({i[1] for i in v}), min(v)[0], max(v)[0]) for key, v in seen.items()}
    got = [tuple(r) for r in feeds.feed_history(payloads).collect()]
    assert len(got) == len(want) and set(got) == want
    again = payloads.unionByName(payloads.withColumn("fetch_id", F.col("fetch_id") + 10**9))
    assert feeds.feed_history(again).count() == len(want)


def test_an_earlier_model_beside_a_new_one(spark, metrics):
    earlier = run_folder(spark, "earlier")
    jobs.train_distress_model(spark, SF, saved_run=earlier)
    same = {r.model: r[1:] for r in jobs.model_promotion_check(spark, SF, earlier).collect()}
    assert same["earlier"] == same["new"]
    assert same["new"] == (metrics.n_train, metrics.n_test, *[pytest.approx(metrics[m], abs=1e-9) for m in METRICS])


def test_each_combination_of_sources_has_its_own_model(spark, panel, metrics):
    got = {r.sources: r for r in jobs.source_ablation(spark, SF).collect()}
    assert {name: r.features for name, r in got.items()} == {
        "prices": 5, "macro": 2, "news": 3, "prices+macro": 7, "prices+news": 8, "macro+news": 5, "prices+macro+news": 10}
    assert [got["prices+macro+news"][m] for m in METRICS] == [pytest.approx(metrics[m], abs=1e-6) for m in METRICS]
    train, test = training_rows(panel)
    used, y, truth = FEATURES[:5] + FEATURES[7:], train.distress.to_numpy(), test.distress.to_numpy()
    mean, scale = train[used].mean(), train[used].std(ddof=0).replace(0, 1)
    weights = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum()))
    theta = newton_fit(((train[used] - mean) / scale).to_numpy(float), y, weights)
    flagged = np.column_stack([np.ones(len(test)), (test[used] - mean) / scale]).astype(float) @ theta >= 0
    assert got["prices+news"].accuracy == pytest.approx((flagged == truth).mean(), abs=1e-9)
    assert got["prices+news"].recall == pytest.approx(flagged[truth == 1].mean(), abs=1e-9)


def reviewed(rows):
    """Episodes and false alarms of one ticker's ``(date, distress, fwd_ret_30d, score)``, one run at a time."""
    runs = lambda state: [[i for i, _ in run] for on, run in groupby(enumerate(rows), lambda r: state(r[1])) if on]
    for run in runs(lambda r: r[1] == 1):
        hits = [at for at, i in enumerate(run) if rows[i][3] >= 0.5]
        yield rows[run[0]][0], rows[run[-1]][0], "caught" if hits else "missed", len(run), hits[0] if hits else None, min(rows[i][2] for i in run)
    for run in runs(lambda r: r[3] >= 0.5):
        if not any(rows[i][1] for i in run):
            yield rows[run[0]][0], rows[run[-1]][0], "false_alarm", len(run), None, min(rows[i][2] for i in run)


def test_warnings_beside_the_distress_that_followed(spark, panel):
    train, _ = training_rows(panel)
    later = panel[(panel.date > train.date.max()) & panel.fwd_ret_30d.notna()]
    want = {(ticker, *run) for ticker, rows in later.groupby("ticker")
            for run in reviewed(list(rows[["date", "distress", "fwd_ret_30d", "score"]].itertuples(index=False, name=None)))}
    got = [tuple(r) for r in jobs.early_warning_review(spark, SF).collect()]
    assert {r[3] for r in got} == {"caught", "missed", "false_alarm"}
    assert len(got) == len(want) and set(got) == want


def test_a_late_warning_and_a_false_one(spark):
    rows = [("A", i, d, -0.1 * d, s) for i, (d, s) in enumerate(zip([0, 1, 1, 0, 0], [0.1, 0.2, 0.7, 0.1, 0.9]))]
    df = spark.createDataFrame(rows, "ticker string, date int, distress int, fwd_ret_30d double, score double")
    got = {(r.outcome, r.start_date, r.end_date, r.rows, r.delay_rows) for r in warning_review.review_warnings(df).collect()}
    assert got == {("caught", 1, 2, 2, 1), ("false_alarm", 4, 4, 1, None)}


def test_words_before_distress(spark, panel):
    labels = {(r.ticker, r.date): r.distress for r in panel[panel.fwd_ret_30d.notna()].itertuples()}
    raw = RawTables(spark, SF)
    items = {r.item_id: r for r in raw.headlines.where("published_utc IS NOT NULL").collect()}
    known = [(r.ticker, set(regex.findall(r"[\p{L}\p{M}]+", r.title)), labels[r.ticker, r.published_utc.date()])
             for r in items.values() if (r.ticker, r.published_utc.date()) in labels]
    outcomes = defaultdict(list)
    for ticker, _, distress in known:
        outcomes[ticker].append(distress)
    words = defaultdict(list)
    for ticker, title, distress in known:
        for word in {w.lower() for w in title}:
            words[word].append((distress, np.mean(outcomes[ticker])))
    valence = {r.token: r.valence for r in raw.lexicon.collect()}
    got = {r.word: r for r in jobs.distress_words(spark, SF).collect()}
    assert set(got) == set(words)
    for word, seen in words.items():
        r, expected = got[word], sum(share for _, share in seen)
        assert (r.items, r.distress_items, r.valence) == (len(seen), sum(d for d, _ in seen), valence.get(word))
        assert r.expected == pytest.approx(expected) and r.lift == (pytest.approx(r.distress_items / expected) if expected else None)


def test_unchanged_data_revises_no_score(spark, published):
    assert jobs.score_revisions(spark, SF, published[0]).isEmpty()


def test_causes_of_revisions(spark):
    def scores(rows):
        place = {"price": 0, "news": 7}
        return spark.createDataFrame([(t, "2025-01-02", 10.0, 0.5, *[float(i in [place[c] for c in changed]) for i in range(10)])
                                      for t, changed in rows.items()],
                                     ", ".join(["ticker string, date string, price double, score double", *[f"{c} double" for c in CONTRIBUTIONS]]))
    before = scores(dict.fromkeys("ABCDE", []))
    now = scores({"A": [], "B": ["price"], "C": ["news"], "D": ["price", "news"], "F": []})
    assert {r.ticker: (r.cause, r.score) for r in scoring.score_revisions(before, now).collect()} == {
        "B": ("prices", 0.5), "C": ("news", 0.5), "D": ("both", 0.5), "E": ("withdrawn", None)}
