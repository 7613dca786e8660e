"""Scoring with contributions, latest explanations and score reports."""

import datetime as dt
import math

from pyspark.sql import functions as F

from issuerscope import FEATURES
from issuerscope.operators import scoring

MODEL_ROWS = [{"feature": f, "position": i + 1, "mean": 0.1 * i, "scale": 1.0 + i, "coef_std": 0.3 - 0.05 * i,
               "coef": (0.3 - 0.05 * i) / (1.0 + i + 1e-12), "intercept": -0.4} for i, f in enumerate(FEATURES)]


def features(spark, rows):
    schema = "date date, ticker string, price double, " + ", ".join(
        f"{f} {'long' if f == 'news_sent_count' else 'double'}" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_contributions_identity_and_null_features(spark):
    m = scoring.Model(MODEL_ROWS)
    rows = [(dt.date(2024, 1, 1), "A", 10.0, 0.1, 0.2, 0.3, 0.2, -0.1, 5.0, 4.0, 0.1, 3, 0.2),
            (dt.date(2024, 1, 2), "A", 11.0, None, 0.2, 0.3, 0.2, -0.1, None, None, None, None, None)]
    out = scoring.score_rows(features(spark, rows), m).orderBy("date").collect()
    offset = -0.4 - sum(r["coef_std"] * r["mean"] / r["scale"] for r in MODEL_ROWS)
    for r in out:
        assert r.score is not None
        logit = math.log(r.score / (1 - r.score))
        total = sum(r[f"contrib_{f}"] for f in FEATURES)
        assert abs(logit - (total + offset)) < 1e-9
    assert out[1].contrib_ret_7d == 0.0 and out[1].contrib_gdp_growth == 0.0


def test_score_changes_add_up_to_the_change_in_log_odds(spark):
    day = lambda i: dt.date(2024, 1, 1 + i)
    rows = [(day(i), t, 10.0, 0.1 * i, 0.2, 0.3, 0.2, -0.1, 5.0, 4.0, None, i, 0.2) for t, n in (("A", 6), ("B", 4), ("C", 3)) for i in range(n)]
    got = {r.ticker: r for r in scoring.score_changes(scoring.score_rows(features(spark, rows), scoring.Model(MODEL_ROWS)), 3).collect()}
    assert {t: (r.prev_date, r.date) for t, r in got.items()} == {"A": (day(2), day(5)), "B": (day(0), day(3))}
    for r in got.values():
        odds = [math.log(p / (1 - p)) for p in (r.score, r.prev_score)]
        assert abs(sum(r[f"delta_{f}"] for f in FEATURES) - (odds[0] - odds[1])) < 1e-9
        assert r.change == r.score - r.prev_score and r.delta_news_sent_mean == 0


def test_latest_explanations_ranking_and_alerts(spark):
    rows = [(dt.date(2024, 1, d), t, 1.0, *[float(d * (i + 1)) * (-1) ** i for i in range(10)], s)
            for t, series in [("A", [0.2, 0.6, 0.4, 0.7]), ("B", [0.5, 0.1])] for d, s in enumerate(series, 1)]
    schema = "date date, ticker string, price double, " + ", ".join(f"contrib_{f} double" for f in FEATURES) + \
             ", score double"
    sc = spark.createDataFrame(rows, schema)
    latest = scoring.latest_explanations(sc).orderBy("ticker").collect()
    assert [(r.ticker, r.score) for r in latest] == [("A", 0.7), ("B", 0.1)]
    ranking = scoring.explanation_ranking(scoring.latest_explanations(sc), "A").orderBy("rank").collect()
    assert [r.feature for r in ranking][:2] == ["news_sent_neg_rate", "news_sent_count"]
    assert len(ranking) == 10
    alerts = [(r.ticker, r.date.day, r.prev_score) for r in scoring.distress_alerts(sc).orderBy("ticker", "date")
              .collect()]
    assert alerts == [("A", 2, 0.2), ("A", 4, 0.4)]
    trend = scoring.score_trend(sc, "B").collect()
    assert [r.score for r in trend] == [0.5, 0.1]
    assert scoring.score_trend(sc, "nope").count() == 0


def test_country_rollup_levels(spark):
    latest = spark.createDataFrame([("A", 0.6), ("B", 0.2), ("C", 0.9), ("D", 0.1)], "ticker string, score double")
    issuers = spark.createDataFrame([("A", "IN", "bank"), ("B", "IN", None), ("C", None, "bank")],
                                    "ticker string, country string, sector string")
    out = {(r.level, r.country, r.sector): (r.issuers, r.flagged)
           for r in scoring.country_risk_rollup(latest, issuers).collect()}
    assert out == {(0, "IN", "bank"): (1, 1), (0, "IN", None): (1, 0), (0, None, "bank"): (1, 1),
                   (1, "IN", None): (2, 1), (1, None, None): (1, 1), (2, None, None): (3, 2)}


def test_quantiles_are_within_rank_tolerance(spark):
    vals = [float(v) for v in range(1, 201)]
    df = spark.createDataFrame([(dt.date(2024, 1, 1), v) for v in vals], "date date, score double")
    r = scoring.score_quantiles(df).first()
    assert r.n == 200
    for q, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
        assert abs(vals.index(v) + 1 - math.ceil(q * 200)) <= max(1, 0.01 * 200)
    assert df.where(F.col("score") > 0).count() == 200
