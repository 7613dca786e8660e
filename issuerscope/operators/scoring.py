"""Scoring with a fitted model, per-feature contributions and score reports.

The model table has ten rows; it is read once and turned into literal column
expressions, so scoring is a single projection inside whole-stage codegen
with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import CONTRIBUTIONS, FEATURES
from .evaluation import DECISION_CUT
from .panel import by_ticker, latest_rows


class Model:
    """The fitted model as plain numbers: intercept and per-feature
    ``(mean, scale, coef_std, coef)`` in feature order."""

    def __init__(self, rows):
        rows = sorted(rows, key=lambda r: r["position"])
        names = [r["feature"] for r in rows]
        if names != FEATURES:
            raise ValueError(f"model features {names} differ from {FEATURES}")
        self.intercept = float(rows[0]["intercept"])
        self.params = {r["feature"]: (float(r["mean"]), float(r["scale"]), float(r["coef_std"]), float(r["coef"]))
                       for r in rows}

    @classmethod
    def from_table(cls, model: DataFrame) -> "Model":
        return cls(model.collect())

    def logit(self, impute: bool) -> Column:
        total = F.lit(self.intercept)
        for f in FEATURES:
            mean, scale, coef_std, _ = self.params[f]
            x = F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if impute else F.col(f).cast("double")
            total = total + F.lit(coef_std) * ((x - F.lit(mean)) / F.lit(scale))
        return total

    def score(self, impute: bool = True) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(impute)))

    def contributions(self) -> list[Column]:
        return [(F.coalesce(F.col(f).cast("double"), F.lit(0.0)) * F.lit(self.params[f][3])).alias(f"contrib_{f}")
                for f in FEATURES]


def score_rows(features: DataFrame, model: Model) -> DataFrame:
    """Score every feature row (NULL features count as 0) and break the score
    into raw, uncentred contributions ``x_f * coef_f``."""
    return features.select("date", "ticker", "price", *model.contributions(), model.score(True).alias("score"))


def holdout_scores(split_rows: DataFrame, model: Model) -> DataFrame:
    """Scores of the ``test`` rows beside their true label (features are complete)."""
    test = split_rows.where(F.col("split") == "test")
    return test.select("date", "ticker", F.col("distress").cast("int").alias("y_true"),
                       model.score(False).alias("score"))


def latest_explanations(scores: DataFrame) -> DataFrame:
    """Each ticker's latest score and contributions (one map-side-combined aggregate)."""
    return latest_rows(scores).select("ticker", "score", *CONTRIBUTIONS)


def explanation_ranking(latest: DataFrame, ticker: str | None = None) -> DataFrame:
    """Latest contributions as long rows ranked by magnitude per ticker."""
    if ticker is not None:
        latest = latest.where(F.col("ticker") == ticker)
    stacked = F.stack(F.lit(len(FEATURES)), *[x for f in FEATURES for x in (F.lit(f), F.col(f"contrib_{f}"))])
    long = latest.select("ticker", stacked.alias("feature", "contribution"))
    order = Window.partitionBy("ticker").orderBy(F.abs("contribution").desc(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(order).cast("int"))


def score_trend(scores: DataFrame, ticker: str) -> DataFrame:
    """One issuer's score and price history in date order."""
    return scores.where(F.col("ticker") == ticker).select("date", "price", "score").orderBy("date")


def distress_alerts(scores: DataFrame, cut: float = DECISION_CUT) -> DataFrame:
    """Days on which a ticker's score crosses up through ``cut``."""
    prev = F.lag("score").over(by_ticker())
    return (scores.select("ticker", "date", "price", prev.alias("prev_score"), "score")
            .where((F.col("score") >= cut) & (F.col("prev_score") < cut)))


def score_changes(scores: DataFrame, rows_back: int = 30) -> DataFrame:
    """Each ticker's last score beside the one ``rows_back`` rows earlier, and by how much each feature's
    contribution moved.  Tickers with fewer rows are left out."""
    earlier = F.lag(F.struct("date", "score", *CONTRIBUTIONS), rows_back).over(by_ticker())
    last = latest_rows(scores.withColumn("_prev", earlier)).where(F.col("_prev").isNotNull())
    deltas = [(F.col(c) - F.col(f"_prev.{c}")).alias(c.replace("contrib_", "delta_")) for c in CONTRIBUTIONS]
    return last.select("ticker", "date", "score", F.col("_prev.date").alias("prev_date"), F.col("_prev.score").alias("prev_score"),
                       (F.col("score") - F.col("_prev.score")).alias("change"), *deltas)


def score_revisions(published: DataFrame, current: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Published scores of which a contribution has changed since, or whose row is gone, with the cause."""
    now = current.select("ticker", "date", F.struct("price", "score", *CONTRIBUTIONS).alias("_now"))
    moved = lambda columns: F.greatest(*[F.abs(F.col(c) - F.col(f"_now.{c}")) for c in columns]) > tolerance
    news = moved([c for c in CONTRIBUTIONS if c.startswith("contrib_news_")])
    others = moved([c for c in CONTRIBUTIONS if not c.startswith("contrib_news_")])
    cause = (F.when(F.col("_now").isNull(), "withdrawn").when(news & others, "both").when(news, "news").when(others, "prices"))
    return (published.join(now, ["ticker", "date"], "left").withColumn("cause", cause).where(F.col("cause").isNotNull())
            .select("ticker", "date", F.col("price").alias("published_price"), F.col("_now.price").alias("price"),
                    F.col("score").alias("published_score"), F.col("_now.score").alias("score"), "cause"))


def country_risk_rollup(latest: DataFrame, issuers: DataFrame, cut: float = DECISION_CUT) -> DataFrame:
    """Latest scores by country and sector, with country subtotals (level 1)
    and a grand total (level 2); NULL countries or sectors form their own groups."""
    ref = issuers.select("ticker", "country", "sector").dropDuplicates(["ticker"])
    joined = latest.select("ticker", "score").join(ref, "ticker")
    gid = F.col("_gid")
    level = F.when(gid == 0, 0).when(gid == 1, 1).otherwise(2)
    return (joined.rollup("country", "sector")
            .agg(F.grouping_id("country", "sector").alias("_gid"), F.count(F.lit(1)).alias("issuers"),
                 F.avg("score").alias("mean_score"), F.count_if(F.col("score") >= cut).alias("flagged"))
            .select(level.cast("int").alias("level"), "country", "sector", "issuers", "mean_score", "flagged"))


def score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: row count and approximate 10th/50th/90th score percentiles."""
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return (scores.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
