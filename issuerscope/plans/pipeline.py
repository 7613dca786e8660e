"""The whole flow from landed tables to published scores.

Stages, in order: prices, macro, news (from feed downloads), features,
labels, model (with holdout scores and metrics), scores.  Every stage writes
its tables under one root folder as new committed versions (see
``sources.store``; nothing is deleted); a stage reads only the current saved
tables of earlier stages, so it can run alone, and a run that was stopped
goes on after its last completed stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, feeds, macro, model, news, panel, prices, scoring
from ..operators import features as feat
from ..schemas import FEATURE_TABLE, LABELED, MACRO, MODEL, NEWS, PRICES, SCORES
from ..sources.store import TableStore
from ..sources.tables import RawTables
from . import stages

PROGRESS = "parameters string, completed string"
STAGES = ["prices", "macro", "news", "features", "labels", "model", "scores"]


def write_scores(store: TableStore, scores: DataFrame, layout: str = "by_ticker") -> None:
    """Write the score series and the latest explanations.

    ``scores`` is a projection of stored rows, so the explanations are taken from
    it and not from the series, which would open a file for every issuer.

    ``by_ticker`` writes one folder per issuer, rows in date order (what a
    per-issuer chart reads with partition pruning).  With very many issuers
    that is a small-files layout; ``sorted`` writes one table clustered by
    ticker and date instead.
    """
    scores = scores.select(*SCORES.fieldNames())
    path = store.new_path("scores")
    if layout == "by_ticker":
        (scores.repartition("ticker").sortWithinPartitions("ticker", "date")
         .write.mode("errorifexists").partitionBy("ticker").parquet(path))
    else:
        (scores.repartitionByRange("ticker", "date").sortWithinPartitions("ticker", "date")
         .write.mode("errorifexists").parquet(path))
    store.write(scoring.latest_explanations(scores), "latest_explanations")


def publish_scores(store: TableStore, scores: DataFrame, layout: str = "by_ticker") -> DataFrame:
    """Write the scores and the latest explanations, and return the scores as read back."""
    write_scores(store, scores, layout)
    return store.read("scores", SCORES).select(*SCORES.fieldNames())


class Pipeline:
    """Run the flow, or single stages, over the tables under ``root``."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str, *, tickers=None,
                 start=prices.DEFAULT_START, country: str = stages.DEFAULT_COUNTRY, as_of=None,
                 lookback_days: int = 90, horizon: int = 30, threshold: float = -0.10,
                 train_share: float = 0.8, news_source: str = "archive"):
        """``news_source`` says where the features take their news from: the
        headline ``archive`` with its vendor scores, or this run's news table,
        made from the latest feed download per issuer as of ``as_of``
        (``feeds``)."""
        if news_source not in ("feeds", "archive"):
            raise ValueError(f"news_source must be 'feeds' or 'archive', not {news_source!r}")
        self.news_source = news_source
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self.store = TableStore(spark, root)
        self.tickers, self.start, self.country = tickers, start, country
        self.as_of, self.lookback_days = as_of, lookback_days
        self.horizon, self.threshold, self.train_share = horizon, threshold, train_share
        self.parameters = repr((base_dir, tickers, str(start), country, str(as_of), lookback_days, horizon, threshold,
                                train_share, news_source))

    # Each stage reads saved tables only and writes its own.
    def stage_prices(self) -> None:
        self.store.write(prices.ingest_prices(self.raw.quotes, self.tickers, self.start), "prices")

    def stage_macro(self) -> None:
        macro.warn_unusable(self.raw.macro_payloads, self.country)
        self.store.write(macro.ingest_macro(self.raw.macro_payloads, self.country), "macro")

    def stage_news(self) -> None:
        as_of = self.as_of or self.raw.feed_payloads.agg(F.max(F.to_date("fetched_at"))).first()[0]
        table, quarantine = feeds.news_from_feeds(self.raw.feed_payloads, self.raw.lexicon, as_of,
                                                  self.lookback_days, self.tickers)
        self.store.write(quarantine, "feed_quarantine")
        self.store.write(table.select(*[F.col(f.name).cast(f.dataType) for f in NEWS.fields]), "news")

    def daily_news(self) -> DataFrame:
        if self.news_source == "archive":
            return news.news_daily(self.raw.headlines)
        return news.daily_sentiment(self.store.read("news", NEWS))

    def stage_features(self) -> None:
        tech = panel.technical_factors(panel.align_calendar(self.store.read("prices", PRICES)))
        daily_macro = macro.daily_steps(self.store.read("macro", MACRO))
        daily_news = self.daily_news()
        rows = stages.features_from(tech, daily_macro, daily_news)
        self.store.write(rows.select(*FEATURE_TABLE.fieldNames()), "features")

    def stage_labels(self) -> None:
        labeled = feat.label_distress(self.store.read("features", FEATURE_TABLE), self.horizon, self.threshold)
        self.store.write(labeled, "labeled")

    def stage_model(self) -> None:
        labeled = self.store.read("labeled", LABELED)
        split = self.store.write(model.assign_split(feat.complete_cases(labeled), self.train_share), "split")
        fitted = self.store.write(model.fit_model(split.where(F.col("split") == "train")), "model")
        self.store.write(fitted.select("feature", "coef"), "coefficients")
        holdout = self.store.write(scoring.holdout_scores(split, scoring.Model.from_table(fitted)), "test_scores")
        n_train = split.agg(F.count_if(F.col("split") == "train").alias("n_train"))
        metrics = evaluation.threshold_metrics(holdout, evaluation.exact_auc(holdout), n_train)
        self.store.write_json(metrics, "metrics")

    def stage_scores(self) -> None:
        m = scoring.Model.from_table(self.store.read("model", MODEL))
        write_scores(self.store, scoring.score_rows(self.store.read("features", FEATURE_TABLE), m))

    _OUTPUT = {"prices": "prices", "macro": "macro", "news": "news", "features": "features",
               "labels": "labeled", "model": "model", "scores": "latest_explanations"}

    def completed(self) -> list[str]:
        """Stages that the last run with these parameters completed before it
        was stopped; none if it came to its end."""
        if not self.store.exists("progress"):
            return []
        last = self.store.read("progress", PROGRESS).first()
        stages_done = last["completed"].split()
        return stages_done if last["parameters"] == self.parameters and stages_done != STAGES else []

    def note(self, stages_done: list[str]) -> None:
        row = [(self.parameters, " ".join(stages_done))]
        self.store.write(self.spark.createDataFrame(row, PROGRESS), "progress")

    def run(self, stage: str = "all") -> DataFrame:
        """Run all stages and return the latest explanations, or run one stage
        from the saved tables and return its own table.

        A full run computes every stage anew, unless the last one had the same
        parameters and was stopped: then it goes on from there."""
        if stage != "all":
            if stage not in STAGES:
                raise ValueError(f"unknown stage {stage!r}; stages are {STAGES}")
            getattr(self, f"stage_{stage}")()
            return self.store.read(self._OUTPUT[stage])
        stages_done = self.completed()
        for name in STAGES[len(stages_done):]:
            getattr(self, f"stage_{name}")()
            stages_done = [*stages_done, name]
            self.note(stages_done)
        return self.store.read("latest_explanations")
