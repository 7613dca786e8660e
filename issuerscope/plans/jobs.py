"""Ready-to-run jobs: each takes a session and the folder of landed tables
(``<base_dir>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that publish a table write it under a fresh folder below the shared
``spark.checkpoint.dir`` and return the table as read back.  Parameters
default to the documented defaults; where a job needs a day or a ticker, the
default is stated in its signature.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, feeds, grouped_model, macro, mentions, model, news, panel, peers, point_in_time, prices, profile, scoring
from ..operators import drift, warning_review, word_lift
from ..operators import features as feat
from .. import FEATURES
from ..operators.common import broadcast_if_small
from ..functions.columns import query_term
from ..functions.sentiment import score_titles
from ..schemas import FEATURE_TABLE, MODEL, NEWS, SCORES
from ..session import checkpoint_root, run_folder
from ..sources.store import TableStore, read_csv, write_csv
from ..sources.tables import RawTables
from . import stages

DEFAULT_AS_OF = "2025-12-31"


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, run_folder(spark, name))


# ---------------------------------------------------------------- prices

def ingest_prices(spark: SparkSession, base_dir: str, tickers=None, start=prices.DEFAULT_START) -> DataFrame:
    """Write the prices table (current version per issuer-session)."""
    raw = RawTables(spark, base_dir)
    return _store(spark, "prices").write(stages.price_table(raw, tickers, start), "prices")


def validate_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quote quarantine (with reasons) and the valid rows; return the quarantine."""
    quarantine, valid = prices.validate_quotes(RawTables(spark, base_dir).quotes)
    store = _store(spark, "quotes-check")
    store.write(valid, "valid_quotes")
    return store.write(quarantine, "quote_quarantine")


def restated_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose adjusted close landed in two or more versions, first and current value."""
    return prices.restated_price_audit(RawTables(spark, base_dir).quotes)


def late_quote_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker: rows landed, rows landed more than a day late, worst delay in days."""
    return prices.late_quote_report(RawTables(spark, base_dir).quotes)


def upsert_quotes(spark: SparkSession, base_dir: str, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Build the prices table from quotes landed before ``cutoff``, then merge
    the batch landed from ``cutoff`` on into it in place."""
    from ..streaming.tables import buckets_for
    from ..streaming.upsert import PriceTable
    quotes = RawTables(spark, base_dir).quotes
    table = PriceTable(spark, run_folder(spark, "price-upsert"), buckets_for(quotes.count()))
    ts = F.lit(cutoff).cast("timestamp")
    table.upsert(quotes.where(F.col("loaded_at") < ts))
    table.upsert(quotes.where(F.col("loaded_at") >= ts))
    return table.prices()


def calendar_alignment(spark: SparkSession, base_dir: str, tickers=None, start=prices.DEFAULT_START) -> DataFrame:
    """Every issuer on every date of the combined calendar, last price carried forward."""
    return stages.aligned_prices(RawTables(spark, base_dir), tickers, start)


def technical_factors(spark: SparkSession, base_dir: str, tickers=None, start=prices.DEFAULT_START) -> DataFrame:
    """7/30-row returns, volatility, momentum and 90-row drawdown on the aligned calendar."""
    return stages.technical(RawTables(spark, base_dir), tickers, start)


def latest_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each issuer's most recent technical factor row."""
    return panel.latest_rows(stages.technical(RawTables(spark, base_dir)))


def drawdown_screen(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` issuers furthest below their 90-row peak on their latest date."""
    return panel.drawdown_screen(panel.latest_rows(stages.technical(RawTables(spark, base_dir))), k)


def return_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: approximate 10th/50th/90th percentiles of the 30-row return across issuers."""
    return panel.return_dispersion(stages.technical(RawTables(spark, base_dir)))


def issuer_peers(spark: SparkSession, base_dir: str, k: int = 10, min_rows: int = 90) -> DataFrame:
    """Each issuer's ``k`` closest peers by correlation of 7-row returns."""
    checkpoint_root(spark)
    return peers.issuer_peers(stages.technical(RawTables(spark, base_dir)), k, min_rows)


def issuer_query_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each issuer's news search term: the ticker cut at its first dot."""
    issuers = RawTables(spark, base_dir).issuers
    return issuers.select("ticker", query_term("ticker").alias("query"))


def issuer_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed issuer: first/last priced session, session count, headline counts."""
    raw = RawTables(spark, base_dir)
    return profile.issuer_coverage(raw.issuers, stages.price_table(raw), raw.headlines)


def keyed_merge(spark: SparkSession, base_dir: str, how: str = "left") -> DataFrame:
    """Issuer reference data joined to the latest technical factors on ticker, any join type."""
    raw = RawTables(spark, base_dir)
    left = raw.issuers.select("ticker", "issuer_name", "country", "sector")
    right = panel.latest_rows(stages.technical(raw)).select("ticker", "date", "price", "mdd_90d")
    return profile.keyed_merge(left, right, "ticker", how)


# ---------------------------------------------------------------- macro

def macro_payload_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable (year, value) entry of every raw macro payload."""
    return macro.payload_entries(RawTables(spark, base_dir).macro_payloads)


def macro_payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the macro payloads that give no entry, with the reason."""
    q = macro.payload_quarantine(RawTables(spark, base_dir).macro_payloads)
    return _store(spark, "macro-check").write(q, "macro_quarantine")


def macro_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and year: mean GDP growth and inflation of each indicator's latest download."""
    return macro.macro_pivot(RawTables(spark, base_dir).macro_payloads)


def ingest_macro(spark: SparkSession, base_dir: str, country: str = stages.DEFAULT_COUNTRY) -> DataFrame:
    """Write the macro table of one country, warning about skipped indicators."""
    payloads = RawTables(spark, base_dir).macro_payloads
    macro.warn_unusable(payloads, country)
    m = macro.ingest_macro(payloads, country)
    return _store(spark, "macro").write(m, "macro")


def macro_daily(spark: SparkSession, base_dir: str, country: str = stages.DEFAULT_COUNTRY) -> DataFrame:
    """One country's annual macro values as a daily step series, first to last 1 January."""
    return stages.macro_daily(RawTables(spark, base_dir), country)


def macro_daily_open_ended(spark: SparkSession, base_dir: str, country: str = stages.DEFAULT_COUNTRY,
                           end: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily macro series carried past the last published year up to ``end``."""
    return stages.macro_daily(RawTables(spark, base_dir), country, end=end)


def macro_join(spark: SparkSession, base_dir: str, country: str = stages.DEFAULT_COUNTRY) -> DataFrame:
    """Technical factor rows with the same-date macro values of one country."""
    raw = RawTables(spark, base_dir)
    return macro.attach_macro(stages.technical(raw), stages.macro_daily(raw, country))


# ---------------------------------------------------------------- news

def headline_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the archive with one row per delivered item id."""
    deduped = news.dedup_items(RawTables(spark, base_dir).headlines)
    return _store(spark, "headlines").write(deduped, "headlines_dedup")


def news_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per issuer and UTC day: items, mean sentiment, scored items, negative share."""
    return news.news_daily(RawTables(spark, base_dir).headlines)


def news_recent(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, lookback_days: int = 90) -> DataFrame:
    """Items published from 00:00 UTC of ``as_of - lookback_days`` on."""
    return news.news_recent(RawTables(spark, base_dir).headlines, as_of, lookback_days)


def recent_headlines(spark: SparkSession, base_dir: str, k: int = 50, ticker: str | None = None) -> DataFrame:
    """Each issuer's ``k`` newest headlines for the drill-down."""
    return news.recent_headlines(RawTables(spark, base_dir).headlines, k, ticker)


def approx_headline_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per issuer and month: exact item count and estimated distinct links."""
    return news.headline_reach(RawTables(spark, base_dir).headlines)


def negative_news_spikes(spark: SparkSession, base_dir: str, k: int = 100, min_items: int = 10) -> DataFrame:
    """Issuer-days with the highest negative share among days with enough items."""
    return news.negative_news_spikes(news.news_daily(RawTables(spark, base_dir).headlines), k, min_items)


def headline_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every issuer named in each headline's title, whichever issuer it was filed under."""
    raw = RawTables(spark, base_dir)
    return mentions.headline_mentions(raw.headlines, raw.issuers)


def headline_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based title score of every archived item, beside the vendor score."""
    raw = RawTables(spark, base_dir)
    items = news.dedup_items(raw.headlines.select(
        "item_id", "ticker", "published_utc", "title", F.col("sentiment").alias("vendor_sentiment")))
    return score_titles(items, ["item_id"], raw.lexicon)


def feed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ``<item>`` of every feed download, with position, title, link and time."""
    return feeds.feed_items(RawTables(spark, base_dir).feed_payloads).select(
        "fetch_id", "ticker", "position", "title", "link", "published_utc")


def feed_payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the feed downloads that give no item, with the reason."""
    q = feeds.feed_quarantine(RawTables(spark, base_dir).feed_payloads)
    return _store(spark, "feed-check").write(q, "feed_quarantine")


def feed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the news history of all feed downloads, each article once."""
    return _store(spark, "feed-history").write(feeds.feed_history(RawTables(spark, base_dir).feed_payloads), "news_history")


def ingest_news_feeds(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, lookback_days: int = 90,
                      tickers=None) -> DataFrame:
    """Write the news table of ``as_of`` (and the feed quarantine); an empty
    result still writes a table with the news schema."""
    raw = RawTables(spark, base_dir)
    table, quarantine = feeds.news_from_feeds(raw.feed_payloads, raw.lexicon, as_of, lookback_days, tickers)
    store = _store(spark, "news")
    store.write(quarantine, "feed_quarantine")
    written = store.write(table.select(*[F.col(f.name).cast(f.dataType) for f in NEWS.fields]), "news")
    return written


# ---------------------------------------------------------------- features and labels

def build_features(spark: SparkSession, base_dir: str, tickers=None, start=prices.DEFAULT_START,
                   country: str = stages.DEFAULT_COUNTRY) -> DataFrame:
    """Write and return the issuer-day feature table."""
    f = stages.features(RawTables(spark, base_dir), tickers, start, country)
    return _store(spark, "features").write(f, "features")


def features_missing_sources(spark: SparkSession, base_dir: str, macro_present: bool = False,
                             news_present: bool = False) -> DataFrame:
    """The feature table built without the macro and/or the news input."""
    return stages.features(RawTables(spark, base_dir), macro_present=macro_present, news_present=news_present)


def country_macro_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with each issuer's macro values from its own country."""
    raw = RawTables(spark, base_dir)
    rows = macro.attach_country_macro(stages.technical(raw), raw.issuers, stages.country_macro_daily(raw))
    return feat.attach_news(rows, news.news_daily(raw.headlines))


def features_as_of(spark: SparkSession, base_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Each issuer's latest feature row on or before ``as_of`` (point-in-time snapshot)."""
    return panel.rows_as_of(stages.features(RawTables(spark, base_dir)), as_of)


def point_in_time_features(spark: SparkSession, base_dir: str, tickers=None, start=prices.DEFAULT_START,
                           country: str = stages.DEFAULT_COUNTRY, macro_lag_years: int = 2) -> DataFrame:
    """Write and return the feature table without look-ahead: quotes and headlines count from
    the day they landed, a year's macro values from ``macro_lag_years`` after its 1 January."""
    raw = RawTables(spark, base_dir)
    technical = point_in_time.factors_as_known(prices.select_quotes(raw.quotes, tickers, start))
    annual = macro.ingest_macro(raw.macro_payloads, country).withColumn("date", F.add_months("date", 12 * macro_lag_years))
    daily_news = news.news_daily(point_in_time.headlines_as_known(raw.headlines))
    rows = stages.features_from(technical, macro.daily_steps(annual), daily_news)
    return _store(spark, "point-in-time").write(rows, "point_in_time_features")


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feature table as headed CSV (keys first) and read it back
    with its declared schema."""
    f = stages.features(RawTables(spark, base_dir)).select(*FEATURE_TABLE.fieldNames())
    path = run_folder(spark, "features-csv")
    write_csv(f, path)
    return read_csv(spark, path, FEATURE_TABLE)


def label_distress(spark: SparkSession, base_dir: str, horizon: int = 30, threshold: float = -0.10) -> DataFrame:
    """Write and return the labeled table: forward 30-row return and distress flag."""
    labeled = stages.labeled(RawTables(spark, base_dir), horizon, threshold)
    return _store(spark, "labeled").write(labeled, "labeled")


def label_distress_known(spark: SparkSession, base_dir: str, horizon: int = 30,
                         threshold: float = -0.10) -> DataFrame:
    """Labeled rows whose forward return is known (unlabeled tail dropped)."""
    return feat.known_labels(stages.labeled(RawTables(spark, base_dir), horizon, threshold))


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labeled rows with all ten features and the label present."""
    return feat.complete_cases(stages.labeled(RawTables(spark, base_dir)))


def distress_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive distress-labelled rows per issuer."""
    return feat.distress_episodes(stages.labeled(RawTables(spark, base_dir)))


def feature_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which model features are present on how many labeled rows, and when."""
    return profile.feature_availability(stages.labeled(RawTables(spark, base_dir)))


def sector_drawdown_breadth(spark: SparkSession, base_dir: str, cut: float = -0.20) -> DataFrame:
    """Per sector and date, the share of issuers deep below their 90-row peak."""
    raw = RawTables(spark, base_dir)
    return profile.drawdown_breadth(stages.technical(raw), raw.issuers, cut)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of the 45 feature pairs on the complete cases."""
    return profile.feature_correlations(feat.complete_cases(stages.labeled(RawTables(spark, base_dir))))


# ---------------------------------------------------------------- model

# The model's jobs take ``country``, ``tickers``, ``start``, ``horizon``,
# ``threshold`` and ``train_share`` as ``**choice``; see ``stages.labeled`` and
# ``model.assign_split`` for their meaning and defaults.

def _stored_panel(raw: RawTables, **panel) -> DataFrame:
    """The labelled panel, stored for jobs that read it more than once; it holds every feature row."""
    checkpoint_root(raw.spark)
    return stages.labeled(raw, **panel).checkpoint()


def _split_rows(raw: RawTables, train_share: float = 0.8, impute: bool = False, **panel) -> DataFrame:
    """Complete cases (or all labeled rows with zero-imputed features) with
    their split.  The rows are stored once, before the split reads them."""
    checkpoint_root(raw.spark)
    labeled = stages.labeled(raw, **panel)
    rows = feat.impute_zero(labeled) if impute else feat.complete_cases(labeled)
    return model.assign_split(rows.checkpoint(), train_share)


def time_split(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Chronological train/test split of the complete cases."""
    return _split_rows(RawTables(spark, base_dir), **choice).select("date", "ticker", "split", "distress")


def panel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the labelled panel and of the train/test split."""
    checkpoint_root(spark)
    labeled = stages.labeled(RawTables(spark, base_dir)).checkpoint()
    return profile.panel_summary(labeled, model.assign_split(feat.complete_cases(labeled)))


def scaler_stats(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Training mean and population std of each feature."""
    split = _split_rows(RawTables(spark, base_dir), **choice)
    return model.scaler_stats(split.where(F.col("split") == "train"))


def class_weights(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Balanced class weights of the training rows."""
    split = _split_rows(RawTables(spark, base_dir), **choice)
    return model.class_weights(split.where(F.col("split") == "train"))


def _fit(raw: RawTables, **choice) -> tuple[DataFrame, DataFrame]:
    split = _split_rows(raw, **choice)
    fitted = model.fit_model(split.where(F.col("split") == "train"))
    return fitted, split


def _fit_panel(labeled: DataFrame, train_share: float = 0.8, impute: bool = False) -> tuple[DataFrame, DataFrame]:
    """The model fitted to a stored panel, and the panel's split rows."""
    rows = feat.impute_zero(labeled) if impute else feat.complete_cases(labeled)
    split = model.assign_split(rows, train_share).checkpoint()
    return model.fit_model(split.where(F.col("split") == "train")), split


def _save_model(store: TableStore, fitted: DataFrame, split: DataFrame) -> DataFrame:
    """Keep the model, its coefficient report and the number of its training rows."""
    store.write(fitted.select("feature", "coef"), "coefficients")
    store.write(split.agg(F.count_if(F.col("split") == "train").alias("n_train")), "training_size")
    return store.write(fitted, "model")


def train_distress_model(spark: SparkSession, base_dir: str, saved_run: str | None = None, **choice) -> DataFrame:
    """Fit and persist the model table and the coefficient report, in the folder ``saved_run`` if one is named."""
    store = TableStore(spark, saved_run or run_folder(spark, "model"))
    return _save_model(store, *_fit(RawTables(spark, base_dir), **choice))


def model_promotion_check(spark: SparkSession, base_dir: str, earlier_run: str, saved_run: str | None = None, **choice) -> DataFrame:
    """Fit a new model, keep it in ``saved_run``, and test it and that of ``earlier_run`` on the new one's holdout."""
    fitted, split = _fit(RawTables(spark, base_dir), **choice)
    split = split.checkpoint()
    runs = {"earlier": TableStore(spark, earlier_run), "new": TableStore(spark, saved_run or run_folder(spark, "model"))}
    _save_model(runs["new"], fitted, split)
    test = split.where(F.col("split") == "test")
    named = lambda table, schema: [runs[name].read(table, schema).withColumn("model", F.lit(name)) for name in runs]
    models = DataFrame.unionByName(*named("model", MODEL))
    counts = DataFrame.unionByName(*named("training_size", "n_train long")).select("model", "n_train", F.lit(test.count()).cast("long").alias("n_test"))
    each = F.explode(F.array(*map(F.lit, runs))).alias("model")
    return grouped_model.with_metrics(counts, models, grouped_model.score_groups(test.select(each, "*"), models))


#: The model's features by the data that they come from.
SOURCES = {"prices": FEATURES[:5], "macro": FEATURES[5:7], "news": FEATURES[7:]}


def source_ablation(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Fit the model to each combination of prices, macro values and news, and test all on one holdout."""
    split = _split_rows(RawTables(spark, base_dir), **choice).checkpoint()
    chosen = [names for n in range(1, len(SOURCES) + 1) for names in combinations(SOURCES, n)]
    selections = {"+".join(names): [f for name in names for f in SOURCES[name]] for names in chosen}
    rows = grouped_model.for_each_selection(split, selections)
    models = grouped_model.fit_groups(rows.where(F.col("split") == "train"))
    if models.isEmpty():
        raise model.TrainingSetError("training rows are absent or hold one class only")
    counts = spark.createDataFrame([(name, len(used)) for name, used in selections.items()], "model string, features int")
    scores = grouped_model.score_groups(rows.where(F.col("split") == "test"), models)
    return grouped_model.with_metrics(counts, models, scores).withColumnRenamed("model", "sources")


def train_distress_model_imputed(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Fit the model on all labeled rows with missing features set to 0."""
    fitted, _ = _fit(RawTables(spark, base_dir), impute=True, **choice)
    return _store(spark, "model-imputed").write(fitted, "model")


def coefficient_ranking(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """The fitted model's raw-scale coefficients ranked by magnitude."""
    fitted, _ = _fit(RawTables(spark, base_dir), **choice)
    return model.coefficient_ranking(fitted)


def _holdout(raw: RawTables, **choice) -> tuple[DataFrame, DataFrame]:
    fitted, split = _fit(raw, **choice)
    return scoring.holdout_scores(split, scoring.Model.from_table(fitted)), split


def holdout_scores(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Write and return the holdout scores beside the true labels."""
    scores, _ = _holdout(RawTables(spark, base_dir), **choice)
    return _store(spark, "holdout").write(scores, "test_scores")


def holdout_auc(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Exact ROC AUC of the holdout scores (ties count half)."""
    scores, _ = _holdout(RawTables(spark, base_dir), **choice)
    return evaluation.exact_auc(scores.checkpoint())


def holdout_auc_binned(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """ROC AUC of the holdout estimated from quantile bins."""
    scores, _ = _holdout(RawTables(spark, base_dir), **choice)
    return evaluation.binned_auc(scores.checkpoint())


def holdout_confusion(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Holdout confusion counts at the 0.5 cut."""
    scores, _ = _holdout(RawTables(spark, base_dir), **choice)
    return evaluation.confusion(scores)


def holdout_roc_curve(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Holdout true/false positive rates at every distinct score."""
    scores, _ = _holdout(RawTables(spark, base_dir), **choice)
    return evaluation.roc_curve(scores.checkpoint())


def holdout_calibration(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Predicted versus observed distress rate in ten score bands."""
    scores, _ = _holdout(RawTables(spark, base_dir), **choice)
    return evaluation.calibration(scores)


def holdout_metrics(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Holdout metrics, also written as a JSON document (undefined AUC as null)."""
    scores, split = _holdout(RawTables(spark, base_dir), **choice)
    scores = scores.checkpoint()
    n_train = split.agg(F.count_if(F.col("split") == "train").alias("n_train"))
    metrics = evaluation.threshold_metrics(scores, evaluation.exact_auc(scores), n_train).checkpoint()
    _store(spark, "metrics").write_json(metrics, "metrics")
    return metrics


def country_models(spark: SparkSession, base_dir: str, start=prices.DEFAULT_START, horizon: int = 30,
                   threshold: float = -0.10, train_share: float = 0.8) -> DataFrame:
    """Fit and test a model for each country on its own issuers, calendar and macro values.

    Also writes the models with their feature order, and a list of the countries
    whose training rows were missing or of one class."""
    checkpoint_root(spark)
    raw = RawTables(spark, base_dir)
    issuers = raw.issuers.where(F.col("country").isNotNull()).select("ticker", "country").distinct()
    members, _ = broadcast_if_small(issuers)
    quotes = prices.ingest_prices(raw.quotes, start=start).join(members, "ticker")
    technical = panel.technical_factors(panel.align_calendar(quotes, by=["country"]))
    labeled = macro.attach_country_macro(feat.label_distress(technical, horizon, threshold), issuers, stages.country_macro_daily(raw))
    rows = feat.complete_cases(feat.attach_news(labeled, news.news_daily(raw.headlines)))
    rows = model.assign_split(rows.join(members, "ticker").withColumnRenamed("country", "model").checkpoint(), train_share, ["model"]).checkpoint()
    models = grouped_model.fit_groups(rows.where(F.col("split") == "train"))
    store = _store(spark, "country-models")
    models = store.write(models.withColumnRenamed("model", "country"), "models").withColumnRenamed("country", "model")
    sizes = rows.groupBy("model").agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    counts = (issuers.groupBy(F.col("country").alias("model")).agg(F.count("*").alias("issuers"))
              .join(sizes, "model", "left").fillna(0, ["n_train", "n_test"]))
    report = grouped_model.with_metrics(counts, models, grouped_model.score_groups(rows.where(F.col("split") == "test"), models))
    report = store.write(report.withColumnRenamed("model", "country"), "country_metrics")
    store.write(report.where(F.col("accuracy").isNull()).select("country", "n_train"), "untrained_countries")
    return report


def walk_forward_validation(spark: SparkSession, base_dir: str, folds: int = 5, **panel) -> DataFrame:
    """Test the model on each of the last ``folds`` periods, fitted to all that came before it."""
    checkpoint_root(spark)
    cases = feat.complete_cases(stages.labeled(RawTables(spark, base_dir), **panel)).checkpoint()
    if cases.count() < folds + 1:
        raise ValueError(f"{folds} folds need at least {folds + 1} complete cases")
    rows = grouped_model.fold_rows(model.with_positions(cases), folds).checkpoint()
    later = F.explode(F.sequence(F.col("fold") + 1, F.lit(folds))).alias("model")
    train = rows.where(F.col("fold") < folds).select("*", later)
    tests = rows.where(F.col("fold") > 0).withColumn("model", F.col("fold"))
    models = grouped_model.fit_groups(train)
    counts = train.groupBy("model").agg(F.count("*").alias("n_train")).join(tests.groupBy("model").agg(
        F.count("*").alias("n_test"), F.min("date").alias("test_start"), F.max("date").alias("test_end"),
        F.sum("distress").alias("test_positives")), "model")
    report = grouped_model.with_metrics(counts, models, grouped_model.score_groups(tests, models))
    return report.withColumnRenamed("model", "fold")


# ---------------------------------------------------------------- scoring and reports

def _scores(raw: RawTables, train_share: float = 0.8, impute: bool = False, **panel) -> DataFrame:
    labeled = _stored_panel(raw, **panel)
    fitted, _ = _fit_panel(labeled, train_share, impute)
    return scoring.score_rows(labeled, scoring.Model.from_table(fitted))


def score_issuers(spark: SparkSession, base_dir: str, saved_run: str | None = None, train_share: float = 0.8,
                  impute: bool = False, **panel) -> DataFrame:
    """Write one score series per issuer (partitioned by ticker, in date order),
    the latest explanations and the model, in the folder ``saved_run`` if one is
    named; return the scores."""
    from .pipeline import publish_scores
    labeled = _stored_panel(RawTables(spark, base_dir), **panel)
    store = TableStore(spark, saved_run or run_folder(spark, "scores"))
    fitted = _save_model(store, *_fit_panel(labeled, train_share, impute))
    return publish_scores(store, scoring.score_rows(labeled, scoring.Model.from_table(fitted)))


def score_revisions(spark: SparkSession, base_dir: str, saved_run: str, tickers=None, start=prices.DEFAULT_START,
                    country: str = stages.DEFAULT_COUNTRY) -> DataFrame:
    """The scores published by ``saved_run`` that data landed since then have changed, by that run's own model."""
    store = TableStore(spark, saved_run)
    kept = scoring.Model.from_table(store.read("model", MODEL))
    current = scoring.score_rows(stages.features(RawTables(spark, base_dir), tickers, start, country), kept)
    return scoring.score_revisions(store.read("scores", SCORES), current)


def model_drift(spark: SparkSession, base_dir: str, sessions: int = 90, train_share: float = 0.8, impute: bool = False, **panel) -> DataFrame:
    """How far each feature and the score have moved from the training rows to the latest ``sessions`` dates."""
    labeled = _stored_panel(RawTables(spark, base_dir), **panel)
    fitted, split = _fit_panel(labeled, train_share, impute)
    latest = labeled.select("date").distinct().orderBy(F.col("date").desc()).limit(sessions)
    since = latest.agg(F.min("date")).first()[0]
    score = scoring.Model.from_table(fitted).score().alias("score")
    sides = split.where(F.col("split") == "train"), labeled.where(F.col("date") >= F.lit(since))
    return drift.distribution_shift(*[rows.select(*FEATURES, score) for rows in sides], [*FEATURES, "score"])


def early_warning_review(spark: SparkSession, base_dir: str, train_share: float = 0.8, impute: bool = False, **panel) -> DataFrame:
    """Distress after the training period that the model caught or missed, and its false warnings."""
    labeled = _stored_panel(RawTables(spark, base_dir), **panel)
    fitted, split = _fit_panel(labeled, train_share, impute)
    trained_to = split.where(F.col("split") == "train").agg(F.max("date")).first()[0]
    rows = feat.known_labels(labeled.where(F.col("date") > F.lit(trained_to)))
    return warning_review.review_warnings(rows.withColumn("score", scoring.Model.from_table(fitted).score()))


def distress_words(spark: SparkSession, base_dir: str, horizon: int = 30, threshold: float = -0.10) -> DataFrame:
    """Title words that came before distress more often than usual for their issuers."""
    checkpoint_root(spark)
    raw = RawTables(spark, base_dir)
    labels = feat.known_labels(feat.label_distress(stages.technical(raw), horizon, threshold))
    return word_lift.distress_words(raw.headlines, labels, raw.lexicon)


def latest_explanations(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Write and return each issuer's latest score and contributions."""
    latest = scoring.latest_explanations(_scores(RawTables(spark, base_dir), **choice))
    return _store(spark, "explanations").write(latest, "latest_explanations")


def explanation_ranking(spark: SparkSession, base_dir: str, ticker: str | None = None, **choice) -> DataFrame:
    """Each issuer's latest contributions as long rows ranked by magnitude."""
    return scoring.explanation_ranking(scoring.latest_explanations(_scores(RawTables(spark, base_dir), **choice)), ticker)


def score_trend(spark: SparkSession, base_dir: str, ticker: str = "VRTA.NS", **choice) -> DataFrame:
    """One issuer's score and price history in date order."""
    return scoring.score_trend(_scores(RawTables(spark, base_dir), **choice), ticker)


def distress_alerts(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Issuer-days on which the score crosses up through 0.5."""
    return scoring.distress_alerts(_scores(RawTables(spark, base_dir), **choice))


def score_changes(spark: SparkSession, base_dir: str, rows_back: int = 30, **choice) -> DataFrame:
    """How far each issuer's score moved over its last ``rows_back`` rows, and which features moved it."""
    return scoring.score_changes(_scores(RawTables(spark, base_dir), **choice), rows_back)


def country_risk_rollup(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Latest scores by country and sector with subtotals and a grand total."""
    raw = RawTables(spark, base_dir)
    return scoring.country_risk_rollup(scoring.latest_explanations(_scores(raw, **choice)), raw.issuers)


def score_quantiles(spark: SparkSession, base_dir: str, **choice) -> DataFrame:
    """Per date: approximate 10th/50th/90th score percentiles across issuers."""
    return scoring.score_quantiles(_scores(RawTables(spark, base_dir), **choice))


def rescore_saved_model(spark: SparkSession, base_dir: str, saved_run: str | None = None, train_share: float = 0.8,
                        impute: bool = False, **panel) -> DataFrame:
    """Score the saved features with the saved model, without fitting.

    ``saved_run`` is the folder of an earlier run of the flow.  Without one, a
    run is made first, so that there is something to score again."""
    from .pipeline import publish_scores
    if saved_run is None:
        labeled, saved_run = _stored_panel(RawTables(spark, base_dir), **panel), run_folder(spark, "rescore")
        TableStore(spark, saved_run).write(labeled.select(*FEATURE_TABLE.fieldNames()), "features")
        TableStore(spark, saved_run).write(_fit_panel(labeled, train_share, impute)[0], "model")
    store = TableStore(spark, saved_run)
    saved_model = scoring.Model.from_table(store.read("model", MODEL))
    return publish_scores(_store(spark, "rescored"), scoring.score_rows(store.read("features", FEATURE_TABLE), saved_model))


def issuer_drilldown(spark: SparkSession, base_dir: str, ticker: str = "VRTA.NS", train_share: float = 0.8,
                     impute: bool = False, **panel) -> DataFrame:
    """One issuer's dashboard data as tagged long rows: ``section`` is
    ``trend`` (date, price, score), ``explanation`` (feature, contribution,
    rank), ``headline`` (rank, time, title, sentiment, link) or ``metric``."""
    raw = RawTables(spark, base_dir)
    labeled = _stored_panel(raw, **panel)
    fitted, split = _fit_panel(labeled, train_share, impute)
    m = scoring.Model.from_table(fitted)
    scores = scoring.score_rows(labeled.where(F.col("ticker") == ticker), m)
    trend = scores.select(F.lit("trend").alias("section"), "date", F.lit(None).cast("string").alias("name"),
                          F.col("price").alias("value"), F.col("score").alias("value2"),
                          F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("text"))
    expl = scoring.explanation_ranking(scoring.latest_explanations(scores)).select(
        F.lit("explanation").alias("section"), F.lit(None).cast("date").alias("date"), F.col("feature").alias("name"),
        F.col("contribution").alias("value"), F.lit(None).cast("double").alias("value2"), "rank",
        F.lit(None).cast("string").alias("text"))
    heads = news.recent_headlines(raw.headlines, 50, ticker).select(
        F.lit("headline").alias("section"), F.to_date("published_utc").alias("date"), F.col("link").alias("name"),
        F.col("sentiment").alias("value"), F.lit(None).cast("double").alias("value2"), "rank",
        F.col("title").alias("text"))
    holdout = scoring.holdout_scores(split, m).checkpoint()
    n_train = split.agg(F.count_if(F.col("split") == "train").alias("n_train"))
    metrics = evaluation.threshold_metrics(holdout, evaluation.exact_auc(holdout), n_train)
    stacked = F.stack(F.lit(7), *[x for c in ["auc", "f1", "precision", "recall", "accuracy", "n_train", "n_test"]
                                  for x in (F.lit(c), F.col(c).cast("double"))])
    mrows = metrics.select(stacked.alias("name", "value")).select(
        F.lit("metric").alias("section"), F.lit(None).cast("date").alias("date"), "name", "value",
        F.lit(None).cast("double").alias("value2"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("text"))
    return trend.unionByName(expl).unionByName(heads).unionByName(mrows)



# ---------------------------------------------------------------- whole flow

def run_all(spark: SparkSession, base_dir: str, stage: str = "all", root: str | None = None,
            **params) -> DataFrame:
    """Run the flow (or one stage) into ``root`` (a fresh folder by default)
    and return the latest explanations.  The news stage needs ``as_of``; it
    defaults to 2025-12-31, the last day of the landed data."""
    from .pipeline import Pipeline
    params.setdefault("as_of", DEFAULT_AS_OF)
    flow = Pipeline(spark, base_dir, root or run_folder(spark, "flow"), **params)
    return flow.run(stage)
