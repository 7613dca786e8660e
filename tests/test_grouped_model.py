"""Models fitted together equal those fitted one by one."""

import pytest
from pyspark.sql import functions as F

from issuerscope.operators import evaluation, grouped_model, model, scoring
from issuerscope.operators.features import complete_cases
from issuerscope.plans import jobs, stages
from issuerscope.sources.tables import RawTables

from .conftest import SF

METRICS = ["auc", "f1", "precision", "recall", "accuracy"]


def near(values):
    return [None if v is None else pytest.approx(v, abs=1e-6) for v in values]


def test_each_country_equals_a_flow_of_its_own(spark):
    countries = {}
    for r in RawTables(spark, SF).issuers.where("country IS NOT NULL").collect():
        countries.setdefault(r.country, []).append(r.ticker)
    got = {r.country: r for r in jobs.country_models(spark, SF).collect()}
    assert {c: r.issuers for c, r in got.items()} == {c: len(t) for c, t in countries.items()}
    for country, tickers in list(countries.items())[:3]:
        try:
            want = jobs.holdout_metrics(spark, SF, country=country, tickers=tickers).first()
        except model.TrainingSetError:
            assert [got[country][m] for m in METRICS] == [None] * 5
        else:
            assert (got[country].n_train, got[country].n_test) == (want.n_train, want.n_test)
            assert near(got[country][m] for m in METRICS) == [want[m] for m in METRICS]


def test_each_fold_equals_a_fit_of_its_own(spark):
    got = jobs.walk_forward_validation(spark, SF, folds=3).orderBy("fold").collect()
    cases = complete_cases(stages.labeled(RawTables(spark, SF))).orderBy("date", "ticker").toPandas()
    size = len(cases) // 4
    assert [(r.fold, r.n_train, r.n_test) for r in got] == [(i, len(cases) - (4 - i) * size, size) for i in (1, 2, 3)]
    for r in got[1:]:
        test = cases[r.n_train:r.n_train + size]
        assert (r.test_start, r.test_end, r.test_positives) == (test.date.min(), test.date.max(), test.distress.sum())
        fitted = scoring.Model.from_table(model.fit_model(spark.createDataFrame(cases[:r.n_train])))
        scores = scoring.holdout_scores(spark.createDataFrame(test).withColumn("split", F.lit("test")), fitted).checkpoint()
        want = evaluation.threshold_metrics(scores, evaluation.exact_auc(scores), spark.createDataFrame([(1,)], "n_train long")).first()
        assert near(r[m] for m in METRICS) == [want[m] for m in METRICS]


def test_folds_of_twenty_rows_and_models_of_one_class(spark):
    rows = grouped_model.fold_rows(spark.range(1, 21).select(F.col("id").alias("position"), F.lit(20).alias("total")), 5)
    assert [r.fold for r in rows.orderBy("position").collect()] == [0] * 5 + [i for i in range(1, 6) for _ in range(3)]
    features = [F.rand(i).alias(f) for i, f in enumerate(grouped_model.FEATURES)]
    train = spark.range(80).select((F.col("id") % 2).cast("int").alias("model"), *features, (F.col("id") % 4 == 1).cast("int").alias("distress"))
    assert {r.model for r in grouped_model.fit_groups(train.checkpoint()).collect()} == {1}
