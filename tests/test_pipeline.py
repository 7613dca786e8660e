"""The whole flow: a full run, single stages from saved tables, going on after
a stop, and runs with other parameters."""

import datetime as dt

import pytest

from issuerscope.operators.model import TrainingSetError
from issuerscope.plans import jobs
from issuerscope.plans.pipeline import STAGES, Pipeline, write_scores
from issuerscope.schemas import SCORES
from issuerscope.session import run_folder
from issuerscope.sources.store import TableStore

from .conftest import SF


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_flow_runs_alone_by_stage_and_again(spark):
    flow = Pipeline(spark, SF, run_folder(spark, "flow"), as_of="2025-12-31")
    assert flow.run("prices").count() > 0
    latest = rows(flow.run())
    assert len(latest) == flow.store.read("features").select("ticker").distinct().count()
    metrics = flow.store.read_json("metrics", "auc double, n_train long, n_test long").first()
    assert metrics.n_train > 0 and metrics.n_test > 0 and 0 <= metrics.auc <= 1
    assert rows(flow.run("scores")) == latest
    assert flow.completed() == []  # a finished run is not gone on with
    one = flow.store.read("features").first().ticker
    other = Pipeline(spark, SF, flow.store.root, as_of="2025-12-31", tickers=[one])
    assert {r.ticker for r in other.run("prices").select("ticker").distinct().collect()} == {one}


def test_stopped_flow_goes_on_with_the_same_parameters_only(spark):
    root = run_folder(spark, "flow-stopped")
    flow = Pipeline(spark, SF, root, as_of="2025-12-31", news_source="feeds")
    with pytest.raises(TrainingSetError):  # the feeds begin after the last macro year
        flow.run()
    assert flow.completed() == STAGES[:5]
    assert Pipeline(spark, SF, root, as_of="2025-12-30", news_source="feeds").completed() == []


def test_saved_run_is_scored_again_without_fitting(spark, monkeypatch):
    flow = Pipeline(spark, SF, run_folder(spark, "flow-saved"), as_of="2025-12-31", country="FR")
    flow.run()
    monkeypatch.setattr(jobs, "_fit", None)
    again = jobs.rescore_saved_model(spark, SF, flow.store.root)
    assert rows(again.select("ticker", "date", "score")) == rows(flow.store.read("scores").select("ticker", "date", "score"))


def test_explanations_are_written_without_reading_the_series_back(spark, monkeypatch):
    values = [("A", 1, 0.1), ("A", 2, 0.2), ("B", 1, 0.3)]
    cells = [{"ticker": t, "date": dt.date(2024, 1, d), "score": score} for t, d, score in values]
    scores = spark.createDataFrame([tuple(cell.get(name, 0.0) for name in SCORES.fieldNames()) for cell in cells], SCORES)
    store, read, names = TableStore(spark, run_folder(spark, "series")), TableStore.read, []
    monkeypatch.setattr(TableStore, "read", lambda self, name, schema=None: names.append(name) or read(self, name, schema))
    write_scores(store, scores)
    assert "scores" not in names
    assert rows(store.read("latest_explanations").select("ticker", "score")) == [("A", 0.2), ("B", 0.3)]
    assert rows(store.read("scores", SCORES).select("ticker", "date", "score")) == rows(scores.select("ticker", "date", "score"))
