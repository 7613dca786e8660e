"""Latest scores that follow quotes and headlines as they arrive.

Two streams feed one stored panel.  Each batch updates the rows that it can change and
then writes the latest explanations anew.  Batches of the two streams take turns, and
none depends on what the other stream has read: quotes are compared with the stored
versions, and the news of a day is counted from all headlines in the landing folder.
So the pace of the streams doesn't matter, and a batch that is repeated after a stop
changes nothing.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.scoring import Model, latest_explanations, score_rows
from ..plans.panel_update import StoredPanel
from ..schemas import HEADLINES, QUOTES
from ..sources.store import TableStore
from .jobs import DRAIN, _source


class LiveScores:
    """The latest explanations table below ``panel.root``, kept current with a fixed ``model``.

    ``quotes`` and ``headlines`` are landing folders of Parquet files."""

    def __init__(self, spark: SparkSession, panel: StoredPanel, model: Model, quotes: str, headlines: str):
        self.spark, self.panel, self.model, self.quotes, self.headlines = spark, panel, model, quotes, headlines
        self.store, self.turn = TableStore(spark, panel.root), Lock()

    def latest(self) -> DataFrame:
        return self.store.read("latest_explanations")

    def refresh(self) -> None:
        self.store.write(latest_explanations(score_rows(self.panel.features.rows(), self.model)), "latest_explanations")

    def archive(self) -> DataFrame:
        return self.spark.read.schema(HEADLINES).parquet(self.headlines)

    def take_quotes(self, batch: DataFrame, batch_id: int) -> None:
        none = self.spark.createDataFrame([], HEADLINES)
        with self.turn:
            self.panel.update(batch, none, self.archive())
            self.refresh()

    def take_headlines(self, batch: DataFrame, batch_id: int) -> None:
        with self.turn:
            self.panel.update(None, batch, self.archive())
            self.refresh()

    def start(self, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start both streams; by default they process what has landed and stop.  Each keeps its progress
        below ``checkpoint``."""
        return [_source(self.spark, folder, schema, files_per_batch).writeStream.foreachBatch(take)
                .option("checkpointLocation", f"{checkpoint}/{name}").trigger(**(trigger or DRAIN)).start()
                for name, folder, schema, take in (("quotes", self.quotes, QUOTES, self.take_quotes),
                                                   ("headlines", self.headlines, HEADLINES, self.take_headlines))]
