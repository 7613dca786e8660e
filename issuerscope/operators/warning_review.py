"""The model's warnings beside the distress that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .evaluation import DECISION_CUT
from .panel import by_ticker


def review_warnings(rows: DataFrame, cut: float = DECISION_CUT) -> DataFrame:
    """Each run of distress, ``caught`` by a score of at least ``cut`` or ``missed``, and each warning without any distress.

    ``rows`` has ``(ticker, date, distress, fwd_ret_30d, score)``.  Runs are of
    consecutive rows.  One window numbers both kinds, and one aggregate on the
    same partitioning describes them.
    """
    distress, warned = F.col("distress") == 1, F.col("score") >= cut
    starts = lambda state: (state & ~F.coalesce(F.lag(state).over(by_ticker()), F.lit(False))).cast("int")
    past = by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    numbered = (rows.withColumns({"_warned": warned, "_at": F.row_number().over(by_ticker()),
                                  "_episode": starts(distress), "_warning": starts(warned)})
                .withColumns({"_episode": F.sum("_episode").over(past), "_warning": F.sum("_warning").over(past)}))
    episode = F.when(distress, F.struct(F.lit("episode").alias("kind"), F.col("_episode").alias("number")))
    warning = F.when(warned, F.struct(F.lit("warning").alias("kind"), F.col("_warning").alias("number")))
    runs = (numbered.withColumn("_run", F.explode(F.array_compact(F.array(episode, warning))))
            .groupBy("ticker", "_run").agg(
                F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("rows"),
                (F.min(F.when(F.col("_warned"), F.col("_at"))) - F.min("_at")).cast("long").alias("delay_rows"),
                F.min("fwd_ret_30d").alias("worst_fwd_ret"), F.max("distress").alias("_distress")))
    false_alarm = F.col("_run.kind") == "warning"
    outcome = (F.when(false_alarm, "false_alarm").when(F.col("delay_rows").isNotNull(), "caught").otherwise("missed"))
    return runs.where(~false_alarm | (F.col("_distress") == 0)).select(
        "ticker", "start_date", "end_date", outcome.alias("outcome"), "rows",
        F.when(~false_alarm, F.col("delay_rows")).alias("delay_rows"), "worst_fwd_ret")
