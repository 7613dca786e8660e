"""Physical-plan properties: no Python evaluation, no single-partition
exchange of fact rows, scans pruned, and results independent of the number
of shuffle partitions."""

import pytest

from issuerscope.plans import jobs, stages
from issuerscope.sources.tables import RawTables

from .conftest import SF

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]

LAZY_JOBS = [
    ("technical_factors", lambda s: stages.technical(RawTables(s, SF))),
    ("features", lambda s: stages.features(RawTables(s, SF))),
    ("labeled", lambda s: stages.labeled(RawTables(s, SF))),
    ("news_daily", lambda s: jobs.news_daily(s, SF)),
    ("recent_headlines", lambda s: jobs.recent_headlines(s, SF)),
    ("headline_sentiment", lambda s: jobs.headline_sentiment(s, SF)),
    ("feed_items", lambda s: jobs.feed_items(s, SF)),
    ("macro_payload_rows", lambda s: jobs.macro_payload_rows(s, SF)),
    ("restated_price_audit", lambda s: jobs.restated_price_audit(s, SF)),
    ("late_quote_report", lambda s: jobs.late_quote_report(s, SF)),
    ("issuer_coverage", lambda s: jobs.issuer_coverage(s, SF)),
]


FACT_TABLES = ["quotes.parquet", "headlines.parquet", "feed_payloads.parquet"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_subtrees(text):
    """Lines below each single-partition exchange of a plan tree."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = line.index("Exchange")
            sub = []
            for nxt in lines[i + 1:]:
                stripped = nxt.lstrip(" :+-")
                if len(nxt) - len(stripped) <= depth:
                    break
                sub.append(nxt)
            out.append(sub)
    return out


@pytest.mark.parametrize("name,build", LAZY_JOBS, ids=[n for n, _ in LAZY_JOBS])
def test_plan_has_no_python_and_no_single_partition_exchange_of_fact_rows(spark, name, build):
    text = plan_text(build(spark))
    assert not [n for n in PYTHON_NODES if n in text]
    for sub in single_partition_subtrees(text):
        assert not [line for line in sub if any(t in line for t in FACT_TABLES)], "\n".join(sub)


def test_quote_scan_reads_only_needed_columns_and_pushes_the_start_date(spark):
    text = plan_text(stages.technical(RawTables(spark, SF)))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "quotes" in line]
    assert scans
    for line in scans:
        assert "close:double" not in line.replace("adj_close:double", "") and "volume" not in line
        assert "GreaterThanOrEqual(trade_date,2018-01-01)" in line


def test_results_do_not_depend_on_shuffle_partitions(spark):
    raw = RawTables(spark, SF)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, stages.labeled(raw).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, stages.labeled(raw).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


def test_sentiment_shuffles_the_archive_once(spark):
    text = plan_text(jobs.headline_sentiment(spark, SF))
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1, shuffles
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_k_reports_limit_before_the_shuffle(spark):
    # Per-issuer top-k over raw headlines: a partial group limit runs before the shuffle.
    text = plan_text(jobs.recent_headlines(spark, SF))
    assert "WindowGroupLimit" in text and "Partial" in text
    # Latest factor rows: the input is already partitioned by ticker, so the
    # group limit needs no exchange of its own.
    text = plan_text(jobs.latest_factors(spark, SF))
    assert "WindowGroupLimit" in text
