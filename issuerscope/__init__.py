"""Explainable credit-risk scoring of listed issuers, built on Spark.

From landed tables of daily quotes, annual macro-indicator payloads and news
headlines, the package builds time-series and sentiment features, derives
distress labels from forward returns, fits a class-balanced logistic
regression on a chronological split and publishes a daily score per issuer
with per-feature contributions.  Every step is a DataFrame or MLlib job.
"""

# Model features, in the fixed order used by the model table and reports.
FEATURES = [
    "ret_7d", "ret_30d", "vol_30d", "mom_30d", "mdd_90d",
    "gdp_growth", "inflation", "news_sent_mean", "news_sent_count", "news_sent_neg_rate",
]

TECHNICAL = ["ret_7d", "ret_30d", "vol_30d", "mom_30d", "mdd_90d"]

CONTRIBUTIONS = [f"contrib_{f}" for f in FEATURES]

__all__ = ["FEATURES", "TECHNICAL", "CONTRIBUTIONS"]
