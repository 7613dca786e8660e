"""A generative model of noisy voters, and a linear classifier on its labels.

Both work on vote patterns with their counts: tables whose size depends on the
number of voters, not of documents.
"""

from __future__ import annotations

import numpy as np


def posterior_labels(votes: np.ndarray, counts: np.ndarray, known: np.ndarray | None = None,
                     share: float = 0.1, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern belongs to the positive class.

    ``votes`` holds a row of 0 and 1 per pattern; a voter with 0 abstains.
    Expectation-maximisation estimates how often each voter fires in either
    class.  Voters that agree beyond what the class explains are correlated;
    each one's evidence is divided by its number of such companions.  ``known``
    has, for each pattern, the items known to be negative and positive.  They
    give the positive class's share; ``share`` is taken if there are none, as
    abstaining voters cannot tell it.
    """
    known = np.zeros((len(votes), 2)) if known is None else known
    if (known.sum(axis=0) > 0).all():
        share = known[:, 1].sum() / known.sum()
    label = np.where(votes.any(axis=1), 0.9, 0.01)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        before, free = label, counts - known.sum(axis=1)
        odds = np.log(share / (1 - share))
        correlation = np.zeros((votes.shape[1],) * 2)
        for mass, sign in ((label * free + known[:, 1], 1), ((1 - label) * free + known[:, 0], -1)):
            rate = (mass @ votes + (1 if sign > 0 else 0.1)) / (mass.sum() + 2)
            odds = odds + sign * votes @ (np.log(rate) * weight)
            apart = (votes - rate) / np.sqrt(rate * (1 - rate))
            correlation += (apart * mass[:, None]).T @ apart / counts.sum()
        np.fill_diagonal(correlation, 0)
        weight = 1 / (1 + np.clip(correlation, 0, 1).sum(axis=1))
        label = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(label - before).max() < 1e-6:
            break
    return label


def fit_linear(features: np.ndarray, label: np.ndarray, counts: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic classifier, intercept last, by Newton steps on soft labels."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - label)) + ridge @ weights
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
