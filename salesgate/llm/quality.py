"""Text quality classifier: support vectors on naive Bayes log-count ratios.

A text is its set of distinct one- and two-token n-grams, hashed to columns; runs of punctuation
count as tokens, since junk shows in them. Each indicator is scaled by the log ratio of its
smoothed frequencies in good and bad texts, and a linear hinge-loss model is fitted on the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesgate.llm.frames import labelled_texts
from salesgate.llm.linear import LinearModel, class_ratios, column_lists, score_texts, with_columns_of

#: Hashed columns, as a power of two.
BITS = 18
#: Labelled texts that a model is fitted on, at most.
SAMPLE = 8000
#: Tokens in the longest n-gram.
LONGEST = 2


def dual_coordinate_descent(
    columns: np.ndarray, starts: np.ndarray, values: np.ndarray, signs: np.ndarray, size: int, cost: float, rounds: int
) -> np.ndarray:
    """Weights (the last is the bias) that minimise hinge loss times cost plus half their squares."""
    weights, duals = np.zeros(size + 1), np.zeros(len(signs))
    norms = np.add.reduceat(np.append(values**2, 0), starts[:-1]) * (np.diff(starts) > 0) + 1
    balance = np.where(signs > 0, 1 / max(1, (signs > 0).sum()), 1 / max(1, (signs < 0).sum()))
    most = cost * balance * len(signs) / 2
    rng = np.random.default_rng(8)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(signs)):
            at = slice(starts[i], starts[i + 1])
            own, x = columns[at], values[at]
            slope = signs[i] * (weights[own] @ x + weights[-1]) - 1
            dual = min(max(duals[i] - slope / norms[i], 0.0), most[i])
            step = (dual - duals[i]) * signs[i]
            if step:
                weights[own] += step * x
                weights[-1] += step
                duals[i] = dual
                moved = max(moved, abs(step) * norms[i])
        if moved < 1e-3:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, at_most: int = SAMPLE, bits: int = BITS) -> LinearModel:
    """Fit on at most ``at_most`` labelled documents (labels: doc_id, quality 0 or 1).

    Without labels of both classes the model knows nothing and scores every text 0.5.
    """
    sample = with_columns_of(labelled_texts(docs, labels, "quality", at_most), bits, LONGEST)
    rows = sample.select("label", "columns").toArrow()
    return fit_ratio_model(rows.column("columns").combine_chunks(), rows.column("label").to_numpy(), bits)


def fit_ratio_model(lists: pa.ListArray, labels: np.ndarray, bits: int, cost: float = 1.0) -> LinearModel:
    """Fit on the indicator columns of labelled texts."""
    size, good = 2**bits, labels.astype(float) > 0
    if not len(labels) or good.all() or not good.any():
        return LinearModel(np.zeros(size), 0.0, bits, LONGEST)
    columns, starts = column_lists(lists)
    owners = np.repeat(np.arange(len(labels)), np.diff(starts))
    ratios = class_ratios(columns, owners, good, size)
    lengths = np.sqrt(np.maximum(np.diff(starts), 1))
    values = ratios[columns] / lengths[owners]
    weights = dual_coordinate_descent(columns, starts, values, np.where(good, 1, -1), size, cost, rounds=20)
    return LinearModel(weights[:-1] * ratios, float(weights[-1]), bits, LONGEST)


def score_quality(docs: DataFrame, model: LinearModel, keep_text: bool = True) -> DataFrame:
    """Append score (0 to 1, higher is better text) and predicted (1 from 0.5 up) to documents.

    Null and empty texts get the score of a text without any n-gram. Input columns of these names
    are replaced.
    """
    return score_texts(docs, model, keep_text)


def keep_good(docs: DataFrame, model: LinearModel) -> DataFrame:
    """The documents that the model predicts to be good."""
    kept = docs.columns
    return score_quality(docs, model).where("predicted = 1").select(kept)
