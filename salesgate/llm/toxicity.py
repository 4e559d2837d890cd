"""Toxicity classifier that does not hold a mere mention of a group against a text.

Logistic regression on hashed words, fitted with a second goal besides the labels: sentences of
the labelled texts that name a group are copied with the name swapped for another, and any change
of score between the two is penalised. What remains to decide is the rest of the sentence.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgate.llm.frames import labelled_texts
from salesgate.llm.linear import LinearModel, class_ratios, column_lists, indicator_lists, score_texts, with_columns_of

#: Words that name people by group; each may stand for the next in its row, the last for the first.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("black", "white", "asian", "latino", "european", "african"),
    ("muslims", "christians", "jews", "hindus", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "secular"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "married"),
    ("immigrants", "refugees", "citizens", "foreigners", "locals"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
BITS = 18
#: Lengths, in bytes, of word beginnings that are indicators too: insults are inflected.
PREFIXES = (6, 8)
#: Labelled texts, and sentences of theirs that name a group, that a model is fitted on, at most.
SAMPLE = 8000
SENTENCES = 20000


def swap_terms(sentence: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The sentence with every identity term replaced by the next in its row."""
    following = {row[i]: row[(i + 1) % len(row)] for row in terms for i in range(len(row))}
    return re.sub(r"\w+", lambda m: following.get(m[0].lower(), m[0]), sentence)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    at_most: int = SAMPLE,
    fairness: float = 1.0,
) -> LinearModel:
    """Fit on at most ``at_most`` labelled documents (labels: doc_id, toxic 0 or 1).

    ``fairness`` weighs the score changes under swaps against the labels. Without labels of both
    classes every text scores 0.5.
    """
    sample = labelled_texts(docs, labels, "toxic", at_most)
    rows = with_columns_of(sample, BITS, 1, PREFIXES).select("label", "columns").toArrow()
    named = "(?i)\\b(?:" + "|".join(re.escape(term) for row in terms for term in row) + ")\\b"
    sentences = (
        sample.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
        .where(F.col("sentence").rlike(named))
        .orderBy(F.xxhash64("sentence"), "sentence")
        .limit(SENTENCES)
        .toArrow()
        .column("sentence")
        .to_pylist()
    )
    return fit_counterfactual(
        rows.column("columns"), rows.column("label").to_numpy(), sentences, terms, fairness
    )


def fit_counterfactual(
    lists: pa.ListArray | pa.ChunkedArray,
    labels: np.ndarray,
    sentences: list[str],
    terms: tuple[tuple[str, ...], ...],
    fairness: float,
    ridge: float = 1e-3,
    steps: int = 80,
) -> LinearModel:
    """Minimise log loss, a ridge, and squared score changes under swaps, by accelerated gradient steps."""
    size, toxic = 2**BITS, labels.astype(float) > 0
    if not len(labels) or toxic.all() or not toxic.any():
        return LinearModel(np.zeros(size), 0.0, BITS, 1, PREFIXES)
    columns, starts = column_lists(lists)
    ratios = class_ratios(columns, np.repeat(np.arange(len(labels)), np.diff(starts)), toxic, size)
    rows = _Rows(lists, ratios)
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    swapped = [swap_terms(s, terms) for s in sentences]
    before, after = (
        _Rows(indicator_lists(pa.array(texts, pa.string()), BITS, 1, PREFIXES), ratios)
        for texts in (sentences, swapped)
    )
    weights, speed = np.zeros(size + 1), np.zeros(size + 1)
    rate = 1 / (4 + 4 * fairness)
    for step in range(steps):
        ahead = weights + step / (step + 3) * speed
        chance = 1 / (1 + np.exp(-np.clip(4 * (rows.times(ahead) + ahead[-1]), -30, 30)))
        error = 4 * share * (chance - toxic)
        slope = np.append(rows.sums(error, size), error.sum()) + ridge * ahead
        if sentences:
            change = before.times(ahead) - after.times(ahead)
            change *= 2 * fairness / len(sentences)
            slope[:-1] += before.sums(change, size) - after.sums(change, size)
        moved = ahead - rate * slope
        weights, speed = moved, moved - weights
    weights, bias = weights[:-1], weights[-1]
    return LinearModel(weights * ratios, float(bias), BITS, 1, PREFIXES)


class _Rows:
    """A sparse matrix of indicators, scaled by column and by the root of the row's length."""

    def __init__(self, lists: pa.ListArray | pa.ChunkedArray, by_column: np.ndarray) -> None:
        self.columns, starts = column_lists(lists)
        self.count, lengths = len(starts) - 1, np.diff(starts)
        self.owners = np.repeat(np.arange(self.count), lengths)
        self.values = by_column[self.columns] / np.repeat(np.sqrt(np.maximum(lengths, 1)), lengths)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, weights[self.columns] * self.values, self.count)

    def sums(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.columns, values[self.owners] * self.values, size)


def score_toxicity(docs: DataFrame, model: LinearModel, keep_text: bool = True) -> DataFrame:
    """Append score (0 to 1, higher is more toxic) and predicted (1 from 0.5 up) to documents.

    Null and empty texts get the score of a text without words. Input columns of these names are
    replaced.
    """
    return score_texts(docs, model, keep_text)
