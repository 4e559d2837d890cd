"""Linear text models on hashed n-gram indicators, shared by the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesgate.llm.frames import with_results
from salesgate.llm.tokens import WORDS_AND_SIGNS, TokenBlock, indicators, token_blocks

SCORED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
COLUMNS = T.StructType([T.StructField("columns", T.ArrayType(T.IntegerType()))])


def text_columns(block: TokenBlock, bits: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, column) of distinct n-grams; column 0 also marks a token that stands three times in a row."""
    owners, columns = indicators(block, bits, longest)
    same = block.hashes[1:] == block.hashes[:-1]
    thrice = np.unique(block.owners[2:][same[1:] & same[:-1]]) if len(same) > 1 else np.empty(0, np.int64)
    thrice = thrice[~np.isin(thrice, owners[columns == 0])]
    at = np.searchsorted(owners, thrice)
    return np.insert(owners, at, thrice), np.insert(columns, at, 0)


@dataclass
class LinearModel:
    """Weights of hashed indicators; a text's margin is their mean over root length, plus bias."""

    weights: np.ndarray
    bias: float
    bits: int
    longest: int
    prefixes: tuple[int, ...] = ()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability-like score of every text, 0 to 1; empty texts score by the bias."""
        margins = np.full(len(texts), self.bias)
        for block in token_blocks(texts, WORDS_AND_SIGNS, prefixes=self.prefixes):
            count = len(block.bounds) - 1
            owners, columns = text_columns(block, self.bits, self.longest)
            sums = np.bincount(owners, self.weights[columns], count)
            sums /= np.sqrt(np.maximum(np.bincount(owners, minlength=count), 1))
            margins[block.first : block.first + count] += sums
        return 1 / (1 + np.exp(-np.clip(4 * margins, -30, 30)))


def class_ratios(columns: np.ndarray, owners: np.ndarray, positive: np.ndarray, size: int) -> np.ndarray:
    """Per column, the log ratio of its smoothed frequencies in positive and in other texts."""
    counts = [1 + np.bincount(columns[side[owners]], minlength=size) for side in (positive, ~positive)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def with_columns_of(docs: DataFrame, bits: int, longest: int, prefixes: tuple[int, ...] = ()) -> DataFrame:
    """Append the indicator columns of each text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [indicator_lists(texts, bits, longest, prefixes)]

    return with_results(docs, "text", COLUMNS, compute, keep_text=False)


def indicator_lists(texts: pa.Array, bits: int, longest: int, prefixes: tuple[int, ...] = ()) -> pa.ListArray:
    """The indicator columns of each text, as a list."""
    found, lengths = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for block in token_blocks(texts, WORDS_AND_SIGNS, prefixes=prefixes):
        owners, columns = text_columns(block, bits, longest)
        found.append(columns)
        lengths.append(np.bincount(owners, minlength=len(block.bounds) - 1))
    offsets = pa.array(np.concatenate(lengths).cumsum(), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found), pa.int32()))


def column_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists as (all their columns, where each list starts, and the end)."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def score_texts(docs: DataFrame, model: LinearModel, keep_text: bool) -> DataFrame:
    """Append score and predicted (1 from 0.5 up) to documents."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = model.scores(texts)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return with_results(docs, "text", SCORED, compute, keep_text)
