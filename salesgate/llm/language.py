"""Language identification by nearest centroid.

A text is the TF-IDF vector of its byte trigrams, hashed to a fixed number of columns and scaled to
length 1. Each language has several centroids, found by clustering its sample texts on the cosine;
a text gets the language of the nearest one. A text too far from every centroid is marked as
rejected: most likely none of the learned languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.llm.frames import with_results
from salesgate.llm.tokens import LETTERS, text_blocks

#: Hashed columns of a text's vector.
COLUMNS = 2048
#: Labelled texts that the centroids are fitted on, about; each language has an equal share at most.
SAMPLE = 4000
#: Texts of each language that are taken even where its equal share is smaller.
LEAST_SHARE = 20
#: Centroids per language.
CENTROIDS = 4
#: Texts whose vectors are held at once.
_ROWS = 256

UNKNOWN = "und"
PREDICTED = T.StructType(
    [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ]
)

_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if LETTERS[b] and not 48 <= b <= 57 else 32 for b in range(256))


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, counts by text and column) of hashed byte trigrams, a few hundred texts at a time."""
    for first, data, offsets in text_blocks(texts):
        folded = np.frombuffer(data.tobytes().translate(_FOLD), np.uint8).astype(np.uint32)
        # Before a text stands white space, not the end of the text before it.
        starts = offsets[:-1][offsets[:-1] < len(folded)]
        before, earlier = np.roll(folded, 1), np.roll(folded, 2)
        before[starts] = earlier[starts] = 32
        earlier[starts[starts + 1 < len(folded)] + 1] = 32
        hashed = folded + before * np.uint32(257) + earlier * np.uint32(66047)
        hashed = (hashed * np.uint32(2654435761)) >> np.uint32(21)
        for low in range(0, len(offsets) - 1, _ROWS):
            bounds = offsets[low : low + _ROWS + 1]
            count = len(bounds) - 1
            owners = np.repeat(np.arange(count) * COLUMNS, np.diff(bounds))
            found = np.bincount(owners + hashed[bounds[0] : bounds[-1]], minlength=count * COLUMNS)
            yield first + low, found.reshape(count, COLUMNS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Unit centroids, the language of each, and the cosine below which a text is rejected."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: float

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Of each text, the nearest centroid and its cosine."""
        best, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, counts in trigram_counts(texts):
            near = _unit(np.log1p(counts, dtype=np.float32) * self.weights) @ self.centroids.T
            at = slice(first, first + len(counts))
            best[at] = near.argmax(axis=1)
            cosine[at] = near.max(axis=1)
        return best, np.clip(cosine, 0, 1)


def column_weights(docs: DataFrame) -> np.ndarray:
    """The IDF weight of every column, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COLUMNS + 1, np.int64)
        for batch in batches:
            total[COLUMNS] += len(batch)
            for _, counts in trigram_counts(batch.column(0)):
                total[:COLUMNS] += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COLUMNS + 1)), pa.array(total)], names=["place", "n"])

    found = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(COLUMNS + 1)
    for row in found:
        total[row.place] = row.n
    return np.log((1 + total[COLUMNS]) / (1 + total[:COLUMNS])).astype(np.float32) + 1


def texts_of_each(docs: DataFrame, at_most: int) -> DataFrame:
    """label and text of about ``at_most`` documents, chosen by a hash of doc_id, equally many per language.

    A language with fewer than its share has all its documents in it.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size")).collect()
    share = max(LEAST_SHARE, at_most // max(1, len(sizes)))
    bounds = [(r.lang, min(1.0, share / r.size)) for r in sizes]
    chosen = docs.sparkSession.createDataFrame(bounds, "label string, part double")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return docs.join(F.broadcast(chosen), (F.col("lang") == F.col("label")) & (place < F.col("part"))).select("label", "text")


def fit_languages(docs: DataFrame, at_most: int = SAMPLE, per_language: int = CENTROIDS) -> LanguageModel:
    """Fit on documents with text and lang: weights on all, centroids on about ``at_most`` of them."""
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = texts_of_each(known, at_most)
    fields = T.StructType([T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def counts_of(texts: pa.Array) -> list[pa.Array]:
        found = [np.empty((0, COLUMNS), np.int64), *(counts for _, counts in trigram_counts(texts))]
        flat = pa.array(np.concatenate(found).ravel(), pa.int32())
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * COLUMNS, pa.int32()), flat)]

    rows = with_results(sample, "text", fields, counts_of, keep_text=False).select("label", "counts").toArrow()
    counts = rows.column("counts").combine_chunks()
    counts = counts.flatten().to_numpy() if len(rows) else np.empty(0, np.int32)
    weights = column_weights(docs.where(F.col("text").isNotNull()))
    return fit_centroids(counts.reshape(-1, COLUMNS), rows.column("label").to_pylist(), per_language, weights)


def fit_centroids(counts: np.ndarray, labels: list[str], per_language: int, weights: np.ndarray) -> LanguageModel:
    """Cluster each language's vectors by cosine, starting from vectors far from one another."""
    vectors = _unit(np.log1p(counts, dtype=np.float32) * weights)
    centroids, languages = [np.empty((0, COLUMNS), np.float32)], []
    own = np.array(labels, dtype=object)
    for language in sorted(set(labels)):
        members = vectors[own == language]
        centres = _unit(members.mean(axis=0, keepdims=True))
        while len(centres) < min(per_language, len(members)):
            centres = np.concatenate([centres, members[[(members @ centres.T).max(axis=1).argmin()]]])
        for _ in range(10):
            nearest = (members @ centres.T).argmax(axis=1)
            centres = np.stack([members[nearest == k].mean(axis=0) for k in np.unique(nearest)])
            centres = _unit(centres)
        centroids.append(centres)
        languages += [language] * len(centres)
    centres = np.concatenate(centroids)
    near = (vectors @ centres.T).max(axis=1) if len(vectors) else np.zeros(1)
    return LanguageModel(weights, centres, languages, float(np.quantile(near, 0.005)) / 2)


def _has_letter(texts: pa.Array) -> np.ndarray:
    found = np.zeros(len(texts), bool)
    letter = bytes((b | 32) in range(97, 123) for b in range(256))
    for first, data, offsets in text_blocks(texts):
        at = np.flatnonzero(np.frombuffer(data.tobytes().translate(letter), np.uint8))
        found[first : first + len(offsets) - 1] = np.diff(np.searchsorted(at, offsets)) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return found


def identify_language(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """Append lang_pred, score (the cosine, 0 to 1) and rejected to documents.

    A null text and one without any letter are ``und`` with score 0, as is every text when the
    model learned no language. Input columns of the new names are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = _has_letter(texts) & bool(model.languages)
        if model.languages:
            best, cosine = model.nearest(texts)
            names = np.array(model.languages, dtype=object)[best]
        else:
            cosine, names = np.zeros(len(texts)), np.full(len(texts), UNKNOWN, dtype=object)
        names[~known] = UNKNOWN
        score = np.where(known, cosine, 0.0)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(score < model.least)]

    return with_results(docs, "text", PREDICTED, compute, keep_text)
