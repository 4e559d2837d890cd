"""Helpers that the text operators share: adding computed columns, choosing labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgate.sources.workspace import new_run_dir


def with_results(
    df: DataFrame,
    column: str,
    fields: T.StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
    keep_text: bool = True,
) -> DataFrame:
    """Append the columns that ``compute`` derives from one string column, batch by batch.

    An input column with the name of a new one is replaced. Without ``keep_text`` the string column
    is left out, which saves sending it back.
    """
    passed = [c for c in df.columns if c not in fields.names and (keep_text or c != column)]
    rows = df.select(F.col(column).alias("_text"), *(F.col(f"`{c}`") for c in passed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch.column(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=passed + fields.names)

    return rows.mapInArrow(run, T.StructType([df.schema[c] for c in passed] + fields.fields))


def hash_fold(key: str, folds: int) -> Column:
    """A fold number from the key's decimal text, the same on every run and platform."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """doc_id, text and label of a uniform sample of the labelled documents.

    The sample holds ``at_most`` documents, chosen by a hash of doc_id, so reruns choose the same.
    Its keys are few enough to broadcast; the texts are read in place, without a shuffle of all.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(at_most)
        .dropDuplicates(["doc_id"])
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back.

    This cuts its lineage, survives lost executors, and tells the planner the frame's true size, so
    that only small ones are broadcast and joins on hot keys can be split.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
