"""Exactly-once file sinks for ``foreachBatch``.

A micro-batch that fails after writing is replayed by Spark with the same batch id and the same
input (file sources record their offsets in the checkpoint). Every sink here writes to a folder
named after the batch id with overwrite, so a replay replaces its own earlier attempt instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchFn = Callable[[DataFrame, int], None]


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def append_per_batch(root: str, transform: Callable[[DataFrame], DataFrame]) -> BatchFn:
    """Write ``transform(batch)`` to the batch's own folder under ``root``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(batch_folder(root, batch_id))

    return run
