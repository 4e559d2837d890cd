"""Job behaviour: verified full replace, report overwrite, missing files, resumable batches, merges."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import replace

import pytest
from salesgate.sources import files


def _write(df, folder: str, name: str) -> str:
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def test_missing_rejection_report_reads_as_empty(spark):
    folder = tempfile.mkdtemp(prefix="job-")
    df = files.read_rejections(spark, f"{folder}/none")
    assert df.count() == 0 and df.schema == files.REJECTION_SCHEMA
