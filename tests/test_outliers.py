"""The iterated outlier trim against a brute-force pandas iteration over the same survivors."""

from __future__ import annotations

import tempfile

import pytest

from collections import Counter

from conftest import duck_for
from helpers import as_multiset
from salesgate.plans import outliers
from salesgate.plans.outliers import iterative_outlier_trim
from salesgate.plans.quality_sql import TAGGED_ROWS_CTES


def _brute_force(folder: str) -> Counter:
    survivors = duck_for(folder).sql(
        TAGGED_ROWS_CTES + " SELECT codigo_atc, cantidad_vendida FROM row_tagged WHERE row_reason IS NULL"
    ).df()
    survivors = survivors[survivors.cantidad_vendida.notna()].copy()
    survivors["pass_number"] = 0
    k = 0
    while True:
        k += 1
        remaining = survivors[survivors.pass_number == 0]
        groups = remaining.groupby("codigo_atc")["cantidad_vendida"]
        z = (remaining.cantidad_vendida - groups.transform("mean")) / groups.transform("std")
        hit = z.abs() > 3
        if hit.sum() == 0:
            break
        survivors.loc[remaining.index[hit.values], "pass_number"] = k
    removed = survivors[survivors.pass_number > 0]
    return Counter((r.codigo_atc, round(r.cantidad_vendida, 9), r.pass_number) for r in removed.itertuples())


def test_iterative_trim_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = Counter(
        (r.codigo_atc, round(r.cantidad_vendida, 9), r.pass_number)
        for r in iterative_outlier_trim(spark, folder).collect()
    )
    assert got == _brute_force(folder)
    assert got


def test_a_stored_baseline_keeps_old_verdicts(spark, data_root):
    path = f"{tempfile.mkdtemp(prefix='baseline-')}/frozen"
    first = outliers.outlier_frozen_statistics(spark, f"{data_root}/sf0.001", baseline_path=path)
    want = as_multiset(first.collect())
    stored = sorted(map(str, spark.read.parquet(path).collect()))
    outliers.outlier_frozen_statistics(spark, f"{data_root}/odd", baseline_path=path).collect()
    assert sorted(map(str, spark.read.parquet(path).collect())) == stored
    assert as_multiset(outliers.outlier_frozen_statistics(spark, f"{data_root}/sf0.001", baseline_path=path).collect()) == want
    with pytest.raises(ValueError, match="another cutoff"):
        outliers.outlier_frozen_statistics(spark, f"{data_root}/odd", cutoff="2024-01-01 00:00:00", baseline_path=path)
