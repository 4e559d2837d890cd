"""Approximate and sampled queries against their exact counterparts and stated bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from salesgate.plans import analytics, operations, quality


def test_review_sample_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cols = ["pos_id", "upload_id", "fecha_raw", "codigo_atc", "cantidad_raw", "rejection_reason"]
    sample = operations.rejection_review_sample(spark, folder).collect()
    rejected = Counter(tuple(r) for r in quality.rejection_extract(spark, folder).select(*cols).collect())
    per_reason = Counter(r.rejection_reason for r in sample)
    available = Counter(key[-1] for key in rejected.elements())
    assert per_reason == {reason: min(200, n) for reason, n in available.items()}
    drawn = Counter(tuple(r) for r in sample)
    assert all(drawn[k] <= rejected[k] for k in drawn)
    again = Counter(tuple(r) for r in operations.rejection_review_sample(spark, folder).collect())
    assert again == drawn


def test_approx_active_pos_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.001"
    exact = {r.month: (r.active_pos, r.clean_rows) for r in analytics.active_pos_per_month(spark, folder).collect()}
    approx = {r.month: (r.active_pos_estimate, r.clean_rows) for r in analytics.approx_active_pos_per_month(spark, folder).collect()}
    assert set(exact) == set(approx)
    for month, (n, rows) in exact.items():
        assert abs(approx[month][0] - n) <= 0.05 * n
        assert approx[month][1] == rows


def test_approx_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.001"
    values = {}
    clean = quality.clean_rows(spark, folder).where(F.col("cantidad_vendida").isNotNull())
    for r in clean.select("codigo_atc", "cantidad_vendida").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_code_quantiles(spark, folder).collect():
        vs = values[r.codigo_atc]
        n = len(vs)
        assert r.value_count == n
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_top_rejecting_pos_is_exact(spark, data_root):
    folder = f"{data_root}/sf0.001"
    top = [(r.pos_id, r.estimated_rejections) for r in operations.approx_top_rejecting_pos(spark, folder).collect()]
    counts = Counter(r[0] for r in quality.rejection_extract(spark, folder).select("pos_id").collect())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert top == want
