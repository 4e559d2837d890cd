"""What jobs store is compact, computed once and cut into files that several tasks can share."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from builders import faulty_fortnight
from salesgate.operators import rules
from salesgate.plans import  reviews
from salesgate.sources import files


def test_staging_files_are_compressed(spark):
    folder = f"{tempfile.mkdtemp(prefix='staging-')}/clean"
    row = spark.createDataFrame([(10, 1, None, 2024, 6, 12, "Monday", "R03", 20.0)], files.CLEAN_SCHEMA)
    files.write_staging(row.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(50_000)))), folder)
    assert sum(e.stat().st_size for e in os.scandir(folder)) < 100_000
    assert files.read_staging(spark, folder).count() == 50_000


def test_a_large_report_is_cut_into_several_files(spark):
    folder = f"{tempfile.mkdtemp(prefix='report-')}/rejections"
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in files.REJECTION_SCHEMA if f.name != "pos_id"]
    files.write_rejections(spark.range(0, 1_000_001, 1, 1).select(F.col("id").alias("pos_id"), *nothing), folder)
    assert len([name for name in os.listdir(folder) if name.startswith("part-")]) == 2
    assert files.read_rejections(spark, folder).agg(F.countDistinct("pos_id")).first()[0] == 1_000_001


def test_reviews_joined_to_lines_or_to_tagged_rows_decide_alike(spark):
    wide = faulty_fortnight(spark)
    # Verdicts made up for the test.
    told = spark.sql("""
        SELECT id AS review_id, 1L AS upload_id, 10L AS pos_id, datum, code AS atc_code, cell AS reported_value, verdict,
            timestamp_ntz '2024-07-01 00:00:00' AS reviewed_at
        FROM VALUES (1L, '2024-06-08', 'R03', '9000', 'genuine_demand'), (2L, '2024-06-08', 'N05B', '8', 'keying_error'),
            (3L, '2024-06-03', 'R03', '20', 'keying_error'), (4L, '2024-06-04', 'R03', '21', 'keying_error') AS v(id, datum, code, cell, verdict)
    """)
    by_line = reviews.quarantine_reviewed(wide, told).collect()
    assert Counter(by_line) == Counter(reviews.apply_reviews(rules.quarantine(wide), told).collect())
    assert Counter(r.review_id for r in by_line) == {None: 44, 1: 1}


def _quantities(rows) -> list[float]:
    return [r.cantidad_vendida for r in rows.collect()]
