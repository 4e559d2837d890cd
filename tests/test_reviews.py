"""Verdicts change the outcome of the rows they fit, and packs hold the report's rows unchanged."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from builders import faulty_fortnight, wide_frame
from salesgate.constants import REASON_WITHDRAWN
from salesgate.operators import reports, rules
from salesgate.plans import reviews
from salesgate.sources import files


def _review(number: int, datum: str, code: str, value: str, verdict: str, day: int = 1):
    return (number, 1, 10, datum, code, value, verdict, dt.datetime(2024, 7, day))


SCHEMA = (
    "review_id bigint, upload_id bigint, pos_id bigint, datum string, atc_code string, reported_value string, "
    "verdict string, reviewed_at timestamp_ntz"
)


def test_the_latest_clear_verdict_decides(spark):
    tagged = rules.quarantine(faulty_fortnight(spark))
    # Verdicts made up for the test.
    told = spark.createDataFrame(
        [
            _review(1, "2024-06-08", "R03", "9000", "keying_error"),
            _review(2, "2024-06-08", "R03", "9000", "genuine_demand", day=2),
            _review(3, "2024-06-08", "R03", "9000", "genuine_demand", day=2),
            _review(4, "2024-06-08", "R03", "9000", "unclear", day=3),
            _review(5, "2024-06-03", "R03", "20", "keying_error"),
            _review(6, "2024-06-06", "N05B", "-2", "genuine_demand"),
        ],
        SCHEMA,
    )
    before = {(r.fecha_raw, r.codigo_atc): r.rejection_reason for r in tagged.collect()}
    judged = reviews.apply_reviews(tagged, told).collect()
    changed = {(r.fecha_raw, r.codigo_atc, r.rejection_reason, r.review_id) for r in judged
               if r.rejection_reason != before[r.fecha_raw, r.codigo_atc]}
    assert len(judged) == 45
    assert changed == {("2024-06-08", "R03", None, 3), ("2024-06-03", "R03", REASON_WITHDRAWN, None)}


def test_packs_hold_the_report_and_replace_earlier_ones(spark):
    # Awkward cell texts, made up for the test.
    cells = [" bad ", 'a "quoted" one', "two\nlines"]
    wide = wide_frame(spark, ["m01ab"], [{"datum": "2024-06-03", "m01ab": c, "pos_id": p} for c in cells for p in (1, 2, 3)])
    rejections = reports.rejection_extract(rules.quarantine(wide))
    points = spark.createDataFrame([(1, "FR 1/a"), (2, "fr 1/a")], "pos_id bigint, franchise string")
    path = f"{tempfile.mkdtemp(prefix='packs-')}/packs"
    index = reviews.write_franchise_packs(rejections, points, path).collect()
    assert {tuple(r) for r in index} == {("FR 1/a", 3, 1, 1), ("fr 1/a", 3, 1, 1), (None, 3, 1, 1)}
    names = files.REJECTION_SCHEMA.fieldNames()
    written = Counter(tuple(r) for r in files.read_packs(spark, path, "pack").select(names).collect())
    assert written == Counter(tuple(r) for r in rejections.select(names).collect())
    again = reviews.write_franchise_packs(rejections.where("pos_id = 1"), points, path).collect()
    assert [tuple(r) for r in again] == [("FR 1/a", 3, 1, 1)]
    assert reviews.write_franchise_packs(rejections.limit(0), points, path).collect() == []
