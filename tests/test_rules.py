"""The ordered quality rules on small frames built here, including the edge cases of each rule."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from builders import faulty_fortnight, wide_frame
from salesgate.constants import (
    REASON_CATALOG,
    REASON_DATE,
    REASON_NEGATIVE,
    REASON_OUTLIER,
    REASON_QUANTITY,
)
from salesgate.operators import reports, rules


def _reasons(tagged):
    return Counter(r[0] for r in tagged.select("rejection_reason").collect())


def test_every_rule_counts_its_own_rejections(spark):
    tagged = rules.quarantine(faulty_fortnight(spark))
    assert _reasons(tagged) == {
        None: 23,
        REASON_CATALOG: 15,
        REASON_QUANTITY: 1,
        REASON_NEGATIVE: 1,
        REASON_DATE: 4,
        REASON_OUTLIER: 1,
    }
    out = tagged.where(F.col("rejection_reason") == REASON_OUTLIER).collect()[0]
    assert (out["codigo_atc"], out["cantidad_vendida"]) == ("R03", 9000.0)
    summary = reports.run_summary(tagged).collect()[0]
    assert (summary["initial_rows"], summary["final_rows"], summary["total_rejected"]) == (45, 23, 22)
    assert summary["retention_percentage"] == 51.11
    assert [line.split()[1] for line in summary["audit_log"]] == ["15", "1", "1", "4", "1"]
    by_code = reports.rejections_by_code(reports.rejection_extract(tagged)).collect()
    assert [(r["codigo_atc"], r["Count"]) for r in by_code] == [("R03", 3), ("N05B", 4), ("ZZ9", 15)]


def test_first_failure_wins_and_raw_texts_kept(spark):
    wide = wide_frame(
        spark,
        ["m01ab", "zz"],
        [{"datum": "bad", "m01ab": "-1", "zz": "-1"}] + [{"datum": "2023-01-05", "m01ab": "1", "zz": "1"}] * 3,
    )
    tagged = rules.quarantine(wide)
    rej = {(r["codigo_atc"], r["fecha_raw"]): r["rejection_reason"] for r in tagged.where("rejection_reason is not null").collect()}
    assert rej[("ZZ", "bad")] == REASON_CATALOG
    assert rej[("M01AB", "bad")] == REASON_NEGATIVE
    extract = reports.rejection_extract(tagged).where(F.col("rejection_reason") == REASON_NEGATIVE).collect()[0]
    assert extract["fecha"] == "bad" and extract["cantidad_raw"] == "-1"


def test_bad_date_rows_stay_out_of_statistics(spark):
    rows = [{"datum": "2023-01-05", "m01ab": 5}] * 19 + [{"datum": "2023-01-06", "m01ab": 50}]
    rows.append({"datum": "garbage", "m01ab": 1000000})
    tagged = rules.quarantine(wide_frame(spark, ["m01ab"], rows))
    rej = {r["cantidad_vendida"]: r["rejection_reason"] for r in tagged.where("rejection_reason is not null").collect()}
    assert rej == {1000000.0: REASON_DATE, 50.0: REASON_OUTLIER}


def test_quantity_tokens_and_invalid_text(spark):
    rows = [{"datum": "2023-01-05", "m01ab": v} for v in ["0", "", "NA", "NaN", None, "abc", " 7 "]]
    tagged = rules.quarantine(wide_frame(spark, ["m01ab"], rows))
    got = sorted(
        ((r["cantidad_raw"] or "<null>"), r["cantidad_vendida"], r["rejection_reason"]) for r in tagged.collect()
    )
    assert ("abc", None, REASON_QUANTITY) in got
    assert sum(1 for g in got if g[2] is None) == 6
    assert (" 7 ", 7.0, None) in got


def test_catalog_is_case_sensitive(spark):
    wide = wide_frame(spark, ["m01ab"], [{"datum": "2023-01-05", "m01ab": 1}])
    long = rules.tag_row_rules(rules.long_rows(wide.withColumnRenamed("m01ab", "M01ab")))
    assert [r[0] for r in long.select("codigo_atc").collect()] == ["M01AB"]
    tagged = rules.tag_row_rules(rules.long_rows(wide), catalog=["m01ab"])
    assert _reasons(tagged) == {REASON_CATALOG: 1}


def _outliers(spark, values):
    rows = [{"datum": "2023-01-05", "m01ab": v} for v in values]
    tagged = rules.quarantine(wide_frame(spark, ["m01ab"], rows))
    return sorted(r["cantidad_vendida"] for r in tagged.where(F.col("rejection_reason") == REASON_OUTLIER).collect())


def test_undefined_zscores_pass(spark):
    assert _outliers(spark, [5]) == []
    assert _outliers(spark, [5] * 30) == []
    assert _outliers(spark, [5] * 30 + ["1e400"]) == []


def test_zscore_boundaries(spark):
    assert _outliers(spark, [5] * 9 + [5000]) == []
    assert _outliers(spark, [5] * 10 + [5000]) == [5000.0]
    assert _outliers(spark, [100] * 19 + [0]) == [0.0]
    assert _outliers(spark, [5] * 19 + [50, 5000]) == [5000.0]


def test_hour_marker_and_repeated_lines_are_kept(spark):
    rows = [{"datum": "2023-01-05", "m01ab": 3, "sale_hour": 276}] * 2
    tagged = rules.quarantine(wide_frame(spark, ["m01ab"], rows))
    assert _reasons(tagged) == {None: 2}


def test_no_measure_columns_gives_no_rows(spark):
    wide = wide_frame(spark, [], [{"datum": "2023-01-05"}])
    assert rules.quarantine(wide).count() == 0
