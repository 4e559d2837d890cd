"""Properties of the tagged frame on generated extracts (made-up values, including odd ones)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import wide_frame
from salesgate.operators import reports, rules

CELLS = st.one_of(
    st.none(),
    st.sampled_from(["", "NA", "NaN", " 3 ", "12,5", "abc", "-1", "0", "1e3", "7.25", "-0"]),
    st.integers(min_value=0, max_value=60).map(str),
)
DATES = st.sampled_from(["2023-01-05", "2023-1-6", "1/7/2023", "2023-02-30", "", None, "2024-07-24 00:00:00"])
LINES = st.lists(
    st.fixed_dictionaries({"datum": DATES, "m01ab": CELLS, "n02ba": CELLS, "xx": CELLS}),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_rows_are_conserved_and_counts_reconcile(spark, lines):
    wide = wide_frame(spark, ["m01ab", "n02ba", "xx"], lines)
    tagged = rules.quarantine(wide)
    rows = tagged.collect()
    # Every long row lands exactly once, clean or rejected.
    assert len(rows) == 3 * len(lines)
    long = rules.long_rows(wide).select("fecha_raw", "codigo_atc", "cantidad_raw").collect()
    assert Counter(tuple(r) for r in long) == Counter((r.fecha_raw, r.codigo_atc, r.cantidad_raw) for r in rows)
    summary = reports.run_summary(tagged).collect()[0]
    rejected = sum(1 for r in rows if r.rejection_reason is not None)
    assert summary.total_rejected == rejected
    assert summary.initial_rows == summary.final_rows + summary.total_rejected
    by_code = reports.rejections_by_code(reports.rejection_extract(tagged)).collect()
    assert sum(r["Count"] for r in by_code) == rejected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES, parts=st.integers(min_value=1, max_value=7))
def test_result_does_not_depend_on_partitioning(spark, lines, parts):
    wide = wide_frame(spark, ["m01ab", "n02ba", "xx"], lines)
    a = Counter(tuple(r) for r in rules.quarantine(wide).collect())
    b = Counter(tuple(r) for r in rules.quarantine(wide.repartition(parts)).collect())
    assert a == b
