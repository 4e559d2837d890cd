"""Physical-plan checks: the hot path stays in the JVM and never moves fact rows to one task."""

from __future__ import annotations

from salesgate.plans import analytics, followup, investigation, operations, outliers, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagging_has_no_python_and_broadcasts_statistics(spark, data_root):
    plan = _plan(quality.quarantine_tagged(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "SinglePartition" not in plan


def test_trend_report_aggregates_before_windows(spark, data_root):
    plan = _plan(analytics.monthly_share_growth(spark, f"{data_root}/sf0.001"))
    # The windows sit above the final aggregation, so they only see (month, code) groups.
    window_at = plan.find("Window")
    aggregate_at = plan.find("HashAggregate")
    assert 0 <= window_at < aggregate_at


def test_scan_prunes_columns_for_statistics(spark, data_root):
    plan = _plan(quality.group_statistics(spark, f"{data_root}/sf0.001"))
    # Statistics need the date and the measures, not the receipt time or the weekday.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("weekday_name" not in s for s in scans)


def test_changes_of_resent_lines_shuffle_each_line_once(spark, data_root):
    plan = _plan(operations.resend_changes(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_rejection_cases_shuffle_one_row_per_file_and_hour(spark, data_root):
    plan = _plan(investigation.rejection_case_follow_up(spark, f"{data_root}/sf0.001"))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(pos_id" in line]
    assert shuffles and all("codigo_atc" not in s.split("hashpartitioning")[1].split(")")[0] for s in shuffles)


def test_outlier_statistics_parse_each_cell_once(spark, data_root):
    plan = _plan(quality.quarantine_tagged(spark, f"{data_root}/sf0.001"))
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_outlier_statistics_leave_out_cells_off_the_catalog(spark, data_root):
    plan = _plan(quality.quarantine_tagged(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2 and sum("a10xx" in s for s in scans) == 1


def test_silent_days_are_counted_without_another_run_of_the_rules(spark, data_root):
    plan = _plan(investigation.regional_outage_days(spark, f"{data_root}/sf0.001"))
    assert "pos_sales_wide" not in plan


def test_reviewed_lines_are_picked_before_they_become_long_rows(spark, data_root):
    for query in (operations.review_outcomes_by_reason, investigation.outlier_threshold_review):
        below = _plan(query(spark, f"{data_root}/sf0.001"))
        below = below[: below.rindex("LeftSemi")]
        assert "pos_sales_wide" not in below[below.rindex("Expand") :], query.__name__


def test_stock_cover_makes_only_counted_periods(spark, data_root):
    plan = _plan(followup.weekly_stock_cover_by_pos(spark, f"{data_root}/sf0.001"))
    assert "lambda" not in plan


def test_trim_compares_rows_with_joined_bounds(spark, data_root):
    plan = _plan(outliers.iterative_outlier_trim(spark, f"{data_root}/sf0.001"))
    assert "keys: [" not in plan
