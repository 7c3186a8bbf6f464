"""Plan checks: reports stay JVM-side and push their filters into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from scanflow import jobs

JVM_ONLY = ["start_wait_by_department_priority", "decile_threshold", "decile_outliers",
            "turnaround_by_procedure", "contrast_throughput", "cancellation_rate", "daily_volume",
            "sla_violations", "top_procedures", "longest_waiting_patients", "check_foreign_key",
            "procedure_turnaround_percentiles", "rolling_7day_volume", "patient_visit_sessions",
            "hourly_backlog", "peak_concurrent_exams", "merge_exam_updates"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_date_range_reaches_parquet(spark, tiny):
    plan = _plan(jobs.sla_violations(spark, tiny))
    assert "GreaterThanOrEqual(exam_end_dttm" in plan and "LessThan(exam_end_dttm" in plan


def test_tile_threshold_windows_only_the_histogram(spark, tiny):
    """The only window sits above an aggregate (the histogram), never over raw exam rows."""
    df = jobs.decile_threshold(spark, tiny)
    plan = _plan(df)
    tree = plan.split("\n\n")[0]
    window_at = tree.index("Window")
    assert "HashAggregate" in tree[window_at:]
