"""Tasks that read fact tables hold no table of their keys or rows in memory; only tasks after a shuffle do."""

from __future__ import annotations

import pytest

from scanflow import jobs


def _aggregates_over_scans(plan) -> list[str]:
    """Names of the aggregates with no exchange between them and a file scan."""
    found = []

    def scans(node) -> bool:
        children = node.children()
        below = any([scans(children.apply(n)) for n in range(children.size())])
        if below and "Aggregate" in node.nodeName():
            found.append(node.nodeName())
        return (below or node.nodeName().startswith("Scan")) and "Exchange" not in node.nodeName()

    scans(plan)
    return found


@pytest.mark.parametrize("job", ["peak_concurrent_exams", "patient_imaging_history", "check_foreign_key"])
def test_repeated_rows_are_removed_after_a_shuffle(spark, tiny, job):
    plan = getattr(jobs, job)(spark, tiny)._jdf.queryExecution().sparkPlan()
    assert "Scan parquet" in plan.toString() or "FileScan parquet" in plan.toString()
    assert not _aggregates_over_scans(plan)
