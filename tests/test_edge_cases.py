"""Hand-made edge cases for durations, rounding, tiles, ties and boundaries.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scanflow.functions import minutes_between
from scanflow.plans import operations, reports
from scanflow.sources.tables import SCHEMAS, ImagingTables

BASE = dt.datetime(2025, 11, 21, 8, 0, 0)


def _frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _bundle(spark, orders, exams, procs=None, depts=None, patients=None):
    frames = {"imaging_order": _frame(spark, "imaging_order", orders),
              "imaging_exam": _frame(spark, "imaging_exam", exams),
              "imaging_procedure": _frame(spark, "imaging_procedure",
                                          procs or [(1, "CT Head", "CT", "N"), (2, "CT Chest", "CT", "Y"),
                                                    (3, "CT Spine", "CT", "N")]),
              "department": _frame(spark, "department", depts or [(1, "Emergency Department CT"),
                                                                  (2, "Outpatient Imaging")])}
    if patients is not None:
        frames["patient"] = _frame(spark, "patient", patients)
    return ImagingTables(spark, frames=frames)


def test_minutes_truncate_toward_zero_and_ignore_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([
            (dt.datetime(2025, 1, 1, 10, 0, 50), dt.datetime(2025, 1, 1, 10, 1, 10)),
            (dt.datetime(2025, 1, 1, 10, 1, 30), dt.datetime(2025, 1, 1, 10, 0, 0)),
            (dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 2, 30)),
            (None, dt.datetime(2025, 3, 9, 2, 30)),
        ], "a timestamp_ntz, b timestamp_ntz")
        got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [0, -1, 60, None]


def _stat_cohort(spark, minutes):
    orders = [(i, 1, 1, BASE, "STAT") for i in range(len(minutes))]
    exams = [(i, i, 1, 1, BASE, BASE + dt.timedelta(minutes=m), "COMPLETED") for i, m in enumerate(minutes)]
    # One routine exam and one unfinished STAT exam never enter the cohort.
    orders += [(900, 1, 1, BASE, "ROUTINE"), (901, 1, 1, BASE, "STAT")]
    exams += [(900, 900, 1, 1, BASE, BASE + dt.timedelta(minutes=999), "COMPLETED"),
              (901, 901, 1, 1, BASE, None, "CANCELLED")]
    return _bundle(spark, orders, exams)


def test_tile_and_percentile_thresholds(spark):
    t = _stat_cohort(spark, list(range(1, 169)))
    assert reports.decile_threshold(t).first()[0] == 137
    assert reports.decile_outliers(t).count() == 31
    assert reports.percentile_threshold(t).first()[0] == 152
    assert reports.percentile_outliers(t).count() == 16


@pytest.mark.parametrize("n,threshold", [(8, None), (9, 9)])
def test_small_cohorts(spark, n, threshold):
    t = _stat_cohort(spark, list(range(1, n + 1)))
    got = reports.decile_threshold(t).collect()
    assert (got[0][0] if got else None) == threshold
    assert reports.decile_outliers(t).count() == 0


def test_equal_waits(spark):
    t = _stat_cohort(spark, [42] * 20)
    assert reports.decile_threshold(t).first()[0] == 42
    assert reports.decile_outliers(t).count() == 0


def test_per_exam_tiles_match_ntile(spark):
    minutes = [5, 5, 5, 7, 9, 9, 12, 30, 30, 31, 40, 41, 41]
    t = _stat_cohort(spark, minutes)
    got = sorted((r["exam_id"], r["tile"]) for r in operations.exam_wait_deciles(t, k=4).collect())
    order = sorted(range(len(minutes)), key=lambda i: (minutes[i], i))
    n, k = len(minutes), 4
    bounds, start = [], 0
    for j in range(k):
        size = n // k + (1 if j < n % k else 0)
        bounds += [j + 1] * size
    want = sorted((order[r], bounds[r]) for r in range(n))
    assert got == want


def test_sla_boundaries(spark):
    orders = [(1, 1, 1, BASE, "STAT"), (2, 1, 1, BASE, "STAT"), (3, 1, 1, BASE, "ROUTINE"),
              (4, 1, 1, dt.datetime(2025, 11, 25, 22, 0), "ROUTINE")]
    exams = [(1, 1, 1, 1, BASE, BASE + dt.timedelta(minutes=60, seconds=59), "COMPLETED"),
             (2, 2, 1, 1, BASE, BASE + dt.timedelta(minutes=61), "COMPLETED"),
             (3, 3, 1, 1, BASE, BASE + dt.timedelta(minutes=90), "COMPLETED"),
             (4, 4, 1, 1, None, dt.datetime(2025, 11, 25, 23, 59, 59), "COMPLETED"),
             (5, 4, 1, 1, None, dt.datetime(2025, 11, 26, 0, 0, 0), "COMPLETED")]
    t = _bundle(spark, orders, exams)
    assert sorted(r["exam_id"] for r in reports.sla_violations(t).collect()) == [2, 3, 4]
    assert [r["exam_id"] for r in reports.stat_sla_violations(t).collect()] == [2]


def test_top_procedures_ties_keep_lowest_ids(spark):
    orders = [(i, 1, 1 + (i % 3), BASE, "ROUTINE") for i in range(9)]
    t = _bundle(spark, orders, [])
    got = [r["ct_exam_name"] for r in reports.top_procedures(t, k=2).collect()]
    assert got == ["CT Head", "CT Chest"]


def test_patients_sharing_a_name_merge(spark):
    patients = [(1, "M1", "DOE, Jo", None, "F"), (2, "M2", "DOE, Jo", None, "M")]
    orders = [(1, 1, 1, BASE, "STAT"), (2, 2, 1, BASE, "STAT")]
    exams = [(1, 1, 1, 1, BASE + dt.timedelta(minutes=10), None, "CANCELLED"),
             (2, 2, 1, 1, BASE + dt.timedelta(minutes=25), None, "NO_SHOW")]
    t = _bundle(spark, orders, exams, patients=patients)
    assert [tuple(r) for r in reports.longest_waiting_patients(t).collect()] == [("DOE, Jo", 25)]


def test_cancellation_rate_counts_no_shows_in_denominator(spark):
    orders = [(i, 1, 1, BASE, "STAT") for i in range(3)]
    exams = [(0, 0, 1, 1, BASE, None, "CANCELLED"), (1, 1, 1, 1, BASE, None, "NO_SHOW"),
             (2, 2, 1, 1, BASE, BASE + dt.timedelta(minutes=5), "COMPLETED")]
    t = _bundle(spark, orders, exams)
    assert reports.cancellation_rate(t).first()["cancel_rate"] == 0.33333


def test_daily_volume_sums_to_finished_rows_and_ignores_partitioning(spark, sf001):
    from scanflow.sources.tables import read_tables
    t = read_tables(spark, sf001)
    total = t.exam.where(F.col("exam_end_dttm").isNotNull()).distinct().count()
    got = reports.daily_volume(t).agg(F.sum("total_exams")).first()[0]
    assert got == total
    shuffled = t.with_table("imaging_exam", t.exam.repartition(13))
    a = sorted(tuple(r) for r in reports.daily_volume(t).collect())
    b = sorted(tuple(r) for r in reports.daily_volume(shuffled).collect())
    assert a == b
