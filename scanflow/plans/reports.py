"""The core workflow reports: waits, turnaround, outliers, SLA breaches, volume.

Every function takes an :class:`~scanflow.sources.tables.ImagingTables`
bundle and returns a lazy DataFrame. Tables are taken as their distinct
rows; each exam pairs with every order row of equal ``order_id`` and with
the dimension rows of equal id, and unmatched rows drop (inner joins).
Durations are whole minutes truncated toward zero (see
:mod:`scanflow.functions.durations`); means are rounded half away from zero.

Output names and row order follow the department's long-standing report
layouts, so existing dashboards keep working.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.functions import day_range, rounded_mean, rounded_ratio, scan, to_end, to_start
from scanflow.operators.joins import exam_order_pairs
from scanflow.operators.tiles import histogram, holds_rank, nearest_rank, tile_first_rank
from scanflow.sources.tables import ImagingTables

STAT = "STAT"
ROUTINE = "ROUTINE"
CANCELLED = "CANCELLED"
DEFAULT_DEPARTMENTS = ("Emergency Department CT", "Outpatient Imaging")


def _with_department(pairs: DataFrame, t: ImagingTables) -> DataFrame:
    return pairs.join(t.department.distinct(), "department_id", "inner")


def _with_procedure(pairs: DataFrame, t: ImagingTables, which: str) -> DataFrame:
    """Join the procedure dimension on the ordered or performed procedure id."""
    proc = t.procedure.distinct().withColumnRenamed("proc_id", which)
    return pairs.join(proc, which, "inner")


def _start_wait_report(pairs: DataFrame, t: ImagingTables) -> DataFrame:
    return (_with_department(pairs, t)
            .groupBy(F.col("department_name").alias("department"),
                     F.col("priority_").alias("priority"))
            .agg(rounded_mean(to_start()).alias("avg_min_order_to_start_scan"))
            .orderBy(F.col("avg_min_order_to_start_scan").desc_nulls_last(),
                     "department", "priority"))


def start_wait_by_department_priority(t: ImagingTables) -> DataFrame:
    """Mean order-to-start minutes per department name and priority, all statuses."""
    return _start_wait_report(exam_order_pairs(t.exam, t.order), t)


def start_wait_by_exam_id_join(t: ImagingTables) -> DataFrame:
    """The department/priority start-wait report with exams matched to orders on exam id.

    Earlier department reports joined ``exam_id`` to ``order_id``; this keeps
    that reading available for reconciling old figures with new ones.
    """
    return _start_wait_report(exam_order_pairs(t.exam, t.order, on_exam_id=True), t)


def finished_cohort(t: ImagingTables, priority: str = STAT) -> DataFrame:
    """Pairs whose order has exactly ``priority`` and whose exam finished, with ``to_end``."""
    pairs = exam_order_pairs(t.exam.where(F.col("exam_end_dttm").isNotNull()),
                             t.order.where(F.col("priority_") == priority))
    return (pairs.withColumn("to_end", to_end())
            .where(F.col("to_end").isNotNull()))


def decile_threshold(t: ImagingTables, priority: str = STAT, tiles: int = 10,
                     tile: int = 9) -> DataFrame:
    """Smallest ``to_end`` in tile ``tile`` of ``tiles`` equal-count tiles of the cohort.

    No row when that tile is empty (fewer than ``tile`` finished exams).
    """
    hist = histogram(finished_cohort(t, priority), "to_end")
    first = tile_first_rank(F.col("_n"), tiles, tile)
    return (hist.where(holds_rank(first))
            .select(F.col("to_end").cast("bigint").alias("min_wait_time_at_90th_percentile")))


def _outliers(cohort: DataFrame, threshold: DataFrame) -> DataFrame:
    limit = threshold.scalar()
    return (cohort.where(F.col("to_end") > limit)
            .select("exam_id", F.col("priority_").alias("priority"),
                    F.col("to_end").alias("minutes_waited"))
            .orderBy(F.col("minutes_waited").desc(), "exam_id"))


def decile_outliers(t: ImagingTables, priority: str = STAT, tiles: int = 10,
                    tile: int = 9) -> DataFrame:
    """Finished exams of ``priority`` waiting strictly longer than the tile threshold."""
    return _outliers(finished_cohort(t, priority), decile_threshold(t, priority, tiles, tile))


def percentile_threshold(t: ImagingTables, priority: str = STAT, p: float = 0.9) -> DataFrame:
    """Nearest-rank ``p`` percentile of ``to_end`` over finished exams of ``priority``."""
    hist = histogram(finished_cohort(t, priority), "to_end")
    return (hist.where(holds_rank(nearest_rank(F.col("_n"), p)))
            .select(F.col("to_end").cast("bigint").alias("percentile_wait_min")))


def percentile_outliers(t: ImagingTables, priority: str = STAT, p: float = 0.9) -> DataFrame:
    """Finished exams of ``priority`` waiting longer than the nearest-rank percentile."""
    return _outliers(finished_cohort(t, priority), percentile_threshold(t, priority, p))


def turnaround_by_procedure(t: ImagingTables) -> DataFrame:
    """Mean order-to-end minutes per ordered procedure name; null if none finished."""
    pairs = _with_procedure(exam_order_pairs(t.exam, t.order), t, "ordered_proc_id")
    return (pairs.groupBy(F.col("proc_name").alias("procedure_name"))
            .agg(rounded_mean(to_end()).alias("avg_min_delayed"))
            .orderBy(F.col("avg_min_delayed").desc_nulls_last(), "procedure_name"))


def contrast_throughput(t: ImagingTables) -> DataFrame:
    """Three mean durations per contrast flag of the ordered procedure.

    Each mean covers the non-null values of its own duration: cancelled
    exams have a start but no end, so the means need not add up.
    """
    pairs = _with_procedure(exam_order_pairs(t.exam, t.order), t, "ordered_proc_id")
    label = (F.when(F.col("contrast_flag") == "Y", "Contrast")
             .when(F.col("contrast_flag") == "N", "Non-Contrast"))
    return (pairs.groupBy("contrast_flag")
            .agg(rounded_mean(to_end()).alias("avg_minutes_order_to_complete"),
                 rounded_mean(scan()).alias("avg_minutes_start_to_complete"),
                 rounded_mean(to_start()).alias("avg_minutes_order_to_start"))
            .select("contrast_flag", label.alias("procedure_type"),
                    "avg_minutes_order_to_complete", "avg_minutes_start_to_complete",
                    "avg_minutes_order_to_start")
            .orderBy("avg_minutes_order_to_complete", "avg_minutes_start_to_complete",
                     "avg_minutes_order_to_start"))


def cancellation_rate(t: ImagingTables, status: str = CANCELLED) -> DataFrame:
    """Share of each department's exams whose status is exactly ``status``."""
    pairs = _with_department(t.exam.distinct(), t)
    return (pairs.groupBy(F.col("department_name").alias("department"))
            .agg(rounded_ratio(F.count_if(F.col("exam_status") == status),
                               F.count(F.lit(1)), 5).alias("cancel_rate"))
            .orderBy(F.col("cancel_rate").desc_nulls_last(), "department"))


def department_comparison(t: ImagingTables,
                          departments: Sequence[str] = DEFAULT_DEPARTMENTS) -> DataFrame:
    """Mean turnaround and STAT/ROUTINE exam counts for the chosen departments.

    The mean covers finished exams; the counts cover all exams of the
    department, finished or not.
    """
    dept = t.department.where(F.col("department_name").isin(list(departments))).distinct()
    pairs = exam_order_pairs(t.exam, t.order).join(dept, "department_id", "inner")
    return (pairs.groupBy(F.col("department_name").alias("department"))
            .agg(rounded_mean(to_end()).alias("avg_total_order_time"),
                 F.count_if(F.col("priority_") == STAT).alias("total_stat_exams"),
                 F.count_if(F.col("priority_") == ROUTINE).alias("total_routine_exams"))
            .orderBy("department"))


def daily_volume(t: ImagingTables) -> DataFrame:
    """Distinct finished exams per calendar day of their end; empty days are absent."""
    return (t.exam.where(F.col("exam_end_dttm").isNotNull()).distinct()
            .groupBy(F.to_date("exam_end_dttm").alias("ct_exam_date"))
            .agg(F.count(F.lit(1)).alias("total_exams"))
            .orderBy("ct_exam_date"))


def sla_violations(t: ImagingTables, minutes: int = 60, start: str = "2025-11-21",
                   end: str = "2025-11-25", priority: str | None = None) -> DataFrame:
    """Exams ending in ``[start, end]`` whose order-to-end minutes exceed ``minutes``.

    Any priority unless ``priority`` is given. The date range becomes a
    timestamp range on ``exam_end_dttm`` and is pushed into the scan.
    """
    orders = t.order if priority is None else t.order.where(F.col("priority_") == priority)
    pairs = exam_order_pairs(t.exam.where(day_range("exam_end_dttm", start, end)), orders)
    pairs = _with_procedure(pairs, t, "ordered_proc_id")
    return (pairs.withColumn("total_time", to_end())
            .where(F.col("total_time") > minutes)
            .select(F.col("proc_name").alias("ct_exam"), "exam_id",
                    F.to_date("exam_end_dttm").alias("ct_exam_date"), "total_time")
            .orderBy("ct_exam_date", "exam_id"))


def stat_sla_violations(t: ImagingTables, minutes: int = 60, start: str = "2025-11-21",
                        end: str = "2025-11-25") -> DataFrame:
    """SLA breaches of STAT exams only; always a subset of :func:`sla_violations`."""
    return sla_violations(t, minutes, start, end, priority=STAT)


def department_day_count(t: ImagingTables, department: str = "Emergency Department CT",
                         day: str = "2025-11-29") -> DataFrame:
    """Exams that ended on ``day`` in ``department``; no row when there are none."""
    dept = t.department.where(F.col("department_name") == department).distinct()
    exams = t.exam.where(day_range("exam_end_dttm", day, day)).distinct()
    return (exams.join(dept, "department_id", "inner")
            .groupBy(F.col("department_name").alias("department"),
                     F.to_date("exam_end_dttm").alias("exam_date"))
            .agg(F.count(F.lit(1)).alias("total_ct_exams")))


def start_wait_by_procedure(t: ImagingTables) -> DataFrame:
    """Mean order-to-start minutes per performed procedure name, all statuses."""
    pairs = _with_procedure(exam_order_pairs(t.exam, t.order), t, "performed_proc_id")
    return (pairs.groupBy(F.col("proc_name").alias("ct_exam"))
            .agg(rounded_mean(to_start()).alias("avg_order_to_scan_time_min"))
            .orderBy(F.col("avg_order_to_scan_time_min").desc_nulls_last(), "ct_exam"))


def top_procedures(t: ImagingTables, k: int = 5) -> DataFrame:
    """The ``k`` procedure names with the most orders, examined or not.

    Ties go to the name whose smallest procedure id is lower.
    """
    pairs = t.order.distinct().join(t.procedure.distinct(), "proc_id", "inner")
    return (pairs.groupBy(F.col("proc_name").alias("ct_exam_name"))
            .agg(F.count(F.lit(1)).alias("total_exams_ordered"),
                 F.min("proc_id").alias("_first_id"))
            .orderBy(F.col("total_exams_ordered").desc(), "_first_id")
            .limit(k)
            .drop("_first_id"))


def max_turnaround_by_procedure(t: ImagingTables) -> DataFrame:
    """Longest order-to-end minutes per performed procedure name among finished exams."""
    pairs = exam_order_pairs(t.exam.where(F.col("exam_end_dttm").isNotNull()), t.order)
    pairs = _with_procedure(pairs, t, "performed_proc_id")
    return (pairs.groupBy(F.col("proc_name").alias("ct_exam_name"))
            .agg(F.max(to_end()).alias("max_wait_time_minutes"))
            .orderBy(F.col("max_wait_time_minutes").desc_nulls_last(), "ct_exam_name"))


def longest_waiting_patients(t: ImagingTables, k: int = 10) -> DataFrame:
    """The ``k`` patient names with the longest order-to-start wait, any status.

    Patients sharing a name merge. Null waits rank last; equal waits rank by
    name, nulls last. The top-k is a bounded-memory ``TakeOrderedAndProject``.
    """
    pairs = exam_order_pairs(t.exam, t.order).join(t.patient.distinct(), "pat_id", "inner")
    return (pairs.groupBy(F.col("pat_name").alias("patient"))
            .agg(F.max(to_start()).alias("wait_time_min"))
            .orderBy(F.col("wait_time_min").desc_nulls_last(), F.col("patient").asc_nulls_last())
            .limit(k))


#: The reports of the original department analysis, in its order.
ANALYSIS = (start_wait_by_department_priority, decile_threshold, decile_outliers, turnaround_by_procedure,
            contrast_throughput, cancellation_rate, department_comparison, daily_volume, sla_violations,
            department_day_count, start_wait_by_procedure, top_procedures, max_turnaround_by_procedure,
            longest_waiting_patients)


def whole_analysis(t: ImagingTables) -> DataFrame:
    """All reports of the department analysis in one long table: a row per report row and measure.

    Text, dates and exam ids of a report row become its labels, every other column a measure.
    """
    frames = []
    for report in ANALYSIS:
        rows = report(t)
        labels = [name for name, kind in rows.dtypes if kind in ("string", "date") or name == "exam_id"]
        measures = [name for name in rows.columns if name not in labels]
        named = [(F.col(labels[i]) if i < len(labels) else F.lit(None)).cast("string").alias(f"label_{i + 1}")
                 for i in range(3)]
        long = rows.select(*named, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
            ["label_1", "label_2", "label_3"], measures, "measure", "value")
        frames.append(long.select(F.lit(report.__name__).alias("report"), "*"))
    return reduce(DataFrame.unionByName, frames)
