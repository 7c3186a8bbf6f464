"""Job entry points: each reads a dataset folder and returns the job's result.

A job takes the SparkSession and the folder holding the tables as
``{name}.parquet``. Jobs that store tables keep them under
:func:`scanflow.session.store_root` for that folder. These are the
functions a scheduler or ``spark-submit`` wrapper calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.plans import (approximate, feeds, loading, matching, models, operations, patients, persons, quality, reports,
                            similar_names, waits)
from scanflow.session import delivery_name, store_root
from scanflow.sources.exam_export import parse_exam_lines
from scanflow.sources.parts import next_version
from scanflow.sources.tables import read_tables
from scanflow.streaming import jobs as streams
from scanflow.streaming import overdue


def start_wait_by_department_priority(spark: SparkSession, root: str) -> DataFrame:
    return reports.start_wait_by_department_priority(read_tables(spark, root))


def start_wait_by_exam_id_join(spark: SparkSession, root: str) -> DataFrame:
    return reports.start_wait_by_exam_id_join(read_tables(spark, root))


def decile_threshold(spark: SparkSession, root: str) -> DataFrame:
    return reports.decile_threshold(read_tables(spark, root))


def decile_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.decile_outliers(read_tables(spark, root))


def percentile_threshold(spark: SparkSession, root: str) -> DataFrame:
    return reports.percentile_threshold(read_tables(spark, root))


def percentile_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.percentile_outliers(read_tables(spark, root))


def turnaround_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    return reports.turnaround_by_procedure(read_tables(spark, root))


def contrast_throughput(spark: SparkSession, root: str) -> DataFrame:
    return reports.contrast_throughput(read_tables(spark, root))


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancellation_rate(read_tables(spark, root))


def department_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_comparison(read_tables(spark, root))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_volume(read_tables(spark, root))


def sla_violations(spark: SparkSession, root: str) -> DataFrame:
    return reports.sla_violations(read_tables(spark, root))


def stat_sla_violations(spark: SparkSession, root: str) -> DataFrame:
    return reports.stat_sla_violations(read_tables(spark, root))


def department_day_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_day_count(read_tables(spark, root))


def start_wait_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    return reports.start_wait_by_procedure(read_tables(spark, root))


def top_procedures(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_procedures(read_tables(spark, root))


def max_turnaround_by_procedure(spark: SparkSession, root: str) -> DataFrame:
    return reports.max_turnaround_by_procedure(read_tables(spark, root))


def longest_waiting_patients(spark: SparkSession, root: str) -> DataFrame:
    return reports.longest_waiting_patients(read_tables(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(read_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(read_tables(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domain(read_tables(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_key(read_tables(spark, root))


def check_length(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_length(read_tables(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Stores every violation under the dataset's store, then summarises them."""
    path = next_version(spark, f"{store_root(spark, root)}/integrity_violations")
    return quality.integrity_report(read_tables(spark, root), violations_path=path)


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_scorecard(read_tables(spark, root))


def exam_durations(spark: SparkSession, root: str) -> DataFrame:
    return operations.exam_durations(read_tables(spark, root))


def department_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return operations.department_daily_kpis(read_tables(spark, root))


def hourly_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return operations.hourly_order_arrivals(read_tables(spark, root))


def wait_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return operations.wait_by_hour_of_day(read_tables(spark, root))


def sla_breach_rate(spark: SparkSession, root: str) -> DataFrame:
    return operations.sla_breach_rate(read_tables(spark, root))


def procedure_turnaround_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return operations.procedure_turnaround_percentiles(read_tables(spark, root))


def department_decile_threshold(spark: SparkSession, root: str) -> DataFrame:
    return operations.department_decile_threshold(read_tables(spark, root))


def no_show_rate_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return operations.no_show_rate_by_weekday(read_tables(spark, root))


def order_exam_conversion(spark: SparkSession, root: str) -> DataFrame:
    return operations.order_exam_conversion(read_tables(spark, root))


def unexamined_orders(spark: SparkSession, root: str) -> DataFrame:
    return operations.unexamined_orders(read_tables(spark, root))


def multi_exam_orders(spark: SparkSession, root: str) -> DataFrame:
    return operations.multi_exam_orders(read_tables(spark, root))


def procedure_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return operations.procedure_mismatch(read_tables(spark, root))


def department_scanner_utilization(spark: SparkSession, root: str) -> DataFrame:
    return operations.department_scanner_utilization(read_tables(spark, root))


def rolling_7day_volume(spark: SparkSession, root: str) -> DataFrame:
    return operations.rolling_7day_volume(read_tables(spark, root))


def weekly_volume_change(spark: SparkSession, root: str) -> DataFrame:
    return operations.weekly_volume_change(read_tables(spark, root))


def modality_mix_by_department(spark: SparkSession, root: str) -> DataFrame:
    return operations.modality_mix_by_department(read_tables(spark, root))


def timeline_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return operations.timeline_anomalies(read_tables(spark, root))


def patient_imaging_history(spark: SparkSession, root: str) -> DataFrame:
    return operations.patient_imaging_history(read_tables(spark, root))


def merge_exam_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merges the update feed into the stored exam table and returns that table."""
    exams, feed = (delivery_name(spark, streams.source_path(root, name)) for name in ("imaging_exam", "exam_update"))
    return feeds.store_merged_exams(read_tables(spark, root), f"{store_root(spark, root)}/merge", feed, exams)


def exam_update_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return feeds.exam_update_reconciliation(read_tables(spark, root))


def build_exam_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the history of all exams and returns it."""
    history, path = feeds.exam_history(read_tables(spark, root)), next_version(spark, f"{store_root(spark, root)}/exam_history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def merge_duplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    return patients.merge_duplicate_patients(read_tables(spark, root), next_version(spark, f"{store_root(spark, root)}/persons"))


def department_turnaround_trend(spark: SparkSession, root: str) -> DataFrame:
    return operations.department_turnaround_trend(read_tables(spark, root))


def scanner_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    return operations.scanner_idle_gaps(read_tables(spark, root))


def exam_status_as_of(spark: SparkSession, root: str) -> DataFrame:
    return feeds.exam_status_as_of(read_tables(spark, root))


def late_update_report(spark: SparkSession, root: str) -> DataFrame:
    return feeds.late_update_report(read_tables(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return feeds.status_transition_counts(read_tables(spark, root))


def exam_wait_deciles(spark: SparkSession, root: str) -> DataFrame:
    return operations.exam_wait_deciles(read_tables(spark, root))


def peak_concurrent_exams(spark: SparkSession, root: str) -> DataFrame:
    return operations.peak_concurrent_exams(read_tables(spark, root))


def hourly_backlog(spark: SparkSession, root: str) -> DataFrame:
    return operations.hourly_backlog(read_tables(spark, root))


def patient_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    return patients.patient_visit_sessions(read_tables(spark, root))


def repeat_imaging_within_30_days(spark: SparkSession, root: str) -> DataFrame:
    return patients.repeat_imaging_within_30_days(read_tables(spark, root))


def duplicate_patient_clusters(spark: SparkSession, root: str) -> DataFrame:
    return patients.duplicate_patient_clusters(read_tables(spark, root))


def approx_turnaround_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_turnaround_quantiles(read_tables(spark, root))


def approx_distinct_patients_daily(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_patients_daily(read_tables(spark, root))


def approx_top_procedures(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_top_procedures(read_tables(spark, root))


def load_imaging_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validated load into the ``imaging`` namespace, stored under the dataset's store."""
    store = next_version(spark, f"{store_root(spark, root)}/loaded")
    return loading.load_imaging_tables(read_tables(spark, root), store, namespace="imaging")


def parse_exam_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Parses the export lines, storing the increment, bad lines and rejected files."""
    return loading.write_parsed_export(read_tables(spark, root), next_version(spark, f"{store_root(spark, root)}/export"))


def append_exam_increment(spark: SparkSession, root: str) -> DataFrame:
    """Appends the parsed export to a stored exam table; returns the accepted rows."""
    t, store = read_tables(spark, root), f"{store_root(spark, root)}/append"
    exams, export = (delivery_name(spark, streams.source_path(root, name)) for name in ("imaging_exam", "exam_csv_lines"))
    return loading.store_increment(t, parse_exam_lines(t.exam_csv_lines).exams, store, export, exams)


def refresh_daily_volume_after_append(spark: SparkSession, root: str) -> DataFrame:
    """Appends the parsed export, then updates only the days it touches."""
    t, store = read_tables(spark, root), f"{store_root(spark, root)}/refresh"
    exams, export = (delivery_name(spark, streams.source_path(root, name)) for name in ("imaging_exam", "exam_csv_lines"))
    appended = loading.store_increment(t, parse_exam_lines(t.exam_csv_lines).exams, store, export, exams)
    return loading.refresh_daily_volume(t, appended, store, export, exams)


def build_exam_fact(spark: SparkSession, root: str) -> DataFrame:
    """Writes the exam fact table partitioned by end date and returns it."""
    fact = loading.build_exam_fact(read_tables(spark, root))
    return loading.write_exam_fact(fact, next_version(spark, f"{store_root(spark, root)}/exam_fact"))


def stream_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Streams the exam table and returns the stored daily volume it maintains."""
    store = f"{store_root(spark, root)}/stream_daily_volume"
    streams.run_daily_volume_stream(spark, streams.source_path(root, "imaging_exam"), store)
    return streams.read_stream_daily_volume(spark, store)


def stream_exam_updates(spark: SparkSession, root: str) -> DataFrame:
    """Streams the update feed and returns each exam's stored latest state."""
    store = f"{store_root(spark, root)}/stream_exam_updates"
    streams.run_exam_update_stream(spark, streams.source_path(root, "exam_update"), store)
    return streams.read_exam_state(spark, store)


def stream_stat_sla_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streams the update feed and returns the STAT turnaround alerts raised."""
    t = read_tables(spark, root)
    store = f"{store_root(spark, root)}/stream_stat_sla_alerts"
    streams.run_stat_alert_stream(spark, streams.source_path(root, "exam_update"), t.exam, t.order, store)
    return streams.read_alerts(spark, store)


def overdue_stat_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams orders and exams, lets an hour pass after the newest order, and returns the alerts that stand."""
    store = f"{store_root(spark, root)}/overdue_stat_orders"
    orders, exams = (streams.source_path(root, name) for name in ("imaging_order", "imaging_exam"))
    overdue.run_overdue_stream(spark, orders, exams, store)
    newest = read_tables(spark, root).order.agg(F.max("order_time")).first()[0]
    if newest is not None:
        overdue.tick(spark, store, newest + dt.timedelta(minutes=62))
        overdue.run_overdue_stream(spark, orders, exams, store)
    return overdue.read_overdue_orders(spark, store)


def patients_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Brings the stored daily summaries up to date and answers every period of whole months from them."""
    return persons.patients_by_period(
        persons.store_daily_patients(read_tables(spark, root), f"{store_root(spark, root)}/daily_patients"))


def volume_cube(spark: SparkSession, root: str) -> DataFrame:
    return waits.volume_cube(read_tables(spark, root))


def wait_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    return waits.wait_survival_curve(read_tables(spark, root))


def case_mix_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return waits.case_mix_turnaround(read_tables(spark, root))


def wait_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    return waits.wait_confidence_intervals(read_tables(spark, root))


def turnaround_change_points(spark: SparkSession, root: str) -> DataFrame:
    return waits.turnaround_change_points(read_tables(spark, root))


def match_orphan_exams(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_orphan_exams(read_tables(spark, root))


def procedures_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    return matching.procedures_ordered_together(read_tables(spark, root))


def similar_patient_names(spark: SparkSession, root: str) -> DataFrame:
    return similar_names.similar_patient_names(read_tables(spark, root))


def stream_exam_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the export lines and returns the typed rows ingested so far."""
    store = f"{store_root(spark, root)}/stream_exam_csv_ingest"
    streams.run_export_ingest_stream(spark, streams.source_path(root, "exam_csv_lines"), store)
    return streams.read_ingested_exams(spark, store)


def no_show_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.no_show_risk_model(read_tables(spark, root))


def turnaround_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    return models.turnaround_prediction_model(read_tables(spark, root))


def daily_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_volume_forecast(read_tables(spark, root))
