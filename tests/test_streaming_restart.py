"""Streams give the batch answer when rows land in pieces and the job stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyspark.sql.functions as F

from compare import same_multiset, spark_rows
from conftest import data_dir
from scanflow.plans import feeds, reports
from scanflow.sources.tables import read_tables
from scanflow.streaming import jobs as streams


def _land(df, folder, pieces):
    """Write ``df`` as ``pieces`` files in random order, repeated rows landing apart."""
    shuffled = df.withColumn("_k", F.rand(7)).orderBy("_k").drop("_k")
    for i, part in enumerate(shuffled.randomSplit([1.0] * pieces, seed=11)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece={i:03d}"))


def test_daily_volume_and_state_survive_restarts(spark):
    root = os.path.join(data_dir(), "odd")
    t = read_tables(spark, root)
    work = tempfile.mkdtemp(prefix="scanflow-stream-test-")
    exams_src = os.path.join(work, "exam_pieces")
    updates_src = os.path.join(work, "update_pieces")
    _land(t.exam, exams_src, 4)
    # The feed is redelivered: every update lands twice, in different pieces.
    _land(t.exam_update.unionByName(t.exam_update), updates_src, 4)
    exam_files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(exams_src) for f in fs if f.endswith(".parquet"))
    upd_files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(updates_src) for f in fs if f.endswith(".parquet"))

    landing_e, landing_u = os.path.join(work, "landing_e"), os.path.join(work, "landing_u")
    os.makedirs(landing_e)
    os.makedirs(landing_u)
    store = os.path.join(work, "store")
    for step in range(len(exam_files)):
        os.link(exam_files[step], os.path.join(landing_e, f"f{step}.parquet"))
        os.link(upd_files[step], os.path.join(landing_u, f"f{step}.parquet"))
        # Each pass is a fresh start of the job that resumes from its checkpoint.
        streams.run_daily_volume_stream(spark, landing_e, store, max_files=1)
        streams.run_exam_update_stream(spark, landing_u, store, max_files=1)
        streams.run_stat_alert_stream(spark, landing_u, t.exam, t.order, store)

    got = streams.read_stream_daily_volume(spark, store)
    assert same_multiset(spark_rows(got), spark_rows(reports.daily_volume(t)))

    want_state = feeds.latest_updates(t.exam_update).select(
        "exam_id", "update_id", "exam_status", "exam_start_dttm", "exam_end_dttm", "event_time")
    assert same_multiset(spark_rows(streams.read_exam_state(spark, store)), spark_rows(want_state))

    alerts = streams.read_alerts(spark, store)
    assert alerts.count() == alerts.select("exam_id").distinct().count()
