"""Alerts for overdue STAT orders: raised by time alone, withdrawn by late rows, and right over the sample tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import data_dir
from scanflow import jobs
from scanflow.sources.tables import SCHEMAS, read_tables
from scanflow.streaming.overdue import read_overdue_orders, run_overdue_stream, tick

BASE = dt.datetime(2025, 11, 21, 8)
at = lambda minutes: BASE + dt.timedelta(minutes=minutes)


def test_time_alone_raises_an_alert_and_a_late_exam_withdraws_it(spark, tmp_path):
    orders, exams, store = (str(tmp_path / name) for name in ("orders", "exams", "store"))

    def land(folder, table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)

    def alerts():
        run_overdue_stream(spark, orders, exams, store)
        return sorted(tuple(r) for r in read_overdue_orders(spark, store).collect())

    # Made-up orders: two STAT, one of them also placed as ROUTINE; one ROUTINE only; one STAT without a time.
    land(orders, "imaging_order", [(1, 1, 1, at(0), "STAT"), (2, 1, 1, at(5), "STAT"), (2, 1, 1, at(5), "ROUTINE"),
                                   (3, 1, 1, at(0), "ROUTINE"), (4, 1, 1, None, "STAT")])
    land(exams, "imaging_exam", [(9, None, 1, 1, at(1), at(2), "COMPLETED")])
    assert alerts() == []
    tick(spark, store, at(63))
    assert alerts() == [(1, at(0), at(61))]
    tick(spark, store, at(90))
    assert alerts() == [(1, at(0), at(61)), (2, at(5), at(66))]
    # Order 1 was finished in time after all (60 minutes and 59 seconds); order 2 a second too late.
    land(exams, "imaging_exam", [(1, 1, 1, 1, at(30), at(60) + dt.timedelta(seconds=59), "COMPLETED"),
                                 (2, 2, 1, 1, at(30), at(66), "COMPLETED"), (2, 2, 1, 1, at(30), at(66), "COMPLETED")])
    assert alerts() == [(2, at(5), at(66))] == alerts()


def test_orders_with_neighbouring_ids_share_one_state(spark, tmp_path):
    orders, exams, store = (str(tmp_path / name) for name in ("orders", "exams", "store"))
    # Made-up STAT orders: the even ones are finished in time, one has no id.
    ids = [None, *range(-1, 3000)]
    spark.createDataFrame([(i, 1, 1, at(0), "STAT") for i in ids * 2], SCHEMAS["imaging_order"]).write.parquet(orders)
    spark.createDataFrame([(i, i, 1, 1, at(1), at(2), "COMPLETED") for i in range(0, 3000, 2)],
                          SCHEMAS["imaging_exam"]).write.parquet(exams)
    tick(spark, store, at(63))
    progress = run_overdue_stream(spark, orders, exams, store).lastProgress
    assert 1 <= progress.stateOperators[0].numRowsTotal <= 5
    found = [r["order_id"] for r in read_overdue_orders(spark, store).collect()]
    assert sorted(found, key=str) == sorted([None, *range(-1, 3000, 2)], key=str)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_overdue_orders_of_a_dataset(spark, dataset):
    folder = os.path.join(data_dir(), dataset)
    t, ends = read_tables(spark, folder), {}
    for e in t.exam.where("exam_end_dttm is not null").collect():
        ends.setdefault(e["order_id"], []).append(e["exam_end_dttm"])
    limit = dt.timedelta(minutes=61)
    want = {(o["order_id"], o["order_time"], o["order_time"] + limit) for o in t.order.where("priority_ = 'STAT'").collect()
            if o["order_time"] and not any(end - o["order_time"] < limit for end in ends.get(o["order_id"], []))}
    found = [tuple(r) for r in jobs.overdue_stat_orders_stream(spark, folder).collect()]
    assert len(found) == len(want) and set(found) == want
