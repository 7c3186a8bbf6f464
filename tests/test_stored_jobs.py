"""Jobs that store tables survive quiet batches, replays, reruns and changed input. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from compare import same_multiset, spark_rows
from scanflow import jobs
from scanflow.plans import feeds, patients
from scanflow.session import store_root
from scanflow.sources.exam_export import EXPORT_HEADER
from scanflow.sources.tables import SCHEMAS, ImagingTables
from scanflow.streaming import jobs as streams

BASE = dt.datetime(2025, 11, 21, 8)
LATER = BASE + dt.timedelta(hours=2)


def _exam(exam_id, end=LATER, status="COMPLETED"):
    return (exam_id, exam_id, 1, 1, BASE, end, status)


def _update(update_id, exam_id, hours, status="COMPLETED"):
    at = BASE + dt.timedelta(hours=hours)
    return (update_id, exam_id, status, BASE, at if status == "COMPLETED" else None, at, at, "RIS")


def _lines(name, *exam_ids):
    rows = [f"{i},{i},1,1,2025-11-21 08:00:00,2025-11-21 09:00:00,COMPLETED" for i in exam_ids]
    return [(name, n + 1, line) for n, line in enumerate([EXPORT_HEADER, *rows])]


def _tables(spark, **rows):
    given = {"imaging_exam": [_exam(i) for i in (1, 2, 3)], "exam_update": [], "exam_csv_lines": [],
             "imaging_order": [(i, 1, 1, BASE, "STAT") for i in range(1, 8)],
             "imaging_procedure": [(1, "CT Head", "CT", "N")], "department": [(1, "Outpatient Imaging")],
             "patient": [(1, "M1", "DOE, Jo", None, "F")], **rows}
    return ImagingTables(spark, frames={name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in given.items()})


#: Per stream: its table, a first batch that changes nothing or little, a second one, and the result of both.
STREAMS = {
    "daily_volume": ("imaging_exam", [_exam(1, None, "CANCELLED")], [_exam(2), _exam(2), _exam(3)],
                     [(BASE.date(), 2)]),
    "exam_state": ("exam_update", [], [_update(7, 1, 3), _update(6, 1, 3, "NO_SHOW"), _update(5, 1, 1)],
                   [(1, 7, "COMPLETED", BASE, BASE + dt.timedelta(hours=3), BASE + dt.timedelta(hours=3))]),
    "stat_sla_alerts": ("exam_update", [_update(1, 1, 0)], [_update(2, 2, 3), _update(3, 2, 4), _update(4, 3, 1)],
                        [(2, 2, 180)]),
    "export_ingest": ("exam_csv_lines", [("bad.csv", 1, "NO HEADER")], _lines("good.csv", 9),
                      [("good.csv", 2, 9, 9, 1, 1, BASE, BASE + dt.timedelta(hours=1), "COMPLETED")]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_survives_quiet_batch_replay_and_restart(spark, tmp_path, name):
    table, quiet, busy, want = STREAMS[name]
    t, source, store = _tables(spark), str(tmp_path / "source"), str(tmp_path / "store")

    def run():
        if name == "stat_sla_alerts":
            streams.run_stat_alert_stream(spark, source, t.exam, t.order, store)
            return streams.read_alerts(spark, store)
        start, read = {"daily_volume": (streams.run_daily_volume_stream, streams.read_stream_daily_volume),
                       "exam_state": (streams.run_exam_update_stream, streams.read_exam_state),
                       "export_ingest": (streams.run_export_ingest_stream, streams.read_ingested_exams)}[name]
        start(spark, source, store)
        return read(spark, store)

    spark.createDataFrame(quiet, SCHEMAS[table]).coalesce(1).write.parquet(source)
    assert run().count() == 0
    spark.createDataFrame(busy, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(source)
    assert [tuple(r) for r in run().collect()] == want
    # Without its last commit the stream takes the last batch for unfinished and runs it again.
    commits = tmp_path / "store" / "_progress" / name / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for file in (str(last), f".{last}.crc"):
        os.rename(commits / file, tmp_path / f"moved{file}")
    assert [tuple(r) for r in run().collect()] == want
    # The same rows delivered once more change nothing.
    spark.createDataFrame(busy, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(source)
    assert [tuple(r) for r in run().collect()] == want


def test_merge_twice_changes_nothing(spark, tmp_path):
    t = _tables(spark, exam_update=[_update(1, 1, 5, "NO_SHOW"), _update(2, 77, 5)])
    first = feeds.store_merged_exams(t, str(tmp_path)).collect()
    assert sorted((r["exam_id"], r["exam_status"], r["last_update_id"]) for r in first) == [
        (1, "NO_SHOW", 1), (2, "COMPLETED", None), (3, "COMPLETED", None)]
    assert sorted(feeds.store_merged_exams(t, str(tmp_path)).collect()) == sorted(first)
    assert len(list((tmp_path / "imaging_exam").iterdir())) == 1
    assert [r["exam_id"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [77]
    merged = t.with_table("imaging_exam", spark.createDataFrame(first).select(t.exam.columns))
    assert feeds.exam_update_reconciliation(merged, window_hours=0).count() == 0


def test_each_delivery_of_the_feed_stays_merged(spark, tmp_path):
    first = _tables(spark, exam_update=[_update(1, 1, 5, "NO_SHOW"), _update(2, 2, 5, "NO_SHOW")])
    second = _tables(spark, exam_update=[_update(3, 1, 4), _update(4, 2, 6)], imaging_exam=[_exam(i) for i in (1, 2, 3, 4)])
    before = feeds.store_merged_exams(first, str(tmp_path), "monday", "a")
    after = feeds.store_merged_exams(second, str(tmp_path), "tuesday", "b")
    assert sorted((r["exam_id"], r["last_update_id"]) for r in before.collect()) == [(1, 1), (2, 2), (3, None)]
    assert sorted((r["exam_id"], r["last_update_id"]) for r in after.collect()) == [(1, 1), (2, 4), (3, None), (4, None)]


#: Tables of a small made-up dataset, the files that land later, and what each job returns before and after.
LANDING = {
    "stream_daily_volume": ("imaging_exam", [_exam(1)], [_exam(2), _exam(3)], 1, 1),
    "stream_exam_updates": ("exam_update", [_update(1, 1, 3)], [_update(2, 2, 3)], 1, 2),
    "stream_stat_sla_alerts": ("exam_update", [_update(1, 1, 3)], [_update(2, 2, 3)], 1, 2),
    "stream_exam_csv_ingest": ("exam_csv_lines", _lines("a.csv", 5), _lines("b.csv", 6), 1, 2),
    # The rows that the first load stored are no longer new to the second.
    "append_exam_increment": ("exam_csv_lines", _lines("a.csv", 5), _lines("b.csv", 6), 1, 1),
}


def _write(t, folder):
    for name in SCHEMAS:
        t.table(name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("name", LANDING)
def test_stores_live_on_when_files_arrive(spark, tmp_path, name):
    table, early, late, before, after = LANDING[name]
    folder = str(tmp_path / "data")
    _write(_tables(spark, **{table: early}), folder)
    job = getattr(jobs, name)
    first = job(spark, folder)
    assert first.count() == before
    spark.createDataFrame(late, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    assert job(spark, folder).count() == after
    if name.startswith("stream"):
        # The second run read the new file only.
        progress = os.path.join(store_root(spark, folder).removeprefix("file:"), name, "_progress")
        batches = [sorted(p for p in os.listdir(os.path.join(progress, stream, "sources", "0")) if p.isdigit())
                   for stream in os.listdir(progress)]
        assert batches == [["0", "1"]]


@pytest.mark.parametrize("name", ["build_exam_history", "build_exam_fact", "load_imaging_tables", "integrity_report",
                                  "parse_exam_csv_export", "merge_duplicate_patients", "merge_exam_updates"])
def test_first_result_stays_readable_after_a_second_call(spark, tmp_path, name):
    folder = str(tmp_path / "data")
    _write(_tables(spark, exam_update=[_update(1, 1, 3)], exam_csv_lines=_lines("a.csv", 5)), folder)
    job = getattr(jobs, name)
    first = job(spark, folder)
    second = job(spark, folder)
    rows = sorted(map(str, first.collect()))
    assert rows and rows == sorted(map(str, second.collect()))


def test_datasets_with_one_folder_name_keep_apart_and_changes_are_seen(spark, tmp_path):
    def write(folder, exams):
        frame = spark.createDataFrame(exams, SCHEMAS["imaging_exam"])
        frame.write.mode("overwrite").parquet(str(folder / "imaging_exam.parquet"))
        return str(folder)

    one = write(tmp_path / "a" / "data", [_exam(1)])
    other = write(tmp_path / "b" / "data", [_exam(1), _exam(2)])
    assert store_root(spark, one) != store_root(spark, other)
    assert [r[1] for r in jobs.stream_daily_volume(spark, one).collect()] == [1]
    assert [r[1] for r in jobs.stream_daily_volume(spark, other).collect()] == [2]
    write(tmp_path / "a" / "data", [_exam(1), _exam(2), _exam(3)])
    assert [r[1] for r in jobs.stream_daily_volume(spark, one).collect()] == [3]


def test_merged_patients_keep_every_registration_and_order(spark, tmp_path):
    rows = [(5, "M1", "doe, jo", None, None), (2, "M1", "DOE, Jo", None, "F"), (3, "M3", "ROE, Al", None, "M")]
    orders = [(1, 5, 1, BASE, "STAT"), (2, 2, 1, BASE, "STAT"), (2, 2, 1, BASE, "STAT"), (3, 88, 1, BASE, "STAT")]
    t = _tables(spark, patient=rows, imaging_order=orders)
    got = sorted(tuple(r)[:3] for r in patients.merge_duplicate_patients(t, str(tmp_path)).collect())
    assert got == [(2, 2, 2), (3, 1, 0)]
    moved = spark.read.parquet(str(tmp_path / "imaging_order")).select("order_id", "pat_id")
    assert same_multiset(spark_rows(moved), [(1, 2), (2, 2), (2, 2), (3, 88)])


@pytest.mark.parametrize("master, warehouse, expected", [
    ("spark://host:7077", f"file:{os.getcwd()}/spark-warehouse", "file:/shared"),
    ("spark://host:7077", "file:/warehouse", "file:/warehouse"),
    ("local[4]", f"file:{os.getcwd()}/spark-warehouse", f"file:{os.getcwd()}/spark-warehouse"),
])
def test_stores_lie_where_all_processes_see_them(master, warehouse, expected):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: "file:/shared/checkpoints-of-this-session")
    session = SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse})
    assert os.path.dirname(store_root(session, "/data/imaging")) == f"{expected}/scanflow"
