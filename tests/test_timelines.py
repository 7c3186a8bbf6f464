"""Long time lines: right results, and several tasks that share one line."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from scanflow.operators.timelines import latest_of_others, running_total
from scanflow.sources.exam_export import EXPORT_HEADER, parse_exam_lines
from scanflow.sources.tables import SCHEMAS


def _events(seed, count):
    """Events of which a third belong to line 0; few owners and whole hours make ties and long runs of one owner common."""
    rng = random.Random(seed)
    return [(0 if rng.random() < 0.33 else rng.randrange(1, 60), dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 40)),
             rng.choice([1, 1, 1, 1, 2, 3]), rng.random() < 0.5, i) for i in range(count)]


def _tasks_of_line(rows, line):
    return rows.where(F.col("line") == line).select(F.spark_partition_id()).distinct().count()


def test_latest_of_others(spark):
    rows = _events(3, 3000)
    events = spark.createDataFrame(rows, "line int, at timestamp_ntz, who int, asks boolean, id int")
    found = latest_of_others(events, ["line"], "at", "who", "asks")
    want = {}
    for line, at, who, asks, i in rows:
        if asks:
            others = [(r[1], r[2]) for r in rows if r[0] == line and not r[3] and r[1] <= at and r[2] != who]
            want[i] = max(others, default=None)
    assert {r["id"]: r["latest"] and tuple(r["latest"]) for r in found.collect()} == want


def test_running_total(spark):
    rows = _events(4, 3000)
    events = spark.createDataFrame(rows, "line int, at timestamp_ntz, who int, asks boolean, id int")
    got = {r["id"]: r["total"] for r in running_total(events, ["line"], "at", ["id"], "who", "total").collect()}
    want, sums = {}, {}
    for line, _, i, who in sorted((r[0], r[1], r[4], r[2]) for r in rows):
        want[i] = sums[line] = sums.get(line, 0) + who
    assert got == want


def test_tasks_share_a_long_line(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    events = spark.createDataFrame(_events(5, 2000), "line int, at timestamp_ntz, who int, asks boolean, id int")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert _tasks_of_line(latest_of_others(events, ["line"], "at", "who", "asks"), 0) > 4
        assert _tasks_of_line(running_total(events, ["line"], "at", ["id"], "who", "total"), 0) > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_tasks_share_a_long_export_file(spark):
    lines = [("long.csv", 1, EXPORT_HEADER)] + [("long.csv", n, f"{n},1,1,1,NULL,NULL,COMPLETED") for n in range(2, 1000)]
    lines += [(f"{n}.csv", 1, EXPORT_HEADER) for n in range(2000)]
    table = spark.createDataFrame(lines, SCHEMAS["exam_csv_lines"]).repartition(6)
    exams = parse_exam_lines(table).exams
    assert exams.count() == 998
    assert exams.select(F.spark_partition_id()).distinct().count() > 4
