"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pyspark.sql.functions as F
import pytest

from conftest import data_dir
from scanflow.functions import to_end
from scanflow.operators.joins import exam_order_pairs
from scanflow.plans import approximate
from scanflow.sources.tables import ImagingTables, read_tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_procedures_within_error(spark, dataset):
    t = read_tables(spark, os.path.join(data_dir(), dataset))
    exact = {r["proc_id"]: r["count"] for r in t.exam.groupBy("proc_id").count().collect()}
    n = sum(exact.values())
    got = {r["proc_id"]: r["exams"] for r in approximate.approx_top_procedures(t).collect()}
    for pid, c in exact.items():
        if c >= 0.05 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.04 * n
        assert abs(est - exact[pid]) <= 0.01 * n


def test_heavy_hitter_with_null_and_skew(spark):
    # Made-up exam rows: one procedure holds a third of all rows, some ids are null.
    rows = [(i, 1 if i % 3 == 0 else (None if i % 7 == 0 else i % 50 + 2)) for i in range(3000)]
    exam = spark.createDataFrame(rows, "exam_id bigint, proc_id int").repartition(6)
    got = {r["proc_id"]: r["exams"] for r in
           approximate.approx_top_procedures(ImagingTables(spark, frames={"imaging_exam": exam})).collect()}
    assert 1 in got and abs(got[1] - 1000) <= 30
    nulls = sum(1 for _, p in rows if p is None)
    assert None in got and abs(got[None] - nulls) <= 30


def test_procedure_at_the_share_is_found_among_many(spark):
    # Made-up exam rows: one of 201 procedures holds exactly a twentieth of all rows.
    rows = [(i, 0 if i % 20 == 0 else 1 + i % 200) for i in range(40_000)]
    exam = spark.createDataFrame(rows, "exam_id bigint, proc_id int")
    top = approximate.approx_top_procedures(ImagingTables(spark, frames={"imaging_exam": exam})).collect()
    assert [(r.proc_id, r.exams) for r in top] == [(0, 2000)]


@pytest.mark.parametrize("dataset", ["sf0.01"])
def test_distinct_patients_within_error(spark, dataset):
    t = read_tables(spark, os.path.join(data_dir(), dataset))
    got = approximate.approx_distinct_patients_daily(t)
    exact = (t.order.where(F.col("order_time").isNotNull())
             .groupBy(F.to_date("order_time").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("o"), F.count_distinct("pat_id").alias("p")))
    rows = got.join(exact, "order_date").collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert r["orders"] == r["o"]
        assert abs(r["patients"] - r["p"]) <= max(2, 0.05 * r["p"])


def test_quantiles_within_rank_error(spark, sf001):
    t = read_tables(spark, sf001)
    pairs = (exam_order_pairs(t.exam.where(F.col("exam_end_dttm").isNotNull()), t.order)
             .withColumn("w", to_end()).where(F.col("w").isNotNull()))
    values: dict[int, list[int]] = {}
    for r in pairs.select("ordered_proc_id", "w").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approximate.approx_turnaround_quantiles(t).collect():
        vals = sorted(values[r["proc_id"]])
        n = len(vals)
        assert r["finished"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
