"""Approximate reports that trade a stated error for one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.functions import to_end
from scanflow.operators.joins import exam_order_pairs
from scanflow.sources.tables import ImagingTables

# Relative accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Items that the frequent-item summary tracks: counts are off by under n / 2500.
TRACKED_ITEMS = 10_000


def approx_turnaround_quantiles(t: ImagingTables) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``to_end`` per ordered procedure."""
    pairs = (exam_order_pairs(t.exam.where(F.col("exam_end_dttm").isNotNull()), t.order)
             .withColumn("to_end", to_end()).where(F.col("to_end").isNotNull()))
    q = F.percentile_approx("to_end", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (pairs.groupBy(F.col("ordered_proc_id").alias("proc_id"))
            .agg(F.count(F.lit(1)).alias("finished"), q.alias("_q"))
            .select("proc_id", "finished", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99"))
            .orderBy("proc_id"))


def approx_distinct_patients_daily(t: ImagingTables) -> DataFrame:
    """Orders (exact) and an estimate of distinct patients per order date."""
    orders = t.order.where(F.col("order_time").isNotNull())
    return (orders.groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("pat_id", DISTINCT_RSD).alias("patients"))
            .orderBy("order_date"))


def approx_top_procedures(t: ImagingTables, share: float = 0.05) -> DataFrame:
    """Performed procedures holding at least ``share`` of all exam rows, from one pass."""
    # At most 1 / share procedures qualify; estimates never fall below the true count.
    top = F.expr(f"approx_top_k(proc_id, {int(2 / share) + 1}, {TRACKED_ITEMS})")
    return (t.exam.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
            .select("n", F.explode("top").alias("hit")).where(F.col("hit.count") >= share * F.col("n"))
            .select(F.col("hit.item").alias("proc_id"), F.col("hit.count").alias("exams"))
            .orderBy(F.col("exams").desc(), "proc_id"))
