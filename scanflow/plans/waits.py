"""Closer looks at waits: survival, uncertainty, case mix, lasting changes, and volume with all subtotals.

Each job first reduces its pairs of exams and orders to counts per whole minute, day or group. What follows works on
those counts, whose number depends on the codes and the time span, not on the number of exams.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanflow.functions import minutes_between, to_end
from scanflow.operators.joins import exam_order_pairs
from scanflow.sources.tables import ImagingTables

#: Resampled means per department, and the share of them that the bounds enclose.
RESAMPLES, COVERED = 2000, 0.95
#: Fewest days of a run between two changes, and the price of a change in typical day-to-day differences.
LEAST_DAYS, CHANGE_PRICE = 7, 10


def volume_cube(t: ImagingTables) -> DataFrame:
    """Exams by department, priority and performed procedure, with every subtotal.

    ``level`` says which columns are summed over: 4 for the department, 2 for the priority, 1 for the procedure.
    Pairs are counted once by all three columns; the subtotals add up those counts.
    """
    keys = ["department_id", "priority", "proc_id"]
    cells = (exam_order_pairs(t.exam, t.order)
             .groupBy("department_id", F.col("priority_").alias("priority"), F.col("performed_proc_id").alias("proc_id"))
             .agg(F.count("*").alias("exams"), F.count("exam_end_dttm").alias("finished")))
    return (cells.cube(*keys).agg(F.grouping_id().cast("bigint").alias("level"), F.sum("exams").alias("exams"),
                                  F.sum("finished").alias("finished"))
            .select("level", *keys, "exams", "finished"))


def wait_survival_curve(t: ImagingTables) -> DataFrame:
    """Share of orders still waiting for a finished exam after so many minutes, by priority (Kaplan-Meier estimate).

    An order without a finished exam counts as waiting until its latest scan start, or else until the last moment
    that the exams tell of, and leaves the estimate there.
    """
    waits = t.order.where("order_time is not null").select("order_id", "priority_", "order_time").distinct()
    last = t.exam.agg(F.max(F.greatest("exam_start_dttm", "exam_end_dttm"))).first()[0]
    after = lambda moment: F.when(F.col(moment) >= F.col("order_time"), F.col(moment))
    exams = t.exam.select(F.col("order_id").alias("exam_order"), "exam_start_dttm", "exam_end_dttm")
    ended = (waits.join(exams, F.col("order_id") == F.col("exam_order"), "left")
             .groupBy("order_id", "priority_", "order_time")
             .agg(F.min(after("exam_end_dttm")).alias("finish"), F.max(after("exam_start_dttm")).alias("start")))
    cut_off = F.coalesce("start", F.greatest("order_time", F.lit(last).cast("timestamp_ntz")))
    lengths = (ended.groupBy(F.col("priority_").alias("priority"),
                             minutes_between("order_time", F.coalesce("finish", cut_off)).alias("minutes"))
               .agg(F.count("*").alias("leaving"), F.count("finish").alias("finished")))
    onward = Window.partitionBy("priority").orderBy(F.desc("minutes"))
    upward = Window.partitionBy("priority").orderBy("minutes")
    left = 1 - F.col("finished") / F.col("at_risk")
    return (lengths.withColumn("at_risk", F.sum("leaving").over(onward)).where("finished > 0")
            # Logarithms turn the running product into a sum; once nobody is left, it stays 0.
            .withColumn("none_left", F.max(left <= 0).over(upward))
            .withColumn("still_waiting", F.when(F.col("none_left"), 0.0).otherwise(F.exp(F.sum(F.log(left)).over(upward))))
            .select("priority", "minutes", "at_risk", "finished", "still_waiting"))


def _finished_pairs(t: ImagingTables) -> DataFrame:
    return exam_order_pairs(t.exam, t.order).withColumn("to_end", to_end()).where("to_end is not null")


def case_mix_turnaround(t: ImagingTables) -> DataFrame:
    """Each department's mean order-to-end minutes beside those its priorities and ordered procedures lead one to expect."""
    cells = (_finished_pairs(t).groupBy("department_id", "priority_", "ordered_proc_id")
             .agg(F.count("*").alias("n"), F.sum("to_end").alias("minutes")))
    alike = Window.partitionBy("priority_", "ordered_proc_id")
    expected = F.col("n") * F.sum("minutes").over(alike) / F.sum("n").over(alike)
    means = (cells.withColumn("expected", expected).groupBy("department_id")
             .agg(F.sum("n").alias("finished"), (F.sum("minutes") / F.sum("n")).alias("avg_to_end"),
                  (F.sum("expected") / F.sum("n")).alias("expected_to_end")))
    return means.withColumn("ratio", F.when(F.col("expected_to_end") != 0, F.col("avg_to_end") / F.col("expected_to_end")))


def _bounds(histogram: pd.DataFrame) -> pd.DataFrame:
    """Mean of one department's minutes and the bounds of its resampled means."""
    histogram = histogram.sort_values("to_end")
    minutes, n = histogram["to_end"].to_numpy(dtype=float), histogram["n"].to_numpy()
    total, rng = int(n.sum()), np.random.default_rng(20250101)
    # Drawing how often each length occurs is the same as drawing every exam anew.
    step = max(1, 4_000_000 // len(n))
    means = np.concatenate([rng.multinomial(total, n / total, size=min(step, RESAMPLES - done)) @ minutes / total
                            for done in range(0, RESAMPLES, step)])
    low, high = np.quantile(means, [(1 - COVERED) / 2, (1 + COVERED) / 2])
    return pd.DataFrame({"department_id": histogram["department_id"].iloc[:1], "finished": [total],
                         "avg_to_end": [int((histogram["to_end"] * n).sum()) / total], "low": [low], "high": [high]})


def wait_confidence_intervals(t: ImagingTables) -> DataFrame:
    """Each department's mean order-to-end minutes, and between which bounds 95 of 100 resampled means lie.

    A department reaches its task as a histogram of whole minutes. The draws are repeatable.
    """
    histogram = _finished_pairs(t).groupBy("department_id", "to_end").agg(F.count("*").alias("n"))
    return histogram.groupBy("department_id").applyInPandas(
        _bounds, "department_id int, finished long, avg_to_end double, low double, high double")


def run_costs(values: list[int], start: int) -> list[int]:
    """Sum of distances from the median for every run of ``values`` that begins at ``start``: one cost per end."""
    lower: list[int] = []  # The smaller half, negated, with the median on top.
    upper: list[int] = []
    below = above = 0
    costs = []
    for value in values[start:]:
        if len(lower) > len(upper):
            moved = -heappushpop(lower, -value)
            below += value - moved
            heappush(upper, moved)
            above += moved
        else:
            moved = heappushpop(upper, value)
            above += value - moved
            heappush(lower, -moved)
            below += moved
        costs.append(above - below - lower[0] * (len(lower) - len(upper)))
    return costs


def lasting_runs(values: list[int]) -> list[int]:
    """Where the runs of the cheapest division begin; of equal ones that with the fewest, then the earliest cuts."""
    n = len(values)
    if n < 2 * LEAST_DAYS:
        return [0]
    steps = sorted(abs(b - a) for a, b in zip(values, values[1:]))
    price = CHANGE_PRICE * max(1, steps[(len(steps) + 1) // 2 - 1])
    # From the end: cost and number of runs of the best division of the rest, and where its second run begins.
    best: dict[int, tuple[int, int, int]] = {n: (-price, 0, n)}
    for start in range(n - LEAST_DAYS, -1, -1):
        costs = run_costs(values, start)
        best[start] = min((costs[end - start - 1] + price + best[end][0], 1 + best[end][1], end)
                          for end in range(start + LEAST_DAYS, n + 1) if end in best)
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def _runs(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    values = days["median_to_end"].tolist()
    starts = lasting_runs(values)
    ends = [*starts[1:], len(values)]
    medians = [sorted(values[a:b])[(b - a + 1) // 2 - 1] for a, b in zip(starts, ends)]
    return pd.DataFrame({
        "department_id": days["department_id"].iloc[0], "first_date": [days["day"].iat[a] for a in starts],
        "last_date": [days["day"].iat[b - 1] for b in ends], "days": [b - a for a, b in zip(starts, ends)],
        "median_to_end": medians, "change": pd.array([None, *np.diff(medians).tolist()], dtype="Int64")})


def turnaround_change_points(t: ImagingTables) -> DataFrame:
    """Runs of days between which a department became lastingly slower or faster.

    Days are judged by their median order-to-end minutes, so single bad exams don't count, and a change must save more
    than it costs, so single bad days don't either. A department reaches its task as one value per day.
    """
    minutes = (_finished_pairs(t).groupBy("department_id", F.to_date("exam_end_dttm").alias("day"), "to_end")
               .agg(F.count("*").alias("n")))
    day = Window.partitionBy("department_id", "day")
    medians = (minutes.withColumn("upto", F.sum("n").over(day.orderBy("to_end"))).withColumn("total", F.sum("n").over(day))
               .where("2 * upto >= total").groupBy("department_id", "day").agg(F.min("to_end").alias("median_to_end")))
    return medians.groupBy("department_id").applyInPandas(
        _runs, "department_id int, first_date date, last_date date, days long, median_to_end long, change long")
