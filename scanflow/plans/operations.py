"""Operational reports for running an imaging service day to day.

Staffing, turnaround, conversion and data-flow views built from the same
pairs as the core reports: distinct exam rows paired with every distinct
order row of equal ``order_id``. Rates are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanflow.functions import (iso_weekday, minutes_between, rounded_mean, rounded_ratio, scan, to_end, to_start,
                                week_start)
from scanflow.operators.joins import dealt, exam_order_pairs
from scanflow.operators.tiles import histogram, nearest_rank, tile_first_rank, values_at_ranks
from scanflow.sources.tables import ImagingTables

STAT = "STAT"


def exam_durations(t: ImagingTables) -> DataFrame:
    """Per exam and order pair, the three workflow durations in whole minutes."""
    return exam_order_pairs(t.exam, t.order).select(
        "exam_id", "order_id", to_start().alias("to_start"), scan().alias("scan"),
        to_end().alias("to_end"))


def department_daily_kpis(t: ImagingTables) -> DataFrame:
    """Finished volume, STAT share and turnaround per department and end date."""
    pairs = exam_order_pairs(t.exam.where(F.col("exam_end_dttm").isNotNull()), t.order)
    return (pairs.withColumn("to_end", to_end())
            .groupBy("department_id", F.to_date("exam_end_dttm").alias("end_date"))
            .agg(F.count(F.lit(1)).alias("finished_exams"),
                 F.count_if(F.col("priority_") == STAT).alias("stat_exams"),
                 rounded_mean("to_end").alias("avg_to_end"),
                 F.max("to_end").alias("max_to_end"))
            .orderBy("department_id", "end_date"))


def hourly_order_arrivals(t: ImagingTables) -> DataFrame:
    """Distinct orders by weekday (1 Monday .. 7 Sunday) and hour of order time."""
    orders = t.order.where(F.col("order_time").isNotNull()).distinct()
    return (orders.groupBy(iso_weekday("order_time").alias("weekday"),
                           F.hour("order_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("priority_") == STAT).alias("stat_orders"))
            .orderBy("weekday", "hour"))


def wait_by_hour_of_day(t: ImagingTables) -> DataFrame:
    """Mean order-to-start minutes by hour the order was placed and priority."""
    pairs = exam_order_pairs(t.exam, t.order.where(F.col("order_time").isNotNull()))
    return (pairs.groupBy(F.hour("order_time").alias("hour"), F.col("priority_").alias("priority"))
            .agg(F.count(F.lit(1)).alias("exams"), rounded_mean(to_start()).alias("avg_to_start"))
            .orderBy("hour", "priority"))


def sla_breach_rate(t: ImagingTables, minutes: int = 60) -> DataFrame:
    """Share of finished exams per department and priority above ``minutes`` to end."""
    pairs = (exam_order_pairs(t.exam.where(F.col("exam_end_dttm").isNotNull()), t.order)
             .join(t.department.distinct(), "department_id", "inner")
             .withColumn("to_end", to_end())
             .where(F.col("to_end").isNotNull()))
    return (pairs.groupBy(F.col("department_name").alias("department"),
                          F.col("priority_").alias("priority"))
            .agg(F.count(F.lit(1)).alias("finished"),
                 F.count_if(F.col("to_end") > minutes).alias("breaches"))
            .withColumn("breach_rate", rounded_ratio(F.col("breaches"), F.col("finished"), 5))
            .orderBy("department", "priority"))


def _finished_pairs(t: ImagingTables, priority: str | None = None) -> DataFrame:
    orders = t.order if priority is None else t.order.where(F.col("priority_") == priority)
    return (exam_order_pairs(t.exam.where(F.col("exam_end_dttm").isNotNull()), orders)
            .withColumn("to_end", to_end())
            .where(F.col("to_end").isNotNull()))


def procedure_turnaround_percentiles(t: ImagingTables) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of ``to_end`` per ordered procedure."""
    hist = histogram(_finished_pairs(t), "to_end", ["ordered_proc_id"])
    ranks = {"p50": nearest_rank(F.col("_n"), 0.5), "p90": nearest_rank(F.col("_n"), 0.9)}
    return (values_at_ranks(hist, "to_end", ["ordered_proc_id"], ranks)
            .select(F.col("ordered_proc_id").alias("proc_id"), F.col("_n").alias("finished"),
                    "p50", "p90")
            .orderBy("proc_id"))


def department_decile_threshold(t: ImagingTables, priority: str = STAT, tiles: int = 10,
                                tile: int = 9) -> DataFrame:
    """The tile threshold of finished ``priority`` exams computed per department.

    ``outliers`` comes from the same histogram: the rows above the threshold
    value are the group size minus the running count at that value.
    """
    hist = histogram(_finished_pairs(t, priority), "to_end", ["department_id"])
    first = tile_first_rank(F.col("_n"), tiles, tile)
    at = hist.where((F.col("_cum") - F.col("_count") < first) & (first <= F.col("_cum")))
    return (at.select("department_id", F.col("_n").alias("cohort_size"),
                      F.col("to_end").alias("threshold"),
                      (F.col("_n") - F.col("_cum")).alias("outliers"))
            .orderBy("department_id"))


def no_show_rate_by_weekday(t: ImagingTables) -> DataFrame:
    """Share of exams recorded as NO_SHOW by weekday of the order and priority."""
    pairs = exam_order_pairs(t.exam, t.order.where(F.col("order_time").isNotNull()))
    return (pairs.groupBy(iso_weekday("order_time").alias("weekday"),
                          F.col("priority_").alias("priority"))
            .agg(F.count(F.lit(1)).alias("exams"),
                 F.count_if(F.col("exam_status") == "NO_SHOW").alias("no_shows"))
            .withColumn("no_show_rate", rounded_ratio(F.col("no_shows"), F.col("exams"), 5))
            .orderBy("weekday", "priority"))


def order_exam_conversion(t: ImagingTables) -> DataFrame:
    """Per ordered procedure, the share of orders examined and the share finished."""
    orders = t.order.select("order_id", "proc_id").distinct()
    exam_flags = (t.exam.groupBy("order_id")
                  .agg(F.max(F.col("exam_end_dttm").isNotNull().cast("int")).alias("_finished")))
    joined = orders.join(exam_flags, "order_id", "left")
    return (joined.groupBy("proc_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.col("_finished")).alias("examined"),
                 F.count_if(F.col("_finished") == 1).alias("finished"))
            .withColumn("examined_rate", rounded_ratio(F.col("examined"), F.col("orders"), 5))
            .withColumn("finished_rate", rounded_ratio(F.col("finished"), F.col("orders"), 5))
            .orderBy("proc_id"))


def unexamined_orders(t: ImagingTables) -> DataFrame:
    """Distinct order rows whose ``order_id`` appears on no exam row."""
    examined = t.exam.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return t.order.distinct().join(examined, "order_id", "left_anti").select(
        "order_id", "pat_id", "proc_id", "order_time", "priority_")


def multi_exam_orders(t: ImagingTables) -> DataFrame:
    """Order ids carried by two or more different exam ids."""
    return (t.exam.select("order_id", "exam_id").distinct()
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("exam_count"))
            .where(F.col("exam_count") >= 2)
            .orderBy("order_id"))


def procedure_mismatch(t: ImagingTables) -> DataFrame:
    """Exam counts per (ordered, performed) procedure pair where the two differ."""
    pairs = exam_order_pairs(t.exam, t.order)
    return (pairs.where(F.col("ordered_proc_id") != F.col("performed_proc_id"))
            .groupBy("ordered_proc_id", "performed_proc_id")
            .agg(F.count(F.lit(1)).alias("exams"))
            .orderBy(F.col("exams").desc(), "ordered_proc_id", "performed_proc_id"))


def department_scanner_utilization(t: ImagingTables) -> DataFrame:
    """Scans and scanning minutes per department and start date."""
    exams = (t.exam.where(F.col("exam_start_dttm").isNotNull() & F.col("exam_end_dttm").isNotNull()
                          & (F.col("exam_end_dttm") >= F.col("exam_start_dttm")))
             .distinct())
    return (exams.groupBy("department_id", F.to_date("exam_start_dttm").alias("start_date"))
            .agg(F.count(F.lit(1)).alias("exams"), F.sum(scan()).cast("bigint").alias("busy_minutes"))
            .orderBy("department_id", "start_date"))


def _finished_daily(t: ImagingTables) -> DataFrame:
    return (t.exam.where(F.col("exam_end_dttm").isNotNull()).distinct()
            .groupBy("department_id", F.to_date("exam_end_dttm").alias("end_date"))
            .agg(F.count(F.lit(1)).alias("day_exams")))


def rolling_7day_volume(t: ImagingTables) -> DataFrame:
    """Finished exams per department on each day with finishes, and over the trailing week.

    The window runs over the daily counts (one row per department and day),
    so its partitions are bounded by the number of days, not exams.
    """
    daily = _finished_daily(t).withColumn("_day", F.unix_date("end_date"))
    week = Window.partitionBy("department_id").orderBy("_day").rangeBetween(-6, 0)
    return (daily.withColumn("rolling_7day", F.sum("day_exams").over(week))
            .select("department_id", "end_date", "day_exams", "rolling_7day")
            .orderBy("department_id", "end_date"))


def weekly_volume_change(t: ImagingTables) -> DataFrame:
    """Finished exams per Monday-based week and the change from the week before."""
    weekly = (t.exam.where(F.col("exam_end_dttm").isNotNull()).distinct()
              .groupBy(week_start("exam_end_dttm").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("exams")))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"),
                         F.col("exams").alias("prev_exams"))
    return (weekly.join(prev, "week_start", "left")
            .select("week_start", "exams",
                    F.coalesce("prev_exams", F.lit(0)).alias("prev_exams"),
                    (F.col("exams") - F.coalesce("prev_exams", F.lit(0))).alias("change"))
            .orderBy("week_start"))


def modality_mix_by_department(t: ImagingTables) -> DataFrame:
    """Exam counts per department and modality of the performed procedure."""
    proc = t.procedure.select("proc_id", "modality").distinct()
    pairs = t.exam.distinct().join(proc, "proc_id", "inner")
    return (pairs.groupBy("department_id", "modality")
            .agg(F.count(F.lit(1)).alias("exams"),
                 F.count_if(F.col("exam_status") == "COMPLETED").alias("completed"))
            .orderBy("department_id", "modality"))


def timeline_anomalies(t: ImagingTables) -> DataFrame:
    """Exams whose times contradict the workflow, one row per exam and anomaly."""
    exams = t.exam.distinct()
    start, end = F.col("exam_start_dttm"), F.col("exam_end_dttm")
    before_order = (exam_order_pairs(t.exam.where(start.isNotNull()),
                                     t.order.where(F.col("order_time").isNotNull()))
                    .where(start < F.col("order_time"))
                    .select("exam_id", F.lit("start_before_order").alias("anomaly")))
    own = exams.select("exam_id", F.explode(F.array_compact(F.array(
        F.when(start.isNotNull() & end.isNotNull() & (end < start), F.lit("end_before_start")),
        F.when(end.isNotNull() & start.isNull(), F.lit("end_without_start")),
        F.when((F.col("exam_status") == "COMPLETED") & end.isNull(), F.lit("completed_without_end")),
    ))).alias("anomaly"))
    return before_order.unionByName(own)


def patient_imaging_history(t: ImagingTables) -> DataFrame:
    """Orders, exams, procedures and first/last order time per patient.

    Each order, exam and procedure of a patient becomes one row, which any task can count, so a
    patient holding a large share of the orders is spread over many tasks.
    """
    def counted(rows: DataFrame, what: str, first: str = "null", last: str = "null") -> DataFrame:
        ones = [f"{int(name == what)} as {name}" for name in ("orders", "exams", "procedures")]
        times = [f"cast({time} as timestamp_ntz) as {name}" for time, name in ((first, "first"), (last, "last"))]
        return rows.selectExpr("pat_id", *ones, *times)

    orders = (dealt(t.order.select("pat_id", "order_id", "order_time"), "order_id").groupBy("pat_id", "order_id")
              .agg(F.min("order_time").alias("earliest"), F.max("order_time").alias("latest")))
    exam_ids = dealt(t.exam.select("order_id", "exam_id").dropna(), "order_id").distinct()
    exams = dealt(orders.select("pat_id", "order_id").join(exam_ids, "order_id").select("pat_id", "exam_id"), "exam_id").distinct()
    procedures = dealt(t.order.select("pat_id", "proc_id").dropna(subset="proc_id"), "pat_id", "proc_id").distinct()
    rows = (counted(orders, "orders", "earliest", "latest").unionByName(counted(exams, "exams"))
            .unionByName(counted(procedures, "procedures")))
    return (rows.groupBy("pat_id")
            .agg(*[F.sum(name).alias(name) for name in ("orders", "exams", "procedures")],
                 F.min("first").alias("first_order_time"), F.max("last").alias("last_order_time"))
            .orderBy("pat_id"))


def exam_wait_deciles(t: ImagingTables, priority: str = STAT, k: int = 10) -> DataFrame:
    """Tile (1..k) of every finished ``priority`` exam by order-to-end wait.

    Rows are ranked by (wait, exam id, order id) with an exact distributed
    rank, then mapped to equal-count tiles, the first ``n mod k`` one larger.
    """
    from scanflow.operators.ranking import with_global_rank
    from scanflow.operators.tiles import tile_of_rank

    cohort = _finished_pairs(t, priority).select("exam_id", "order_id", "to_end")
    ranked = with_global_rank(cohort, ["to_end", "exam_id", "order_id"])
    return ranked.select("exam_id", "order_id", F.col("to_end").alias("minutes_waited"),
                         tile_of_rank(F.col("rank"), F.col("total_rows"), k).alias("tile"))


def peak_concurrent_exams(t: ImagingTables) -> DataFrame:
    """Largest number of exams running at one instant per department and start date."""
    from scanflow.operators.intervals import peak_concurrency

    spans = dealt(t.exam.where(F.col("exam_end_dttm") > F.col("exam_start_dttm")), "exam_id").distinct()
    return (peak_concurrency(spans, "department_id", "exam_start_dttm", "exam_end_dttm")
            .orderBy("department_id", "start_date"))


def hourly_backlog(t: ImagingTables) -> DataFrame:
    """Exams ordered but not yet started at each whole hour, per department."""
    from scanflow.operators.intervals import hourly_waiting

    pairs = exam_order_pairs(t.exam.where(F.col("exam_start_dttm").isNotNull()),
                             t.order.where(F.col("order_time").isNotNull()))
    pairs = pairs.withColumn("_stat", F.col("priority_") == STAT)
    return (hourly_waiting(pairs, "department_id", "order_time", "exam_start_dttm", flag="_stat")
            .select("department_id", "hour_start", "waiting",
                    F.col("flagged_waiting").alias("stat_waiting"))
            .orderBy("department_id", "hour_start"))


def department_turnaround_trend(t: ImagingTables) -> DataFrame:
    """Median order-to-end minutes per department and week, and the change from the week before.

    Weeks start on Monday. The change is null when the department finished nothing in the week before.
    """
    pairs = _finished_pairs(t).withColumn("week_start", week_start("exam_end_dttm"))
    hist = histogram(pairs, "to_end", ["department_id", "week_start"])
    weeks = values_at_ranks(hist, "to_end", ["department_id", "week_start"],
                            {"median_to_end": nearest_rank(F.col("_n"), 0.5)})
    by_week = Window.partitionBy("department_id").orderBy("week_start")
    previous = F.when(F.lag("week_start").over(by_week) == F.date_sub("week_start", 7),
                      F.lag("median_to_end").over(by_week))
    return (weeks.withColumn("prev_median", previous)
            .select("department_id", "week_start", F.col("_n").alias("finished"), "median_to_end", "prev_median",
                    (F.col("median_to_end") - F.col("prev_median")).alias("change")))


def scanner_idle_gaps(t: ImagingTables, minutes: int = 30) -> DataFrame:
    """Times of over ``minutes`` within one day in which a department had scans before and after but none running.

    A scan takes part in every day it touches, cut to that day. Scans that start at one moment count as
    the longest of them, so a department and day never hold more rows than different start times.
    """
    scans = t.exam.where(F.col("exam_end_dttm") > F.col("exam_start_dttm"))
    days = F.explode(F.sequence(F.to_date("exam_start_dttm"), F.to_date("exam_end_dttm")))
    midnight = F.col("idle_date").cast("timestamp_ntz")
    pieces = (scans.select("department_id", "exam_start_dttm", "exam_end_dttm", days.alias("idle_date"))
              .groupBy("department_id", "idle_date", F.greatest("exam_start_dttm", midnight).alias("gap_end"))
              .agg(F.max(F.least("exam_end_dttm", midnight + F.expr("INTERVAL 1 DAY"))).alias("_end")))
    before = (Window.partitionBy("department_id", "idle_date").orderBy("gap_end")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("gap_start", F.max("_end").over(before))
            .withColumn("gap_minutes", minutes_between("gap_start", "gap_end"))
            .where(F.col("gap_minutes") > minutes)
            .select("department_id", "idle_date", "gap_start", "gap_end", "gap_minutes"))
