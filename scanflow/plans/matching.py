"""Jobs that look for what belongs together: exams and their lost orders, procedures ordered for the same patients."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanflow.functions import minutes_between
from scanflow.operators.timelines import running_total
from scanflow.sources.tables import ImagingTables


def _earliest(rows: DataFrame, key: str, at: str) -> DataFrame:
    """One row per ``key`` with ``at`` and ``proc_id`` of its earliest row that has both; nulls if none has."""
    both = F.when(F.col(at).isNotNull() & F.col("proc_id").isNotNull(), F.struct(F.col(at).alias("at"), "proc_id"))
    return rows.groupBy(key).agg(F.min(both).alias("_first")).select(key, "_first.at", "_first.proc_id")


def match_orphan_exams(t: ImagingTables) -> DataFrame:
    """The likely order of each exam that names no known order, and the wait it implies.

    In order of their starts, such exams each take the latest order of their procedure that has no exam, was placed within
    the 24 hours before and is not taken yet. No order is given twice. ``order_id`` and ``to_start`` are null if none is left.

    Taking the latest free order each time pairs orders and exams like opening and closing brackets. With the number of
    open brackets as level, an exam's order is the last one before it that opened its level. Orders older than a day
    may stay open or be closed without changing any result, so each level is searched by day: today's events and
    the orders of the day before.
    """
    exams = t.exam.select("exam_id", "order_id", "proc_id", "exam_start_dttm")
    known = exams.join(t.order.select("order_id"), "order_id", "left_semi").select("exam_id")
    orphans = _earliest(exams.join(known, "exam_id", "left_anti"), "exam_id", "exam_start_dttm")
    free = _earliest(t.order.join(t.exam.select("order_id"), "order_id", "left_anti"), "order_id", "order_time")

    # Of orders placed at the same moment the smallest id is taken first, so it comes last.
    opening = free.select("proc_id", "at", F.lit(1).alias("step"), (-F.col("order_id")).alias("turn"))
    closing = orphans.select("proc_id", "at", F.lit(-1).alias("step"), F.col("exam_id").alias("turn"))
    events = running_total(opening.unionByName(closing).withColumn("closes", F.col("step") < 0),
                           ["proc_id"], "at", ["closes", "turn"], "step", "open")
    level = F.col("open") + F.col("closes").cast("int")
    days = F.when(F.col("closes"), F.array("day")).otherwise(F.array("day", F.date_add("day", 1)))
    order = F.when(~F.col("closes"), F.struct(F.col("at").alias("placed"), (-F.col("turn")).alias("order_id")))
    upto = (Window.partitionBy("proc_id", "level", "search_day").orderBy("at", "closes", "turn")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = (events.withColumn("level", level).withColumn("search_day", F.explode(days))
             .withColumn("order", F.last(order, ignorenulls=True).over(upto))
             .where(F.col("closes") & (F.col("order.placed") >= F.col("at") - F.expr("INTERVAL 24 HOURS")))
             .select(F.col("turn").alias("exam_id"), "order.order_id",
                     minutes_between("order.placed", "at").alias("to_start")))
    return orphans.select("exam_id").join(taken, "exam_id", "left").orderBy("exam_id")


def procedures_ordered_together(t: ImagingTables, percent: int = 1) -> DataFrame:
    """Sets of two or more procedures that at least ``percent`` of the patients have all been ordered.

    ``lift`` compares a set's share of the patients with the share to expect if its procedures were ordered independently.
    A patient's set is never longer than the list of procedures. Spark ML's FP-growth finds the frequent sets.
    """
    baskets = (t.order.where("pat_id is not null and proc_id is not null")
               .groupBy("pat_id").agg(F.collect_set("proc_id").alias("items")))
    total = baskets.count()
    # The smallest count that reaches the share. Half a patient less keeps rounding from raising it.
    least = max(1, -(-total * percent // 100))
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1)).fit(baskets).freqItemsets
    sets = found.select(F.sort_array("items").alias("items"), F.col("freq").alias("patients"))
    single = sets.where(F.size("items") == 1).select(F.struct(F.col("items")[0].alias("id"), (F.col("patients") / total).alias("share")).alias("s"))
    # One entry per procedure: a list as short as the hospital's catalogue.
    shares = single.agg(F.map_from_entries(F.collect_list("s")).alias("shares"))
    expected = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.col("shares")[item])
    return (sets.where(F.size("items") > 1).join(F.broadcast(shares))
            .select(F.array_join(F.col("items").cast("array<string>"), ",").alias("procedures"), F.size("items").alias("size"),
                    "patients", (F.col("patients") / total / expected).alias("lift"))
            .orderBy(F.desc("patients"), "procedures"))
