"""Sweeps over time spans: concurrency peaks and waiting backlogs.

Both are computed from events, never from pairs of spans. A span adds +1
where it begins and -1 where it ends, and running sums give the coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanflow.functions import ceil_hour, day_start
from scanflow.operators.joins import dealt


def peak_concurrency(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Largest number of half-open spans ``[start, end)`` covering one instant, per key and day.

    One row per key and calendar date on which at least one span starts.
    Spans begun on earlier days count while they still cover the date.

    Coverage is a running sum within each key and day, on top of what the days
    before leave open. That comes from a second running sum over one row per key
    and day. If nothing happens at midnight itself, the spans left open count there too.
    """
    event = lambda at, change: F.struct(F.col(at).alias("_t"), F.lit(change).alias("_d"))
    events = (spans.select(key, F.inline(F.array(event(start, 1), event(end, -1))))
              .withColumn("_day", F.to_date("_t")))
    # A range ends after all events of the same instant.
    so_far = Window.partitionBy(key, "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = (dealt(events, key, "_day").withColumn("_run", F.sum("_d").over(so_far))
            .groupBy(key, "_day").agg(F.max("_run").alias("_most"), F.sum("_d").alias("_change"),
                                      F.min("_t").alias("_first"), (F.max("_d") > 0).alias("_has_start")))
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = F.coalesce(F.sum("_change").over(days_before), F.lit(0))
    at_midnight = F.when(F.col("_first") > day_start("_first"), F.col("_carry"))
    return (days.withColumn("_carry", carry).where("_has_start")
            .select(key, F.col("_day").alias("start_date"),
                    F.greatest(F.col("_carry") + F.col("_most"), at_midnight).cast("bigint").alias("peak_exams")))


def hourly_waiting(pairs: DataFrame, key: str, begin: str, finish: str,
                   flag: str | None = None) -> DataFrame:
    """Per key and whole hour ``H``, pairs with ``begin <= H < finish``.

    Each pair contributes +1 at the first whole hour at or after ``begin``
    and -1 at the first whole hour at or after ``finish``. Deltas are summed
    per key and hour, a running sum per key over those hours gives the count
    from each event hour up to the next, and only those stretches are
    expanded hour by hour, so the expansion is exactly the output. With
    ``flag`` (a boolean column) a second count covers the flagged pairs.
    """
    cols = [key, ceil_hour(begin).alias("_a"), ceil_hour(finish).alias("_b")]
    if flag:
        cols.append(F.coalesce(F.col(flag), F.lit(False)).cast("int").alias("_f"))
    p = pairs.select(*cols).where(F.col("_a") < F.col("_b"))
    flagged = F.col("_f") if flag else F.lit(0)
    deltas = (p.select(key, F.col("_a").alias("_h"), F.lit(1).alias("_d"), flagged.alias("_df"))
              .unionByName(p.select(key, F.col("_b").alias("_h"), F.lit(-1).alias("_d"),
                                    (-flagged).alias("_df")))
              .groupBy(key, "_h").agg(F.sum("_d").alias("_d"), F.sum("_df").alias("_df")))
    w = Window.partitionBy(key).orderBy("_h")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (deltas.withColumn("_n", F.sum("_d").over(running))
                 .withColumn("_nf", F.sum("_df").over(running))
                 .withColumn("_next", F.lead("_h").over(w))
                 .where((F.col("_n") > 0) & F.col("_next").isNotNull()))
    hours = F.sequence(F.col("_h"), F.col("_next") - F.expr("INTERVAL 1 HOUR"),
                       F.expr("INTERVAL 1 HOUR"))
    return stretches.select(key, F.explode(hours).alias("hour_start"),
                            F.col("_n").cast("bigint").alias("waiting"),
                            F.col("_nf").cast("bigint").alias("flagged_waiting"))
