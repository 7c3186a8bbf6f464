"""Running values along long time lines, without gathering a line in one task.

A window over one line (a patient's exams, a procedure's orders) puts the whole line in one task. Here a line is cut into
calendar days. Windows run within each day, a short table with one row per line and day carries the state over midnight, and
the two are joined again. A line that holds a third of all rows is thus shared by as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PAST = (Window.unboundedPreceding, -1)
_UP_TO_NOW = (Window.unboundedPreceding, Window.currentRow)


def running_total(events: DataFrame, line: list[str], at: str, order: list[str], amount: str, total: str) -> DataFrame:
    """Add column ``total``: the sum of ``amount`` over the line's events up to and including this one.

    Events go by ``at``, then ``order``; these columns together must tell a line's events apart. Column ``day`` is added too.
    Rows with a null in ``line`` or ``at`` are left out.
    """
    days = [*line, "day"]
    events = events.withColumn("day", F.to_date(at)).dropna(subset=days)
    before = (events.groupBy(*days).agg(F.sum(amount).alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(Window.partitionBy(*line).orderBy("day").rowsBetween(*_PAST)))
              .select(*days, F.coalesce("_before", F.lit(0)).alias("_before")))
    today = F.sum(amount).over(Window.partitionBy(*days).orderBy(at, *order).rowsBetween(*_UP_TO_NOW))
    return (events.withColumn("_today", today).join(before, days)
            .withColumn(total, F.col("_before") + F.col("_today")).drop("_before", "_today"))


def latest_of_others(events: DataFrame, line: list[str], at: str, who: str, asks: str) -> DataFrame:
    """For each event that asks, the latest event of someone else at or before it that doesn't ask.

    ``asks`` is a boolean column. Returns the asking events with a struct column ``latest`` of ``at`` and ``who``, null if there is
    none; among equal times the largest ``who`` counts. Rows with a null in ``line``, ``at`` or ``who`` are left out.

    Two events are enough to know at any moment: the latest one, and the latest by anyone but its owner.
    """
    days = [*line, "_day"]
    events = events.withColumn("_day", F.to_date(at)).dropna(subset=[*days, who])
    today = Window.partitionBy(*days).orderBy(at, asks, who)
    other = lambda event, previous: F.when(F.col(event)["who"] != F.col(previous)["who"], F.col(previous))
    events = (events.withColumn("_event", F.when(~F.col(asks), F.struct(F.col(at).alias("at"), F.col(who).alias("who"))))
              .withColumn("_previous", F.last("_event", ignorenulls=True).over(today.rowsBetween(*_PAST)))
              .withColumn("_last", F.last("_event", ignorenulls=True).over(today.rowsBetween(*_UP_TO_NOW)))
              .withColumn("_other", F.last(other("_event", "_previous"), ignorenulls=True).over(today.rowsBetween(*_UP_TO_NOW))))

    past = Window.partitionBy(*line).orderBy("_day").rowsBetween(*_PAST)
    carried = (events.groupBy(*days).agg(F.min("_event").alias("_first"), F.max("_event").alias("_end"), F.max("_other").alias("_turn"))
               .withColumn("_carried", F.last("_end", ignorenulls=True).over(past))
               .withColumn("_turn", F.coalesce("_turn", other("_first", "_carried")))
               .select(*days, "_carried", F.last("_turn", ignorenulls=True).over(past).alias("_carried_other")))
    known = ["_last", "_other", "_carried", "_carried_other"]
    latest = F.coalesce(*[F.when(F.col(event)["who"] != F.col(who), F.col(event)) for event in known])
    return events.where(asks).join(carried, days).withColumn("latest", latest).drop("_day", "_event", "_previous", *known)
