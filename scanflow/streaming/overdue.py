"""Alerts for STAT orders that have gone too long without a finished exam, while someone can still act.

Orders and exams stream in together, keyed by blocks of neighbouring order ids. Spark keeps each block's state and a
timer, which goes off when the stream's time passes the next deadline of its orders, whether or not an exam ever arrives.
The stream's time is the latest order time, exam end or clock tick seen. Ticks let it move on while nothing else happens.
Calling Python for every order by itself would take far longer than the work on it. Ids are mostly given out in sequence,
so new rows touch few blocks; ids that lie far apart give the same alerts, only more slowly.

Every row enters twice: once without a time, so Spark never drops it for being late, and once as a tick of its own.
A late row may thus withdraw an alert. Raised and withdrawn alerts are stored as one part per batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scanflow.functions import epoch_seconds
from scanflow.sources.parts import part_complete, read_parts, write_part
from scanflow.streaming.jobs import STAT, run_stream, stream_source

MINUTE = 60_000_000
EVENT_SCHEMA = "order_id bigint, ordered bigint, raised boolean"
STATE_SCHEMA = ("orders array<bigint>, times array<bigint>, alerts array<boolean>, "
                "finished array<bigint>, ends array<bigint>")
# Up to 2**10 orders with neighbouring ids share one state.
BLOCK_BITS = 10
ALERTS = "overdue_alerts"


def _micros(moment: str | Column) -> Column:
    """Microseconds of a wall-clock time since 1970."""
    return (epoch_seconds(moment) * 1_000_000).cast("bigint")


def tick(spark: SparkSession, store: str, now: dt.datetime) -> None:
    """Tell the stream that it is at least ``now``."""
    clock, name = f"{store}/clock", f"{now:%Y%m%dT%H%M%S%f}"
    if not part_complete(spark, clock, name):
        write_part(spark.createDataFrame([(now,)], "now timestamp_ntz").coalesce(1), clock, name)


def _follow(minutes: int):
    """Keeps one block's state: its STAT orders, whether each has an alert, and the earliest exam end of every order."""
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders, times, alerts, finished, ends = state.get if state.exists else ([], [], [], [], [])
        alerted, ended = dict(zip(zip(orders, times), alerts)), dict(zip(finished, ends))
        if not state.hasTimedOut:
            for batch in batches:
                # Orders without an id have a block of their own.
                ids = [None] * len(batch) if pd.isna(key[0]) else batch["order_id"].tolist()
                for order_id, placed, moment in zip(ids, batch["placed"].tolist(), batch["moment"].tolist()):
                    if placed:
                        alerted.setdefault((order_id, moment), False)
                    else:
                        ended[order_id] = min(moment, ended.get(order_id, moment))
        now, events, deadlines = state.getCurrentWatermarkMs() * 1000, [], []
        for (order_id, ordered), alert in alerted.items():
            deadline = ordered + (minutes + 1) * MINUTE
            overdue = ended.get(order_id, deadline) >= deadline
            if overdue and not alert and now < deadline:
                deadlines.append(deadline)
            elif overdue != alert:
                events.append((order_id, ordered, overdue))
                alerted[order_id, ordered] = overdue
        state.update(([order_id for order_id, _ in alerted], [ordered for _, ordered in alerted], list(alerted.values()),
                      list(ended), list(ended.values())))
        if deadlines:
            state.setTimeoutTimestamp(max(min(deadlines), now + 1000) // 1000)
        if events:
            yield pd.DataFrame(events, columns=["order_id", "ordered", "raised"])

    return follow


def run_overdue_stream(spark: SparkSession, orders: str, exams: str, store: str, minutes: int = 60,
                       max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Stream both tables and store an alert for each STAT order without an exam finished within ``minutes``."""
    tick(spark, store, dt.datetime(1970, 1, 1))
    placed = (stream_source(spark, orders, "imaging_order", max_files).where((F.col("priority_") == STAT) & F.col("order_time").isNotNull())
              .select("order_id", F.lit(True).alias("placed"), _micros("order_time").alias("moment")))
    finished = (stream_source(spark, exams, "imaging_exam", max_files).where("exam_end_dttm is not null and order_id is not null")
                .select("order_id", F.lit(False).alias("placed"), _micros("exam_end_dttm").alias("moment")))
    ticks = (spark.readStream.schema("now timestamp_ntz").parquet(f"{store}/clock/part=*")
             .select(F.timestamp_micros(_micros("now")).alias("at")))
    rows = (placed.unionByName(finished).withColumn("timed", F.explode(F.array(F.lit(True), F.lit(False))))
            .select(F.shiftright("order_id", BLOCK_BITS).alias("block"), "order_id", "placed", "moment",
                    F.when(F.col("timed"), F.timestamp_micros("moment")).alias("at"))
            .unionByName(ticks, allowMissingColumns=True))
    # Rows with a time have done their work once the watermark has seen them.
    events = (rows.withWatermark("at", "0 seconds").where("at is null").groupBy("block")
              .applyInPandasWithState(_follow(minutes), EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))
    return run_stream(events, lambda batch, batch_id: write_part(batch, f"{store}/{ALERTS}", batch_id), store, ALERTS, once)


def read_overdue_orders(spark: SparkSession, store: str, minutes: int = 60) -> DataFrame:
    """Orders with an alert that still stands: ``order_id``, ``order_time`` and ``overdue_at``."""
    since = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    after = lambda micros: since + F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))
    return (read_parts(spark, f"{store}/{ALERTS}", EVENT_SCHEMA)
            .groupBy("order_id", "ordered").agg(F.max_by("raised", F.col("part").cast("bigint")).alias("raised")).where("raised")
            .select("order_id", after(F.col("ordered")).alias("order_time"),
                    after(F.col("ordered") + (minutes + 1) * MINUTE).alias("overdue_at")))
