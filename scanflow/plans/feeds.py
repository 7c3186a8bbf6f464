"""Jobs over the exam update feed: latest state, point-in-time state, lateness, transitions.

The feed is redelivered at least once; copies share ``update_id`` and are
identical, so deduplicating on ``update_id`` is exact. The winning update
of an exam is the one with the latest ``event_time``, ties to the larger
``update_id``. It is found with one ``max`` over a struct ordered by those
two fields, an aggregate Spark computes partially on every partition, so an
exam with a huge number of updates never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.functions import ntz_literal, seconds_between
from scanflow.operators.ranking import previous_in_order, with_global_rank
from scanflow.sources.parts import part_complete, read_parts, write_part
from scanflow.sources.tables import ImagingTables

UPDATE_FIELDS = ("exam_status", "exam_start_dttm", "exam_end_dttm")
LATE_SECONDS = 3600
MERGED_SCHEMA = ("exam_id bigint, order_id bigint, proc_id int, department_id int, exam_start_dttm timestamp_ntz, "
                 "exam_end_dttm timestamp_ntz, exam_status string, last_update_id bigint")

CHANGE_SCHEMA = ("exam_id bigint, update_id bigint, exam_status string, exam_start_dttm timestamp_ntz, "
                 "exam_end_dttm timestamp_ntz, event_time timestamp_ntz")


def unique_updates(updates: DataFrame) -> DataFrame:
    """The feed with each redelivered update kept once."""
    return updates.dropDuplicates(["update_id"])


def latest_updates(updates: DataFrame) -> DataFrame:
    """Winning update per exam: columns exam_id, update_id, the new values, event_time."""
    best = F.max(F.struct("event_time", "update_id", *UPDATE_FIELDS)).alias("_w")
    return (updates.groupBy("exam_id").agg(best)
            .select("exam_id", "_w.update_id", *[f"_w.{c}" for c in UPDATE_FIELDS], "_w.event_time"))


def apply_updates(exams: DataFrame, winners: DataFrame) -> DataFrame:
    """Exam rows with the winning update's values, nulls included.

    A row without a winning update stays as it is, with the ``last_update_id`` it has, if any.
    """
    w = winners.select("exam_id", F.col("update_id").alias("_new_update_id"),
                       *[F.col(c).alias("_new_" + c) for c in UPDATE_FIELDS])
    if "last_update_id" not in exams.columns:
        exams = exams.withColumn("last_update_id", F.lit(None).cast("bigint"))
    joined = exams.join(w, "exam_id", "left")
    has = F.col("_new_update_id").isNotNull()
    return joined.select(
        "exam_id", "order_id", "proc_id", "department_id",
        *[F.when(has, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) for c in UPDATE_FIELDS],
        F.coalesce("_new_update_id", "last_update_id").alias("last_update_id")).select(
        "exam_id", "order_id", "proc_id", "department_id", "exam_start_dttm", "exam_end_dttm",
        "exam_status", "last_update_id")


def merge_exam_updates(t: ImagingTables) -> DataFrame:
    """The exam table with the latest change per exam upserted from the feed."""
    return apply_updates(t.exam.distinct(), latest_updates(t.exam_update))


def store_merged_exams(t: ImagingTables, store: str, feed: str = "feed", exams: str = "exams") -> DataFrame:
    """Merge the feed into the bundle's exams, store the result and quarantine updates for unknown exams.

    ``feed`` and ``exams`` name the present state of the two tables. Each delivery of the feed is kept as its latest
    change per exam, so a later merge still knows the changes of deliveries that are gone. A merge writes a
    whole new table and leaves earlier ones alone; if neither state is new, nothing is written.
    """
    changes, path, version = f"{store}/changes", f"{store}/imaging_exam", f"{exams}-{feed}"
    if not part_complete(t.spark, path, version):
        write_part(latest_updates(t.exam_update), changes, feed)
        write_part(unknown_exam_updates(t), f"{store}/quarantine", feed)
        winners = latest_updates(read_parts(t.spark, changes, CHANGE_SCHEMA))
        write_part(apply_updates(t.exam.distinct(), winners), path, version)
    return read_parts(t.spark, path, MERGED_SCHEMA).where(F.col("part") == version).drop("part")


def unknown_exam_updates(t: ImagingTables) -> DataFrame:
    """Feed rows naming an exam id that the exam table does not have."""
    known = t.exam.select("exam_id").distinct()
    return unique_updates(t.exam_update).join(known, "exam_id", "left_anti")


def exam_status_as_of(t: ImagingTables, as_of: str | dt.datetime = "2025-12-01 00:00:00") -> DataFrame:
    """Each exam's status as known at ``as_of``: updates that happened and arrived by then."""
    cutoff = ntz_literal(as_of)
    known = t.exam_update.where((F.col("event_time") <= cutoff) & (F.col("received_time") <= cutoff))
    merged = apply_updates(t.exam.distinct(), latest_updates(known))
    return merged.select("exam_id", "exam_status", "last_update_id")


def late_update_report(t: ImagingTables, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Counts, late counts and worst lateness per source system and event date."""
    feed = (unique_updates(t.exam_update)
            .withColumn("_late", seconds_between("event_time", "received_time")))
    return (feed.groupBy("source_system", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.count_if(F.col("_late") > late_seconds).alias("late_updates"),
                 F.max("_late").alias("max_lateness_seconds"))
            .orderBy("source_system", "event_date"))


def status_transition_counts(t: ImagingTables) -> DataFrame:
    """How often an exam's status moves from one value to another in the feed.

    Updates are ranked in (exam, event time, update id) order and each is
    joined to the one ranked just before it; the pair is a transition when
    both belong to the same exam. Null statuses are kept as values.
    """
    feed = unique_updates(t.exam_update).select("exam_id", "event_time", "update_id", "exam_status")
    ranked = with_global_rank(feed, ["exam_id", "event_time", "update_id"])
    pairs = previous_in_order(ranked, "exam_id", ["exam_status"])
    return (pairs.where("has_prev")
            .groupBy(F.col("prev_exam_status").alias("from_status"),
                     F.col("exam_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"))
            .orderBy(F.col("transitions").desc(), "from_status", "to_status"))


def exam_update_reconciliation(t: ImagingTables, window_hours: int = 24) -> DataFrame:
    """Exams whose stored status differs from their latest update, received long enough ago to be merged.

    An update is due when it arrived at least ``window_hours`` before the newest arrival of the whole feed.
    """
    fields = ("event_time", "update_id", "exam_status", "source_system", "received_time")
    latest = t.exam_update.groupBy("exam_id").agg(F.max(F.struct(*fields)).alias("u"))
    newest = t.exam_update.agg(F.max("received_time").alias("_newest"))
    due = latest.join(F.broadcast(newest), F.col("u.received_time")
                      <= F.col("_newest") - F.expr(f"INTERVAL {int(window_hours)} HOURS"))
    stored_status = t.exam.select("exam_id", F.col("exam_status").alias("stored_status")).distinct()
    return (stored_status.join(due, "exam_id")
            .where(~F.col("stored_status").eqNullSafe(F.col("u.exam_status")))
            .select("exam_id", "stored_status", "u.update_id", F.col("u.exam_status").alias("feed_status"),
                    "u.source_system", "u.received_time"))


def exam_history(t: ImagingTables) -> DataFrame:
    """Every state each exam has had, with the period in which it held.

    The stored state holds until the first update; each update holds until the exam's next one. Of updates
    with equal event times only the largest update id counts. Updates are ranked backwards in time over all
    exams at once, so an exam with very many updates is spread over tasks.
    """
    known = t.exam.select("exam_id").distinct()
    updates = (t.exam_update.groupBy("exam_id", "event_time")
               .agg(F.max(F.struct("update_id", *UPDATE_FIELDS)).alias("u"))
               .select("exam_id", "event_time", "u.*").join(known, "exam_id", "left_semi"))
    ranked = with_global_rank(updates, ["exam_id", F.col("event_time").desc()])
    changes = previous_in_order(ranked, "exam_id", ["event_time"]).select(
        "exam_id", "update_id", *UPDATE_FIELDS, F.col("event_time").alias("valid_from"),
        F.col("prev_event_time").alias("valid_to"))
    first = updates.groupBy("exam_id").agg(F.min("event_time").alias("valid_to"))
    initial = t.exam.distinct().join(first, "exam_id", "left").select(
        "exam_id", F.lit(None).cast("bigint").alias("update_id"), *UPDATE_FIELDS,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    return initial.unionByName(changes)
