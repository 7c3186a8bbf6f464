"""Gap-based sessions (visits) per key, exact and without per-key windows over rows.

A session is a maximal run of times in which each is at most ``gap`` after
the one before. Cut the time line into buckets of width ``gap``:

* two times in one bucket are less than ``gap`` apart, so a bucket never
  splits a session and only its earliest time can start one;
* times two or more buckets apart are more than ``gap`` apart.

So sessions are runs of consecutive non-empty buckets, each joined to the
previous when its earliest time is within ``gap`` of that bucket's latest.
Rows collapse to one (min, max, count) per key and bucket in a partial
aggregate, and the only window runs over buckets, whose number per key is
bounded by the time span over ``gap``, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanflow.functions import epoch_seconds


def gap_sessions(rows: DataFrame, key: str, time: str, gap_seconds: int) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``rows``."""
    bucket = F.floor(epoch_seconds(time) / F.lit(gap_seconds)).cast("bigint")
    buckets = (rows.where(F.col(time).isNotNull())
               .groupBy(key, bucket.alias("_b"))
               .agg(F.min(time).alias("_first"), F.max(time).alias("_last"),
                    F.count(F.lit(1)).alias("_rows")))
    w = Window.partitionBy(key).orderBy("_b")
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    starts = (F.lag("_b").over(w).isNull() | (F.lag("_b").over(w) != F.col("_b") - 1)
              | (F.col("_first") > F.lag("_last").over(w) + gap))
    numbered = (buckets.withColumn("_new", starts.cast("int"))
                .withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(key, "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_rows").alias("rows"))
            .drop("_session"))
