"""Exact consecutive ranks over a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. To
rank rows exactly at scale instead:

1. sort globally (a range-partitioned shuffle; Spark samples the sort keys
   so even a hot key value is spread over several partitions when the
   remaining sort keys differ);
2. tag each row with its partition and a within-partition id, and write the
   result to the checkpoint folder so both later uses see the same rows;
3. count rows per partition (one row per partition), turn the counts into
   offsets with a window over that small table, and broadcast it back.

A row's rank is its partition offset plus its position in the partition.
The broadcast side has one row per partition, a bound fixed by the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanflow.session import checkpoint_dir


def with_global_rank(df: DataFrame, order: list[str | Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based consecutive ``rank_col`` in the order ``order``.

    Rows equal in every ordering column get distinct ranks in an arbitrary
    but fixed order. Also adds ``total_rows`` (the number of rows).
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                        F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .withColumn("total_rows", F.sum("_size").over(Window.partitionBy()))
               .select("_part", "_offset", "_first", "total_rows"))
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(rank_col, F.col("_offset") + F.col("_mono") - F.col("_first") + 1)
            .drop("_part", "_mono", "_offset", "_first"))


def previous_in_order(ranked: DataFrame, key: str, columns: list[str], rank_col: str = "rank",
                      prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``columns`` when it has the same ``key``.

    An equi-join on ``rank = previous rank + 1``: the join key is unique on
    both sides, so no key can be skewed. Rows that start their key get nulls.
    """
    prev = ranked.select((F.col(rank_col) + 1).alias("_next_rank"),
                         F.col(key).alias("_prev_key"),
                         *[F.col(c).alias(prefix + c) for c in columns])
    joined = ranked.join(prev, ranked[rank_col] == prev["_next_rank"], "left")
    same = F.col("_prev_key").isNotNull() & F.col("_prev_key").eqNullSafe(F.col(key))
    return joined.select(*[ranked[c] for c in ranked.columns], same.alias("has_prev"),
                         *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in columns])
