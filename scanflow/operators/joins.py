"""Joins between the imaging facts, and joins on keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exam_order_pairs(exams: DataFrame, orders: DataFrame, on_exam_id: bool = False) -> DataFrame:
    """Pair distinct exam rows with distinct order rows.

    By default an exam pairs with every order row of equal ``order_id``; with
    ``on_exam_id`` the exam's ``exam_id`` is matched to ``order_id`` instead.
    Rows without a key pair with nothing and are left out first. Each side is shuffled once, on the
    key, which serves both the removal of repeated rows and the join. The two procedure columns
    are renamed ``performed_proc_id`` (the exam's) and ``ordered_proc_id``.
    """
    key = "exam_id" if on_exam_id else "order_id"
    e = (exams.where(F.col(key).isNotNull()).repartition(key).distinct()
         .withColumnRenamed("proc_id", "performed_proc_id"))
    o = (orders.where(F.col("order_id").isNotNull()).repartition("order_id").distinct()
         .withColumnRenamed("proc_id", "ordered_proc_id")
         .withColumnRenamed("order_id", "o_order_id"))
    return e.join(o, e[key] == o["o_order_id"], "inner").drop("o_order_id")


def dealt(rows: DataFrame, *by: str) -> DataFrame:
    """Shuffle rows by columns ``by`` into as many partitions as ``spark.sql.shuffle.partitions`` says.

    Removing repeated rows from a fact table straight away would hold a whole file split in memory, since nearly all its rows
    differ. After this shuffle a task holds one partition. The number is given because Spark merges the partitions of other shuffles.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def join_spread(rows: DataFrame, table: DataFrame, key: str, held: str, by: str, total: int,
                how: str = "inner", merge: bool = False) -> DataFrame:
    """Join ``table``, which has one row per ``key``, to ``rows`` without gathering a frequent key in one task.

    ``held`` is the column of ``table`` that says how many of the ``total`` rows hold its key. A key that holds over a
    thousandth of them is copied, and its rows are dealt over the copies by a hash of column ``by``. There are at most
    about a thousand such keys, whatever the size of the data, so their list is safe to broadcast. With ``merge`` the table itself is never broadcast, however
    small it looks to Spark; ask for this if it grows with the data and compresses well, as ids do.
    """
    most = max(1, total // 1000)
    copies = F.ceil(F.col(held) / most)
    crowded = table.where(F.col(held) > most).select(key, copies.alias("_copies"))
    dealt = rows.join(F.broadcast(crowded), key, "left").withColumn(
        "_copy", F.pmod(F.xxhash64(by), F.coalesce("_copies", F.lit(1)))).drop("_copies")
    copied = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop(held)
    return dealt.join(copied.hint("merge") if merge else copied, [key, "_copy"], how).drop("_copy")
