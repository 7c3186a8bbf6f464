"""How many different patients were ordered for in any period, from stored daily summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanflow.session import stored
from scanflow.sources.parts import path_exists
from scanflow.sources.tables import ImagingTables

#: Size of a day's sketch as a power of two. The counts it gives are off by less than one percent, as a rule.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "orders bigint, patients binary, state bigint, day date"


def store_daily_patients(t: ImagingTables, store: str) -> DataFrame:
    """Keep one summary per calendar day: its orders and a mergeable sketch of its patients.

    Only days whose orders differ from what their summary was made of are written, each as a partition of its own.
    """
    orders = t.order.where("order_time is not null").select(F.to_date("order_time").alias("day"), "pat_id", F.struct("*").alias("row"))
    state = F.sum(F.xxhash64("row").cast("decimal(38,0)") % 2**31).cast("bigint")
    states = orders.groupBy("day").agg(state.alias("state"))
    if path_exists(t.spark, store):
        known = read_daily_patients(t.spark, store).select("day", "state")
        changed = stored(states.join(known, ["day", "state"], "left_anti").select("day"))
        if changed.isEmpty():
            return read_daily_patients(t.spark, store)
        orders = orders.join(changed, "day", "left_semi")
    (orders.groupBy("day").agg(F.count("*").alias("orders"), F.hll_sketch_agg("pat_id", SKETCH_BITS).alias("patients"),
                               state.alias("state"))
     .select("orders", "patients", "state", "day").repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store))
    return read_daily_patients(t.spark, store)


def read_daily_patients(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries: ``day``, ``orders``, the sketch ``patients``, and the ``state`` of the orders behind them."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(store)


def patients_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Orders, and about how many different patients they were for, from day ``first`` to day ``last``."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                    F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("patients")), F.lit(0)).alias("patients"))


def patients_by_period(summaries: DataFrame) -> DataFrame:
    """The same for every period from one month with orders to another, from the summaries alone."""
    months = stored(summaries.groupBy(F.trunc("day", "month").alias("month"))
                    .agg(F.sum("orders").alias("orders"), F.hll_union_agg("patients").alias("patients")))
    known = months.agg(F.array_sort(F.collect_list("month"))).first()[0]
    listed = F.array(*[F.lit(month) for month in known]) if known else F.array().cast("array<date>")
    # A month belongs to every period that begins no later; running totals give the periods' ends.
    begun = months.withColumn("from_month", F.explode(F.filter(listed, lambda start: start <= F.col("month"))))
    upto = Window.partitionBy("from_month").orderBy("month")
    return begun.select("from_month", F.col("month").alias("to_month"), F.sum("orders").over(upto).alias("orders"),
                        F.hll_sketch_estimate(F.hll_union_agg("patients").over(upto)).alias("patients"))
