"""Patient-level jobs: likely duplicate registrations, visits and repeat imaging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.functions import minutes_between
from scanflow.operators.components import connected_components, star_edges
from scanflow.operators.joins import exam_order_pairs
from scanflow.operators.sessions import gap_sessions
from scanflow.operators.timelines import latest_of_others
from scanflow.sources.tables import ImagingTables

VISIT_GAP_SECONDS = 4 * 3600
REPEAT_WINDOW_SECONDS = 30 * 86400


def normalized_name(c: str) -> F.Column:
    """Name compared for identity: trimmed, inner white space collapsed, case-folded."""
    return F.lower(F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), r"\s+", " "))


def duplicate_patient_clusters(t: ImagingTables) -> DataFrame:
    """Patient ids that are likely one person, linked transitively.

    Two ids link when any of their rows share a record number, or share a
    birth date and a normalized name. Links become star edges per shared
    value and clusters are connected components. One row per id in a
    cluster of two or more, with the cluster's smallest id and its size.
    """
    patients = t.patient.select("pat_id", "pat_mrn_id", "pat_name", "dob").distinct()
    by_mrn = star_edges(patients, "pat_id", F.col("pat_mrn_id"))
    name_dob = F.when(F.col("dob").isNotNull() & F.col("pat_name").isNotNull(),
                      F.struct(F.col("dob"), normalized_name("pat_name")))
    by_name = star_edges(patients, "pat_id", name_dob)
    components = connected_components(by_mrn.unionByName(by_name))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("pat_id"), F.col("component").alias("cluster_id"),
                    "cluster_size")
            .orderBy("cluster_id", "pat_id"))


def patient_visit_sessions(t: ImagingTables, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Each patient's orders grouped into visits split by gaps over ``gap_seconds``."""
    orders = t.order.where(F.col("order_time").isNotNull()).distinct()
    return (gap_sessions(orders, "pat_id", "order_time", gap_seconds)
            .select("pat_id", F.col("session_start").alias("visit_start"),
                    F.col("session_end").alias("visit_end"), F.col("rows").alias("orders"))
            .orderBy("pat_id", "visit_start"))


def repeat_imaging_within_30_days(t: ImagingTables,
                                  window_seconds: int = REPEAT_WINDOW_SECONDS) -> DataFrame:
    """Finished exams repeating a patient's procedure soon after an earlier exam ended.

    For each exam, the previous exam is the other exam of the same patient
    and performed procedure with the latest end at or before this start,
    ties to the larger exam id. Every exam puts its end and its start on
    the time line of its patient and procedure; the starts ask for the
    latest end of another exam.
    """
    pairs = exam_order_pairs(
        t.exam.where(F.col("exam_start_dttm").isNotNull() & F.col("exam_end_dttm").isNotNull()),
        t.order)
    moments = F.array(F.struct(F.col("exam_end_dttm").alias("at"), F.lit(False).alias("starts")),
                      F.struct(F.col("exam_start_dttm").alias("at"), F.lit(True).alias("starts")))
    events = pairs.select("exam_id", "pat_id", F.col("performed_proc_id").alias("proc_id"), F.inline(moments))
    found = latest_of_others(events, ["pat_id", "proc_id"], "at", "exam_id", "starts")
    within = F.col("latest.at") >= F.col("at") - F.expr(f"INTERVAL {int(window_seconds)} SECONDS")
    return (found.where(within)
            .select("exam_id", "pat_id", "proc_id", F.col("latest.who").alias("previous_exam_id"),
                    minutes_between("latest.at", "at").alias("gap_minutes"))
            .orderBy("pat_id", "proc_id", "exam_id"))


def merge_duplicate_patients(t: ImagingTables, store: str) -> DataFrame:
    """One row per real person, with their registrations and orders.

    Writes three tables under ``store``: ``person_of`` maps every patient id to its person, ``patient`` holds
    one record per person, and ``imaging_order`` names persons instead of registrations. Orders of unknown
    patients keep their id.
    """
    spark = t.spark
    clusters = duplicate_patient_clusters(t).select("pat_id", "cluster_id")
    (t.patient.select("pat_id").distinct().join(clusters, "pat_id", "left")
     .select("pat_id", F.coalesce("cluster_id", "pat_id").alias("person_id"))
     .write.mode("overwrite").parquet(f"{store}/person_of"))
    person_of = spark.read.schema("pat_id bigint, person_id bigint").parquet(f"{store}/person_of")

    details = ["pat_mrn_id", "pat_name", "dob", "sex"]
    (t.patient.join(person_of, "pat_id").groupBy(F.col("person_id").alias("pat_id"))
     .agg(*[F.min(c).alias(c) for c in details]).write.mode("overwrite").parquet(f"{store}/patient"))
    (t.order.join(person_of, "pat_id", "left").withColumn("pat_id", F.coalesce("person_id", "pat_id"))
     .select(t.order.columns).write.mode("overwrite").parquet(f"{store}/imaging_order"))

    registrations = person_of.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations"))
    orders = (spark.read.schema(t.order.schema).parquet(f"{store}/imaging_order")
              .groupBy(F.col("pat_id").alias("person_id")).agg(F.count_distinct("order_id").alias("orders")))
    persons = spark.read.schema(t.patient.schema).parquet(f"{store}/patient").withColumnRenamed("pat_id", "person_id")
    return (persons.join(registrations, "person_id").join(orders, "person_id", "left")
            .select("person_id", "registrations", F.coalesce("orders", F.lit(0)).alias("orders"), *details))
