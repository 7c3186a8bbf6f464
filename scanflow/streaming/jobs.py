"""Streaming jobs: daily volume, latest exam state, STAT SLA alerts, export ingest.

Spark keeps the running state (rows counted, latest update per exam) in its state store and restores it
after a stop. Every micro-batch writes only what it changed, as one part of a stored table, and a batch
that runs again after a failure replaces its own part. Readers take the newest value of each key. Work
per batch thus follows the batch, not the history, and no stored row is ever rewritten in place.

Progress lies beside the stored tables: both must live on the cluster's shared storage and go together. New rows arrive
in new files; a file that is rewritten in place is not read again.
Rows may arrive however late, so state is kept for good; use the RocksDB state store, as
``build_session`` does, to hold it on disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanflow.functions import to_end
from scanflow.session import stored
from scanflow.sources.exam_export import EXAM_COLUMNS, split_lines, tag_exam_lines
from scanflow.sources.parts import read_parts, write_part
from scanflow.sources.tables import SCHEMAS

STAT = "STAT"
STATE_FIELDS = ("update_id", "exam_status", "exam_start_dttm", "exam_end_dttm")

DAILY_SCHEMA = "ct_exam_date date, total_exams bigint"
STATE_SCHEMA = ("exam_id bigint, update_id bigint, exam_status string, exam_start_dttm timestamp_ntz, "
                "exam_end_dttm timestamp_ntz, event_time timestamp_ntz")
ALERT_SCHEMA = "exam_id bigint, update_id bigint, to_end bigint"
INGEST_SCHEMA = ("file_name string, line_no int, exam_id bigint, order_id bigint, proc_id int, department_id int, "
                 "exam_start_dttm timestamp_ntz, exam_end_dttm timestamp_ntz, exam_status string")


def stream_source(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one Parquet file.

    A single file is matched with a one-character glob class, because the
    file source needs a pattern or a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_stream(stream: DataFrame, apply, store: str, name: str, once: bool, mode: str = "append") -> StreamingQuery:
    """Start a stream whose progress lies at ``{store}/_progress/{name}``; with ``once`` wait for its end."""
    writer = (stream.writeStream.foreachBatch(apply).outputMode(mode)
              .option("checkpointLocation", f"{store.rstrip('/')}/_progress/{name}"))
    if not once:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- daily volume

def run_daily_volume_stream(spark: SparkSession, source: str, store: str, max_files: int | None = None,
                            once: bool = True) -> StreamingQuery:
    """Stream exam rows from ``source`` and store each day's count of distinct finished exams as it changes."""
    counts = (stream_source(spark, source, "imaging_exam", max_files)
              .where(F.col("exam_end_dttm").isNotNull()).select(*EXAM_COLUMNS).dropDuplicates()
              .groupBy(F.to_date("exam_end_dttm").alias("ct_exam_date"))
              .agg(F.count(F.lit(1)).alias("total_exams")))
    return run_stream(counts, lambda batch, batch_id: write_part(batch, f"{store}/daily_volume", batch_id),
                store, "daily_volume", once, mode="update")


def read_stream_daily_volume(spark: SparkSession, store: str) -> DataFrame:
    """The daily volume so far. Counts only grow, so a day's largest count is its newest."""
    return (read_parts(spark, f"{store}/daily_volume", DAILY_SCHEMA)
            .groupBy("ct_exam_date").agg(F.max("total_exams").alias("total_exams")))


# ---------------------------------------------------------------- latest exam state

def _latest(updates: DataFrame) -> DataFrame:
    """The update with the latest event time per exam, ties to the larger update id."""
    return (updates.groupBy("exam_id").agg(F.max(F.struct("event_time", *STATE_FIELDS)).alias("s"))
            .select("exam_id", *[f"s.{c}" for c in STATE_FIELDS], "s.event_time"))


def run_exam_update_stream(spark: SparkSession, source: str, store: str, max_files: int | None = None,
                           once: bool = True) -> StreamingQuery:
    """Stream the update feed from ``source`` and store each exam's latest state as it changes."""
    latest = _latest(stream_source(spark, source, "exam_update", max_files))
    return run_stream(latest, lambda batch, batch_id: write_part(batch, f"{store}/exam_state", batch_id),
                store, "exam_state", once, mode="update")


def read_exam_state(spark: SparkSession, store: str) -> DataFrame:
    """Each exam's latest state so far."""
    return _latest(read_parts(spark, f"{store}/exam_state", STATE_SCHEMA))


# ---------------------------------------------------------------- STAT SLA alerts

def run_stat_alert_stream(spark: SparkSession, source: str, exams: DataFrame, orders: DataFrame,
                          store: str, minutes: int = 60, max_files: int | None = None,
                          once: bool = True) -> StreamingQuery:
    """Stream the update feed and raise one alert per STAT exam that took longer than ``minutes``.

    Exams and orders are joined once, when the stream starts; batches read only the STAT pairs. An alert
    stays as first raised: the feed arrives in the order of its received times.
    """
    alerts = f"{store}/stat_sla_alerts"
    stat_exams = stored(exams.select("exam_id", "order_id")
                        .join(orders.where(F.col("priority_") == STAT).select("order_id", "order_time"), "order_id")
                        .select("exam_id", "order_time").distinct())

    def apply(batch: DataFrame, batch_id: int) -> None:
        breaches = (batch.join(stat_exams, "exam_id")
                    .withColumn("to_end", to_end("order_time", "exam_end_dttm")).where(F.col("to_end") > minutes))
        first = (breaches.groupBy("exam_id")
                 .agg(F.min(F.struct("received_time", "update_id", "to_end")).alias("s"))
                 .select("exam_id", "s.update_id", "s.to_end"))
        # A batch that runs again must not see the alerts of its own first attempt.
        raised = read_parts(batch.sparkSession, alerts, ALERT_SCHEMA).where(F.col("part").cast("bigint") < batch_id)
        write_part(stored(first.join(raised, "exam_id", "left_anti")), alerts, batch_id)

    completed = (stream_source(spark, source, "exam_update", max_files)
                 .where((F.col("exam_status") == "COMPLETED") & F.col("exam_end_dttm").isNotNull()))
    return run_stream(completed, apply, store, "stat_sla_alerts", once)


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts raised so far."""
    return read_parts(spark, f"{store}/stat_sla_alerts", ALERT_SCHEMA).drop("part")


# ---------------------------------------------------------------- export ingest

def run_export_ingest_stream(spark: SparkSession, source: str, store: str, max_files: int | None = None,
                             once: bool = True) -> StreamingQuery:
    """Stream export lines as files land; store typed rows, and bad lines and rejected files aside.

    Each file must arrive whole. A file whose name was ingested before is left out.
    """
    files = f"{store}/ingested_files"

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = read_parts(batch.sparkSession, files, "file_name string").where(F.col("part").cast("bigint") < batch_id)
        lines = batch.dropDuplicates(["file_name", "line_no"]).join(done, "file_name", "left_anti")
        tagged = stored(tag_exam_lines(lines))
        parsed = split_lines(tagged)
        write_part(parsed.exams, f"{store}/exam_increment", batch_id)
        write_part(parsed.bad_lines, f"{store}/quarantine/lines", batch_id)
        write_part(parsed.rejected_files, f"{store}/quarantine/files", batch_id)
        write_part(tagged.select("file_name").distinct(), files, batch_id)

    return run_stream(stream_source(spark, source, "exam_csv_lines", max_files), apply, store, "export_ingest", once)


def read_ingested_exams(spark: SparkSession, store: str) -> DataFrame:
    """All typed exam rows ingested so far."""
    return read_parts(spark, f"{store}/exam_increment", INGEST_SCHEMA).drop("part")


def source_path(root: str, table: str) -> str:
    """Where a table of a dataset folder lands: ``{root}/{table}.parquet``."""
    return os.path.join(root, f"{table}.parquet")
