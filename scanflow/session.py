"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on. Wall-clock timestamps are stored without a
# zone; UTC keeps any zone-aware conversion the identity.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams keep their state for good; RocksDB holds it on disk instead of in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "scanflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the SparkContext). Only when neither is set, which happens in
    local runs and tests, a fresh local folder is created and used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="scanflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    Like a checkpoint this cuts the plan, but Spark also learns the real size of the rows. A
    checkpoint carries the size estimate of its whole history, which loops let grow without end.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def text_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Within this block, jobs hand rows to Python in batches of about ``size``.

    An executor holds each batch several times, outside its heap and in its Python workers, which keep much of that memory
    for later tasks. Spark's own limit of 10,000 rows is made for numbers; so many whole texts take hundreds of megabytes.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def store_root(spark: SparkSession, dataset_root: str) -> str:
    """Folder where jobs keep their stored tables for one source dataset.

    It lies in the session's warehouse. Unless that is set, Spark puts it into the submitting process's working directory,
    which executors elsewhere may not see; on a cluster the folder then lies beside the checkpoints, which all processes share.
    Its name holds the last part of the dataset's path and a hash of the whole path, so datasets never mix, and a dataset
    that new files reach keeps its stores.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = warehouse.removeprefix("file:") == os.path.join(os.getcwd(), "spark-warehouse")
    if unset and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # Each session's checkpoints have a folder of their own within the one that was set.
        warehouse = os.path.dirname(checkpoint_dir(spark).rstrip("/"))
    path = os.path.normpath(dataset_root)
    return f"{warehouse}/scanflow/{os.path.basename(path) or 'data'}-{sha256(path.encode()).hexdigest()[:16]}"


def delivery_name(spark: SparkSession, path: str) -> str:
    """A name for the rows that a table's files hold now: a hash of the files' names, sizes and times.

    Loads store their rows under it. The same files loaded again replace their own rows; other files add to them.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return f"{(files.agg(F.bit_xor('file')).first()[0] or 0) & (2**64 - 1):016x}"
