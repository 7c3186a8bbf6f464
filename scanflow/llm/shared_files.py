"""Small files that every executor needs, handed out through the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from scanflow.session import checkpoint_dir


def share_file(spark: SparkSession, data: bytes, label: str) -> str:
    """Write ``data`` under the checkpoint folder and give it to all executors.

    Returns the name to pass to ``SparkFiles.get`` inside tasks. Executors that join later, for
    instance in place of lost ones, fetch the file as well.
    """
    name = f"{label}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(checkpoint_dir(spark), name)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return name
