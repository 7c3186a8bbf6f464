"""Stored tables made of parts, each written whole by one load or one batch of a stream.

A load that runs again replaces its own part and nothing else, so a stop at any moment is mended by
running it again: no row is stored twice, and no other rows are ever at risk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def part_complete(spark: SparkSession, path: str, part: str | int) -> bool:
    """Whether the write of a part ran to its end."""
    return path_exists(spark, f"{path}/part={part}/_SUCCESS")


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder ``{path}/version=N`` for the next version of what is stored at ``path``.

    Earlier versions stay as they are, so a stop while writing loses nothing, and results that read them remain valid.
    Delete old versions once nobody reads them.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []
    numbers = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return f"{path}/version={max(numbers, default=0) + 1}"


def write_part(rows: DataFrame, path: str, part: str | int) -> None:
    """Store ``rows`` as one part of the table at ``path``, in place of that part's earlier rows."""
    rows.write.mode("overwrite").parquet(f"{path}/part={part}")


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the table at ``path`` and the name of their ``part``; none before the first write."""
    schema = f"{schema}, part string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
