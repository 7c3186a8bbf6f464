"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sampled_keys(rows: DataFrame, key: str, stratum: str, per_stratum: int) -> DataFrame:
    """At most ``per_stratum`` keys for each value of ``stratum``, evenly spread and repeatable.

    Keys fall into ``per_stratum`` hash buckets and each bucket keeps its smallest hash, so the
    choice is one partial aggregate and never gathers a stratum.
    """
    hashed = rows.select(F.col(stratum), F.xxhash64(F.col(key), F.lit(17)).alias("_hash"))
    return (hashed.groupBy(stratum, F.pmod(F.col("_hash"), F.lit(per_stratum)).alias("_bucket"))
            .agg(F.min("_hash").alias("_hash")).select("_hash"))


def rows_with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose key was chosen by :func:`sampled_keys`; the choice is small enough to broadcast."""
    chosen = F.broadcast(keys.alias("chosen"))
    return rows.join(chosen, F.xxhash64(rows[key], F.lit(17)) == F.col("chosen._hash"), "left_semi")


def text_groups(texts: list[str], characters: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts in groups of about so many characters, so that work on them needs little memory."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
