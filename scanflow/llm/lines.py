"""Removal of lines that many documents repeat, such as notices, menus and licence headers.

Lines are exploded, hashed and counted by document; a line held by enough documents stays only in one of
them. Only Spark SQL functions are used. Lines are told apart by 64-bit hashes of their keys.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanflow.operators.joins import join_spread
from scanflow.session import stored

_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, and A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), ascii_uppercase, ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Every document without the lines that it shares with others: ``doc_id``, ``text``, ``n_lines``, ``n_dropped``.

    A line whose key has at least ``least_chars`` code points and stands in at least ``least_docs`` documents is
    dropped from all of them but the one with the largest ``doc_id``, which keeps all its copies. The other lines
    stay as they are, in order. ``n_lines`` counts lines before the removal. A null or empty text is one empty line.

    Rows that repeat a ``doc_id`` count as one document, and each gets a row. Rows without ``doc_id`` are neither
    counted nor changed. Other columns are not read.
    """
    version = F.xxhash64("text").alias("version")
    held = stored(docs.where("doc_id is not null")
                  .select("doc_id", version, F.posexplode(_lines(F.col("text"))).alias("place", "line"))
                  .select("doc_id", "version", "place", line_key(F.col("line")).alias("line"))
                  .where(F.char_length("line") >= least_chars).withColumn("line", F.xxhash64("line")))
    # Counting per line and document first deals a very common line over many tasks.
    repeated = stored(held.groupBy("line", "doc_id").agg(F.count("*").alias("held"))
                      .groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"),
                                           F.sum("held").alias("held"))
                      .where(F.col("docs") >= least_docs).drop("docs"))
    dropped = (join_spread(held, repeated, "line", "held", by="doc_id", total=held.count())
               .where("doc_id != keeper").groupBy("doc_id", "version")
               .agg(F.array_sort(F.collect_set("place")).alias("dropped")))
    # What stays are the stretches between dropped places; cutting them out takes time in proportion to the lines.
    whole = (docs.select("doc_id", "text", version).join(dropped, ["doc_id", "version"], "left")
             .withColumn("lines", _lines(F.col("text")))
             .withColumn("cuts", F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines")))))
    kept = F.expr("array_join(flatten(transform(sequence(0, size(cuts) - 2), "
                  "i -> slice(lines, cuts[i] + 2, cuts[i + 1] - cuts[i] - 1))), '\n')")
    return whole.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
