"""Mixing documents of several sources to target weights along a training run.

Every source gets a share of the run's words. Its weight moves in a line from ``start`` to ``end``
over the run; the integral of that line is the source's cumulative demand. A document enters where the
demand reaches the words of the documents before it, and the mix is all documents in that order.
Only Spark SQL functions are used, and no window spans a whole source's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanflow.llm.common import WORD_PATTERN
from scanflow.session import checkpoint_dir

_BUCKET_BITS = 12


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of each whole text (null: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that each source gives: ``source``, ``source_no``, ``weight``, ``source_size``, ``target``.

    Sources in order of their names, null last, take the ``weights`` in turn and split ``share`` times
    all words by them. No source gives over ``most`` times its own words; what it can't give is split
    among the others. Filling them in order of limit over weight finds that split in one pass.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (sources.withColumn("source_no", number)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  ((F.col("source_no") - 1) % len(weights) + 1).cast("int")).cast("double"))
               .withColumn("_limit", F.col("source_size") * F.lit(float(most))))
    full = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("_limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    prior = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = ((F.sum("source_size").over(full) * F.lit(float(share)) - prior("_limit"))
             / (F.sum("weight").over(full) - prior("weight")))
    sources = sources.withColumn("_level", level).withColumn("_open", F.col("_limit") > F.col("_level") * F.col("weight"))
    common = F.min_by(F.when(F.col("_open"), F.col("_level")),
                      F.when(F.col("_open"), F.struct(F.col("_limit") / F.col("weight"), "source_no"))).over(full)
    return (sources.withColumn("target", F.least("_limit", F.coalesce(common * F.col("weight"), "_limit")))
            .select("source", "source_no", "weight", "source_size", "target"))


def _when_reached(part: Column, start: Column, end: Column) -> Column:
    """Moment of the run, 0 to 1, by which a source has given a ``part`` of its words."""
    slope = end - start
    curved = (F.sqrt(start * start + slope * (start + end) * part) - start) / slope
    return F.when(F.abs(slope) < 1e-9, part).otherwise(curved)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                  start_weight: float = 1.0) -> DataFrame:
    """Plan the mix of all documents, one row each, in training order.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words the mix takes, repeats
    counted), and per pass over the source ``taken_1``, ``taken_2`` and ``position_1``, ``position_2`` (0 to 1, null
    if the pass takes nothing). A source's documents are read in an order that a hash picks, again from
    the start when used up, until its target is met to the word; the last one may be taken in part.
    Weights start at ``start_weight`` and end at the source's own. ``most`` is at most 2. Documents
    without words are taken with 0 words; they and others not taken come last.
    """
    checkpoint_dir(docs.sparkSession)
    order = F.xxhash64("doc_id", F.lit(42))
    sizes = (word_counts(docs).withColumn("_order", order)
             .withColumn("_bucket", F.shiftrightunsigned("_order", 64 - _BUCKET_BITS)).checkpoint())
    sources = source_targets(sizes, weights, share, most).checkpoint()

    buckets = sizes.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_earlier", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
    buckets = (buckets.join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
               .select(F.col("source").alias("_s"), F.col("_bucket").alias("_b"), "_earlier", "source_size", "target", "weight"))
    within = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(buckets, (F.col("_bucket") == F.col("_b")) & F.col("source").eqNullSafe(F.col("_s")))
              .withColumn("_at", F.col("_earlier") + F.col("_within")))
    demand = F.round("target").cast("long")
    for number, at in ((1, F.col("_at")), (2, F.col("_at") + F.col("source_size"))):
        taken = F.greatest(F.lit(0), F.least("size", demand - at))
        placed = placed.withColumn(f"taken_{number}", taken).withColumn(f"position_{number}", F.when(
            taken > 0, _when_reached(at / demand, F.lit(start_weight), F.col("weight"))))
    return (placed.withColumn("taken", F.col("taken_1") + F.col("taken_2"))
            .orderBy(F.coalesce("position_1", F.lit(2.0)), "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "taken_1", "taken_2", "position_1", "position_2"))
