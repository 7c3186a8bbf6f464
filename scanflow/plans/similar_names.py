"""Patient records that differ by a typing error.

Two records may differ in two places in all: characters of the name to insert, delete or replace, and digits of the birth date.
Text cut into one piece more than it has errors keeps a piece whole. So records are compared only if they share a piece of the
name and a piece of the birth date that some split of the errors must leave alone:

* two errors in the name: the birth date and a third of the name;
* one error in each: half of the birth date and half of the name;
* two errors in the birth date: the name and three of five groups of digits.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanflow.plans.patients import normalized_name
from scanflow.session import stored
from scanflow.sources.tables import ImagingTables

#: Most places in which two records may differ.
MOST_ERRORS = 2
DIGITS = 8
#: Digits of a birth date in groups that tell people apart about equally well. Two errors leave three groups alone.
DIGIT_GROUPS = ((1, 2, 7), (3,), (4,), (5, 6), (8,))


def _pieces(longer: bool) -> Column:
    """The pieces under which a record is looked for (``longer``) or found, as a constant list.

    The shorter name of a pair is cut evenly into ``errors + 1`` pieces. The longer one is searched for them where they can lie: at
    least one whole piece has at most as many errors before it as there are pieces before it, and likewise after it. Each
    error before a piece shifts it by one character at most.
    """
    pieces = []
    for errors, born_parts in ((2, [(1, 8)]), (1, [(1, 4), (5, 4)])):
        for shorter_by, number in product(range(errors + 1 if longer else 1), range(errors + 1)):
            shifts = [s for s in range(-number, number + 1) if abs(s - shorter_by) <= errors - number] if longer else [0]
            pieces += [(errors, shorter_by, number, shift, *part) for shift in shifts for part in born_parts]
    names = ("errors", "shorter_by", "number", "shift", "born_from", "born_length")
    return F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, piece)]) for piece in pieces])


def _keyed(identities: DataFrame, longer: bool) -> DataFrame:
    """Each name and birth date once per piece, with the piece's hash as ``key``."""
    length = F.length("name") - F.col("shorter_by")
    border = lambda number: F.floor(length * number / (F.col("errors") + 1)).cast("int")
    start, end = border(F.col("number")), border(F.col("number") + 1)
    return identities.select("name", "born", F.inline(_pieces(longer))).select(
        F.xxhash64("errors", "number", "born_from", length, F.substring("name", start + F.col("shift") + 1, end - start),
                   F.substring("born", F.col("born_from"), F.col("born_length"))).alias("key"), "name", "born")


def _keyed_by_name(identities: DataFrame) -> DataFrame:
    """Each name that several have, with each birth date, once per three groups of digits; ``key`` is the hash of name and digits."""
    kept = combinations(DIGIT_GROUPS, len(DIGIT_GROUPS) - MOST_ERRORS)
    keys = [F.xxhash64(F.lit(number), "name", *[F.substring("born", digit, 1) for group in groups for digit in group])
            for number, groups in enumerate(kept)]
    return identities.where("namesakes > 1").select(F.explode(F.array(*keys)).alias("key"), "name", "born")


def similar_patient_names(t: ImagingTables) -> DataFrame:
    """Pairs of patient ids whose closest rows differ in one or two places of name and birth date.

    Names are compared without regard to case and white space around or repeated within them. Rows without name or birth date
    are left out, and so are pairs with equal rows. Records of equal name and birth date are compared with others once.
    """
    records = stored(t.patient.where("pat_name is not null and dob is not null")
                     .select("pat_id", normalized_name("pat_name").alias("name"), F.date_format("dob", "yyyyMMdd").alias("born"))
                     .distinct())
    # A name has no more namesakes than there are days of birth.
    identities = (records.select("name", "born").distinct()
                  .withColumn("namesakes", F.count(F.lit(1)).over(Window.partitionBy("name"))))
    other = ("key", "other_name", "other_born")
    namesakes = _keyed_by_name(identities)
    # Spark doesn't know how many keys a record gets, and would send tables to all executors that are far larger than it thinks.
    candidates = (_keyed(identities, longer=False).join(_keyed(identities, longer=True).toDF(*other).hint("merge"), "key")
                  .unionByName(namesakes.join(namesakes.toDF(*other).hint("merge"), "key").where("name = other_name")))
    digits = sum((F.substring("born", n, 1) != F.substring("other_born", n, 1)).cast("int") for n in range(1, DIGITS + 1))
    in_order = (F.struct(F.length("name"), "name", "born") < F.struct(F.length("other_name"), "other_name", "other_born"))
    close = (candidates.where(in_order & (digits <= MOST_ERRORS))
             .withColumn("difference", F.levenshtein("name", "other_name") + digits)
             .where(F.col("difference") <= MOST_ERRORS).drop("key").distinct())

    others = records.toDF("other_pat_id", "other_name", "other_born")
    pairs = stored(close.join(records, ["name", "born"]).join(others, ["other_name", "other_born"])
                   .where("pat_id != other_pat_id")
                   .groupBy(F.least("pat_id", "other_pat_id").alias("pat_id"), F.greatest("pat_id", "other_pat_id").alias("other_pat_id"))
                   .agg(F.min("difference").alias("difference")))
    equal = (pairs.join(records, "pat_id").withColumnsRenamed({"name": "other_name", "born": "other_born"})
             .join(others, ["other_pat_id", "other_name", "other_born"], "left_semi").select("pat_id", "other_pat_id"))
    return pairs.join(equal, ["pat_id", "other_pat_id"], "left_anti").orderBy("pat_id", "other_pat_id")
