"""Prepare a document corpus for training: from raw documents to tokens, in five stages.

Each stage takes all documents that the one before kept and returns documents again, with the columns of the
input; the last returns tokens. Every stage's result is written as Parquet and read back, which cuts the
plan and lets a stopped run be looked into.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.llm import bpe, jaccard, language, mixing, pii
from scanflow.session import checkpoint_dir, stored

#: Least mean probability of the predicted language for a document to stay.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter or in no recognisable language; keep all columns.

    If no document is labelled, no language can be learned, and every document with a letter stays.
    """
    net = language.learn_languages(docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(net)("text")["score"] >= LEAST_SCORE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    A ``doc_id`` that several rows repeat keeps one of them. Rows without ``doc_id`` are left out.
    """
    ids = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(docs.join(ids, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
    if repeated.isEmpty():
        docs = docs.where("doc_id is not null")
    else:
        docs = stored(docs.where("doc_id is not null").join(repeated.select("doc_id"), "doc_id", "left_anti")
                      .select(docs.columns).unionByName(repeated))
    classes = jaccard.link_documents(docs, words=5, percent=80)
    repeats = classes.where("doc_id != component_id").select("doc_id")
    # Repeats grow with the corpus, so they are not to be broadcast.
    return docs.join(repeats.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count characters anew."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pii.redact(docs).withColumn("n_chars", length).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them.

    A document that a pass over its source takes only in part stays whole if that part is at least half.
    """
    plan = mixing.mix_documents(docs)
    passes = F.array(*[F.when(2 * F.col(f"taken_{n}") >= F.col("size"), F.col(f"position_{n}")) for n in (1, 2)])
    placed = plan.select("doc_id", F.explode(F.array_compact(passes)).alias("position"))
    return (docs.select("doc_id", F.struct("*").alias("row")).join(placed, "doc_id").orderBy("position", "doc_id")
            .select("row.*"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their count and check sums."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
