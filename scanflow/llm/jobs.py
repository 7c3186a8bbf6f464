"""Corpus jobs over one dataset folder: each reads its whole table and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanflow.llm import bpe, extraction, jaccard, kd_tree, language, lines, mixing, pii, quality, vp_tree, warc
from scanflow.llm.common import fold, table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    net = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(table(spark, root, "documents"), path)


def similar_document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose four-word shingles overlap by 85 hundredths or more."""
    return jaccard.link_documents(table(spark, root, "documents"), words=4, percent=85)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in every document."""
    return pii.span_digests(pii.find_personal_data(table(spark, root, "documents")))


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the largest integer inner product for every fiftieth id."""
    return kd_tree.top_by_inner_product(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix_documents(table(spark, root, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """About the twenty nearest embeddings for every twentieth id."""
    return vp_tree.nearest_by_inner_product(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds; ``held_out`` marks the fifth."""
    docs, held_out = table(spark, root, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality.learn_quality(docs, table(spark, root, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extraction.extract_pages(table(spark, root, "pages"), extraction.train_extractor())


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every page as written to web archives and read back through their index."""
    return warc.archive_pages(table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses to others that hold them too, and a hash of what stays."""
    cleaned = lines.drop_repeated_lines(table(spark, root, "documents"), least_chars=20, least_docs=3)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
