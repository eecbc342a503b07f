"""The corpus operators as queries over a folder of ``<table>.parquet`` tables.

Each function takes the session and the folder, reads the whole table that its
operator is meant for and returns a row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.llm import bpe, exact_dedup, language_id, licence_scan, line_dedup, near_dedup, packing, page_text, token_store, toxicity, vector_graph
from taxiflow.session import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, of which the one with the largest id stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share most of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), similar_percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train_language_model(docs.filter(~held_out).select("text", "lang"))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.packed_sequences(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a token store and read them back."""
    path = new_output_dir(spark, "token-store")
    token_store.write_token_store(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 2, path)
    return token_store.read_token_store(spark, path)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of its pages."""
    return line_dedup.without_boilerplate(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices found in every document."""
    return licence_scan.licences_found(_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return page_text.page_texts(_table(spark, folder, "pages"), page_text.train_block_model())


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Components of embeddings of one label that point the same way."""
    return vector_graph.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity_model(docs, _table(spark, folder, "labels").filter(~held_out))
    return (toxicity.toxicity_scores(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
