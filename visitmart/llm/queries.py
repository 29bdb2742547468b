"""Queries that run the training-data operators on a data directory with production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    length,
    lit,
    log,
    lower,
    lpad,
    sha2,
    xxhash64,
)

from visitmart.llm.embedding_dedup import find_near_duplicate_vectors
from visitmart.llm.language import identify_language, train_language_model
from visitmart.llm.mixing import Source, plan_mix
from visitmart.llm.packing import pack_documents
from visitmart.llm.quality import score_quality, train_quality_model
from visitmart.llm.search import top_inner_products
from visitmart.llm.sharding import assign_shards
from visitmart.llm.simhash import assign_simhash_groups
from visitmart.llm.substring_dedup import remove_repeated_passages
from visitmart.llm.words import normalize_whitespace, encode_utf8, word_count
from visitmart.sources.inputs import table_path

QUALITY_THRESHOLD = 0.3
MIX_LIMITS = {"budget_share": 1.5, "max_passes": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NUM_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 3, 1, 2 to the sources in round-robin order."""
    return dict(zip(sources, cycle((3, 1, 2))))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    weights = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches, duplicate group and keep flag at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a mix of 150% of the corpus (max two passes)."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(
        docs, array("source"), word_count("text"), rotating_weights, **MIX_LIMITS
    )
    quotas = broadcast(mix.quotas.withColumn("sources", array("source")))
    return mix.documents.join(quotas, "sources").select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and cleaned-text hash."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    digest = sha2(normalize_whitespace("text"), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming radius 2."""
    groups = assign_simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for every fiftieth vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack document chunks into 4096-token sequences, adding a token id checksum, ``ids_crc32``.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT, capacity=4096, by_word=True
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("token_ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards, clustered by length, language and source."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(encode_utf8("text")).cast("long") + 8).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    dimensions = [log("size"), "lang", "source"]
    assignments = assign_shards(
        metadata, "size", dimensions, shards=NUM_SHARDS, group="text_hash"
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
