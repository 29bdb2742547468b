"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. Run this module as a script to write the sequences.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, length, struct, when

from visitmart.llm.language import filter_by_language_score, train_language_model
from visitmart.llm.mixing import mix_documents
from visitmart.llm.packing import assemble_sequences
from visitmart.llm.queries import (
    MIX_LIMITS,
    pack_for_training,
    read_table,
    rotating_weights,
)
from visitmart.llm.simhash import drop_near_duplicates
from visitmart.llm.substring_dedup import remove_repeated_passages
from visitmart.llm.words import word_count
from visitmart.session import get_session
from visitmart.sources.files import Folder
from visitmart.sources.scratch import materialize, scratch_scope, replace_materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no single labelled language."""
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, including repeated rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of passages of 20 or more words, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Other rows, even null or empty ones, are unchanged.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns), window=20
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("rest.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return cleaned_df.where("n_removed = 0 OR n_removed < n_words").select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, meets its quota."""
    sources = array("source")
    size = word_count("text")
    return mix_documents(docs, sources, size, rotating_weights, **MIX_LIMITS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the packed training sequence pieces."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    Each result is released once the next is materialized, so at most two copies of the corpus exist.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Turn a folder's documents into padded training sequences, and write them as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token id that fills sequences"
    )
    args = parser.parse_args(arguments)
    spark = spark or get_session()
    # Fail fast: Spark also rejects an existing output path, but only after all stages have run.
    if Folder(spark, args.out).has("."):
        parser.error(f"{args.out} exists already")
    with scratch_scope():
        assemble_sequences(run(spark, args.data_dir), args.pad_id).write.parquet(
            args.out
        )


if __name__ == "__main__":
    main()
