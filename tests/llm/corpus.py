"""Small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.made_up import create_df
from visitmart.llm.batches import rows_to_table
from visitmart.sources.inputs import table_path
from visitmart.sources.scratch import materialize

SYLLABLES = {
    "ka": ["ka", "ki", "to", "na", "shi", "ru", "mo", "ya"],
    "sch": ["sch", "ung", "ei", "ber", "öl", "pf", "lich", "ge"],
    "eau": ["eau", "é", "oi", "que", "ment", "elle", "ç", "vi"],
}

# Internal and output column names of the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "key",
    "part",
    "node",
    "shard",
    "draw",
    "n_words",
    "fingerprint",
    "sources",
    "rest",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def with_conflicting_columns(df: DataFrame, num_partitions: int = 3) -> DataFrame:
    return materialize(
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))).repartition(
            num_partitions
        )
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_df(
        spark, "doc_id bigint, text string, lang string, source string", padded_rows
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("long")), num_partitions
    )


def create_embeddings_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return with_conflicting_columns(spark.createDataFrame(rows_to_table(rows, schema)))


def run_sql(sql: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


PASSAGE = generate_text(1000, 60)
LONG_TEXT = generate_text(1001, 40_000, "sch")

EDGE_CASE_ROWS = [
    *(
        (n, generate_text(n, 30 + 7 * n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 12)
    ),
    (100, None, None, None),
    (101, "", "ka", None),
    (102, " \t\n\x0b\x0c\r ", "ka", "s0"),
    (103, "12 + 34 = 46 !", None, "s0"),
    (104, "Kaki", "ka", "s1"),
    (105, "KAKI  É to na \x00 😀", "ka", "s1"),
    (106, LONG_TEXT, "sch", "s2"),
    (107, LONG_TEXT + " " + generate_text(1002, 25, "sch"), "sch", "s2"),
    (108, "na " * 70, "ka", None),
    (
        109,
        f"{generate_text(1003, 40)}\n\n{PASSAGE} {generate_text(1004, 40)}",
        "ka",
        "s3",
    ),
    (-5, f"{PASSAGE}\t{generate_text(1005, 90)}", "ka", "s3"),
    (110, generate_text(1006, 50), "ka", "s0"),
    (110, generate_text(1006, 50), "ka", "s0"),
    (None, generate_text(1007, 45), "ka", "s1"),
    *((200 + n, generate_text(1008, 35, "eau"), "eau", "s0") for n in range(25)),
]
