"""Read incoming files as a stream and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from visitmart.operators.skew import salted_join
from visitmart.schema import FEED_COLUMNS
from visitmart.sources.scratch import materialize, scratch_scope
from visitmart.sources.warehouse import LoadId, Warehouse

DELIVERY_SCHEMA = (
    "".join(f"{name} string, " for name in FEED_COLUMNS) + "received_at timestamp_ntz"
)

# Process a backlog in batches of about this size to limit reprocessing after a failure.
BATCH_BYTES = 32 * 2**30


def read_delivery_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from a Parquet file or from a directory that receives new files."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # The file source requires a plain path to be a directory, but a glob can also match a file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    batch_handler: Callable[[DataFrame, LoadId], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and the ``LoadId`` to commit to ``table``.

    Spark replays the last batch after a failure; its load is skipped if already committed.
    Checkpoints are stored in the warehouse, so a restarted query resumes where it stopped.
    ``every`` sets a processing-time trigger, such as ``"1 minute"``. Without it, the query
    processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = LoadId("_stream", batch_id)
        if warehouse.has_applied(table, load):
            # Spark commits the state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            batch_handler(batch_df, load)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{table}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def filter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` occurs in the materialized ``batch_df``.

    Spark knows the size of a materialized batch, so it can broadcast a small one and avoid
    shuffling the table.
    """
    return salted_join(df, batch_df.select(join_key).distinct(), join_key, "left_semi")


def deduplicate_across_batches(
    batch_df: DataFrame, warehouse: Warehouse, digest_table: str, load: LoadId
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose ``digest`` was not seen in an earlier batch.

    ``digest_table`` records each digest with the ID of the first batch that contained it, so
    replaying a batch after a failure returns the same rows.
    """
    warehouse.create(digest_table, "digest binary, batch bigint")
    incoming = materialize(batch_df.distinct())
    seen_digests = warehouse.read(digest_table).where(col("batch") < load.batch)
    new_rows = materialize(
        incoming.join(
            filter_by_batch_keys(seen_digests, incoming, "digest"),
            "digest",
            "left_anti",
        )
    )
    warehouse.append(
        digest_table, new_rows.selectExpr("digest", f"{load.batch}L AS batch"), load
    )
    return new_rows
