"""Structured Streaming versions of the loading and aggregation jobs.

Sources are folders of Parquet files that arrive over time; each job keeps its
progress (and any running state) in a checkpoint folder on shared storage, so
it can stop and restart, or lose executors, without losing or doubling rows.
Jobs run with ``availableNow``: they process whatever has arrived and stop,
which suits scheduled runs; the same queries run continuously with another
trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadcube.operators.joins import attach_lookup
from loadcube.operators.mapping import edges
from loadcube.operators.reshape import stack_metrics
from loadcube.runtime import checked_broadcast


def read_arrivals(spark: SparkSession, source: str, schema: StructType | str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving under ``source`` (oldest first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def map_stream_dimension(stream: DataFrame, column: str, mapping: DataFrame, value: str = "value") -> DataFrame:
    """The mapping kernel on a stream: a stream-static join with broadcast edges."""
    e = edges(mapping).select(F.col("from_id").alias("__from"), F.col("to_id").alias("__to"), F.col("from_fraction").alias("__w"))
    joined = stream.join(checked_broadcast(e), F.col(column) == F.col("__from"), "inner")
    return joined.select(
        *[F.col("__to").alias(c) if c == column else (F.col(c) * F.col("__w")).alias(c) if c == value else F.col(c) for c in stream.columns]
    )


def running_totals(
    spark: SparkSession,
    stream: DataFrame,
    keys: Sequence[str],
    sink: str,
    checkpoint: str,
    value: str = "value",
) -> None:
    """Keep running sums per key in checkpointed state and record every update.

    No watermark is set, so a late row (an earlier hour arriving after later
    ones) still updates its total; the state holds one entry per output key.
    Each micro-batch writes the totals it changed into its own ``batch_id``
    folder; a retried batch rewrites only the folder its own earlier attempt
    made, so retries are idempotent.
    """
    totals = stream.groupBy(*keys).agg(F.sum(value).alias(value))

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(record)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_totals(spark: SparkSession, sink: str, keys: Sequence[str], value: str = "value") -> DataFrame:
    """The current total per key: its value in the latest batch that updated it."""
    updates = spark.read.parquet(sink)
    return updates.groupBy(*keys).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))


def ingest_stacked(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    lookup: DataFrame,
    metrics: Sequence[str],
    sink: str,
    checkpoint: str,
    keys: Sequence[str] = ("geography", "subsector"),
) -> None:
    """Append arriving pivoted fact files to a stacked table, exactly once.

    Each file's rows join their lookup rows (a stream-static join) and are
    unpivoted. The file sink commits every batch in its own log, and the
    checkpoint records which files were consumed, so a stop and restart
    neither loses nor repeats rows.
    """
    stream = read_arrivals(spark, source, schema)
    joined = attach_lookup(stream, lookup.select("id", *keys), keep_id=True)
    stacked = stack_metrics(joined, ["id", "timestamp", *keys], list(metrics))
    query = (
        stacked.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def drop_repeats(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    sink: str,
    checkpoint: str,
) -> None:
    """Append each distinct row of an arriving stream once, however late its copy.

    Deduplication state keeps one entry per distinct row with no watermark, so
    a copy arriving in any later batch is still recognised; nulls compare
    equal. Rows that share a key but differ in any value are all kept.
    """
    stream = read_arrivals(spark, source, schema)
    query = (
        stream.dropDuplicates()
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
