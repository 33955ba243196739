"""Base classes and helpers for streaming jobs: sources, checkpoints and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditloom.operators.ordering import max_row_per_key
from creditloom.sources.storage import join_path
from creditloom.sources.versioned import UpsertTable

# Number of buckets that a key's duplicates are spread across before the final deduplication.
NUM_SALT_BUCKETS = 256


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    Spark replays an uncommitted micro-batch with the same batch ID, and table writes are idempotent
    per batch ID, so a restart neither loses nor duplicates data. No job uses a watermark, so late
    rows are never dropped.
    """

    output_mode = "append"
    # The input columns that the job reads.
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the stream, where Spark can maintain their state."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Run indefinitely at an ``interval`` such as ``1 minute``, else until caught up."""
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self.store).start(
            checkpointLocation=join_path(self.location, "checkpoint")
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Like :meth:`start`, but wait for the query to terminate and return the result."""
        query = self.start(stream, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class AggregatingJob(StreamJob):
    """A job whose transform is a streaming aggregation by ``keys``. Each batch upserts the groups it changed."""

    output_mode = "update"
    keys: Sequence[str]
    schema: str

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.table = UpsertTable(
            spark,
            join_path(location, "table"),
            f"{self.schema}, batch long",
            self._latest,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            column for column in df.columns if column not in (*self.keys, "batch")
        ]
        return max_row_per_key(df, self.keys, ["batch", *value_cols])


def stream_table(
    spark: SparkSession,
    location: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving at a location, adding each row's position in its file as ``row_index``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location, recursiveFileLookup=True).withColumn(
        "row_index", F.col("_metadata.row_index")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key of a :func:`stream_table`, however late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task. A salted first pass reduces this
    skew. The salt is derived from the row's position in its file, so it is deterministic across task retries.
    """
    salted = stream.withColumn("salt", F.col("row_index") % NUM_SALT_BUCKETS).drop(
        "row_index"
    )
    return salted.dropDuplicates([key, "salt"]).drop("salt").dropDuplicates([key])
