"""Helpers for reading file streams and running the streaming queries that update tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from offblock.operators.cleaning import deduplicate_by_key
from offblock.sources.upserts import UpsertTable

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read Parquet files arriving in ``input_path`` as a streaming DataFrame."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(input_path)


def deduplicate_batch(
    batch: DataFrame, seen_table: UpsertTable, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch by key and drop keys already in ``seen_table``, however late they arrive.

    Each task deduplicates before the shuffle, and only the periods in the batch are looked up.
    """
    keys_df = batch.select(*keys)
    return deduplicate_by_key(batch, keys).join(
        seen_table.matching(keys_df, like=keys_df), list(keys), "anti"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that updates it.

    Progress is checkpointed in ``folder``, so restarting with the same folder resumes without
    losing or duplicating rows.
    """

    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def appending(cls, stream_df: DataFrame, folder: str) -> "LiveTable":
        """Create a table to which each row of the stream is appended exactly once."""
        spark = stream_df.sparkSession
        path = f"{folder}/table"
        writer = stream_df.writeStream.format("parquet").option("path", path)
        return cls(
            folder, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
        )

    @classmethod
    def updating(
        cls,
        stream_df: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ) -> "LiveTable":
        """Create a table updated by calling ``process_batch`` with each micro-batch and its ID."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                process_batch(batch, batch_id)

        return cls(folder, stream_df.writeStream.foreachBatch(run_batch), read)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Process new files at each trigger interval until the returned query is stopped."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger_options).start()
