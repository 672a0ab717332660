"""Base classes for streaming jobs, providing checkpoint and table locations and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hemline.sources import files
from hemline.sources.merged_table import MergedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row seen for each key.

    Streaming deduplication shuffles every row without partial aggregation, so a heavily duplicated row would skew
    one task. To avoid this, exact duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same ``folder``.

    Jobs do not set a watermark, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._table_path = files.join(folder, "table")

    def start(self, stream_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._start(stream_df, processingTime=every)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the current result."""
        self._start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...

    def _start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, using the RocksDB state store unless the session configures a provider.

        State never expires, so it must stay off the heap. A query copies the session config when it starts, so the
        setting is reverted afterward.
        """
        writer = self._writer(stream_df).option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        )
        writer = writer.trigger(**trigger)
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


class AppendStreamJob(StreamJob):
    """Appends transformed rows to Spark's file sink, whose metadata log hides files from uncommitted batches."""

    schema: str
    partition_by: tuple[str, ...] = ()

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply a row-wise transformation. The result must include all columns in ``schema``."""

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._table_path)
            .select(self._columns())
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = self.transform(stream_df).select(self._columns())
        return (
            output_df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self._table_path)
        )

    def _columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]


class MergeStreamJob(StreamJob):
    """Upserts each micro-batch into a keyed table, committing the batch ID atomically with the data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergedTable(spark, self._table_path, self.combine)

    @staticmethod
    @abstractmethod
    def combine(df: DataFrame) -> DataFrame:
        """Reduce rows in the table's schema to one row per key."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that need state across micro-batches."""
        return stream_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Convert a prepared micro-batch to the table's schema."""
        return batch_df

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.progress().get("batch_id", -1):
            self.table.merge(self.changes(batch_df), batch_id=batch_id)
        else:
            # A replayed batch is already in the table, but must still run so its state store updates are committed.
            batch_df.write.format("noop").mode("append").save()
