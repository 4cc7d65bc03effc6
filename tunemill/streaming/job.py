"""Shared streaming utilities: checkpointing, deduplication and exactly-once batch writes."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunemill.errors import PublishError
from tunemill.folder import Folder
from tunemill.operators.reshape import create_local_df
from tunemill.runtime import is_local_mode, scratch_folder
from tunemill.sources.stored import (
    CompactingTable,
    MergeOnReadTable,
    MergeRule,
    StoredTable,
)

log = logging.getLogger(__name__)

# State grows with the number of keys, so store it on executor disk rather than on the JVM heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a job temporarily modifies the session config, so jobs must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in ``folder``.

    Reusing a stopped job's folder resumes from its checkpoint. Spark replays the uncommitted
    micro-batch, and tables that already contain it skip the write. Without a folder, the job uses
    a scratch directory and cannot be resumed.
    """

    def __init__(self, changes: DataFrame, folder: str | None) -> None:
        self.spark = changes.sparkSession
        self.folder = folder or scratch_folder(self.spark, "stream")
        self._changes = changes

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self._changes.writeStream.outputMode("update").foreachBatch(
            self._run_batch
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _QUERY_START_LOCK, _use_default_settings(
            self.spark, _get_state_store_settings(self.spark)
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not Folder(self.spark, f"{self.folder}/checkpoint/offsets").names():
            # No data has arrived yet. Create the tables with an empty batch that precedes batch 0.
            self.apply(
                create_local_df(
                    self.spark, [], self._changes.schema.toNullable().toDDL()
                ),
                -1,
            )
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # count() evaluates the whole batch, which commits its state even if every write is skipped.
        batch.persist()
        try:
            log.info(
                "%s: batch %d has %d rows", type(self).__name__, batch_id, batch.count()
            )
            self.apply(batch, batch_id)
        finally:
            batch.unpersist()


class AppendSink:
    """An idempotent sink that appends each micro-batch to a table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._stored = CompactingTable(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows, unless this batch has already been written."""
        if is_new_batch(self._stored, batch_id):
            self._stored.append(df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self._stored.read()


class UpsertSink(MergeOnReadTable):
    """An idempotent sink that upserts or deletes rows by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, *keys: str) -> None:
        output_columns = ["* EXCEPT (batch_id, deleted)"]
        rule = MergeRule(
            keys, ["batch_id"], deleted_if="deleted", shown_as=output_columns
        )
        super().__init__(spark, path, rule)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows, one per key, unless this batch has already been written.

        A row whose optional ``deleted`` column is true is a tombstone that deletes its key.
        """
        if is_new_batch(self, batch_id):
            is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
            metadata_columns = {
                "deleted": is_deleted,
                "batch_id": F.lit(batch_id).cast("long"),
            }
            self.merge(df.withColumns(metadata_columns), batch_id=batch_id)


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is new to the table. Only the latest batch may be replayed."""
    last_batch_id = table.note("batch_id", batch_id - 1)
    if batch_id < last_batch_id:
        raise PublishError(
            f"{table.path} holds batch {last_batch_id}, which the checkpoint does not know."
        )
    return batch_id > last_batch_id


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate the stream by ``keys``, regardless of how late duplicates arrive.

    Streaming deduplication has no partial aggregation and would shuffle all duplicates of a key to
    one task, so each Arrow batch is first deduplicated map-side.
    """

    # A nested function is serialized by value, so executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return _ROCKSDB_STATE_STORE_SETTINGS
    # Every batch opens and commits a state store per partition; one per core is enough locally.
    num_cores = spark.sparkContext.defaultParallelism
    return _ROCKSDB_STATE_STORE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(num_cores)
    }


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
