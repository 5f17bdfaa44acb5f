"""Exactly-once micro-batch writes from a stream to a table.

These jobs use no watermark: rows can arrive hundreds of days late and placeholder dates are decades
in the future, so any watermark would drop valid hires. State therefore grows with the number of
distinct rows and is stored on disk in RocksDB, unless the session configures another state store.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, floor
from pyspark.sql.streaming import StreamingQuery

from musterbook.sources.tables import CommitMetadata, Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()

# Prefix state keys with an ID block for locality. IDs that arrive together tend to be adjacent, so
# a batch accesses a few contiguous key ranges instead of doing random I/O across the state store.
_IDS_PER_STATE_BLOCK = 2**10


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires an ``id`` column.

    Uses an aggregation because streaming ``dropDuplicates`` shuffles every duplicate to one task,
    whereas partial aggregation combines them first. In a stream, ``current_timestamp`` is the batch
    timestamp, even on replay, so a row is new if it has been seen with only one timestamp.
    """
    id_block = floor(col("id") / _IDS_PER_STATE_BLOCK).alias("_block")
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(id_block, *stream_df.columns).agg(is_new)
    return flagged_df.filter("_is_new").select(*stream_df.columns)


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, CommitMetadata], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, metadata)`` for each micro-batch.

    The callback must finish by committing to ``table`` with that metadata. The query resumes from
    the checkpoint in the table's folder. Spark replays a batch that was interrupted before being
    checkpointed; the commit metadata shows whether the table already contains it.
    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available input and terminates.
    """
    checkpoint = table.location / "checkpoint"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        metadata = {
            "stream": (checkpoint / "metadata").read_json()["id"],
            "batch": batch_id,
        }
        if is_batch_committed(table, metadata):
            # Spark only commits streaming state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, metadata)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(table.spark):
        return writer.option("checkpointLocation", str(checkpoint)).start()


def is_batch_committed(table: Table, metadata: CommitMetadata) -> bool:
    """Return whether the batch identified by ``metadata`` is already committed to the table."""
    committed = table.version().stamps
    if committed.get("stream", metadata["stream"]) != metadata["stream"]:
        raise RuntimeError(
            f"{table.name} was filled from a checkpoint that no longer exists"
        )
    return committed.get("batch", -1) >= metadata["batch"]


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config on start."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
