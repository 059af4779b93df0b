"""Start and await streaming queries that write to stored tables.

On restart, Spark replays the last micro-batch with the same id, and the tables skip ids they have already
committed. Together this provides exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.sources.scratch import materialize, scratch_scope

BatchWriter = Callable[[DataFrame, int], None]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_writer`` with the DataFrame and id of each micro-batch.

    With a trigger interval such as ``"1 minute"`` it runs until stopped; otherwise it processes the available data
    and terminates.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_writer(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_aggregate_stream(
    aggregate_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a streaming aggregation, whose micro-batches contain the updated groups.

    Evaluating such a batch commits its state, so it is materialized exactly once, regardless of ``batch_writer``. It is
    read back in the caller's session because the stream's session has adaptive query execution disabled.
    """
    spark = aggregate_df.sparkSession

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        batch_writer(materialize(batch_df, spark), batch_id)

    with _default_to_rocksdb(spark):
        return start_foreach_batch(
            aggregate_df, materialize_and_write, checkpoint_path, every
        )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is configured, since state grows with the number of pairs."""
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_SETTING)
