"""Start streaming queries that can resume from a checkpoint."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastfive.sources.batch_tables import BatchTable

BatchHandler = Callable[[DataFrame, int], None]


def start_query(
    stream: DataFrame,
    handle_batch: BatchHandler,
    path: str,
    trigger: Mapping[str, Any],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query, checkpointed under `path`, that passes each batch and its ID to a handler.

    On restart, Spark replays the uncommitted micro-batch with the same rows and batch ID.
    """
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{path}/progress")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def table_sink(table: BatchTable) -> BatchHandler:
    """Return a handler that writes each batch of a stateful stream exactly once."""

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        if table.has(batch):
            # The batch is already committed, but Spark updates its state only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch, batch_df)

    return write_batch
