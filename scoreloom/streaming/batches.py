"""Helpers for writing streaming micro-batches to workspace tables exactly once."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreloom.runtime import cached, scratch_scope
from scoreloom.sources.stored import WriterProgress
from scoreloom.sources.workspace import Workspace

BatchPublisher = Callable[[DataFrame, WriterProgress], None]


def create_stream_writer(
    stream: DataFrame, workspace: Workspace, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the named workspace checkpoint.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise it processes the available
    data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", workspace.checkpoint(name)
    ).trigger(**trigger)


def publish_batches(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: BatchPublisher,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, with a progress marker used to skip replays."""
    writer = create_stream_writer(stream, workspace, name, interval).outputMode(
        output_mode
    )
    return writer.foreachBatch(partial(publish_batch, write_batch, name)).start()


def publish_batch(
    write_batch: BatchPublisher, name: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Compute and cache a micro-batch, pass it to ``write_batch``, then release its scratch tables."""
    with cached(batch_df), scratch_scope(batch_df.sparkSession):
        # Force evaluation: streaming state advances only when the batch is computed, even if a replay skips the write.
        batch_df.count()
        write_batch(batch_df, WriterProgress(name, batch_id))
