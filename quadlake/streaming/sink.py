"""Exactly-once streaming sink for the table store.

On restart, Spark replays the micro-batch that was in progress when the stream stopped. Each batch
id is committed with its rows, so a replay of an already committed batch is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quadlake.sinks.store import Transaction, TableStore


class CheckpointMismatchError(RuntimeError):
    """The tables were written under a different checkpoint, so the processed input is unknown."""


def create_store_writer(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Transaction, DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch(txn, batch_df, batch_number)`` per micro-batch.

    Batch numbers start at 1, and the checkpoint is kept under the store root. Set a trigger and
    start the writer, or pass it to ``run_available_now``.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        txn = store.draft()
        last_commit = txn.notes.get(
            f"stream:{name}", {"query_id": query_id, "batch_id": -1}
        )
        if last_commit["query_id"] != query_id:
            raise CheckpointMismatchError(
                f"Stream {name} has lost its checkpoint in {store.root}"
            )
        if batch_id <= last_commit["batch_id"]:
            # Consume the batch anyway: stateful operators only save their state when it is read.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(txn, batch_df, batch_id + 1)
        txn.notes[f"stream:{name}"] = {"query_id": query_id, "batch_id": batch_id}
        txn.publish()

    checkpoint_path = f"{store.root}/_streams/{name}"
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
