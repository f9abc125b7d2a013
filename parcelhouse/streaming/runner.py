"""Helpers for running streaming queries that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from parcelhouse.storage.files import temporary_steps
from parcelhouse.storage.table import Table
from parcelhouse.workspace import new_work_folder

# Special trigger values, accepted in addition to an interval such as "10 seconds".
TRIGGER_NO_DELAY = "0 seconds"
TRIGGER_AVAILABLE_NOW = None


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. On restart, Spark replays an uncommitted batch with the same batch ID (``number``).

    Non-idempotent writes should commit ``notes`` as table metadata and be skipped if the table already has it.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        return {f"stream {self.stream_id}": self.number}

    def is_new_to(self, table: Table) -> bool:
        return all(
            table.note(key, -1) < batch_id for key, batch_id in self.notes.items()
        )

    def skip(self) -> None:
        """Write the batch to the no-op sink. Stateful queries must evaluate every batch to advance their state."""
        self.rows.write.format("noop").mode("append").save()


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[Batch], object],
    checkpoint_dir: str,
    trigger_interval: str | None = TRIGGER_NO_DELAY,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler`` and checkpoints to ``checkpoint_dir``.

    The handler's intermediate results are deleted after each batch so they don't accumulate in a long-running query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a query with a fresh checkpoint is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps(batch_df.sparkSession):
            batch_handler(Batch(batch_df, query_id or checkpoint_dir, batch_id))

    trigger = (
        {"availableNow": True}
        if trigger_interval is TRIGGER_AVAILABLE_NOW
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.queryName(f"parcelhouse {checkpoint_dir}").option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def run_to_completion(
    start_query: Callable[..., StreamingQuery], stream_df: DataFrame, *args
) -> str:
    """Run a ``follow_*`` function over all available input in a new work folder and return that folder."""
    folder = new_work_folder(stream_df.sparkSession, start_query.__name__)
    start_query(
        stream_df, *args, folder, f"{folder}/progress", TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return folder
