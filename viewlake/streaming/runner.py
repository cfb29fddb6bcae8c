"""Helpers to start, await and stop streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewlake.sources.filesystem import exists, full_uri
from viewlake.sources.tables import Table


@dataclass(frozen=True)
class StreamingJob:
    """One or more streaming queries managed as a unit; `+` combines two jobs."""

    queries: tuple[StreamingQuery, ...]

    def __add__(self, other: StreamingJob) -> StreamingJob:
        return StreamingJob(self.queries + other.queries)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the rest and raise its error."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the job. Restarting with the same checkpoint resumes where it left off."""
        for query in self.queries:
            query.stop()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
) -> StreamingJob:
    """Start a query that passes each micro-batch's new or updated rows to `process_batch`.

    If `every` sets a trigger interval, such as "1 minute", the job runs until stopped; otherwise it
    processes the available data and terminates. Either way it resumes from `checkpoint`, which must
    be on shared storage. A batch may be replayed after a crash, so `process_batch` must be
    idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    return StreamingJob((query,))


def claim_table_ownership(table: Table, checkpoint: str) -> None:
    """Mark a table as owned by the stream with this checkpoint, or raise if another job built it.

    A stream that derives its rows solely from its own state would overwrite other jobs' writes.
    """
    spark = table.spark
    stream_id = hashlib.sha256(full_uri(spark, checkpoint).encode()).hexdigest()
    is_owner = table.is_owned_by(stream_id)
    if table.exists() and not (is_owner and exists(spark, checkpoint)):
        raise ValueError(f"{table.path} was not built by the stream at {checkpoint}")
    if not is_owner:
        table.mark_owner(stream_id)
