"""Starting and finishing streaming queries."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, str], None],
                  checkpoint: str, name: str | None = None, available_now: bool = True,
                  every: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint.

    ``available_now`` processes everything available and stops, in as many
    micro-batches as the source's per-trigger limits ask for; otherwise the
    query keeps running with a trigger every ``every``.

    The handler gets each micro-batch with an id of its own, made of the query's
    id, which lives in the checkpoint, and the batch number. A replayed batch
    keeps its id, and a new checkpoint never repeats one.
    """
    def handle(batch: DataFrame, number: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError("a micro-batch runs outside its streaming query")
        handler(batch, f"{query_id}-{number}")

    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
