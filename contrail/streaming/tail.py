"""Following the status topic: every record decoded and shown as it arrives."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.messages import decode_status
from contrail.streaming.ledger import write_batch
from contrail.streaming.runner import start_batches


def format_record(row) -> str:
    """One console line per record: position, produce time and the decoded
    fields (``-`` when the body could not be decoded)."""
    data = "-" if row["data"] is None else ", ".join(
        f"{k}={v!r}" for k, v in row["data"].asDict().items())
    return f"{row['msg_partition']}:{row['msg_offset']} {row['msg_ts']} {data}"


def packed_lines(rows: Iterable, lines: int = 5000) -> Iterator[bytes]:
    """The console lines of ``rows``, compressed in blocks of so many lines.

    Field names and cities repeat from line to line, so a block takes about a seventh of its
    text. No line holds a line break, since ``repr`` writes it as ``\\n``.
    """
    shown = map(format_record, rows)
    while block := list(islice(shown, lines)):
        yield zlib.compress("\n".join(block).encode())


def tail_status(stream: DataFrame, checkpoint: str, sink_path: str | None = None,
                show_rows: int | None = None, available_now: bool = True,
                every: str | None = None, out=print) -> StreamingQuery:
    """Decode each record (``data`` NULL for a bad body; nothing stops the
    stream) and show it on the console as its micro-batch arrives.

    Executors write the lines and send them compressed. They reach the driver one
    partition at a time, so a micro-batch is never held whole; bound micro-batches at
    the source (``max_per_trigger``) to bound each display. ``show_rows`` limits the lines per micro-batch,
    and ``sink_path`` also keeps every decoded batch.
    """

    def handle(batch: DataFrame, batch_id: str) -> None:
        decoded = decode_status(batch)
        if sink_path:
            write_batch(decoded, sink_path, batch_id)
            decoded = batch.sparkSession.read.parquet(f"{sink_path.rstrip('/')}/batch_id={batch_id}")
        out(f"-- status records, batch {batch_id}")
        shown = decoded if show_rows is None else decoded.limit(show_rows)
        for block in shown.rdd.mapPartitions(packed_lines).toLocalIterator(prefetchPartitions=True):
            for line in zlib.decompress(block).decode().split("\n"):
                out(line)

    return start_batches(stream, handle, checkpoint, available_now=available_now, every=every)
