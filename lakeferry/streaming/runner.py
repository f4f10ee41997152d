"""Write a stream to a versioned table with exactly-once semantics.

Spark checkpoints its progress after a batch is processed, so a failure in between redelivers it.
Each batch therefore commits a receipt (its batch ID) with its data, and is skipped if already committed.
"""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, replace
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeferry.operators.projection import create_empty_df
from lakeferry.sources.files import Folder
from lakeferry.sources.versioned import VersionedTable

Receipt = Mapping[str, int]

_POLL_SECONDS = 0.01

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes the available data and stops, to be restarted by a scheduler.
        after_batch: Called with the batch ID once the batch is committed, before Spark checkpoints
            it. If it raises, the job stops, and the next run calls it again for that batch.
        max_batches: Stop as soon as this many batches are committed, to process a backlog
            incrementally. Spark may not have checkpointed the last batch, in which case the next
            run receives it again and skips it.
    """

    interval: str | None = None
    after_batch: Callable[[int], None] | None = None
    max_batches: int | None = None

    def preceded_by(self, callback: Callable[[], object]) -> "StreamOptions":
        """Return a copy that runs ``callback`` after each batch, before ``after_batch``."""

        def after_batch(batch_id: int) -> None:
            callback()
            if self.after_batch:
                self.after_batch(batch_id)

        return replace(self, after_batch=after_batch)


RUN_ONCE = StreamOptions()


def run_stream(
    stream: DataFrame,
    target: VersionedTable,
    checkpoint: Folder,
    write_batch: Callable[[DataFrame, Receipt], object],
    options: StreamOptions = RUN_ONCE,
) -> None:
    """Pass each new batch to ``write_batch``, which commits it to ``target`` with the given receipt.

    Exceptions from ``write_batch`` or ``after_batch`` are re-raised without Spark's wrapper.
    """
    written_batch_ids: list[int] = []
    failures: list[Exception] = []
    query_future: Future[StreamingQuery] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is unique per checkpoint, so a new checkpoint's batch 0 is not treated as a replay.
        stream_key = f"stream:{checkpoint.read_json('metadata')['id']}"
        try:
            if batch_id > target.commit().properties.get(stream_key, -1):
                write_batch(batch_df, {stream_key: batch_id})
                written_batch_ids.append(batch_id)
            else:
                _log.info("%s already has batch %d", target.folder.uri, batch_id)
            if options.after_batch:
                options.after_batch(batch_id)
        except Exception as exc:
            failures.append(exc)
            raise
        if len(written_batch_ids) == options.max_batches:
            _request_stop(query_future.result())

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.uri
    )
    query = writer.trigger(**trigger).start()
    query_future.set_result(query)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if failures:
            raise failures[0] from None
        if len(written_batch_ids) != options.max_batches:
            raise
    finally:
        query.stop()
    if not target.exists():
        # If the first run has no input, create an empty table so readers can find it and its schema.
        write_batch(create_empty_df(stream.sparkSession, stream.schema), {})


def _request_stop(query: StreamingQuery) -> None:
    """Stop after the current batch; ``stop`` blocks on that batch, so it needs a separate thread."""
    Thread(target=query.stop, daemon=True).start()
    while query.isActive:
        time.sleep(_POLL_SECONDS)
