"""Helpers for micro-batch processing with writes that are idempotent on replay."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream: DataFrame,
    out: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its name, checkpointing in ``<out>/checkpoint``.

    On restart, Spark replays the last batch under the same name. The name includes the query ID,
    so batch names don't collide between streams that write to the same sink.

    Spark can't prune columns through ``foreachBatch``, so ``stream`` should have no unused columns.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{batch_id:010d}-{query_id[:8]}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse in a batch and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
