"""Run streaming queries that write to stores with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchcast.session import checkpoint, run_concurrently
from pitchcast.sources.store import Workspace
from pitchcast.streaming.seen_keys import SeenKeyStore

# Takes a micro-batch and its idempotency token. Spark replays an incomplete micro-batch with the
# same rows, and committing the same token again is a no-op.
Sink = Callable[[DataFrame, str], object]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job that keeps its checkpoint in the workspace with its output tables.

    By default it stops after processing all available input. If ``poll_seconds`` is set, it runs
    until stopped and polls for new data at that interval.
    """

    workspace: Workspace
    name: str
    poll_seconds: float | None = None

    def run(self, stream: DataFrame, sink: Sink) -> None:
        """Pass each micro-batch to ``sink`` and block until the query terminates."""
        await_termination(
            self._start(
                stream, "append", lambda df, batch_id: sink(df, self._token(batch_id))
            )
        )

    def run_aggregate(self, aggregated_df: DataFrame, sink: Sink) -> None:
        """Pass the aggregate rows updated by each micro-batch to ``sink``.

        Spark commits state only when a micro-batch is evaluated, so each one is materialized even
        if the sink has already committed it.
        """
        await_termination(
            self._start(
                aggregated_df,
                "update",
                lambda df, batch_id: sink(checkpoint(df), self._token(batch_id)),
            )
        )

    def run_without_repeats(
        self,
        stream: DataFrame,
        key: str,
        event_time: str,
        transform: Transform,
        sink: Sink,
    ) -> None:
        """Like ``run``, but deduplicate by ``key``, no matter how late the duplicates arrive.

        ``transform`` must be row-wise and preserve ``key`` and ``event_time``. It runs before
        deduplication so that only the data the sink needs is shuffled.
        """
        await_termination(
            self.start_without_repeats(stream, key, event_time, transform, sink)
        )

    def start_without_repeats(
        self,
        stream: DataFrame,
        key: str,
        event_time: str,
        transform: Transform,
        sink: Sink,
    ) -> StreamingQuery:
        """Start the same query as ``run_without_repeats`` and return it without blocking."""
        key_store = SeenKeyStore(
            self.workspace.spark, f"{self._folder}/seen", key, event_time
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            deduped_df = checkpoint(transform(batch_df).dropDuplicates([key]))
            if (seen_keys := key_store.before(batch_id, deduped_df)) is not None:
                deduped_df = checkpoint(deduped_df.join(seen_keys, key, "anti"))
            run_concurrently(
                deduped_df.sparkSession,
                lambda: key_store.add(batch_id, deduped_df),
                lambda: sink(deduped_df, self._token(batch_id)),
            )

        return self._start(stream, "append", process_batch)

    @property
    def _folder(self) -> str:
        return f"{self.workspace.path}/progress/{self.name}"

    def _token(self, batch_id: int) -> str:
        return f"{self.name}/{batch_id}"

    def _start(
        self,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self._folder}/checkpoint")
        if self.poll_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.poll_seconds} seconds").start()


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates or fails, and stop it if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
