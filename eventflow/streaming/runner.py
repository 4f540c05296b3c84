"""Running checkpointed streams: start, drain what is available, stop cleanly, read back.

A stream's progress lives in its checkpoint folder; starting it again with the same folder
continues after the last committed micro-batch, so no row is lost or repeated. File sinks
keep a log of committed files, and reading the sink folder back as a table sees only
those.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


def start(df: DataFrame, *, checkpoint: str, path: str | None = None, fmt: str = "parquet",
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          options: dict[str, str] | None = None, name: str | None = None) -> StreamingQuery:
    """Start a stream into a file sink (or a batch function) with a checkpoint."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).options(**(options or {})).option("path", path)
    return writer.start()


def drain(df: DataFrame, **kw) -> None:
    """Run a stream over everything available now, then stop; errors are raised."""
    query = start(df, available_now=True, **kw)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


class StopRequest:
    """A request to stop a stream while it still has work.

    ``attach`` registers a listener that can make the request after some micro-batches. The
    query is stopped at once: a micro-batch that this interrupts is not committed, and a
    restart from the checkpoint runs it again. Requests can come from any thread (a signal handler, a control loop).
    """

    def __init__(self) -> None:
        self._event = threading.Event()
        self.batches_seen = 0

    def request(self) -> None:
        self._event.set()

    @property
    def requested(self) -> bool:
        return self._event.is_set()

    def attach(self, spark: SparkSession, query: StreamingQuery,
               after_batches: int | None = None) -> None:
        """Watch ``query``; if ``after_batches`` is set, request a stop once that many
        micro-batches have completed."""
        stop = self
        target = query.id

        class _Listener(StreamingQueryListener):
            def onQueryStarted(self, event):
                pass

            def onQueryProgress(self, event):
                # Each progress event reports one completed micro-batch.
                if str(event.progress.id) != str(target):
                    return
                stop.batches_seen += 1
                if after_batches is not None and stop.batches_seen >= after_batches:
                    stop.request()

            def onQueryIdle(self, event):
                pass

            def onQueryTerminated(self, event):
                pass

        listener = _Listener()
        spark.streams.addListener(listener)
        self._listener = listener

    def wait_and_stop(self, spark: SparkSession, query: StreamingQuery,
                      poll_seconds: float = 0.2) -> None:
        """Block until the stream ends or a stop is requested, then stop it."""
        try:
            while query.isActive and not self.requested:
                query.awaitTermination(poll_seconds)
            if query.isActive:
                query.stop()
        finally:
            spark.streams.removeListener(self._listener)
        error = query.exception()
        if error is not None:
            raise error


def run_batches(df: DataFrame, batch_function: Callable[[DataFrame, int], None], *, checkpoint: str,
                output_mode: str = "append", every: str | None = None, stop: StopRequest | None = None,
                stop_after_batches: int | None = None) -> None:
    """Hand a stream to ``batch_function``: everything available now, or, with ``every`` (such as
    "10 seconds"), what has arrived since, again and again until a stop is requested.

    A run ends early when ``stop`` is requested from any thread, or after some micro-batches.
    """
    if every is None and stop is None and stop_after_batches is None:
        drain(df, checkpoint=checkpoint, output_mode=output_mode, foreach_batch=batch_function)
        return
    stop = stop or StopRequest()
    query = start(df, checkpoint=checkpoint, output_mode=output_mode, processing_time=every, foreach_batch=batch_function)
    stop.attach(df.sparkSession, query, after_batches=stop_after_batches)
    stop.wait_and_stop(df.sparkSession, query)
