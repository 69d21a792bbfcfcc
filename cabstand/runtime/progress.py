"""Count a stream's output rows across all micro-batches, including those evicted from ``recentProgress``."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

_EVENT_WAIT_SECONDS = 60


class _RowCountListener(StreamingQueryListener):
    """Collects per-batch row counts from a uniquely named observed metric."""

    def __init__(self) -> None:
        self.name = f"rows_{uuid.uuid4().hex}"
        self.per_batch: dict[int, int] = {}
        self.changed = threading.Condition()

    def onQueryProgress(self, event) -> None:
        if metrics := event.progress.observedMetrics.get(self.name):
            with self.changed:
                self.per_batch[event.progress.batchId] = metrics[0]
                self.changed.notify_all()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def run_stream_and_count(
    df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> int:
    """Start a streaming query on ``df``, wait for it to terminate, and return the total row count."""
    listener = _RowCountListener()
    streams = df.sparkSession.streams
    streams.addListener(listener)
    try:
        query = start_query(df.observe(listener.name, F.count("*")))
        query.awaitTermination()
        # Listener events arrive in order, but may lag behind the query.
        recent_ids = {
            batch.batchId
            for batch in query.recentProgress
            if listener.name in batch.observedMetrics
        }
        with listener.changed:
            listener.changed.wait_for(
                lambda: recent_ids <= listener.per_batch.keys(), _EVENT_WAIT_SECONDS
            )
            return sum(listener.per_batch.values())
    finally:
        streams.removeListener(listener)
