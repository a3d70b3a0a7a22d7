"""Starting, draining and resuming streaming queries.

A query is resumable when it has a checkpoint: on restart Spark reads the
recorded offsets (or seen files) and the last committed batch, and replays an
uncommitted batch with the same id and rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


class LateRowsDropped(RuntimeError):
    """A stream took in everything but left out rows that came later than its watermark allows.

    ``watermark`` is the event time up to which its results are closed, so only those can lack rows.
    """

    def __init__(self, dropped: int, watermark: dt.datetime):
        super().__init__(f"{dropped} rows were later than the watermark allows; results before {watermark} may lack them")
        self.dropped, self.watermark = dropped, watermark


class LateRows(StreamingQueryListener):
    """Counts the late rows of one run over all its micro-batches; a query itself remembers only the last ones."""

    def __init__(self):
        self.dropped, self.watermark, self.ended = Counter(), {}, defaultdict(Event)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        run, at = str(event.progress.runId), event.progress.eventTime.get("watermark")
        self.dropped[run] += sum(state.numRowsDroppedByWatermark for state in event.progress.stateOperators)
        if at:
            self.watermark[run] = dt.datetime.fromisoformat(at)

    def onQueryTerminated(self, event):
        self.ended[str(event.runId)].set()


def drain(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Processes everything available now, in bounded micro-batches, then stops.

    Raises on failure, and also when rows came so late that the watermark dropped them.
    """
    streams, late = SparkSession.active().streams, LateRows()
    streams.addListener(late)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        run = str(query.runId)
        if not late.ended[run].wait(timeout=60):  # events follow the query a little later
            raise RuntimeError("no word of the stream's end, so late rows cannot be ruled out")
    finally:
        streams.removeListener(late)
    if late.dropped[run]:
        raise LateRowsDropped(late.dropped[run], late.watermark[run])
    return query


def run_continuously(writer: DataStreamWriter, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Starts micro-batches that run until the query is stopped; ``interval`` paces them."""
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def stop_when_idle(query: StreamingQuery) -> None:
    """Waits until the available input is processed, then stops the query."""
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()
