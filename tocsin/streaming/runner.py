"""Shared streaming infrastructure: micro-batch handling and running jobs concurrently."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A cached, non-empty micro-batch.

    ``token`` is an idempotency key: it is stable across replays and unique to the batch and
    checkpoint. Writes that use it are therefore applied exactly once.
    """

    rows: DataFrame
    id: int
    token: str
    size: int
    started: float

    def seconds_so_far(self) -> float:
        return time.perf_counter() - self.started


class StreamJob(ABC):
    """Base class for a streaming transformation and its ``foreachBatch`` handler."""

    output_mode = "append"

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def handle(self, batch: Batch) -> None:
        """Write one batch of ``prepare``'s output. May be called again for the same batch."""

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, or if unset, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self._run_batch).start(
            checkpointLocation=str(checkpoint)
        )

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        spark = rows.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # The session is private to this query, and its caches are too short-lived to be worth compressing.
        spark.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
        with cached(rows):
            # The count also forces every stateful task to run, even if a replay skips all writes.
            if row_count := rows.count():
                self.handle(
                    Batch(
                        rows, batch_id, f"{query_id}-{batch_id}", row_count, start_time
                    )
                )


class MaterializingJob(StreamJob):
    """A job that incrementally maintains a materialized result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last batch, whether or not the job is running."""


class JobGroup:
    """Manages streaming queries, or nested groups, that start and stop together like one query.

    If one fails, the others keep running. With ``sequential``, each ends before the next starts.
    """

    def __init__(
        self,
        query_factories: Mapping[str, Callable[[], StreamingQuery | JobGroup]],
        sequential: bool = False,
    ):
        self.queries: dict[str, StreamingQuery | JobGroup] = {}
        self.failures: dict[str, Exception] = {}
        for name, start_query in query_factories.items():
            with self._isolated(name):
                self.queries[name] = start_query()
                if sequential:
                    self.queries[name].awaitTermination()

    @property
    def isActive(self) -> bool:
        return any(query.isActive for query in self.queries.values())

    def processAllAvailable(self) -> None:
        """Block until each query, in order, has processed all available input."""
        for query in self.queries.values():
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until every query terminates, then raise any failures as an ``ExceptionGroup``."""
        try:
            for name, query in self.queries.items():
                with self._isolated(name):
                    query.awaitTermination()
        finally:
            self.stop()
        if self.failures:
            raise ExceptionGroup(
                f"Failed: {', '.join(self.failures)}", [*self.failures.values()]
            )

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    @contextmanager
    def _isolated(self, name: str) -> Iterator[None]:
        try:
            yield
        except Exception as exc:
            log.error("Stream %s failed: %s", name, exc)
            self.failures[name] = exc


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
