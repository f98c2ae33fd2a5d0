"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import cached
from tillwatch.storage.folders import Folder
from tillwatch.storage.tables import AppendTable


class StreamingJob(ABC):
    """A checkpointed streaming query that passes each micro-batch to `process`.

    After a failure Spark replays the uncommitted batch with the same rows and the same label. Jobs pass that
    label to every write as an idempotency key, which gives exactly-once semantics.

    The job's `tables` are compacted in the background, limiting read amplification without blocking micro-batches.
    """

    interval = "1 minute"
    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self.spark = folder.spark
        self.tables: list[AppendTable] = []
        self._compactions: dict[AppendTable, Future] = {}

    def keep[Table: AppendTable](self, table: Table) -> Table:
        """Register `table` in the job's `tables` and return it."""
        self.tables.append(table)
        return table

    def label(self, batch_id: int) -> str:
        """Return the write label (idempotency key) for a micro-batch."""
        return f"{self.folder.name}-{batch_id}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The output is passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch and write its results."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering a micro-batch every `interval` until stopped."""
        return self._launch(stream, processingTime=interval or self.interval)

    def drain(self, stream: DataFrame) -> Self:
        """Process all available data, wait for pending compactions, then stop."""
        self._launch(stream, availableNow=True).awaitTermination()
        while self._compactions:
            self._compactions.popitem()[1].result()
        return self

    def _launch(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        if not self.checkpoint.exists() and any(
            table.has_seen(self.label(0)) for table in self.tables
        ):
            raise RuntimeError(
                f"{self.checkpoint.path} is missing, so new batches would be taken for recorded ones"
            )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger_options)
        )
        return writer.foreachBatch(self._take).start(
            checkpointLocation=self.checkpoint.path
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self._start_compactions()
        self.process(batch, self.label(batch_id))

    def _start_compactions(self) -> None:
        """Start background compactions where needed and not already running. A failed compaction fails the job."""
        executor = ThreadPoolExecutor()
        for table in self.tables:
            if table in self._compactions and self._compactions[table].done():
                self._compactions.pop(table).result()
            if table not in self._compactions and table.needs_compaction():
                self._compactions[table] = executor.submit(table.compact)
        executor.shutdown(wait=False)


@contextmanager
def computed_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize a stateful query's micro-batch so that it is computed exactly once.

    Spark commits state store updates while computing the batch, so it must be computed even on a retry where
    all writes are skipped.
    """
    with cached(batch):
        batch.count()
        yield batch
