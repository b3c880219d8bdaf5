"""Write a stream to a store with exactly-once semantics.

Rows can arrive months late and must still be processed, so no watermark could safely evict a
stateful operator's state. State is kept in the store's tables instead, and each micro-batch
produces the next snapshot. This also allows splitting hot keys, which stateful operators cannot do.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwake.jobs.schema import with_linked_tables
from tickwake.sources.files import SourceFolder, no_rows
from tickwake.sources.store import Snapshot, Store

_NO_BATCH_ID = -1


@dataclass(frozen=True)
class Feed:
    """A streaming pipeline that incrementally updates a table.

    Attributes:
        table: The name of the target table in the store.
        step: The handler that stages one micro-batch's changes on a snapshot.
        streamed: The source tables that are read as streams.
        static: The lookup tables used by ``step``. They are read from the store if present,
            otherwise from the source.
        prepare: Transforms the streamed tables into the single input stream for ``step``.
        max_folders: The maximum number of folders per table before its increments are compacted.
    """

    table: str
    step: Callable[[Snapshot, DataFrame], Snapshot]
    streamed: Sequence[str]
    static: Sequence[str] = ()
    prepare: Callable[..., DataFrame] = lambda stream: stream
    max_folders: int = 32

    def start(
        self,
        source: SourceFolder,
        store: Store,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_path = store.log.resolve(
            f"_streams/{self.table}-{store.snapshot().generation}"
        )
        return (
            self._stream(source, files_per_batch)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(source, store, batch, batch_id)
            )
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, source: SourceFolder, store: Store, files_per_batch: int | None = None
    ) -> Snapshot:
        """Process all data that has arrived since the last run and return the published snapshot."""
        query = self.start(source, store, files_per_batch=files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.table not in store.snapshot().batches:
            # No data has arrived yet. Apply an empty batch so that the tables exist for readers.
            self.apply(
                source,
                store,
                no_rows(store.spark, self._stream(source).schema),
                _NO_BATCH_ID,
            )
        return store.snapshot()

    def apply(
        self, source: SourceFolder, store: Store, batch: DataFrame, batch_id: int
    ) -> None:
        """Atomically publish a micro-batch's changes and its batch ID.

        Spark replays the last batch after a restart; the recorded ID makes this idempotent.
        """
        snapshot = store.snapshot()
        if self.table in snapshot.batches and batch_id <= snapshot.batches[self.table]:
            return
        snapshot = with_linked_tables(snapshot, source, self.static)
        staged = self.step(snapshot, batch)
        for table, entry in staged.tables.items():
            if len(entry.folders) > self.max_folders:
                staged = staged.merge_increments(table)
        staged.after_batch(self.table, batch_id).publish()

    def _stream(
        self, source: SourceFolder, files_per_batch: int | None = None
    ) -> DataFrame:
        return self.prepare(
            *(source.stream(table, files_per_batch) for table in self.streamed)
        )
