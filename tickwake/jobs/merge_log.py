"""Track which message last changed each row of a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.operators.versions import latest_messages
from tickwake.sources.store import Snapshot, Upsert


@dataclass(frozen=True)
class MergeLog:
    """A store table that enforces last-write-wins ordering of messages across runs."""

    table: str
    key: Sequence[str]

    def winners(self, snapshot: Snapshot, messages: DataFrame) -> DataFrame:
        """Return the latest message per key, unless it or a later one has already been merged."""
        latest = latest_messages(messages, self.key)
        if self.table not in snapshot:
            return latest
        message_order = F.struct("sent_at", "message_id")
        last_merged = snapshot.read(self.table).select(
            *self.key, message_order.alias("merged")
        )
        return (
            latest.join(last_merged, list(self.key), "left")
            .filter(F.isnull("merged") | (message_order > F.col("merged")))
            .drop("merged")
        )

    def record(self, messages: DataFrame, is_existing: Column) -> Upsert:
        """Log merged ``messages`` as ``updated`` where ``is_existing``, otherwise as ``inserted``."""
        action = F.when(is_existing, "updated").otherwise("inserted").alias("action")
        entries = messages.select(*self.key, "sent_at", "message_id", action)
        return Upsert(self.table, entries, self.key)

    def with_action(self, snapshot: Snapshot, rows: DataFrame) -> DataFrame:
        """Add each row's last ``action``, or ``kept`` if no message has modified it."""
        actions = snapshot.read(self.table).select(*self.key, "action")
        return rows.join(actions, list(self.key), "left").fillna({"action": "kept"})
