"""Track the store version that derived tables were built from, so readers can detect stale ones."""

import hashlib
import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from tickwake.sources.store import Snapshot

_SETTING_PREFIX = "lineage:"


class StaleTable(RuntimeError):
    """Raised when a report's input tables have changed since it was built."""


@dataclass(frozen=True)
class Lineage:
    """Derived ``outputs``, their source store ``version``, and input and output fingerprints."""

    version: int
    outputs: list[str]
    marks: dict[str, str]

    def changed_tables(self, snapshot: Snapshot) -> list[str]:
        """Return the tables whose fingerprint has changed; empty if the outputs are up to date."""
        return [
            table
            for table, fingerprint in self.marks.items()
            if _fingerprint_table(snapshot, table) != fingerprint
        ]


def get_lineages(snapshot: Snapshot) -> dict[str, Lineage]:
    """Return all lineage records in the store, keyed by name."""
    return {
        name.removeprefix(_SETTING_PREFIX): Lineage(**json.loads(lineage_json))
        for name, lineage_json in snapshot.settings.items()
        if name.startswith(_SETTING_PREFIX)
    }


def record_lineage(
    name: str, inputs: Iterable[str], before: Snapshot, after: Snapshot
) -> Snapshot:
    """Record that the tables written between two snapshots are derived from ``inputs``."""
    outputs = [
        table
        for table, entry in after.tables.items()
        if entry != before.tables.get(table)
    ]
    fingerprints = {
        table: _fingerprint_table(after, table) for table in (*inputs, *outputs)
    }
    return _with_lineage(after, name, Lineage(before.version, outputs, fingerprints))


def is_current(snapshot: Snapshot, name: str) -> bool:
    """Return whether the tables derived under ``name`` exist and are up to date."""
    lineage = get_lineages(snapshot).get(name)
    return lineage is not None and not lineage.changed_tables(snapshot)


def read_current(snapshot: Snapshot, table: str) -> DataFrame:
    """Read any table, raising :class:`StaleTable` if it was derived from outdated data."""
    for lineage in get_lineages(snapshot).values():
        if table in lineage.outputs and (changed := lineage.changed_tables(snapshot)):
            raise StaleTable(
                f"{table} is stale: it shows version {lineage.version} of the store,"
                f" and {', '.join(changed)} changed since"
            )
    return snapshot.read(table)


def preserve_lineage(before: Snapshot, rewritten: Snapshot) -> Snapshot:
    """Update the fingerprints of tables that were rewritten without changing their rows."""
    for name, lineage in get_lineages(before).items():
        unchanged_tables = lineage.marks.keys() - lineage.changed_tables(before)
        fingerprints = lineage.marks | {
            table: _fingerprint_table(rewritten, table) for table in unchanged_tables
        }
        rewritten = _with_lineage(rewritten, name, replace(lineage, marks=fingerprints))
    return rewritten


def _with_lineage(snapshot: Snapshot, name: str, lineage: Lineage) -> Snapshot:
    return snapshot.with_setting(_SETTING_PREFIX + name, json.dumps(asdict(lineage)))


def _fingerprint_table(snapshot: Snapshot, table: str) -> str:
    """Hash the table's manifest entry. Folders are immutable, so equal entries imply equal rows."""
    entry = json.dumps(asdict(snapshot.tables[table]), sort_keys=True)
    return hashlib.sha256(entry.encode()).hexdigest()[:16]
