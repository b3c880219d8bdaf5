"""Ingest benchmark index bars and recompute the affected event windows."""

from pyspark.sql import DataFrame

from tickwake.domain import StudyRules
from tickwake.jobs.event_study import (
    WINDOW_CHANGES_TABLE,
    stage_partial_study,
    get_stored_rules,
)
from tickwake.jobs.load import validate_incoming_rows, with_constraints
from tickwake.plans.reach import events_affected_by_index
from tickwake.sources.files import conform_to_schema
from tickwake.sources.schemas import get_table_schema
from tickwake.sources.store import Append, Replace, Snapshot, Store

_BENCHMARK_TABLE = "benchmark_history"


def stage_index_bars(snapshot: Snapshot, bars: DataFrame) -> Snapshot:
    """Stage the bar versions, for any index, that are not already in the store.

    ``bars`` contains ``benchmark_history`` rows with their source ids, and may be unordered or
    contain duplicates. Rows that violate a constraint or reuse another bar's id are quarantined
    with their rejection reasons.
    """
    incoming = conform_to_schema(bars, get_table_schema(_BENCHMARK_TABLE))
    existing = snapshot.read(_BENCHMARK_TABLE)
    staged, new_bars = validate_incoming_rows(
        with_constraints(snapshot, _BENCHMARK_TABLE),
        _BENCHMARK_TABLE,
        incoming,
        existing,
    )
    return staged.stage(Append(_BENCHMARK_TABLE, new_bars))


def refresh_benchmark(
    store: Store, bars: DataFrame, rules: StudyRules | None = None
) -> Snapshot:
    """Ingest new, late-arriving and corrected index bars and recompute only the affected events.

    Bars, metrics, quarantined rows and windows are published atomically and match the result of a
    full run. The differences are written to ``window_changes``. Redelivered bars and bars for
    indexes other than the study's benchmark leave all windows unchanged.
    """
    before = store.snapshot()
    rules = get_stored_rules(before, rules)
    staged = stage_index_bars(before, bars)
    after, changes = stage_partial_study(
        staged, [events_affected_by_index(before, staged, rules)], rules
    )
    return after.stage(Replace(WINDOW_CHANGES_TABLE, changes)).publish()
