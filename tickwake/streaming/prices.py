"""Micro-batch handlers for stock and index bar streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.domain import StudyRules
from tickwake.jobs import event_study
from tickwake.jobs.benchmarks import stage_index_bars
from tickwake.jobs.load import validate_incoming_rows
from tickwake.jobs.prices import BAR_KEY, assign_bar_partitions
from tickwake.operators.joins import prefilter_by_keys
from tickwake.operators.repeats import deduplicate_sparse_versions
from tickwake.operators.versions import latest_versions
from tickwake.plans.reach import events_affected_by_index, events_affected_by_prices
from tickwake.sources.layouts import SUPERSEDED, month_of
from tickwake.sources.schemas import BAR_FIELDS, get_field_names, get_table_schema
from tickwake.sources.store import Append, Snapshot, Upsert
from tickwake.workspace import materialize

CURRENT_BARS_TABLE = "current_bars"


def upsert_bars(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
    """Upsert the highest-ID bar per company and day into ``current_bars``, with a version count."""
    columns = ["id", *get_field_names(BAR_FIELDS)]
    bars = deduplicate_sparse_versions(
        batch, BAR_KEY, columns, versions=(F.count("*"), F.lit(1))
    )
    if CURRENT_BARS_TABLE in snapshot:
        bars = materialize(bars)
        months = bars.agg(F.collect_set(month_of("trade_date"))).first()[0]
        candidate_bars = snapshot.read(CURRENT_BARS_TABLE, months)
        existing_bars = prefilter_by_keys(candidate_bars, bars.select(BAR_KEY)).join(
            bars, BAR_KEY, "left_semi"
        )
        version_count = F.sum("versions").alias("versions")
        bars = latest_versions(
            bars.unionByName(existing_bars), BAR_KEY, columns, version_count
        )
    return snapshot.stage(Upsert(CURRENT_BARS_TABLE, bars, BAR_KEY))


def revise_windows(
    snapshot: Snapshot, batch: DataFrame, rules: StudyRules | None = None
) -> Snapshot:
    """Append new bar versions to ``price_history`` and recompute the affected event windows.

    Versions that are already stored are skipped, and a loaded store validates the rest against its
    constraints. If no event study has run yet, a full study runs so that announcements whose bars
    never arrive also get windows.
    """
    rules = event_study.get_stored_rules(snapshot, rules)
    for table in ("price_history", "event_windows"):
        snapshot = snapshot.create(table, get_table_schema(table))
    agg_exprs = F.min("id"), F.max("id"), F.collect_set(month_of("trade_date"))
    min_id, max_id, months = batch.agg(*agg_exprs).first()
    candidate_bars = snapshot.read("price_history", [*months, SUPERSEDED])
    existing_bars = prefilter_by_keys(
        candidate_bars.filter(F.col("id").between(min_id, max_id)), batch.select("id")
    )
    validated_snapshot, bars = validate_incoming_rows(
        snapshot, "price_history", batch, existing_bars
    )
    staged = validated_snapshot.stage(
        Append("price_history", assign_bar_partitions(bars))
    )
    if event_study.QUARANTINE_TABLE not in snapshot:
        return event_study.stage_full_study(staged, rules)
    affected_events = events_affected_by_prices(staged, bars, rules)
    updated_snapshot, _ = event_study.stage_partial_study(
        staged, [affected_events], rules
    )
    return updated_snapshot


def revise_benchmark(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
    """Like :func:`revise_windows`, but for new bar versions in ``benchmark_history``."""
    rules = event_study.get_stored_rules(snapshot)
    for table in ("benchmark_history", "event_windows"):
        snapshot = snapshot.create(table, get_table_schema(table))
    staged = stage_index_bars(snapshot, batch)
    if event_study.QUARANTINE_TABLE not in snapshot:
        return event_study.stage_full_study(staged, rules)
    affected_events = events_affected_by_index(snapshot, staged, rules)
    updated_snapshot, _ = event_study.stage_partial_study(
        staged, [affected_events], rules
    )
    return updated_snapshot
