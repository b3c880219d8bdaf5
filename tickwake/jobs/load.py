"""Load source tables into the store, enforcing the schema's constraints."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.concurrency import run_concurrently
from tickwake.jobs.event_study import (
    QUARANTINE_TABLE,
    find_pending_events,
    stage_partial_study,
    get_stored_rules,
)
from tickwake.jobs.prices import assign_bar_partitions
from tickwake.jobs.schema import rebucket_if_needed, with_store_tables
from tickwake.operators.counts import row_counts
from tickwake.operators.joins import (
    fits_one_task,
    selective_join,
    join_groups,
    join_lookup,
    materialize_lookup,
)
from tickwake.operators.repeats import split_possible_duplicates
from tickwake.plans.reach import events_affected_by_index, events_affected_by_prices
from tickwake.quality.constraints import broken_constraints, build_violations
from tickwake.sources.files import Overlay, Tables
from tickwake.sources.ids import split_by_block_checksum, find_unstored_ids
from tickwake.sources.layouts import IN_PLACE
from tickwake.sources.schemas import SOURCE_TABLES, STORE_TABLES, get_table_schema
from tickwake.sources.store import Append, Replace, Snapshot, Store
from tickwake.workspace import COMPACT_CODEC, materialize, materialize_columns


class _ValidationResult(NamedTuple):
    """A table's accepted rows, and the ``id`` and ``reasons`` of its rejected rows."""

    accepted: DataFrame
    refused: DataFrame


def load_tables(source: Tables, store: Store) -> Snapshot:
    """Append the valid source rows that are not yet stored, atomically across all tables.

    The source may have grown since the last load, and the store may have ingested its inboxes in
    the meantime. Stored rows are not modified, so companies and bars from the inboxes take
    precedence. If a study has already run, new metrics and the announcements affected by new bars
    are studied, and the results are published with the rows. The load is idempotent. The number of
    price buckets scales with the size of the source.

    A new row goes to ``rejected_<table>`` with its ``reasons`` if it violates a constraint, if its
    id or ticker is ``taken`` by a different stored row, or if its parent is rejected.
    """
    before = with_store_tables(store.snapshot())
    results = _validate_tables(source, before)
    changes = []
    source_counts = {"price_history": source.read("price_history").count()}
    for table, (new_rows, rejections) in results.items():
        if "created_at" in new_rows.columns:
            new_rows = new_rows.withColumn(
                "created_at", F.coalesce("created_at", F.localtimestamp())
            )
        if table == "price_history":
            new_rows = assign_bar_partitions(new_rows)
        if table == "guidance_metrics" and not fits_one_task(new_rows):
            # Metrics have no month until they are studied, so there is no key to repartition by.
            new_rows = new_rows.withColumn(IN_PLACE, F.lit(True))
        rejected_rows = _join_on_id(source.read(table), rejections)
        changes += [
            Append(table, new_rows, source_counts.get(table)),
            Replace(f"rejected_{table}", rejected_rows),
        ]
    staged = rebucket_if_needed(before.stage(*changes), source_counts["price_history"])
    if QUARANTINE_TABLE in before:
        rules = get_stored_rules(before)
        events = [
            find_pending_events(staged),
            events_affected_by_prices(before, results["price_history"].accepted, rules),
            events_affected_by_index(before, staged, rules),
        ]
        staged, _ = stage_partial_study(staged, events)
    return staged.publish()


def with_constraints(snapshot: Snapshot, table: str) -> Snapshot:
    """Add ``rejected_<table>`` to the snapshot, which enables validation of incoming rows."""
    return snapshot.create(
        f"rejected_{table}", get_table_schema(table).add("reasons", "string")
    )


def validate_incoming_rows(
    snapshot: Snapshot, table: str, rows: DataFrame, stored: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Find and validate a source table's new ``rows``, given the ``stored`` rows with nearby ids.

    Returns the snapshot with the rejected rows staged, and the rows to store. A loaded table
    enforces the load's constraints and excludes previously rejected rows; others accept any row.
    """
    candidates, stored_candidates, new_rows = split_by_block_checksum(
        table, rows, stored
    )
    rejected_table = f"rejected_{table}"
    unstored_ids = materialize_lookup(
        find_unstored_ids(table, candidates, stored_candidates)
    )
    possible_duplicates, unique_rows = split_possible_duplicates(new_rows, ["id"])
    to_deduplicate = join_groups(
        candidates, unstored_ids, ["id"], "left_semi"
    ).unionByName(possible_duplicates)
    rows = materialize(to_deduplicate.distinct()).unionByName(unique_rows)
    if rejected_table not in snapshot:
        return snapshot, rows
    rows = _join_on_id(rows, snapshot.read(rejected_table).select("id"), "left_anti")
    violations = broken_constraints(Overlay(snapshot, {table: rows}), table)
    rejections = materialize_lookup(
        _aggregate_reasons(
            violations.union(
                build_violations(unstored_ids.filter("taken"), "id", "taken")
            )
        )
    )
    staged = snapshot.stage(Append(rejected_table, _join_on_id(rows, rejections)))
    return staged, _join_on_id(rows, rejections, "left_anti")


def summarize_load(source: Tables, snapshot: Snapshot) -> DataFrame:
    """Count each table's source rows, stored rows and rows rejected by the last load."""
    summaries = []
    for table in STORE_TABLES:
        loaded = snapshot.read(table)
        is_source_table = table in SOURCE_TABLES
        counts = row_counts(
            rows_read=source.read(table) if is_source_table else loaded.limit(0),
            rows_loaded=loaded if is_source_table else loaded.limit(0),
            rows_rejected=(
                snapshot.read(f"rejected_{table}")
                if is_source_table
                else loaded.limit(0)
            ),
        )
        summaries.append(counts.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, summaries)


def _validate_tables(
    source: Tables, snapshot: Snapshot
) -> dict[str, _ValidationResult]:
    """Validate all tables in dependency order. Tables with validated parents run concurrently."""
    results: dict[str, _ValidationResult] = {}

    def is_ready(table: str) -> bool:
        parents = {field.parent for field in SOURCE_TABLES[table] if field.parent}
        return table not in results and parents <= results.keys()

    def validate_table(table: str) -> _ValidationResult:
        rows = source.read(table)
        violations = _find_table_violations(source, table, results)
        if snapshot.tables[table].folders:
            rows, violations = _validate_against_store(
                table, rows, violations, snapshot.read(table)
            )
        rejections = materialize_lookup(_aggregate_reasons(violations))
        return _ValidationResult(_join_on_id(rows, rejections, "left_anti"), rejections)

    while ready_tables := list(filter(is_ready, SOURCE_TABLES)):
        results.update(
            zip(
                ready_tables,
                run_concurrently(snapshot.store.spark, validate_table, ready_tables),
            )
        )
    return results


def _find_table_violations(
    source: Tables, table: str, parent_results: Mapping[str, _ValidationResult]
) -> DataFrame:
    """Return a source table's constraint violations, including rows whose parent was rejected."""
    violations = broken_constraints(source, table)
    for field in SOURCE_TABLES[table]:
        if field.parent:
            rejected_parents = parent_results[field.parent].refused.select(
                F.col("id").alias(field.name)
            )
            children = selective_join(
                source.read(table),
                rejected_parents,
                [field.name],
                "left_semi",
                spread_by="id",
            )
            violations = violations.unionByName(
                build_violations(children, field.name, "rejected_parent")
            )
    return violations


def _validate_against_store(
    table: str, rows: DataFrame, violations: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows not yet stored and their violations, including conflicts with stored rows.

    A stored row is not revalidated unless its id is now duplicated in the source.
    """
    candidates, stored_candidates, known_new_rows = split_by_block_checksum(
        table, rows, stored, violations.selectExpr("row_id AS id")
    )
    unstored_ids = materialize_lookup(
        find_unstored_ids(table, candidates, stored_candidates)
    )
    new_rows = join_groups(candidates, unstored_ids, ["id"], "left_semi")
    if not fits_one_task(new_rows):
        new_rows = materialize_columns(new_rows, "load", COMPACT_CODEC)
    new_rows = new_rows.unionByName(known_new_rows)
    joined_violations = violations.join(
        unstored_ids.withColumnRenamed("id", "row_id"), "row_id", "left"
    )
    violation_dfs = [
        joined_violations.filter("taken IS NOT NULL OR column_name = 'id'").drop(
            "taken"
        ),
        build_violations(unstored_ids.filter("taken"), "id", "taken"),
    ]
    for field in SOURCE_TABLES[table]:
        if field.unique and field.name != "id":
            existing_values = stored.select(field.name)
            conflicts = join_lookup(
                new_rows, existing_values, [field.name], "left_semi", spread_by="id"
            )
            violation_dfs.append(build_violations(conflicts, field.name, "taken"))
    return new_rows, reduce(DataFrame.unionByName, violation_dfs)


def _join_on_id(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    return selective_join(rows, lookup, ["id"], how, nulls_match=True)


def _aggregate_reasons(violations: DataFrame) -> DataFrame:
    reasons = F.sort_array(F.collect_set(F.concat_ws(": ", "column_name", "rule")))
    return violations.groupBy(F.col("row_id").alias("id")).agg(
        F.array_join(reasons, "; ").alias("reasons")
    )
