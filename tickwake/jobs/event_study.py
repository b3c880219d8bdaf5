"""Run the event study on the store: normalize metrics, write windows, quarantine skipped metrics."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.concurrency import run_concurrently
from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.jobs.rewrite import Rewrite, plan_rewrite
from tickwake.operators.counts import row_counts
from tickwake.operators.joins import selective_join
from tickwake.operators.repeats import (
    bitmap_mask,
    bitmap_block,
    deduplicate_sparse_versions,
)
from tickwake.plans.normalize import FILLED_COLUMNS
from tickwake.plans.returns import (
    COMPANY_DAY,
    RETURN_COLUMNS,
    reactions,
    get_window_prices,
)
from tickwake.plans.scope import prune_tables_to_events, read_store_tables
from tickwake.plans.study import NO_EVENT, explode_windows, build_study_metrics
from tickwake.sources.files import Overlay, Tables, conform_to_schema
from tickwake.sources.ids import window_id
from tickwake.sources.layouts import MONTH_COLUMN, UNPLACED, month_of
from tickwake.sources.schemas import METRIC_FIELDS, get_field_names, get_table_schema
from tickwake.sources.store import Change, Replace, Snapshot, Store
from tickwake.workspace import COMPACT_CODEC, materialize_columns

QUARANTINE_TABLE = "quarantined_metrics"
WINDOW_CHANGES_TABLE = "window_changes"

_METRIC_COLUMNS = ["metric_id", "event_id", *get_field_names(METRIC_FIELDS)]
_RULES_SETTING = "study_rules"
# Metadata column on each stored metric: a bitmask of the columns derived by the study rather than
# supplied by the issuer.
_DERIVED_MASK_COLUMN = "_derived"
_DERIVED_BITS = {name: 1 << position for position, name in enumerate(FILLED_COLUMNS)}
# The study's output tables, each mapped to its key column and its metric id column.
RESULT_KEYS = {
    "event_windows": ("id", "metric_id"),
    QUARANTINE_TABLE: ("metric_id", "metric_id"),
    "guidance_metrics": ("id", "id"),
}


class RulesMismatch(ValueError):
    """Raised when an incremental run's rules differ from those used for the stored windows."""


def get_stored_rules(
    snapshot: Snapshot, expected: StudyRules | None = None
) -> StudyRules:
    """Return the rules used for the stored windows, which must match ``expected`` if given."""
    if _RULES_SETTING not in snapshot.settings:
        return expected or DEFAULT_RULES
    rules = StudyRules.from_json(snapshot.settings[_RULES_SETTING])
    if expected not in (None, rules):
        raise RulesMismatch(
            f"the stored windows follow {rules}; only a full study changes that"
        )
    return rules


def run_event_study(store: Store, rules: StudyRules | None = None) -> Snapshot:
    """Run a full study and atomically publish the metrics, windows, quarantine and rules.

    Existing windows are overwritten, so a rerun never duplicates them, even after an interruption.
    ``rules`` defaults to those of the last study.
    """
    return stage_full_study(store.snapshot(), rules).publish()


def stage_full_study(snapshot: Snapshot, rules: StudyRules | None = None) -> Snapshot:
    """Stage a study of all announcements, using each metric's originally supplied values."""
    rules = rules or get_stored_rules(snapshot)
    staged = snapshot.stage(*build_full_study_changes(snapshot, rules))
    return staged.with_setting(_RULES_SETTING, rules.to_json())


def build_full_study_changes(
    snapshot: Snapshot, rules: StudyRules = DEFAULT_RULES
) -> list[Change]:
    """Build the writes for a study of all announcements. Each overwrites a whole table."""
    plan = build_study_plan(snapshot, read_store_tables(snapshot), rules)
    study_metrics = materialize_columns(plan, "study", COMPACT_CODEC)
    return [
        Replace(table, rows)
        for table, rows in _build_result_tables(study_metrics, rules).items()
    ]


def stage_partial_study(
    snapshot: Snapshot, events: Iterable[DataFrame], rules: StudyRules | None = None
) -> tuple[Snapshot, DataFrame]:
    """Stage an incremental study of only the given ``events``, using :func:`get_stored_rules`.

    Only these announcements' month partitions are read from the metric and result tables, and only
    those with changed rows are overwritten. Returns the staged snapshot and the output of
    :func:`diff_windows`.
    """
    rules = get_stored_rules(snapshot, rules)
    selected_events = reduce(
        DataFrame.union, (df.select("id", *COMPANY_DAY) for df in events)
    )
    pruned_tables = prune_tables_to_events(snapshot, selected_events.distinct(), rules)
    plan = build_study_plan(snapshot, pruned_tables, rules, with_orphans=False)
    study_metrics = materialize_columns(plan, "study", COMPACT_CODEC)
    months = [*study_metrics.agg(F.collect_set(MONTH_COLUMN)).first()[0], UNPLACED]
    results = _build_result_tables(study_metrics, rules)
    snapshot = snapshot.create(QUARANTINE_TABLE, results[QUARANTINE_TABLE].schema)

    def plan_table_rewrite(table: str) -> Rewrite:
        key, metric_id_column = RESULT_KEYS[table]
        metric_ids = study_metrics.select(F.col("metric_id").alias(metric_id_column))
        old = selective_join(
            snapshot.read(table, months, notes=True),
            metric_ids,
            [metric_id_column],
            "left_semi",
        )
        return plan_rewrite(snapshot, table, key, old, results[table])

    rewrites = dict(
        zip(
            results, run_concurrently(snapshot.store.spark, plan_table_rewrite, results)
        )
    )
    staged = snapshot.stage(
        *(rewrite.change for rewrite in rewrites.values() if rewrite.change)
    )
    windows_rewrite = rewrites["event_windows"]
    changes = diff_windows(windows_rewrite.outdated, windows_rewrite.fresh)
    return staged.with_setting(_RULES_SETTING, rules.to_json()), changes


def build_study_plan(
    snapshot: Snapshot, tables: Tables, rules: StudyRules, with_orphans: bool = True
) -> DataFrame:
    """Compute the results and month of each metric in ``tables``, a subset of the snapshot.

    If the bars are bucketed, the announcement dates are repartitioned to match, which avoids
    shuffling the bars. Otherwise, a bar with a single version is shuffled once, with its company's
    price series.
    """
    events = event_dates = tables.read("guidance_events")
    bars = None
    if num_buckets := snapshot.tables["price_history"].buckets:
        event_dates = (
            events.select(COMPANY_DAY).distinct().repartition(num_buckets, "company_id")
        )
    else:
        prices = tables.read("price_history")
        bars = deduplicate_sparse_versions(
            prices, ["company_id", "trade_date"], [rules.price_column]
        )
    market_reactions = reactions(
        get_window_prices(
            Overlay(tables, {"guidance_events": event_dates}), rules, bars
        )
    )
    null_mask = F.expr(
        " + ".join(
            f"IF({name} IS NULL, {bit}, 0)" for name, bit in _DERIVED_BITS.items()
        )
    )
    metrics = clear_derived_values(tables.read("guidance_metrics")).withColumn(
        "supplied_gaps", null_mask
    )
    return build_study_metrics(
        metrics, events, market_reactions, rules, with_orphans
    ).select(
        *_METRIC_COLUMNS,
        "windows",
        "reason",
        (F.col("supplied_gaps") - null_mask).alias(_DERIVED_MASK_COLUMN),
        month_of("announcement_date").alias(MONTH_COLUMN),
    )


def clear_derived_values(metrics: DataFrame) -> DataFrame:
    """Null out the values derived by a study. ``metrics`` must be read with its metadata columns."""
    if _DERIVED_MASK_COLUMN not in metrics.columns:
        return metrics
    return metrics.withColumns(
        {
            name: F.expr(f"IF({_DERIVED_MASK_COLUMN} & {bit} > 0, NULL, {name})")
            for name, bit in _DERIVED_BITS.items()
        }
    )


def find_pending_events(snapshot: Snapshot) -> DataFrame:
    """Return the announcements with a metric that no study has processed yet."""
    pending_ids = snapshot.read("guidance_metrics", [UNPLACED]).select(
        F.col("event_id").alias("id")
    )
    return snapshot.read("guidance_events").join(
        pending_ids.distinct(), "id", "left_semi"
    )


def diff_windows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``inserted``, ``deleted`` and ``updated`` windows, with old and new returns."""
    join_keys = ["metric_id", "window_days"]
    returns = F.struct(*RETURN_COLUMNS)
    joined = old.select(*join_keys, returns.alias("old")).join(
        new.select(*join_keys, returns.alias("new")), join_keys, "full"
    )
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *join_keys,
        change_type.otherwise("updated").alias("change"),
        *(F.col("old")[name].alias(f"old_{name}") for name in RETURN_COLUMNS),
        "new.*",
    )


def summarize_run(snapshot: Snapshot) -> DataFrame:
    """Return one row counting the stored events, studied metrics, windows and skipped metrics."""
    windows = snapshot.read("event_windows")
    return row_counts(
        events=snapshot.read("guidance_events"),
        metrics=windows.filter(
            F.col("window_days") == get_stored_rules(snapshot).windows[0]
        ),
        windows=windows,
        skipped=snapshot.read(QUARANTINE_TABLE),
    )


def window_totals(windows: DataFrame) -> DataFrame:
    """Compute counts and exact sums per window to detect missing, partial or duplicate rows.

    Distinct metrics are counted with bitmaps, so one row is shuffled per block of adjacent ids.
    """
    counts = {
        "row_count": F.count("*"),
        "metrics": F.coalesce(
            F.bit_count(F.bit_or(bitmap_mask("metric_id"))), F.lit(0)
        ),
        "abnormal_count": F.count("abnormal_return"),
    }
    sums = {
        name.replace("_return", "_sum"): F.sum(F.col(name).cast("decimal(18,6)"))
        for name in RETURN_COLUMNS
    }
    block_totals = windows.groupBy("window_days", bitmap_block("metric_id")).agg(
        *(total.alias(name) for name, total in (counts | sums).items())
    )
    return block_totals.groupBy("window_days").agg(
        *(F.sum(name).alias(name) for name in counts),
        *(F.sum(name).cast("decimal(28,6)").alias(name) for name in sums),
    )


def simulate_restart(store: Store, writes_before_stop: int = 1) -> Snapshot:
    """Test crash recovery: abort a run between writes, restart it, then run it once more."""
    before = store.snapshot()
    initial_window_count = before.read("event_windows").count()
    before.stage(*build_full_study_changes(before)[:writes_before_stop])

    visible = store.snapshot()
    if (
        visible != before
        or visible.read("event_windows").count() != initial_window_count
    ):
        raise RuntimeError("readers can see the output of a run that never finished")
    run_event_study(store)
    return run_event_study(store)


def _build_result_tables(
    study_metrics: DataFrame, rules: StudyRules
) -> dict[str, DataFrame]:
    """Build the rows of the three result tables from ``study_metrics``."""
    windows = explode_windows(study_metrics.filter(F.isnull("reason")))
    windows_with_ids = windows.withColumn("id", window_id(rules.windows))
    quarantined = study_metrics.filter(F.col("reason") != NO_EVENT)
    metrics = study_metrics.select(*_METRIC_COLUMNS, _DERIVED_MASK_COLUMN, MONTH_COLUMN)
    return {
        "event_windows": conform_to_schema(
            windows_with_ids,
            get_table_schema("event_windows").add(MONTH_COLUMN, "integer"),
        ),
        QUARANTINE_TABLE: quarantined.select(*_METRIC_COLUMNS, "reason", MONTH_COLUMN),
        "guidance_metrics": metrics.withColumnRenamed("metric_id", "id"),
    }
