"""Ingest vendor prices and refresh the event windows that depend on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.domain import StudyRules
from tickwake.jobs.companies import with_company_ids
from tickwake.jobs.event_study import (
    WINDOW_CHANGES_TABLE,
    stage_partial_study,
    get_stored_rules,
)
from tickwake.operators.joins import join_lookup
from tickwake.operators.repeats import (
    deduplicate_sparse_versions,
    split_possible_duplicates,
)
from tickwake.operators.versions import latest_messages
from tickwake.plans.reach import events_affected_by_prices
from tickwake.sources.ids import MAX_SOURCE_ID
from tickwake.sources.layouts import (
    IN_PLACE,
    MONTH_COLUMN,
    SUPERSEDED,
    UNPLACED,
    month_of,
)
from tickwake.sources.price_lines import parse_price_lines
from tickwake.sources.schemas import BAR_FIELDS, get_field_names
from tickwake.sources.store import Append, Change, Replace, Snapshot, Store, Upsert
from tickwake.workspace import materialize

BAR_KEY = ["company_id", "trade_date"]
REJECTED = "rejected_price_lines"

# Metadata columns that identify the vendor line a stored bar came from.
_LINE_METADATA_COLUMNS = {"sent_at": "_sent_at", "message_id": "_message_id"}
_MESSAGE_ID_COLUMN = _LINE_METADATA_COLUMNS["message_id"]


def assign_bar_partitions(versions: DataFrame) -> DataFrame:
    """Assign bar versions to month partitions, or to ``SUPERSEDED`` if the batch has a newer one.

    The month partitions then gain at most one bar per company and day, however many versions it
    has. Only bars that may have multiple versions are compared.
    """
    possible_duplicates, unique_bars = split_possible_duplicates(versions, BAR_KEY)
    duplicate_keys = (
        possible_duplicates.groupBy(*BAR_KEY)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter("first_id < last_id")
    )
    joined = join_lookup(
        possible_duplicates,
        duplicate_keys.drop("first_id"),
        BAR_KEY,
        "left",
        spread_by="id",
    )
    month = F.when(F.col("id") < F.col("last_id"), SUPERSEDED).otherwise(
        month_of("trade_date")
    )
    assigned = joined.select(
        *versions.drop(MONTH_COLUMN).columns, month.alias(MONTH_COLUMN)
    )
    if IN_PLACE in versions.columns:
        assigned = assigned.withColumn(IN_PLACE, F.lit(False)).unionByName(
            unique_bars.filter(IN_PLACE)
        )
        unique_bars = unique_bars.filter(~F.col(IN_PLACE))
    return assigned.unionByName(
        unique_bars.withColumn(MONTH_COLUMN, month_of("trade_date"))
    )


def screen_price_lines(inbox: DataFrame, companies: DataFrame) -> DataFrame:
    """Parse and validate each line, adding its ``company_id`` and a ``reason`` if it is invalid."""
    unknown_company_reason = F.when(F.isnull("company_id"), "unknown_company")
    lines = with_company_ids(parse_price_lines(inbox), companies)
    return lines.withColumn("reason", F.coalesce("reason", unknown_company_reason))


def quarantine_invalid_lines(validated: DataFrame) -> Change:
    """Quarantine each invalid raw line once with its reason, and remove lines that are now valid."""
    invalid = validated.filter(F.isnotnull("reason"))
    lines = invalid.select(
        "message_id", "sent_at", "file_name", "raw_line", "reason"
    ).distinct()
    return Upsert(REJECTED, lines, ["message_id"], covering=validated)


def stage_price_lines(
    snapshot: Snapshot, inbox: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Merge vendor lines into the price history. Returns the staged snapshot and the bars written.

    The latest valid line per company and day is appended as a new version of that bar, unless a
    later line has already been merged. Its id is higher than any source id, including those of
    future loads. Stored bars are never rewritten. Corrections span all months, so the lines are
    stored together, in one file per bucket, until the store is compacted.
    """
    max_id = snapshot.highest_id("price_history", at_least=MAX_SOURCE_ID)
    validated = screen_price_lines(inbox, snapshot.read("companies"))
    validated = materialize(
        validated.withColumn("id", F.monotonically_increasing_id() + max_id + 1)
    )
    valid = validated.filter(F.isnull("reason")).select(
        "id", *BAR_KEY, *get_field_names(BAR_FIELDS), *_LINE_METADATA_COLUMNS
    )
    lines = latest_messages(valid, BAR_KEY).withColumnsRenamed(_LINE_METADATA_COLUMNS)
    if _MESSAGE_ID_COLUMN in snapshot.tables["price_history"].struct.names:
        months = valid.agg(F.collect_set(month_of("trade_date"))).first()[0]
        lines = _filter_newer_lines(
            lines, snapshot.read("price_history", [*months, UNPLACED], notes=True)
        )
    append = Append("price_history", lines.withColumn(MONTH_COLUMN, F.lit(UNPLACED)))
    return snapshot.stage(append, quarantine_invalid_lines(validated)), lines


def get_bars_with_actions(snapshot: Snapshot) -> DataFrame:
    """Return current bars marked ``inserted`` or ``updated`` by their latest line, else ``kept``."""
    line_action = F.when(F.count("*") == 1, "inserted").otherwise("updated")
    versions = snapshot.read("price_history", notes=True)
    is_vendor_line = (
        F.isnotnull(_MESSAGE_ID_COLUMN)
        if _MESSAGE_ID_COLUMN in versions.columns
        else F.lit(False)
    )
    action = F.when(F.max_by(is_vendor_line, "id"), line_action).otherwise("kept")
    single_version_action = F.when(is_vendor_line, "inserted").otherwise("kept")
    return deduplicate_sparse_versions(
        versions,
        BAR_KEY,
        get_field_names(BAR_FIELDS),
        action=(action, single_version_action),
    )


def upsert_price_lines(store: Store, inbox: DataFrame) -> Snapshot:
    """Upsert new, late-arriving and corrected bars into the store. The upsert is idempotent."""
    staged, _ = stage_price_lines(store.snapshot(), inbox)
    return staged.publish()


def refresh_windows(
    store: Store, inbox: DataFrame, rules: StudyRules | None = None
) -> Snapshot:
    """Merge vendor lines and rerun the study only for the announcements that they can affect.

    The resulting windows match a full run. The ``window_changes`` table reports the differences.
    """
    before = store.snapshot()
    rules = get_stored_rules(before, rules)
    merged, bars = stage_price_lines(before, inbox)
    after, changes = stage_partial_study(
        merged, [events_affected_by_prices(merged, bars, rules)], rules
    )
    return after.stage(Replace(WINDOW_CHANGES_TABLE, changes)).publish()


def _filter_newer_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``lines`` that are newer than every ``stored`` line for the same bar."""
    message_order = F.struct(*_LINE_METADATA_COLUMNS.values())
    last_merged = (
        stored.filter(F.isnotnull(_MESSAGE_ID_COLUMN))
        .groupBy(*BAR_KEY)
        .agg(F.max(message_order).alias("merged"))
    )
    is_newer = F.isnull("merged") | (message_order > F.col("merged"))
    return lines.join(last_merged, BAR_KEY, "left").filter(is_newer).drop("merged")
