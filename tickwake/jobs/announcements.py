"""Ingest announcement messages, each containing an event, its metrics and its filings."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.domain import StudyRules
from tickwake.functions.revisions import default_unit
from tickwake.jobs.companies import with_company_ids
from tickwake.jobs.event_study import stage_partial_study
from tickwake.quality.rules import names_of_true_conditions, value_checks
from tickwake.sources.ids import generate_store_ids
from tickwake.sources.schemas import (
    METRIC_FIELDS,
    FILING_FIELDS,
    TABLES,
    Field,
    get_field_names,
)
from tickwake.sources.store import Append, Change, Snapshot, Store, Upsert
from tickwake.workspace import materialize

ACCEPTED_TABLE = "accepted_announcements"
REJECTED_TABLE = "rejected_announcements"
METRIC_ORIGINS_TABLE = "figure_origins"

_MESSAGE_SCHEMA = TABLES["announcement_inbox"]
_IS_VALID = "size(rules) = 0"


def screen_announcements(messages: DataFrame, companies: DataFrame) -> DataFrame:
    """Deduplicate and validate messages, adding ``company_id`` and an array of violated ``rules``.

    A single invalid metric or filing causes the entire message to be rejected.
    """

    def violates_rule(rule: str) -> Column:
        def any_field_violates(
            fields: Iterable[Field], record: Column | None = None
        ) -> Column:
            violations = [
                check.broken
                for check in value_checks(fields, record)
                if check.rule == rule
            ]
            return reduce(or_, violations, F.lit(False))

        return (
            any_field_violates(_MESSAGE_SCHEMA)
            | F.exists(
                "figures", lambda metric: any_field_violates(METRIC_FIELDS, metric)
            )
            | F.exists(
                "filings", lambda filing: any_field_violates(FILING_FIELDS, filing)
            )
        )

    rules = {
        "missing_value": violates_rule("not_null"),
        "unknown_company": F.isnotnull("ticker") & F.isnull("company_id"),
        "bad_category": violates_rule("category"),
        "too_long": violates_rule("length"),
    }
    enriched = with_company_ids(messages.dropDuplicates(["message_id"]), companies)
    return enriched.withColumn("rules", names_of_true_conditions(rules))


def filter_new_messages(
    snapshot: Snapshot, messages: DataFrame, accepted_table: str
) -> DataFrame:
    """Return the messages that are not already recorded in ``accepted_table``."""
    if accepted_table not in snapshot:
        return messages
    # Deduplicate first so that a heavily duplicated message does not skew the join.
    deduplicated = messages.dropDuplicates(["message_id"])
    return deduplicated.join(snapshot.read(accepted_table), "message_id", "left_anti")


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that passed every validation rule."""
    return validated.filter(_IS_VALID)


def quarantine_rejects(validated: DataFrame, table: str = REJECTED_TABLE) -> Change:
    """Build an upsert that quarantines rejected messages in full, with their violated rules.

    Previously rejected messages that now pass validation are removed from the table.
    """
    rejected = validated.filter(f"NOT {_IS_VALID}").select(
        *get_field_names(_MESSAGE_SCHEMA), "rules"
    )
    return Upsert(table, rejected, ["message_id"], covering=validated)


def explode_metrics(messages: DataFrame, *columns: str) -> DataFrame:
    """Explode messages to one row per metric with a 1-based ``figure_no``, keeping ``columns``."""
    exploded = messages.select(
        "message_id", *columns, F.posexplode("figures").alias("at", "figure")
    )
    return exploded.select(
        "message_id", (F.col("at") + 1).alias("figure_no"), *columns, "figure.*"
    )


def stage_announcements(
    snapshot: Snapshot, inbox: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Append valid new messages as events, metrics and documents, assigning ids and defaults.

    Returns the staged snapshot and the new events.
    """

    def read_ids(table: str, column: str = "id") -> DataFrame:
        return snapshot.read(table).select(column)

    # Include child foreign keys so that a new event never reuses an id that orphaned rows reference.
    event_ids = generate_store_ids(
        read_ids("guidance_events"),
        read_ids("guidance_metrics", "event_id"),
        read_ids("source_documents", "event_id"),
    )
    new_messages = filter_new_messages(snapshot, inbox, ACCEPTED_TABLE)
    validated = screen_announcements(new_messages, snapshot.read("companies"))
    validated = materialize(validated.withColumn("event_id", event_ids))
    accepted = filter_valid_messages(validated)

    events = accepted.withColumns(
        {
            "id": F.col("event_id"),
            "fiscal_year": F.coalesce("fiscal_year", F.year("announcement_date")),
            "created_at": F.localtimestamp(),
        }
    )
    metrics = materialize(
        explode_metrics(accepted, "event_id").withColumns(
            {
                "id": generate_store_ids(read_ids("guidance_metrics")),
                "unit": F.coalesce("unit", default_unit(F.col("metric_type"))),
            }
        )
    )
    documents = accepted.select("event_id", F.inline(F.array_compact("filings")))
    staged = snapshot.stage(
        Append("guidance_events", events),
        Append("guidance_metrics", metrics),
        Append(
            "source_documents",
            documents.withColumn(
                "id", generate_store_ids(read_ids("source_documents"))
            ),
        ),
        Append(ACCEPTED_TABLE, accepted.select("message_id", "event_id")),
        Append(
            METRIC_ORIGINS_TABLE,
            metrics.selectExpr("message_id", "figure_no", "id AS metric_id"),
        ),
        quarantine_rejects(validated),
    )
    return staged, events


def append_announcements(store: Store, inbox: DataFrame) -> Snapshot:
    """Append an inbox of announcements to the store. Reloading the same inbox adds no rows."""
    staged, _ = stage_announcements(store.snapshot(), inbox)
    return staged.publish()


def study_announcements(
    store: Store, inbox: DataFrame, rules: StudyRules | None = None
) -> Snapshot:
    """Ingest announcements, run the event study on only the new events, and publish atomically."""
    staged, events = stage_announcements(store.snapshot(), inbox)
    staged_with_results, _ = stage_partial_study(staged, [events], rules)
    return staged_with_results.publish()


def get_ingested_metrics(snapshot: Snapshot) -> DataFrame:
    """Return the metrics ingested from messages, with their ``message_id`` and ``figure_no``."""
    metrics = snapshot.read("guidance_metrics").withColumnRenamed("id", "metric_id")
    return snapshot.read(METRIC_ORIGINS_TABLE).join(metrics, "metric_id")
