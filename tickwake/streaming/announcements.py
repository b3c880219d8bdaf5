"""Micro-batch handlers for announcement and filing streams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwake.jobs import announcements
from tickwake.operators.joins import (
    join_large_lookup,
    materialize_lookup,
    prefilter_by_keys,
)
from tickwake.plans.normalize import normalize
from tickwake.sources.store import Append, Snapshot, Upsert
from tickwake.workspace import materialize

INTAKE_FIGURES_TABLE = "intake_figures"
INTAKE_ACCEPTED_TABLE = "intake_accepted"
INTAKE_REJECTED_TABLE = "intake_rejected"
BURSTS_TABLE = "announcement_bursts"
TIMELY_FILINGS_TABLE = "timely_filings"
SEEN_EVENTS_TABLE = "seen_events"
WAITING_FILINGS_TABLE = "waiting_filings"


def take_in_messages(snapshot: Snapshot, batch: DataFrame) -> Snapshot:
    """Deduplicate messages, append the normalised metrics of valid ones and quarantine the rest."""
    new_messages = announcements.filter_new_messages(
        snapshot, batch, INTAKE_ACCEPTED_TABLE
    )
    screened = materialize(
        announcements.screen_announcements(new_messages, snapshot.read("companies"))
    )
    valid_messages = announcements.filter_valid_messages(screened)
    metrics = announcements.explode_metrics(
        valid_messages, "company_id", "announcement_date"
    )
    return snapshot.stage(
        Append(INTAKE_FIGURES_TABLE, normalize(metrics)),
        Append(INTAKE_ACCEPTED_TABLE, valid_messages.select("message_id")),
        announcements.quarantine_rejects(screened, INTAKE_REJECTED_TABLE),
    )


def merge_bursts(snapshot: Snapshot, batch: DataFrame, gap_days: int = 3) -> Snapshot:
    """Sessionise each company's announcements into bursts with gaps of at most ``gap_days``.

    New dates and existing bursts are merged as intervals, so a late announcement can merge two
    bursts. A company has at most one interval per calendar day.
    """
    event_date = F.col("announcement_date")
    intervals = batch.groupBy(
        "company_id", event_date.alias("first_date"), event_date.alias("last_date")
    ).agg(F.count("*").alias("events"))
    if BURSTS_TABLE in snapshot:
        intervals = materialize(intervals)
        company_ids = intervals.select("company_id")
        existing_bursts = prefilter_by_keys(
            snapshot.read(BURSTS_TABLE), company_ids
        ).join(company_ids, "company_id", "left_semi")
        intervals = intervals.unionByName(existing_bursts)
    company_window = Window.partitionBy("company_id").orderBy("first_date", "last_date")
    previous_max_date = F.max("last_date").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bursts = (
        intervals.withColumn(
            "after_gap", F.datediff("first_date", previous_max_date) > gap_days
        )
        .withColumn("burst", F.count_if("after_gap").over(company_window))
        .groupBy("company_id", "burst")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("events").alias("events"),
        )
        .drop("burst")
    )
    return snapshot.stage(Upsert(BURSTS_TABLE, bursts, ["company_id"]))


def events_and_filings(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Union the two streams for :func:`match_filings`. Only filings have a ``document_id``."""
    return events.selectExpr("id AS event_id", "company_id", "created_at").unionByName(
        documents.selectExpr(
            "id AS document_id", "event_id", "doc_type", "retrieved_at"
        ),
        allowMissingColumns=True,
    )


def match_filings(
    snapshot: Snapshot, batch: DataFrame, hours_before: int = 24, hours_after: int = 168
) -> Snapshot:
    """Append filings retrieved within a time window around their announcement's ``created_at``.

    Either side can arrive first. A filing is buffered until its announcement arrives, then
    evaluated once. Each batch writes only newly buffered filings and the IDs of released ones.
    """
    new_events = batch.filter("document_id IS NULL").select(
        "event_id", "company_id", "created_at"
    )
    filings = batch.filter(
        "document_id IS NOT NULL AND retrieved_at IS NOT NULL"
    ).select("document_id", "event_id", "doc_type", "retrieved_at")
    events, released_filings = new_events, None
    if SEEN_EVENTS_TABLE in snapshot:
        seen_events = prefilter_by_keys(
            snapshot.read(SEEN_EVENTS_TABLE), filings.select("event_id")
        )
        new_event_ids = materialize_lookup(new_events.select("event_id"))
        released_filings = snapshot.read(WAITING_FILINGS_TABLE).join(
            new_event_ids, "event_id", "left_semi"
        )
        events = events.unionByName(seen_events)
        filings = filings.unionByName(released_filings)
    joined = join_large_lookup(
        filings, events, ["event_id"], "left", spread_by="document_id"
    )
    joined = materialize(joined)
    timely_filings = joined.filter(
        f"retrieved_at BETWEEN created_at - INTERVAL {hours_before:d} HOURS"
        f" AND created_at + INTERVAL {hours_after:d} HOURS"
    ).select("document_id", "event_id", "company_id", "doc_type", "retrieved_at")
    unmatched_filings = joined.filter("company_id IS NULL").select(filings.columns)
    return snapshot.stage(
        Append(TIMELY_FILINGS_TABLE, timely_filings),
        Append(SEEN_EVENTS_TABLE, new_events),
        Upsert(
            WAITING_FILINGS_TABLE,
            unmatched_filings,
            ["document_id"],
            covering=released_filings,
        ),
    )
