"""Ingest company records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.jobs.merge_log import MergeLog
from tickwake.operators.joins import join_lookup
from tickwake.quality.rules import reasons, value_checks
from tickwake.sources.ids import generate_store_ids
from tickwake.sources.schemas import COMPANY_FIELDS
from tickwake.sources.store import Snapshot, Store, Upsert
from tickwake.workspace import materialize

REJECTED = "rejected_company_messages"
MERGE_LOG = MergeLog("company_merges", ("ticker",))


def with_company_ids(messages: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_id`` to each message by exact ``ticker`` match, or null if there is no match."""
    tickers = companies.selectExpr("ticker", "id AS company_id")
    return join_lookup(messages, tickers, ["ticker"], "left", spread_by="message_id")


def upsert_companies(store: Store, inbox: DataFrame) -> Snapshot:
    """Upsert an inbox of company records into the store. The upsert is idempotent."""
    return stage_companies(store.snapshot(), inbox).publish()


def stage_companies(snapshot: Snapshot, inbox: DataFrame) -> Snapshot:
    """Stage an upsert of full company records by exact ticker, using the latest valid message.

    An existing company keeps its ``id`` and ``created_at``. Invalid messages are quarantined with
    their ``reasons``.
    """
    companies = snapshot.read("companies")
    validated = inbox.withColumn("reasons", reasons(value_checks(COMPANY_FIELDS)))
    is_valid = F.size("reasons") == 0
    is_existing = F.isnotnull("stored_id")
    merged = materialize(
        MERGE_LOG.winners(snapshot, validated.filter(is_valid).drop("reasons"))
        .join(
            companies.selectExpr("ticker", "id AS stored_id", "created_at"),
            "ticker",
            "left",
        )
        .withColumns(
            {
                "id": F.coalesce(
                    "stored_id", generate_store_ids(companies.select("id"))
                ),
                "created_at": F.when(is_existing, F.col("created_at")).otherwise(
                    F.localtimestamp()
                ),
            }
        )
    )
    return snapshot.stage(
        Upsert("companies", merged, ["id"]),
        MERGE_LOG.record(merged, is_existing),
        Upsert(REJECTED, validated.filter(~is_valid).distinct(), ["message_id"]),
    )
