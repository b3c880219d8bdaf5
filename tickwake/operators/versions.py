"""Deduplicate records to their latest version and generate ids for new records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str],
    *extra_aggs: Column,
    version: str = "id",
) -> DataFrame:
    """Return one row per key with the ``columns`` of its highest ``version``, plus ``extra_aggs``.

    Versions must be unique. This uses an aggregate instead of a window, so partial aggregation
    reduces a heavily duplicated key to one row per task before the shuffle.
    """
    latest_exprs = [
        F.expr(f"max_by(`{name}`, `{version}`) AS `{name}`") for name in columns
    ]
    return df.groupBy(*key_cols).agg(*latest_exprs, *extra_aggs)


def latest_messages(messages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest message per key by ``sent_at``, breaking ties by highest ``message_id``."""
    payload = F.struct(*[name for name in messages.columns if name not in key_cols])
    latest_payload = F.max_by(payload, F.struct("sent_at", "message_id"))
    return (
        messages.groupBy(*key_cols)
        .agg(latest_payload.alias("latest"))
        .select(*key_cols, "latest.*")
    )


def generate_ids(*existing_ids: DataFrame, above: int = 0) -> Column:
    """Generate unique ids greater than ``above`` and all values in the single-column DataFrames.

    The ids are non-consecutive and non-deterministic, so write or materialise the rows before
    reusing them.
    """
    higher_ids = (
        reduce(DataFrame.union, existing_ids).toDF("id").filter(F.col("id") > above)
    )
    return F.monotonically_increasing_id() + (
        (higher_ids.agg(F.max("id")).first()[0] or above) + 1
    )
