"""Find the stored events that new or corrected bars may affect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.domain import DEFAULT_RULES, StudyRules
from tickwake.plans.returns import index_bars
from tickwake.plans.scope import collect_months_in_ranges
from tickwake.sources.store import Snapshot
from tickwake.workspace import materialize


def events_affected_by_prices(
    snapshot: Snapshot, bars: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the events whose windows may depend on any of the stock ``bars``.

    Reads only the months up to ``rules.reach_days`` before a bar. Dates are bucketed by that
    range, so a bar can only affect its company's events in the same or the previous bucket.
    """

    def get_date_bucket(column: str) -> Column:
        return F.floor(F.unix_date(column) / (rules.reach_days + 1))

    affected_ranges = materialize(
        bars.groupBy(
            F.col("company_id").alias("company"),
            get_date_bucket("trade_date").alias("period"),
        )
        .agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
        .withColumn("first", F.date_sub("first", rules.reach_days))
        .withColumn("period", F.explode(F.array(F.col("period") - 1, "period")))
    )
    join_conditions = [
        F.col("company_id") == F.col("company"),
        get_date_bucket("announcement_date") == F.col("period"),
        F.col("announcement_date").between(F.col("first"), F.col("last")),
    ]
    events = snapshot.read(
        "guidance_events", collect_months_in_ranges(affected_ranges, "first", "last")
    )
    return events.join(affected_ranges, join_conditions, "left_semi")


def events_affected_by_index(
    old_snapshot: Snapshot, new_snapshot: Snapshot, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the events in ``new_snapshot`` whose benchmark bars changed since ``old_snapshot``."""
    old_bars, new_bars = (
        snapshot.read("benchmark_history") for snapshot in (old_snapshot, new_snapshot)
    )
    date_ranges = materialize(affected_index_ranges(old_bars, new_bars, rules))
    if not date_ranges.filter(F.isnull("first")).isEmpty():
        earliest_date = (
            new_snapshot.read("guidance_events")
            .agg(F.min("announcement_date"))
            .first()[0]
        )
        date_ranges = date_ranges.withColumn(
            "first", F.coalesce("first", F.least(F.lit(earliest_date), "last"))
        )
    # Safe to broadcast: at most one row per calendar day, regardless of the number of events.
    affected_dates = date_ranges.select(
        F.explode(F.sequence(F.unix_date("first"), F.unix_date("last")))
    ).distinct()
    events = new_snapshot.read(
        "guidance_events", collect_months_in_ranges(date_ranges, "first", "last")
    )
    return events.join(
        F.broadcast(affected_dates),
        F.unix_date("announcement_date") == affected_dates[0],
        "left_semi",
    )


def affected_index_ranges(
    old_bars: DataFrame, new_bars: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """For each added or corrected benchmark bar, return the range of dates whose windows include it.

    This is the as-of lookup in reverse. An index has no calendar limit, so the lookback is counted
    in bars: ``first`` is the day after the bar ``max(rules.windows) + 1`` rows earlier, and
    ``last`` is the changed bar's date. If there is no such earlier bar, ``first`` is null and all
    earlier dates are affected. A series has one bar per day, so it fits in a single task.
    """
    is_study_index = F.col("index_name") == rules.index_name
    old_closes = index_bars(old_bars.filter(is_study_index)).selectExpr(
        "trade_date", "close AS known_close"
    )
    index_window = Window.partitionBy("index_name").orderBy("trade_date")
    lookback_date = F.lag("trade_date", max(rules.windows) + 1).over(index_window)
    return (
        index_bars(new_bars.filter(is_study_index))
        .withColumn("first", F.date_add(lookback_date, 1))
        .join(old_closes, "trade_date", "left")
        .filter("NOT close <=> known_close")
        .select("first", F.col("trade_date").alias("last"))
    )
