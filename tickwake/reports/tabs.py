"""The five report tabs. Each builds named datasets from the rows matching its requests' filters.

Sector and revision filters apply to every dataset. A request's metric type and window apply only
to charts that show a single one. Where possible, rows are pre-aggregated or deduplicated first,
so that only the reduced result is replicated per request.
"""

from collections.abc import Callable, Collection
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.concurrency import run_concurrently
from tickwake.domain import DEFAULT_METRIC, DEFAULT_WINDOW
from tickwake.plans.dataset import figures_at
from tickwake.reports import overview, reactions
from tickwake.reports.detail import DETAIL_COLUMNS, get_all_window_details
from tickwake.reports.filters import RequestMatcher
from tickwake.sources.store import Replace, Snapshot
from tickwake.workspace import materialize

ANSWERS_TABLE = "request_answers"

_REQUEST_KEYS = ["request_id"]
_FILTER_COLUMNS = ["sector", "revision_type"]
# Headline card columns in display order, and the status messages for requests with no results.
_CARD_COLUMNS = ("events_card", "companies_card", "raised_card", "day1_card")
_MESSAGES = {
    "no_rows": "No data matches the current filters.",
    "unknown_tab": "Unknown tab",
}


class _TabInputs(NamedTuple):
    """The dataset, its return frequencies, and a function that joins rows to matching requests."""

    dataset: DataFrame
    tallies: DataFrame
    requested: Callable[[DataFrame], DataFrame]


def _chosen_window() -> Column:
    return F.coalesce("chosen_window", F.lit(DEFAULT_WINDOW))


def _build_overview_tab(rows: _TabInputs) -> dict[str, DataFrame]:
    metrics_df = figures_at(rows.dataset, DEFAULT_WINDOW)
    summary_df = rows.requested(
        materialize(overview.summarize_by_sector_and_revision(metrics_df))
    )
    headlines_df = materialize(
        overview.compute_headlines_from_summary(summary_df, _REQUEST_KEYS)
    )
    return {
        "headlines": overview.cast_headlines_to_double(headlines_df),
        "cards": overview.format_headlines_as_cards(headlines_df, _REQUEST_KEYS),
        "revision_mix": overview.revision_mix(summary_df, _REQUEST_KEYS),
        "timeline": overview.count_monthly_revisions(summary_df, _REQUEST_KEYS),
    }


def _build_revisions_tab(rows: _TabInputs) -> dict[str, DataFrame]:
    matched_df = rows.requested(rows.dataset)
    metric = F.coalesce("chosen_metric", F.lit(DEFAULT_METRIC))
    return {
        "points": reactions.get_scatter_points(
            matched_df, metric, _chosen_window(), _REQUEST_KEYS
        ),
        "boxes": reactions.compute_box_statistics(
            rows.requested(rows.tallies), _REQUEST_KEYS
        ),
    }


def _build_reactions_tab(rows: _TabInputs) -> dict[str, DataFrame]:
    matched_df = rows.requested(rows.tallies)
    filtered_df = matched_df.filter(
        "chosen_metric IS NULL OR chosen_metric = metric_type"
    )
    return {"boxes": reactions.compute_box_statistics(filtered_df, _REQUEST_KEYS)}


def _build_sectors_tab(rows: _TabInputs) -> dict[str, DataFrame]:
    matched_df = rows.requested(materialize(reactions.sum_returns(rows.dataset)))
    return {
        "ranking": reactions.rank_sectors(matched_df, _chosen_window(), _REQUEST_KEYS),
        "grid": reactions.pivot_sector_returns(
            matched_df, _chosen_window(), _REQUEST_KEYS
        ),
    }


def _build_data_tab(rows: _TabInputs) -> dict[str, DataFrame]:
    details_df = rows.requested(get_all_window_details(rows.dataset))
    return {"details": details_df.select(*_REQUEST_KEYS, *DETAIL_COLUMNS)}


# The first dataset each builder returns is the tab's primary dataset.
TAB_BUILDERS: dict[str, Callable[[_TabInputs], dict[str, DataFrame]]] = {
    "overview": _build_overview_tab,
    "revisions": _build_revisions_tab,
    "reactions": _build_reactions_tab,
    "sectors": _build_sectors_tab,
    "data": _build_data_tab,
}


def stage_tabs(
    snapshot: Snapshot,
    dataset: DataFrame,
    requests_df: DataFrame,
    tabs: Collection[str] = TAB_BUILDERS,
    prefix: str = "",
) -> Snapshot:
    """Stage each tab's datasets as ``<tab>_<dataset>`` tables, covering all requests for that tab.

    For these requests and those for unknown tabs, ``request_answers`` records ``kept_rows`` and
    the first ``status`` that applies: ``no_rows``, ``unknown_tab``, ``empty_chart`` (the primary
    dataset is empty, though the others may not be) or ``ok``. It also holds the overview cards
    and a ``message`` for the first two statuses. Unless only the reactions tab is built,
    ``dataset`` is scanned several times, so it should be stored or materialized. ``prefix`` is
    prepended to all table names.
    """

    def compute_frequencies() -> DataFrame:
        if {"revisions", "reactions"}.isdisjoint(tabs):
            return dataset.withColumn("copies", F.lit(1))
        return reactions.compute_return_frequencies(
            dataset, [*_FILTER_COLUMNS, "metric_type"]
        )

    spark = dataset.sparkSession
    setup_tasks = [compute_frequencies, partial(RequestMatcher, requests_df)]
    frequencies_df, matcher = run_concurrently(spark, lambda task: task(), setup_tasks)

    def build_tab_changes(tab: str) -> list[Replace]:
        datasets = TAB_BUILDERS[tab](
            _TabInputs(dataset, frequencies_df, partial(matcher.match, tab=tab))
        )
        return [Replace(f"{prefix}{tab}_{name}", df) for name, df in datasets.items()]

    changes = run_concurrently(spark, build_tab_changes, tabs)
    staged = snapshot.stage(*chain.from_iterable(changes))
    group_counts_df = frequencies_df.groupBy(*_FILTER_COLUMNS).agg(
        F.sum("copies").alias("count")
    )
    request_counts_df = matcher.match(group_counts_df).select(*_REQUEST_KEYS, "count")
    chart_flag_dfs = [
        staged.read(primary.table)
        .selectExpr(*_REQUEST_KEYS, "true AS drawn")
        .distinct()
        for primary, *_ in changes
    ]
    card_dfs = [staged.read(f"{prefix}overview_cards")] if "overview" in tabs else []

    is_other_tab = F.coalesce(
        F.col("tab").isin(*(TAB_BUILDERS.keys() - tabs)), F.lit(False)
    )
    answers_df = _build_request_answers(
        requests_df, [request_counts_df, *chart_flag_dfs, *card_dfs]
    ).filter(~is_other_tab)
    if prefix + ANSWERS_TABLE in snapshot:
        answers_df = answers_df.unionByName(
            snapshot.read(prefix + ANSWERS_TABLE).filter(is_other_tab)
        )
    return staged.stage(Replace(prefix + ANSWERS_TABLE, answers_df))


def _build_request_answers(
    requests_df: DataFrame, result_dfs: list[DataFrame]
) -> DataFrame:
    """Aggregate row counts, non-empty chart flags and cards into one row per request."""
    base_df = requests_df.selectExpr(
        *_REQUEST_KEYS, "tab", "int(NULL) AS position", "string(NULL) AS value"
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs, base_df
    )
    tab = F.max("tab")
    row_count = F.coalesce(F.sum("count"), F.lit(0))
    status = (
        F.when(row_count == 0, "no_rows")
        .when(F.isnull(tab) | ~tab.isin(*TAB_BUILDERS), "unknown_tab")
        .when(F.bool_or("drawn"), "ok")
        .otherwise("empty_chart")
    )
    message = F.coalesce(
        *(F.when(status == name, text) for name, text in _MESSAGES.items())
    )
    cards = [
        F.max(F.when(F.col("position") == position, F.col("value"))).alias(name)
        for position, name in enumerate(_CARD_COLUMNS, start=1)
    ]
    return combined_df.groupBy(*_REQUEST_KEYS).agg(
        tab.alias("tab"),
        row_count.alias("kept_rows"),
        status.alias("status"),
        message.alias("message"),
        *cards,
    )
