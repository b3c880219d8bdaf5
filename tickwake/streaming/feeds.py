"""Feed definitions: the source tables and target table of each stream."""

from tickwake.plans.returns import COMPANY_DAY
from tickwake.streaming import announcements, prices, summaries
from tickwake.streaming.runner import Feed

INTAKE_FEED = Feed(
    announcements.INTAKE_FIGURES_TABLE,
    announcements.take_in_messages,
    streamed=["announcement_inbox"],
    static=["companies"],
)
BURSTS_FEED = Feed(
    announcements.BURSTS_TABLE,
    announcements.merge_bursts,
    streamed=["guidance_events"],
    prepare=lambda events: events.select(COMPANY_DAY),
)
FILINGS_FEED = Feed(
    announcements.TIMELY_FILINGS_TABLE,
    announcements.match_filings,
    streamed=["guidance_events", "source_documents"],
    prepare=announcements.events_and_filings,
)
BARS_FEED = Feed(
    prices.CURRENT_BARS_TABLE, prices.upsert_bars, streamed=["price_history"]
)
WINDOWS_FEED = Feed(
    "event_windows",
    prices.revise_windows,
    streamed=["price_history"],
    static=["guidance_events", "guidance_metrics", "benchmark_history"],
)
BENCHMARK_FEED = Feed(
    "benchmark_history",
    prices.revise_benchmark,
    streamed=["benchmark_history"],
    static=["guidance_events", "guidance_metrics", "price_history"],
)
SECTORS_FEED = Feed(
    summaries.SECTOR_REACTIONS_TABLE,
    summaries.track_sector_reactions,
    streamed=["guidance_events"],
    static=["companies", "guidance_metrics", "price_history", "benchmark_history"],
    prepare=lambda events: events.drop("source_url"),
)
TIMELINE_FEED = Feed(
    summaries.REVISION_COUNTS_TABLE,
    summaries.count_revisions,
    streamed=["guidance_metrics"],
    static=["companies", "guidance_events"],
)

FEEDS = {
    feed.table: feed
    for feed in (
        INTAKE_FEED,
        BURSTS_FEED,
        FILINGS_FEED,
        BARS_FEED,
        WINDOWS_FEED,
        BENCHMARK_FEED,
        SECTORS_FEED,
        TIMELINE_FEED,
    )
}
