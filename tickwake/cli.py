"""Measure how stocks react when companies revise their financial guidance."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tickwake.catalog import get_all_queries
from tickwake.domain import StudyRules
from tickwake.jobs import (
    announcements,
    companies,
    event_study,
    load,
    prices,
    refresh,
    schema,
)
from tickwake.jobs.benchmarks import refresh_benchmark
from tickwake.jobs.captures import (
    merge_captures,
    get_merged_tables,
    with_merged_captures,
)
from tickwake.jobs.compaction import compact_months
from tickwake.jobs.lineage import StaleTable, get_lineages, read_current
from tickwake.jobs.reconcile import StoreDrift, reconcile
from tickwake.jobs.update import update_store
from tickwake.plans.dataset import join_dataset
from tickwake.quality.gate import InvalidDataset
from tickwake.reports.detail import DETAIL_COLUMNS, PAGE_SIZE, browse_details
from tickwake.reports.filters import ReportFilter
from tickwake.reports.stored import (
    STORE_REPORTS,
    ReportOptions,
    build_store_overview,
    build_store_report,
)
from tickwake.reports.views import InvalidQuery, run_sql
from tickwake.session import start_session
from tickwake.sources.database import URL_SETTING, Database
from tickwake.sources.files import SchemaMismatch, SourceFolder, Tables
from tickwake.sources.manifests import ConcurrentPublish
from tickwake.sources.store import MissingTable, Store
from tickwake.streaming.feeds import FEEDS
from tickwake.workspace import new_work_folder

_EXPECTED_ERRORS = (
    ConcurrentPublish,
    InvalidDataset,
    InvalidQuery,
    MissingTable,
    SchemaMismatch,
    StaleTable,
    StoreDrift,
    event_study.RulesMismatch,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Summaries are printed as JSON lines."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickwake").setLevel(logging.INFO)
    try:
        args.run(args)
    except _EXPECTED_ERRORS as error:
        print(f"tickwake: {error}", file=sys.stderr)
        return 1
    return 0


def _create(args: Namespace) -> None:
    """Create the store's seven tables if they do not exist."""
    print(json.dumps({"tables": list(schema.create_tables(_open_store(args)).tables)}))


def _drop(args: Namespace) -> None:
    """Drop the store's tables."""
    schema.drop_tables(_open_store(args))


def _compact(args: Namespace) -> None:
    """Compact monthly partitions fragmented by incremental writes and merge in inbox bars."""
    (schema.compact_tables if args.whole else compact_months)(_open_store(args))


def _reconcile(args: Namespace) -> None:
    """List stored results that differ from a full recompute; fail unless they are repaired."""
    reconciliation = reconcile(_open_store(args).snapshot())
    _write_or_show(reconciliation.drift(), args)
    if args.repair:
        reconciliation.repair()
    elif drift_count := reconciliation.drift().select("metric_id").distinct().count():
        raise StoreDrift(
            f"the results of {drift_count} figures differ from a fresh study"
        )


def _load(args: Namespace) -> None:
    """Load the six source tables, fully or incrementally, enforcing schema constraints."""
    source = _open_validated_source(args)
    _print_summary(
        load.summarize_load(source, load.load_tables(source, _open_store(args)))
    )


def _study(args: Namespace) -> None:
    """Normalize all guidance metrics and compute their event windows."""
    published = event_study.run_event_study(_open_store(args), _resolve_rules(args))
    _print_summary(event_study.summarize_run(published))


def _report(args: Namespace) -> None:
    """Validate and publish the wide dataset and the datasets for the five report tabs."""
    store = _open_store(args)
    if args.requests:
        requests = SourceFolder(store.spark, args.requests).read("report_requests")
    else:
        requests = refresh.build_tab_requests(store.spark, _build_report_filter(args))
    refresh.publish_reports(store, requests, args.merged)


def _republish(args: Namespace) -> None:
    """Republish stale reports using their original requests."""
    refresh.refresh_reports(_open_store(args))


def _status(args: Namespace) -> None:
    """Show the store version each set of reports was built from and whether it is stale."""
    snapshot = _open_store(args).snapshot()
    for name, lineage in get_lineages(snapshot).items():
        status = {
            "version": lineage.version,
            "changed_since": lineage.changed_tables(snapshot),
        }
        print(
            json.dumps({"name": name, "stale": bool(status["changed_since"]), **status})
        )


def _refresh(args: Namespace) -> None:
    """Run the full pipeline: create, load, study, validate and report."""
    published = refresh.run_full_refresh(
        _open_validated_source(args), _open_store(args), _resolve_rules(args)
    )
    _print_summary(event_study.summarize_run(published))


def _ingest(args: Namespace) -> None:
    """Merge an inbox or index bars into the store and update the affected event windows."""
    store = _open_store(args)
    inbox = SourceFolder(store.spark, args.source).read(args.inbox)
    if args.inbox == "announcement_inbox":
        announcements.study_announcements(store, inbox, _resolve_rules(args))
    elif args.inbox == "price_inbox":
        prices.refresh_windows(store, inbox, _resolve_rules(args))
    elif args.inbox == "benchmark_history":
        refresh_benchmark(store, inbox, _resolve_rules(args))
    else:
        companies.upsert_companies(store, inbox)


def _update(args: Namespace) -> None:
    """Ingest the company, announcement and price inboxes and publish them atomically."""
    store = _open_store(args)
    source = SourceFolder(store.spark, args.source)
    index_bars = source.read("benchmark_history") if args.index_bars else None
    _print_summary(event_study.summarize_run(update_store(store, source, index_bars)))


def _merge_captures(args: Namespace) -> None:
    """Publish deduplicated copies of the announcement tables from the store or a source."""
    if args.source or args.database:
        merge_captures(_open_validated_source(args), _open_store(args))
    else:
        with_merged_captures(_open_store(args).snapshot()).publish()


def _stream(args: Namespace) -> None:
    """Update a table as new files arrive, resuming from the last checkpoint."""
    store, feed = _open_store(args), FEEDS[args.table]
    source = SourceFolder(store.spark, args.source)
    if args.every:
        feed.start(source, store, args.every, args.files_per_batch).awaitTermination()
    else:
        feed.catch_up(source, store, args.files_per_batch)


def _show(args: Namespace) -> None:
    """List the store's tables, or show or export one."""
    snapshot = _open_store(args).snapshot()
    if args.table:
        df = (
            snapshot.read(args.table)
            if args.stale
            else read_current(snapshot, args.table)
        )
        _write_or_show(df, args)
    else:
        print("\n".join(snapshot.tables))


def _sql(args: Namespace) -> None:
    """Run a Spark SQL query against the store's seven tables."""
    _write_or_show(run_sql(_open_store(args).snapshot(), args.query), args)


def _query(args: Namespace) -> None:
    """Run a built-in query on a source folder, or a report on a store's event windows."""
    options = ReportOptions(_build_report_filter(args), args.bins)
    if args.source:
        if options != ReportOptions() or args.merged:
            args.refuse(
                "the report filters, --merged and --bins apply only with --store"
            )
        _write_or_show(
            get_all_queries()[args.name](start_session(args.master), args.source), args
        )
    elif args.name == "store_analytics":
        _write_or_show(build_store_overview(_get_report_tables(args), options), args)
    elif args.name in STORE_REPORTS:
        _write_or_show(
            build_store_report(_get_report_tables(args), args.name, options), args
        )
    else:
        args.refuse(f"a store answers only store_analytics, {', '.join(STORE_REPORTS)}")


def _browse(args: Namespace) -> None:
    """Filter, sort and paginate the store's detail table."""
    dataset = join_dataset(_get_report_tables(args))
    request = _build_report_filter(args).as_request(dataset.sparkSession, "data")
    details = browse_details(
        dataset, request, args.where, args.sort, args.descending, args.page
    )
    _write_or_show(details.drop("request_id").orderBy("position"), args)


def _queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _open_store(args: Namespace) -> Store:
    return Store(start_session(args.master), args.store)


def _get_report_tables(args: Namespace) -> Tables:
    snapshot = _open_store(args).snapshot()
    return get_merged_tables(snapshot, snapshot) if args.merged else snapshot


def _resolve_rules(args: Namespace) -> StudyRules:
    """Return the stored study rules with command-line overrides applied."""
    overrides = {"index_name": args.index, "price_column": args.price}
    rules = event_study.get_stored_rules(_open_store(args).snapshot())
    return replace(rules, **{name: value for name, value in overrides.items() if value})


def _build_report_filter(args: Namespace) -> ReportFilter:
    return ReportFilter(args.sector, args.metric, args.window, args.revision)


def _open_validated_source(args: Namespace) -> Tables:
    spark = start_session(args.master)
    if args.database:
        return Database.from_settings(spark).extract(new_work_folder(spark, "extract"))
    source = SourceFolder(spark, args.source)
    source.check_schemas()
    return source


def _print_summary(summary: DataFrame) -> None:
    for row in summary.collect():
        print(json.dumps(row.asDict()))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parent_parsers = [ArgumentParser(add_help=False) for _ in range(7)]
    store, folder, source, optional_source, rules, filters, output = parent_parsers
    folder_help = "folder with the tables as <table>.parquet"
    store.add_argument("--store", required=True, help="the store's folder")
    folder.add_argument("--source", required=True, help=folder_help)
    for parent in (source, optional_source):
        source_group = parent.add_mutually_exclusive_group(required=parent is source)
        source_group.add_argument("--source", help=folder_help)
        source_group.add_argument(
            "--database", action="store_true", help=f"read from {URL_SETTING}"
        )
    rules.add_argument(
        "--index", help="the benchmark index; at first SPY, then as last studied"
    )
    rules.add_argument(
        "--price", choices=["close", "adj_close"], help="at first close, likewise"
    )
    filters.add_argument(
        "--sector", action="append", help="a sector to keep; can be repeated"
    )
    filters.add_argument("--metric", help="the metric type to chart")
    filters.add_argument(
        "--window", type=int, help="the window to chart, in trading days"
    )
    filters.add_argument("--revision", help="the revision type to keep")
    filters.add_argument(
        "--merged", action="store_true", help="count repeated captures once"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=PAGE_SIZE, help="rows to show without --output"
    )

    parser = ArgumentParser(prog="tickwake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, refuse=subparser.error)
        return subparser

    add_command("refresh", _refresh, store, source, rules)
    add_command("create", _create, store)
    add_command("load", _load, store, source)
    add_command("study", _study, store, rules)
    report_parser = add_command("report", _report, store, filters)
    report_parser.add_argument(
        "--requests", help="folder with report_requests.parquet to serve"
    )
    add_command("republish", _republish, store)
    add_command("status", _status, store)
    update_parser = add_command("update", _update, store, folder)
    update_parser.add_argument(
        "--index-bars", action="store_true", help="take benchmark_history in too"
    )
    add_command("merge-captures", _merge_captures, store, optional_source)
    ingest_parser = add_command("ingest", _ingest, store, folder, rules)
    inboxes = [
        "announcement_inbox",
        "price_inbox",
        "company_inbox",
        "benchmark_history",
    ]
    ingest_parser.add_argument("inbox", choices=inboxes)
    stream_parser = add_command("stream", _stream, store, folder)
    stream_parser.add_argument("table", choices=FEEDS)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch each interval, e.g. '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take at a time"
    )
    show_parser = add_command("show", _show, store, output)
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--stale", action="store_true", help="show a report even if it is stale"
    )
    add_command("sql", _sql, store, output).add_argument("query")
    compact_parser = add_command("compact", _compact, store)
    compact_parser.add_argument(
        "--whole", action="store_true", help="rewrite whole tables and buckets"
    )
    reconcile_parser = add_command("reconcile", _reconcile, store, output)
    reconcile_parser.add_argument(
        "--repair", action="store_true", help="rewrite the months that differ"
    )
    add_command("drop", _drop, store)
    browse_parser = add_command("browse", _browse, store, filters, output)
    browse_parser.add_argument(
        "--where", action="append", default=[], help="a condition in Spark SQL"
    )
    browse_parser.add_argument(
        "--sort", choices=DETAIL_COLUMNS, default="announcement_date"
    )
    browse_parser.add_argument("--descending", action="store_true")
    browse_parser.add_argument(
        "--page", type=int, help="the page to deliver, from 1; by default all"
    )
    query_parser = add_command("query", _query, filters, output)
    input_group = query_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--source", help=folder_help)
    input_group.add_argument("--store", help="a store that has been studied")
    query_parser.add_argument(
        "--bins", type=int, default=ReportOptions.bins, help="magnitude buckets"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    add_command("queries", _queries)
    return parser
