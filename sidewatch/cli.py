"""Run the drug safety jobs from the command line."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sidewatch.analyses.inbox_audit import audit_files
from sidewatch.functions.grading import SEVERE_LABELS
from sidewatch.jobs.batch import export_archive, build_safety_report
from sidewatch.jobs.change_feed import send_changes
from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.jobs.publishing import Site, publish_to_database
from sidewatch.jobs.request_screening import REJECTED_REQUESTS
from sidewatch.jobs.retraction import CASE_LEDGER, RetractableStore
from sidewatch.plans.registry import QUERIES
from sidewatch.rules import BATCH, LIVE
from sidewatch.schema import (
    FEED_SCHEMA,
    REPORT_SCHEMA,
    REQUEST_SCHEMA,
    WITHDRAWAL_SCHEMA,
)
from sidewatch.session import session_builder
from sidewatch.sources.inbox import list_hidden_files, list_inbox
from sidewatch.sources.replay import read_parquet_stream
from sidewatch.storage.connectors import Connector
from sidewatch.storage.store import Delivery, Store
from sidewatch.streaming import (
    alerts,
    bursts,
    corrections,
    dedup,
    escalations,
    intake,
    sliding_counts,
)
from sidewatch.streaming.indicators import start_after_archive, start_inbox_indicators
from sidewatch.streaming.runner import StreamSettings, await_termination

# How to start each monitor of the feed, and how to read what it has found.
MONITORS = {
    "intake": (intake.start_intake, intake.hourly_intake),
    "sliding-counts": (
        sliding_counts.start_weekly_counts,
        sliding_counts.sliding_counts,
    ),
    "bursts": (bursts.start_bursts, bursts.severe_bursts),
    "alerts": (alerts.start_alerts, alerts.signal_alerts),
    "escalations": (escalations.start_escalations, escalations.escalated_lines),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _export(arguments: argparse.Namespace) -> None:
    """Replace the seven indicator tables with those of a CSV archive."""
    rules = replace(BATCH, severe_labels=tuple(arguments.severe))
    export_archive(
        _spark(), arguments.csv, arguments.store, rules, not arguments.single_line
    )


def _stream(arguments: argparse.Namespace) -> None:
    """Watch a folder of CSV files and keep the seven indicator tables cumulative."""
    rules = replace(LIVE, severe_labels=tuple(arguments.severe))
    folders = (arguments.inbox, arguments.store)
    files = arguments.files_per_trigger
    _await_query(
        start_inbox_indicators(
            _spark(),
            *folders,
            _build_stream_settings(arguments),
            files,
            rules,
            _get_site(arguments),
        )
    )


def _live(arguments: argparse.Namespace) -> None:
    """Follow folders of Parquet feed and request files, and keep the seven served lists current."""
    feed = read_parquet_stream(
        _spark(), arguments.feed, FEED_SCHEMA, arguments.files_per_trigger
    )
    requests = read_parquet_stream(
        _spark(), arguments.requests, REQUEST_SCHEMA, arguments.files_per_trigger
    )
    store = Store(_spark(), arguments.store)
    settings = _build_stream_settings(arguments)
    _await_query(
        corrections.start_corrected_indicators(
            feed, requests, store, settings, site=_get_site(arguments)
        )
    )


def _correct(arguments: argparse.Namespace) -> None:
    """Apply manual corrections to the risk and monthly tables, and answer each of them."""
    requests = (
        _spark()
        .read.schema(REQUEST_SCHEMA)
        .format(arguments.format)
        .load(arguments.requests)
    )
    store = IndicatorStore(_spark(), arguments.store)
    answers = store.correct(requests)
    if site := _get_site(arguments):
        site.catch_up(store.snapshot())
    _write_or_show(answers.orderBy("request_id"), arguments)


def _rejected(arguments: argparse.Namespace) -> None:
    """List the corrections that a store has rejected, with their reasons."""
    _write_or_show(
        Store(_spark(), arguments.store).read(REJECTED_REQUESTS).orderBy("request_id"),
        arguments,
    )


def _track(arguments: argparse.Namespace) -> None:
    """Load a Parquet archive and follow the feed, in a store from which cases can be withdrawn."""
    archive = _spark().read.schema(REPORT_SCHEMA).parquet(arguments.archive)
    feed = read_parquet_stream(
        _spark(), arguments.feed, FEED_SCHEMA, arguments.files_per_trigger
    )
    store = RetractableStore(_spark(), arguments.store)
    _await_query(
        start_after_archive(archive, feed, store, _build_stream_settings(arguments))
    )


def _retract(arguments: argparse.Namespace) -> None:
    """Take the cases in a Parquet table of withdrawals out of a store that `track` keeps."""
    store = RetractableStore(_spark(), arguments.store)
    if not store.snapshot().has(CASE_LEDGER):
        raise SystemExit(f"There is no ledger of cases at {arguments.store}.")
    withdrawals = _spark().read.schema(WITHDRAWAL_SCHEMA).parquet(arguments.withdrawals)
    store.retract(withdrawals, Delivery("withdrawals", store.snapshot().version))


def _report(arguments: argparse.Namespace) -> None:
    """Show the leading drugs, events and pairs, and save the series for their charts."""
    indicators = _open_existing_store(arguments).stacked()
    report = build_safety_report(indicators, Store(_spark(), arguments.charts))
    _write_or_show(report.orderBy("section", "position"), arguments)


def _publish(arguments: argparse.Namespace) -> None:
    """Write the served lists as JSON, and print the new edition's path."""
    print(_get_site(arguments).publish(_open_existing_store(arguments).snapshot()))


def _send(arguments: argparse.Namespace) -> None:
    """Add the rows that have changed since the last send to a folder of changes."""
    send_changes(
        _open_existing_store(arguments), Store(_spark(), arguments.destination)
    )


def _copy(arguments: argparse.Namespace) -> None:
    """Replace the seven tables in a database, through its Spark connector."""
    options = dict(option.split("=", 1) for option in arguments.option)
    database = Connector(arguments.connector, arguments.name_option, options)
    publish_to_database(_open_existing_store(arguments), database)


def _audit(arguments: argparse.Namespace) -> None:
    """Check a folder's files for wrong headers, malformed lines and repeated delivery."""
    _write_or_show(audit_files(list_inbox(_spark(), arguments.inbox)), arguments)
    for name in sorted(list_hidden_files(_spark(), arguments.inbox)):
        print(f"Not read, because its name hides it: {name}")


def _monitor(arguments: argparse.Namespace) -> None:
    """Follow a folder of Parquet feed files with one of the monitors."""
    start, _ = MONITORS[arguments.monitor]
    feed = read_parquet_stream(
        _spark(), arguments.feed, FEED_SCHEMA, arguments.files_per_trigger
    )
    _await_query(
        start(feed, Store(_spark(), arguments.store), _build_stream_settings(arguments))
    )


def _findings(arguments: argparse.Namespace) -> None:
    """Show what a monitor has found so far."""
    _, read = MONITORS[arguments.monitor]
    _write_or_show(read(Store(_spark(), arguments.store)), arguments)


def _dedup(arguments: argparse.Namespace) -> None:
    """Follow a folder of Parquet feed files, and append all but resent reports to a table."""
    feed = read_parquet_stream(
        _spark(), arguments.feed, FEED_SCHEMA, arguments.files_per_trigger
    )
    _await_query(
        dedup.start_dedup(feed, arguments.table, _build_stream_settings(arguments))
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(QUERIES[arguments.query](_spark(), arguments.data_dir), arguments)


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__}")


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_existing_store(arguments: argparse.Namespace) -> IndicatorStore:
    """A mistyped path must not be published as seven empty tables."""
    store = IndicatorStore(_spark(), arguments.store)
    if not store.snapshot().version:
        raise SystemExit(f"There are no indicator tables at {arguments.store}.")
    return store


def _build_stream_settings(arguments: argparse.Namespace) -> StreamSettings:
    return StreamSettings(
        arguments.checkpoint, arguments.interval, arguments.backlog, arguments.source
    )


def _get_site(arguments: argparse.Namespace) -> Site | None:
    return Site(_spark(), arguments.site) if arguments.site else None


def _await_query(query: StreamingQuery) -> None:
    with suppress(KeyboardInterrupt):
        await_termination(query)


def _write_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    labels = argparse.ArgumentParser(add_help=False)
    labels.add_argument(
        "--severe", nargs="+", default=SEVERE_LABELS, help="the severe labels"
    )

    pace = argparse.ArgumentParser(add_help=False)
    pace.add_argument(
        "--files-per-trigger", type=int, default=1, help="files per micro-batch"
    )
    pace.add_argument(
        "--interval", default=StreamSettings.interval, help="time between triggers"
    )
    pace.add_argument(
        "--backlog", action="store_true", help="take the files at hand and stop"
    )
    pace.add_argument(
        "--source",
        default=StreamSettings.source,
        help="another name for a second input",
    )

    site = argparse.ArgumentParser(add_help=False)
    site.add_argument("--site", help="keep the served lists in this folder current")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="write all rows to this new Parquet folder")
    output.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="sidewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    choices = {
        "monitor": {"choices": MONITORS},
        "query": {"choices": QUERIES, "metavar": "query"},
    }

    def command(run: Callable, positionals: str, *options: argparse.ArgumentParser):
        name, text = run.__name__.lstrip("_"), run.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=options
        )
        subparser.set_defaults(run=run)
        for positional in positionals.split():
            subparser.add_argument(positional, **choices.get(positional, {}))
        return subparser

    command(_export, "csv store", labels).add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break; split large files",
    )
    command(_stream, "inbox store checkpoint", labels, pace, site)
    command(_live, "feed requests store checkpoint site", pace)
    command(_correct, "requests store", site, output).add_argument(
        "--format", default="parquet", help="the format of the requests, such as json"
    )
    command(_rejected, "store", output)
    command(_track, "archive feed store checkpoint", pace)
    command(_retract, "withdrawals store")
    command(_report, "store charts", output)
    command(_publish, "store site")
    command(_send, "store destination")
    command(_copy, "store connector name_option").add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a connector option",
    )
    command(_audit, "inbox", output)
    command(_monitor, "monitor feed store checkpoint", pace)
    command(_findings, "monitor store", output)
    command(_dedup, "feed table checkpoint", pace)
    command(_query, "query data_dir", output)
    command(_queries, "")
    return parser
