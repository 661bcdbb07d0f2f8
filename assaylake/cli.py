"""Command-line entry point for scheduled jobs. Exits with status 1 if a table is blocked or not loaded."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from assaylake.contracts import BUNDLED_CONTRACTS
from assaylake.functions.times import GRAINS
from assaylake.lakehouse import LAYERS, Lakehouse
from assaylake.loading.exports import restore_export
from assaylake.loading.inspection import audit_silver
from assaylake.loading.rebuild import rebuild_silver
from assaylake.loading.release import release_quarantine
from assaylake.loading.replay import replay
from assaylake.marts.catalog import CORE_MARTS, MARTS
from assaylake.models.catalog import PREDICTIONS, refresh_scores
from assaylake.plans.dimensions import run_dimensions
from assaylake.plans.end_to_end import run_end_to_end
from assaylake.plans.events import start_event_streams, run_events
from assaylake.plans.gates import run_gates
from assaylake.plans.gold import run_gold_unless_blocked
from assaylake.plans.report import RunReport
from assaylake.queries import QUERIES
from assaylake.reports.catalog import REPORTS, refresh_report
from assaylake.session import run_concurrently, get_session
from assaylake.sources.feeds import DIMENSIONS, EVENT_FEEDS, SOURCES, select_sources
from assaylake.streaming.catalog import STREAMS
from assaylake.tables import Archive

# A subcommand handler: takes the parsed options and returns True on success.
Command = Callable[[argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    return 0 if options.command(options) else 1


def _run_all(options: argparse.Namespace) -> bool:
    """Run the full pipeline, from CSV exports to validated gold tables."""
    return _print_report(run_end_to_end(_create_lakehouse(options)))


def _run_restore(options: argparse.Namespace) -> bool:
    """Restore the CSV exports from a Parquet archive of raw rows."""
    lake = _create_lakehouse(options)
    archive = Archive(lake.spark, options.archive)
    run_concurrently(
        lake.spark, lambda source: restore_export(archive, lake, source), SOURCES
    )
    return True


def _run_replay(options: argparse.Namespace) -> bool:
    """Split the event exports into landing batches."""
    for feed, row_count in replay(
        _create_lakehouse(options), options.feeds, options.window_days, options.force
    ).rows_written.items():
        print(f"{feed}: {row_count} rows written")
    return True


def _run_events(options: argparse.Namespace) -> bool:
    """Load new landing files into bronze and silver, and run quality gates on the fact tables."""
    lake = _create_lakehouse(options)
    if options.every is None:
        return _print_report(run_events(lake, options.feeds, options.guard_types))
    start_event_streams(lake, options.every, options.feeds, options.guard_types)
    lake.spark.streams.awaitAnyTermination()
    return True


def _run_stream(options: argparse.Namespace) -> bool:
    """Update a streaming mart, change log or alert table from bronze."""
    STREAMS[options.name](_create_lakehouse(options), options.every).awaitTermination()
    return True


def _run_dimensions(options: argparse.Namespace) -> bool:
    """Load dimension snapshots into bronze and silver, and run their quality gates."""
    return _print_report(
        run_dimensions(_create_lakehouse(options), options.names, options.history)
    )


def _run_gold(options: argparse.Namespace) -> bool:
    """Rebuild marts from silver and run their quality gates, unless an upstream table is blocked."""
    return _print_report(
        run_gold_unless_blocked(
            _create_lakehouse(options), options.marts, options.guarded
        )
    )


def _run_gate(options: argparse.Namespace) -> bool:
    """Validate stored tables against their contracts."""
    return _print_report(
        run_gates(_create_lakehouse(options), options.layer, options.tables or None)
    )


def _run_rebuild(options: argparse.Namespace) -> bool:
    """Rebuild a silver fact table from bronze using its current contract, and run its quality gate."""
    lake, (feed,) = _create_lakehouse(options), select_sources(
        [options.feed], EVENT_FEEDS
    )
    print(f"{rebuild_silver(lake, feed).count()} stored rows broke a rule")
    return _print_report(run_gates(lake, "silver", [feed.silver_table]))


def _run_release(options: argparse.Namespace) -> bool:
    """Merge quarantined rows that pass the current contract into their fact table, and run its quality gate."""
    lake, (feed,) = _create_lakehouse(options), select_sources(
        [options.feed], EVENT_FEEDS
    )
    outcome_counts = release_quarantine(lake, feed).groupBy("outcome").count().collect()
    print(
        ", ".join(
            f"{count} rows {outcome}" for outcome, count in sorted(outcome_counts)
        )
        or "quarantine is empty"
    )
    return _print_report(run_gates(lake, "silver", [feed.silver_table]))


def _run_audit(options: argparse.Namespace) -> bool:
    """Reconcile a silver fact table against the rows recomputed from bronze."""
    (feed,) = select_sources([options.feed], EVENT_FEEDS)
    finding_counts = (
        audit_silver(_create_lakehouse(options), feed)
        .groupBy("finding")
        .count()
        .collect()
    )
    print(
        ", ".join(f"{count} keys {finding}" for finding, count in finding_counts)
        or "silver agrees with bronze"
    )
    return not finding_counts


def _run_report(options: argparse.Namespace) -> bool:
    """Write a report to the dq layer, and show its first rows."""
    refresh_report(_create_lakehouse(options), options.name).show(truncate=False)
    return True


def _run_predict(options: argparse.Namespace) -> bool:
    """Score silver rows with a saved model, and write the scores to the dq layer."""
    refresh_scores(
        _create_lakehouse(options), PREDICTIONS[options.name], options.refit
    ).show(truncate=False)
    return True


def _run_register(options: argparse.Namespace) -> bool:
    """Register existing tables as SQL views."""
    _create_lakehouse(options).register_tables()
    return True


def _run_query(options: argparse.Namespace) -> bool:
    """Run a predefined query over a Parquet archive."""
    result_df = QUERIES[options.name](get_session(), options.archive)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
    return True


def _create_lakehouse(options: argparse.Namespace) -> Lakehouse:
    path_options = {
        "exports": options.exports,
        "landing": options.landing,
        "export_names": dict(options.export_name),
    }
    return Lakehouse(
        get_session(),
        options.root,
        options.prefix,
        options.contracts,
        options.grain,
        **path_options,
    )


def _print_report(report: RunReport) -> bool:
    for outcome in report.outcomes:
        print(f"{outcome.asset}: {outcome.status}")
    return report.succeeded


def _build_lakehouse_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--root", required=True, help="the storage root of the lakehouse"
    )
    options.add_argument(
        "--prefix", default="shop", help="the prefix of its catalog namespaces"
    )
    options.add_argument(
        "--contracts",
        default=BUNDLED_CONTRACTS,
        help="a folder of <layer>/<table>.yml files",
    )
    options.add_argument(
        "--grain",
        default="month",
        choices=GRAINS,
        help="the period that partitions merged tables",
    )
    options.add_argument(
        "--exports", help="the folder of the CSV exports, if it is not <root>/exports"
    )
    options.add_argument(
        "--landing", help="the folder of the landing files, if it is not <root>/landing"
    )
    options.add_argument(
        "--export-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "NAME"),
        help="the file or folder among the exports that holds a source; may be repeated",
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assaylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, needs_lakehouse: bool = True
    ) -> argparse.ArgumentParser:
        parents = [_build_lakehouse_parser()] if needs_lakehouse else []
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    feed_names = [feed.name for feed in EVENT_FEEDS]
    add_command("all", _run_all)
    add_command("restore", _run_restore).add_argument("archive")

    replay_parser = add_command("replay", _run_replay)
    replay_parser.add_argument("--feeds", nargs="+", choices=feed_names)
    replay_parser.add_argument(
        "--window-days",
        type=int,
        default=7,
        help="the days of event time that a batch covers",
    )
    replay_parser.add_argument(
        "--force",
        action="store_true",
        help="overwrite batches that have already landed",
    )

    events_parser = add_command("events", _run_events)
    events_parser.add_argument("--feeds", nargs="+", choices=feed_names)
    events_parser.add_argument(
        "--every", help="keep running at this pace, such as '5 minutes'"
    )
    events_parser.add_argument(
        "--guard-types",
        action="store_true",
        help="keep out files that break a column's inferred type",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this pace, such as '5 minutes'"
    )

    dimensions_parser = add_command("dimensions", _run_dimensions)
    dimensions_parser.add_argument(
        "--names", nargs="+", choices=[dimension.name for dimension in DIMENSIONS]
    )
    dimensions_parser.add_argument(
        "--history", action="store_true", help="also keep every version of each row"
    )

    gold_parser = add_command("gold", _run_gold)
    gold_parser.add_argument("--marts", nargs="+", choices=MARTS, default=CORE_MARTS)
    gold_parser.add_argument(
        "--guarded",
        action="store_true",
        help="publish a mart only if it passes its gate",
    )

    gate_parser = add_command("gate", _run_gate)
    gate_parser.add_argument("layer", choices=LAYERS)
    gate_parser.add_argument(
        "tables",
        nargs="*",
        help="by default, every table of the layer that has a contract",
    )

    predict_parser = add_command("predict", _run_predict)
    predict_parser.add_argument("name", choices=PREDICTIONS)
    predict_parser.add_argument(
        "--refit",
        action="store_true",
        help="first fit a new model on all rows with a known outcome",
    )

    add_command("rebuild", _run_rebuild).add_argument("feed", choices=feed_names)
    add_command("release", _run_release).add_argument("feed", choices=feed_names)
    add_command("audit", _run_audit).add_argument("feed", choices=feed_names)
    add_command("report", _run_report).add_argument("name", choices=REPORTS)
    add_command("register", _run_register)

    query_parser = add_command("query", _run_query, needs_lakehouse=False)
    query_parser.add_argument("name", choices=QUERIES)
    query_parser.add_argument("archive")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )
    return parser
