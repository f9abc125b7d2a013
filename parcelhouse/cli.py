"""The command line: ``python -m parcelhouse <job> --source ... --target ...``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from parcelhouse.models import churn, pickup, segments, transit, volume
from parcelhouse.plans import (
    audits,
    business,
    change_logs,
    customers,
    dates,
    fleet,
    night_cycle,
    nightly,
    profiles,
    search,
    table_changes,
    transport,
    users,
)
from parcelhouse.plans.feed_refresh import refresh_bills
from parcelhouse.plans.file_loads import ExportLoader, OrderBook
from parcelhouse.plans.warehouse import SUBJECTS, Warehouse
from parcelhouse.session import build_session
from parcelhouse.sources import order_files, streams, text_files
from parcelhouse.sources.registry import TABLES, TABLES_BY_TOPIC
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES, Snapshot
from parcelhouse.storage.analytics_store import DEFAULT_TRIGGER, AnalyticsMirror
from parcelhouse.storage.files import temporary_steps
from parcelhouse.storage.mirror import Mirror
from parcelhouse.storage.search_index import SearchIndexes
from parcelhouse.storage.table import Table
from parcelhouse.streaming import live_views, mirrors, totals
from parcelhouse.streaming.evolution import EvolvingMirror
from parcelhouse.streaming.runner import TRIGGER_NO_DELAY, TRIGGER_AVAILABLE_NOW

# Every function of these modules that takes (spark, data_dir) can be run with the ``report`` command.
_REPORT_MODULES = (
    audits,
    business,
    change_logs,
    customers,
    dates,
    fleet,
    profiles,
    search,
    table_changes,
    transport,
    users,
)
REPORTS = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

MODELS = {
    "transit": transit.transit_time_model,
    "pickup": pickup.pickup_timeout_model,
    "churn": churn.customer_churn_model,
    "segments": segments.customer_segments,
    "volume": volume.company_volume_forecast,
}

MERGE_RULES = {
    "last-change": table_changes.merge_changes,
    "in-order": table_changes.replay_changes,
    "given-columns": table_changes.patch_columns,
    "deletes-only": table_changes.delete_deleted,
}

LIVE_TABLES = {
    "positions": live_views.follow_legs,
    "matches": live_views.follow_matches,
    "hourly-bills": totals.follow_new_bills,
}

_KAFKA_SCHEME = "kafka://"


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        (Mirror if args.from_mirror else Snapshot)(spark, args.source), args.target
    )


def run_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the detail and summary tables of all subjects, or of some. After a stop, run it again."""
    subjects = [SUBJECTS[name] for name in args.subjects]
    nightly.run_warehouse(
        _build_warehouse(spark, args), args.run_date, args.first_run, subjects
    )


def run_night(spark: SparkSession, args: Namespace) -> None:
    """Merge the archived messages before the run date into the source tables, and build the warehouse from those."""
    snapshot = Snapshot(spark, args.snapshot)
    messages = spark.read.parquet(args.source)
    night_cycle.run_nightly_cycle(
        snapshot, messages, args.target, args.run_date, args.first_run
    )


def run_detail(spark: SparkSession, args: Namespace) -> None:
    """Widen all facts of one subject into its detail table."""
    _build_warehouse(spark, args).load_detail(SUBJECTS[args.subject])


def run_summary(spark: SparkSession, args: Namespace) -> None:
    """Summarize one subject's stored detail table."""
    _build_warehouse(spark, args).load_summary(SUBJECTS[args.subject], args.run_date)


def run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Add the day before the run date to one subject's tables."""
    nightly.run_nightly(
        _build_warehouse(spark, args),
        SUBJECTS[args.subject],
        args.run_date,
        args.first_run,
    )


def run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Make up for the unfinished nightly runs in a range of run dates."""
    run_dates = nightly.inclusive_date_range(args.since, args.run_date)
    nightly.backfill(_build_warehouse(spark, args), SUBJECTS[args.subject], run_dates)


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Fill in the customer summary for a range of past run dates."""
    customers.backfill_summaries(
        _build_warehouse(spark, args), args.since, args.run_date
    )


def run_refresh_bills(spark: SparkSession, args: Namespace) -> None:
    """Merge archived messages into the source tables, and bring the bill detail and summary up to date."""
    refresh_bills(
        Snapshot(spark, args.snapshot), spark.read.parquet(args.source), args.target
    )


def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Apply archived messages to one stored table, which starts from the snapshot if it is missing."""
    stored = Table(spark, args.target)
    if not stored.exists():
        stored.append(Snapshot(spark, args.snapshot).table(args.table))
    MERGE_RULES[args.rule](stored, spark.read.parquet(args.source), args.table)


def run_load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files <source>/<table>/*.csv into typed tables."""
    ExportLoader(spark, args.target, TABLES).load(
        text_files.read_lines(spark, f"{args.source}/*/*.csv", depth=2)
    )


def run_load_orders(spark: SparkSession, args: Namespace) -> None:
    """Append the orders in <source>/*.json to the order table, and count them per category."""
    book = OrderBook(spark, args.target)
    book.load(order_files.read_order_lines(spark, args.source), args.recreate)
    book.count_categories()


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.source.startswith(_KAFKA_SCHEME):
        return streams.read_kafka_stream(
            spark, args.source.removeprefix(_KAFKA_SCHEME), list(TABLES_BY_TOPIC)
        )
    return streams.watch_messages(spark, args.source)


def _resolve_trigger(args: Namespace, default: str = TRIGGER_NO_DELAY) -> str | None:
    return TRIGGER_AVAILABLE_NOW if args.once else args.every or default


def run_mirror(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Follow the feeds into a mirror of one or both source systems, the analytics store or the search indexes."""
    if args.kind == "analytics":
        mirror, every = AnalyticsMirror(spark, args.target), _resolve_trigger(
            args, DEFAULT_TRIGGER
        )
    elif args.kind == "search":
        mirror, every = SearchIndexes(spark, args.target), _resolve_trigger(args)
    else:
        kind = EvolvingMirror if args.evolve else Mirror
        mirror, every = kind(
            spark, args.target, TABLES_BY_TOPIC.get(args.kind, TABLES)
        ), _resolve_trigger(args)
    if args.snapshot:
        mirror.seed(
            Snapshot(spark, args.snapshot),
            [name for name in mirror.stored if name in SNAPSHOT_TABLES],
        )
    return mirrors.follow_mirror(
        mirror, _read_message_stream(spark, args), args.progress, every
    )


def run_live(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Follow the freight feed into waybill positions, bill and waybill matches, or hourly bill counts."""
    return LIVE_TABLES[args.kind](
        _read_message_stream(spark, args),
        args.target,
        args.progress,
        _resolve_trigger(args),
    )


def run_live_bills(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Follow the freight feed into bill details that are enriched from a snapshot."""
    snapshot = Snapshot(spark, args.snapshot)
    return live_views.follow_bills(
        _read_message_stream(spark, args),
        snapshot,
        args.target,
        args.progress,
        _resolve_trigger(args),
    )


def run_live_orders(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep order totals as JSON-lines files land in a folder."""
    lines = order_files.watch_order_lines(spark, args.source)
    return totals.follow_orders(
        lines, args.target, args.progress, _resolve_trigger(args)
    )


def run_live_words(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep word totals as text files land in a folder."""
    return totals.follow_words(
        streams.watch_texts(spark, args.source),
        args.target,
        args.progress,
        _resolve_trigger(args),
    )


def run_model(spark: SparkSession, args: Namespace) -> None:
    """Learn from the history before the run date, and store the results with their quality."""
    MODELS[args.kind](spark, args.source, args.run_date, target=args.target)


def _parse_param_value(default: object, text: str) -> object:
    """Read a command-line text as the kind of value that a parameter has by default."""
    if isinstance(default, date):
        return date.fromisoformat(text)
    return text if isinstance(default, str) else json.loads(text)


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Write one report on a data folder to a new Parquet folder."""
    report = REPORTS[args.name]
    parameters = inspect.signature(report).parameters
    given = dict(setting.split("=", 1) for setting in args.set)
    if not set(given) <= set(list(parameters)[2:]):
        raise SystemExit(f"{args.name} takes the parameters {list(parameters)[2:]}")
    options = {
        name: _parse_param_value(parameters[name].default, text)
        for name, text in given.items()
    }
    report(spark, args.source, **options).write.parquet(args.target)


def run_add_column(spark: SparkSession, args: Namespace) -> None:
    """Add a column to a stored table, without rewriting its rows."""
    Table(spark, args.target).add_column(
        args.column, DataType.fromDDL(args.type), args.default
    )


def run_drop_column(spark: SparkSession, args: Namespace) -> None:
    """Remove a column from a stored table, without rewriting its rows."""
    Table(spark, args.target).drop_column(args.column)


def run_drop(spark: SparkSession, args: Namespace) -> None:
    """Drop a stored table or search index. Its files stay until they are cleared."""
    Table(spark, args.target).drop()


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a stored table as one segment, and print the data folders that it still needs."""
    table = Table(spark, args.target)
    table.compact()
    print("\n".join(table.folders_in_use()))


_OPTIONS = {
    "--source": {
        "required": True,
        "help": f"the input folder, or {_KAFKA_SCHEME}host:port for the feeds",
    },
    "--target": {"required": True, "help": "the output folder"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the date of the run, as yyyy-mm-dd",
    },
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first run date of the range",
    },
    "--first-run": {
        "action": "store_true",
        "help": "load the whole history instead of yesterday",
    },
    "--from-mirror": {
        "action": "store_true",
        "help": "the source is a mirror and not a snapshot",
    },
    "--snapshot": {"required": True, "help": "the folder of the snapshot"},
    "--progress": {
        "required": True,
        "help": "the folder in which the stream records how far it is",
    },
    "--every": {"help": "the time between batches, such as '10 seconds'"},
    "--once": {"action": "store_true", "help": "stop when all waiting input is done"},
    "--evolve": {"action": "store_true", "help": "follow the sources' schema changes"},
    "--recreate": {"action": "store_true", "help": "empty the table first"},
    "--subjects": {"nargs": "+", "choices": SUBJECTS, "default": list(SUBJECTS)},
    "subject": {"choices": SUBJECTS},
    "column": {"help": "the name of the column"},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="parcelhouse", description="The parcel warehouse's jobs."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(run: Callable, options: str) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for option in options.split():
            added.add_argument(option, **_OPTIONS[option])
        return added

    batch = "--source --target"
    stream = "--source --target --progress --every --once"
    command(run_warehouse, f"{batch} --from-mirror --run-date --first-run --subjects")
    command(run_night, f"{batch} --snapshot --run-date --first-run")
    command(run_detail, f"subject {batch} --from-mirror")
    command(run_summary, f"subject {batch} --from-mirror --run-date")
    command(run_nightly, f"subject {batch} --from-mirror --run-date --first-run")
    command(run_catch_up, f"subject {batch} --from-mirror --since --run-date")
    command(run_backfill, f"{batch} --from-mirror --since --run-date")
    command(run_refresh_bills, f"{batch} --snapshot")
    merge = command(run_merge, f"{batch} --snapshot")
    merge.add_argument("table", choices=SNAPSHOT_TABLES, metavar="table")
    merge.add_argument("--rule", choices=MERGE_RULES, default="last-change")
    command(run_load_exports, batch)
    command(run_load_orders, f"{batch} --recreate")
    mirror = command(run_mirror, f"{stream} --evolve")
    mirror.add_argument(
        "kind", choices=[*TABLES_BY_TOPIC, "both", "analytics", "search"]
    )
    mirror.add_argument("--snapshot", help="a snapshot to start from")
    command(run_live, stream).add_argument("kind", choices=LIVE_TABLES)
    command(run_live_bills, f"{stream} --snapshot")
    command(run_live_orders, stream)
    command(run_live_words, stream)
    command(run_model, f"{batch} --run-date").add_argument("kind", choices=MODELS)
    report = command(run_report, batch)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    add_column = command(run_add_column, "column --target")
    add_column.add_argument("type", help="a Spark SQL type, such as string or bigint")
    add_column.add_argument("--default", help="what the rows without this column show")
    command(run_drop_column, "column --target")
    command(run_drop, "--target")
    command(run_compact, "--target")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_steps(spark):
        stream = args.run(spark, args)
        if stream is not None:
            stream.awaitTermination()
