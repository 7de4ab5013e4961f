"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from schoolsignal.plans import uptime_refresh, upsert
from schoolsignal.plans.consolidation import consolidate_masters
from schoolsignal.plans.dashboards import register_dashboard_views
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.definitions import REPORTING_TABLES
from schoolsignal.plans.refresh import rebuild_table, refresh_tables, get_output_table
from schoolsignal.plans.snapshots import append_snapshot
from schoolsignal.queries.catalog import get_all_queries
from schoolsignal.session import build_session
from schoolsignal.settings import DEFAULT_SETTINGS, Settings
from schoolsignal.sources.commit_log import load_commit_logs
from schoolsignal.sources.database import Database, extract_tables
from schoolsignal.sources.exports import load_measurement_exports
from schoolsignal.sources.feeds import load_provider_feeds
from schoolsignal.sources.inputs import SchemaError
from schoolsignal.sources.schemas import SCHEMAS, to_ddl
from schoolsignal.sources.scratch import materialize, scratch_scope
from schoolsignal.sources.tables import Table
from schoolsignal.sources.views import register_views
from schoolsignal.streaming import heartbeats, pings, routers, speed_tests
from schoolsignal.streaming.arrivals import run_available_now, read_file_stream


class Stream(NamedTuple):
    """A streaming job, its raw source tables, and whether it needs the school lookup."""

    job: Callable[..., DataStreamWriter]
    follows: Sequence[str]
    lookup: bool = False


STREAMS = {
    "validated-tests": Stream(
        speed_tests.validate_tests, ["measurements"], lookup=True
    ),
    "device-status": Stream(speed_tests.track_devices, ["measurements"]),
    "consistency-windows": Stream(
        speed_tests.count_window_activity, ["measurements"], lookup=True
    ),
    "ping-uptime": Stream(pings.count_hourly_uptime, ["pings"], lookup=True),
    "ping-sessions": Stream(pings.track_sessions, ["pings"]),
    "tests-near-outages": Stream(
        pings.match_tests_to_outages, ["measurements", "pings"]
    ),
    "router-daily": Stream(routers.summarise_router_days, ["qos_raw"]),
    "heartbeats": Stream(heartbeats.record_heartbeats, ["pings"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("schoolsignal").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except SchemaError as error:
        raise SystemExit(str(error)) from error


def _refresh_reporting_tables(spark: SparkSession, args: Namespace) -> None:
    """Build and store the reporting tables."""
    options = (
        _build_settings(args),
        args.tables,
        args.keep_existing,
        args.replace_history,
    )
    _show(refresh_tables(spark, args.input, args.output, *options))


def _rebuild_reporting_table(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one reporting table from its stored upstream tables."""
    _show(
        rebuild_table(
            Datasets(spark, args.input, _build_settings(args)), args.table, args.output
        )
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one query and write the result to a table of the same name."""
    query = get_all_queries()[args.name]
    options = _filter_supported_kwargs(
        query, settings=_build_settings(args), output_dir=args.output
    )
    result_df = query(spark, args.input, **options)
    if "output_dir" not in options:
        table = Table(spark, f"{args.output}/{args.name}")
        table.replace(result_df)
        result_df = table.read()
    _show(result_df)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against the tables in a directory and show the first rows."""
    register_views(spark, args.tables)
    register_dashboard_views(spark, args.tables)
    spark.sql(args.statement).show(args.rows, truncate=False)


def _append_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Append a snapshot for the run date (a Monday) to the consistency history."""
    history = get_output_table(spark, args.output, "consistency_history")
    tests = Datasets(spark, args.input)["located_app_tests"]
    added = append_snapshot(history, tests, args.run_date, args.daily_target)
    print(f"{args.run_date}: {'added' if added else 'already stored'}")


def _merge_tests(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of raw speed tests and registry changes into the consolidated table."""
    datasets = Datasets(spark, args.input)
    table = upsert.get_consolidated_table(
        spark, f"{args.output}/measurement_data_current"
    )
    batch_df = spark.read.schema(to_ddl(SCHEMAS["measurements"])).parquet(args.delivery)
    dates = upsert.upsert_measurements(
        table, batch_df, datasets["school_lookup"], datasets["school_master"]
    )
    print(f"{len(dates)} dates written")


def _merge_masters(spark: SparkSession, args: Namespace) -> None:
    """Merge the per-country master tables into the enriched master, with any extra columns."""
    datasets = Datasets(spark, args.input)
    _show(consolidate_masters(datasets, args.masters, args.output, dict(args.extra)))


def _update_hourly_uptime(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the hourly uptime table up to the run date."""
    datasets = Datasets(spark, args.input)
    table = uptime_refresh.get_hourly_table(spark, f"{args.output}/ping_hourly_current")
    uptime_refresh.refresh_hourly_incrementally(
        table,
        datasets["pings"],
        datasets["school_lookup"],
        args.run_date,
        args.lookback_days,
    )


def _write_daily_uptime(spark: SparkSession, args: Namespace) -> None:
    """Write daily uptime by country, or rebuild it for a single country."""
    datasets = Datasets(spark, args.input)
    table = uptime_refresh.get_daily_table(
        spark, f"{args.output}/ping_daily_by_country"
    )
    inputs = (
        datasets["pings"],
        datasets["registry_zones"],
        args.ping_start,
        args.run_number,
    )
    if args.country:
        uptime_refresh.rebuild_country(table, args.country, *inputs)
    else:
        uptime_refresh.store_daily_uptime(table, *inputs)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files in <arrivals>/<raw table>."""
    stream = STREAMS[args.name]
    inputs = [
        read_file_stream(spark, name, f"{args.arrivals}/{name}")
        for name in stream.follows
    ]
    if stream.lookup:
        inputs.append(lambda: materialize(Datasets(spark, args.input)["school_lookup"]))
    options = _filter_supported_kwargs(stream.job, first_snapshot=args.first_snapshot)
    writer = stream.job(*inputs, f"{args.output}/{args.name}", **options)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load JSON-lines exports of speed tests into the lake."""
    load_measurement_exports(spark, args.source, args.lake)


def _load_feeds(spark: SparkSession, args: Namespace) -> None:
    """Load provider CSV feeds into the lake."""
    _show(load_provider_feeds(spark, args.source, args.lake))


def _load_commits(spark: SparkSession, args: Namespace) -> None:
    """Load the commit logs of the per-country master tables into the lake."""
    load_commit_logs(spark, args.source, args.lake)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the operational tables from a JDBC source into the lake."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(args.source, properties, args.connections)
    _show(extract_tables(spark, database, args.lake, args.run_id))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left in a table by repeated loads."""
    Table(spark, args.table).compact()


def _list_superseded_dirs(spark: SparkSession, args: Namespace) -> None:
    """List the directories of a table that are no longer in use."""
    for directory in Table(spark, args.table).superseded_folders():
        print(directory)


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _filter_supported_kwargs(
    func: Callable[..., object], **kwargs: object
) -> dict[str, object]:
    """Return the subset of ``kwargs`` declared in the signature of ``func``."""
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _read_timestamps(path: str) -> dict[str, datetime]:
    raw_timestamps = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        key: datetime.fromisoformat(timestamp)
        for key, timestamp in raw_timestamps.items()
    }


def _show(df: DataFrame) -> None:
    df.show(truncate=40)


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in get_all_queries().items()
    }
    return "queries:" + "".join(
        f"\n  {name}\n    {text}" for name, text in summaries.items()
    )


def _build_reporting_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--input", required=True, help="the folder of raw tables")
    parser.add_argument("--output", required=True, help="the folder for the results")
    parser.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    for flag, arg_type in {
        "first-snapshot": date.fromisoformat,
        "daily-target": int,
        "lookback-days": int,
        "ping-start": date.fromisoformat,
    }.items():
        default = getattr(DEFAULT_SETTINGS, flag.replace("-", "_"))
        parser.add_argument(
            f"--{flag}", type=arg_type, default=default, help=f"default: {default}"
        )
    parser.add_argument(
        "--first-test-corrections",
        type=_read_timestamps,
        default={},
        metavar="FILE",
        help="a JSON object of school ids and the hand-checked times of their first tests",
    )
    return parser


def _build_loading_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("source", help="what to load")
    parser.add_argument(
        "--lake", required=True, help="the folder of raw tables to fill"
    )
    return parser


def _build_parser() -> ArgumentParser:
    reporting = _build_reporting_parser()
    loading = _build_loading_parser()
    parser = ArgumentParser(
        prog="schoolsignal", description="School connectivity analytics."
    )
    parser.add_argument(
        "--master", help="a Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable[..., None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _refresh_reporting_tables, reporting)
    tables = list(REPORTING_TABLES)
    refresh.add_argument(
        "--tables", nargs="+", choices=tables, default=tables, metavar="TABLE"
    )
    refresh.add_argument(
        "--keep-existing", action="store_true", help="do not replace any table"
    )
    refresh.add_argument(
        "--replace-history", action="store_true", help="score past Mondays anew"
    )
    add_command("rebuild", _rebuild_reporting_table, reporting).add_argument(
        "table", choices=tables, metavar="TABLE"
    )

    query = add_command("query", _run_query, reporting)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of those below"
    )
    query.epilog, query.formatter_class = (
        _format_query_list(),
        RawDescriptionHelpFormatter,
    )

    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    sql.add_argument("--tables", required=True, help="the folder of stored tables")
    sql.add_argument("--rows", type=int, default=100, help="how many to show")

    add_command("append-snapshot", _append_snapshot, reporting)
    add_command("merge-tests", _merge_tests, reporting).add_argument(
        "delivery", help="Parquet files"
    )
    add_command("roll-hourly", _update_hourly_uptime, reporting)

    masters = add_command("merge-masters", _merge_masters, reporting)
    masters.add_argument("masters", help="the folder with a Parquet table per country")
    masters.add_argument(
        "--extra", nargs=2, action="append", default=[], metavar=("NAME", "TYPE")
    )

    daily = add_command("daily-uptime", _write_daily_uptime, reporting)
    daily.add_argument(
        "--run-number", type=int, required=True, help="stamped on the rows written"
    )
    daily.add_argument("--country", help="the one country to rebuild")

    stream = add_command("stream", _run_stream, reporting)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--arrivals", required=True, help="the folder in which files land"
    )
    stream.add_argument(
        "--every", help='such as "5 minutes"; by default catch up and stop'
    )

    add_command("load-exports", _load_exports, loading)
    add_command("load-feeds", _load_feeds, loading)
    add_command("load-commits", _load_commits, loading)

    extract = add_command("extract", _extract, loading)
    extract.add_argument(
        "--run-id", required=True, help="repeat it to resume a stopped run"
    )
    extract.add_argument(
        "--properties", type=Path, help="a JSON file of connection properties"
    )
    extract.add_argument("--connections", type=int, default=8, help="per table")

    add_command("compact", _compact).add_argument(
        "table", help="the path of a stored table"
    )
    add_command("superseded", _list_superseded_dirs).add_argument(
        "table", help="the path of a stored table"
    )
    return parser
