"""Run the rank jobs and reports from the command line.

Each command maps to a job function, whose parameter names determine the command's arguments.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankflow.days import Days, parse_day
from rankflow.jobs import (
    backfill,
    compaction,
    daily,
    ingest,
    merges,
    recommended_lists,
    refresh,
    reports,
    restatement,
)
from rankflow.jobs.logs import log
from rankflow.runtime import build_session
from rankflow.sources.files import read_stream
from rankflow.sources.tables import Sources
from rankflow.storage.warehouse import Warehouse
from rankflow.streaming import click_matches, landing, ranks, slot_changes, trending

COMMANDS: dict[str, Callable] = {
    "run": daily.run_day,
    "position": daily.store_position_ranks,
    "sales": daily.store_sales_ranks,
    "preference": daily.store_preference_ranks,
    "collection": daily.store_rank_collection,
    "report": reports.disagreement_report,
    "publish": reports.publish_stored_collection,
    "sql": reports.query_stored_table,
    "recommend": recommended_lists.store_recommended_lists,
    "backfill": backfill.backfill,
    "refresh": refresh.refresh_ranks,
    "catch-up": restatement.catch_up_position_ranks,
    "net-sales": restatement.store_net_sales_ranks,
    "restate-mapping": restatement.restate_mapping,
    "ingest-actions": ingest.ingest_action_log,
    "ingest-orders": ingest.ingest_trade_orders,
    "compact-actions": compaction.compact_action_log,
    "merge-orders": merges.merge_order_changes,
    "merge-goods": merges.merge_goods_snapshots,
    "title-history": merges.store_title_history,
    "live-position": ranks.start_position_ranks,
    "live-sales": ranks.start_sales_board,
    "live-distances": ranks.start_distances,
    "live-actions": landing.start_landing,
    "live-trending": trending.start_trending_goods,
    "live-clicks": click_matches.start_click_matches,
    "live-slots": slot_changes.start_slot_changes,
}

# These commands return a DataFrame, which is previewed or written in full to --output.
_REPORTING_COMMANDS = {"run", "report", "sql", "restate-mapping"}
_MAX_DISPLAY_ROWS = 100
_OUTPUT_HELP = "a new folder for all the rows, as Parquet"

# Maps each streaming parameter to the source table that defines its schema.
_STREAMS = {
    "actions": "app_actions",
    "trade_orders": "trade_orders",
    "preference_grades": "preference_grades",
}

_LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}


def line_end(name: str) -> str:
    """Return the line ending characters for ``lf``, ``crlf`` or ``cr``."""
    if name not in _LINE_ENDINGS:
        raise ValueError(f"no such line end: {name}")
    return _LINE_ENDINGS[name]


_PARAMETERS = {
    "day": (parse_day, "the day, as yyyyMMdd"),
    "first_day": (parse_day, "the first day, as yyyyMMdd"),
    "last_day": (parse_day, "the last day, as yyyyMMdd"),
    "days": (Days.parse, "a day, as yyyyMMdd, or a range, as first..last"),
    "loaded": (
        Days.parse,
        "the newly loaded day, as yyyyMMdd, or range, as first..last",
    ),
    "days_per_step": (int, "how many days to store at a time"),
    "max_steps": (int, "stop after this many steps"),
    "title": (str, "the content title"),
    "folder": (str, "the folder of the files"),
    "line_end": (line_end, f"what ends a record: {', '.join(_LINE_ENDINGS)}"),
    "table": (str, "a table of the --database"),
    "sql": (
        str,
        "SQL text that calls the table IDENTIFIER(:table), and a parameter :name",
    ),
    "parameters": (json.loads, "the values of the parameters, as a JSON object"),
    "columns": (
        methodcaller("split", ","),
        "names for the columns, separated by commas",
    ),
    "interval": (str, "keep running, with a batch every so often, such as '5 minutes'"),
    **{
        name: (str, f"the folder where Parquet files of {name} arrive")
        for name in _STREAMS
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rankflow", description=__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--database", default="rankflow", help="the database that jobs write to"
    )
    parser.add_argument(
        "--location", help="where that database keeps its files, if it is new"
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source-folder", help="a folder with a <table>.parquet per source"
    )
    source_group.add_argument(
        "--source-database", help="the sources' database, if not --database"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        command_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _PARAMETERS:
                converter, help_text = _PARAMETERS[parameter.name]
                required = parameter.default is parameter.empty
                arg_name = (
                    parameter.name
                    if required
                    else "--" + parameter.name.replace("_", "-")
                )
                command_parser.add_argument(arg_name, type=converter, help=help_text)
        if name in _REPORTING_COMMANDS:
            command_parser.add_argument("--output", help=_OUTPUT_HELP)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on the --source-folder."
    )
    query_parser.add_argument(
        "query", type=ready_made_query, help="such as audits.source_readiness"
    )
    query_parser.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Resolve ``<module>.<query>`` to a query function in `rankflow.plans`."""
    try:
        query = pkgutil.resolve_name(f"rankflow.plans.{name}")
    except (ImportError, AttributeError) as error:
        raise ValueError(f"no such query: {name}") from error
    if inspect.signature(query).return_annotation is not DataFrame:
        raise ValueError(f"not a query: {name}")
    return query


def _open_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    if options.source_folder:
        return Sources.from_folder(spark, options.source_folder)
    return Sources.from_database(spark, options.source_database or options.database)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> object:
    job = COMMANDS[options.command]
    kwargs = {name: value for name, value in vars(options).items() if value is not None}
    for name in _STREAMS.keys() & kwargs.keys():
        kwargs[name] = read_stream(spark, _STREAMS[name], kwargs[name])
    kwargs["warehouse"] = Warehouse(spark, options.database, options.location)
    kwargs["sources"] = _open_sources(spark, options)
    job_parameters = inspect.signature(job).parameters
    return job(
        **{name: value for name, value in kwargs.items() if name in job_parameters}
    )


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments, exiting with an error message if they are invalid."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "query" and not options.source_folder:
        parser.error("a ready-made query needs --source-folder")
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the parsed command and block until it completes."""
    if options.command == "query":
        result = options.query(spark, options.source_folder)
    else:
        result = _run_job(spark, options)

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif "output" in options and options.output:
        result.write.parquet(options.output)
    elif "output" in options:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), options)
