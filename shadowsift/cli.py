"""Command-line interface to run or resume feature selection on text files, or to run a built-in query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shadowsift.defaults import MAX_DEPTH, NUM_TREES, SEED
from shadowsift.models.forest import ForestSize
from shadowsift.operators.decisions import DECISION_RULES
from shadowsift.plans.from_files import HeaderError, select_from_files
from shadowsift.plans.reports import write_report
from shadowsift.plans.selection import Selection, resume_selection
from shadowsift.plans.settings import Settings
from shadowsift.queries import (
    forests,
    logs,
    matrices,
    selections,
    shadows,
    statistics,
    streams,
)

logger = logging.getLogger(__name__)

EXIT_UNFINISHED = 3

_QUERY_MODULES = (selections, forests, shadows, matrices, statistics, logs, streams)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0, or `EXIT_UNFINISHED` if the selection was paused."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shadowsift").setLevel(logging.INFO)
    try:
        return arguments.run(
            SparkSession.builder.appName("shadowsift").getOrCreate(), arguments
        )
    except (HeaderError, FileNotFoundError) as error:
        parser.error(str(error))


def _select(spark: SparkSession, arguments: argparse.Namespace) -> int:
    selection = select_from_files(
        spark,
        arguments.data,
        arguments.header,
        Settings.for_rule(
            arguments.rule,
            seed=arguments.seed,
            size=ForestSize(arguments.trees, arguments.depth),
        ),
        skip=int(arguments.timestamped),
        output=arguments.output,
        max_trials=arguments.max_trials,
    )
    return _print_selected_features(selection)


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _print_selected_features(
        resume_selection(spark, arguments.output, arguments.max_trials)
    )


def _print_selected_features(selection: Selection) -> int:
    logger.info("the tables of this run are in %s", selection.folder.path)
    if not selection.finished:
        logger.info("paused; the resume command continues it")
        return EXIT_UNFINISHED
    for name in selection.selected_names():
        print(name)
    return 0


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    writes_tables = "output" in inspect.signature(arguments.query).parameters
    options = {"output": f"{arguments.output}/details"} if writes_tables else {}
    result = arguments.query(spark, arguments.tables, **options)
    write_report({"result": result}, arguments.output)["result"].show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shadowsift", description="Find the columns that predict a label."
    )
    subparsers = parser.add_subparsers(required=True)

    select_parser = subparsers.add_parser(
        "select", help="start a selection on text files and print the selected names"
    )
    select_parser.set_defaults(run=_select)
    select_parser.add_argument(
        "--data", required=True, help="headerless comma-separated files, label last"
    )
    select_parser.add_argument(
        "--header", required=True, help="file whose last line names the columns"
    )
    select_parser.add_argument(
        "--timestamped", action="store_true", help="drop the first column"
    )
    select_parser.add_argument(
        "--rule",
        choices=DECISION_RULES,
        default="vote",
        help="how hits are judged (default: %(default)s)",
    )
    select_parser.add_argument(
        "--trees",
        type=int,
        default=NUM_TREES,
        help="trees per forest (default: %(default)s)",
    )
    select_parser.add_argument(
        "--depth",
        type=int,
        default=MAX_DEPTH,
        help="greatest tree depth (default: %(default)s)",
    )
    select_parser.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="seed of all randomness (default: %(default)s)",
    )

    resume_parser = subparsers.add_parser(
        "resume", help="continue the newest selection in an output folder"
    )
    resume_parser.set_defaults(run=_resume)

    for subparser in (select_parser, resume_parser):
        subparser.add_argument(
            "--output", required=True, help="folder for the tables and state of runs"
        )
        subparser.add_argument(
            "--max-trials", type=int, help="pause after fitting this many trials"
        )

    _add_query_subcommands(
        subparsers.add_parser("query", help="run a ready-made job on the plant tables")
    )
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand for each public function in the query modules, using its docstring as help text."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for module in _QUERY_MODULES:
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                subparser = subparsers.add_parser(
                    name,
                    help=query.__doc__.replace("%", "%%"),
                    description=query.__doc__,
                )
                subparser.set_defaults(run=_query, query=query)
                subparser.add_argument(
                    "--tables", required=True, help="folder that holds the plant tables"
                )
                subparser.add_argument(
                    "--output",
                    required=True,
                    help="folder for the result and the job's own tables",
                )
