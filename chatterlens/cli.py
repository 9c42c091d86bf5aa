"""CLI entry point. Maps functions in ``commands`` to subcommands and parameters to options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from chatterlens import commands
from chatterlens.plans.catalog import public_functions
from chatterlens.session import build_session
from chatterlens.sources.stopwords import StopWords, read_stopwords
from chatterlens.sources.stores import Store, open_store
from chatterlens.sources.topics import Topic, open_topic
from chatterlens.streaming.runner import StreamRun, await_streams

# Connector options are read from Spark config keys with these prefixes, such as
# spark.chatterlens.jdbc.password, so that secrets can stay in a properties file.
JDBC_PREFIX = "spark.chatterlens.jdbc."
TOPIC_PREFIX = "spark.chatterlens.topic."

_HELP = {
    Topic: "kafka://host:port/name, or a folder",
    Store: "a jdbc: URL, or a folder",
    StopWords: "a text file of comma-separated words",
}


def _get_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command, eval_str=True).parameters.values())


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if param_type is StreamRun:
        parser.add_argument(
            "--checkpoint", required=True, help="the stream's own folder"
        )
        trigger = parser.add_mutually_exclusive_group()
        trigger.add_argument("--every", default="1 minute", help="default: %(default)s")
        trigger.add_argument(
            "--drain", action="store_true", help="take what has arrived, then end"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is not inspect.Parameter.empty:
        parser.add_argument(
            flag,
            type=param_type,
            default=parameter.default,
            help="default: %(default)r",
        )
    elif param_type is int:
        parser.add_argument(flag, type=int, required=True)
    elif param_type is not SparkSession:
        parser.add_argument(flag, required=True, help=_HELP.get(param_type))


def build_parser(module: ModuleType = commands) -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each public function in ``module``."""
    parser = argparse.ArgumentParser(
        prog=module.__package__, description=module.__doc__
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, command in public_functions(module).items():
        description = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in _get_parameters(command):
            _add_option(subparser, parameter)
    return parser


def _get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
):
    param_type = parameter.annotation
    if param_type is SparkSession:
        return spark
    if param_type is StreamRun:
        return StreamRun(args.checkpoint, None if args.drain else args.every)
    value = getattr(args, parameter.name)
    if param_type is Topic:
        return open_topic(value, _get_settings_with_prefix(spark, TOPIC_PREFIX))
    if param_type is Store:
        return open_store(spark, value, _get_settings_with_prefix(spark, JDBC_PREFIX))
    if param_type is StopWords:
        return read_stopwords(spark, value)
    return value


def main(argv: Sequence[str] | None = None, module: ModuleType = commands) -> None:
    """Run a command. If it starts streaming queries, block until all finish or one fails."""
    args = build_parser(module).parse_args(argv)
    spark = build_session(f"chatterlens {args.command.__name__}")
    values = (
        _resolve_argument(spark, parameter, args)
        for parameter in _get_parameters(args.command)
    )
    await_streams(args.command(*values) or [])
