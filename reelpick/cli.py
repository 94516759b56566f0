"""Command-line interface with one subcommand per job.

Subcommand and option names are derived from each job function's name and parameters.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelpick.jobs import JOBS
from reelpick.session import build_session
from reelpick.sources import tables
from reelpick.sources.store import Store
from reelpick.sources.topics import Options, read_topic

# Table definitions for streaming inputs, keyed by job parameter name.
TOPIC_TABLES = {
    "messages": tables.RATING_MESSAGES,
    "log": tables.APP_LOG,
    "tags": tables.USER_TAGS,
}

LOCATION_HELP = {
    "delivery": "folder with the delivered files",
    "store": "folder with the stored movies, ratings and tags",
    "model": "folder with the saved model",
    "challenger": "folder to save the new model in, apart from the one in use",
    "recording": "rating topic to read in one go: kafka://<servers>/<topic>, or Parquet files",
    "source_format": "Spark data source that the ratings come from, such as kafka or parquet",
    "source_options": "options for Spark's reader, such as startingOffsets=earliest",
    "sink_format": "Spark data source that the lists go to",
    "sink_options": "options for Spark's writer",
    "out": "folder that the job writes to; may be one of the others",
    "messages": "rating topic: kafka://<servers>/<topic>, or a folder that Parquet files arrive in",
    "log": "log topic: kafka://<servers>/<topic>, or a folder that Parquet files arrive in",
    "tags": "folder that Parquet files of tags arrive in",
    "topic": "topic to write to: kafka://<servers>/<topic>, or a folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelpick").setLevel(logging.INFO)
    run(build_session(f"reelpick {options.command}", dict(options.conf)), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelpick", description="Movie recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of a batch job's result to print"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job to completion."""
    result = _call_with_options(options.job, spark, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.show:
        result.show(options.show, truncate=80)
    elif isinstance(result, list):
        print(*result, sep="\n")


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if _is_option_group(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True, "help": LOCATION_HELP.get(name)}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(
            f"--{_to_kebab_case(name)}",
            **option_kwargs,
            **_argparse_kwargs(parameter.annotation),
        )
        if parameter.annotation is DataFrame:
            parser.add_argument(
                "--source-options",
                default=[],
                help=LOCATION_HELP["source_options"],
                **_argparse_kwargs(Options),
            )


def _call_with_options(
    function: Callable, spark: SparkSession, options: argparse.Namespace
) -> Any:
    def resolve_argument(name: str, annotation: Any) -> Any:
        if _is_option_group(annotation):
            return _call_with_options(annotation, spark, options)
        value = getattr(options, name)
        if annotation is Store:
            return Store(spark, value)
        if annotation is DataFrame:
            return read_topic(
                spark, value, TOPIC_TABLES[name], dict(options.source_options)
            )
        if annotation is tables.Table:
            return tables.BY_NAME[value]
        return dict(value or []) if annotation in (Options, Options | None) else value

    parameters = inspect.signature(function).parameters
    return function(
        **{
            name: resolve_argument(name, parameter.annotation)
            for name, parameter in parameters.items()
        }
    )


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is tables.Table:
        return {"choices": sorted(tables.BY_NAME), "metavar": "NAME"}
    if origin is Literal:
        return {"choices": type_args}
    if origin is Mapping:
        return {"type": _setting, "nargs": "*", "metavar": "KEY=VALUE"}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    if origin is UnionType:
        return _argparse_kwargs(type_args[0])
    return {"type": annotation if annotation in (int, float) else str}


def _is_option_group(annotation: Any) -> bool:
    """Return whether the annotation is a dataclass whose fields become separate CLI options."""
    return dataclasses.is_dataclass(annotation) and annotation is not tables.Table


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
