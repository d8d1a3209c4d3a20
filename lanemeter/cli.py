"""Command-line interface for running jobs and querying a data directory."""

import argparse
import inspect
import logging
import signal
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lanemeter import catalog
from lanemeter.conflicts import ConflictError
from lanemeter.session import build_session
from lanemeter.streaming.runner import StreamingJob

_LOCATION_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser().parse_args(argv))
    command, master, num_rows = (args.pop(key) for key in ("command", "master", "show"))
    if command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:30}{_summary(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s: %(message)s")
    spark = build_session(master)
    try:
        if command == "query":
            result = catalog.queries()[args["name"]](spark, args["data"])
            if args["output"]:
                result.write.parquet(args["output"])
                result = spark.read.parquet(args["output"])
        else:
            result = catalog.jobs()[command.replace("-", "_")](spark, **args)
    except (FileNotFoundError, ConflictError) as exc:
        print(exc, file=sys.stderr)
        return 1
    except AnalysisException as exc:
        if exc.getCondition() not in _LOCATION_ERRORS:
            raise
        print(exc.getMessage(), file=sys.stderr)
        return 1

    if isinstance(result, StreamingJob):
        result = _wait_for(result)
    if num_rows:
        result.show(num_rows, truncate=80)
    return 0


def _wait_for(job: StreamingJob) -> DataFrame:
    signal.signal(signal.SIGTERM, lambda *_: job.request_stop())
    return job.wait()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanemeter", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on the tables of a data folder."
    )
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="a new location to write the result to, as Parquet"
    )

    for name, job in catalog.jobs().items():
        job_parser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` options for a job parameter."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Mapping:
        return _get_mapping_argument_options(typing.get_args(annotation)[1].parse) | {
            "default": parameter.default
        }
    return {
        "type": int if int in (annotation, *typing.get_args(annotation)) else str,
        "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
    }


def _get_mapping_argument_options(parse_value: Callable[[str], object]) -> dict:
    def entry(text: str) -> tuple[str, object]:
        name, value = text.split("=", 1)
        return name, parse_value(value)

    return {"type": entry, "nargs": "+", "action": _StoreDict, "metavar": "NAME=VALUE"}


class _StoreDict(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
