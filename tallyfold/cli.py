"""Command-line interface for the built-in queries: ``python -m tallyfold --help``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyfold import plans
from tallyfold.jobs.stages import Stages
from tallyfold.session import build_session


def discover_queries(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` (default: ``tallyfold.plans``), keyed by name."""
    names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name != "inputs"
    )
    modules = modules or [
        importlib.import_module(f"{plans.__name__}.{name}") for name in names
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """List the queries, or run one and print the first rows of its result."""
    queries = discover_queries(modules)
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: query.__doc__.splitlines()[0] for name, query in queries.items()
        }
        sys.stdout.write(
            "".join(f"{name:30} {summary}\n" for name, summary in summaries.items())
        )
        return

    if args.query not in queries:
        parser.error(f"there is no query {args.query!r}; see the command 'list'")
    query = queries[args.query]
    parameters = dict(args.set)
    signature = inspect.signature(query)
    accepts_output_dir = "output_dir" in signature.parameters
    if accepts_output_dir:
        parameters["output_dir"] = args.output
    try:
        signature.bind(None, args.data, **parameters)
    except TypeError as error:
        parser.error(f"{args.query} {error}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result = query(spark, args.data, **parameters)
    if args.output and not accepts_output_dir:
        result = Stages(spark, f"{args.output}/results").replace(args.query, result)
    result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfold", description="Sales and price analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")
    run_parser = subparsers.add_parser("run", help="run one query")
    key_value_options = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for a job's tables, or for a query's whole result"
    )
    run_parser.add_argument(
        "--set",
        type=_parameter,
        help="query parameter, as JSON or text",
        **key_value_options,
    )
    run_parser.add_argument(
        "--conf", type=_assignment, help="Spark setting", **key_value_options
    )
    run_parser.add_argument("--master", help="Spark master, such as 'local[*]'")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parameter(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
