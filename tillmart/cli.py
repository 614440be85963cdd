"""CLI that exposes each job in `tillmart.plans` as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, Literal, Union, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillmart.errors import TillmartError
from tillmart.plans import (
    database,
    estimates,
    landing,
    ledger,
    loads,
    marts,
    quality,
    reports,
    samples,
    streams,
)
from tillmart.session import build_session
from tillmart.sources.database import Database

log = logging.getLogger(__name__)

JOB_MODULES = (
    loads,
    landing,
    ledger,
    marts,
    database,
    streams,
    quality,
    reports,
    estimates,
    samples,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` first, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmart", description="Retail sales marts on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="write the result here as Parquet instead of previewing it",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kwargs = _get_argparse_kwargs(parameter.annotation)
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to keyword arguments for `add_argument`."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin in (UnionType, Union):
        return _get_argparse_kwargs(type_args[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is Database:
        return {
            "type": Path,
            "help": 'JSON file with the JDBC "url" and connection "properties"',
        }
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 if it raises a `TillmartError`."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)

    spark = spark or build_session()
    if config_path := options.get("database"):
        options["database"] = Database(spark, **json.loads(config_path.read_text()))
    try:
        result = job(spark, **options)
    except TillmartError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1

    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.printSchema()
        result.show(truncate=60)
    return 0
