"""Command-line interface for all jobs. Each job's keyword arguments are exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.sql_interface import SqlSession
from tillhouse.schema import TABLES
from tillhouse.session import build_session, local_session
from tillhouse.sources.shop import Shop
from tillhouse.streaming import Feed

JOB_PACKAGES = (
    "plans",
    "loading",
    "quality",
    "reports",
    "recommend",
    "inventory",
    "streaming",
    "models",
)

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    """Return whether the function requires exactly ``spark`` and ``source`` and is annotated to return a DataFrame."""
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )


def find_jobs() -> dict[str, Job]:
    """Discover all public jobs and return them keyed by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"tillhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: object, default: object
) -> None:
    scalar_types = [
        t
        for t in (type_hint, *typing.get_args(type_hint))
        if t in (bool, int, float, str)
    ]
    is_list = typing.get_origin(type_hint) is Sequence or not scalar_types
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if type_hint is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=help_text
        )
    elif is_list:
        parser.add_argument(flag, nargs="+", default=default, help=help_text)
    else:
        parser.add_argument(flag, type=scalar_types[0], default=default, help=help_text)


def _table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(TABLES)}"
        )
    return name, path


def _open_shop_with_overrides(
    spark: SparkSession, source: str, table_paths: Sequence[tuple[str, str]]
) -> Shop:
    tables = {
        name: spark.read.schema(TABLES[name].schema).parquet(path)
        for name, path in table_paths
    }
    return Shop.open(spark, source).with_tables(**tables)


def _run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a SQL statement on a warehouse's tables, report views and functions."""
    return SqlSession(spark, source).sql(statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one of the marketplace's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument("source", help="the folder or store to read")
        command.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to show"
        )
        command.add_argument(
            "--cores",
            type=int,
            help="run on so many cores of this machine, not on a cluster",
        )
        command.set_defaults(job=job)
        return command

    add_command("sql", _run_sql).add_argument(
        "statement", help="one Spark SQL statement"
    )
    for name, job in find_jobs().items():
        command, type_hints = add_command(name, job), typing.get_type_hints(job)
        if Shop in typing.get_args(type_hints["source"]):
            help_text = "read this table from other Parquet files than the source's; may be repeated"
            command.add_argument(
                "--table",
                type=_table_path,
                action="append",
                metavar="NAME=PATH",
                help=help_text,
            )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if type_hints[parameter.name] is Feed:
                for field in fields(Feed):
                    _add_option(
                        command,
                        field.name,
                        typing.get_type_hints(Feed)[field.name],
                        field.default,
                    )
            else:
                _add_option(
                    command,
                    parameter.name,
                    type_hints[parameter.name],
                    parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, result_path, num_rows, cores = (
        options.pop(name) for name in ("job", "result", "show", "cores")
    )
    if "feed" in inspect.signature(job).parameters:
        options["feed"] = Feed(
            **{field.name: options.pop(field.name) for field in fields(Feed)}
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = local_session(cores) if cores else build_session()
    if table_paths := options.pop("table", None):
        options["source"] = _open_shop_with_overrides(
            spark, options["source"], table_paths
        )
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(num_rows, truncate=False)
