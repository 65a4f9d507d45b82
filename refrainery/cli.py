"""Command-line interface with one subcommand per job and options generated from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from refrainery.operators.crawl import Sites
from refrainery.plans import (
    catalog,
    crawl,
    evaluation,
    graph,
    models,
    release,
    reports,
    runs,
    similarity,
    streams,
    wording,
)
from refrainery.session import build_session
from refrainery.sources.folders import temporary_tables

# Keyed by the first type in a parameter's annotation. Unlisted types are parsed as a single string.
ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Labels": {"nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Ranges": {
        "nargs": "+",
        "type": lambda text: tuple(map(int, text.split("-"))),
        "metavar": "M-N",
    },
    "Sites": {"type": Sites.from_json, "metavar": "JSON"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the ``plans`` modules that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in (
            runs,
            release,
            crawl,
            catalog,
            reports,
            wording,
            similarity,
            graph,
            evaluation,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="refrainery", description="Spark jobs for a song catalogue."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=(
                    "default: %(default)s"
                    if not required and parameter.default
                    else None
                ),
                **ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation.split(" | ")[0], {}),
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of previewing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("refrainery").setLevel(logging.INFO)
    spark = build_session(f"refrainery {job_name}")
    with temporary_tables(spark):
        result_df = discover_jobs()[job_name](spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=40)
