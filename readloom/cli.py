"""Run one of the platform's jobs, and show or save its result."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from readloom.operators.ledger import get_current_platform
from readloom.plans import (
    accounts,
    catalog,
    challenges,
    community,
    loading,
    lookups,
    maintenance,
    predictions,
    reading,
    reports,
    streams,
)
from readloom.session import build_session
from readloom.sources.platform import Platform
from readloom.sources.store import TableStore

_JOB_MODULES = (
    lookups,
    reports,
    loading,
    maintenance,
    accounts,
    challenges,
    reading,
    catalog,
    community,
    streams,
    predictions,
)


def _json(text: str) -> object:
    """Parse inline JSON, or read it from ``@FILE`` to keep passwords off the command line."""
    return json.loads(
        Path(text[1:]).read_text(encoding="utf-8") if text[:1] == "@" else text
    )


# Maps a job parameter's type hint to its argparse settings.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}
_JSON_ARGPARSE_KWARGS = {"type": _json, "metavar": "JSON|@FILE"}

# By default Spark trims whitespace and escapes quotes in a way that other CSV readers misparse.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``readloom.plans`` modules, keyed by job name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="readloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder of the platform's tables")
        command.add_argument(
            "--ledger", metavar="PATH", help="use its shelves and completions"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        command.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        command.add_argument("--show", type=int, default=20, metavar="ROWS")
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            # Require ``out``: without it, a job's tables are lost when the command exits.
            required = parameter.default is parameter.empty or parameter.name == "out"
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_ARGPARSE_KWARGS_BY_TYPE.get(
                    type_hints[parameter.name], _JSON_ARGPARSE_KWARGS
                ),
            )
    return parser


def _load_platform(
    spark: SparkSession, data_dir: str, ledger_path: str | None
) -> Platform:
    platform = Platform(spark, data_dir)
    if ledger_path is None:
        return platform
    store = TableStore(spark, ledger_path)
    if not store.version:
        raise ValueError(f"nothing is stored at {ledger_path}")
    return get_current_platform(platform, store)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in ``argv``, creating a session if ``spark`` is not provided."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = vars(parser.parse_args(argv))
    job_name, output_path, file_format, num_rows = map(
        args.pop, ("job", "save", "format", "show")
    )
    spark = spark or build_session()
    try:
        platform = _load_platform(spark, args.pop("data_dir"), args.pop("ledger"))
        result_df = jobs[job_name](spark, platform, **args)
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(2, f"{job_name}: {error}\n")
    if output_path:
        result_df.write.save(
            output_path, file_format, **(_CSV_OPTIONS if file_format == "csv" else {})
        )
    else:
        result_df.show(num_rows, truncate=60)
