"""Command-line interface: ``python -m creditloom <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from creditloom.commands import COMMANDS, plan
from creditloom.jobs.ingest import MalformedInput
from creditloom.ml.vectors import NotConverged, NotEnoughData
from creditloom.plans.catalog import PLANS, describe_plans
from creditloom.session import get_job_session

PREVIEW_ROWS = 20
LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"
# Errors caused by bad input are reported as a message instead of a traceback.
INPUT_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    MalformedInput,
    NotConverged,
    NotEnoughData,
)

HELP = {
    "batch_name": "the name under which this delivery's unusable rows are quarantined",
    "boosted": "fit boosted trees instead of the logistic model",
    "c": "the inverse strength of the logistic model's penalty",
    "components": "fit on this many principal components instead of all inputs",
    "corrections": "a Parquet table of corrections",
    "create_from": "a Parquet table of originations to start over from",
    "delivery": "a Parquet table of monthly rows",
    "features": "the folder of a feature table",
    "file_pattern": "read only the files whose names match this glob, such as 'part*'",
    "files": "a raw file, a folder of them or a glob pattern",
    "files_per_batch": "take at most this many new files per batch",
    "inbox": "the folder or glob pattern where files arrive",
    "interval": "keep running, with a batch this often, such as '1 minute'; without it, stop when caught up",
    "keep": "how many of the latest kept versions stay readable",
    "keep_version": "keep the table as this delivery leaves it readable under the batch's name",
    "labels": "the folder of a label table",
    "learning_rate": "the weight of each boosted tree",
    "loans": "a Parquet table of loans with their terms",
    "max_depth": "the greatest depth of a boosted tree",
    "model": "use only this model, logistic or boosted_trees, whichever was chosen",
    "name": "one of the plans below",
    "originations": "where the originations are",
    "output": "the folder to write",
    "performance": "where the raw performance files are",
    "quarantine": "the folder for malformed lines; without it, <output>_quarantine",
    "quarters": "redo just these quarters, such as 2023Q1",
    "received_at": "when the monthly files came, such as 2024-03-01T09:00Z; without it, each line came when it was due",
    "registry": "the folder of the model registry",
    "releases": "the folder of the released models",
    "report": "the folder for the metrics and the confusion matrices",
    "seed": "the seed of the train and test split",
    "store": "the folder of the store",
    "strict": "fail on a malformed line before anything is written",
    "tables": "a folder with one <name>.parquet per loaded table",
    "test_share": "the share of the loans that is held out for testing",
    "trees": "the number of boosted trees",
    "vocabulary": "the folder of the stored category values",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in :mod:`creditloom.commands`."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Loan default analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=describe_plans() if command is plan else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter, get_type_hints(command)[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format=LOG_FORMAT)
    logging.getLogger("creditloom").setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or get_job_session(), **options).show(
            PREVIEW_ROWS, truncate=False
        )
    except INPUT_ERRORS as error:
        raise SystemExit(f"creditloom: {error}") from error


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: type
) -> None:
    arg_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    option = "--" + parameter.name.replace("_", "-")
    help_text = HELP[parameter.name]
    if parameter.default is parameter.empty:
        choices = list(PLANS) if parameter.name == "name" else None
        parser.add_argument(
            parameter.name,
            type=arg_type,
            choices=choices,
            metavar=parameter.name,
            help=help_text,
        )
    elif arg_type is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    elif get_origin(arg_type) is list:
        parser.add_argument(option, nargs="+", help=help_text)
    else:
        full_help = (
            help_text
            if parameter.default is None
            else f"{help_text} (default: {parameter.default})"
        )
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=full_help
        )
