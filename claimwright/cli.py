"""Command-line interface: `python -m claimwright JOB --data FOLDER [--workspace FOLDER]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from claimwright.plans import (
    decisions,
    end_to_end,
    explanation,
    ingest,
    policies,
    preparation,
    quality,
    reporting,
    selection,
    serving,
    training,
    trusted,
    upsert,
)
from claimwright.retrieval.encoders import SentenceEncoder
from claimwright.session import build_session
from claimwright.sources.workspace import Workspace
from claimwright.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    upsert,
    quality,
    reporting,
    trusted,
    decisions,
    preparation,
    training,
    selection,
    serving,
    explanation,
    policies,
    end_to_end,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

# Job parameters exposed as command-line options, mapped to their parsers.
OPTION_PARSERS = {
    "as_of": date.fromisoformat,
    "bins": int,
    "encoder": SentenceEncoder,
    "files_per_batch": int,
    "k": int,
    "model_dir": str,
    "refresh": lambda value: value == "yes",
    "run_id": str,
    "source": str,
    "start_at": str,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimwright", description="Run a claims job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--workspace", help="folder to write to (default: a new one)"
        )
        subparser.add_argument(
            "--master", help="Spark master (default: that of spark-submit)"
        )
        subparser.add_argument(
            "--save", action="store_true", help="store the result as a report"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for option in sorted(
            OPTION_PARSERS.keys() & inspect.signature(job).parameters.keys()
        ):
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=OPTION_PARSERS[option], default=argparse.SUPPRESS
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimwright").setLevel(logging.INFO)

    spark = build_session(args.master)
    job = JOBS[args.job]
    workspace = Workspace(spark, args.workspace)
    options = {
        name: value for name, value in vars(args).items() if name in OPTION_PARSERS
    }
    if "workspace" in inspect.signature(job).parameters:
        options["workspace"] = workspace
    result = job(spark, args.data, **options)
    if args.save:
        result = workspace.report(args.job, result)
    if args.show:
        result.show(args.show, truncate=40)
