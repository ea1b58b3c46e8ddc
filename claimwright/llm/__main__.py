"""Command-line interface: `python -m claimwright.llm JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from claimwright.llm import jobs
from claimwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "claimwright.llm", description="Run a corpus job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master (default: that of spark-submit)"
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument("--" + option.replace("_", "-"))
    options = vars(parser.parse_args(argv))
    name, data_dir, output_dir, master = (
        options.pop(key) for key in ("job", "data", "output", "master")
    )
    getattr(jobs, name)(build_session(master), data_dir, **options).write.parquet(
        output_dir
    )


if __name__ == "__main__":
    main()
