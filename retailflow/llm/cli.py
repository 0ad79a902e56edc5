"""Run a corpus job on a directory of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from retailflow.llm import jobs
from retailflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    result_df = job(build_session(), **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        parameters = inspect.signature(job).parameters
        if "data_dir" not in parameters:
            continue
        command = subparsers.add_parser(name, help=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument("data_dir")
        command.add_argument("--output", help="write the result here as Parquet")
        if "folder" in parameters:
            command.add_argument(
                "--folder", help="a new folder for the files that the job writes"
            )
    return parser
