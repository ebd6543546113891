"""Command-line interface: run one job on a data directory and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from swipewatch.llm import jobs
from swipewatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="swipewatch.llm", description="Prepare text for training on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(getattr(jobs, name))
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    getattr(jobs, args.job)(build_session(), args.data_dir).write.parquet(
        args.output_dir
    )
