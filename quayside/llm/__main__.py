"""Run a corpus job on a data directory, and show or save its result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from quayside.llm.jobs import JOBS
from quayside.plans.catalog import parse_job_arguments
from quayside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m quayside.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("parameters", nargs="*", metavar="name=value")
        subparser.add_argument(
            "--output", help="save the whole result as Parquet at this new location"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    try:
        job_kwargs = parse_job_arguments(options.job, options.parameters)
    except ValueError as exc:
        parser.error(str(exc))
    result_df = options.job(
        build_session(options.job.__name__), options.data_dir, **job_kwargs
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
