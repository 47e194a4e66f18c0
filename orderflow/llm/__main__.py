"""The command line for the ready-made corpus jobs."""

import argparse
import inspect
import logging

from orderflow.llm import jobs
from orderflow.session import build_session


def main() -> None:
    """Run the selected job on a directory of tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="orderflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            job_parser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            job_parser.add_argument(
                "--data", required=True, help="the folder of the tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            job_parser.set_defaults(job=job)
    args = parser.parse_args()
    logging.basicConfig()
    logging.getLogger("orderflow").setLevel(logging.INFO)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
