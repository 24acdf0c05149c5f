"""Command-line interface for running jobs on Parquet tables or CSV files."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fitloom import plans, streaming
from fitloom.session import build_session
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import CsvFiles


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The functions that job modules list in ``JOBS``, by names such as ``leads.boosted.rank_leads``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            prefix = module_info.name.removeprefix("fitloom.").removeprefix("plans.")
            module_jobs = getattr(importlib.import_module(module_info.name), "JOBS", ())
            jobs |= {f"{prefix}.{job.__name__}": job for job in module_jobs}
    return jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", help="a name from the list")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="a folder that holds NAME.parquet for each table"
    )
    source_group.add_argument(
        "--train", help="a headed CSV file, or folder of them, with the training rows"
    )
    run_parser.add_argument("--test", help="likewise for the test rows")
    run_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted CSV fields",
    )
    run_parser.add_argument(
        "--output",
        help="a folder for the job's tables; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    parser, jobs = _parser(), jobs or find_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'fitloom list'")
    if args.data and args.test:
        parser.error("--test goes with --train, not with --data")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    job = jobs[args.job]
    source = args.data or CsvFiles(args.train, args.test, args.multi_line)
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(spark, source, args.output) if accepts_output else job(spark, source)
    if args.output and not accepts_output:
        result = Outputs(spark, args.output).write("result", result)
    result.show()
