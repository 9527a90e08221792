"""Run a corpus job on a data directory: ``python -m tablewright.llm JOB --input FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tablewright.jobs import get_option_names, parse_option, get_job_summary
from tablewright.llm import jobs
from tablewright.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows and optionally write the full result."""
    parser = argparse.ArgumentParser(
        prog="tablewright.llm", description="Run a corpus job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name in jobs.__all__:
        subparser = subparsers.add_parser(
            name, help=get_job_summary(getattr(jobs, name))
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder with one <table>.parquet per input table",
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--option",
            type=parse_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = dict(args.option)
    valid_options = get_option_names(job)
    if unknown_options := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.job} has no option {', '.join(unknown_options)}; it has {', '.join(valid_options) or 'none'}"
        )
    spark = get_session()
    if "output_dir" in valid_options:
        result_df = job(spark, args.input, **{"output_dir": args.output, **options})
    else:
        result_df = job(spark, args.input, **options)
        if args.output:
            result_df.write.parquet(args.output)
            result_df = spark.read.parquet(args.output)
    result_df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
