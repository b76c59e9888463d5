"""Command-line interface for the corpus jobs: ``python -m wordtide.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from wordtide.llm import queries
from wordtide.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wordtide.llm",
        description="Prepare a corpus for training language models.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder to write Parquet to",
        )
    args = parser.parse_args(argv)

    spark = build_session(f"wordtide {args.job}")
    job = JOBS[args.job]
    if "output" in inspect.signature(job).parameters:
        job(spark, args.input, output=args.output)
    else:
        job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
