"""Command-line interface: ``wordtide JOB --input FOLDER --output FOLDER [options]``.

Each public function in the job modules is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wordtide.jobs import (
    forum,
    index,
    keywords,
    learning,
    messages,
    pages,
    polls,
    tags,
    trending,
)
from wordtide.session import build_session
from wordtide.settings import TABLE_FORMAT_KEY, TABLE_PATH_KEY
from wordtide.sources.schemas import SCHEMAS

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        forum,
        messages,
        trending,
        pages,
        polls,
        index,
        tags,
        keywords,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_OPTIONS = {
    "checkpoint": {
        "metavar": "FOLDER",
        "help": "where the stream keeps its progress (default: inside the output)",
    },
    "live": {
        "action": "store_true",
        "help": "keep running and take new files as they land",
    },
    "terms": {
        "nargs": "*",
        "metavar": "TERM",
        "help": "keep only messages with one of these words; none keeps all",
    },
    "noise": {
        "nargs": "*",
        "metavar": "MARK",
        "help": "what to delete from words, in order",
    },
    "stop_list": {
        "metavar": "FILE",
        "help": "stop words, one per line, or 'korean' (default: the input's table)",
    },
    "index_url": {"metavar": "URL", "help": "the search service to post documents to"},
    "limit": {
        "type": int,
        "help": "shed all tokens or tags of a batch beyond this many (default: %(default)s)",
    },
    "lengths": {
        "nargs": "+",
        "type": int,
        "metavar": "SECONDS",
        "help": "the window lengths (default: %(default)s)",
    },
    "slide": {
        "type": int,
        "metavar": "SECONDS",
        "help": "the step from window to window (default: %(default)s)",
    },
    "top": {
        "type": int,
        "metavar": "N",
        "help": "how many tags a leaderboard shows (default: %(default)s)",
    },
    "delay": {
        "type": int,
        "metavar": "SECONDS",
        "help": "how long windows wait for input that lands out of order",
    },
    "by_clock": {
        "action": "store_true",
        "help": "close windows by the wall clock too, to report through a silence",
    },
    "zone": {"help": "the time zone of the documents' stamps (default: %(default)s)"},
    "subject_cells": {
        "nargs": "+",
        "metavar": "TEXT",
        "help": "what marks a post's line (default: %(default)s)",
    },
    "id_markers": {
        "nargs": "+",
        "metavar": "TEXT",
        "help": "what marks a line with an id (default: %(default)s)",
    },
    "model": {"metavar": "FOLDER", "help": "a saved topic model"},
    "host": {"help": "the host that serves feed lines"},
    "port": {"type": int, "help": "its port"},
}


def get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding ``spark``, ``data_dir`` and ``output``."""
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir", "output")
    ]


def get_required_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [option for option in get_job_options(job) if option.default is option.empty]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wordtide", description="Keywords and trends from forums and messages."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="the folder to write to"
        )
        subparser.add_argument(
            "--table",
            nargs=3,
            action="append",
            default=[],
            metavar=("NAME", "FORMAT", "PATH"),
            help="read an input table from elsewhere, as parquet, orc, json or files",
        )
        for option in get_job_options(job):
            arg_kwargs = (
                {"required": True}
                if option in get_required_options(job)
                else {"default": option.default}
            )
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                **arg_kwargs,
                **_OPTIONS[option.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it does not manage its own output tables, write its result to a new Parquet directory."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, data_dir, output, table_overrides = (
        options.pop(key) for key in ("job", "input", "output", "table")
    )
    if unknown_tables := {table for table, _, _ in table_overrides} - set(SCHEMAS):
        parser.error(f"no such input table: {', '.join(sorted(unknown_tables))}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)

    spark = build_session(f"wordtide {job_name}").newSession()
    for table, file_format, path in table_overrides:
        spark.conf.set(TABLE_FORMAT_KEY.format(table), file_format)
        spark.conf.set(TABLE_PATH_KEY.format(table), path)
    job = JOBS[job_name]
    if "output" in inspect.signature(job).parameters:
        job(spark, data_dir, output=output, **options)
    else:
        job(spark, data_dir, **options).write.parquet(output)
