"""Run a job or maintenance command and show or save its result. See `stallbook COMMAND --help` for details."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from stallbook import upkeep
from stallbook.layers.bulk import bulk_load
from stallbook.plans import Job, discover_jobs
from stallbook.session import create_session
from stallbook.sources.csv_records import QUOTE_OPTIONS

TOOLS = (
    bulk_load,
    upkeep.sql,
    upkeep.list_tables,
    upkeep.publish,
    upkeep.compact,
    upkeep.unused_folders,
)

# CSV output uses the same dialect as the input files.
CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARAMETER_HELP = {
    "data_dir": "the folder to read from",
    "warehouse_dir": "the folder of the stored tables",
    "every": "keep running and look for new input at this interval, such as '5 minutes'",
    "layers": "rebuild only these layers",
    "cutoff": "learn from what happened before this day",
    "last_known_month": "forecast from the months up to this one",
    "cuts": "the days, parted by commas, on which a new batch starts",
    "query": "the SQL text",
    "max_folders": "leave parts with up to this many folders as they are",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)

    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    result_df = args.job(create_session(args.master, dict(args.set)), **job_kwargs)
    if args.output:
        result_df.write.save(
            args.output, args.format, **(CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        result_df.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, taking arguments from its signature and help from its docstring."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output",
        help="save the whole result to this new folder instead of showing it",
    )
    common_parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="how to save it",
    )
    common_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    common_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*discover_jobs().values(), *TOOLS):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = PARAMETER_HELP[parameter.name]
    if default is parameter.empty:
        parser.add_argument(parameter.name, help=help_text)
    elif default is None:
        parser.add_argument(flag, help=help_text)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", choices=default, default=default, help=help_text
        )
    else:
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )
