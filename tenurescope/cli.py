"""CLI: `tenurescope <job> <folder> [options]`. Options are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Union, get_args, get_origin

from tenurescope.jobs import Job, get_all_jobs
from tenurescope.session import start_session
from tenurescope.sources.csv_files import write_csv
from tenurescope.sources.language_model import ChatEndpoint, LanguageModel
from tenurescope.sources.scratch import short_lived_scratch

# Help text for options shared by several jobs. Job-specific options are in the job's docstring.
_SHARED_OPTIONS = {
    "target": "where to store the job's tables; without it, a new scratch folder",
    "model_folder": "where the model is saved; without it, one is trained into scratch space",
    "report_date": "the day to treat as today",
    "requests_path": "Parquet requests to use in place of the warehouse's own",
    "rules": "the thresholds of the risk flags",
    "settings": "the size of the forest",
    "cadence": "how many files make a batch, and how often to look for more",
    "language_model": "the url, name and key_variable of a chat completions endpoint",
    "pacing": "how many calls to the language model may be open at once, and their retries",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the workforce jobs."""
    run_job_command(build_parser(), argv)


def run_job_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None
) -> None:
    """Parse the arguments, run the selected job, and write its result or show its first rows."""
    options = vars(parser.parse_args(argv))
    job, output_path, as_csv, num_rows = (
        options.pop(name) for name in ("job", "output", "csv", "show")
    )
    spark = start_session()
    with short_lived_scratch(spark):
        result_df = job(spark, **options)
        if output_path and as_csv:
            write_csv(result_df, output_path)
        elif output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the workforce jobs."""
    return build_jobs_parser(
        get_all_jobs(), "tenurescope", "Workforce attrition analytics on Apache Spark."
    )


def build_jobs_parser(
    jobs: Mapping[str, Job], prog: str, prog_description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=prog,
        description=prog_description,
        epilog="@FILE stands for the arguments in FILE, one per line. Use it for passwords.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("folder", help="the folder that holds the input")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        is_required = parameter.default is parameter.empty
        help_text = _SHARED_OPTIONS.get(parameter.name, "")
        if not is_required and parameter.default is not None:
            help_text += f" (default: {_format_cli_value(parameter.default)})"
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=argparse.SUPPRESS,
            help=help_text.strip(),
            **_argparse_kwargs(parameter.annotation),
        )
    subparser.add_argument(
        "--output", metavar="NEW_FOLDER", help="write the result here, as Parquet"
    )
    subparser.add_argument("--csv", action="store_true", help="write it as CSV instead")
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="else show this many"
    )


def _argparse_kwargs(annotation: object) -> dict:
    """Return `add_argument` kwargs for a type. Dataclasses and mappings are parsed from JSON."""
    if get_origin(annotation) in (UnionType, Union):
        annotation = next(
            member for member in get_args(annotation) if member is not NoneType
        )
    if annotation is LanguageModel:
        annotation = ChatEndpoint
    if dataclasses.is_dataclass(annotation):
        return {"type": lambda text: annotation(**json.loads(text)), "metavar": "JSON"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(annotation) is Sequence:
        return {**_argparse_kwargs(get_args(annotation)[0]), "nargs": "+"}
    if annotation is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}


def _format_cli_value(value: object) -> str:
    serializable = (
        dataclasses.asdict(value) if dataclasses.is_dataclass(value) else value
    )
    return json.dumps(
        serializable,
        default=lambda v: v.isoformat() if isinstance(v, date) else float(v),
    )
