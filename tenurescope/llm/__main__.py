"""CLI for the corpus jobs: `python -m tenurescope.llm <job> <folder> [options]`."""

from collections.abc import Sequence

from tenurescope.cli import build_jobs_parser, run_job_command
from tenurescope.jobs import get_module_jobs
from tenurescope.llm import exports, queries

JOBS = get_module_jobs(queries) | get_module_jobs(exports)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    description = "Preparing training text on Apache Spark."
    run_job_command(
        build_jobs_parser(JOBS, "python -m tenurescope.llm", description), argv
    )


if __name__ == "__main__":
    main()
