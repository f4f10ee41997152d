"""Run one corpus job: ``python -m lakeferry.llm JOB TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from lakeferry.llm import queries
from lakeferry.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.benchmark_overlap,
    queries.page_main_texts,
    queries.token_round_trip,
    queries.token_length_histogram,
    queries.near_duplicates,
    queries.license_notices,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its full result as Parquet; fail if the output folder already exists."""
    options = vars(_build_parser().parse_args(argv))
    job, tables_dir, output_dir = map(options.pop, ("job", "tables", "output"))
    job(build_session(f"corpus {job.__name__}"), tables_dir, **options).write.parquet(
        output_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeferry.llm")
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__.splitlines()[0]
        command = commands.add_parser(name, help=summary.replace("%", "%%"))
        command.set_defaults(job=job)
        command.add_argument("tables", help="the folder with the job's Parquet tables")
        command.add_argument("output", help="a new folder for the result")
        if job is queries.secret_spans:
            command.add_argument("--ledger-path", help="keeps the scans for later runs")
    return parser


if __name__ == "__main__":
    main()
