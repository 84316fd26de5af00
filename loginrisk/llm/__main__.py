"""Command-line interface for the corpus jobs: ``python -m loginrisk.llm JOB DATA_DIR [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from loginrisk import cli
from loginrisk.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser, _ = cli.build_job_parser(
        "loginrisk.llm",
        "Preparing text corpora for training.",
        cli.discover_jobs([jobs]),
    )
    cli.run_command(parser, argv)


if __name__ == "__main__":
    main()
