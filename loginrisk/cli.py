"""Command-line interface: ``python -m loginrisk JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loginrisk.plans import (
    backtesting,
    behavior,
    daily,
    estimates,
    feeds,
    importing,
    investigation,
    learning,
    loading,
    replays,
    scoring,
    tuning,
    upkeep,
)
from loginrisk.plans.views import query_warehouse
from loginrisk.schema import LOGIN_FEED, LOGINS, VERDICTS
from loginrisk.session import build_session
from loginrisk.settings import ScoringSettings
from loginrisk.sources.database import Database
from loginrisk.sources.stored_warehouse import open_warehouse
from loginrisk.streaming import detectors, ingest, scores
from loginrisk.streaming.runner import read_arrivals

_JOB_MODULES = (
    scoring,
    loading,
    feeds,
    importing,
    upkeep,
    daily,
    backtesting,
    behavior,
    investigation,
    tuning,
    estimates,
    learning,
    replays,
)

# Maps each stream name to its start function and input tables, one per input directory.
_STREAMS = {
    "scores": (scores.start_scoring, LOGINS),
    "queue": (scores.start_queue, LOGINS),
    "travel_alerts": (scores.start_travel_alerts, LOGINS),
    "notifications": (scores.start_notifications, LOGINS),
    "failure_days": (detectors.start_failure_days, LOGINS),
    "new_device_alerts": (detectors.start_new_device_alerts, LOGINS),
    "sessions": (detectors.start_sessions, LOGINS),
    "spray_alerts": (detectors.start_spray_alerts, LOGINS),
    "feed_ingest": (ingest.start_feed_ingest, LOGIN_FEED),
    "verdict_match": (ingest.start_verdict_match, LOGINS, VERDICTS),
}


def _settings_file(path: str) -> ScoringSettings:
    return ScoringSettings.from_dict(json.loads(Path(path).read_text()))


def _database_file(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "str": {},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "ScoringSettings": {"type": _settings_file, "metavar": "FILE.json"},
    "Database": {"type": _database_file, "metavar": "FILE.json"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take ``spark`` and ``data_dir`` first, except ``rehearse_*``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "rehearse_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    output: str | None,
    show: int,
    **options,
) -> None:
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(show, truncate=False)


def _watch(
    spark: SparkSession,
    stream: str,
    inboxes: list[str],
    target: str,
    warehouse: str | None,
    **options,
) -> None:
    start_query, *tables = _STREAMS[stream]
    parameters = inspect.signature(start_query).parameters
    if len(inboxes) != len(tables):
        raise SystemExit(
            f"{stream} needs one inbox for each of: {', '.join(table.name for table in tables)}"
        )
    if "settings" in options and "settings" not in parameters:
        raise SystemExit(f"{stream} takes no --settings")
    if "dimensions" in parameters:
        if not warehouse:
            raise SystemExit(f"{stream} needs --warehouse for its dimensions")
        options["dimensions"] = open_warehouse(spark, warehouse)
    input_streams = [
        read_arrivals(spark, input_dir, table)
        for input_dir, table in zip(inboxes, tables)
    ]
    start_query(*input_streams, target, **options).awaitTermination()


def _add_command(
    subparsers, name: str, job: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(run=_run_job, job=job)
    subparser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print without --output",
    )
    return subparser


def build_job_parser(
    program: str, description: str, jobs: Mapping[str, Callable[..., DataFrame]]
):
    """Return ``(parser, subparsers)`` with one subcommand per job and options derived from its parameters."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = _add_command(subparsers, name, job)
        subparser.add_argument(
            "data_dir",
            help="the folder of input tables, or of CSV files for the loading jobs",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option_kwargs = _ARGPARSE_OPTIONS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **option_kwargs,
            )
    return parser, subparsers


def _build_parser() -> argparse.ArgumentParser:
    parser, subparsers = build_job_parser(
        "loginrisk", "Behavioral risk scoring of login events.", discover_jobs()
    )
    sql = _add_command(subparsers, "sql", query_warehouse)
    sql.add_argument("folder", help="the folder of a stored warehouse")
    sql.add_argument("statement")

    watch = subparsers.add_parser(
        "watch",
        help="Run a streaming job on the Parquet files that arrive in a folder.",
    )
    watch.set_defaults(run=_watch)
    watch.add_argument("stream", choices=_STREAMS)
    watch.add_argument("inboxes", nargs="+", metavar="INBOX")
    watch.add_argument(
        "--target",
        required=True,
        metavar="FOLDER",
        help="the store and checkpoint of this stream",
    )
    watch.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where the dimensions are read from, once, at the start",
    )
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '10 seconds'; without it, drain the inbox and stop",
    )
    watch.add_argument(
        "--settings",
        default=argparse.SUPPRESS,
        **_ARGPARSE_OPTIONS_BY_TYPE["ScoringSettings"],
    )
    return parser


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("loginrisk").setLevel(logging.INFO)
    handler = options.pop("run")
    handler(SparkSession.getActiveSession() or build_session(), **options)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(_build_parser(), argv)
