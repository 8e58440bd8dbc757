"""Command-line interface: ``python -m matchlake JOB --input DIR [--output DIR] [job options]``."""

import argparse
import inspect
import os
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from matchlake.errors import MatchlakeError
from matchlake.functions.times import utc_now
from matchlake.jobs import JOBS_BY_TOPIC, Job
from matchlake.plans.fetching import RateLimitPolicy
from matchlake.session import build_session
from matchlake.sources.database import Database
from matchlake.sources.service import HttpGet, LiveService

Topics = Mapping[str, Mapping[str, Job]]

_TOKEN_ENV_VAR = "MATCHLAKE_API_TOKEN"
_PASSWORD_ENV_VAR = "MATCHLAKE_JDBC_PASSWORD"

# Job parameters that do not map directly to a CLI option of the same name.
_SPECIAL_OPTIONS = {
    "output_dir": (
        "--output",
        {
            "dest": "output_dir",
            "required": True,
            "help": "the folder that takes the changes",
        },
    ),
    "service": (
        "--live-lanes",
        {
            "type": int,
            "help": f"call the live service over so many connections, with ${_TOKEN_ENV_VAR} if set",
        },
    ),
    "database": (
        "--jdbc-url",
        {"help": f"the database, with ${_PASSWORD_ENV_VAR} if set"},
    ),
}

_OPTIONS_BY_ANNOTATION = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def _format_job_catalog(topics: Topics) -> str:
    lines = []
    for topic, jobs in topics.items():
        lines += ["", f"{topic}:"]
        lines += [
            f"  {name:28} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ]
    return "\n".join(lines).replace("``", "")


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    is_required = default is inspect.Parameter.empty
    if name in _SPECIAL_OPTIONS:
        flag, settings = _SPECIAL_OPTIONS[name]
        parser.add_argument(flag, **{"required": is_required, **settings})
    elif annotation is RateLimitPolicy:
        for field in fields(RateLimitPolicy):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    else:
        parser.add_argument(
            "--" + name.replace("_", "-"),
            required=is_required,
            default=utc_now().replace(microsecond=0) if name == "run_time" else default,
            help=None if is_required else "default: %(default)s",
            **_OPTIONS_BY_ANNOTATION.get(annotation, {}),
        )


def _build_parser(topics: Topics) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    catalog = _format_job_catalog(topics)
    parser = argparse.ArgumentParser(
        "matchlake", epilog=catalog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (entry for topic in topics.values() for entry in topic.items()):
        job_parser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--input", dest="input_dir", required=True, help="a folder of tables"
        )
        job_parser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(
                job_parser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _run_job(spark: SparkSession, job: Job, options: dict) -> None:
    result_dir = options.pop("result")
    if "pacing" in inspect.signature(job).parameters:
        options["pacing"] = RateLimitPolicy(
            *(options.pop(field.name) for field in fields(RateLimitPolicy))
        )
    if num_connections := options.pop("live_lanes", None):
        token = os.environ.get(_TOKEN_ENV_VAR)
        headers = {"Authorization": f"Bearer {token}"} if token else {}
        options["service"] = LiveService(HttpGet(headers), num_connections)
    if url := options.pop("jdbc_url", None):
        password = os.environ.get(_PASSWORD_ENV_VAR)
        options["database"] = Database(
            spark, url, {"password": password} if password else {}
        )

    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None, topics: Topics = JOBS_BY_TOPIC) -> None:
    parser = _build_parser(topics)
    options = vars(parser.parse_args(argv))
    try:
        _run_job(
            SparkSession.getActiveSession() or build_session(),
            options.pop("job"),
            options,
        )
    except MatchlakeError as error:
        cause = f"\n{error.__cause__}" if error.__cause__ else ""
        parser.exit(1, f"matchlake: {error}{cause}\n")
