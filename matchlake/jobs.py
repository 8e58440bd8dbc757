"""Job registry. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from matchlake.analytics import (
    chat,
    heroes,
    integrity,
    players,
    ratings,
    scouting,
    sketches,
    teams,
    timelines,
    win_models,
)
from matchlake.plans import (
    crawl,
    extracts,
    facts,
    file_exchange,
    hero_loads,
    history,
    loads,
    maintenance,
    match_children,
    publish,
    refresh,
    snapshot_audits,
    store_upkeep,
    table_audits,
)
from matchlake.streaming import api_health, matches, snapshots

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS_BY_TOPIC = {
    "Whole runs": _discover_jobs(refresh),
    "Extracts": _discover_jobs(extracts, crawl),
    "Loads": _discover_jobs(loads, hero_loads, match_children),
    "Databases": _discover_jobs(publish),
    "Star schema": _discover_jobs(facts),
    "Snapshot store": _discover_jobs(snapshot_audits, store_upkeep, history),
    "Real files": _discover_jobs(file_exchange),
    "Table checks": _discover_jobs(table_audits),
    "Reports": _discover_jobs(teams, players, heroes, timelines, chat, sketches),
    "Ratings and models": _discover_jobs(ratings, win_models, scouting, integrity),
    "Streams": _discover_jobs(snapshots, matches, api_health),
    "Maintenance": _discover_jobs(maintenance),
}

JOBS = {name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()}
