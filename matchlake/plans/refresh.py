"""End-to-end pipeline runs, from snapshots to the star schema.

A run is a list of steps. Each step commits once, and the commit marks it complete for that run
time, so a restarted run resumes where it stopped.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from matchlake.errors import RefreshFailed
from matchlake.folders import HEROES, MATCHES, SnapshotFolder
from matchlake.operators.unions import union_all
from matchlake.plans import extracts, facts, hero_loads, loads
from matchlake.plans.match_children import (
    CHILD_ARRAYS,
    RESTAGE_STEP,
    SPLIT_STEP,
    child_table,
    restage_players,
    split_matches,
)
from matchlake.session import run_in_parallel
from matchlake.sources.service import Service
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Change, Warehouse


@dataclass(frozen=True)
class Step:
    """A pipeline step with its commit name, upstream dependencies and source folder."""

    name: str
    run: Callable[[Warehouse], object]
    needs: Sequence[str] = ()
    reads: SnapshotFolder | None = None


def _build_load_steps(load: loads.TableLoad, *needs: str) -> list[Step]:
    merge_step = Step(load.step, load.merge, needs, reads=load.folder)
    register_step = Step(load.register_step, load.register, [load.step])
    return [merge_step, register_step] if load.folder.reveals else [merge_step]


# Each of these loads registers the IDs that determine which files downstream loads read.
DISCOVERY_STEPS = [
    *_build_load_steps(loads.LEAGUES),
    *_build_load_steps(loads.TEAMS, loads.LEAGUES.register_step),
    *_build_load_steps(loads.ROSTERS, loads.TEAMS.register_step),
    *_build_load_steps(loads.LEAGUE_MATCHES, loads.LEAGUES.register_step),
]

ALL_STEPS = [
    *DISCOVERY_STEPS,
    *_build_load_steps(loads.ACCOUNTS, loads.ROSTERS.register_step),
    *_build_load_steps(loads.MATCH_DETAILS, loads.LEAGUE_MATCHES.register_step),
    Step(hero_loads.STEP, hero_loads.replace_heroes, reads=HEROES),
    Step(
        SPLIT_STEP, split_matches, [loads.LEAGUE_MATCHES.register_step], reads=MATCHES
    ),
    Step(RESTAGE_STEP, restage_players, [loads.MATCH_DETAILS.step]),
    Step(facts.SERIES_FACT_STEP, facts.merge_series_fact, [loads.LEAGUE_MATCHES.step]),
    Step(facts.PLAY_FACT_STEP, facts.merge_play_fact, [RESTAGE_STEP]),
    Step(
        facts.LEAGUE_SERIES_STEP, facts.write_league_series, [loads.LEAGUE_MATCHES.step]
    ),
]

TABLES = [
    "id_registry",
    "league_stag",
    "hero_stag",
    "hero_role_stag",
    "league_team_stag",
    "player_stag",
    "people_stag",
    "match_league_stag",
    "match_details_stag",
    *map(child_table, CHILD_ARRAYS),
    "match_stage",
    "series_fact",
    "play_fact",
    "league_series",
]


def run_steps(warehouse: Warehouse, steps: Sequence[Step]) -> None:
    """Run pending steps concurrently, starting each as soon as its dependencies finish.

    A failed step leaves its tables unchanged and blocks its downstream steps; the rest continue.
    """

    def run_step(step: Step, needs: Sequence[Future]) -> None:
        for dependency in needs:
            dependency.result()
        if not warehouse.is_done(step.name, after=step.needs):
            step.run(warehouse)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            thread_target = inheritable_thread_target(warehouse.spark)(run_step)
            futures[step.name] = pool.submit(
                thread_target, step, [futures[n] for n in step.needs]
            )
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        message = f"The run of {warehouse.run_time.isoformat()} left {', '.join(failures)} undone"
        raise RefreshFailed(message) from next(iter(failures.values()))


def _add_extract_steps(steps: Sequence[Step], service: Service | None) -> list[Step]:
    """Insert an extract step for each folder upstream of the steps that read it."""
    steps_by_name: dict[str, Step] = {}
    for step in steps:
        if folder := step.reads:
            name = extracts.get_extract_step_name(folder)
            rate_limit = extracts.RATE_LIMITS[folder]
            run_extract = partial(
                extracts.extract,
                folder=folder,
                service=service,
                pacing=rate_limit,
                resume=True,
            )
            steps_by_name.setdefault(name, Step(name, run_extract, step.needs))
            step = replace(step, needs=[name])
        steps_by_name[step.name] = step
    return list(steps_by_name.values())


def _run_and_count(warehouse: Warehouse, steps: Sequence[Step]) -> DataFrame:
    def count_rows(phase: str, state: Warehouse) -> list[DataFrame]:
        tables = filter(state.has, TABLES)
        count_sql = f"count(*) AS at_{phase}"
        return [
            state.read(table).selectExpr(f"'{table}' table_name", count_sql)
            for table in tables
        ]

    start_counts = count_rows("start", warehouse.before([step.name for step in steps]))
    run_steps(warehouse, steps)
    zero_counts_df = warehouse.spark.tvf.explode(lit(TABLES)).selectExpr(
        "col AS table_name", "0L AS at_start", "0L AS at_end"
    )
    return (
        union_all([*start_counts, *count_rows("end", warehouse), zero_counts_df])
        .groupBy("table_name")
        .agg(
            expr("coalesce(sum(at_start), 0) AS rows_before"),
            expr("coalesce(sum(at_end), 0) AS rows_after"),
        )
    )


def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run every load and build the star schema. Returns each table's row count before and after.

    Calling it again with the same output directory and run time resumes an interrupted run.
    """
    return _run_and_count(Warehouse(spark, input_dir, output_dir, run_time), ALL_STEPS)


def extract_and_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    service: Service | None = None,
) -> DataFrame:
    """Like ``refresh_warehouse``, but fetch each folder's files just before they are loaded.

    IDs discovered by one load are therefore fetched in the same run, from leagues down to accounts.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    return _run_and_count(warehouse, _add_extract_steps(ALL_STEPS, service))


def resume_stopped_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    stop_after: str = loads.ROSTERS.step,
) -> DataFrame:
    """Simulate failure recovery: stop the ID discovery loads after a given step, then restart.

    By default the run stops between the roster merge and the registration of its accounts. The
    restart sees only committed state. Returns the registry, identical to an uninterrupted run's.
    """
    initial_warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    stop_index = [step.name for step in DISCOVERY_STEPS].index(stop_after)
    run_steps(initial_warehouse, DISCOVERY_STEPS[: stop_index + 1])

    resumed_warehouse = Warehouse(
        spark, input_dir, initial_warehouse.output_dir, run_time
    )
    run_steps(resumed_warehouse, DISCOVERY_STEPS)
    return resumed_warehouse.read("id_registry")


def _run_loads_with_initial_build(
    warehouse: Warehouse,
    table_loads: Sequence[loads.TableLoad],
    table: str,
    build_fact: Callable[[Warehouse], Mapping[str, Change]],
) -> None:
    """Run the loads in parallel and, if the fact ``table`` is missing, build it from pre-load data."""
    actions = [partial(load.merge, warehouse) for load in table_loads]
    if not warehouse.has(table):
        actions.append(
            partial(warehouse.commit, "first_fact_build", build_fact(warehouse))
        )
    run_in_parallel(warehouse.spark, actions)


def refresh_series_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load newly landed match lists and merge the resulting aggregates into ``series_fact``.

    A missing fact table is first built from the stored matches. A row with a null date key never
    matches an existing row and is inserted again; ``extend_date_dimension`` prevents most of these.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    match_loads = [loads.LEAGUE_MATCHES]
    _run_loads_with_initial_build(
        warehouse, match_loads, "series_fact", facts.series_fact_merge
    )
    facts.merge_series_fact(warehouse)
    return warehouse.read("series_fact")


def refresh_play_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load newly landed match lists and documents, and merge their plays into ``play_fact``.

    A missing fact table is first built from the stored rows. The registry is not updated. A row
    with a null account or match ID never matches an existing row and is inserted again.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    match_loads = [loads.LEAGUE_MATCHES, loads.MATCH_DETAILS]
    _run_loads_with_initial_build(
        warehouse, match_loads, "play_fact", facts.play_fact_merge
    )
    restage_players(warehouse)
    facts.merge_play_fact(warehouse)
    return warehouse.read("play_fact")
