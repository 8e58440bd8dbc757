"""Test end-to-end refresh runs, including resuming after an interruption or a failed step."""

import pytest

from matchlake import Warehouse
from matchlake.equivalent_sql import equivalent_sql
from matchlake.errors import RefreshFailed
from matchlake.plans import refresh
from matchlake.plans.refresh import Step, run_steps
from tests.brute_force import (
    CHILDREN,
    MERGES,
    REGISTERED_ID_COLUMNS,
    ReferenceWarehouse,
)
from tests.support import assert_rows, collect_dicts, collect_sorted_tuples

STAR_SCHEMA = ["series_fact", "play_fact", "league_series"]


def run_equivalent_sql(reference, job_name):
    return reference.sql(equivalent_sql()[job_name]).to_pylist()


def restage_written_documents(reference, warehouse):
    """Rebuild the expected match_stage from the written JSON, as loading may reformat numbers."""
    details_df = warehouse.read("match_details_stag")
    players_df = details_df.select(
        "match_id", "radiant_team_id", "dire_team_id", "players"
    )
    assert_rows(players_df, reference["match_details_stag"], json_columns=["players"])
    reference["match_details_stag"] = collect_dicts(details_df)
    reference["match_stage"] = run_equivalent_sql(reference, "refresh_match_stage")


def upsert_fact_rows(existing_rows, new_rows, key_columns):
    new_keys = {tuple(row[name] for name in key_columns) for row in new_rows}
    keyed_rows = (
        (tuple(row[name] for name in key_columns), row) for row in existing_rows
    )
    return new_rows + [
        row for key, row in keyed_rows if None in key or key not in new_keys
    ]


def assert_end_to_end_run(spark, job, input_dir, output_dir, fetches):
    row_counts_df = job(spark, input_dir, output_dir)
    reference, warehouse = ReferenceWarehouse(input_dir), Warehouse(spark, output_dir)
    initial_counts = {
        name: len(reference[name]) for name in [*MERGES, "id_registry", "match_stage"]
    }
    for table, (folder, _) in {"hero_stag": ("heroes", None), **MERGES}.items():
        if fetches:
            attempts = 3 if folder == "players" else 1
            reference.land(
                reference.fetch(folder, n, attempts)
                for n in reference.wanted_ids(folder)
            )
        if table in MERGES:
            reference.merge(table)
        if table in REGISTERED_ID_COLUMNS:
            reference.register(table)
    restage_written_documents(reference, warehouse)
    reference["hero_stag"] = heroes = reference.current("heroes")[0].typed()
    reference["hero_role_stag"] = [
        role for hero in heroes for role in hero["roles"] or []
    ]
    reference |= {
        f"match_{array}_stag": reference.children(array) for array in CHILDREN
    }
    reference |= {
        name: run_equivalent_sql(reference, f"build_{name}") for name in STAR_SCHEMA
    }

    assert collect_sorted_tuples(row_counts_df) == sorted(
        (name, initial_counts.get(name, 0), len(reference[name]))
        for name in refresh.TABLES
    )
    for name in ["id_registry", *STAR_SCHEMA]:
        assert_rows(warehouse.read(name), reference[name])


def test_ids_are_fetched_in_the_run_that_discovers_them(spark, awkward_dir, tmp_path):
    assert_end_to_end_run(
        spark, refresh.extract_and_refresh, awkward_dir, str(tmp_path), fetches=True
    )


def test_refresh_warehouse_writes_all_tables_and_is_idempotent(
    spark, input_dir, tmp_path
):
    assert_end_to_end_run(
        spark, refresh.refresh_warehouse, input_dir, str(tmp_path), fetches=False
    )
    commits = sorted((tmp_path / "_commits").glob("*.json"))
    assert len(commits) == len(refresh.ALL_STEPS)
    refresh.refresh_warehouse(spark, input_dir, str(tmp_path))
    assert sorted((tmp_path / "_commits").glob("*.json")) == commits


def test_resumed_refresh_reports_initial_row_counts(spark, awkward_dir, tmp_path):
    run_steps(Warehouse(spark, awkward_dir, str(tmp_path)), refresh.DISCOVERY_STEPS[:4])
    assert_end_to_end_run(
        spark, refresh.refresh_warehouse, awkward_dir, str(tmp_path), fetches=False
    )


@pytest.mark.parametrize("stop_after", ["load_leagues/register", "load_rosters"])
def test_resumed_run_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, stop_after
):
    reference = ReferenceWarehouse(awkward_dir)
    for table in REGISTERED_ID_COLUMNS:
        reference.merge(table)
        reference.register(table)

    result = refresh.resume_stopped_refresh(
        spark, awkward_dir, str(tmp_path), stop_after=stop_after
    )

    assert_rows(result, reference["id_registry"])
    assert_rows(
        Warehouse(spark, str(tmp_path)).read("player_stag"), reference["player_stag"]
    )
    assert len(list((tmp_path / "_commits").glob("*.json"))) == len(
        refresh.DISCOVERY_STEPS
    )


def test_failed_step_blocks_only_downstream_steps(spark, tmp_path):
    def make_step(name, *dependencies):
        def run(warehouse):
            if name in failing_steps:
                raise OSError("disk full")
            executed.append(name)
            warehouse.commit(name, {})

        return Step(name, run, dependencies)

    steps = [
        make_step("a"),
        make_step("b", "a"),
        make_step("c", "b"),
        make_step("d", "a"),
    ]
    executed, failing_steps = [], {"b"}
    with pytest.raises(RefreshFailed, match="b, c"):
        run_steps(Warehouse(spark, str(tmp_path), str(tmp_path)), steps)
    assert executed == ["a", "d"]

    failing_steps.clear()
    run_steps(Warehouse(spark, str(tmp_path), str(tmp_path)), steps)
    assert executed == ["a", "d", "b", "c"]

    warehouse = Warehouse(spark, str(tmp_path), str(tmp_path))
    warehouse.commit("b", {})
    run_steps(warehouse, steps)
    assert executed[4:] == [
        "c"
    ], "a step is redone if one that it needs has committed since"


def test_refresh_series_fact(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    existing_rows = run_equivalent_sql(reference, "build_series_fact")
    reference.merge("match_league_stag")
    expected = upsert_fact_rows(
        existing_rows,
        run_equivalent_sql(reference, "build_series_fact"),
        ["series_id", "team_id", "date_key"],
    )
    assert_rows(refresh.refresh_series_fact(spark, input_dir), expected)


def test_refresh_play_fact(spark, input_dir, tmp_path):
    result = refresh.refresh_play_fact(spark, input_dir, str(tmp_path))

    reference = ReferenceWarehouse(input_dir)
    existing_rows = run_equivalent_sql(reference, "build_play_fact")
    reference.merge("match_league_stag")
    reference.merge("match_details_stag")
    restage_written_documents(reference, Warehouse(spark, str(tmp_path)))
    expected = upsert_fact_rows(
        existing_rows,
        run_equivalent_sql(reference, "build_play_fact"),
        ["account_id", "match_id"],
    )
    assert_rows(result, expected)
