"""Test the CLI and the maintenance jobs that are usually run through it."""

import pytest

from matchlake import Warehouse
from matchlake.cli import main
from matchlake.folders import LEAGUE_IDS, TEAM_IDS
from matchlake.jobs import JOBS
from tests.support import make_registry_row, collect_sorted_tuples, write_tables


@pytest.fixture
def place(tmp_path):
    return write_tables(
        tmp_path,
        league_stag=[{"leagueid": n, "is_etl_active": True} for n in (1, 2, 3)],
        id_registry=[
            make_registry_row(LEAGUE_IDS, 1, None),
            make_registry_row(TEAM_IDS, 1, False),
        ],
    )


def run(job, warehouse_dir, *options):
    main([job, "--input", warehouse_dir, "--output", warehouse_dir, *options])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_switch_jobs_update_only_specified_ids(spark, place):
    run("switch_leagues", place, "--ids", "1", "3", "--off")
    run("switch_ids", place, "--kind", "leagues", "--ids", "1")
    run("cluster_table", place, "--table", "league_stag", "--by", "leagueid")

    warehouse = Warehouse(spark, place)
    leagues = collect_sorted_tuples(
        warehouse.read("league_stag"), "leagueid", "is_etl_active"
    )
    assert leagues == [(1, False), (2, True), (3, False)]
    assert len(warehouse.paths("league_stag")) == 1
    registry = collect_sorted_tuples(
        warehouse.read("id_registry"), "object", "is_active"
    )
    assert registry == [("leagues", True), ("leagues-team", False)]


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    main(
        [
            "extract_player_accounts",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
            "--attempts",
            "2",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert set(collect_sorted_tuples(result, "attempts")) == {(1,), (2,)}


def test_reports_missing_table_without_traceback(spark, place, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("build_series_fact", place)
    assert (
        exc_info.value.code == 1
        and "No table match_league_stag" in capsys.readouterr().err
    )
