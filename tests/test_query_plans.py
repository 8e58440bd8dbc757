"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest

from matchlake import Warehouse
from matchlake.folders import ACCOUNTS, LEAGUE_MATCHES, MATCH_IDS, MATCHES
from matchlake.jobs import JOBS
from matchlake.operators.merge import fill_surrogate_keys
from matchlake.plans import facts
from matchlake.session import overriding, create_local_df
from matchlake.sources import payloads, snapshots
from tests.support import (
    make_registry_row,
    make_snapshot_row,
    collect_sorted_tuples,
    write_tables,
)

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_executed_nodes(df, prefix) -> list:
    """Execute a DataFrame and return the physical plan nodes whose names start with `prefix`."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node for node in nodes if node.nodeName().startswith(prefix)]


def get_shuffle_row_counts(df, column) -> list[int]:
    """Return the sorted counts of rows written by each shuffle that includes `column`."""
    shuffles = [
        n
        for n in get_executed_nodes(df, "Exchange")
        if column in n.schema().fieldNames()
    ]
    return sorted(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def warehouse(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "league_standings",
        "team_streaks",
        "lineup_records",
        "player_careers",
        "league_leaderboards",
        "roster_usage",
        "play_rollup",
        "hero_draft_rates",
        "chat_word_counts",
        "teamfight_conversions",
        "field_census",
        "batch_key_conflicts",
        "orphan_references",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Arrow|Pandas", plan
    )


def test_hero_pairs_are_counted_in_arrow_batches_without_a_cross_join(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["hero_pair_records"](spark, awkward_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan
    )


def test_current_files_are_selected_without_reading_payloads(warehouse, plan_of):
    listing_df = snapshots.well_named(warehouse.read("bronze_files"), [MATCHES])
    plan = plan_of(
        snapshots.get_current_paths(
            listing_df, warehouse.read("id_registry"), [MATCHES]
        )
    )
    assert "StringStartsWith(path,matches/)" in plan and "payload" not in plan


def test_filters_do_not_duplicate_json_parsing(warehouse, plan_of):
    files_df = payloads.parse_payloads(warehouse.read("bronze_files"))
    filtered_plan = plan_of(files_df.where("size(records) BETWEEN 1 AND 5"))
    assert filtered_plan.count("from_json") == plan_of(files_df).count("from_json")


def test_validation_and_conversion_do_not_duplicate_json_parsing(warehouse, plan_of):
    files_df = snapshots.read_stored_files(warehouse, [LEAGUE_MATCHES])
    load_plan = plan_of(payloads.explode_valid_records(files_df, LEAGUE_MATCHES))
    assert load_plan.count("from_json") == plan_of(
        payloads.parse_payloads(files_df)
    ).count("from_json")


def test_large_load_shuffles_about_one_payload_per_active_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "_MAX_BROADCAST_PATHS", 0)
    input_dir = write_tables(
        tmp_path,
        bronze_files=[
            make_snapshot_row("matches", n // 20, 1 + n % 20, "{}")
            for n in range(400 * 20)
        ],
        id_registry=[make_registry_row(MATCH_IDS, n) for n in range(300)],
    )
    with overriding(spark, LARGE_TABLE_CONF):
        files_df = snapshots.current_files(Warehouse(spark, input_dir), [MATCHES])
        assert files_df.where("day(file_time) = 20").count() == files_df.count() == 300
        assert 300 <= max(get_shuffle_row_counts(files_df, "payload")) < 400


def test_current_files_prunes_other_folders_and_superseded_snapshots(spark, tmp_path):
    def write_snapshot(folder, payload, day=2):
        rows = [tuple(make_snapshot_row(folder, 1, day, payload).values())]
        files_df = create_local_df(
            spark, rows, "path string, landed_at timestamp_ntz, payload string"
        )
        warehouse.commit("land", snapshots.build_snapshot_upsert(files_df))

    warehouse = Warehouse(spark, str(tmp_path), str(tmp_path))
    write_snapshot("matches", "a match")
    for file in tmp_path.rglob("*.parquet"):
        file.write_text("corrupted for the test, so that opening it fails")
    write_snapshot("players", "old")
    write_snapshot("players", "new")
    write_snapshot("players", "superseded", day=1)
    write_tables(tmp_path, id_registry=[make_registry_row(ACCOUNTS.ids, 1)])
    current_df = snapshots.current_files(warehouse, [ACCOUNTS])
    assert (
        collect_sorted_tuples(current_df, "payload") == [("new",)]
        and len(current_df.inputFiles()) == 1
    )


def test_fill_surrogate_keys_shuffles_only_new_rows(spark):
    df = spark.range(1000).selectExpr("id", "if(id >= 10, id, NULL) AS sk")
    with overriding(spark, LARGE_TABLE_CONF):
        assert get_shuffle_row_counts(
            fill_surrogate_keys(df, "sk", 1000, ["id"]), "id"
        ) == [10]


def test_play_fact_scans_and_shuffles_each_table_once(spark, warehouse, plan_of):
    tables = map(warehouse.read, ["match_stage", "match_league_stag", "date_dimension"])
    with overriding(spark, LARGE_TABLE_CONF):
        fact_df = facts.compute_play_facts(*tables)
        assert (
            len(get_executed_nodes(fact_df, "Scan")) == 3
            and len(get_executed_nodes(fact_df, "Exchange")) == 2
        )
    assert "partial_max" in plan_of(fact_df)
    assert "ReadSchema: struct<match_id:bigint,start_time:bigint>" in plan_of(fact_df)


def test_series_fact_scans_matches_once_then_shuffles_only_summaries(spark, warehouse):
    tables = list(map(warehouse.read, ["match_league_stag", "date_dimension"]))
    with overriding(spark, LARGE_TABLE_CONF):
        summaries_df = facts.build_series_summaries(*tables)
        fact_df = facts.compute_series_facts(*tables)
        assert len(get_executed_nodes(summaries_df, "Scan")) == 2
        assert len(get_executed_nodes(summaries_df, "Exchange")) == 1
        assert not get_executed_nodes(fact_df, "Scan parquet")
        assert len(get_executed_nodes(fact_df, "Exchange")) == 3
