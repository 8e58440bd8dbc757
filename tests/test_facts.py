"""Tests for the star schema, using hand-computed examples."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import spark_partition_id

from matchlake import Warehouse
from matchlake.folders import LEAGUE_IDS
from matchlake.plans import facts, table_audits
from tests.support import (
    read_table,
    make_registry_row,
    collect_sorted_tuples,
    write_tables,
)


def make_match(
    match_id, series_id, series_type, teams, radiant_win, day, hour=12, leagueid=100
):
    return {
        "match_id": match_id,
        "series_id": series_id,
        "series_type": series_type,
        "leagueid": leagueid,
        "radiant_team_id": teams[0],
        "dire_team_id": teams[1],
        "radiant_win": radiant_win,
        "start_time": int(
            datetime(2023, 9, day, hour, tzinfo=timezone.utc).timestamp()
        ),
    }


@pytest.fixture
def place(tmp_path):
    return write_tables(
        tmp_path,
        date_dimension=[
            {"date": date(2023, 9, day), "date_key": day} for day in (1, 2)
        ],
        league_stag=[{"leagueid": 100, "name": "Cup", "tier": "premium"}],
        match_league_stag=[
            # The teams swap sides.
            make_match(1, 10, 1, (1, 2), True, day=1),
            make_match(2, 10, 1, (2, 1), True, day=1),
            make_match(3, 10, 1, (1, 2), True, day=1),
            # The series crosses midnight.
            make_match(4, 20, 3, (3, 4), True, day=1, hour=23),
            make_match(5, 20, 3, (3, 4), False, day=2, hour=0),
            # A single match in an unknown league.
            make_match(6, 30, 0, (1, 3), True, day=1, leagueid=999),
            # The result is null and the date is missing from the date dimension.
            *(make_match(n, 40, 1, (5, 6), None, day=5) for n in (7, 8)),
            # One series has two series types, with multiple matches each.
            *(
                make_match(n, 50, 1 + n % 2, (1, 2), True, day=2)
                for n in (9, 10, 11, 12)
            ),
        ],
    )


def test_series_fact(spark, place):
    null_date_rows = [(40, 5, None, 0, None, None), (40, 6, None, 0, None, None)]
    regular_rows = [
        (10, 1, 1, 0, 2, 1),
        (10, 2, 1, 0, 1, 2),
        (20, 3, 1, 0, 1, 1),
        (20, 3, 2, 0, 1, 1),
        (20, 4, 1, 0, 1, 1),
        (20, 4, 2, 0, 1, 1),
    ]
    double_counted_rows = [(50, 1, 2, 0, 8, 0), (50, 2, 2, 0, 0, 8)]

    assert (
        collect_sorted_tuples(facts.build_series_fact(spark, place, place))
        == regular_rows + null_date_rows + double_counted_rows
    )
    rerun_rows = collect_sorted_tuples(facts.build_series_fact(spark, place, place))
    assert rerun_rows == regular_rows + sorted(2 * null_date_rows) + double_counted_rows


def test_refresh_writes_only_new_changed_and_null_key_facts(spark, place):
    def build_fact(*kills):
        plays = [
            {"match_id": 1, "account_id": n, "kills": count}
            for n, count in enumerate(kills)
        ]
        write_tables(place, match_stage=[*plays, {"match_id": 1}])
        return facts.build_play_fact(spark, place, place)

    first_df = build_fact(5, None)
    second_df = build_fact(5, None, 7)
    added_files = set(second_df.inputFiles()) ^ set(first_df.inputFiles())
    assert collect_sorted_tuples(
        spark.read.parquet(*added_files), "account_id", "kills"
    ) == [(None, None), (2, 7)]
    refreshed_rows = collect_sorted_tuples(build_fact(5, 6, 7), "account_id", "kills")
    assert refreshed_rows == [(None, None)] * 3 + [(0, 5), (1, 6), (2, 7)]


def test_skewed_series_facts_are_spread_across_partitions(spark, place):
    matches_df = spark.range(600).selectExpr(
        "0L AS series_id",
        "1 AS series_type",
        "id % 30 * 86400 AS start_time",
        "id % 200 AS radiant_team_id",
        "id % 199 AS dire_team_id",
        "true AS radiant_win",
    )
    facts_df = facts.compute_series_facts(
        matches_df, Warehouse(spark, place).read("date_dimension")
    )
    partition_sizes = Counter(
        collect_sorted_tuples(facts_df.select(spark_partition_id()))
    )
    assert (
        partition_sizes.total() == 200 * 30
        and max(partition_sizes.values()) < partition_sizes.total() / 2
    )


def test_series_dimension_is_overwritten_unless_append_is_set(spark, place):
    for _ in range(2):
        assert collect_sorted_tuples(
            facts.build_league_series(spark, place, place)
        ) == [
            (10, "Cup", "premium", 1),
            (20, "Cup", "premium", 3),
            (30, None, None, 0),
            (40, "Cup", "premium", 1),
            (50, "Cup", "premium", 1),
            (50, "Cup", "premium", 2),
        ]
    assert facts.build_league_series(spark, place, place, append=True).count() == 12


def test_constraint_violations_are_counted(spark, awkward_dir, place):
    other_tables = [
        "league_team_stag",
        "people_stag",
        "match_league_stag",
        "match_details_stag",
    ]
    write_tables(
        place,
        **{name: read_table(awkward_dir, name) for name in other_tables},
        player_stag=[{"team_id": 1, "account_id": 1, "name": "n" * 256}] * 3
        + [{"team_id": 1}],
    )
    assert collect_sorted_tuples(
        table_audits.check_constraints(spark, place).filter("violations > 0")
    ) == [
        ("player_stag", "max_length", "name", 3),
        ("player_stag", "not_null", "account_id", 1),
        ("player_stag", "unique", "team_id,account_id", 2),
    ]


def test_constraints_cover_registry_heroes_and_surrogate_keys(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path,
        player_stag=[{"account_id": 1}],
        match_league_stag=[make_match(1, 10, 1, (1, 2), True, day=1)],
        id_registry=[
            make_registry_row(LEAGUE_IDS, 1),
            make_registry_row(LEAGUE_IDS, 1, is_active=False),
        ],
        hero_role_stag=[{"sk": 1, "role": "r" * 21}, {"sk": 1, "role": "r" * 20}],
    )
    too_long_df = spark.sql(
        "SELECT '' name, '' localized_name, 'intelligence' primary_attr, '' attack_type"
    )
    too_long_df.write.parquet(f"{warehouse_dir}/unchecked_hero_stag.parquet")
    assert collect_sorted_tuples(
        table_audits.check_constraints(spark, warehouse_dir).filter("violations > 0")
    ) == [
        ("hero_role_stag", "max_length", "role", 1),
        ("hero_role_stag", "unique", "sk", 1),
        ("id_registry", "unique", "source,object,id_column_name,id_column_value", 1),
        ("match_league_stag", "not_null", "match_league_sk", 1),
        ("player_stag", "not_null", "team_id", 1),
        ("unchecked_hero_stag", "max_length", "primary_attr", 1),
    ]
