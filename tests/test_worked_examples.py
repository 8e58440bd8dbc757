"""Tests for reports and match streams on a small synthetic dataset with hand-computed results."""

import json
from datetime import date, datetime

import pytest

from matchlake import Warehouse
from matchlake.folders import LEAGUE_IDS
from matchlake.jobs import JOBS
from tests.support import make_registry_row, collect_sorted_tuples, write_tables

HOUR, MIDNIGHT = 3600, 1_693_526_400
FIRST, SECOND = date(2023, 9, 1), date(2023, 9, 2)


def make_match(match_id, team_ids, radiant_win, hour, series_id, **overrides):
    return {
        "match_id": match_id,
        "leagueid": 7,
        "series_id": series_id,
        "series_type": 1,
        "radiant_team_id": team_ids[0],
        "dire_team_id": team_ids[1],
        "radiant_win": radiant_win,
        "start_time": None if hour is None else MIDNIGHT + hour * HOUR,
        "duration": 100,
        "created": datetime(2023, 9, 2, 12),
        **{
            name: json.dumps(v) if isinstance(v, list) else v
            for name, v in overrides.items()
        },
    }


def make_play(account_id, match_id, isradiant=True, **overrides):
    team_ids = {"radiant_team_id": 1, "dire_team_id": 2}
    return {
        "account_id": account_id,
        "match_id": match_id,
        "isradiant": isradiant,
        **team_ids,
        **overrides,
    }


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def place(tmp_path_factory):
    chat = rows_to_dicts(
        "type key", ("chat", "GG gg wp"), ("chat", "gg"), ("wheel", "wp")
    )
    timeline = {
        "radiant_gold_adv": [0, -2500, None, -2500, 900],
        "objectives": rows_to_dicts(
            "time type team", (400, "tower", 0), (300, "tower", 1), (401, "", 2)
        ),
        "teamfights": rows_to_dicts(
            "start end deaths", (9, 8, 1), (300, 340, 4), (0, 10, 0)
        ),
        "picks_bans": rows_to_dicts(
            "is_pick hero_id team", (True, 5, 0), (False, 6, 1), (False, 5, 1)
        ),
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        date_dimension=[{"date": FIRST, "date_key": 20230901}],
        id_registry=[make_registry_row(LEAGUE_IDS, 7, is_active=False)],
        league_stag=[{"leagueid": 7}],
        league_team_stag=[{"team_id": 1, "name": "Ants", "tag": ""}],
        people_stag=[{"account_id": 10, "personaname": "Ash"}, {"account_id": 14}],
        player_stag=rows_to_dicts(
            "team_id account_id is_current_team_member modified",
            (2, 10, True, datetime(2023, 5, 1)),
            (1, 10, True, datetime(2023, 5, 1)),
            (0, 10, True, None),
            (3, 10, None, datetime(2023, 6, 1)),
            (2, 13, True, None),
        ),
        match_league_stag=[
            make_match(1, (1, 2), True, 10, 50, chat=chat, **timeline),
            make_match(2, (2, 1), True, 13, 50, chat=chat[1:]),
            make_match(3, (1, 2), True, 17, 50, created=datetime(2023, 9, 9)),
            make_match(4, (1, 2), True, 30, 51),
            make_match(5, (3, 4), None, None, 52),
        ],
        match_details_stag=[
            {
                **make_match(2, (2, 1), None, 13, 50, duration=101),
                "all_word_counts": json.dumps(
                    {"gg": 2, "ez": "2", "no": 0, "half": 1.5, "wp": 3}
                ),
                "players": json.dumps(
                    [{"account_id": 15, "kills": "4", "isRadiant": False}]
                ),
            }
        ],
        match_stage=[
            # Three rows share an account and match; deduplication keeps the max, with nulls lowest.
            make_play(10, 1, hero_id=5, kills=1),
            make_play(10, 1, hero_id=5, kills=3),
            make_play(10, 1, kills=9),
            make_play(11, 1, isradiant=False, hero_id=6, kills=2),
            make_play(11, 2, isradiant=None, kills=0),
            make_play(10, 4, hero_id=5, kills=7),
            # Rows with a null key are not deduplicated, even when identical.
            *[make_play(None, 1, kills=5)] * 2,
            *[make_play(12, None, kills=6)] * 2,
            make_play(12, 99, kills=8),
        ],
    )


# Maps each job name to (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "build_play_fact": (
        "account_id match_id team_id map_id date_key kills",
        [
            (None, 1, 1, 1, 20230901, 5),
            (None, 1, 1, 1, 20230901, 5),
            (10, 1, 1, 1, 20230901, 3),
            (10, 4, 1, 1, None, 7),
            (11, 1, 2, 2, 20230901, 2),
            (11, 2, None, None, 20230901, 0),
            (12, None, 1, 1, None, 6),
            (12, None, 1, 1, None, 6),
            (12, 99, 1, 1, None, 8),
        ],
    ),
    "build_player_dimension": (
        "account_id has_profile current_teams team_id team_name team_tag",
        [
            (10, True, 3, 1, "Ants", ""),
            (11, False, 0, None, None, None),
            (12, False, 0, None, None, None),
            (13, False, 1, 2, None, None),
            (14, True, 0, None, None, None),
        ],
    ),
    "register_ids": (
        "object id_column_value is_active",
        [
            ("leagues", 7, False),
            ("leagues-team", 1, True),
            *(("match", n, True) for n in range(1, 6)),
            ("player", 10, True),
            ("player", 13, True),
        ],
    ),
    "refresh_match_stage": (
        "match_id account_id kills",
        [
            (None, 12, 6),
            (None, 12, 6),
            (1, None, 5),
            (1, None, 5),
            (1, 10, 1),
            (1, 10, 3),
            (1, 10, 9),
            (1, 11, 2),
            (2, 15, 4),
            (4, 10, 7),
            (99, 12, 8),
        ],
    ),
    "chat_word_counts": (
        "word uses messages matches",
        [("gg", 4, 3, 2), ("wp", 1, 1, 1)],
    ),
    "team_circuits": (
        "team_id circuit_id circuit_teams circuit_matches",
        [
            (1, 1, 2, 4),
            (2, 1, 2, 4),
            (3, 3, 2, 1),
            (4, 3, 2, 1),
        ],
    ),
    "league_standings": (
        "team_id wins losses",
        [(1, 3, 1), (2, 1, 3), (3, 0, 0), (4, 0, 0)],
    ),
    "match_lineup_audit": (
        "match_id radiant_plays dire_plays sideless_plays repeated_heroes",
        [
            (1, 4, 1, 0, 1),
            (2, 0, 0, 1, 0),
            (3, 0, 0, 0, 0),
            (4, 1, 0, 0, 0),
            (5, 0, 0, 0, 0),
        ],
    ),
    "orphan_references": (
        "relation missing_id mentions",
        [
            ("match_team", 2, 4),
            ("match_team", 3, 1),
            ("match_team", 4, 1),
            ("play_account", 11, 2),
            ("play_account", 12, 3),
            ("play_match", 99, 1),
            ("roster_account", 13, 1),
            ("roster_team", 0, 1),
            ("roster_team", 2, 2),
            ("roster_team", 3, 1),
        ],
    ),
    "reconcile_match_sources": (
        "",
        [
            (2, "duration", "100", "101"),
            (2, "radiant_win", "true", None),
        ],
    ),
    "extend_date_dimension": ("", [(FIRST, 20230901, False), (SECOND, 20230902, True)]),
    "league_word_clouds": (
        "place word uses",
        [(1, "wp", 3), (2, "ez", 2), (3, "gg", 2)],
    ),
    "head_to_head": ("", [(1, 2, 4, 3, 1, 1, 4, 1), (3, 4, 1, 0, 0, 1, 5, None)]),
    "series_outcomes": (
        "series_id top_wins outcome winner_team_id",
        [
            (50, 2, "finished", 1),
            (51, 1, "unfinished", None),
            (52, 0, "unfinished", None),
        ],
    ),
    "biggest_comebacks": ("", [(7, 1, 1, 1, 2500, 1)]),
    "gold_lead_win_rates": (
        "",
        [(1, 2000, 1, 0, 0), (3, 2000, 1, 0, 0), (4, 0, 1, 1, 1)],
    ),
    "first_objective_impact": ("", [(None, "tower", 1, 0, 0, 300)]),
    "teamfight_conversions": (
        "",
        [(1, 1, 300, 340, 4, 2, 1, 1), (1, 2, 0, 10, 0, 0, 0, 0)],
    ),
    "hero_draft_rates": ("", [(FIRST, 5, 1, 0, 1, 1), (FIRST, 6, 0, 1, 1, None)]),
    "hero_pair_records": ("", [(5, 6, "against", 1, 1, 1), (6, 5, "against", 1, 0, 0)]),
    "league_leaderboards": (
        "",
        [(7, "kills", 1, 10, 20, 4), (7, "kills", 2, 11, 2, 2)],
    ),
    "player_careers": (
        "account_id personaname plays matches heroes kills top_hero_id",
        [
            (10, "Ash", 4, 2, 1, 20, 5),
            (11, None, 2, 2, 1, 2, 6),
            (12, None, 2, 1, 0, 14, None),
        ],
    ),
    "player_rolling_form": (
        "account_id match_id match_number rest_seconds",
        [
            (10, 1, 1, None),
            (10, 4, 2, 20 * HOUR),
            (11, 1, 1, None),
            (11, 2, 2, 3 * HOUR),
        ],
    ),
    "roster_usage": (
        "",
        [
            (0, 10, "current", 0, None),
            (1, 10, "current", 2, 2 / 3),
            (1, 12, "unlisted", 1, 1 / 3),
            (2, 10, "current", 0, 0),
            (2, 11, "unlisted", 1, 1),
            (2, 13, "current", 0, 0),
            (3, 10, "former", 0, None),
        ],
    ),
    "stream_series_scores": (
        "series_id team_id wins losses undecided clinched_match_id",
        [
            (50, 1, 2, 1, 0, 3),
            (50, 2, 1, 2, 0, None),
            (51, 1, 1, 0, 0, None),
            (51, 2, 0, 1, 0, None),
            (52, 3, 0, 0, 1, None),
            (52, 4, 0, 0, 1, None),
        ],
    ),
    "stream_dated_plays": (
        "match_id account_id team_id date_key kills",
        [
            (1, None, 1, 20230901, 5),
            (1, 10, 1, 20230901, 1),
            (1, 10, 1, 20230901, 3),
            (1, 10, 1, 20230901, 9),
            (1, 11, 2, 20230901, 2),
            (2, 11, None, 20230901, 0),
            (4, 10, 1, None, 7),
        ],
    ),
    "stream_team_sessions": (
        "team_id first_start last_start matches",
        [
            (
                team_id,
                MIDNIGHT + first_hour * HOUR,
                MIDNIGHT + last_hour * HOUR,
                match_count,
            )
            for team_id in (1, 2)
            for first_hour, last_hour, match_count in [
                (10, 13, 2),
                (17, 17, 1),
                (30, 30, 1),
            ]
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, place, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        collect_sorted_tuples(JOBS[name](spark, place), *columns.split())
        == expected_rows
    )


def test_league_activity_writes_undated_matches_to_separate_table(
    spark, place, tmp_path
):
    activity_df = JOBS["stream_league_activity"](spark, place, str(tmp_path))
    assert collect_sorted_tuples(activity_df) == [
        (7, FIRST, 3, 3, 300, 1),
        (7, SECOND, 1, 1, 100, 0),
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, str(tmp_path)).read("undated_matches"), "match_id"
    ) == [(5,)]


def test_rollup_distinguishes_null_side_from_grand_total(spark, place):
    side_totals_df = JOBS["play_rollup"](spark, place).filter("level >= 6")
    assert collect_sorted_tuples(
        side_totals_df, "level", "map_id", "plays", "matches", "kills"
    ) == [
        (6, None, 1, 1, 0),
        (6, 1, 7, 3, 39),
        (6, 2, 1, 1, 2),
        (7, None, 9, 4, 41),
    ]


def test_reports_for_lineup_with_three_wins_then_loss(spark, tmp_path):
    outcomes = [True, True, None, True, False]
    source_dir = write_tables(
        tmp_path,
        match_league_stag=[
            make_match(n, (1, 2), radiant_win, 10 * n, n)
            for n, radiant_win in enumerate(outcomes)
        ],
        match_stage=[
            make_play(
                account_id,
                n,
                hero_id=account_id if account_id < 10 else 100 * account_id + n,
            )
            for n in range(5)
            for account_id in (8, 9, 10, 11, 12)
        ],
    )
    assert collect_sorted_tuples(JOBS["team_streaks"](spark, source_dir)) == [
        (1, 0, 3, True, 3, False),
        (2, 0, 3, False, 3, False),
    ]
    lineups = collect_sorted_tuples(JOBS["lineup_records"](spark, source_dir))
    assert lineups == [(1, "8,9,10,11,12", 5, 3, 1, FIRST, SECOND)]
    assert collect_sorted_tuples(JOBS["frequent_hero_sets"](spark, source_dir)) == [
        ("8,9", 2, 5, 1)
    ]
