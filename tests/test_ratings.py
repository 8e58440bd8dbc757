"""Test ratings and role statistics against plain Python reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

from matchlake.analytics import heroes, ratings
from tests.brute_force import ReferenceWarehouse, group_by
from tests.support import assert_rows


def get_match_month(match):
    if match is None or match["start_time"] is None:
        return None
    return (date(1970, 1, 1) + timedelta(days=match["start_time"] // 86400)).replace(
        day=1
    )


def read_match_results(input_dir):
    """Yield (month, winner, loser) for each decided match between two distinct teams."""
    for match in ReferenceWarehouse(input_dir)["match_league_stag"]:
        teams = [match["radiant_team_id"], match["dire_team_id"]]
        if match["radiant_win"] is not None and teams[0] != teams[1]:
            yield get_match_month(match), *(
                teams if match["radiant_win"] else reversed(teams)
            )


def test_team_elo_ratings(spark, input_dir):
    rating, expected = defaultdict(lambda: 1000.0), []
    results_by_month = group_by(
        (result for result in read_match_results(input_dir) if result[0]),
        lambda result: result[0],
    )
    for month in sorted(results_by_month):
        residuals = defaultdict(list)
        for _, winner, loser in results_by_month[month]:
            for team, opponent, score in [(winner, loser, 1), (loser, winner, 0)]:
                residuals[team].append(
                    score - 1 / (1 + 10 ** ((rating[opponent] - rating[team]) / 400))
                )
        for team, values in residuals.items():
            rating[team] += 32 * sum(values) * min(1, 10 / len(values))
            expected.append(
                {
                    "team_id": team,
                    "month": month,
                    "matches": len(values),
                    "rating": rating[team],
                }
            )
    assert_rows(ratings.team_elo_ratings(spark, input_dir), expected)


def test_team_win_rank(spark, input_dir):
    matches = [(winner, loser) for _, winner, loser in read_match_results(input_dir)]
    wins, losses = map(Counter, zip(*matches))
    teams = wins.keys() | losses.keys()
    scores = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(20):
        contributions = dict.fromkeys(
            teams, sum(scores[t] for t in teams if not losses[t]) / len(teams)
        )
        for winner, loser in matches:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams
        }
    assert_rows(
        ratings.team_win_rank(spark, input_dir),
        [
            {
                "team_id": team,
                "wins": wins[team],
                "losses": losses[team],
                "score": scores[team],
            }
            for team in teams
        ],
    )


def test_role_performance(spark, input_dir):
    def mean(plays, column):
        values = [play[column] for play in plays if play[column] is not None]
        return fmean(values) if values else None

    reference = ReferenceWarehouse(input_dir)
    roles = defaultdict(set)
    groups = defaultdict(list)
    for hero in reference.current("heroes")[0].typed():
        if hero["id"] is not None:
            roles[hero["id"]] |= set(hero["roles"] or []) - {None}
    matches = {match["match_id"]: match for match in reference["match_league_stag"]}
    for play in reference.sql("SELECT DISTINCT * FROM match_stage").to_pylist():
        for role in roles[play["hero_id"]] or [None]:
            groups[role, get_match_month(matches.get(play["match_id"]))].append(play)
    assert_rows(
        heroes.role_performance(spark, input_dir),
        [
            {
                "role": role,
                "month": month,
                "plays": len(plays),
                "heroes": len({play["hero_id"] for play in plays} - {None}),
                "win_rate": mean(plays, "win"),
                "avg_hero_damage": mean(plays, "hero_damage"),
            }
            for (role, month), plays in groups.items()
        ],
    )
