"""Test the models on held-out matches or against brute-force searches."""

import json
import random

import numpy as np
import pytest

from matchlake.analytics import integrity, scouting, win_models
from tests.brute_force import ReferenceWarehouse, group_by
from tests.support import assert_rows, read_table, collect_dicts, write_tables

CUTOFF = 1680307200
PROBABILITY_COLUMN = "radiant_win_probability"


@pytest.fixture(scope="module")
def learnable_dir(data_dir, request):
    """Return the path of a sample dataset with enough matches to train the models."""
    sample = request.config.getoption("--sample")
    return str(data_dir / ("sf0.01" if sample == "sf0.001" else sample))


def get_labels_and_probabilities(rows):
    labeled = [row for row in rows if row["radiant_win"] is not None]
    return (
        np.array([row[name] for row in labeled])
        for name in ["radiant_win", PROBABILITY_COLUMN]
    )


def test_draft_model_meets_auc_threshold_on_holdout(spark, learnable_dir):
    labels, probs = get_labels_and_probabilities(
        collect_dicts(win_models.draft_win_model(spark, learnable_dir))
    )
    auc = (np.sign(probs[labels][:, None] - probs[~labels]).mean() + 1) / 2
    assert auc >= 0.62


def test_draft_model_handles_high_cardinality_hero_ids(spark, tmp_path):
    # Each lineup wins one training match, then faces unseen heroes in the holdout set.
    matches, plays = [], []
    for match_id in range(1200):
        is_holdout, lineup = divmod(match_id, 600)
        winner_is_radiant, loser_offset = lineup % 2 == 0, 3000 + 5 * match_id
        matches.append(
            {
                "match_id": match_id,
                "start_time": CUTOFF - 1 + is_holdout,
                "radiant_win": winner_is_radiant,
            }
        )
        plays += [
            {"match_id": match_id, "isradiant": side, "hero_id": offset + n}
            for side, offset in [
                (winner_is_radiant, 5 * lineup),
                (not winner_is_radiant, loser_offset),
            ]
            for n in range(5)
        ]
    input_dir = write_tables(tmp_path, match_league_stag=matches, match_stage=plays)
    labels, probs = get_labels_and_probabilities(
        collect_dicts(win_models.draft_win_model(spark, input_dir))
    )
    assert len(labels) == 600 and (np.where(labels, probs, 1 - probs) > 0.505).all()


def test_live_model_meets_brier_score_threshold_on_holdout(spark, learnable_dir):
    labels, probs = get_labels_and_probabilities(
        collect_dicts(win_models.live_win_model(spark, learnable_dir))
    )
    assert ((probs - labels) ** 2).mean() <= 0.21


@pytest.mark.parametrize(
    "job, scored",
    [
        (
            win_models.draft_win_model,
            f"""
        SELECT match_id, radiant_win FROM match_league_stag JOIN match_stage USING (match_id)
        WHERE start_time >= {CUTOFF} GROUP BY ALL
        HAVING count(DISTINCT hero_id) FILTER (isradiant) = 5
           AND count(DISTINCT hero_id) FILTER (NOT isradiant) = 5
    """,
        ),
        (
            win_models.live_win_model,
            f"""
        SELECT match_id, minute, radiant_win,
               TRY_CAST(regexp_extract(radiant_gold_adv ->> minute, '^-?(0|[1-9][0-9]*)$') AS INT)
                   AS gold_lead
        FROM match_league_stag, unnest([10, 20, 30]) AS minutes(minute)
        WHERE start_time >= {CUTOFF} AND gold_lead IS NOT NULL
    """,
        ),
    ],
    ids=["draft", "live"],
)
def test_win_models_score_all_holdout_matches_without_data_leakage(
    spark, awkward_dir, tmp_path, job, scored
):
    def perturb_outcome(match):
        leads = json.loads(match["radiant_xp_adv"] or "null")
        if (match["start_time"] or 0) < CUTOFF or not isinstance(leads, list):
            return match
        leads = (leads + [None] * 31)[:31] + [50_000]
        return match | {
            "radiant_win": not match["radiant_win"],
            "radiant_xp_adv": json.dumps(leads),
        }

    predictions = job(spark, awkward_dir)
    assert_rows(
        predictions,
        ReferenceWarehouse(awkward_dir).sql(scored).to_pylist(),
        ignore=[PROBABILITY_COLUMN],
    )
    assert all(0 < row[PROBABILITY_COLUMN] < 1 for row in collect_dicts(predictions))

    perturbed_dir = write_tables(
        tmp_path,
        match_league_stag=[
            perturb_outcome(m) for m in read_table(awkward_dir, "match_league_stag")
        ],
        match_stage=read_table(awkward_dir, "match_stage"),
    )
    assert_rows(
        job(spark, perturbed_dir), collect_dicts(predictions), ignore=["radiant_win"]
    )


def check_clusters_and_get_variance_ratio(spark, input_dir):
    """Validate the clustering output and return the fraction of unexplained variance."""
    measures = scouting.STYLE_MEASURES
    profiles = ReferenceWarehouse(input_dir).sql(f"""
        SELECT account_id, count(*) AS plays, {", ".join(f"avg({m}) AS {m}" for m in measures)}
        FROM (SELECT DISTINCT * FROM match_stage)
        WHERE account_id <> 4294967295 AND {" + ".join(measures)} IS NOT NULL
        GROUP BY account_id HAVING plays >= 5 ORDER BY account_id
    """).to_pandas()
    features = (profiles[measures] - profiles[measures].mean()) / profiles[
        measures
    ].std(ddof=0)
    result = (
        scouting.player_style_clusters(spark, input_dir)
        .toPandas()
        .sort_values("account_id", ignore_index=True)
    )

    assert result[["account_id", "plays"]].equals(profiles[["account_id", "plays"]])
    assert set(result["style"]) <= set(range(5))
    centroids = features.groupby(result["style"]).transform("mean")
    assert np.allclose(result["distance"], np.linalg.norm(features - centroids, axis=1))
    return (result["distance"] ** 2).sum() / (features**2).sum().sum()


def test_style_clusters_explain_most_of_the_variance(spark, learnable_dir):
    assert check_clusters_and_get_variance_ratio(spark, learnable_dir) <= 0.2


def test_style_clusters_handle_edge_case_rows(spark, awkward_dir):
    assert check_clusters_and_get_variance_ratio(spark, awkward_dir) < 1


def read_hero_pools(input_dir, condition):
    pools = ReferenceWarehouse(input_dir).sql(f"""
        SELECT account_id, list(DISTINCT hero_id) AS heroes
        FROM match_stage LEFT JOIN match_league_stag USING (match_id)
        WHERE account_id <> 4294967295 AND hero_id IS NOT NULL AND {condition} GROUP BY account_id
    """)
    return {row["account_id"]: set(row["heroes"]) for row in pools.to_pylist()}


@pytest.mark.parametrize("tables", ["awkward_dir", "learnable_dir"])
def test_similar_hero_pools_approximate_brute_force_search(spark, request, tables):
    def jaccard(a, b):
        return len(pools[a] & pools[b]) / len(pools[a] | pools[b])

    input_dir = request.getfixturevalue(tables)
    pools = {
        account: pool
        for account, pool in read_hero_pools(input_dir, "true").items()
        if len(pool) >= 5
    }
    rows = collect_dicts(scouting.similar_hero_pools(spark, input_dir))

    for account, neighbors in group_by(rows, lambda row: row["account_id"]).items():
        neighbors.sort(key=lambda row: (-row["similarity"], row["other_account_id"]))
        neighbor_ids = {row["other_account_id"] for row in neighbors} - {account}
        assert [row["place"] for row in neighbors] == [1, 2, 3, 4, 5][
            : len(neighbor_ids)
        ]
        assert all(
            0 < row["similarity"] == jaccard(account, row["other_account_id"])
            for row in neighbors
        )
    optimal_total = sum(
        sum(sorted(jaccard(a, b) for b in pools if b != a)[-5:]) for a in pools
    )
    assert sum(row["similarity"] for row in rows) >= 0.95 * optimal_total


def test_hero_recommendations_meet_hit_rate_threshold_on_holdout(spark, learnable_dir):
    history = read_hero_pools(learnable_dir, f"start_time < {CUTOFF}")
    holdout = read_hero_pools(learnable_dir, f"start_time >= {CUTOFF}")
    rows_by_account = group_by(
        collect_dicts(scouting.hero_recommendations(spark, learnable_dir)),
        lambda r: r["account_id"],
    )
    recommended = {
        account: {row["hero_id"] for row in rows}
        for account, rows in rows_by_account.items()
    }

    assert rows_by_account.keys() == history.keys()
    known_heroes = set().union(*history.values())
    for account, rows in rows_by_account.items():
        assert sorted(row["place"] for row in rows) == [1, 2, 3, 4, 5]
        assert len(recommended[account] & (known_heroes - history[account])) == 5
    eval_accounts = [
        account for account in history if holdout.get(account, set()) - history[account]
    ]
    assert (
        np.mean(
            [bool(recommended[account] & holdout[account]) for account in eval_accounts]
        )
        >= 0.5
    )


def test_thrown_match_has_highest_anomaly_score(spark, tmp_path):
    rng, matches, plays = random.Random(1), [], []
    for match_id in range(200):
        is_thrown = match_id == 0
        radiant, dire = (0, 7) if is_thrown else rng.sample(range(8), 2)
        radiant_win = not is_thrown and rng.random() < 0.5 + (dire - radiant) / 18
        leads = (
            [0, 3000, -9000]
            if is_thrown
            else [rng.randint(-1000, 1000) for _ in range(10)]
        )
        matches.append(
            {
                "match_id": match_id,
                "leagueid": 1,
                "radiant_team_id": radiant,
                "dire_team_id": dire,
                "radiant_win": radiant_win,
                "radiant_gold_adv": json.dumps(leads),
            }
        )
        for team, is_radiant in [(radiant, True), (dire, False)]:
            kills = 0 if is_thrown and is_radiant else rng.randint(20, 30)
            plays.append(
                {
                    "match_id": match_id,
                    "account_id": team,
                    "isradiant": is_radiant,
                    "kills": kills,
                    "gold_per_min": 20 * kills,
                    "hero_damage": None,
                    "deaths": 30 - kills,
                }
            )
    new_teams_match = {
        "match_id": 200,
        "leagueid": 1,
        "radiant_team_id": 8,
        "dire_team_id": 9,
        "radiant_win": True,
    }
    undecided_match = new_teams_match | {"match_id": 201, "radiant_win": None}
    input_dir = write_tables(
        tmp_path,
        match_league_stag=[*matches, new_teams_match, undecided_match],
        match_stage=[*plays, {}],
    )

    scores = {
        row["match_id"]: row
        for row in collect_dicts(integrity.suspicious_match_scores(spark, input_dir))
    }

    assert sorted(scores) == list(range(201))
    assert scores[0]["score"] > 3 * max(
        scores[match_id]["score"] for match_id in range(1, 201)
    )
    assert (
        min(scores[0][signal] for signal in ["upset", "gold_swing", "player_slump"]) > 1
    )
    assert (scores[200]["score"], scores[200]["main_signal"]) == (0, None)
