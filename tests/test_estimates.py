"""Test that sketch estimates match the exact results within their error bounds."""

import json
from collections import Counter
from datetime import timedelta

import numpy as np

from matchlake.analytics import sketches
from tests.brute_force import ReferenceWarehouse
from tests.support import collect_dicts, write_tables


def test_active_players(spark, input_dir):
    daily_accounts = ReferenceWarehouse(input_dir).sql("""
        SELECT CAST(make_timestamp(start_time * 1000000) AS DATE) AS day,
               list(account_id) AS accounts
        FROM match_stage JOIN match_league_stag USING (match_id)
        WHERE account_id IS NOT NULL AND start_time IS NOT NULL GROUP BY day
    """)
    accounts_by_day = {
        row["day"]: row["accounts"] for row in daily_accounts.to_pylist()
    }
    estimates = collect_dicts(sketches.approx_active_players(spark, input_dir))

    assert sorted(row["day"] for row in estimates) == sorted(accounts_by_day)
    for row in estimates:
        assert row["player_rows"] == len(accounts_by_day[row["day"]])
        for window_days in (1, 7, 30):
            exact_count = len(
                set().union(
                    *(
                        accounts_by_day.get(row["day"] - timedelta(n), [])
                        for n in range(window_days)
                    )
                )
            )
            assert abs(row[f"accounts_{window_days}d"] - exact_count) <= max(
                3, 0.05 * exact_count
            )


def test_hero_benchmarks(spark, input_dir):
    groups = ReferenceWarehouse(input_dir).sql("""
        SELECT hero_id, measure, list(amount) AS amounts
        FROM match_stage
        UNPIVOT (amount FOR measure IN (gold_per_min, xp_per_min, last_hits, hero_damage))
        WHERE hero_id IS NOT NULL GROUP BY ALL
    """)
    values_by_group = {
        (row["hero_id"], row["measure"]): np.array(row["amounts"])
        for row in groups.to_pylist()
    }
    for row in collect_dicts(sketches.approx_hero_benchmarks(spark, input_dir)):
        values = values_by_group.pop((row["hero_id"], row["measure"]))
        assert row["value_count"] == len(values)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert 100 * (values < estimate).sum() <= (percentile + 1) * len(values)
            assert 100 * (values <= estimate).sum() >= (percentile - 1) * len(values)
    assert not values_by_group


def assert_frequent_messages(spark, input_dir):
    messages = ReferenceWarehouse(input_dir).sql(
        "SELECT unnest(chat ->> '$[*].key') AS key FROM match_league_stag"
    )
    exact_counts = Counter(messages["key"].drop_null().to_pylist())
    total = exact_counts.total()
    estimates = {
        row["message"]: row
        for row in collect_dicts(sketches.approx_frequent_messages(spark, input_dir))
    }

    assert estimates.keys() >= {
        message for message, count in exact_counts.items() if count >= 0.005 * total
    }
    for message, row in estimates.items():
        assert exact_counts[message] >= 0.004 * total and row["total_messages"] == total
        assert abs(row["estimated_uses"] - exact_counts[message]) <= 0.001 * total


def test_frequent_messages(spark, input_dir):
    assert_frequent_messages(spark, input_dir)


def test_frequent_messages_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    # Synthetic chat: each match has 197 unique messages and three that recur across matches.
    chats = (
        [f"once {match} {n}" for n in range(197)]
        + ["gg", f"half {match % 2}", f"most {match % 5 > 0}"]
        for match in range(400)
    )
    matches = [
        {"chat": json.dumps([{"key": message} for message in chat])} for chat in chats
    ]
    assert_frequent_messages(spark, write_tables(tmp_path, match_league_stag=matches))
