"""Tests comparing the snapshot history jobs with sequential reference implementations."""

from datetime import datetime, timedelta

from matchlake import Warehouse, schemas
from matchlake.plans import history
from tests.brute_force import ReferenceWarehouse, group_by
from tests.support import assert_rows


def get_entity_histories(input_dir, folder):
    return group_by(
        ReferenceWarehouse(input_dir).sound_files(folder), lambda file: file.entity_id
    ).values()


def test_backfill_matches_sequential_merge(spark, input_dir, tmp_path):
    matches = {}
    for file in ReferenceWarehouse(input_dir).sound_files("league-matches"):
        for record in {record["match_id"]: record for record in file.loaded()}.values():
            row = matches.setdefault(
                record["match_id"], {"created": file.file_time, "snapshots": 0}
            )
            row.update(record, modified=file.file_time, snapshots=row["snapshots"] + 1)

    assert_rows(
        history.backfill_league_matches(spark, input_dir, str(tmp_path)),
        matches.values(),
    )
    json_columns = [
        name
        for name, field_type in schemas.LEAGUE_MATCH.items()
        if field_type == "json"
    ]
    backfill_df = Warehouse(spark, str(tmp_path)).read("match_league_backfill")
    assert set(schemas.LEAGUE_MATCH) < set(backfill_df.columns)
    assert_rows(backfill_df, matches.values(), json_columns=json_columns)


def test_match_change_feed(spark, input_dir):
    scalar_fields = sorted(schemas.scalar_fields(schemas.LEAGUE_MATCH))
    expected = []
    for files in get_entity_histories(input_dir, "league-matches"):
        before = {}
        for file in files:
            after = {record["match_id"]: record for record in file.loaded()}
            for match_id in before.keys() | after.keys():
                row = {"path": file.path, "match_id": match_id, "changed_fields": None}
                if match_id not in before:
                    expected.append(row | {"change": "added"})
                elif match_id not in after:
                    expected.append(row | {"change": "removed"})
                elif changed_fields := [
                    n
                    for n in scalar_fields
                    if before[match_id][n] != after[match_id][n]
                ]:
                    expected.append(
                        row
                        | {
                            "change": "changed",
                            "changed_fields": ",".join(changed_fields),
                        }
                    )
            before = after
    assert_rows(history.match_change_feed(spark, input_dir), expected)


def test_roster_history(spark, input_dir):
    periods = []
    for files in get_entity_histories(input_dir, "teams-players"):
        open_periods = {}
        for file in files:
            membership = {
                row["account_id"]: row["is_current_team_member"] for row in file.typed()
            }
            members = {
                account_id for account_id, is_member in membership.items() if is_member
            }
            for account_id in open_periods.keys() - members:
                open_periods.pop(account_id)["valid_to"] = file.file_time
            for account_id in members - open_periods.keys():
                open_periods[account_id] = {
                    "entity_id": file.entity_id,
                    "account_id": account_id,
                    "valid_from": file.file_time,
                    "valid_to": None,
                    "snapshots": 0,
                }
                periods.append(open_periods[account_id])
            for period in open_periods.values():
                period["snapshots"] += 1
    assert_rows(history.roster_history(spark, input_dir), periods)


def test_accounts_as_of(spark, input_dir):
    latest_accounts = {
        record["account_id"]: record | {"file_time": file.file_time}
        for file in ReferenceWarehouse(input_dir).sound_files("players")
        if max(file.file_time, file.landed_at) <= datetime(2023, 11, 1)
        for record in file.loaded()
    }
    assert_rows(history.accounts_as_of(spark, input_dir), latest_accounts.values())


def test_rating_at_match_time(spark, input_dir):
    reference = ReferenceWarehouse(input_dir)
    expected = []
    observations = group_by(
        (
            (record["team_id"], record["rating"], file.file_time)
            for file in reference.sound_files("leagues-team")
            for record in file.typed()
            if record["rating"] is not None
        ),
        lambda observation: observation[0],
    )
    for match in reference["match_league_stag"]:
        row = {"match_id": match["match_id"]}
        epoch_seconds = match["start_time"]
        start_time = (
            datetime.min
            if epoch_seconds is None
            else datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)
        )
        for side in ("radiant", "dire"):
            prior_ratings = [
                observation[1:]
                for observation in observations[match[f"{side}_team_id"]]
                if observation[2] <= start_time
            ]
            row[f"{side}_rating"], row[f"{side}_rated_at"] = (
                prior_ratings[-1] if prior_ratings else (None, None)
            )
        expected.append(row)
    assert_rows(history.rating_at_match_time(spark, input_dir), expected)
