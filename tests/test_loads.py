"""Tests for the load jobs, using a row-by-row reference implementation and worked examples."""

from datetime import datetime

import pytest

from matchlake import Warehouse, schemas
from matchlake.errors import LoadCancelled, MissingSnapshot
from matchlake.folders import ACCOUNT_IDS, LEAGUE_IDS, MATCH_IDS
from matchlake.jobs import JOBS
from matchlake.plans import (
    hero_loads,
    history,
    loads,
    match_children,
    snapshot_audits,
    table_audits,
)
from tests.brute_force import (
    FIELDS,
    MERGES,
    REGISTERED_ID_COLUMNS,
    ReferenceWarehouse,
    canonical,
    parse_json,
)
from tests.support import (
    assert_rows,
    make_registry_row,
    collect_dicts,
    make_snapshot_row,
    collect_sorted_tuples,
    write_tables,
)

JSON_COLUMNS = [
    name for name, field_type in schemas.MATCH_DETAIL.items() if field_type == "json"
]
MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)


def make_league_match(match_id, **fields):
    ids = {"leagueid": 1, "radiant_team_id": 1, "dire_team_id": 2, "series_id": 0}
    return {"match_id": match_id, **ids, **fields}


@pytest.mark.parametrize("load", loads.TABLE_LOADS, ids=lambda load: load.step)
def test_merge_matches_row_by_row_reference(spark, input_dir, tmp_path, load):
    reference = ReferenceWarehouse(input_dir)
    files = reference.current(MERGES[load.table][0])
    existing_keys = {
        row.get(load.surrogate_key): row.get("match_id")
        for row in reference[load.table]
    }

    result = JOBS[load.step](spark, input_dir, str(tmp_path))

    assert_rows(result, reference.merge(load.table), [load.surrogate_key], JSON_COLUMNS)
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows(
        warehouse.read("rejected_files").select("path", "payload"),
        [vars(f) for f in files if f.faults],
    )
    accepted_records = [record for file in files for record in file.loaded()]
    reports_df = warehouse.read("load_reports")
    assert collect_sorted_tuples(
        reports_df, "files", "rejected_files", "records", "fields"
    ) == [
        (
            len(files),
            sum(bool(file.faults) for file in files),
            len(accepted_records),
            sum(
                any(row[name] is not None for row in accepted_records)
                for name in load.folder.schema.fields
            ),
        )
    ]
    if load.table in REGISTERED_ID_COLUMNS:
        assert_rows(warehouse.read("id_registry"), reference.register(load.table))
    if load.surrogate_key:
        keys = dict(collect_sorted_tuples(result, load.surrogate_key, "match_id"))
        assert len(keys) == len(reference[load.table])
        assert {
            key: match_id for key, match_id in keys.items() if key <= max(existing_keys)
        } == existing_keys


def test_preview_matches_load_results(spark, input_dir):
    def normalize_row(row):
        return tuple(
            (
                canonical(parse_json(row[name]))
                if name in JSON_COLUMNS and row[name]
                else row[name]
            )
            for name in [*key_columns, *FIELDS[folder]]
        )

    reference = ReferenceWarehouse(input_dir)
    expected = []
    for table, (folder, key_columns) in MERGES.items():
        before = list(map(normalize_row, reference[table]))
        source_keys = {
            tuple(map(r.get, key_columns))
            for file in reference.current(folder)
            for r in file.loaded()
        }
        after = list(map(normalize_row, reference.merge(table)))
        unchanged_flags = [
            old == new
            for old, new in zip(before, after)
            if old[0] is not None and old[: len(key_columns)] in source_keys
        ]
        expected.append(
            (
                table,
                len(after) - len(before),
                unchanged_flags.count(False),
                sum(unchanged_flags),
            )
        )
    assert collect_sorted_tuples(
        table_audits.preview_loads(spark, input_dir)
    ) == sorted(expected)


def test_preview_compares_nested_fields_by_value(spark, tmp_path):
    chats = [[{"key": "gg", "time": 100}], [{"key": "wp", "time": 100}], None]
    source_dir = write_tables(
        tmp_path,
        bronze_files=[
            make_snapshot_row(
                "league-matches",
                1,
                1,
                [make_league_match(n, chat=c) for n, c in enumerate(chats)],
            )
        ],
        match_league_stag=[
            make_league_match(n, chat='[{"time": 1e2, "key": "gg"}]') for n in range(3)
        ],
    )
    preview_df = table_audits.preview_loads(spark, source_dir).filter(
        "table_name = 'match_league_stag'"
    )
    assert collect_sorted_tuples(preview_df, "inserted", "changed", "unchanged") == [
        (0, 2, 1)
    ]


def test_load_preserves_large_numbers_and_long_keys(spark, tmp_path):
    numbers = f"[9007199254740993e0,{'7' * 43},1e400]"
    word_counts = f'{{"a":1,"{"w" * 60_000}":2}}'
    payload = f"""{{
        "match_id": 1, "{"u" * 60_000}": 0, "skill": 1e400,
        "radiant_gold_adv": {numbers}, "all_word_counts": {word_counts}
    }}"""
    warehouse_dir = write_tables(
        tmp_path, bronze_files=[make_snapshot_row("matches", 1, 1, payload)]
    )

    loaded_df = loads.load_match_details(spark, warehouse_dir, warehouse_dir)

    columns = ["skill", "radiant_gold_adv", "all_word_counts"]
    assert collect_sorted_tuples(loaded_df, *columns) == [
        ("1e400", numbers, word_counts)
    ]
    word_clouds_df = JOBS["league_word_clouds"](spark, warehouse_dir)
    assert collect_sorted_tuples(word_clouds_df, "word", "uses") == [
        ("a", 1),
        ("w" * 60_000, 2),
    ]


def test_quoted_number_does_not_affect_serialization_of_other_values(spark, tmp_path):
    def make_matches(duration):
        names = enumerate([1.0, {"b": 1, "a": 2}])
        return [
            make_league_match(n, radiant_team_name=name, duration=duration)
            for n, name in names
        ]

    source_dir = write_tables(
        tmp_path,
        bronze_files=[
            make_snapshot_row("league-matches", 1, 1, make_matches(7)),
            make_snapshot_row("league-matches", 1, 2, make_matches("7")),
        ],
    )
    assert (
        collect_sorted_tuples(history.match_change_feed(spark, source_dir), "change")
        == [("added",)] * 2
    )
    assert (
        collect_sorted_tuples(
            snapshot_audits.batch_key_conflicts(spark, source_dir), "variants"
        )
        == [(1,)] * 2
    )


def test_upsert_preserves_surrogate_keys_and_created_timestamps(spark, tmp_path):
    def add_snapshot(day, matches):
        files.append(make_snapshot_row("league-matches", 1, day, matches))
        return write_tables(
            tmp_path / "in",
            bronze_files=files,
            id_registry=[make_registry_row(LEAGUE_IDS, 1)],
        )

    files, output_dir = [], str(tmp_path / "out")
    source_dir = add_snapshot(
        1, [make_league_match(n, duration=10 * n) for n in (1, 2, 3)]
    )
    initial_keys = dict(
        collect_sorted_tuples(
            loads.load_league_matches(spark, source_dir, output_dir, MONDAY),
            "match_id",
            "match_league_sk",
        )
    )
    source_dir = add_snapshot(
        2,
        [
            make_league_match(1),
            make_league_match(3, duration=30),
            make_league_match(4, duration="40"),
        ],
    )
    upserted_df = loads.load_league_matches(spark, source_dir, output_dir, TUESDAY)

    assert collect_sorted_tuples(
        upserted_df, "match_id", "duration", "created", "modified"
    ) == [
        (1, None, MONDAY, TUESDAY),
        (2, 20, MONDAY, MONDAY),
        (3, 30, MONDAY, TUESDAY),
        (4, 40, TUESDAY, TUESDAY),
    ]
    keys = dict(collect_sorted_tuples(upserted_df, "match_id", "match_league_sk"))
    assert keys.pop(4) > max(initial_keys.values()) and keys == initial_keys
    assert collect_sorted_tuples(
        loads.load_league_matches(spark, source_dir, output_dir, TUESDAY)
    ) == collect_sorted_tuples(upserted_df)


@pytest.mark.parametrize(
    "second_payload, complaint",
    [
        ({"profile": {"account_id": 2}, "medal": None}, "unknown_field medal"),
        ({"profile": {"account_id": 1}}, "repeated"),
    ],
)
def test_failed_all_or_nothing_load_writes_no_output(
    spark, tmp_path, second_payload, complaint
):
    source_dir = write_tables(
        tmp_path / "in",
        bronze_files=[
            make_snapshot_row("players", 1, 1, {"profile": {"account_id": 1}}),
            make_snapshot_row("players", 2, 1, second_payload),
        ],
        id_registry=[
            make_registry_row(ACCOUNT_IDS, 1),
            make_registry_row(ACCOUNT_IDS, 2),
        ],
    )
    with pytest.raises(LoadCancelled, match=complaint):
        loads.load_accounts(
            spark, source_dir, str(tmp_path / "out"), all_or_nothing=True
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [loads.load_leagues, hero_loads.load_heroes])
def test_list_load_raises_on_missing_snapshot(spark, tmp_path, job):
    with pytest.raises(MissingSnapshot):
        job(
            spark,
            write_tables(
                tmp_path, bronze_files=[make_snapshot_row("players", 1, 1, {})]
            ),
        )


def test_heroes_and_roles_load_from_latest_snapshot(spark, input_dir, tmp_path):
    heroes = ReferenceWarehouse(input_dir).current("heroes")[0].typed()
    roles = [
        {"id": hero["id"], "role": role}
        for hero in heroes
        for role in hero["roles"] or []
    ]

    result = hero_loads.load_hero_roles(spark, input_dir, str(tmp_path))

    assert_rows(result, [{"sk": sk, **role} for sk, role in enumerate(roles, start=1)])
    assert_rows(Warehouse(spark, str(tmp_path)).read("hero_stag"), heroes)


def test_invalid_hero_snapshot_leaves_both_tables_unchanged(spark, tmp_path):
    def run_load(day, hero):
        files.append(make_snapshot_row("heroes", None, day, [hero]))
        source_dir = write_tables(tmp_path / "in", bronze_files=files)
        return hero_loads.load_heroes(spark, source_dir, output_dir)

    files, output_dir = [], str(tmp_path / "out")
    assert run_load(1, {"id": 1, "roles": ["Carry"]}).count() == 1
    assert run_load(2, {"id": 2, "roles": ["r" * 21]}).isEmpty()

    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted_tuples(warehouse.read("hero_stag"), "id") == [(1,)]
    assert collect_sorted_tuples(warehouse.read("hero_role_stag")) == [(1, 1, "Carry")]
    assert collect_sorted_tuples(warehouse.read("rejected_files"), "reason") == [
        ("too_long roles",)
    ]


def test_child_tables_contain_all_array_elements(spark, input_dir, tmp_path):
    reference = ReferenceWarehouse(input_dir)
    events = [
        {
            "child": array,
            "parent_match_id": row["parent_match_id"],
            "position": row["position"],
            "match_id": (
                row["parent_match_id"] if row["match_id"] is None else row["match_id"]
            ),
            "event_time": row.get("time"),
            "event_type": row.get("type"),
            "message": row.get("key"),
            "draft_order": row.get("order"),
            "is_pick": row.get("pick", row.get("is_pick")),
            **{
                name: row.get(name)
                for name in ["slot", "hero_id", "team", "total_time_taken"]
            },
        }
        for array in match_children.EVENT_ARRAYS
        for row in reference.children(array)
    ]
    players = [
        row | {"isradiant": row["isRadiant"]} for row in reference.children("players")
    ]

    assert_rows(
        match_children.load_match_children(spark, input_dir, str(tmp_path)), events
    )
    assert_rows(Warehouse(spark, str(tmp_path)).read("match_players_stag"), players)


def test_reloaded_match_replaces_child_rows_even_when_array_is_empty(spark, tmp_path):
    def add_snapshot(match_id, day, account_ids):
        players = [{"account_id": account_id} for account_id in account_ids]
        files.append(
            make_snapshot_row(
                "matches", match_id, day, {"match_id": match_id, "players": players}
            )
        )

    def run_load(*active_ids):
        registry = [make_registry_row(MATCH_IDS, match_id) for match_id in active_ids]
        source_dir = write_tables(
            tmp_path / "in", bronze_files=files, id_registry=registry
        )
        return collect_dicts(
            match_children.load_match_players(spark, source_dir, str(tmp_path / "out"))
        )

    files = []
    for match_id in (1, 2, 3):
        add_snapshot(match_id, 1, [10, 11])
    assert len(run_load(1, 2, 3)) == 6
    add_snapshot(1, 2, [])
    add_snapshot(2, 2, [12])

    assert sorted(
        (row["parent_match_id"], row["account_id"]) for row in run_load(1, 2)
    ) == [
        (2, 12),
        (3, 10),
        (3, 11),
    ]
