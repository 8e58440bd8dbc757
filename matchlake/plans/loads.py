"""Loads that upsert the current snapshots of a folder into a keyed table.

All loads follow the same rules. A file with any validation error is quarantined in full in
``rejected_files``, with no fallback to an older snapshot, and the other files still load. Records
are deduplicated by key, keeping the latest. Its values, including nulls, overwrite the existing
ones. Rows are never deleted. With ``all_or_nothing``, any rejected file or duplicate key aborts the
load instead.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlake import folders
from matchlake.folders import SnapshotFolder
from matchlake.operators.merge import fill_surrogate_keys, build_upsert_rows
from matchlake.operators.unions import union_all
from matchlake.plans.batches import ValidatedBatch, open_current_batch
from matchlake.sources.registry import register_stored_ids, build_registry_upsert
from matchlake.sources.warehouse import DEFAULT_RUN_TIME, Merge, Warehouse


@dataclass(frozen=True)
class TableLoad:
    """Defines how the snapshots in ``folder`` are loaded into ``table``.

    ``if_null`` fills nulls in incoming records. ``on_insert`` sets insert-time defaults for columns
    not in the source. Like ``created`` and the ``surrogate_key``, these are never updated.
    """

    step: str
    folder: SnapshotFolder
    table: str
    surrogate_key: str | None = None
    if_null: Mapping[str, bool] = field(default_factory=dict)
    on_insert: Mapping[str, bool] = field(default_factory=dict)

    @property
    def register_step(self) -> str:
        return f"{self.step}/register"

    def incoming_rows(self, warehouse: Warehouse, batch: ValidatedBatch) -> DataFrame:
        """Return the records to upsert, with ``modified`` set to the run time."""
        rows = batch.last_records().withColumn("modified", warehouse.now)
        return rows.fillna(dict(self.if_null)) if self.if_null else rows

    def _upsert(self, warehouse: Warehouse, batch: ValidatedBatch) -> Merge:
        target = warehouse.read_or_empty(self.table)
        defaults = {name: lit(value) for name, value in self.on_insert.items()}
        rows = build_upsert_rows(
            target,
            self.incoming_rows(warehouse, batch),
            self.folder.key,
            on_insert={**defaults, "created": warehouse.now},
        )
        if self.surrogate_key:
            max_key = target.selectExpr(f"nvl(max({self.surrogate_key}), 0)").scalar()
            rows = fill_surrogate_keys(
                rows, self.surrogate_key, max_key, ["path", "position"]
            )
        return Merge(
            rows.selectExpr(*target.columns), self.folder.key, scope=batch.records()
        )

    def merge(
        self, warehouse: Warehouse, all_or_nothing: bool = False, register: bool = False
    ) -> None:
        """Validate the current files and commit the upsert with the load's log entries.

        With ``register``, the same commit registers the ids of the merged table.
        """
        with open_current_batch(warehouse, self.folder) as batch:
            if not self.folder.ids:
                batch.require_a_file()
            if all_or_nothing:
                batch.require_clean()
            changes = {self.table: self._upsert(warehouse, batch)}
            if register and (id_kind := self.folder.reveals):
                id_sources = [warehouse.read_or_empty(self.table), batch.records()]
                ids = union_all(df.select(id_kind.column) for df in id_sources)
                changes |= build_registry_upsert(warehouse, {id_kind: ids})
            warehouse.commit(
                self.step, changes | batch.log_entries(warehouse, self.step)
            )

    def register(self, warehouse: Warehouse) -> None:
        """Register every id in the merged table so that subsequent extracts fetch them."""
        register_stored_ids(warehouse, self.register_step, [self.folder.reveals])

    def run(self, warehouse: Warehouse, all_or_nothing: bool) -> DataFrame:
        """Run the upsert, register any ids the table provides, and return the full table."""
        self.merge(warehouse, all_or_nothing, register=True)
        return warehouse.read(self.table)


LEAGUES = TableLoad(
    "load_leagues", folders.LEAGUES, "league_stag", on_insert={"is_etl_active": True}
)
TEAMS = TableLoad("load_teams", folders.LEAGUE_TEAMS, "league_team_stag")
ROSTERS = TableLoad(
    "load_rosters",
    folders.ROSTERS,
    "player_stag",
    if_null={"is_current_team_member": False},
)
ACCOUNTS = TableLoad("load_accounts", folders.ACCOUNTS, "people_stag")
LEAGUE_MATCHES = TableLoad(
    "load_league_matches",
    folders.LEAGUE_MATCHES,
    "match_league_stag",
    "match_league_sk",
)
MATCH_DETAILS = TableLoad(
    "load_match_details", folders.MATCHES, "match_details_stag", "match_details_sk"
)

TABLE_LOADS = (LEAGUES, TEAMS, ROSTERS, ACCOUNTS, LEAGUE_MATCHES, MATCH_DETAILS)


def load_leagues(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Upsert the latest league list into ``league_stag`` and register the league ids.

    ``is_etl_active`` is set manually, so existing leagues keep it. New leagues default to active.
    """
    return LEAGUES.run(
        Warehouse(spark, input_dir, output_dir, run_time), all_or_nothing
    )


def load_teams(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Upsert the active leagues' team lists into ``league_team_stag`` and register the team ids.

    A team can play in many leagues; all its columns come from the most recently fetched list.
    """
    return TEAMS.run(Warehouse(spark, input_dir, output_dir, run_time), all_or_nothing)


def load_rosters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Upsert the active teams' rosters into ``player_stag`` and register the account ids.

    The team id comes from the file name. A null ``is_current_team_member`` defaults to false.
    """
    return ROSTERS.run(
        Warehouse(spark, input_dir, output_dir, run_time), all_or_nothing
    )


def load_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Flatten active account profiles into ``people_stag``, rejecting files with unknown fields."""
    return ACCOUNTS.run(
        Warehouse(spark, input_dir, output_dir, run_time), all_or_nothing
    )


def load_league_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Upsert the active leagues' match lists into ``match_league_stag`` and register the match ids.

    Files with unknown fields are rejected so that upstream schema drift does not go unnoticed.
    """
    return LEAGUE_MATCHES.run(
        Warehouse(spark, input_dir, output_dir, run_time), all_or_nothing
    )


def load_match_details(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Upsert the active matches' documents into ``match_details_stag``, dropping unknown fields.

    A document without a ``match_id`` never matches an existing row, so every load inserts it again.
    """
    return MATCH_DETAILS.run(
        Warehouse(spark, input_dir, output_dir, run_time), all_or_nothing
    )


def register_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Register all league, team, account and match ids in the stored tables.

    New ids default to active. Existing ids are stamped with the run time and keep their active
    flag, even if it is null.
    """
    warehouse = Warehouse(spark, input_dir, output_dir, run_time)
    register_stored_ids(warehouse, "register_ids", folders.ID_KINDS)
    return warehouse.read("id_registry")
