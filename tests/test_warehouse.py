"""Tests for warehouse commits: atomicity, retries and file pruning in merges."""

import pytest

from matchlake import Warehouse
from matchlake.errors import ConcurrentWrite, MissingTable
from matchlake.session import staged
from matchlake.sources.warehouse import Append, Merge, Replace
from tests.support import collect_sorted_tuples, write_tables


@pytest.fixture
def place(tmp_path):
    return str(tmp_path / "ware house%20")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values = ", ".join(
            f"({'NULL' if key is None else key}, '{text}')" for key, text in pairs
        )
        return spark.sql(
            f"SELECT int(key) AS key, text FROM VALUES {values} AS t(key, text)"
        )

    return make_df


def test_failed_commit_leaves_tables_unchanged(spark, place, rows):
    warehouse = Warehouse(spark, place, place)
    warehouse.commit("first", {"a": Replace(rows((1, "old")))})
    failing_df = rows((1, "new")).selectExpr(
        "key", "string(raise_error('bad row')) AS text"
    )
    with pytest.raises(Exception, match="bad row"):
        warehouse.commit(
            "second", {"a": Replace(rows((1, "new"))), "b": Replace(failing_df)}
        )

    reopened = Warehouse(spark, place, place)
    assert collect_sorted_tuples(reopened.read("a")) == [(1, "old")]
    assert reopened.is_done("first") and not reopened.is_done("second")
    with pytest.raises(MissingTable):
        reopened.read("b")


def test_readers_have_snapshot_isolation(spark, place, rows):
    warehouse = Warehouse(spark, place, place)
    original_df = warehouse.save("a", rows((1, "old")))
    warehouse.commit("merge", {"a": Merge(rows((1, "new")), ["key"])})
    assert collect_sorted_tuples(original_df) == [(1, "old")]


def test_merge_rewrites_only_files_with_matching_keys(spark, place, rows):
    warehouse = Warehouse(spark, place, place)
    original_files = warehouse.save(
        "a", spark.range(0, 8, 1, 4).selectExpr("int(id) AS key", "'old' AS text")
    ).inputFiles()
    for key in (0, 3):
        warehouse.commit(
            "merge", {"a": Merge(rows((key, "new"), (9, "added")), ["key"])}
        )

    assert len(set(original_files) & set(warehouse.read("a").inputFiles())) == 2
    assert collect_sorted_tuples(warehouse.read("a")) == [
        *((key, "new" if key in (0, 3) else "old") for key in range(8)),
        (9, "added"),
    ]


def test_merge_preserves_partition_columns(spark, place, rows):
    warehouse = Warehouse(spark, place, place)
    warehouse.save("a", rows((1, "x"), (2, "x"), (3, "y")), partition_by=["text"])
    warehouse.commit("merge", {"a": Merge(rows((1, "new")), ["key"])})
    assert collect_sorted_tuples(warehouse.read("a")) == [
        (1, "new"),
        (2, "x"),
        (3, "y"),
    ]


@pytest.mark.parametrize(
    "null_safe, expected", [(False, ["new", "old"]), (True, ["new"])]
)
def test_null_keys_match_only_in_null_safe_merge(
    spark, place, rows, null_safe, expected
):
    warehouse = Warehouse(spark, place, place)
    for text in ("old", "new"):
        warehouse.commit(
            "merge", {"a": Merge(rows((None, text)), ["key"], null_safe=null_safe)}
        )
    assert collect_sorted_tuples(warehouse.read("a")) == [
        (None, text) for text in expected
    ]


def test_append_overwrites_previous_attempt_with_same_label(spark, place, rows):
    warehouse = Warehouse(spark, place, place)
    for key, label in [
        (1, None),
        (1, None),
        (2, "monday"),
        (3, "monday"),
        (4, "tuesday"),
    ]:
        warehouse.commit("append", {"a": Append(rows((key, "")), label)})
    assert collect_sorted_tuples(warehouse.read("a"), "key") == [(1,), (1,), (3,), (4,)]


def test_concurrent_write_is_rejected(spark, place, rows):
    first_writer = Warehouse(spark, place, place)
    second_writer = Warehouse(spark, place, place)
    first_writer.save("a", rows((1, "first")))
    with pytest.raises(ConcurrentWrite):
        second_writer.save("a", rows((1, "second")))
    assert collect_sorted_tuples(Warehouse(spark, place).read("a")) == [(1, "first")]


def test_output_dir_can_be_used_as_downstream_input(spark, tmp_path, place, rows):
    source_dir = write_tables(tmp_path / "in", league_stag=[{"leagueid": 5}])
    Warehouse(spark, source_dir, place).save("a", rows((1, "first")))

    downstream = Warehouse(spark, place, str(tmp_path / "later"))
    downstream.commit("merge", {"a": Merge(rows((1, "second")), ["key"])})

    assert collect_sorted_tuples(downstream.read("league_stag"), "leagueid") == [(5,)]
    assert collect_sorted_tuples(downstream.read("a")) == [(1, "second")]
    assert collect_sorted_tuples(Warehouse(spark, place).read("a")) == [(1, "first")]

    Warehouse(spark, place, place).save("b", rows((2, "added upstream")))
    reopened = Warehouse(spark, str(tmp_path / "later"))
    assert collect_sorted_tuples(reopened.read("b")) == [(2, "added upstream")]
    assert reopened.has("league_stag")


def test_staged_files_are_deleted_on_exit(spark, rows):
    with staged(rows((1, "x"))) as staged_df:
        assert collect_sorted_tuples(staged_df) == [(1, "x")]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        staged_df.count()
