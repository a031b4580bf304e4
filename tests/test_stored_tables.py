import pytest
from pyspark.sql import functions as F

from quarterwatt.sinks.tables import StoredTable
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.stops import (
    BEFORE_FINISHING,
    BEFORE_NOTING,
    parametrize_failure_stages,
    stopped,
)

SCHEMA = "key string, total long, part int"


def add_up(rows):
    return rows.groupBy("key", "part").agg(F.sum("total").alias("total"))


@pytest.fixture
def open_table(spark, tmp_path):
    def _open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path), "part")

    _open_table().merge(make_df(spark, SCHEMA, [("a", 1, 0), ("b", 1, 1)]), 1, add_up)
    return _open_table


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, open_table):
    unaffected_files = set((tmp_path / "part=1").iterdir())
    open_table().merge(make_df(spark, SCHEMA, [("a", 10, 0), ("c", 1, 2)]), 2, add_up)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("a", 11, 0),
        ("b", 1, 1),
        ("c", 1, 2),
    ]
    assert set((tmp_path / "part=1").iterdir()) == unaffected_files
    assert not list(tmp_path.glob("_staged-*"))


def test_merge_by_key_keeps_file_count_bounded(spark, tmp_path, open_table):
    table = open_table()
    for position in range(2, 8):
        table.merge(
            make_df(spark, SCHEMA, [(f"key {position // 2}", 1, 0)]),
            position,
            add_up,
            ["key"],
        )
    assert collect_sorted_rows(table.read(["0"]), "key", "total") == [
        ("a", 1),
        ("key 1", 2),
        ("key 2", 2),
        ("key 3", 2),
    ]
    assert len(list(tmp_path.glob("part=0/part-*"))) <= 2


def test_upsert_replaces_rows_by_key(spark, open_table):
    open_table().upsert(make_df(spark, SCHEMA, [("a", 7, 0), ("c", 7, 1)]), 2, ["key"])
    assert collect_sorted_rows(open_table().read()) == [
        ("a", 7, 0),
        ("b", 1, 1),
        ("c", 7, 1),
    ]


def test_replace_with_no_rows_clears_partition(spark, tmp_path, open_table):
    open_table().replace(["0"], make_df(spark, SCHEMA, []), 2)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [("b", 1, 1)]


@parametrize_failure_stages
def test_merge_retry_after_failure_is_idempotent(spark, open_table, stage):
    updates_df = make_df(spark, SCHEMA, [("a", 10, 0), ("c", 1, 2)])
    with stopped(stage):
        open_table().merge(updates_df, 2, add_up)
    for _ in range(2):
        open_table().merge(updates_df, 2, add_up)
    assert collect_sorted_rows(open_table().read()) == [
        ("a", 11, 0),
        ("b", 1, 1),
        ("c", 1, 2),
    ]


def test_recovery_restores_partition_corrupted_mid_commit(spark, tmp_path, open_table):
    with stopped(BEFORE_FINISHING):
        open_table().merge(make_df(spark, SCHEMA, [("a", 10, 0)]), 2, add_up)
    for part_file in (tmp_path / "part=0").glob("part-*"):
        part_file.write_bytes(b"")
    assert collect_sorted_rows(open_table().read()) == [("a", 11, 0), ("b", 1, 1)]


def test_read_only_table_does_not_resume_pending_commit(spark, tmp_path, open_table):
    with stopped(BEFORE_FINISHING):
        open_table().merge(make_df(spark, SCHEMA, [("a", 10, 0)]), 2, add_up)
    assert StoredTable(spark, str(tmp_path), "part", read_only=True).read().count() == 2
    assert open_table().was_resumed


def test_new_partition_is_not_visible_until_commit_is_recorded(spark, open_table):
    with stopped(BEFORE_NOTING):
        open_table().merge(make_df(spark, SCHEMA, [("c", 1, 2)]), 2, add_up)
    assert (open_table().position, open_table().read().count()) == (1, 2)
    open_table().merge(make_df(spark, SCHEMA, [("d", 1, 2)]), 2, add_up)
    assert collect_sorted_rows(open_table().read(["2"])) == [("d", 1, 2)]


def test_rejects_directory_with_unmanaged_data(spark, tmp_path):
    make_df(spark, SCHEMA, [("a", 1, 0)]).write.parquet(
        str(tmp_path / "other"), partitionBy="part"
    )
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path / "other"), "part")
