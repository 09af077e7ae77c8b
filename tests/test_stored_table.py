"""Test atomic StoredTable writes and resolution of the session's shared checkpoint directory."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, xxhash64

from tallyfold.checkpoints import (
    checkpoint_with_metrics,
    new_scratch_path,
    shared_folder,
)
from tallyfold.sources.stored_table import StoredTable
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key bigint, value bigint")


def make_large_df(spark):
    return spark.range(1, 5001).select(
        col("id").alias("key"), xxhash64("id").alias("value")
    )


def test_failed_write_preserves_existing_rows(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["key"])
    failing_df = make_large_df(spark).filter(
        assert_true(col("key") < 5000, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(rows((1, 10)))
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
        assert collect_sorted_tuples(
            StoredTable(spark, str(tmp_path), ["key"]).read()
        ) == [(1, 10)]


def test_build_once_rebuilds_only_when_tag_changes(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    assert collect_sorted_tuples(table.build_once(lambda: rows((1, 1)), "a")) == [
        (1, 1)
    ]
    assert collect_sorted_tuples(table.build_once(pytest.fail, "a")) == [(1, 1)]
    assert collect_sorted_tuples(table.build_once(lambda: rows((2, 2)), "b")) == [
        (2, 2)
    ]


def test_small_upserts_write_incrementally_and_replace_all_rows_per_key(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.upsert(make_large_df(spark))
    table.upsert(rows((1, 10), (1, 11), (2, 20), (None, 30)))
    table.upsert(rows((1, 12), (None, 31), (None, 32)))
    assert len(list(tmp_path.glob("*-full"))) == 1
    changed_df = table.read().filter("key IS NULL OR key <= 2")
    assert collect_sorted_tuples(changed_df) == [
        (None, 31),
        (None, 32),
        (1, 12),
        (2, 20),
    ]
    assert table.read().count() == 5002
    with pytest.raises(ValueError, match="give its keys"):
        StoredTable(spark, str(tmp_path)).read()


def test_upsert_without_keys_appends_rows(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    for _ in range(5):
        table.upsert(rows((1, 1)))
    assert collect_sorted_tuples(table.read()) == [(1, 1)] * 5


def test_empty_upsert_leaves_no_new_directory(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.upsert(rows((1, 1)))
    table.upsert(rows())
    assert [path.name for path in tmp_path.iterdir()] == ["stored_as=000000001-full"]


def test_cleanup_deletes_only_directories_written_by_current_process(
    spark, tmp_path, rows
):
    (tmp_path / "notes.txt").write_text("kept")
    rows((0, 0)).write.parquet(f"{tmp_path}/stored_as=000000001-full")
    for value in range(1, 5):
        StoredTable(spark, str(tmp_path)).replace(rows((0, value)))
    names = sorted(path.name.removeprefix("stored_as=") for path in tmp_path.iterdir())
    assert names == ["000000004-full", "000000005-full", "_retired", "notes.txt"]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/_retired/stored_as=000000001-full")
    ) == [(0, 0)]


def test_checkpoint_returns_metrics_even_for_empty_input(spark):
    for df, expected in (
        (spark.range(5), [5, 4]),
        (spark.range(5).filter("false"), [0, None]),
    ):
        checkpointed_df, *metrics = checkpoint_with_metrics(
            df.distinct(), count("*"), F.max("id")
        )
        assert metrics == expected and checkpointed_df.count() == expected[0]


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_shared_folder_defaults_to_warehouse_subdirectory():
    session = MagicMock(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    checkpoint_dirs = [None]
    session.sparkContext.setCheckpointDir = checkpoint_dirs.append
    session.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    assert shared_folder(session) == "hdfs:///warehouse/checkpoints"
