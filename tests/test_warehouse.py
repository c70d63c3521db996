"""Test that table writes are atomic, rewrite only affected partitions and never delete files."""

from unittest.mock import Mock

import pytest

from creasebook.session import CHECKPOINT_DIR_KEY
from creasebook.sources import scratch
from creasebook.sources.warehouse import (
    MATCH_PARTITIONING,
    MicroBatch,
    PartitionSpec,
    StoredTable,
    load_table,
    save_table,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal


@pytest.fixture
def runs(spark):
    return lambda *rows: make_df(spark, list(rows), "venue string, runs int").coalesce(
        1
    )


def test_write_modes(spark, tmp_path, runs):
    path = str(tmp_path / "table")
    save_table(runs(("a", 1)), path)
    original_df = load_table(spark, path)
    with pytest.raises(FileExistsError):
        save_table(runs(("b", 2)), path)
    save_table(runs(("b", 2)), path, mode="ignore")
    assert_rows_equal(load_table(spark, path), [("a", 1)])

    save_table(
        original_df.withColumn("more", original_df.runs + 1), path, mode="overwrite"
    )
    assert_rows_equal(load_table(spark, path), [("a", 1, 2)])
    assert_rows_equal(original_df, [("a", 1)])


def test_plain_parquet_is_readable_but_cannot_be_overwritten(spark, tmp_path, runs):
    path = str(tmp_path / "plain")
    runs(("a", 1)).write.parquet(path)
    with pytest.raises(FileExistsError):
        save_table(runs(("b", 2)), path, mode="overwrite")
    assert_rows_equal(load_table(spark, path), [("a", 1)])


@pytest.mark.parametrize("partition_by", [[], ["venue"]])
def test_replace_keys_rewrites_only_affected_partitions(warehouse, runs, partition_by):
    table = warehouse["runs"]
    venue_partitioning = PartitionSpec("venue", 99)
    table.write(
        runs(("100% a/b [x]", 1)),
        partition_by=partition_by,
        sections=venue_partitioning,
    )
    original_files = set(table.read().inputFiles())
    table.append(runs(("b b", 2), ("b b", 2), ("c", 3), (None, 4)))

    table.replace_keys(
        runs(("b b", 0), (None, 0), ("new", 0)).select("venue"), runs(("new", 5))
    )
    assert_rows_equal(table.read(), [("100% a/b [x]", 1), ("c", 3), ("new", 5)])
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize("sections", [None, MATCH_PARTITIONING])
@pytest.mark.parametrize("words", [1, 2**21])
def test_replace_keys_replaces_only_matching_rows(
    spark, warehouse, monkeypatch, sections, words
):
    # A one-word bitmap filter produces many false positives from hash collisions.
    monkeypatch.setattr("creasebook.operators.joins._SIEVE_WORDS", words)
    schema = "match_id long, ball int, runs int"
    table = warehouse["balls"]
    rows = [
        (match_id, ball, 0)
        for match_id in (None, *range(-50, 3000, 10))
        for ball in (1, 1, 2, None)
    ]
    table.write(make_df(spark, rows, schema), sections=sections)

    match_keys = [
        (None,),
        (-50,),
        (5,),
        *((match_id,) for match_id in range(0, 3000, 100)),
    ]
    table.replace_keys(
        make_df(spark, match_keys, "match_id int"), make_df(spark, [(0, 1, 4)], schema)
    )
    rows = [(0, 1, 4), *(row for row in rows if row[:1] not in match_keys)]
    assert_rows_equal(table.read(), rows)

    ball_keys = [(10, 1), (20, None), (2010, 3)]
    table.replace_keys(
        make_df(spark, ball_keys, "match_id long, ball int"), make_df(spark, [], schema)
    )
    table.replace_keys(make_df(spark, [], "match_id long"), make_df(spark, [], schema))
    assert_rows_equal(table.read(), [row for row in rows if row[:2] not in ball_keys])


def test_single_match_upsert_reads_and_rewrites_one_partition(spark, warehouse):
    table = warehouse["balls"]
    keys_df = spark.range(3000, 3001).toDF("match_id")
    table.write(spark.range(5000).selectExpr("id AS match_id", "0 AS runs"))
    table.replace_keys(
        keys_df, keys_df.selectExpr("*", "4 AS runs"), MATCH_PARTITIONING
    )
    dirs_before = set(table.folders())
    table.replace_keys(keys_df, keys_df.selectExpr("*", "6 AS runs"))

    (rewritten_dir,) = set(table.folders()) - dirs_before
    assert len(dirs_before) == len(table.folders()) == 5
    assert all(rewritten_dir in file for file in table.rows_for(keys_df).inputFiles())
    assert_rows_equal(table.read().groupBy("runs").count(), [(0, 4999), (6, 1)])


def test_file_count_does_not_grow_with_match_count(spark, warehouse):
    def write_and_count_files(id_limit):
        matches_df = spark.range(0, id_limit, 100, numPartitions=1).toDF("match_id")
        warehouse[f"first_{id_limit}"].write(matches_df, sections=MATCH_PARTITIONING)
        return len(warehouse[f"first_{id_limit}"].read().inputFiles())

    assert write_and_count_files(200_000) == write_and_count_files(50_000)


def test_failed_write_leaves_table_unchanged_and_retry_succeeds(
    warehouse, runs, stopped_before
):
    table = warehouse["runs"]
    with stopped_before("runs"):
        table.write(runs(("a", 1)))
    assert not table.exists()
    table.write(runs(("a", 1)))

    updates_df = runs(("a", 2))
    with stopped_before("runs"):
        table.replace_keys(updates_df.select("venue"), updates_df)
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace_keys(updates_df.select("venue"), updates_df)
    assert_rows_equal(table.read(), [("a", 2)])


def test_micro_batch_appends_are_compacted_and_idempotent(
    spark, warehouse, runs, monkeypatch
):
    monkeypatch.setattr("creasebook.sources.warehouse.MAX_FOLDERS_PER_SECTION", 3)
    table = warehouse["runs"]
    for batch_id in range(8):
        for table_handle in table, StoredTable(spark, str(table)):
            table_handle.append(
                runs(("a", batch_id)), batch=MicroBatch("feed", batch_id)
            )
        assert len(table.folders()) <= 3
    assert_rows_equal(table.read(), [("a", batch_id) for batch_id in range(8)])


def test_append_rejects_batch_from_another_stream(warehouse, runs):
    warehouse["runs"].append(runs(("a", 1)), batch=MicroBatch("feed", 3))
    with pytest.raises(ValueError, match="another stream"):
        warehouse["runs"].append(
            runs(("b", 2)), batch=MicroBatch("fresh checkpoint", 0)
        )


def test_append_rejects_schema_mismatch(warehouse, runs):
    warehouse["runs"].write(runs(("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        warehouse["runs"].append(runs(("a", 1)).drop("runs"))


def test_materialize_writes_to_configured_checkpoint_dir(spark, runs):
    (file,) = scratch.materialize(runs(("a", 1)), "runs").inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(mock_spark, "runs")
