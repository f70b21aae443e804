from pathlib import Path
from unittest import mock

import pytest

from creditroll.frames import create_local_df
from creditroll.schema import EXTRACT_SCHEMA
from creditroll.scratch import materialize, create_scratch_dir, get_shared_dir
from creditroll.sources.commits import Table
from creditroll.sources.keyed_table import KeyedTable
from creditroll.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_while_writing


def test_table_reads_single_commit_or_union_of_commits(spark, tmp_path):
    table = Table(spark, tmp_path / "with space-and-dashes[1]{a,b}")
    for start in (0, 1, 2):
        table.commit(spark.range(start, start + 1))
    assert_same_rows(table.latest(), [(2,)])
    assert_same_rows(table.read(1), [(1,)])
    assert_same_rows(table.everything(after=0, before=2), [(1,)])
    assert_same_rows(table.everything(), [(0,), (1,), (2,)])


def test_commit_is_idempotent_per_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert table.commit(spark.range(1), 7) == table.commit(spark.range(5), 7)
    assert table.everything().count() == 1


def test_interrupted_write_preserves_previous_commit_and_unrelated_files(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "numbers")
    table.commit(spark.range(1))
    (tmp_path / "numbers" / "notes.txt").write_text("kept")
    with stopped_while_writing("numbers"):
        table.commit(spark.range(2))
    assert table.latest().count() == 1

    table.commit(spark.range(3))
    assert table.latest().count() == 3
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "kept"


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete commit"):
        Table(spark, tmp_path / "absent").latest()


def test_upserts_insert_and_replace_by_key(spark, tmp_path):
    table = KeyedTable(Table(spark, tmp_path), ["key"])
    upserts = [
        [("a", 0), ("b", 0), (None, 0)],
        [(None, 1), ("c", 1)],
        [(None, 2), ("a", 2)],
    ]
    batch_dfs = [create_local_df(spark, rows, "key string, x int") for rows in upserts]
    for version, batch_df in enumerate(batch_dfs):
        table.upsert(batch_df, version)
    assert_same_rows(table.current(), [("a", 2), ("b", 0), ("c", 1), (None, 2)])
    assert_same_rows(table.replaced_by(batch_dfs[2], 2), [("a", 0), (None, 1)])


def test_lookup_reads_snapshot_instead_of_full_upsert_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("creditroll.sources.keyed_table.UPSERTS_PER_SNAPSHOT", 3)
    table = KeyedTable(Table(spark, tmp_path / "table"), ["key"])
    for version in range(8):
        batch_df = create_local_df(spark, [(version % 5, version)], "key int, x int")
        table.upsert(batch_df, version)
        if version:
            replaced_df = table.replaced_by(batch_df, version)
            assert_same_rows(replaced_df, [(version - 5, version - 5)] * (version >= 5))
            assert len({Path(file).parent for file in replaced_df.inputFiles()}) <= 3


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).toDF("row_id").write.parquet(str(tmp_path / "ids"))
    with pytest.raises(ValueError, match="ids lacks the columns: title, release_year"):
        read_table(spark, str(tmp_path / "ids"), EXTRACT_SCHEMA)


def start_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dirs_are_unique_and_under_configured_shared_dir():
    session = start_session("yarn", "hdfs:///shared/")
    paths = {create_scratch_dir(session, "job") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///shared/job-") for path in paths
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(start_session(master, None))


def test_materialize_uses_reliable_checkpoint_in_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    assert Path(get_shared_dir(spark)).name in spark.sparkContext.getCheckpointDir()
