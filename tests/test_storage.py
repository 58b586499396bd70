import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from chartsift.storage import files
from chartsift.storage.outputs import write_csv, write_parquet
from chartsift.storage.scratch import resolve_output_dir, get_shared_dir
from chartsift.storage.tables import AppendTable, MergeTable
from tests.support.jobs import stopped_at_commit
from tests.support.sessions import to_multiset


def make_changes_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), "name string, version int, is_deleted boolean"
    )


def test_appends_batch_exactly_once_after_interrupted_commit(spark, tmp_path):
    def open_table():
        return AppendTable(spark, str(tmp_path), "id bigint")

    assert open_table().read().collect() == []
    open_table().append("2024/01 a", spark.range(2))
    with stopped_at_commit(1):
        open_table().append("b", spark.range(2, 4))
    assert to_multiset(open_table().read()) == to_multiset(spark.range(2))
    for batch_id in ("b", "b", "2024/01 a"):
        open_table().append(batch_id, spark.range(2, 4))
    assert to_multiset(open_table().read()) == to_multiset(spark.range(4))


@pytest.mark.parametrize("max_folders", [1, 2, 16])
def test_merge_defaults_to_last_write_wins(spark, tmp_path, max_folders):
    table = MergeTable(
        spark,
        str(tmp_path),
        "name string, version int",
        ["name"],
        max_folders=max_folders,
    )
    table.merge(
        "1", make_changes_df(spark, ("a", 5, False), ("b", 5, False), (None, 5, False))
    )
    first_snapshot_df = table.read()
    table.merge("2", make_changes_df(spark, ("a", None, False), ("b", 5, True)))
    table.merge("3", make_changes_df(spark, (None, 1, False), ("c", 1, True)))
    assert to_multiset(table.read()) == to_multiset([("a", None), (None, 1)])
    assert to_multiset(first_snapshot_df) == to_multiset(
        [("a", 5), ("b", 5), (None, 5)]
    )


@pytest.mark.parametrize("max_folders", [1, 16])
def test_stale_version_does_not_overwrite_or_undelete_rows(
    spark, tmp_path, max_folders
):
    schema = "name string, version int"
    table = MergeTable(
        spark,
        str(tmp_path),
        schema,
        ["name"],
        version="version",
        max_folders=max_folders,
    )
    table.merge(
        "1",
        make_changes_df(
            spark, ("kept", 2, False), ("gone", 2, True), ("back", 2, True)
        ),
    )
    table.merge("2", make_changes_df(spark))
    table.merge(
        "3",
        make_changes_df(
            spark, ("kept", 1, True), ("gone", 1, False), ("back", 3, False)
        ),
    )
    assert to_multiset(table.read()) == to_multiset([("kept", 2), ("back", 3)])


def test_minor_compaction_preserves_base_files_and_keeps_journal_entries_small(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path), "id bigint", ["id"], max_folders=3)
    table.merge("base", spark.range(100_000))
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 8):
        table.merge(str(batch_id), spark.range(-batch_id, 1 - batch_id))
    current_files = table.read().inputFiles()
    assert base_files < set(current_files)
    assert len({path.rpartition("/")[0] for path in current_files}) <= 3
    assert (table.read().count(), table.read(as_of="2").count()) == (100_007, 100_002)
    assert (
        max(entry.stat().st_size for entry in (tmp_path / "journal").glob("*.json"))
        < 120
    )


def test_copied_table_reads_from_new_location(spark, tmp_path):
    AppendTable(spark, str(tmp_path / "here"), "id bigint").append("1", spark.range(2))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = AppendTable(spark, str(tmp_path / "there"), "id bigint").read()
    assert copied_df.count() == 2
    assert all("/there/" in path for path in copied_df.inputFiles())


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_existing_output_is_never_overwritten(spark, tmp_path, write):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, str(tmp_path), "precious.txt", "lose")
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    output_dirs = {resolve_output_dir(spark, None, "job") for _ in range(2)}
    assert len(output_dirs) == 2
    assert all(
        output_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        for output_dir in output_dirs
    )


def test_rejects_cluster_session_without_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_splits_large_partition_into_multiple_csv_files(spark, tmp_path):
    written_df = write_csv(spark.range(0, 1_000_001, 1, 1), str(tmp_path / "out"))
    assert len(written_df.inputFiles()) == 2
    assert written_df.count() == 1_000_001
