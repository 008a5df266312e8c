from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from bidlane.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
    create_small_dataframe,
)
from bidlane.sources.stored import (
    RETENTION_CONFIG_KEY,
    LoadId,
    Publication,
    StoredTable,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_previous_version(spark, folder):
    StoredTable(folder).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        StoredTable(folder).replace(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull())
        )
    assert ids(StoredTable(folder).read()) == [0, 1, 2]
    assert ids(StoredTable(folder).replace(spark.range(5, 7))) == [5, 6]


def test_loads_are_idempotent_even_after_compaction(spark, folder):
    table = StoredTable(folder)
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), LoadId("feed", batch_id))
    table.replace(table.read())
    table.append(spark.range(1, 2), LoadId("feed", 1))
    table.append(spark.range(7, 8), LoadId("other"))
    assert ids(table.read()) == [0, 1, 7]


def test_compaction_limits_file_count_and_skips_unchanged_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("bidlane.sources.stored.COMPACTED_PARTS", 3)
    table = StoredTable(folder, partition_by="day")
    table.append(create_small_dataframe(spark, [(-1, "quiet")], "id int, day string"))
    original_files = table.read().inputFiles()
    for batch_id in range(10):
        table.append(
            create_small_dataframe(spark, [(batch_id, "busy")], "id int, day string"),
            LoadId("feed", batch_id),
        )
        table.compact()
    assert ids(table.read()) == list(range(-1, 10)) and table.has_load(
        LoadId("feed", 9)
    )
    assert (
        len(table.read(["busy"]).inputFiles()) == 2
        and table.read(["quiet"]).inputFiles() == original_files
    )


def test_only_specified_partitions_are_replaced(spark, folder):
    def make_months_df(*months: int):
        return create_small_dataframe(
            spark,
            [(month, date(2021, month, 1)) for month in months],
            "id int, month date",
        )

    table = StoredTable(folder, partition_by="month")
    table.append(make_months_df(1, 2, 3))
    january_files = table.read(["2021-01-01"]).inputFiles()
    table.replace_partitions(
        make_months_df(2, 2), table.partitions_of(make_months_df(2, 3))
    )
    assert ids(table.read()) == [1, 2, 2]
    assert table.read(["2021-01-01"]).inputFiles() == january_files
    assert table.read(["2021-03-01"]).collect() == []
    with pytest.raises(ValueError, match="partition_by"):
        StoredTable(folder).replace(table.read())


def test_snapshot_is_isolated_from_appends_and_compactions(spark, folder, monkeypatch):
    monkeypatch.setattr("bidlane.sources.stored.COMPACTED_PARTS", 2)
    table = StoredTable(folder)
    snapshot_df = table.replace(spark.range(1))
    for batch_id in range(1, 6):
        table.append(spark.range(batch_id, batch_id + 1))
        table.compact()
    assert ids(snapshot_df) == [0] and ids(table.read()) == list(range(6))


def test_writer_removes_only_its_own_outdated_data(spark, folder, configure):
    configure({RETENTION_CONFIG_KEY: 0})
    previous_run_df = StoredTable(folder).replace(spark.range(1))
    table = StoredTable(folder)
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert ids(previous_run_df) == [0]
    # The previous run's data remains, as does the second-latest version, which is retained for active readers.
    assert len(table.outdated_folders()) == 2


def test_uncommitted_publication_is_not_visible(folder):
    publication = Publication(folder)
    with pytest.raises(FileNotFoundError):
        publication.current()
    with publication.publish() as version:
        version.create_json("note.json", "first")
    with pytest.raises(InterruptedError), publication.publish() as version:
        version.create_json("note.json", "second")
        raise InterruptedError
    assert publication.current().read_json("note.json") == "first"
    assert publication.outdated_folders() == []


def test_later_commit_fails_on_concurrent_write(folder):
    with pytest.raises(FileExistsError), Publication(folder).publish(), Publication(
        folder
    ).publish() as first_to_commit:
        first_to_commit.create_json("note.json", "faster")
    assert Publication(folder).current().read_json("note.json") == "faster"


def test_scratch_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        scoped_folder.create_json("note.json", 1)
        assert Path(scoped_folder.path).parent == Path(shared_folder(spark))
    assert not scoped_folder.has("note.json")
    assert ids(unscoped_df) == [0, 1]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
