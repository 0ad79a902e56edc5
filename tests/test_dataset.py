"""Tests for atomic multi-table publishing and the shared folder for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from retailflow import workspace
from retailflow.schema import Table
from retailflow.session import run_in_parallel
from retailflow.sources import dataset as dataset_module
from retailflow.sources.dataset import Dataset
from tests.building import frame, make_table_df

NOTES = Table("notes", {"id": "bigint", "note": "string"}, ("id",))
OTHER = Table("other", {"id": "bigint"})


def notes(spark, *rows):
    return make_table_df(spark, NOTES, rows)


def publish(dataset, df, partition_by=None):
    draft = dataset.draft()
    draft.replace(NOTES, df, partition_by)
    return draft.publish()


def test_writes_are_invisible_until_published_and_old_versions_are_retained(
    spark, dataset
):
    first_snapshot = publish(dataset, notes(spark, (1, "old")))
    draft = dataset.draft()
    draft.replace(NOTES, notes(spark, (1, "new")))
    draft.replace(OTHER, spark.range(2))
    assert dataset.current().read(NOTES).collect() == [(1, "old")]
    assert OTHER not in dataset.current()

    draft.publish()
    assert dataset.current().read(NOTES).collect() == [(1, "new")]
    assert dataset.at(first_snapshot.version).read(NOTES).collect() == [(1, "old")]


def test_conflicting_publish_fails_without_overwriting_first_writer(spark, dataset):
    stale_draft = dataset.draft()
    stale_draft.replace(NOTES, notes(spark, (1, "late")))
    publish(dataset, notes(spark, (1, "early")))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    stale_draft.discard()
    assert dataset.current().read(NOTES).collect() == [(1, "early")]
    assert len((dataset.root / "tables/notes").names()) == 1


def test_append_resolves_columns_by_name_without_rewriting_files(spark, dataset):
    before = publish(dataset, notes(spark, (1, "a")))
    draft = dataset.draft()
    draft.append(
        NOTES, frame(spark, [("b", 2, "extra")], note="string", id="int", more="string")
    )
    after = draft.publish()
    assert sorted(after.read(NOTES).collect()) == [(1, "a"), (2, "b")]
    assert set(before.read(NOTES).inputFiles()) < set(after.read(NOTES).inputFiles())


def test_empty_changes_do_not_create_a_version(spark, dataset):
    first_snapshot = publish(dataset, notes(spark, (1, "a")))
    draft = dataset.draft()
    draft.append(NOTES, notes(spark))
    draft.upsert(NOTES, notes(spark))
    assert (
        draft.publish().version == dataset.current().version == first_snapshot.version
    )


@pytest.mark.parametrize(
    ("size", "partition_by"), [(4, None), (4, "id % 3"), (50, None)]
)
def test_upserts_and_deletes_survive_compaction(
    spark, dataset, monkeypatch, size, partition_by
):
    monkeypatch.setattr(dataset_module, "MAX_PATCHES", 2)
    expected = dict.fromkeys(range(size), "old")
    before = publish(dataset, notes(spark, *expected.items()), partition_by)
    for change in [
        (1, None, True),
        (1, "back", False),
        (2, None, False),
        (3, "", True),
    ]:
        draft = dataset.draft()
        draft.upsert(
            NOTES, make_table_df(spark, NOTES.extended(removed="boolean"), [change])
        )
        draft.publish()
        key, note, removed = change
        expected[key] = note
        if removed:
            del expected[key]
        assert sorted(dataset.current().read(NOTES).collect()) == sorted(
            expected.items()
        )
    assert dataset.current().lookup(NOTES, "id", [1, 3]).collect() == [(1, "back")]
    rewritten = set(before.read(NOTES).inputFiles()).isdisjoint(
        draft.read(NOTES).inputFiles()
    )
    assert rewritten == (size == 4)


def test_current_returns_latest_version(dataset):
    for n in range(1, 20):
        draft = dataset.draft()
        draft.marks["number"] = n
        draft.publish()
        assert (dataset.current().version, dataset.current().marks) == (
            n,
            {"number": n},
        )


def test_deleted_key_can_be_appended_again(spark, dataset):
    publish(dataset, notes(spark, (1, "a")))
    draft = dataset.draft()
    draft.upsert(NOTES, notes(spark, (1, None)).selectExpr("*", "true AS removed"))
    after_delete = draft.publish()
    draft = dataset.draft()
    draft.append(NOTES, notes(spark, (1, "again")))
    assert draft.read(NOTES).collect() == [(1, "again")]
    assert after_delete.read(NOTES).collect() == []


def test_lookup_prunes_partitions(spark, dataset):
    snapshot = publish(dataset, spark.range(100), "id % 10")
    result_df = snapshot.lookup(NOTES, "id", [13, 23, 1003])
    assert sorted(result_df.collect()) == [(13, None), (23, None)]
    assert len(result_df.inputFiles()) == 1
    assert snapshot.lookup(NOTES, "id", []).isEmpty()


def test_matching_prunes_partitions_and_applies_patches(spark, dataset):
    draft = dataset.draft()
    draft.replace(NOTES, spark.range(100), "id % 10")
    draft.upsert(NOTES, notes(spark, (13, "new"), (14, "new")))
    result_df = draft.matching(
        NOTES, frame(spark, [(13,), (23,), (23,), (None,)], id="bigint")
    )
    assert sorted(result_df.collect()) == [(13, "new"), (23, None)]
    assert len([path for path in result_df.inputFiles() if "=all/" not in path]) == 1


def test_partition_pruning_applies_to_compacted_patches(spark, dataset, monkeypatch):
    monkeypatch.setattr(dataset_module, "MAX_PATCHES", 2)
    draft = dataset.draft()
    draft.replace(NOTES, spark.range(1000), "id % 10")
    for note in "first", "second", "third":
        draft.upsert(
            NOTES, spark.range(50).selectExpr("id", f"'{note}' note", "id = 23 removed")
        )
    draft.upsert(NOTES, notes(spark, (33, "last")).coalesce(1))
    snapshot, ids = draft.publish(), [13, 23, 33, 53]
    keys_df = frame(spark, [(key,) for key in ids], id="bigint")
    for result_df in snapshot.matching(NOTES, keys_df), snapshot.lookup(
        NOTES, "id", ids
    ):
        assert sorted(result_df.collect()) == [(13, "third"), (33, "last"), (53, None)]
        scanned_partitions = sorted(
            Path(path).parent.name for path in result_df.inputFiles()
        )
        assert scanned_partitions == ["partition=3", "partition=3", "partition=all"]
    counts_df = snapshot.read(NOTES).groupBy("note").count()
    assert dict(counts_df.collect()) == {"third": 48, "last": 1, None: 950}


def test_compacted_patch_can_move_row_to_another_partition(spark, dataset, monkeypatch):
    monkeypatch.setattr(dataset_module, "MAX_PATCHES", 1)
    draft = dataset.draft()
    draft.replace(NOTES, spark.range(20).selectExpr("id", "string(id) AS note"), "note")
    draft.upsert(NOTES, notes(spark, (1, "2")))
    draft.upsert(NOTES, notes(spark, (3, "1")))
    assert draft.lookup(NOTES, "note", ["1"]).collect() == [(3, "1")]


def test_append_compaction_limits_folder_count(spark, dataset, monkeypatch):
    monkeypatch.setattr(dataset_module, "MAX_APPENDS", 3)
    draft, folder_counts = dataset.draft(), []
    for i in range(10):
        draft.append(NOTES, spark.range(i, i + 1, 1, 1))
        folder_counts.append(
            len({Path(path).parent for path in draft.read(NOTES).inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(row.id for row in draft.read(NOTES).collect()) == list(range(10))


def test_replace_partitions_overwrites_only_listed_partitions(spark, dataset):
    publish(
        dataset, notes(spark, (1, "old"), (2, "old"), (3, "old"), (None, "old")), "id"
    )
    draft = dataset.draft()
    updates_df = notes(spark, (1, "new"), (2, "new"), (None, "new"))
    draft.replace_partitions(NOTES, updates_df, [1, 3, None])
    assert dict(draft.read(NOTES).collect()) == {1: "new", 2: "old", None: "new"}
    assert draft.lookup(NOTES, "id", [None]).collect() == [(None, "new")]


def test_dataset_is_readable_after_move(spark, dataset, tmp_path):
    publish(dataset, notes(spark, (1, "a")))
    new_root = Path(dataset.root.path).rename(tmp_path / "moved here")
    assert Dataset(spark, str(new_root)).current().read(NOTES).collect() == [(1, "a")]


def test_missing_table_error_includes_table_name(dataset):
    with pytest.raises(LookupError, match="notes"):
        dataset.current().read(NOTES)


def test_temporary_tables_written_by_other_threads_are_cleaned_up(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.temporary_tables(spark):
        (temp_df,) = run_in_parallel(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert files[0].is_relative_to(
            urlparse(workspace.get_shared_folder(spark)).path
        )
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_only_materialized_tables_can_be_discarded(spark, tmp_path):
    materialized_df = workspace.materialize(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    workspace.discard(materialized_df)
    assert not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        workspace.discard(workspace.write_table(spark.range(3), str(tmp_path / "own")))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
