"""Test that streaming queries preserve exactly-once processing across failures."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from retailflow.plans.changes.lines import LINES_BY_ORDER, copy_lines_by_order
from retailflow.plans.loading.jobs import load_order_lines
from retailflow.schema import ORDER_LINES, UNIT_EXTRACT
from retailflow.sources.dataset import Dataset
from retailflow.streaming.ingest import ingest_units
from retailflow.streaming.runner import read_parquet_stream
from tests.building import write_inputs, write_parquet


def get_last_batch_ids(snapshot) -> list[int]:
    return [value for name, value in snapshot.marks.items() if ":" not in name]


def test_missing_checkpoint_fails_query_instead_of_skipping_rows(
    spark, dataset, tmp_path
):
    def write_and_ingest(filename, target):
        write_parquet(tmp_path / "inbox" / filename, UNIT_EXTRACT.staged, [("1", "2")])
        units = read_parquet_stream(spark, str(tmp_path / "inbox"), UNIT_EXTRACT.staged)
        ingest_units(target, units).awaitTermination()

    write_and_ingest("first.parquet", dataset)
    ignore_checkpoints = shutil.ignore_patterns("checkpoints")
    shutil.copytree(dataset.root.path, tmp_path / "copy", ignore=ignore_checkpoints)
    dataset_copy = Dataset(spark, str(tmp_path / "copy"))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="is not the checkpoint"):
            write_and_ingest("second.parquet", dataset_copy)
    assert dataset_copy.current().read(ORDER_LINES).collect() == [(1, 2, 1)]


def test_lines_by_order_stays_in_sync_after_reload_and_streaming_ingest(
    spark, dataset, tmp_path
):
    draft = dataset.draft()
    draft.create(ORDER_LINES)
    copy_lines_by_order(draft)
    draft.publish()
    inputs = write_inputs(tmp_path / "inputs", raw_orderlines=[("1", "2"), ("3", "4")])
    load_order_lines(spark, inputs, dataset.root.path)
    write_parquet(
        tmp_path / "inbox" / "units.parquet", UNIT_EXTRACT.staged, [("1", "2")]
    )
    units = read_parquet_stream(spark, str(tmp_path / "inbox"), UNIT_EXTRACT.staged)
    ingest_units(dataset, units).awaitTermination()
    for table in ORDER_LINES, LINES_BY_ORDER:
        assert sorted(dataset.current().read(table).collect()) == [(1, 2, 2), (3, 4, 1)]
