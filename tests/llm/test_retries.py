"""A task attempt that fails after producing its rows and files must not affect the results."""

from functools import partial

from pyspark import TaskContext

import corpus_pipeline
from retailflow.llm import jobs
from retailflow.llm.files import read_manifest
from retailflow.session import run_in_parallel
from tests.comparison import rows_of


def fail_first_task_attempts(monkeypatch, dataframe_class) -> None:
    """Make the first attempt of every mapInArrow task fail after yielding all its batches."""
    original_map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, transform, schema):
        def flaky_transform(batches):
            yield from transform(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a loss made up for the test")

        return original_map_in_arrow(df, flaky_transform, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)


def test_task_retries_do_not_change_results(spark, small_dir, tmp_path, monkeypatch):
    def run_all_jobs(output_dir):
        return run_in_parallel(
            spark,
            partial(run_job, corpus_pipeline.run),
            partial(run_job, jobs.encoded_documents),
            partial(run_job, jobs.stored_token_ids, str(output_dir / "tokens")),
            partial(run_job, jobs.archived_pages, str(output_dir / "archives")),
        )

    def run_job(job, *job_args):
        return rows_of(job(spark, small_dir, *job_args))

    baseline = run_all_jobs(tmp_path / "undisturbed")
    fail_first_task_attempts(monkeypatch, type(spark.range(1)))
    assert run_all_jobs(tmp_path / "retried") == baseline
    assert all(baseline)

    for output_dir in (tmp_path / "retried").iterdir():
        manifest_files = {
            row.name for row in read_manifest(spark, str(output_dir)).collect()
        }
        written_files = {path.name for path in output_dir.iterdir() if path.is_file()}
        assert manifest_files < written_files
