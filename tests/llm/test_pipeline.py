import inspect
from collections import Counter
from functools import partial

from pyspark.sql import functions as F

import corpus_pipeline
from retailflow.llm import jobs
from retailflow.session import run_in_parallel
from retailflow.workspace import materialize
from tests.comparison import rows_of
from tests.llm.corpus import (
    FOOTER,
    make_docs_df,
    library_ids,
    generate_text,
    unpack_token_ids,
)

ALL_JOBS = [corpus_pipeline.run] + [
    function
    for _, function in inspect.getmembers(jobs, inspect.isfunction)
    if "data_dir" in inspect.signature(function).parameters
]


def test_packed_sequences_reflect_filtering_and_deduplication(spark, tmp_path):
    bodies = {doc_id: generate_text(doc_id, 60) for doc_id in range(1, 6)}
    rows = [(doc_id, f"{body}\n{FOOTER}") for doc_id, body in bodies.items()]
    # Filtered out before line deduplication, so it cannot be the document that retains the footer.
    rows.append((9, f"{generate_text(9, 90).upper()}\n{FOOTER}"))
    # A duplicate of document 2 only after line deduplication removes that document's footer.
    rows.append((7, bodies[2]))
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = bodies | {5: f"{bodies[5]}\n{FOOTER}"}
    assert Counter(
        (segment.doc_id, unpack_token_ids(segment.ids)) for segment in segments
    ) == Counter(
        (doc_id, (*library_ids(jobs.BYTE_BPE, text), 0))
        for doc_id, text in expected.items()
    )


def test_stages_preserve_schema_of_edge_case_documents(spark, odd_docs):
    # Append a byte to create synthetic invalid UTF-8.
    invalid_utf8 = F.concat("text", F.lit(b"\xff").cast("string"))
    text_col = F.when(F.col("doc_id") == 12, invalid_utf8).otherwise(F.col("text"))
    docs_df = odd_docs.withColumn("text", text_col)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == odd_docs.dtypes
    segments_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    doc_id_counts = rows_of(segments_df.filter("start = 0").select("doc_id"))
    assert doc_id_counts == {
        (None,): 2,
        (6,): 2,
        (12,): 1,
        (-(2**63),): 1,
        (2**63 - 1,): 1,
    }


def test_all_jobs_handle_empty_tables(spark, small_dir, tmp_path):
    for name in "documents", "embeddings", "pages":
        empty_df = jobs.read_table(spark, small_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def run_job(job):
        return job(spark, str(tmp_path)).collect()

    assert (
        run_in_parallel(spark, *(partial(run_job, job) for job in ALL_JOBS))
        == [[]] * 12
    )
