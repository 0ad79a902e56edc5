from retailflow.llm import cli, jobs
from retailflow.llm.token_files import read_token_files
from tests.llm.corpus import library_ids, unpack_token_ids


def test_writes_token_files_and_output_to_given_paths(
    spark, small_dir, small_texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    tokens_dir = str(tmp_path / "tokens")
    output_dir = str(tmp_path / "listing")
    cli.main(
        ["stored_token_ids", small_dir, "--folder", tokens_dir, "--output", output_dir]
    )
    assert {row.doc_id for row in spark.read.parquet(output_dir).collect()} == set(
        small_texts
    )
    [stored_row] = read_token_files(spark, tokens_dir, [max(small_texts)]).collect()
    assert unpack_token_ids(stored_row.ids) == (
        *library_ids(jobs.BYTE_BPE, small_texts[stored_row.doc_id]),
        2,
    )
