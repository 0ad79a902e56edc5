"""Tests that exports never overwrite output, never appear complete early, and are resumable."""

import gzip
import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailflow.catalog import get_all_jobs
from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.operators import nesting
from retailflow.plans.documents import audit, export, jobs
from retailflow.plans.documents.builders import COLLECTIONS, CUSTOMER_DOCUMENTS
from retailflow.plans.documents.refresh import CUSTOMER_COLLECTION
from retailflow.plans.sales import facts
from retailflow.schema import CUSTOMERS, ORDER_LINES, SHOP_TABLES
from retailflow.sources.inputs import Inputs
from retailflow.sources.json_lines import write_json_lines
from tests.awkward import generate_edge_case_tables
from tests.building import write_inputs
from tests.comparison import assert_matches_sql, rows_of, run_sql


def test_existing_collection_is_not_overwritten(spark, tmp_path):
    documents_df = spark.range(1).selectExpr("'{}' AS doc")
    write_json_lines(documents_df, str(tmp_path / "prod"))
    with pytest.raises(FileExistsError):
        write_json_lines(documents_df, str(tmp_path / "prod"))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "if(id < 7, '{}', raise_error('lost')) AS doc"
    )
    with pytest.raises(Exception, match="lost"):
        write_json_lines(failing_df, str(tmp_path / "prod"))
    assert [path for path in tmp_path.iterdir() if not path.name.startswith(".")] == []


def test_exporting_missing_dataset_does_not_create_output_folder(spark, tmp_path):
    with pytest.raises(LookupError):
        export.export_dataset(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "export")
        )
    assert not (tmp_path / "export").exists()


def test_interrupted_export_resumes_from_same_version(
    spark, awkward_dir, tmp_path, monkeypatch
):
    dataset = Inputs(spark, awkward_dir).dataset(
        str(tmp_path / "dataset"), *SHOP_TABLES
    )
    export_args = spark, dataset.root.path, str(tmp_path / "export")

    def fail_on_customer_write(documents_df, folder):
        if folder.endswith("/cust"):
            raise InterruptedError
        write_json_lines(documents_df, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "write_json_lines", fail_on_customer_write)
        export.export_dataset(*export_args)
    completed_files = set((tmp_path / "export/prod").iterdir())
    draft = dataset.draft()
    draft.replace(CUSTOMERS, CUSTOMERS.empty(spark))
    draft.publish()

    summary_df = export.export_dataset(*export_args)
    assert_matches_sql(
        summary_df, get_equivalent_sql("export_all_collections"), awkward_dir
    )
    assert set((tmp_path / "export/prod").iterdir()) == completed_files
    with pytest.raises(FileExistsError, match="another export"):
        export.export_dataset(*export_args, page_size=10)


def test_compressed_export_is_smaller_and_matches_uncompressed(
    spark, awkward_dir, tmp_path
):
    summary = jobs.export_all_collections(
        spark, awkward_dir, str(tmp_path / "small")
    ).collect()
    compressed_size = sum(
        file.stat().st_size for file in tmp_path.glob("small/*/part-*")
    )
    assert compressed_size < sum(row.json_bytes for row in summary) / 3

    jobs.export_all_collections(
        spark, awkward_dir, str(tmp_path / "plain"), compression="none"
    )
    for name in (collection.name for collection in COLLECTIONS):
        compressed, uncompressed = (
            b"".join(
                file.read_bytes() for file in tmp_path.glob(f"{folder}/{name}/part-*")
            )
            for folder in ("small", "plain")
        )
        assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
            uncompressed.splitlines()
        )


@pytest.mark.parametrize(
    "name", ["export_product_documents", "export_product_order_documents"]
)
def test_product_exports_match_sql_with_skewed_products(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(nesting, "RUN_ROWS", 20)
    assert_matches_sql(
        get_all_jobs()[name](spark, awkward_dir), get_equivalent_sql(name), awkward_dir
    )


def test_incremental_refreshes_match_full_export_and_are_idempotent(
    spark, awkward_dir, dataset, tmp_path
):
    tables = generate_edge_case_tables()
    first_batch = {
        feed: tables[feed][:60] for feed in ("line_changes", "product_updates")
    }
    for data_dir in (
        write_inputs(tmp_path / "early", **tables | first_batch),
        awkward_dir,
    ):
        assert not jobs.refresh_customer_documents(
            spark, data_dir, dataset.root.path
        ).isEmpty()
    old, changed = (
        dict(run_sql(get_equivalent_sql(name), awkward_dir))
        for name in ("export_customer_documents", "refresh_customer_documents")
    )
    snapshot = dataset.current()
    assert sorted(snapshot.read(CUSTOMER_COLLECTION).collect()) == sorted(
        (old | changed).items()
    )
    assert jobs.refresh_customer_documents(
        spark, awkward_dir, dataset.root.path
    ).isEmpty()
    assert dataset.current().version == snapshot.version


@pytest.mark.parametrize("name", ["product_buyers", "export_customer_documents"])
def test_results_match_sql_with_skewed_parents(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(nesting, "RUN_ROWS", 2)
    assert_matches_sql(
        get_all_jobs()[name](spark, awkward_dir), get_equivalent_sql(name), awkward_dir
    )


def get_inner_array(entry: dict) -> list | None:
    *_, last_value = entry.values()
    return last_value if isinstance(last_value, list) else None


def count_leaves(entries: list[dict]) -> int:
    return sum(count_leaves(get_inner_array(entry) or []) or 1 for entry in entries)


def merge_page_entries(entries: list[dict], page_entries: list[dict]) -> None:
    """Append a page's entries in place, merging any entry split across the page boundary."""
    if entries and get_inner_array(page_entries[0]) is not None:
        if list(entries[-1].values())[:-1] == list(page_entries[0].values())[:-1]:
            merge_page_entries(
                get_inner_array(entries[-1]), get_inner_array(page_entries.pop(0))
            )
    entries += page_entries


@pytest.mark.parametrize(
    "collection", COLLECTIONS, ids=lambda collection: collection.name
)
def test_reassembled_pages_match_nested_documents(spark, awkward_dir, collection):
    def parse_documents(df):
        return [json.loads(row.doc, parse_float=Decimal) for row in df.collect()]

    shop = Inputs(spark, awkward_dir).shop
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("doc")
    documents = parse_documents(collection.nested(shop).select(json_col))
    expected = {next(iter(document.values())): document for document in documents}
    reassembled = {}
    for page in parse_documents(collection.pages(shop, 7).orderBy("page")):
        del page["page"], page["page_count"]
        document = reassembled.setdefault(
            next(iter(page.values())), {**page, collection.array: []}
        )
        assert count_leaves(page[collection.array]) <= 7
        merge_page_entries(document[collection.array], page[collection.array])
    assert reassembled == expected


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line", ['{"customer_id":2,"orders":[', '{"customer_id":"x"}', '{"a":1}']
)
def test_reading_collection_fails_on_invalid_document(spark, tmp_path, line):
    (tmp_path / "part-0").write_text('{"customer_id":1,"orders":[]}\n' + line)
    documents_df = audit.read_collection(spark, str(tmp_path), CUSTOMER_DOCUMENTS)
    with pytest.raises(Exception, match="MALFORMED_RECORD|lacks its id"):
        audit.flatten_customer_documents(documents_df).collect()


def test_monthly_fact_partition_is_read_and_replaced_independently(
    spark, awkward_dir, tmp_path
):
    may = date(2024, 5, 1)
    draft = Inputs(spark, awkward_dir).dataset(str(tmp_path), *SHOP_TABLES).draft()
    facts.store_line_facts(draft)
    rows_before = rows_of(draft.read(facts.LINE_FACTS))
    may_df = facts.read_months(draft, [may])
    assert len(may_df.inputFiles()) == 1
    assert not facts.read_months(draft, [None]).isEmpty()

    draft.replace(ORDER_LINES, ORDER_LINES.empty(spark))
    facts.store_line_facts(draft, [may])
    assert rows_of(draft.read(facts.LINE_FACTS)) == rows_before - rows_of(may_df)
