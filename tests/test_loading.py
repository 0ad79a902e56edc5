"""Tests for the tables that loading jobs write, in addition to the rows they return."""

from collections import Counter

from retailflow.plans.loading import deliveries, jobs
from retailflow.plans.loading.screening import COERCED_VALUES
from retailflow.plans.quality.constraints import find_table_violations
from retailflow.plans.quality.jobs import check_domains
from retailflow.schema import (
    CUSTOMER_EXTRACT,
    EXTRACTS,
    ORDER_EXTRACT,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    TYPED_TABLES,
)
from retailflow.session import run_in_parallel
from retailflow.sources.dataset import Dataset
from retailflow.sources.inputs import Inputs
from tests.building import make_table_df, write_inputs
from tests.comparison import rows_of


def test_quarantine_preserves_rejected_rows_and_loads_valid_tables(
    spark, awkward_dir, dataset
):
    outcomes = jobs.rebuild_with_quarantine(
        spark, awkward_dir, dataset.root.path
    ).collect()
    assert len({row.outcome for row in outcomes}) == 6
    snapshot = dataset.current()
    assert find_table_violations(TYPED_TABLES, snapshot.read).collect() == []
    for extract in EXTRACTS:
        quarantined = rows_of(snapshot.read(extract.quarantine).drop("outcome"))
        assert quarantined and quarantined <= rows_of(
            Inputs(spark, awkward_dir).raw(extract)
        )

    jobs.rebuild_with_quarantine(spark, awkward_dir, dataset.root.path)
    for table in TYPED_TABLES:
        assert rows_of(dataset.current().read(table)) == rows_of(snapshot.read(table))


def test_coerced_values_match_domain_violations(spark, awkward_dir, dataset):
    counts = jobs.rebuild_with_coercion(spark, awkward_dir, dataset.root.path).collect()
    snapshot = dataset.current()
    violations = rows_of(check_domains(spark, awkward_dir))
    assert rows_of(snapshot.read(COERCED_VALUES).drop("coerced_to")) == violations
    assert sum(row.coerced_values for row in counts) == violations.total()
    assert find_table_violations(TYPED_TABLES, snapshot.read).collect() == []

    row_counts = {
        row.source_table: row.loaded_rows + row.quarantined_rows for row in counts
    }
    for extract in EXTRACTS:
        assert (
            row_counts[extract.staged.name]
            == Inputs(spark, awkward_dir).raw(extract).count()
        )
        assert (
            snapshot.read(extract.quarantine).filter("outcome = 'bad_value'").isEmpty()
        )


def test_coercion_loads_every_row_that_quarantine_mode_loads(
    spark, sample_dir, dataset, tmp_path
):
    coerced = Dataset(spark, str(tmp_path / "lenient"))
    run_in_parallel(
        spark,
        lambda: jobs.rebuild_with_quarantine(
            spark, sample_dir("sf0.1"), dataset.root.path
        ),
        lambda: jobs.rebuild_with_coercion(
            spark, sample_dir("sf0.1"), coerced.root.path
        ),
    )
    for table in TYPED_TABLES:
        assert (
            dataset.current()
            .read(table)
            .exceptAll(coerced.current().read(table))
            .isEmpty()
        )
    assert (
        coerced.current().read(ORDERS).count() > dataset.current().read(ORDERS).count()
    )


def test_valid_rows_take_precedence_over_coerced_rows(spark, dataset, tmp_path):
    customers = [("1", "Salem", "MA"), ("2", "Waco", "Texas"), ("+3", "Salem", "MA")]
    data_dir = write_inputs(
        tmp_path / "in",
        raw_customers=[
            (n, "Al", "Ng", *address, "1970", *[None] * 4) for n, *address in customers
        ],
        raw_products=[
            ("1", "Mug", "4", "1"),
            ("1.2E+7", "Lid", "2", "1"),
            ("1", "Pan", "x", "1"),
        ],
        raw_orders=[("7", "1", None, None)],
        raw_orderlines=[("7", "1"), ("7", "1.2E+7")],
    )
    jobs.rebuild_with_coercion(spark, data_dir, dataset.root.path)
    snapshot = dataset.current()
    assert sorted(snapshot.read(PRODUCTS).collect()) == [
        (1, "Mug", 4, 1),
        (2, "Lid", 2, 1),
    ]
    assert snapshot.read(ORDER_LINES).collect() == [(7, 1, 1)]
    quarantine_df = snapshot.read(CUSTOMER_EXTRACT.quarantine).select("id", "outcome")
    assert quarantine_df.collect() == [("2", "zip_conflict")]


def test_quarantine_accumulates_across_deliveries_and_is_idempotent(spark, dataset):
    draft = dataset.draft()
    draft.create(ORDERS)
    for ids in ["1", "x"], ["2", "y"], ["x", "1"]:
        raw_df = make_table_df(
            spark, ORDER_EXTRACT.staged, [(oid, None, None, None) for oid in ids]
        )
        deliveries.append_orders(draft, raw_df, spark.range(1))
    quarantined = draft.read(deliveries.get_quarantine_table(ORDER_EXTRACT)).collect()
    assert sorted(row.oid for row in quarantined) == ["x", "y"]
    assert len({row.delivery for row in quarantined}) == 2


def test_append_orders_is_idempotent_and_quarantines_rejected_rows(
    spark, awkward_dir, dataset
):
    first_run_df = jobs.append_orders(spark, awkward_dir, dataset.root.path)
    quarantine_df = dataset.current().read(ORDER_EXTRACT.quarantine)
    rejection_counts = Counter(row.outcome for row in quarantine_df.collect())
    assert set(rejection_counts) >= {"missing_key", "existing_key", "repeated_key"}
    input_count = Inputs(spark, awkward_dir).raw(ORDER_EXTRACT).count()
    assert (
        first_run_df.filter("appended").count() + rejection_counts.total()
        == input_count
    )

    second_run_df = jobs.append_orders(spark, awkward_dir, dataset.root.path)
    assert rows_of(second_run_df.drop("appended")) == rows_of(
        first_run_df.drop("appended")
    )


def test_upsert_customers_is_idempotent(spark, awkward_dir, dataset):
    first_run_df = jobs.upsert_customers(spark, awkward_dir, dataset.root.path)
    quarantined = dataset.current().read(CUSTOMER_EXTRACT.quarantine).collect()
    assert {row.outcome for row in quarantined} == {"missing_key", "conflicting_rows"}
    second_run_df = jobs.upsert_customers(spark, awkward_dir, dataset.root.path)
    assert sorted(second_run_df.inputFiles()) == sorted(first_run_df.inputFiles())
