"""End-to-end CLI tests on a small dataset, from CSV extracts to exported documents.

The people and addresses in ``small_shop`` are fictional, and the expected results were
calculated by hand.
"""

import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from retailflow.cli import main
from retailflow.plans.buyers.report import BUYERS_REPORT, register_buyers_view
from retailflow.plans.documents.builders import COLLECTIONS
from retailflow.plans.documents.full_run import run_from_folder
from retailflow.plans.loading.strict import rebuild_from_folder
from retailflow.schema import (
    CITIES,
    CUSTOMER_EXTRACT,
    CUSTOMERS,
    LINE_CHANGES,
    ORDER_LINES,
    PRICE_HISTORY,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from retailflow.sources.dataset import Dataset
from tests.building import write_parquet

SMALL_SHOP = Path(__file__).parent / "small_shop"
NOON = datetime(2025, 1, 1, 12)


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("retailflow.cli.build_session", lambda: spark)
        yield


@pytest.fixture(scope="module")
def loaded_root(shared_session, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small-shop"))
    assert main(["rebuild", str(SMALL_SHOP / "extracts"), root]) == 0
    assert main(["report", root]) == 0
    return root


@pytest.fixture
def shop(loaded_root, dataset) -> Dataset:
    shutil.copytree(loaded_root, dataset.root.path)
    return dataset


def write_extracts(folder: Path, line_sep: str = "\n", **extra_lines: list[str]) -> str:
    folder.mkdir()
    for file in (SMALL_SHOP / "extracts").iterdir():
        lines = file.read_text().splitlines() + extra_lines.get(file.stem, [])
        (folder / file.name).write_bytes(
            "".join(line + line_sep for line in lines).encode()
        )
    return str(folder)


def test_loaded_tables(shop):
    snapshot = shop.current()
    assert set(snapshot.read(CITIES).collect()) == {
        (2134, "Boston", "MA"),
        (73301, "Austin", "TX"),
    }
    assert sorted(snapshot.read(ORDER_LINES).collect())[:3] == [
        (100, 1, 2),
        (100, 2, 1),
        (101, 1, 1),
    ]
    assert snapshot.read(PRICE_HISTORY).isEmpty()
    assert main(["check", shop.root.path]) == 0


def test_buyers_view_and_materialized_report(spark, shop, capsys):
    expected = [
        (1, '12" pan, red', "2 Ana Ruiz, 10 Ben Cho"),
        (2, "Mug", "2 Ana Ruiz, 4 Dee Lund"),
        (3, "Lid", "10 Ben Cho"),
        (4, "Tray", ""),
    ]
    spark.range(1).createOrReplaceTempView("product_buyers")
    register_buyers_view(shop.current().shop)
    assert spark.sql("SELECT * FROM product_buyers").collect() == expected
    assert sorted(shop.current().read(BUYERS_REPORT).collect()) == expected

    main(["lookup", shop.root.path, "3", "99"])
    stdout = capsys.readouterr().out
    assert "Lid" in stdout and "Mug" not in stdout


def test_exported_documents(shop, tmp_path):
    assert main(["export", shop.root.path, str(tmp_path / "export")]) == 0
    for collection in COLLECTIONS:
        files = (tmp_path / "export" / collection.name).glob("part-*")
        actual = [line for file in files for line in file.read_text().splitlines()]
        expected = (
            (SMALL_SHOP / f"expected/{collection.name}.jsonl").read_text().splitlines()
        )
        assert sorted(actual) == sorted(expected)


def test_follow_command_applies_both_change_feeds(shop, tmp_path):
    changes = [
        ("insert", 105, 4),
        ("delete", 101, 1),
        ("delete", 102, 3),
        ("delete", 100, 2),
    ]
    prices = [
        (2, "4.50"),
        (2, "4.50"),
        (2, "4.25"),
        (3, "2.00"),
        (3, "2.50"),
        (4, None),
    ]
    write_parquet(
        tmp_path / "changes/1.parquet",
        LINE_CHANGES,
        [(seq, *change, 1, NOON) for seq, change in enumerate(changes)],
    )
    write_parquet(
        tmp_path / "updates/1.parquet",
        PRODUCT_UPDATES,
        [
            (seq, product, "New name", price and Decimal(price), 0, NOON)
            for seq, (product, price) in enumerate(prices)
        ],
    )
    main(
        ["follow", shop.root.path, str(tmp_path / "changes"), str(tmp_path / "updates")]
    )

    assert sorted(shop.current().read(BUYERS_REPORT).collect()) == [
        (1, '12" pan, red', "2 Ana Ruiz, 10 Ben Cho"),
        (2, "Mug", "4 Dee Lund"),
        (3, "Lid", ""),
        (4, "Tray", "10 Ben Cho"),
    ]
    history = (
        shop.current()
        .read(PRICE_HISTORY)
        .select("id", "product_id", "oldPrice", "newPrice")
    )
    assert sorted(history.collect()) == [
        (1, 2, 4.25, 4.5),
        (2, 2, 4.5, 4.25),
        (3, 3, 2, 2.5),
    ]


INVALID_LINES = {
    "customers": [
        "2,Al,Ng,,,,,,,",
        "20,Bo,Ek,Salem,MA,02134,,,,",
        "21,Cy,Li,Waco,Texas,76701,,,,",
    ],
    "products": ['5,Safe,"$10,000.00",1'],
    "orders": ["107,99,,", "108,2,2021-02-30,"],
    "orderlines": ["100,99"],
}


def test_invalid_extracts_report_violations_and_leave_dataset_unchanged(
    spark, shop, tmp_path
):
    version = shop.current().version
    extracts = write_extracts(tmp_path / "in", **INVALID_LINES)
    report = rebuild_from_folder(spark, extracts, shop.root.path)
    assert not report.published
    assert sorted(report.violations.collect()) == [
        ("bad_date", "raw_orders.ordered", "2021-02-30", 1),
        ("bad_price", "raw_products.price", "$10,000.00", 1),
        ("orphan", "order_lines.product_id", "99", 1),
        ("orphan", "orders.customer_id", "99", 1),
        ("repeated_key", "cities.zip", "2134", 2),
        ("repeated_key", "customers.id", "2", 2),
        ("too_long", "raw_customers.st", "Texas", 1),
    ]
    assert shop.current().version == version
    assert len((shop.root / "tables/customers").names()) == 1


def test_invalid_extracts_load_in_coerce_mode(shop, tmp_path):
    extracts = write_extracts(tmp_path / "in", **INVALID_LINES)
    assert main(["rebuild", extracts, shop.root.path, "--on-fault", "coerce"]) == 0
    snapshot = shop.current()
    assert (76701, "Waco", "Texa") in snapshot.read(CITIES).collect()
    assert (5, "Safe", Decimal("9999.99"), 1) in snapshot.read(PRODUCTS).collect()
    assert sorted(
        snapshot.read(CUSTOMER_EXTRACT.quarantine).select("fn", "outcome").collect()
    ) == [
        ("Al", "repeated_key"),
        ("Ana", "repeated_key"),
        ("Ben", "zip_conflict"),
        ("Bo", "zip_conflict"),
    ]
    assert BUYERS_REPORT not in snapshot


def test_loads_crlf_files_and_assigns_ids_in_line_order(spark, dataset, tmp_path):
    extracts = write_extracts(tmp_path / "in", "\r\n", customers=[",Zed", ",Abe"])
    assert rebuild_from_folder(spark, extracts, dataset.root.path).published
    customers = sorted(dataset.current().read(CUSTOMERS).collect())
    assert [row[:2] for row in customers[-2:]] == [(11, "Zed"), (12, "Abe")]
    assert str(customers[0].birthdate) == "1990-03-07"


@pytest.mark.parametrize("mode", ["stop", "quarantine", "coerce"])
def test_preserves_newline_in_quoted_csv_field(dataset, tmp_path, mode):
    record = '50,Al,Ng,Boston,MA,02134,"1 Elm St\n",,al@example.org,1990-01-01'
    extracts = write_extracts(tmp_path / "in", customers=[record])
    assert main(["rebuild", extracts, dataset.root.path, "--on-fault", mode]) == 0
    [row] = dataset.current().read(CUSTOMERS).filter("id > 10").collect()
    assert (row.id, row.address1, row.email) == (50, "1 Elm St\n", "al@example.org")


def test_full_pipeline_is_idempotent_and_rejects_invalid_extracts(
    spark, dataset, tmp_path
):
    def run_pipeline(extracts, out_dir):
        return sorted(
            run_from_folder(spark, extracts, dataset.root.path, str(out_dir)).collect()
        )

    output_rows = run_pipeline(str(SMALL_SHOP / "extracts"), tmp_path / "export")
    for collection in COLLECTIONS:
        expected = (
            (SMALL_SHOP / f"expected/{collection.name}.jsonl").read_text().splitlines()
        )
        actual = [
            row.content for row in output_rows if row.output_name == collection.name
        ]
        assert sorted(actual) == sorted(expected)
    assert [row.root_id for row in output_rows if row.output_name == "custom1"] == [
        2134,
        73301,
    ]
    view = spark.table("product_buyers").selectExpr(
        "'report'", "productID", "customers"
    )
    assert output_rows[-4:] == view.collect() and output_rows[-2] == (
        "report",
        3,
        "10 Ben Cho",
    )

    assert (
        run_pipeline(str(SMALL_SHOP / "extracts"), tmp_path / "export") == output_rows
    )
    assert (
        run_pipeline(
            write_extracts(tmp_path / "in", **INVALID_LINES), tmp_path / "next"
        )
        == []
    )
    assert dataset.current().version == 1 and not (tmp_path / "next").exists()


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert "order_totals " in capsys.readouterr().out
    main(["run", "order_totals", awkward_dir, "--output", str(tmp_path / "totals")])
    assert not spark.read.parquet(str(tmp_path / "totals")).isEmpty()
