"""End-to-end pipeline from a CSV delivery to typed tables, buyers report and four collections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.csv_fields import PLAIN_CSV, CsvDialect
from retailflow.operators.joins import union_all
from retailflow.plans.buyers.report import (
    BUYERS_REPORT,
    register_live_view,
    store_report,
)
from retailflow.plans.documents.builders import COLLECTIONS
from retailflow.plans.documents.export import (
    is_export_started,
    read_documents,
    write_collections,
)
from retailflow.plans.loading.strict import rebuild_from_lines
from retailflow.schema import Table
from retailflow.sources.csv_extracts import read_extract_lines
from retailflow.sources.dataset import Dataset
from retailflow.workspace import temporary_tables

OUTPUTS = Table(
    "outputs", {"output_name": "string", "root_id": "bigint", "content": "string"}
)

logger = logging.getLogger(__name__)


def run_from_folder(
    spark: SparkSession,
    extract_folder: str,
    root: str,
    export_folder: str,
    dialect: CsvDialect = PLAIN_CSV,
) -> DataFrame:
    """Call ``run_from_lines`` with a folder of CSV files and the dataset at ``root``."""
    with temporary_tables(spark):
        lines = read_extract_lines(spark, extract_folder, dialect, multiline=True)
        return run_from_lines(lines, Dataset(spark, root), export_folder, dialect)


def run_from_lines(
    lines: DataFrame,
    dataset: Dataset,
    export_folder: str,
    dialect: CsvDialect = PLAIN_CSV,
    **options: str,
) -> DataFrame:
    """Publish the tables and report atomically, export that version, and return all outputs.

    A delivery that violates a constraint publishes nothing and returns no rows. Each delivery needs
    its own export folder: reusing a folder only resumes the export already started there.
    ``options`` are passed to ``write_collections``.
    """
    spark = dataset.spark
    if is_export_started(spark, export_folder):
        logger.warning("completing the export in %s; nothing is loaded", export_folder)
    elif not rebuild_from_lines(lines, dataset, dialect, store_report).published:
        logger.error(
            "nothing was published; see the violations in %s/reports", dataset.root.path
        )
        return OUTPUTS.empty(spark)
    register_live_view(dataset)
    report = write_collections(dataset, export_folder, **options).read(BUYERS_REPORT)
    outputs = {"report": report.select("productID", "customers")} | {
        collection.name: read_documents(
            spark, f"{export_folder}/{collection.name}", root_id="bigint"
        )
        for collection in COLLECTIONS
    }
    tagged_outputs = (
        df.select(F.lit(name), "*").toDF(*OUTPUTS.columns)
        for name, df in outputs.items()
    )
    return union_all(tagged_outputs)
