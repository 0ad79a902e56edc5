"""Export the document collections and read them back."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.joins import union_all
from retailflow.plans.documents.builders import COLLECTIONS, Collection
from retailflow.schema import SHOP_TABLES
from retailflow.session import run_in_parallel
from retailflow.sources.dataset import Dataset, Snapshot
from retailflow.sources.filesystem import Location
from retailflow.sources.json_lines import read_json_text, write_json_lines
from retailflow.workspace import temporary_tables

# Records an export's source dataset and version, so that a rerun resumes from the same snapshot.
SOURCE_FILE = "_source.json"


def export_dataset(
    spark: SparkSession,
    root: str,
    export_folder: str,
    page_size: int | None = None,
    **options: str,
) -> DataFrame:
    """Run ``write_collections`` on the dataset at ``root`` and summarize the output files."""
    write_collections(Dataset(spark, root), export_folder, page_size, **options)
    return union_all(
        _summarize_collection(spark, export_folder, collection)
        for collection in COLLECTIONS
    )


def is_export_started(spark: SparkSession, export_folder: str) -> bool:
    """Return whether an export to this folder, complete or not, has pinned its source version."""
    return (Location(spark, export_folder) / SOURCE_FILE).exists()


def write_collections(
    dataset: Dataset, export_folder: str, page_size: int | None = None, **options: str
) -> Snapshot:
    """Write all four collections from one snapshot of a dataset, and return that snapshot.

    A rerun writes only the missing collections, from the version pinned by the first run.
    If ``page_size`` is set, documents are paginated. ``options`` are passed to ``write_json_lines``.
    """
    spark = dataset.spark
    folder = Location(dataset.spark, export_folder)
    requested_config = {"dataset": dataset.root.absolute(), "page_size": page_size}
    source_file = folder / SOURCE_FILE
    if not source_file.exists():
        current_snapshot = dataset.current()
        if not all(table in current_snapshot for table in SHOP_TABLES):
            raise LookupError(f"{dataset.root.path} does not hold all the typed tables")
        source_file.create_text(
            json.dumps({**requested_config, "version": current_snapshot.version})
        )
    stored_config = json.loads(source_file.read_text())
    version = stored_config.pop("version")
    if stored_config != requested_config:
        raise FileExistsError(f"{export_folder} holds another export: {stored_config}")
    snapshot = dataset.at(version)
    shop = snapshot.shop

    def write_if_missing(collection: Collection) -> None:
        if not (folder / collection.name).exists():
            documents = (
                collection.pages(shop, page_size)
                if page_size
                else collection.documents(shop)
            )
            write_json_lines(documents, f"{folder.path}/{collection.name}", **options)

    with temporary_tables(spark):
        run_in_parallel(
            spark,
            *(partial(write_if_missing, collection) for collection in COLLECTIONS),
        )
    return snapshot


def read_documents(spark: SparkSession, folder: str, **leading: str) -> DataFrame:
    """Read an exported collection as columns for its leading fields, plus the JSON text in ``doc``.

    ``leading`` gives a column name and type for each field, such as ``page="int"``. Values must be
    integers or digit strings. They are extracted with a regex to avoid parsing large documents.
    """
    pattern = r"\A\{" + ",".join([r'"\w+":"?(-?[0-9]+)"?'] * len(leading))
    columns = (
        F.regexp_extract("doc", pattern, group).cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(leading.items(), start=1)
    )
    return read_json_text(spark, folder).select(*columns, "doc")


def _summarize_collection(
    spark: SparkSession, export_folder: str, collection: Collection
) -> DataFrame:
    parsed = F.from_json(
        "doc", f"{collection.array} array<struct<>>", {"mode": "FAILFAST"}
    )
    sizes = read_json_text(spark, f"{export_folder}/{collection.name}").select(
        F.size(parsed[collection.array]).alias("entries"),
        F.octet_length("doc").cast("bigint").alias("bytes"),
    )
    return sizes.agg(
        F.lit(collection.name).alias("collection_name"),
        F.count("*").alias("document_count"),
        F.sum("entries").alias("entry_count"),
        F.count_if(F.col("entries") == 0).alias("empty_documents"),
        F.sum("bytes").alias("json_bytes"),
        F.max("bytes").alias("largest_bytes"),
    ).fillna(0)
