"""A directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.schema import EXTRACTS, TYPED_TABLES, Delivery, Extract, Table
from retailflow.shop import Shop
from retailflow.sources.dataset import Dataset
from retailflow.workspace import new_temp_path

_TYPED_TABLE_NAMES = {table.name for table in TYPED_TABLES}


class Inputs:
    """Staged extracts (``raw_*``), typed tables (``shop_*``) and change feeds in one directory.

    Each table is read on demand with its declared schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.shop = Shop(self.read)

    def path(self, table: Table) -> str:
        prefix = "shop_" if table.name in _TYPED_TABLE_NAMES else ""
        return f"{self.folder}/{prefix}{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def raw(self, extract: Extract) -> DataFrame:
        return self.read(extract.staged)

    def delivery(self, *extracts: Extract) -> Delivery:
        """Return the staged rows of the given extracts, or of all four by default."""
        return {extract: self.raw(extract) for extract in extracts or EXTRACTS}

    def dataset(self, root: str | None, *tables: Table) -> Dataset:
        """Open the dataset at ``root``, seeding any missing ``tables`` from the input directory.

        Without a root, the dataset is created in a new directory under ``spark.checkpoint.dir``.
        """
        dataset = Dataset(self.spark, root or new_temp_path(self.spark, "dataset"))
        draft = dataset.draft()
        for table in tables:
            if table not in draft:
                draft.link(table, self.path(table))
        draft.publish()
        return dataset
