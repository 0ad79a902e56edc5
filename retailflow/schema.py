"""Schemas for the extracts, typed tables and change feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark types, and primary key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def extended(self, **columns: str) -> Table:
        """Return a copy with additional columns, which read as null in rows stored without them."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast this table's columns by name, using null for any missing from ``df``."""
        input_cols = {name.lower() for name in df.columns}
        sources = (
            f"`{name}`" if name.lower() in input_cols else "NULL"
            for name in self.columns
        )
        return df.selectExpr(
            *(
                f"CAST({source} AS {data_type}) AS `{name}`"
                for source, (name, data_type) in zip(
                    sources, self.columns.items(), strict=True
                )
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).limit(0))


CITIES = Table(
    "cities", {"zip": "decimal(5,0)", "city": "string", "state": "string"}, ("zip",)
)
CUSTOMERS = Table(
    "customers",
    {
        "id": "bigint",
        "firstName": "string",
        "lastName": "string",
        "email": "string",
        "address1": "string",
        "address2": "string",
        "phone": "string",
        "birthdate": "date",
        "zip": "decimal(5,0)",
    },
    ("id",),
)
PRODUCTS = Table(
    "products",
    {
        "id": "bigint",
        "name": "string",
        "currentPrice": "decimal(6,2)",
        "availableQuantity": "int",
    },
    ("id",),
)
ORDERS = Table(
    "orders",
    {
        "id": "bigint",
        "datePlaced": "date",
        "dateShipped": "date",
        "customer_id": "bigint",
    },
    ("id",),
)
ORDER_LINES = Table(
    "order_lines",
    {"order_id": "bigint", "product_id": "bigint", "quantity": "int"},
    ("order_id", "product_id"),
)
PRICE_HISTORY = Table(
    "price_history",
    {
        "id": "bigint",
        "oldPrice": "decimal(6,2)",
        "newPrice": "decimal(6,2)",
        "ts": "timestamp_ntz",
        "product_id": "bigint",
        "seq": "bigint",
    },
    ("id",),
)
SHOP_TABLES = (CITIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)
TYPED_TABLES = (*SHOP_TABLES, PRICE_HISTORY)

# All foreign keys between the typed tables, as (child table, column, parent table).
FOREIGN_KEYS = (
    (CUSTOMERS, "zip", CITIES),
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDER_LINES, "order_id", ORDERS),
    (ORDER_LINES, "product_id", PRODUCTS),
    (PRICE_HISTORY, "product_id", PRODUCTS),
)

# In both feeds, ``seq`` defines the event order and rows with the same ``seq`` are duplicates.
LINE_CHANGES = Table(
    "line_changes",
    {
        "seq": "bigint",
        "op": "string",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "ts": "timestamp_ntz",
    },
    ("seq",),
)
PRODUCT_UPDATES = Table(
    "product_updates",
    {
        "seq": "bigint",
        "product_id": "bigint",
        "name": "string",
        "price": "decimal(6,2)",
        "stock": "int",
        "ts": "timestamp_ntz",
    },
    ("seq",),
)

# A delivery of CSV files, stored as one row per line.
CSV_LINES = Table(
    "csv_lines",
    {
        "file_name": "string",
        "kind": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    ("file_name", "line_no"),
)


class Domain(Enum):
    """The logical type of an extract field. Each value is the error code for invalid input."""

    TEXT = "too_long"
    ID = "bad_id"
    ZIP = "bad_zip"
    COUNT = "bad_count"
    PRICE = "bad_price"
    DATE = "bad_date"


@dataclass(frozen=True)
class Field:
    """A mapping from an extract's string field to its typed target column."""

    name: str
    target: str
    domain: Domain = Domain.TEXT
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True, eq=False)
class Extract:
    """A CSV extract definition: kind, target table and fields in file order."""

    kind: str
    target: Table
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def staged(self) -> Table:
        """The staging table for this extract, with all columns as strings."""
        return Table(f"raw_{self.kind}", dict.fromkeys(self.names, "string"))

    @property
    def quarantine(self) -> Table:
        """The quarantine table, which stores rejected rows unchanged with the rejection reason."""
        return Table(
            f"quarantine_{self.kind}", {**self.staged.columns, "outcome": "string"}
        )


CUSTOMER_EXTRACT = Extract(
    "customers",
    CUSTOMERS,
    (
        Field("id", "id", Domain.ID, required=True),
        Field("fn", "firstName", max_length=32),
        Field("ln", "lastName", max_length=30),
        Field("ct", "city", max_length=32),
        Field("st", "state", max_length=4),
        Field("zp", "zip", Domain.ZIP),
        Field("s1", "address1", max_length=100),
        Field("s2", "address2", max_length=50),
        Field("em", "email", max_length=128),
        Field("bd", "birthdate", Domain.DATE),
    ),
)
PRODUCT_EXTRACT = Extract(
    "products",
    PRODUCTS,
    (
        Field("id", "id", Domain.ID, required=True),
        Field("name", "name", max_length=128),
        Field("price", "currentPrice", Domain.PRICE),
        Field("qoh", "availableQuantity", Domain.COUNT),
    ),
)
ORDER_EXTRACT = Extract(
    "orders",
    ORDERS,
    (
        Field("oid", "id", Domain.ID, required=True),
        Field("cid", "customer_id", Domain.ID),
        Field("ordered", "datePlaced", Domain.DATE),
        Field("shipped", "dateShipped", Domain.DATE),
    ),
)
# One row per unit sold.
UNIT_EXTRACT = Extract(
    "orderlines",
    ORDER_LINES,
    (
        Field("oid", "order_id", Domain.ID, required=True),
        Field("pid", "product_id", Domain.ID, required=True),
    ),
)
EXTRACTS = (CUSTOMER_EXTRACT, PRODUCT_EXTRACT, ORDER_EXTRACT, UNIT_EXTRACT)
EXTRACTS_WITH_IDS = (CUSTOMER_EXTRACT, PRODUCT_EXTRACT, ORDER_EXTRACT)

# Staged DataFrames, keyed by extract.
Delivery = Mapping[Extract, DataFrame]
