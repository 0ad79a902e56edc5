"""A single read interface to the typed tables for reports and exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import join_parent, sift
from retailflow.schema import CITIES, CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Table
from retailflow.workspace import materialize


class Shop:
    """A view of one version of the typed tables, each loaded lazily.

    The properties rename each ``id`` to its foreign key name (``customer_id``, ``product_id``,
    ``order_id``), so that join keys have the same name in every table. Primary keys are assumed to
    be unique; foreign keys may be null or orphaned.
    """

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from DataFrames keyed by table name."""
        return cls(lambda table: tables[table.name])

    def replace(self, **tables: DataFrame) -> Shop:
        """Return a copy with the given tables replaced by DataFrames of the same schema."""
        return Shop(
            lambda table: (
                tables[table.name] if table.name in tables else self.read(table)
            )
        )

    def with_only(self, lines: DataFrame) -> Shop:
        """Return a copy limited to ``lines``, prefiltering orders (unmatched ones may remain)."""
        lines = materialize(lines)
        orders = sift(self.orders, lines.select("order_id"), lines.count())
        return self.replace(
            order_lines=lines, orders=orders.withColumnRenamed("order_id", "id")
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table with its stored column names."""
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    @property
    def cities(self) -> DataFrame:
        return self.read(CITIES)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS).withColumnRenamed("id", "customer_id")

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS).withColumnRenamed("id", "product_id")

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS).withColumnRenamed("id", "order_id")

    @property
    def lines(self) -> DataFrame:
        return self.read(ORDER_LINES)

    @property
    def items(self) -> DataFrame:
        """Order lines inner-joined to their products."""
        return join_parent(self.lines, self.products, "product_id")

    @property
    def located_customers(self) -> DataFrame:
        """Customers inner-joined to their city and state on zip."""
        # Safe to broadcast: there are at most 100,000 zips.
        return self.customers.join(F.broadcast(self.cities), "zip")

    @property
    def customer_orders(self) -> DataFrame:
        """Orders inner-joined to their customers."""
        return join_parent(self.orders, self.customers, "customer_id")

    @property
    def located_orders(self) -> DataFrame:
        """Orders inner-joined to their customers and each customer's city and state."""
        return join_parent(self.orders, self.located_customers, "customer_id")

    @property
    def purchases(self) -> DataFrame:
        """Order lines inner-joined to their orders and customers."""
        return self.lines_of(self.customer_orders)

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """Inner-join the order lines to the given orders."""
        return join_parent(self.lines, orders, "order_id")
