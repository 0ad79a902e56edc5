"""Definitions of the four document collections.

Consumers rely on the exact JSON keys, whose naming differs between collections. Arrays are sorted
by ascending id and are ``[]`` when empty; null values are written explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.formatting import (
    format_zip,
    format_full_name,
    format_locality_line,
    format_street_line,
)
from retailflow.functions.json_text import json_object, record, append_json_array
from retailflow.functions.money import line_amount
from retailflow.operators.joins import left_join_children
from retailflow.operators.nesting import ChildSpec, NestingLevel, nest, nest_in_pages
from retailflow.shop import Shop


@dataclass(frozen=True)
class ArraySpec:
    """A JSON array of objects, each with an optional nested ``inner`` array as its last field."""

    name: str
    objects: ChildSpec
    inner: ArraySpec | None = None
    sums: Mapping[str, Column] = field(default_factory=dict)
    """Aggregate columns on each object, summed over its children."""

    def whole(self) -> ChildSpec:
        """Return a spec with one row per object, with all its descendants nested inside."""
        objects, inner = self.objects, self.inner
        if inner is None:
            return objects
        children = inner.whole()
        df = nest(objects.rows, inner.name, children, **self.sums)
        json_text = append_json_array(objects.text, inner.name)
        return replace(
            objects, rows=df, text=json_text, descendants=children.object_count
        )

    def leaves(self) -> ChildSpec:
        """Return a spec with one row per leaf object (one without children), at any depth."""
        objects, inner = self.objects, self.inner
        if inner is None:
            return objects
        df = objects.rows
        join_key = objects.order_by
        inner_leaves = inner.leaves()
        if self.sums:
            sum_exprs = (
                F.sum(column).alias(name) for name, column in self.sums.items()
            )
            df = df.join(
                inner.objects.rows.groupBy(join_key).agg(*sum_exprs), join_key, "left"
            )
        level = NestingLevel(
            join_key,
            objects.text,
            lambda parent_json, elements: append_json_array(
                parent_json, inner.name, elements
            ),
        )
        df = left_join_children(df, inner_leaves.rows, join_key)
        return replace(
            inner_leaves, rows=df, key=objects.key, within=(level, *inner_leaves.within)
        )


@dataclass(frozen=True)
class DocumentSpec:
    """The top level of a collection: one document per root row, with an array as its last field."""

    roots: DataFrame
    head: Mapping[str, Column | str]
    """The fields that precede the array; the first is the document id."""
    entries: ArraySpec


@dataclass(frozen=True)
class Collection:
    """A document collection: its folder name, key column, top-level array and schema."""

    name: str
    key: str
    array: str
    schema: str
    outline: Callable[[Shop], DocumentSpec]

    def documents(self, shop: Shop) -> DataFrame:
        """Return one row per document, with its key and its JSON text in ``doc``."""
        spec = self.outline(shop)
        return self._render(
            nest(spec.roots, self.array, spec.entries.whole()), spec.head
        )

    def pages(self, shop: Shop, page_size: int) -> DataFrame:
        """Paginate the documents, with at most ``page_size`` leaf objects per page.

        Every page repeats the other fields of its document, and of any customer or order continued
        from the previous page. It also includes ``page`` and ``page_count``.
        """
        spec = self.outline(shop)
        pages = nest_in_pages(spec.roots, self.array, spec.entries.leaves(), page_size)
        return self._render(pages, spec.head, "page", "page_count")

    def nested(self, shop: Shop) -> DataFrame:
        """Return the documents parsed into rows of structs and arrays."""
        parsed = F.from_json("doc", self.schema).alias("doc")
        return self.documents(shop).select(parsed).select("doc.*")

    def _render(
        self, df: DataFrame, root_fields: Mapping[str, Column | str], *page_columns: str
    ) -> DataFrame:
        id_field, *other_fields = root_fields.items()
        fields = dict([id_field, *zip(page_columns, page_columns), *other_fields])
        document = append_json_array(json_object(**fields), self.array)
        return df.select(id_field[1], *page_columns, document).toDF(
            self.key, *page_columns, "doc"
        )


def _build_orders_with_items(
    shop: Shop, order_json: Column, item_json: Column, **sums: Column
) -> ArraySpec:
    orders = ChildSpec(shop.orders, "customer_id", "order_id", order_json, shop.orders)
    items = ChildSpec(shop.items, "order_id", "product_id", item_json, shop.lines)
    return ArraySpec("orders", orders, ArraySpec("items", items), sums)


def _build_product_children(
    shop: Shop, get_sales: Callable[[Shop], DataFrame], order_by: str, json_text: Column
) -> ChildSpec:
    def get_sales_for_lines(lines: DataFrame) -> DataFrame:
        return get_sales(shop.with_only(lines))

    return ChildSpec(
        get_sales(shop),
        "product_id",
        order_by,
        json_text,
        shop.lines,
        rows_of=get_sales_for_lines,
    )


def _build_product_spec(shop: Shop) -> DocumentSpec:
    """Build the product spec: one entry per line whose order has a customer; buyers can repeat."""
    buyer_json = json_object(CustomerID="customer_id", CustomerName=format_full_name())
    enriched_shop = shop.replace(
        customers=shop.customers.withColumn("entry", buyer_json)
    )
    buyers = _build_product_children(
        enriched_shop, lambda subset: subset.purchases, "customer_id", F.col("entry")
    )
    return DocumentSpec(
        shop.products,
        {
            "ProductID": "product_id",
            "currentPrice": "currentPrice",
            "productName": "name",
        },
        ArraySpec("customers", buyers),
    )


def _build_customer_spec(shop: Shop) -> DocumentSpec:
    """Build the spec for customers with a known zip: address lines, orders, totals and items."""
    item_json = json_object(
        ProductID="product_id", Quantity="quantity", ProductName="name"
    )
    order_json = json_object(
        order_id="order_id",
        order_total="order_total",
        order_date="datePlaced",
        shipping_date="dateShipped",
    )
    return DocumentSpec(
        shop.located_customers,
        {
            "customer_id": "customer_id",
            "customer_name": format_full_name(),
            "printed_address_1": format_street_line(),
            "printed_address_2": format_locality_line(),
            "email": "email",
            "birthdate": "birthdate",
        },
        _build_orders_with_items(
            shop, order_json, item_json, order_total=line_amount()
        ),
    )


def _build_region_spec(shop: Shop) -> DocumentSpec:
    """Build the region spec: one document per zip, with nested customers, orders and items."""
    item_json = json_object(
        product_id="product_id", product_name="name", quantity="quantity"
    )
    order_json = json_object(
        order_id="order_id", datePlaced="datePlaced", dateShipped="dateShipped"
    )
    customer_json = json_object(
        customer_id="customer_id",
        customer_name=format_full_name(),
        email="email",
        printed_address_1=format_street_line(),
    )
    customers = ChildSpec(
        shop.customers, "zip", "customer_id", customer_json, shop.customers
    )
    return DocumentSpec(
        shop.cities,
        {"zip": format_zip(), "city": "city", "state": "state"},
        ArraySpec(
            "customers",
            customers,
            _build_orders_with_items(shop, order_json, item_json),
        ),
    )


def _build_product_order_spec(shop: Shop) -> DocumentSpec:
    """Build the spec for each product's orders with a known zip, each embedding its customer."""
    customer = record(
        customer_id="customer_id",
        customer_name=format_full_name(),
        email="email",
        city="city",
        state="state",
    )
    order_json = json_object(
        order_id="order_id",
        datePlaced="datePlaced",
        dateShipped="dateShipped",
        quantity="quantity",
        customer=customer,
    )
    orders = _build_product_children(
        shop,
        lambda subset: subset.lines_of(subset.located_orders),
        "order_id",
        order_json,
    )
    return DocumentSpec(
        shop.products,
        {
            "product_id": "product_id",
            "product_name": "name",
            "current_price": "currentPrice",
            "available_quantity": "availableQuantity",
        },
        ArraySpec("orders", orders),
    )


PRODUCT_DOCUMENTS = Collection(
    name="prod",
    key="product_id",
    array="customers",
    schema="""
        ProductID bigint, currentPrice decimal(6,2), productName string,
        customers array<struct<CustomerID: bigint, CustomerName: string>>
    """,
    outline=_build_product_spec,
)
CUSTOMER_DOCUMENTS = Collection(
    name="cust",
    key="customer_id",
    array="orders",
    schema="""
        customer_id bigint, customer_name string, printed_address_1 string,
        printed_address_2 string, email string, birthdate date,
        orders array<struct<
            order_id: bigint, order_total: decimal(38,2), order_date: date, shipping_date: date,
            items: array<struct<ProductID: bigint, Quantity: int, ProductName: string>>>>
    """,
    outline=_build_customer_spec,
)
REGION_DOCUMENTS = Collection(
    name="custom1",
    key="zip",
    array="customers",
    schema="""
        zip string, city string, state string,
        customers array<struct<
            customer_id: bigint, customer_name: string, email: string, printed_address_1: string,
            orders: array<struct<
                order_id: bigint, datePlaced: date, dateShipped: date,
                items: array<struct<product_id: bigint, product_name: string, quantity: int>>>>>>
    """,
    outline=_build_region_spec,
)
PRODUCT_ORDER_DOCUMENTS = Collection(
    name="custom2",
    key="product_id",
    array="orders",
    schema="""
        product_id bigint, product_name string, current_price decimal(6,2), available_quantity int,
        orders array<struct<
            order_id: bigint, datePlaced: date, dateShipped: date, quantity: int,
            customer: struct<
                customer_id: bigint, customer_name: string, email: string,
                city: string, state: string>>>
    """,
    outline=_build_product_order_spec,
)
COLLECTIONS = (
    PRODUCT_DOCUMENTS,
    CUSTOMER_DOCUMENTS,
    REGION_DOCUMENTS,
    PRODUCT_ORDER_DOCUMENTS,
)
