"""Customer record matching. Ignores case and surrounding spaces, but is accent-sensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.formatting import comparable
from retailflow.operators.components import connected_components
from retailflow.operators.joins import lookup_join, tiled_join
from retailflow.operators.spelling import find_pairs_within_one_edit
from retailflow.shop import Shop
from retailflow.workspace import materialize


def find_near_duplicates(shop: Shop) -> DataFrame:
    """Return all pairs of customers in the same zip whose names are at most one edit apart.

    Names are compared once per zip, regardless of how many customers share them.
    """
    full_name = F.concat(comparable("firstName"), F.lit(" "), comparable("lastName"))
    customers = shop.customers.dropna(subset=["zip", "firstName", "lastName"]).select(
        "zip", full_name.alias("name"), "customer_id", "birthdate"
    )
    name_counts = materialize(customers.groupBy("zip", "name").count())
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "zip", "name", "name AS other"
    )
    name_pairs = exact_matches.unionByName(
        find_pairs_within_one_edit(name_counts, ["zip"], "name")
    )

    left = materialize(lookup_join(customers, name_pairs, ["zip", "name"]))
    right = customers.toDF("zip", "other", "other_id", "other_birthdate")
    same_birthdate = F.coalesce(
        F.col("birthdate") == F.col("other_birthdate"), F.lit(False)
    )
    return (
        tiled_join(left, right, ["zip", "other"])
        .filter("name <> other OR customer_id < other_id")
        .select(
            F.least("customer_id", "other_id").alias("customer_a"),
            F.greatest("customer_id", "other_id").alias("customer_b"),
            (F.col("name") != F.col("other")).cast("int").alias("edits"),
            same_birthdate.alias("same_birthdate"),
        )
    )


def resolve_identity_groups(shop: Shop) -> DataFrame:
    """Group customers that are transitively linked by email, or by name and birthdate.

    Returns one row per customer. ``group_id`` is the smallest customer id in the group.
    """
    components = materialize(connected_components(_build_edges(shop.customers)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return shop.customers.join(members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the smallest id with the same match key, avoiding all-pairs edges."""
    email, first_name, last_name = map(comparable, ("email", "firstName", "lastName"))
    has_name_and_birthdate = (
        (first_name != "") & (last_name != "") & F.col("birthdate").isNotNull()
    )
    match_keys = F.array(
        F.when(email != "", F.array(email)),
        F.when(
            has_name_and_birthdate,
            F.array(first_name, last_name, F.col("birthdate").cast("string")),
        ),
    )
    customer_keys = (
        customers.select("customer_id", F.explode(match_keys))
        .toDF("a", "trait")
        .dropna()
    )
    key_stats = customer_keys.groupBy("trait").agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    return lookup_join(customer_keys, key_stats.filter("holders > 1"), "trait")
