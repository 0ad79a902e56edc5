"""A full refresh that publishes the valid rows of a delivery and quarantines the rest.

Each staged row is assigned the first matching outcome:

``incomplete``    a unit has no order id or product id
``bad_value``     a field violates its type or length constraint
``repeated_key``  another row with valid values has the same id; all of them are rejected
``zip_conflict``  the remaining customers map this zip to more than one (city, state) pair
``orphan``        a foreign key does not match the source id of any loaded row
``loaded``        all other rows

When a row with a coerced value conflicts with an originally valid row, only the former is rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.cleaning import breaks_domain, clean_field, clean_text
from retailflow.functions.coercion import coerce_field
from retailflow.functions.csv_fields import PLAIN_CSV, CsvDialect
from retailflow.functions.formatting import row_text
from retailflow.operators.identifiers import assign_ids
from retailflow.operators.integrity import any_null, flag_ids
from retailflow.operators.joins import MAX_BROADCAST_ROWS, having_keys, lookup_join
from retailflow.plans.loading import tables
from retailflow.plans.quality.constraints import (
    describe_invalid_value,
    check_each_extract,
)
from retailflow.schema import (
    CITIES,
    CUSTOMER_EXTRACT,
    EXTRACTS,
    EXTRACTS_WITH_IDS,
    ORDER_EXTRACT,
    PRICE_HISTORY,
    PRODUCT_EXTRACT,
    UNIT_EXTRACT,
    Delivery,
    Extract,
    Table,
)
from retailflow.session import run_in_parallel, get_parallelism
from retailflow.sources.csv_extracts import read_extract_lines, stage_extract
from retailflow.sources.dataset import Dataset, Draft, Snapshot
from retailflow.workspace import materialize, temporary_tables

COERCED_VALUES = Table(
    "coerced_values",
    dict.fromkeys(
        ("source_table", "column_name", "bad_value", "problem", "coerced_to"), "string"
    ),
)

# One task can cheaply aggregate this many units or ids, even if all of them are distinct.
UNITS_PER_TASK = 500_000

_IS_VALID = "outcome IS NULL"


def rebuild_from_folder(
    spark: SparkSession,
    extract_folder: str,
    root: str,
    dialect: CsvDialect = PLAIN_CSV,
    *,
    coerce: bool = False,
    multiline: bool = True,
) -> Snapshot:
    """Refresh the dataset at ``root`` from a folder of CSV files; see ``write_with_quarantine``."""
    draft = Dataset(spark, root).draft(from_scratch=True)
    with temporary_tables(spark):
        lines = read_extract_lines(spark, extract_folder, dialect, multiline=multiline)
        delivery = {
            extract: stage_extract(lines, extract, dialect) for extract in EXTRACTS
        }
        write_with_quarantine(draft, delivery, coerce=coerce)
    return draft.publish()


def write_with_quarantine(
    draft: Draft, delivery: Delivery, *, coerce: bool = False
) -> None:
    """Write the six typed tables from valid rows, and write rejected rows to quarantine tables.

    With ``coerce``, invalid values are coerced to their types and logged in ``COERCED_VALUES``,
    so no row is rejected as ``bad_value``. Primary and foreign keys are enforced either way.
    """
    spark = draft.spark

    def validate_extract(extract: Extract) -> DataFrame:
        rows = _validate_keys(materialize(_validate_values(staged[extract], extract)))
        rows = _validate_zips(rows) if extract is CUSTOMER_EXTRACT else rows
        # Orders are materialized later, after their customer references are validated.
        return rows if extract is ORDER_EXTRACT else materialize(rows)

    with temporary_tables(spark):
        staged = {
            extract: tables.with_original(raw, extract)
            for extract, raw in delivery.items()
        }
        if coerce:
            staged = _coerce_extracts(draft, staged)
        else:
            staged = {
                extract: rows.withColumn("coerced", F.lit(False))
                for extract, rows in staged.items()
            }
        customers, products, orders, _ = run_in_parallel(
            spark,
            *(partial(validate_extract, extract) for extract in EXTRACTS_WITH_IDS),
            lambda: draft.replace(PRICE_HISTORY, PRICE_HISTORY.empty(spark)),
        )
        orders = materialize(
            _validate_customer_references(orders, _get_valid_ids(customers))
        )
        run_in_parallel(
            spark,
            *_build_unit_write_actions(
                draft,
                staged[UNIT_EXTRACT],
                _get_valid_ids(orders),
                _get_valid_ids(products),
            ),
            *_build_write_actions(draft, ORDER_EXTRACT, orders),
            *_build_write_actions(draft, CUSTOMER_EXTRACT, customers),
            *_build_write_actions(draft, PRODUCT_EXTRACT, products),
            lambda: draft.replace(
                CITIES, tables.get_distinct_cities(customers.filter(_IS_VALID))
            ),
        )


def count_outcomes(snapshot: Snapshot) -> DataFrame:
    """Count staged rows by extract and outcome, using the stored tables."""

    def get_outcomes(quarantine: DataFrame, extract: Extract) -> DataFrame:
        weight = F.col("quantity") if extract is UNIT_EXTRACT else F.lit(1)
        loaded = snapshot.read(extract.target).select(F.lit("loaded"), weight)
        return quarantine.select("outcome", F.lit(1).alias("weight")).union(loaded)

    quarantines = {extract: snapshot.read(extract.quarantine) for extract in EXTRACTS}
    grouped = check_each_extract(quarantines, get_outcomes).groupBy(
        "source_table", "outcome"
    )
    return grouped.agg(F.sum("weight").alias("row_count"))


def count_coercions(snapshot: Snapshot) -> DataFrame:
    """Count loaded rows, quarantined rows and coerced values for each extract."""
    coercions = snapshot.read(COERCED_VALUES).select(
        "source_table", F.lit("coerced"), F.lit(1)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    outcome = F.col("outcome")
    return (
        count_outcomes(snapshot)
        .union(coercions)
        .groupBy("source_table")
        .agg(
            count_rows_where(outcome == "loaded").alias("loaded_rows"),
            count_rows_where(~outcome.isin("loaded", "coerced")).alias(
                "quarantined_rows"
            ),
            count_rows_where(outcome == "coerced").alias("coerced_values"),
        )
    )


def _coerce_extracts(draft: Draft, staged: Delivery) -> Delivery:
    """Return the extracts with invalid values coerced, logging changes in ``COERCED_VALUES``."""

    def coerce_extract(extract: Extract) -> DataFrame:
        coerced_columns = {field.name: coerce_field(field) for field in extract.fields}
        cleaned = tables.clean_fields(staged[extract], extract)
        return materialize(
            cleaned.withColumns(
                {**coerced_columns, "coerced": _has_invalid_value(extract)}
            )
        )

    def get_coerced_values(rows: DataFrame, extract: Extract) -> DataFrame:
        value_structs = (
            describe_invalid_value(
                field, bad_value=f"original.{field.name}", coerced_to=field.name
            )
            for field in extract.fields
        )
        exploded = rows.select(F.inline(F.array(*value_structs)))
        exploded = exploded.withColumn("bad_value", clean_text(F.col("bad_value")))
        return exploded.filter("NOT bad_value <=> coerced_to")

    coerced = run_in_parallel(
        draft.spark, *(partial(coerce_extract, extract) for extract in staged)
    )
    staged = dict(zip(staged, coerced, strict=True))
    draft.replace(COERCED_VALUES, check_each_extract(staged, get_coerced_values))
    return staged


def _has_invalid_value(extract: Extract) -> Column:
    return reduce(or_, map(breaks_domain, extract.fields))


def _validate_values(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return typed rows with their ``original`` and an ``outcome`` that is null for valid rows."""
    outcome = F.when(_has_invalid_value(extract), "bad_value").alias("outcome")
    cleaned = tables.clean_fields(staged, extract)
    return tables.parse_fields(
        cleaned, extract, "original", "coerced", outcome, tables.lacks_id(extract)
    )


def _validate_keys(rows: DataFrame) -> DataFrame:
    candidate_ids = rows.filter(_IS_VALID).select("id", "coerced").dropna(subset=["id"])
    duplicate_ids = materialize(
        _repartition_by_row_count(candidate_ids, rows.count(), "id")
        .groupBy("id")
        .agg(
            F.count("id").alias("claims"), F.count_if(~F.col("coerced")).alias("found")
        )
        .filter("claims > 1")
        .drop("claims")
    )
    # Choose the join by row count to avoid shuffling and sorting full rows for a few duplicate ids.
    join_strategy = (
        "merge" if duplicate_ids.count() > MAX_BROADCAST_ROWS else "broadcast"
    )
    flagged = lookup_join(rows, duplicate_ids.hint(join_strategy), "id", "left")
    return _mark_rejected(
        flagged, "if(coerced, found IS NOT NULL, found > 1)", "repeated_key"
    )


def _validate_zips(customers: DataFrame) -> DataFrame:
    city_state = F.struct("city", "state")
    unique_city_state = F.when(
        F.min(city_state) == F.max(city_state), F.min(city_state)
    )
    zip_lookup = (
        customers.filter(_IS_VALID)
        .groupBy("zip", "coerced")
        .agg(unique_city_state.alias("agreed"))
        .groupBy("zip")
        .agg(F.min_by("agreed", "coerced").alias("found"))
    )
    # Safe to broadcast: there are at most 100,000 zips.
    flagged = customers.join(F.broadcast(zip_lookup), "zip", "left")
    return _mark_rejected(
        flagged, "zip IS NOT NULL AND NOT found <=> struct(city, state)", "zip_conflict"
    )


def _validate_customer_references(
    orders: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    flagged = _flag_foreign_key(
        orders, orders.count(), "customer_id", customer_ids, "found"
    )
    return _mark_rejected(flagged, "customer_id IS NOT NULL AND NOT found", "orphan")


def _mark_rejected(flagged: DataFrame, condition: str, outcome: str) -> DataFrame:
    first_outcome = F.coalesce("outcome", F.when(F.expr(condition), outcome))
    return flagged.withColumn("outcome", first_outcome).drop("found")


def _get_valid_ids(validated: DataFrame) -> DataFrame:
    return validated.filter(_IS_VALID).select("id").dropna()


def _repartition_by_row_count(rows: DataFrame, at_most: int, *key: str) -> DataFrame:
    """Repartition by ``key``, sized for up to ``at_most`` rows to bound the keys per task.

    Spark sizes splits and shuffle partitions by compressed bytes, so one can hold millions of keys.
    """
    num_partitions = max(
        get_parallelism(rows.sparkSession), at_most // UNITS_PER_TASK + 1
    )
    return rows.repartition(num_partitions, *key)


def _flag_foreign_key(
    rows: DataFrame, at_most: int, key_column: str, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``key_column`` matches one of ``ids``.

    ``at_most`` is an upper bound on the row count. A hash join streams the rows without sorting or
    buffering them. If ``ids`` is too large to broadcast and there are many rows per id on average,
    the join key is salted to spread hot keys, such as best-selling products, across tasks.
    """
    id_count = ids.count()
    if id_count <= MAX_BROADCAST_ROWS:
        return flag_ids(rows, key_column, ids, flag_column)
    num_salts = min(
        max(at_most // (2 * id_count), 1), get_parallelism(rows.sparkSession)
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    salted_ids = (
        ids.toDF(key_column)
        .withColumn(flag_column, F.lit(True))
        .withColumn("_copy", salts)
    )
    salted_rows = rows.withColumn(
        "_copy", F.pmod(F.xxhash64(*rows.columns), F.lit(num_salts)).cast("int")
    )
    join_key = [key_column, "_copy"]
    salted_rows, salted_ids = (
        _repartition_by_row_count(df, max(at_most, id_count), *join_key)
        for df in (salted_rows, salted_ids)
    )
    flagged = salted_rows.join(salted_ids.hint("shuffle_hash"), join_key, "left")
    return flagged.drop("_copy").fillna({flag_column: False})


def _build_write_actions(
    draft: Draft, extract: Extract, validated: DataFrame
) -> list[Callable[[], None]]:
    def write_valid() -> None:
        # Assign ids to rejected rows too, so generated ids do not depend on other rows' outcomes.
        # For the same reason, rows whose id was coerced to null sort last.
        source_id, *details = (
            clean_text(F.col(f"original.{name}")) for name in extract.names
        )
        order_by = [source_id.isNotNull(), row_text(details), F.xxhash64("original")]
        with_ids = assign_ids(validated, "id", order_by, missing=F.col("is_generated"))
        draft.replace(extract.target, with_ids.filter(_IS_VALID))

    def write_rejected() -> None:
        rejected = validated.filter("outcome IS NOT NULL").select(
            "original.*", "outcome"
        )
        draft.replace(extract.quarantine, rejected)

    return [write_valid, write_rejected]


def _build_unit_write_actions(
    draft: Draft, staged: DataFrame, order_ids: DataFrame, product_ids: DataFrame
) -> list[Callable[[], None]]:
    """Return the actions that write valid order lines and quarantine rejected units.

    Units are by far the largest extract, so foreign keys are checked after aggregating into lines.
    """
    key = list(UNIT_EXTRACT.target.key)
    is_incomplete = reduce(
        or_, (clean_field(field).isNull() for field in UNIT_EXTRACT.fields)
    )
    typed = tables.to_typed_rows(
        staged.withColumn("incomplete", is_incomplete), UNIT_EXTRACT
    )
    units = materialize(typed.select(*key, "original", "incomplete"))

    unit_count = units.count()
    lines = tables.aggregate_order_lines(
        _repartition_by_row_count(units.select(key), unit_count, *key)
    )
    lines = _flag_foreign_key(lines, unit_count, "order_id", order_ids, "has_order")
    lines = materialize(
        _flag_foreign_key(lines, unit_count, "product_id", product_ids, "has_product")
    )
    has_parents = F.col("has_order") & F.col("has_product")

    def write_valid() -> None:
        draft.replace(UNIT_EXTRACT.target, lines.filter(has_parents))

    def write_rejected() -> None:
        outcome = (
            F.when(F.col("incomplete"), "incomplete")
            .when(any_null(key), "bad_value")
            .otherwise("orphan")
        )
        orphan_keys = lines.filter(~has_parents).select(key)
        rejected = units.filter(any_null(key)).union(
            having_keys(units, orphan_keys, orphan_keys.count())
        )
        quarantined = rejected.select("original.*", outcome.alias("outcome"))
        draft.replace(UNIT_EXTRACT.quarantine, quarantined)

    return [write_valid, write_rejected]
