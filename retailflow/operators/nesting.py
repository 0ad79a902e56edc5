"""Ordered concatenation of serialized child rows into a column on their parent."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_join
from retailflow.operators.ordered import with_window_measures, row_number
from retailflow.workspace import materialize

# A parent with more children than this is a hot key, and they are sorted and concatenated in runs
# of this size. At about 200 bytes per child, one run is a small task.
RUN_ROWS = 65_536
# Approximate number of objects each task sorts and concatenates, chosen to fit in memory.
OBJECTS_PER_TASK = 200_000
# Spark limits a row to 2 GB; this leaves room for the parent's own columns.
MAX_VALUE_BYTES = 2_000_000_000


@dataclass(frozen=True)
class NestingLevel:
    """A level between parent and children. Each row has an integer ``id`` and a ``head`` text."""

    id: str
    head: Column
    enclose: Callable[[Column, Column], Column]
    """Builds a row's full text from its header and the concatenated text of its children."""


@dataclass(frozen=True)
class ChildSpec:
    """Specification of the child rows to nest under the parent identified by ``key``.

    Children are sorted in ascending order of the integer id ``order_by`` and serialized with
    ``text``, which must not be null.
    """

    rows: DataFrame
    key: str
    order_by: str
    text: Column
    census: DataFrame | None = None
    """A cheap-to-count table for size estimates, with ``key`` and at least one row per child."""
    separator: str = ","
    distinct: bool = False
    """Whether to deduplicate the children."""
    within: Sequence[NestingLevel] = ()
    """For pagination: the levels that group the children, outermost first. Their columns are part
    of ``rows``, where an entry without children is a row whose lower-level ids are null."""
    rows_of: Callable[[DataFrame], DataFrame] | None = None
    """Builds the children for a subset of ``census``, when cheaper than filtering ``rows``."""
    descendants: int = 0
    """The number of objects already nested in the children's text."""

    @cached_property
    def object_count(self) -> int:
        """The ``census`` row count, if available, plus the number of descendants."""
        return self.descendants + (0 if self.census is None else self.census.count())


def nest(
    parents: DataFrame, name: str, children: ChildSpec, **sums: Column
) -> DataFrame:
    """Add column ``name`` with each parent's concatenated child text, or null without children.

    ``sums`` are additional expressions to sum over the children in the same pass.

    Children of non-skewed parents are shuffled once. If ``census`` is set, it is counted eagerly to
    detect hot keys. Their children are sorted and concatenated in parallel runs, so the task that
    produces the parent row only concatenates those runs. A parent whose text exceeds the row size
    limit raises an error that names its key; for hot keys, this is checked before concatenation.
    Use ``nest_in_pages`` for such parents.
    """
    key, separator = children.key, children.separator

    def attach_text(
        parent_df: DataFrame, fragments: DataFrame, how: str, distinct: bool
    ) -> DataFrame:
        concatenated = _concat_texts(fragments, [key], separator, sums, distinct)
        return parent_df.join(concatenated.withColumnRenamed("_text", name), key, how)

    def nest_non_skewed(parent_df: DataFrame, rows: DataFrame) -> DataFrame:
        # Serialize after the shuffle, because the columns are smaller than the resulting text.
        # Map-side deduplication is only worthwhile when no ``census`` bounds the duplicate count.
        if not children.distinct or children.census is not None:
            rows = _repartition_by_parent(rows, key, children.object_count)
        elements = _build_elements(replace(children, rows=rows), **sums)
        return attach_text(parent_df, elements, "left", children.distinct)

    hot_keys = _find_hot_keys(children)
    if hot_keys is None:
        return nest_non_skewed(parents, children.rows)
    skewed = _stored(
        _build_elements(_filter_children_by_parents(children, hot_keys), **sums),
        children.distinct,
    )
    sizes = skewed.groupBy(key).agg(_concatenated_bytes(separator).alias("bytes"))
    if (
        oversized := sizes.filter(F.col("bytes") > MAX_VALUE_BYTES)
        .select(_size_error_message(key))
        .first()
    ):
        raise ValueError(oversized[0])
    runs = _concat_texts(
        _paged(skewed, key, ["_place"], RUN_ROWS), [key, "page"], separator, sums
    )
    non_skewed = (
        rows.join(hot_keys, key, "left_anti") for rows in (parents, children.rows)
    )
    return nest_non_skewed(*non_skewed).unionByName(
        attach_text(
            parents,
            runs.withColumnRenamed("page", "_place").repartition(key),
            "inner",
            False,
        )
    )


def nest_in_pages(
    parents: DataFrame, name: str, children: ChildSpec, page_size: int
) -> DataFrame:
    """Like ``nest``, but return one row per ``page`` of children to keep row size bounded.

    Pages are numbered from 1 to ``page_count``, and only the last may be partial. A parent without
    children has one page. An intermediate row is repeated on every page that contains its children.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    key = children.key
    levels = children.within
    separator = children.separator
    ids = [level.id for level in levels]
    headers = {f"_head{depth}": level.head for depth, level in enumerate(levels)}
    elements = _build_elements(
        children, **{id_col: F.col(id_col) for id_col in ids}, **headers
    )
    elements = _stored(elements, children.distinct)

    def concat_level(fragments: DataFrame, depth: int) -> DataFrame:
        masked = fragments.withColumn(
            "_text", F.when(F.isnotnull("_place"), F.col("_text"))
        )
        return _concat_texts(
            masked, [key, "page", *ids[:depth], *list(headers)[:depth]], separator
        )

    fragments = _paged(elements, key, [*ids, "_place"], page_size)
    for depth, level in reversed(list(enumerate(levels))):
        text = level.enclose(F.col(f"_head{depth}"), F.col("_text"))
        fragments = concat_level(fragments, depth + 1).withColumns(
            {"_place": F.col(level.id), "_text": text}
        )
    pages = concat_level(fragments, 0).withColumnRenamed("_text", name)

    counts = elements.groupBy(key).agg(
        _page_number(F.count("*"), page_size).alias("page_count")
    )
    with_counts = parents.join(counts, key, "left")
    single_page = {"page": F.lit(1), "page_count": F.lit(1)}
    childless = with_counts.filter(F.col("page_count").isNull()).withColumns(
        single_page
    )
    return lookup_join(pages, with_counts, key).unionByName(
        childless, allowMissingColumns=True
    )


def _find_hot_keys(children: ChildSpec) -> DataFrame | None:
    if children.census is None:
        return None
    counts = children.census.groupBy(children.key).agg(
        F.count(children.key).alias("count")
    )
    hot_keys = counts.filter(F.col("count") > RUN_ROWS).drop("count")
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def _repartition_by_parent(rows: DataFrame, key: str, objects: int) -> DataFrame:
    """Repartition by parent key, choosing the partition count from the number of objects.

    Spark would size partitions by compressed bytes, which are a fraction of the serialized size.
    """
    if objects <= OBJECTS_PER_TASK:
        return rows.repartition(key)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, objects // OBJECTS_PER_TASK + 1), key)


def _filter_children_by_parents(children: ChildSpec, parents: DataFrame) -> ChildSpec:
    if children.rows_of is None:
        rows = lookup_join(children.rows, parents, children.key, "left_semi")
    else:
        rows = children.rows_of(
            lookup_join(children.census, parents, children.key, "left_semi")
        )
    return replace(children, rows=rows)


def _build_elements(children: ChildSpec, **more: Column) -> DataFrame:
    elements = children.rows.select(
        children.key, children.order_by, children.text, *more.values()
    )
    return elements.toDF(children.key, "_place", "_text", *more)


def _stored(elements: DataFrame, distinct: bool) -> DataFrame:
    return materialize(elements.distinct() if distinct else elements)


def _paged(
    elements: DataFrame, key: str, order_by: Sequence[str], size: int
) -> DataFrame:
    """Assign each element a ``page`` number and repartition by key and page."""
    numbered = with_window_measures(elements, [key], order_by, page=row_number())
    return numbered.withColumn("page", _page_number(F.col("page"), size)).repartition(
        key, "page"
    )


def _page_number(number: Column, size: int) -> Column:
    return F.ceil(number / size).cast("int")


def _concat_texts(
    fragments: DataFrame,
    keys: Sequence[str],
    separator: str,
    sums: Iterable[str] = (),
    distinct: bool = False,
) -> DataFrame:
    collect = F.collect_set if distinct else F.collect_list
    sorted_texts = F.sort_array(collect(F.expr("struct(_place, _text)")))["_text"]
    size_check = F.when(
        _concatenated_bytes(separator) > MAX_VALUE_BYTES,
        F.raise_error(_size_error_message(keys[0])),
    )
    text = size_check.otherwise(F.array_join(sorted_texts, separator)).alias("_text")
    return fragments.groupBy(*keys).agg(
        text, *(F.sum(column).alias(column) for column in sums)
    )


def _concatenated_bytes(separator: str) -> Column:
    return F.sum(F.octet_length("_text") + len(separator.encode()))


def _size_error_message(key: str) -> Column:
    message = f"the children of {key} %s do not fit one value; write them in pages"
    return F.format_string(message, F.col(key).cast("string"))
