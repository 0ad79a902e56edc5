"""Test the basket and set overlap operators against brute-force results."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from retailflow.operators.centrality import basket_pagerank
from retailflow.operators.cooccurrence import Baskets
from retailflow.operators.itemsets import find_frequent_itemsets
from retailflow.operators.overlap import (
    COMMON_ELEMENT_THRESHOLD,
    OverlapThreshold,
    find_overlapping_sets,
)
from tests.building import frame
from tests.comparison import rows_of

NARROW = 6


@pytest.fixture(scope="module")
def contents():
    """Return narrow baskets, overlapping wide ones, and duplicates with always co-occurring items."""
    rng = Random(5)
    narrow = [{0, *rng.sample(range(40), rng.randint(0, 4))} for _ in range(120)]
    wide = [set(rng.sample(range(10, 50), rng.randint(7, 20))) for _ in range(8)]
    edge_cases = [set(range(45, 62))] * 3 + [
        set(range(58, 70)),
        set(range(80, 90)),
        {99},
    ]
    return narrow + wide + edge_cases


@pytest.fixture(scope="module")
def members(spark, contents):
    rows = [(basket, item) for basket, items in enumerate(contents) for item in items]
    return frame(spark, rows, basket="bigint", item="bigint")


@pytest.fixture(scope="module")
def baskets(members):
    return Baskets(members, NARROW)


def count_itemsets(contents, size):
    return Counter(
        itemset for items in contents for itemset in combinations(sorted(items), size)
    )


def test_frequent_pairs(baskets, contents):
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(contents, 2).items()
        if count >= 3
    ]
    assert rows_of(baskets.frequent_pairs(3)) == Counter(expected)


def test_top_partners(baskets, contents):
    partners = defaultdict(list)
    for (a, b), count in count_itemsets(contents, 2).items():
        if count >= 2:
            partners[a].append((-count, b))
            partners[b].append((-count, a))
    expected = [
        (item, other, -count, rank)
        for item, candidates in partners.items()
        for rank, (count, other) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert rows_of(baskets.top_partners(3, 2)) == Counter(expected)


def test_neighbour_counts(baskets, contents):
    expected = Counter(item for pair in count_itemsets(contents, 2) for item in pair)
    assert dict(baskets.neighbour_counts().collect()) == expected


def test_frequent_itemsets(members, contents):
    support_counts = (
        count_itemsets(contents, 2)
        + count_itemsets(contents, 3)
        + count_itemsets(contents, 4)
    )
    actual = find_frequent_itemsets(members, 3, 4, NARROW).collect()
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        entry for entry in support_counts.items() if entry[1] >= 3
    )


def test_baskets_with_billions_of_pairs_are_never_expanded(spark):
    num_items = 60_000
    basket_expr = "explode(array(1L, 2 + id % 2)) AS basket"
    members = spark.range(num_items).selectExpr(basket_expr, "id AS item")
    baskets = Baskets(members)
    assert (
        baskets.neighbour_counts().filter(f"neighbours = {num_items - 1}").count()
        == num_items
    )
    top_partners_df = (
        baskets.top_partners(2, 2).filter("item IN (2, 59999)").select("item", "other")
    )
    assert sorted(top_partners_df.collect()) == [(2, 0), (2, 4), (59999, 1), (59999, 3)]
    min_score, max_score = (
        basket_pagerank(members, 2).selectExpr("min(score)", "max(score)").first()
    )
    assert [min_score, max_score] == pytest.approx([1 / num_items] * 2)


@pytest.mark.parametrize(
    "threshold", [OverlapThreshold(5, jaccard=Fraction(3, 10)), OverlapThreshold(4, 4)]
)
def test_overlapping_sets_with_high_frequency_elements(spark, threshold):
    rng = Random(8)
    sets = [
        {
            -1,
            -2 * (set_id % 9 > 0),
            *rng.sample(range(start, start + 14), rng.randint(1, 12)),
        }
        for set_id in range(COMMON_ELEMENT_THRESHOLD + 100)
        for start in [set_id // 6 * 10]
    ]
    expected = {
        (a, b): shared
        for (a, first), (b, second) in combinations(enumerate(sets), 2)
        if min(len(first), len(second)) >= threshold.min_size
        and (shared := len(first & second)) >= threshold.min_shared
        and Fraction(shared, len(first | second)) >= threshold.jaccard
    }
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    overlaps_df = find_overlapping_sets(
        frame(spark, rows, set_id="bigint", element="bigint"), threshold
    )
    pairs = [
        ((min(r.small, r.large), max(r.small, r.large)), r.shared)
        for r in overlaps_df.collect()
    ]
    assert len(expected) > 100
    assert sorted(pairs) == sorted(expected.items())
