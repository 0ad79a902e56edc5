"""Tests for connected components and fuzzy matching by edit distance."""

from collections import defaultdict
from itertools import pairwise
from random import Random

from retailflow.operators.components import connected_components
from retailflow.operators.spelling import find_pairs_within_one_edit
from tests.building import frame


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    ascending = list(range(600))
    shuffled = Random(2).sample(range(1000, 1300), 300)
    star = [(2000, leaf) for leaf in range(2001, 2500)]
    cycle = [(-1, 2**62), (2**62, -9), (-9, -1), (-1, -9)]
    edges = [*pairwise(ascending), *pairwise(shuffled), *star, *cycle, (5000, 5000)]
    labels_df = connected_components(frame(spark, edges, a="bigint", b="bigint"))
    nodes_by_component = defaultdict(list)
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    expected = [[-9, -1, 2**62], ascending, sorted(shuffled), list(range(2000, 2500))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_edit_distance_counts_code_points_and_matches_within_group(spark):
    words = ["", "a", "ab", "ba", "aab", "a😀b", "abc"]
    words_df = frame(
        spark, [(1, word) for word in words] + [(2, "b")], shelf="int", word="string"
    )
    pairs_df = find_pairs_within_one_edit(words_df, ["shelf"], "word").select(
        "word", "other"
    )
    assert sorted(pairs_df.collect()) == [
        ("", "a"),
        ("a", "ab"),
        ("a", "ba"),
        ("aab", "ab"),
        ("aab", "a😀b"),
        ("ab", "abc"),
        ("ab", "a😀b"),
    ]
