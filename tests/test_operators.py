"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from quotemill.operators.clipping import sigma_clip
from quotemill.operators.coincidence_groups import find_coincidence_groups
from quotemill.operators.components import connected_components
from quotemill.operators.itemsets import find_frequent_itemsets
from quotemill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    salted_join,
    split_join,
)
from quotemill.operators.medians import build_histogram, compute_lower_median
from quotemill.operators.ranking import with_row_number
from quotemill.operators.set_clustering import cluster_sets
from quotemill.operators.set_similarity import join_on_signatures, find_similar_sets
from quotemill.operators.two_way_effects import fit_row_effects
from quotemill.session import setting
from tests.support import assert_rows


@pytest.fixture
def rng():
    return random.Random(11)


def table(spark, rows, *columns):
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns))


def make_memberships_df(spark, sets):
    return table(
        spark,
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        "owner",
        "item",
    )


def expected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize("join", [salted_join, split_join])
    def test_salted_and_split_joins_match_plain_join(self, spark, join, how):
        df = spark.range(300).selectExpr(
            "id % 200 AS id", "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS key"
        )
        lookup_df = table(
            spark, [(0, "a"), (0, "b"), (2, "c"), (99, "d")], "key", "name"
        )
        assert_rows(
            join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how).collect()
        )

    def test_lookup_is_broadcast_only_below_size_limit(self, spark):
        lookup = Lookup.of(spark.range(100), ["id"])
        assert (
            "BroadcastHashJoin"
            in lookup.join(spark.range(5))._jdf.queryExecution().toString()
        )
        with setting(spark, BROADCAST_LIMIT_SETTING, str(lookup.byte_count - 1)):
            assert (
                "Broadcast"
                not in lookup.join(spark.range(5))._jdf.queryExecution().toString()
            )


def test_row_numbers_are_consecutive_and_ordered_by_descending_count(spark, rng):
    rows = [(f"item {i}", rng.choice([1, 1, 1, 2, 50])) for i in range(2000)]
    result = (
        with_row_number(table(spark, rows, "item", "sold"), "sold", "item")
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in result] == list(range(1, 2001))
    assert [row.sold for row in result] == sorted(
        (sold for _, sold in rows), reverse=True
    )


def test_lower_median_handles_arbitrary_doubles(spark, rng):
    samplers = [
        lambda: rng.choice([-1e308, -1.0, -0.0, 0.0, 5e-324, 1.0, 1e308]),
        lambda: 1 + rng.randrange(5) * 2**-52,
        lambda: rng.gauss(0, 100),
    ]
    groups = {
        size: [samplers[size % 3]() for _ in range(size)]
        for size in [*range(1, 40), 3002]
    }
    df = table(
        spark,
        [(size, value) for size, values in groups.items() for value in values],
        "size",
        "value",
    )
    medians_df = compute_lower_median(
        build_histogram(df, ["size"], "value"), ["size"], "value"
    )
    assert sorted(medians_df.collect()) == [
        (size, size, statistics.median_low(groups[size])) for size in groups
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark, rng):
    chain = rng.sample(range(200), 200)
    edges = list(itertools.pairwise(chain)) + [(900, leaf) for leaf in range(300, 500)]
    edges += [tuple(rng.sample(range(1000, 1150), 2)) for _ in range(90)]
    edges += [(dst, src) for src, dst in edges[::5]]
    assert_rows(
        connected_components(table(spark, edges, "a", "b")),
        expected_components(edges).items(),
    )


class TestCoincidenceGroups:
    @staticmethod
    def check(spark, claims, min_topics):
        claims_by_member = defaultdict(set)
        for member, topic, claim in claims:
            claims_by_member[member].add((topic, claim))
        edges = [
            (src, dst)
            for src, dst in itertools.combinations(claims_by_member, 2)
            if len(
                {topic for topic, _ in claims_by_member[src] & claims_by_member[dst]}
            )
            >= min_topics
        ]
        groups = expected_components(edges)
        group_sizes = Counter(groups.values())
        result_df = find_coincidence_groups(
            table(spark, claims, "member", "topic", "claim"), min_topics
        )
        assert_rows(
            result_df,
            [(member, group, group_sizes[group]) for member, group in groups.items()],
        )
        return group_sizes

    def test_finds_edge_when_each_claim_has_different_min_member(self, spark):
        claims = [
            (member, topic, 0) for topic in range(5) for member in (topic, 10, 11)
        ]
        assert self.check(spark, claims, 5) == {10: 2}

    def test_handles_common_copied_and_random_claims(self, spark, rng):
        common_claims = [
            (member, topic, -1) for member in range(150) for topic in range(3)
        ]
        copied_claims = [
            (member, topic, -2) for member in range(100, 150) for topic in range(8)
        ]
        random_claims = [
            (rng.randrange(150), rng.randrange(12), rng.randrange(30))
            for _ in range(1100)
        ]
        assert (
            len(self.check(spark, common_claims + copied_claims + random_claims, 5)) > 3
        )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, rng, threshold):
    base_sets = [
        set(rng.sample(range(40), size)) for size in (3, 4, 5, 8, 9, 10, 16, 20)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(40), rng.randrange(4)))
        for _ in range(150)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(
            [set_id for set_id, items in enumerate(sets) if len(items) >= 4], 2
        )
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]
    assert any(pair[3] == threshold for pair in expected)
    assert_rows(
        find_similar_sets(make_memberships_df(spark, sets), threshold, min_size=4),
        expected,
    )


def test_candidate_pairs_scale_roughly_linearly_with_set_count(spark, rng):
    def count_candidate_pairs(num_sets):
        sets = [
            (set_id, sorted(rng.sample(range(20_000), 40)))
            for set_id in range(num_sets)
        ]
        return join_on_signatures(
            spark.createDataFrame(sets, "set_id long, items array<long>"),
            Fraction(4, 5),
        ).count()

    assert count_candidate_pairs(10_000) < 12 * count_candidate_pairs(1000)


def test_includes_itemsets_exactly_at_min_support(spark, rng):
    baskets = [
        sorted(rng.sample(range(14), rng.randrange(1, 9))) for _ in range(93)
    ] + [list(range(20, 26))] * 7
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in itertools.combinations(basket, size)
    )
    result_df = find_frequent_itemsets(
        make_memberships_df(spark, baskets),
        ["owner"],
        "item",
        min_share=0.07,
        max_size=3,
    )
    assert_rows(
        result_df,
        [(list(items), count) for items, count in counts.items() if count >= 7],
    )


@pytest.mark.parametrize("parts", [4096, 3, 1])
def test_sigma_clip_matches_reference_with_few_or_many_iterations(spark, rng, parts):
    groups = {
        "single": [3.3],
        "equal": [0.1] * 30,
        "on the limit": [2.0] * 17 + [1.9, 2.1],
        "peeled": [2.0, 2.1] * 15 + [5.0, 1e3, 1e15],
        "square overflows": [2.0, 3.0] * 15 + [1e200],
        "sum overflows": [1.7e308, 1.6e308] * 15 + [1.0],
        "square underflows": [2e-200, 3e-200] * 15 + [1e-190, 1.0],
        "long tail": [round(rng.lognormvariate(0, 0.4), 2) for _ in range(400)],
    }

    def compute_clipped_stats(values):
        remaining = [Fraction(repr(value)) for value in values]
        while len(remaining) > 1:
            mean, variance = statistics.mean(remaining), statistics.variance(remaining)
            inliers = [
                value for value in remaining if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == remaining:
                break
            remaining = inliers
        return (
            len(remaining),
            len(values) - len(remaining),
            float(statistics.mean(remaining)),
        )

    df = table(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name",
        "amount",
    )
    clipped_df = sigma_clip(df, "name", "amount", 3.0, parts)
    assert_rows(
        clipped_df,
        [(name, *compute_clipped_stats(values)) for name, values in groups.items()],
    )


def test_row_effects_converge_to_least_squares_on_sparsely_connected_data(spark, rng):
    chain = [(row, column) for row in range(12) for column in (row, row + 1)]
    disconnected_block = [
        (row, column) for row in range(12, 16) for column in range(13, 20)
    ]
    cells = [
        (row, column, rng.gauss(column, 1))
        for row, column in [*chain, *disconnected_block, (16, 20)]
    ]
    design_matrix = np.zeros((len(cells), 17 + 21))
    for index, (row, column, _) in enumerate(cells):
        design_matrix[index, [row, 17 + column]] = 1
    targets = [value for *_, value in cells] + [0] * 17
    expected = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(17, 17 + 21)]), targets
    )[0][:17]

    effects_df = fit_row_effects(
        table(spark, cells, "shop", "item", "value"), ["shop"], "item", tolerance=1e-4
    )
    assert [
        row.effect for row in effects_df.orderBy("shop").collect()
    ] == pytest.approx(expected, abs=1e-4)


class TestSetClustering:
    @staticmethod
    def clusters(spark, sets, k):
        result_df = cluster_sets(make_memberships_df(spark, sets), ["owner"], "item", k)
        return [row.cluster for row in result_df.orderBy("owner").collect()]

    def test_separates_groups_with_disjoint_items(self, spark, rng):
        sets = [
            rng.sample(range(20 * (set_id % 2), 20 * (set_id % 2) + 20), 12)
            for set_id in range(60)
        ]
        assert self.clusters(spark, sets, 2) in ([0, 1] * 30, [1, 0] * 30)

    def test_no_empty_clusters_when_most_sets_are_duplicates(self, spark):
        assert set(self.clusters(spark, [[1, 2]] * 30 + [[3]] * 20, 4)) == {0, 1, 2, 3}

    def test_fewer_sets_than_clusters(self, spark):
        assert len(set(self.clusters(spark, [[1], [2], [1, 2]], 7))) == 3
