"""Compare distributed algorithms with brute-force results, using low thresholds to cover every code path."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from readloom.algorithms.communities import modularity_communities
from readloom.algorithms.components import connected_components
from readloom.algorithms.distances import find_nearest_targets
from readloom.algorithms.nearest import find_nearest_items
from readloom.algorithms.numbering import explode_range, add_row_numbers
from readloom.algorithms.pagerank import DAMPING, pagerank
from readloom.algorithms.similar_sets import find_similar_sets
from readloom.algorithms.two_hop import top_recommendations
from readloom.plans import community, sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    settings,
    work_done,
)


def create_pairs_df(spark, first_col, second_col, rows):
    return create_df(spark, f"{first_col} BIGINT, {second_col} BIGINT", rows)


def create_nodes_df(spark, nodes):
    return create_df(spark, "node BIGINT", [(node,) for node in nodes])


def flatten(sets):
    return [(owner, member) for owner, members in sets.items() for member in members]


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [(0 if value % 2 else rng.randint(-9, 9), value) for value in range(900)] + [
        (0, None)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            create_pairs_df(spark, "key", "value", rows),
            "key",
            [F.desc_nulls_last("value")],
            "number",
        ).withColumn("task", F.spark_partition_id())
        actual = collect_sorted_rows(numbered_df)
    key_counts, expected = Counter(), []
    for key, value in sorted(rows, key=lambda row: 1 if row[1] is None else -row[1]):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({partition_id for key, _, _, partition_id in actual if key == 0}) > 1


@pytest.mark.side_by_side
def test_explode_range_crosses_block_boundaries(spark):
    upper_bounds = [1, 4096, 4097, 9000]
    exploded_df = explode_range(
        create_df(spark, "last BIGINT", [(last,) for last in upper_bounds]),
        "last",
        "number",
    )
    assert collect_sorted_rows(exploded_df) == [
        (last, number + 1) for last in upper_bounds for number in range(last)
    ]


def reference_nearest_neighbours(baskets_by_item, min_shared, places):
    expected = []
    for item, baskets in baskets_by_item.items():
        scored = [
            (n, len(baskets & b), len(baskets & b) / len(baskets | b))
            for n, b in baskets_by_item.items()
        ]
        candidates = [row for row in scored if row[0] != item and row[1] >= min_shared]
        top_k = sorted(candidates, key=lambda row: -row[2])[:places]
        expected += [(item, rank, *row) for rank, row in enumerate(top_k, start=1)]
    return expected


@pytest.mark.side_by_side
def test_nearest_items_are_exact_with_duplicate_basket_sets(spark):
    rng = random.Random(8)
    basket_sets = [
        frozenset(rng.sample(range(9), rng.randint(1, 6))) for _ in range(40)
    ]
    baskets_by_item = {
        item: rng.choice(basket_sets[: rng.choice([4, 40])]) for item in range(150)
    }
    members_df = create_pairs_df(spark, "item", "basket", flatten(baskets_by_item))
    actual = collect_sorted_rows(find_nearest_items(members_df, min_shared=2, places=5))
    assert_same_rows(
        actual, reference_nearest_neighbours(baskets_by_item, min_shared=2, places=5)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("min_shared", "places"), [(1, 1), (3, 4)])
def test_nearest_items_are_exact_with_large_baskets(spark, min_shared, places):
    rng, baskets_by_item = random.Random(places), {}
    large_basket_sets = [rng.sample(range(6), rng.randint(0, 6)) for _ in range(30)]
    for item in range(500):
        large_baskets = rng.choice(large_basket_sets[: rng.choice([5, 30])])
        baskets_by_item[item] = {
            *large_baskets,
            *rng.sample(range(10, 200), rng.randint(not large_baskets, 5)),
        }
    members_df = create_pairs_df(spark, "item", "basket", flatten(baskets_by_item))
    actual = collect_sorted_rows(
        find_nearest_items(members_df, min_shared, places, tile_size=20)
    )
    assert_same_rows(
        actual, reference_nearest_neighbours(baskets_by_item, min_shared, places)
    )


@pytest.mark.side_by_side
def test_nearest_items_avoid_all_pairs_shuffle_with_distinct_basket_sets(spark):
    num_books = 4000
    shelves = dict.fromkeys(range(3), range(num_books))
    shelves |= {10 + book: (book, (book + 1) % num_books) for book in range(num_books)}
    members_df = create_pairs_df(spark, "basket", "item", flatten(shelves))
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            find_nearest_items(members_df, min_shared=3, places=10)
        )
    assert len(actual) == 10 * num_books
    assert [row[2] for row in actual if row[0] == 2000] == [1999, 2001, *range(8)]
    assert 0 < metrics["shuffled"] < 100 * num_books


@pytest.mark.side_by_side
def test_nearest_items_shuffle_scales_linearly_with_item_count(spark):
    shuffle_counts = []
    for num_books in (2000, 4000):
        shelves = dict.fromkeys(range(3), range(num_books))
        members_df = create_pairs_df(spark, "basket", "item", flatten(shelves))
        with work_done(spark) as metrics:
            assert (
                find_nearest_items(members_df, min_shared=3, places=10).count()
                == 10 * num_books
            )
        shuffle_counts.append(metrics["shuffled"])
    assert 0 < shuffle_counts[1] < min(2.2 * shuffle_counts[0], 100_000)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("threshold", "min_size"), [("0.6", 10), ("0.25", 1), ("1", 1)]
)
def test_similar_sets_match_brute_force(spark, threshold, min_size):
    rng, sets = random.Random(2), {}
    for _ in range(25):
        base_set = set(rng.sample(range(60), rng.randint(1, 25)))
        for _ in range(5):
            edits = set(rng.sample(range(60), rng.choice([0, 0, 2, 5, 8])))
            sets[len(sets)] = (base_set ^ edits) | {0}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [owner for owner in sets if len(sets[owner]) >= min_size], 2
        )
        if len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    members_df = create_pairs_df(spark, "owner", "token", flatten(sets))
    assert expected
    assert_same_rows(
        collect_sorted_rows(
            find_similar_sets(members_df, Decimal(threshold), min_size)
        ),
        expected,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("hub_size", [1, 8, 99])
def test_recommendations_through_hubs_are_exact(spark, hub_size):
    rng = random.Random(3)
    items_by_source = {
        source: rng.sample(range(50), 35 if source < 4 else 4) for source in range(30)
    }
    sources_by_user = {
        user: rng.sample(range(4), user % 4) + rng.sample(range(4, 32), user % 5)
        for user in range(60)
    } | {60: list(range(25))}
    known_items = {
        user: rng.sample(range(50), rng.choice([0, 3, 30, 48]))
        for user in sources_by_user
    }
    expected = []
    for user, sources in sources_by_user.items():
        scores = Counter(
            item for source in sources for item in items_by_source.get(source, [])
        )
        top_k = sorted(
            set(scores) - set(known_items[user]), key=lambda item: (-scores[item], item)
        )[:5]
        expected += [
            (user, rank, item, scores[item]) for rank, item in enumerate(top_k, start=1)
        ]
    result_df = top_recommendations(
        create_pairs_df(spark, "seeker", "source", flatten(sources_by_user)),
        create_pairs_df(spark, "source", "item", flatten(items_by_source)),
        create_pairs_df(spark, "seeker", "item", flatten(known_items)),
        places=5,
        hub_size=hub_size,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.side_by_side
def test_recommendations_avoid_path_explosion_with_many_hub_combinations(spark):
    rng = random.Random(9)
    user_sources = flatten({user: rng.sample(range(40), 5) for user in range(3000)})
    source_items = flatten({hub: rng.sample(range(12_000), 300) for hub in range(40)})
    with work_done(spark) as metrics:
        result_df = top_recommendations(
            create_pairs_df(spark, "seeker", "source", user_sources),
            create_pairs_df(spark, "source", "item", source_items),
            create_pairs_df(spark, "seeker", "item", []),
            places=5,
        )
        assert result_df.count() == 3000 * 5
    num_paths = 3000 * 5 * 300
    assert 0 < metrics["wrote"] < num_paths / 5 and metrics["shuffled"] < num_paths / 2


@pytest.mark.side_by_side
@pytest.mark.parametrize("length", [12, 400, 5000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, length):
    chain = random.Random(4).sample(range(length), length)
    star = [-1, *range(10_000, 10_030)]
    edges = [*pairwise(chain), *((leaf, star[1]) for leaf in star), (20_000, 20_000)]
    components = [chain, star, [20_000], [20_001]]
    result_df = connected_components(
        create_nodes_df(spark, sum(components, [])),
        create_pairs_df(spark, "a", "b", edges),
    )
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.side_by_side
def test_nearest_targets_respect_edge_direction_and_break_ties_by_smallest_id(spark):
    edges = [(node + 1, node) for node in range(10, 18)] + [
        (10, 2),
        (10, 1),
        (1, 2),
        (1, 30),
    ]
    result_df = find_nearest_targets(
        create_nodes_df(spark, [1, 2]), create_pairs_df(spark, "src", "dst", edges)
    )
    chain = [(node, node - 9, 1) for node in range(10, 19)]
    assert collect_sorted_rows(result_df) == [(1, 0, 1), (2, 0, 2), *chain]


@pytest.mark.side_by_side
def test_distances_match_bfs_with_branches_and_cycles(spark):
    rng = random.Random(7)
    edges = [
        (node, (node + rng.randint(-3, 6)) % 500)
        for node in range(500)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3]))
    ]
    frontier = {node: node for node in range(0, 500, 40)}
    targets_df, expected = create_nodes_df(spark, frontier), {}
    for hops in range(500):
        expected |= {node: (node, hops, target) for node, target in frontier.items()}
        reached = [
            (frontier[b], a) for a, b in edges if b in frontier and a not in expected
        ]
        frontier = {node: target for target, node in sorted(reached, reverse=True)}
    result_df = find_nearest_targets(
        targets_df, create_pairs_df(spark, "src", "dst", edges)
    )
    assert_same_rows(collect_sorted_rows(result_df), expected.values())


@pytest.mark.side_by_side
def test_long_chain_runs_far_fewer_jobs_than_hops(spark):
    chain_df = create_pairs_df(spark, "src", "dst", pairwise(range(1000, -1, -1)))
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            find_nearest_targets(create_nodes_df(spark, [0]), chain_df)
        )
    assert actual == [(node, node, 0) for node in range(1001)] and metrics["jobs"] < 80


def exact_pagerank(nodes, edges):
    index = {node: position for position, node in enumerate(nodes)}
    src, dst = (
        np.array([index[edge[endpoint]] for edge in edges], int) for endpoint in (0, 1)
    )
    out_degrees = np.bincount(src, minlength=len(nodes))
    ranks = np.ones(len(nodes))
    for _ in range(300):
        contributions = np.bincount(dst, ranks[src] / out_degrees[src], len(nodes))
        ranks = (
            1
            - DAMPING
            + DAMPING * (contributions + ranks[out_degrees == 0].sum() / len(nodes))
        )
    return dict(zip(nodes, ranks))


@pytest.mark.side_by_side
def test_pagerank_is_within_tolerance_with_rank_sinks(spark):
    edges = [
        (0, 1),
        (1, 2),
        (2, 0),
        (3, 4),
        (4, 3),
        (5, 6),
        *pairwise(range(100, 140)),
        (139, 3),
    ]
    edges += [(follower, 0) for follower in range(10, 100)]
    nodes = list(range(140))
    result_df = pagerank(
        create_nodes_df(spark, nodes), create_pairs_df(spark, "src", "dst", edges)
    )
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        exact_pagerank(nodes, edges), rel=0.01
    )


def load_follower_graph(data_dir):
    connection = connect_duckdb(data_dir)
    users = [row[0] for row in connection.sql("SELECT user_id FROM users").fetchall()]
    return users, connection.sql(sql.get_statement("_follow_edges")).fetchall()


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_follower_influence_is_within_one_percent_of_exact_pagerank(
    spark, data_dirs, data
):
    data_dir = data_dirs[data]
    users, edges = load_follower_graph(data_dir)
    actual = collect_sorted_rows(community.follower_influence(spark, data_dir))
    follower_counts = Counter(followed for _, followed in edges)
    assert [row[::2] for row in actual] == [
        (user, follower_counts[user]) for user in sorted(users)
    ]
    assert dict(row[:2] for row in actual) == pytest.approx(
        exact_pagerank(users, edges), rel=0.01
    )


@pytest.mark.side_by_side
def test_cliques_sharing_a_hub_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in (10, 20, 30, 40)]
    edges = [pair for clique in cliques for pair in combinations([*clique, 99], 2)]
    nodes = [node for clique in cliques for node in clique] + [99, 100]
    result_df = modularity_communities(
        create_nodes_df(spark, nodes), create_pairs_df(spark, "a", "b", edges)
    )
    labels = {
        node: community_id for node, community_id, _ in collect_sorted_rows(result_df)
    }
    assert all(labels[node] == clique[0] for clique in cliques for node in clique)
    assert labels[100] == 100


def compute_modularity(labels, edges):
    degree_sums = Counter(labels[node] for edge in edges for node in edge)
    internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    return internal_fraction - sum(
        (degree_sum / (2 * len(edges))) ** 2 for degree_sum in degree_sums.values()
    )


@pytest.mark.side_by_side
def test_reader_communities_have_high_modularity(spark, medium_data):
    users, edges = load_follower_graph(medium_data)
    undirected_edges = {tuple(sorted(edge)) for edge in edges}
    actual = collect_sorted_rows(community.reader_communities(spark, medium_data))
    labels, members = {}, defaultdict(list)
    for user, community_id, _ in actual:
        labels[user] = community_id
        members[community_id].append(user)
    assert actual == [
        (u, min(members[labels[u]]), len(members[labels[u]])) for u in sorted(users)
    ]
    assert compute_modularity(labels, undirected_edges) > 0.5


def dense_blocks():
    rng = random.Random(5)
    pairs = combinations(range(1500), 2)
    return [
        (a, b)
        for a, b in pairs
        if rng.random() < (0.7 if a // 150 == b // 150 else 0.005)
    ]


def equal_cliques():
    return [(a, b) for a, b in combinations(range(1500), 2) if a // 150 == b // 150]


def one_chain():
    return list(pairwise(range(1500)))


@pytest.mark.side_by_side
@pytest.mark.parametrize("make_links", [dense_blocks, equal_cliques, one_chain])
def test_detects_communities_in_dense_and_sparse_graphs(spark, make_links):
    edges = make_links()
    result_df = modularity_communities(
        create_nodes_df(spark, range(1500)), create_pairs_df(spark, "a", "b", edges)
    )
    assert (
        compute_modularity(
            dict(row[:2] for row in collect_sorted_rows(result_df)), edges
        )
        > 0.5
    )


@pytest.mark.side_by_side
def test_dense_clusters_merge_when_isolated_pairs_dominate_initial_modularity_gain(
    spark,
):
    rng = random.Random(6)
    offsets = rng.sample(range(1, 500), 50)
    ring = [
        (node, (node + offset) % 1000) for node in range(1000) for offset in offsets
    ]
    edges = [(start + a, start + b) for start in (0, 1000, 2000) for a, b in ring]
    edges += [(node, node + 1) for node in range(3000, 303_000, 2)]
    nodes_df = create_nodes_df(spark, range(303_000))
    actual = modularity_communities(
        nodes_df, create_pairs_df(spark, "a", "b", edges)
    ).toArrow()
    # The isolated pairs alone contribute a modularity of 0.5.
    assert (
        compute_modularity(
            dict(zip(actual[0].to_pylist(), actual[1].to_pylist())), edges
        )
        > 0.8
    )
