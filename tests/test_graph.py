"""Compare graph algorithms with brute-force results on a graph with a hub, a clique, a chain and extreme IDs."""

import random
from collections import Counter
from functools import partial
from itertools import combinations, pairwise, permutations, product

import pytest

from haunts.graph.components import connected_components
from haunts.graph.distance import shortest_path_lengths
from haunts.graph.links import build_weighted_edges
from haunts.graph.neighbourhood import recommend_by_common_neighbours, count_triangles
from haunts.graph.propagation import detect_communities, core_numbers, pagerank
from haunts.operators.pairs import PAIR_SCHEMA
from haunts.plans import network
from haunts.session import run_concurrently
from haunts.sources.catalog import CHECKINS
from tests import brute, town
from tests.support import as_rows, make_df, rows

pytestmark = pytest.mark.overlapping

EDGE_SCHEMA = f"{PAIR_SCHEMA}, weight bigint"


def generate_edges():
    rng = random.Random(5)
    hub_edges = [(0, user) for user in range(1, 25)]
    random_edges = [sorted(rng.sample(town.USERS, 2)) for _ in range(45)]
    pairs = {
        *hub_edges,
        *map(tuple, random_edges),
        *combinations(range(30, 36), 2),
        *pairwise(range(35, 46)),
        (70, 71),
    }
    return [(*pair, rng.randint(3, 5)) for pair in sorted(pairs)]


EDGES = generate_edges()
ADJACENCY = brute.neighbours(EDGES)


@pytest.fixture
def links(session):
    return make_df(session, EDGES, EDGE_SCHEMA)


@pytest.mark.parametrize("min_common", [1, 3])
def test_build_weighted_edges(session, min_common):
    counts = brute.common_counts(town.generate_checkins())
    expected = {
        (user, friend): count
        for (user, friend), count in counts.items()
        if user < friend and count >= min_common
    }
    assert rows(
        build_weighted_edges(
            make_df(session, town.generate_checkins(), CHECKINS.schema), min_common
        )
    ) == as_rows(expected)


def test_connected_components(session, links):
    reachable = {
        user: brute.hop_distances(ADJACENCY, user) for user in [*ADJACENCY, 999]
    }
    actual = connected_components(
        make_df(session, zip(reachable), "userid bigint"), links
    )
    assert rows(actual) == Counter(
        (user, min(component), len(component)) for user, component in reachable.items()
    )


def test_long_chain_across_partitions_is_one_component(cramped):
    chain = (
        cramped.range(5000)
        .selectExpr("id AS userid", "id + 1 AS friendid")
        .repartition(3)
    )
    actual = connected_components(cramped.range(5001).toDF("userid"), chain)
    assert rows(actual, "component_id", "component_size") == {(0, 5001): 5001}


def test_pagerank(links):
    assert dict(pagerank(links, passes=6).collect()) == pytest.approx(
        brute.pagerank(ADJACENCY, passes=6), rel=1e-9
    )


def test_detect_communities(links):
    labels = brute.propagate_labels(ADJACENCY, passes=3)
    sizes = Counter(labels.values())
    expected = [(user, label, sizes[label]) for user, label in labels.items()]
    assert rows(detect_communities(links, passes=3)) == Counter(expected)


def test_core_numbers(links):
    expected = [
        (user, len(ADJACENCY[user]), core)
        for user, core in brute.core_numbers(ADJACENCY).items()
    ]
    assert rows(core_numbers(links)) == Counter(expected)


def test_core_numbers_converge_on_large_cycle_with_short_tail(spark):
    cycle = [*pairwise(range(300)), (0, 299)]
    edges = make_df(
        spark,
        [(*pair, 3) for pair in [*cycle, *pairwise(range(299, 308))]],
        EDGE_SCHEMA,
    )
    assert rows(core_numbers(edges), "core_number") == {(2,): 300, (1,): 8}


def test_count_triangles(links):
    def expected_row(user):
        is_closed = [b in ADJACENCY[a] for a, b in combinations(ADJACENCY[user], 2)]
        return (
            user,
            len(ADJACENCY[user]),
            sum(is_closed),
            sum(is_closed) / max(len(is_closed), 1),
        )

    assert rows(count_triangles(links)) == Counter(map(expected_row, ADJACENCY))


def test_recommend_by_common_neighbours(links):
    non_adjacent_pairs = [
        (user, other)
        for user, other in permutations(ADJACENCY, 2)
        if other not in ADJACENCY[user]
    ]
    common_neighbour_counts = {
        (user, other): len(ADJACENCY[user].keys() & ADJACENCY[other].keys())
        for user, other in non_adjacent_pairs
    }
    assert rows(recommend_by_common_neighbours(links)) == brute.best(
        common_neighbour_counts
    )


@pytest.mark.parametrize("landmarks", [2, 64])
def test_shortest_path_lengths(session, links, landmarks):
    def expected_distance(user, friend):
        distance = (
            None if user is None else brute.hop_distances(ADJACENCY, user).get(friend)
        )
        return distance if distance is not None and distance <= 4 else None

    pairs = [*product([*ADJACENCY, None, 999], repeat=2), (1, 2)]
    actual = shortest_path_lengths(
        make_df(session, pairs, PAIR_SCHEMA), links, landmarks=landmarks
    )
    assert rows(actual) == Counter((*pair, expected_distance(*pair)) for pair in pairs)


def test_builtin_graph_queries_run_all_iterations(standard, town_dir):
    checkins = {visit[:2] for visit in town.tables()["visits"] if None not in visit[:2]}
    adjacency = brute.neighbours(
        (*pair, count)
        for pair, count in brute.common_counts(checkins).items()
        if count >= 3
    )
    queries = (
        network.friend_pagerank,
        network.friend_communities,
        network.friend_core,
        network.friend_components,
    )
    scores, labels, cores, components = run_concurrently(
        standard, *[partial(query, standard, town_dir) for query in queries]
    )
    assert dict(scores.collect()) == pytest.approx(
        brute.pagerank(adjacency, passes=20), rel=1e-9
    )
    assert dict(labels.drop("community_size").collect()) == brute.propagate_labels(
        adjacency, passes=10
    )
    assert dict(cores.drop("links").collect()) == brute.core_numbers(adjacency)
    assert dict(components.drop("component_size").collect()) == {
        u: min(brute.hop_distances(adjacency, u)) for _, u in checkins
    }
