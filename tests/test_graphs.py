"""Tests for connected components, PageRank and community detection on graphs with known results."""

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from tests.support import LARGE_DATA_CONF, create_df, rows, run_duckdb_sql, settings
from tonearm.artists import duckdb_sql, queries
from tonearm.operators.communities import communities
from tonearm.operators.components import connected_components
from tonearm.operators.pagerank import pagerank
from tonearm.operators.pairs import (
    CHUNK_ROWS,
    MAX_SMALL_GROUP_SIZE,
    neighbour_counts,
    shared_groups,
)


def create_memberships_df(spark, groups):
    memberships = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    return create_df(spark, "group bigint, node bigint", memberships)


def parts(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def exact_pagerank(nodes, edges) -> dict:
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[dst], node_index[src]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def load_sample_edges(data_dir):
    table = run_duckdb_sql(duckdb_sql.ARTIST_COLLABORATIONS, data_dir)
    edges = rows(table, "artist_id", "other_artist_id", "shared_rows")
    return edges + [(dst, src, weight) for src, dst, weight in edges]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_connected_components_merge_long_chain_and_star_across_partitions(
    spark, adaptive
):
    chain = [(node, node + 1) for node in range(1500)]
    star = [(-1, -leaf) for leaf in range(2, 700)]
    edges = create_df(
        spark, "node bigint, other bigint", [*chain, *star, (9000, 9001), (9005, 9005)]
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": adaptive}):
        actual = parts(rows(connected_components(edges.repartition(5)), "node", "root"))
    assert actual == {
        frozenset(range(1501)),
        frozenset(range(-699, 0)),
        frozenset({9000, 9001}),
    }


def test_neighbour_counts_are_exact_when_large_groups_overlap(spark):
    rng = random.Random(1)
    groups = [range(2 * CHUNK_ROWS), range(400, 700 + CHUNK_ROWS), [2000]] * 2
    groups += [rng.sample(range(1200), 3) for _ in range(200)]
    neighbourhoods = defaultdict(set)
    for group in groups:
        for node in group:
            neighbourhoods[node].update(group)
    expected = {
        node: len(members) - 1
        for node, members in neighbourhoods.items()
        if len(members) > 1
    }
    assert (
        dict(
            rows(neighbour_counts(shared_groups(create_memberships_df(spark, groups))))
        )
        == expected
    )


def test_pagerank_with_hub_chain_large_groups_and_isolated_nodes(spark):
    groups = [(0, leaf) for leaf in range(1, 60)] + [(n, n + 1) for n in range(59, 90)]
    groups += [
        range(85, 90 + MAX_SMALL_GROUP_SIZE),
        range(100, 150),
        (3, 4),
        (3, 4),
        (160,),
    ]
    nodes = list(range(170))
    edges = [(*pair, 1) for group in groups for pair in permutations(group, 2)]
    expected = exact_pagerank(nodes, edges)
    actual = dict(
        rows(
            pagerank(
                create_df(spark, "node bigint", zip(nodes)),
                create_memberships_df(spark, groups),
            )
        )
    )
    assert actual == pytest.approx(expected, rel=1e-3)
    assert sum(actual.values()) == pytest.approx(1, abs=1e-12)


def test_artist_pagerank_matches_exact_solution_on_sample_data(spark, sample_dir):
    artist_ids = [
        key
        for key, in rows(run_duckdb_sql("SELECT artist_id FROM artists", sample_dir))
    ]
    actual = dict(rows(queries.artist_collab_pagerank(spark, sample_dir)))
    assert actual == pytest.approx(
        exact_pagerank(artist_ids, load_sample_edges(sample_dir)), rel=1e-3
    )


def test_communities_recover_cliques_connected_by_bridge_edges(spark):
    cliques = [range(10 * i, 10 * i + 6) for i in range(6)]
    cliques.append(range(100, 110 + MAX_SMALL_GROUP_SIZE))
    bridges = [
        (clique[1], next_clique[0]) for clique, next_clique in zip(cliques, cliques[1:])
    ]
    actual = communities(create_memberships_df(spark, [*cliques * 3, *bridges]))
    assert parts(rows(actual, "node", "community")) == set(map(frozenset, cliques))


def test_intra_community_edge_fractions_are_exact_for_any_group_size(spark):
    groups = []
    for start, size in ((0, 32), (100, 33), (1_000, 500), (2_000, 500)):
        groups += [range(start, start + size), *[(start + 5, start - 1, start - 2)] * 3]
    groups.append((1_007, 2_007, 2_008))
    actual = rows(communities(create_memberships_df(spark, groups)))
    labels = {node: label for node, label, _ in actual}
    internal_edge_flags = defaultdict(list)
    for src, dst in (pair for group in groups for pair in permutations(group, 2)):
        internal_edge_flags[src].append(labels[src] == labels[dst])
    expected = {node: np.mean(flags) for node, flags in internal_edge_flags.items()}
    assert {node: fraction for node, _, fraction in actual} == pytest.approx(expected)
    assert expected[1_007] == 499 / 501


@pytest.mark.parametrize(("size", "floor"), [("sf0.01", 0.85), ("sf0.1", 0.84)])
def test_artist_scenes_have_high_modularity_on_sample_data(
    spark, data_root, size, floor
):
    sample_dir = str(data_root / size)
    actual = rows(
        queries.artist_scenes(spark, sample_dir), "artist_id", "scene_id", "scene_size"
    )
    scene_by_artist = {artist: label for artist, label, _ in actual}
    expected_scenes = {
        (min(members), len(members)) for members in parts(scene_by_artist.items())
    }
    assert {row[1:] for row in actual} == expected_scenes
    assert len(actual) == run_duckdb_sql("FROM artists", sample_dir).num_rows

    volumes, internal_weight = defaultdict(int), 0
    for src, dst, weight in load_sample_edges(sample_dir):
        volumes[scene_by_artist[src]] += weight
        internal_weight += weight * (scene_by_artist[src] == scene_by_artist[dst])
    total = sum(volumes.values())
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        > floor
    )
