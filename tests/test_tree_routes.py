"""Tests for routing rows through trees using the feature code index, on synthetic trees and codes."""

import numpy as np
import pytest

from nightledger.functions.arrays import mix64
from nightledger.models import tree_nodes
from nightledger.models.code_table import CodeTable
from nightledger.models.histograms import Histogram
from nightledger.models.leaf_sums import LeafSums
from nightledger.models.tree_nodes import LEAF, NODE_DTYPE, NODE_BITS, Trees


@pytest.mark.parametrize("n_rows", [1, 300])
def test_routes_match_naive_traversal(n_rows):
    rng = np.random.default_rng(n_rows)
    codes = rng.integers(0, 6, (n_rows, 3), np.int32)
    nodes = {}
    for tree, node in np.ndindex(8, 31):
        low = rng.integers(1, 7)
        split = rng.integers(3), low, rng.choice([low, 1000])
        nodes[tree << NODE_BITS | node + 1] = (
            (*split, 0, 0) if node < 15 else (LEAF, 0, 0, node, 0)
        )

    def traverse(row, tree, node=1):
        slot, low, high, value, _ = nodes[tree << NODE_BITS | node]
        return (
            value
            if slot == LEAF
            else traverse(row, tree, 2 * node + int(low <= row[slot] <= high))
        )

    trees = Trees(np.array([(key, *node) for key, node in nodes.items()], NODE_DTYPE))
    expected = np.array([[traverse(row, tree) for row in codes] for tree in range(8)])
    (routes,) = trees.descend(CodeTable(codes))
    np.testing.assert_array_equal(routes.look_up(trees.values), expected)
    np.testing.assert_array_equal(trees.total(CodeTable(codes)), expected.sum(axis=0))


@pytest.mark.parametrize(("low", "high", "followed"), [(7, 7, [7]), (2, 9999, [0, 1])])
def test_tracks_only_rows_on_smaller_side_of_split(low, high, followed):
    trees = Trees(
        np.array(
            [(1, 0, low, high, 0, 0), (2, LEAF, 0, 0, 0, 0), (3, LEAF, 0, 0, 1, 0)],
            NODE_DTYPE,
        )
    )
    (routes,) = trees.descend(CodeTable(np.arange(5000, dtype=np.int32)[:, None]))
    assert routes.rows.tolist() == followed


def test_rows_in_large_groups_are_not_tracked_individually():
    property_ids = np.arange(9000, dtype=np.int32)
    splits = [(1, 0, 1, 1, 0, 0), (3, 1, 4, 4, 0, 0)]
    trees = Trees(
        np.array(
            sorted(splits + [(key, LEAF, 0, 0, key, 0) for key in (2, 6, 7)]),
            NODE_DTYPE,
        )
    )
    (routes,) = trees.descend(
        CodeTable(np.column_stack([property_ids % 3, property_ids]))
    )
    assert routes.rows.tolist() == [4]
    np.testing.assert_array_equal(
        routes.look_up(trees.values),
        [np.where(property_ids % 3 == 1, 6 + (property_ids == 4), 2)],
    )


@pytest.mark.parametrize("least_crowd", [1, 20, 200])
@pytest.mark.parametrize("n_lines", [1, 30], ids=["shared sums", "sums by tree"])
def test_grouped_and_per_row_routing_give_same_leaves_and_histograms(
    monkeypatch, least_crowd, n_lines
):
    monkeypatch.setattr(tree_nodes, "_LEAST_CROWD", least_crowd)
    rng = np.random.default_rng(least_crowd)
    nodes = []
    for tree, node in np.ndindex(30, 63):
        low = rng.integers(1, 7)
        split = rng.integers(3), low, rng.choice([low, low + 3, 1000])
        nodes.append(
            (
                tree << NODE_BITS | node + 1,
                *((*split, 0, 0) if node < 31 else (LEAF, 0, 0, node, 0)),
            )
        )
    table = CodeTable(rng.integers(0, 6, (2000, 3), np.int32))
    trees = Trees(np.array(nodes, NODE_DTYPE))
    sums = rng.integers(1, 99, (3, n_lines, len(table)))
    node_indices = np.arange(len(nodes))

    def compute_histogram_cells(routes):
        sampling_args = (
            np.arange(len(table.codes)),
            table.slots > 0,
            mix64(node_indices.astype(np.uint64)),
            np.float64(0.4),
        )
        histogram = Histogram.merged(
            LeafSums(table, routes, sums, *sampling_args).histograms(node_indices)
        )
        return dict(zip(histogram.keys.tolist(), histogram.sums.T.tolist()))

    for ensemble in (trees, trees.given(1, 3)):
        (grouped_routes,), (per_row_routes,) = ensemble.descend(
            table
        ), ensemble.descend(table, least_crowd=np.inf)
        assert grouped_routes.crowds and not per_row_routes.crowds
        np.testing.assert_array_equal(
            grouped_routes.look_up(node_indices), per_row_routes.look_up(node_indices)
        )
        np.testing.assert_array_equal(
            ensemble.total(table), per_row_routes.look_up(ensemble.values).sum(axis=0)
        )
        assert compute_histogram_cells(grouped_routes) == compute_histogram_cells(
            per_row_routes
        )
