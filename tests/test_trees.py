"""Tests that batch tree evaluation matches row-by-row traversal."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from pitchcast.models.trees import Cut, Tree, sum_leaves

NODE_TYPE = pa.struct(
    {
        "feature_index": pa.int32(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "leaf_value": pa.float64(),
        "n_rows": pa.int64(),
    }
)


def make_random_tree(rng, n_splits):
    """Return the nodes of a random tree, with the root first and the rest in random order."""
    node_ids = rng.sample(range(1, 2 * n_splits + 1), 2 * n_splits)
    nodes = [
        {"leaf_value": rng.random(), "n_rows": rng.randrange(2, 40)}
        for _ in [0, *node_ids]
    ]
    leaves = [0]
    while node_ids:
        left, right = node_ids.pop(), node_ids.pop()
        split = {
            "feature_index": rng.randrange(4),
            "threshold": float(rng.randrange(9)),
        }
        nodes[leaves.pop(rng.randrange(len(leaves)))].update(
            split, left_child=left, right_child=right
        )
        leaves += [left, right]
    return nodes


def traverse_tree(nodes, row, cut):
    node, depth = nodes[0], 0
    while (
        "threshold" in node
        and depth < cut.max_depth
        and node["n_rows"] >= cut.min_samples_split
    ):
        side = (
            "left_child"
            if row[node["feature_index"]] <= node["threshold"]
            else "right_child"
        )
        node, depth = nodes[node[side]], depth + 1
    return node["leaf_value"]


@pytest.mark.parametrize("n_rows", [1, 200])
def test_sum_leaves_matches_row_by_row_traversal(n_rows):
    rng = random.Random(5)
    forest = [
        make_random_tree(rng, n_splits)
        for n_splits in (0, 1, 20, 127, 128, 255, 256, 2000)
    ]
    trees = [
        Tree.from_nodes(i, pa.array(nodes, NODE_TYPE)) for i, nodes in enumerate(forest)
    ]
    values = [*range(9), math.inf, -math.inf]
    rows = [rng.choices(values, k=4) for _ in range(n_rows)]
    cuts = [
        Cut(),
        Cut(3),
        Cut(8, max_depth=4),
        Cut(5, max_depth=4),
        Cut(min_samples_split=5),
    ]
    result = sum_leaves(trees, np.array(rows, float), cuts)
    for row, sums in zip(rows, result):
        for cut, total in zip(cuts, sums, strict=True):
            leaves = [
                traverse_tree(nodes, row, cut)
                for nodes in forest[: min(cut.n_trees, len(forest))]
            ]
            assert total == np.cumsum(leaves)[-1]
