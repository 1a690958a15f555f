"""Vectorized decision tree inference on a single Arrow batch."""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# When node indices fit in a byte, evaluating every split for every row is faster than traversal.
_SMALL_TREE = 256
_CACHED_TESTS = 2048
_LEAF = -1
# Serialized trees passed between tasks within one run. Saved models always store plain nodes.
PACKED_SCHEMA = "tree_no int, n_nodes int, fields binary"


class Cut(NamedTuple):
    """A sub-ensemble: the first ``n_trees`` trees, pruned by depth and by node size."""

    n_trees: float = math.inf
    max_depth: float = math.inf
    min_samples_split: int = 0

    def prunes_within(self, other: "Cut") -> bool:
        """Return whether every split that this cut keeps is also kept by ``other``."""
        is_within_depth = self.max_depth <= other.max_depth
        return is_within_depth and self.min_samples_split >= other.min_samples_split


@dataclass(frozen=True)
class Tree:
    """A decision tree in columnar form. Node 0 is the root.

    Every scoring worker holds all trees in memory, so the arrays are compact: thresholds and values
    are dictionary-encoded, and ``steps`` holds the offsets from each node to its two children.
    """

    tree_no: int
    feature: np.ndarray
    thresholds: np.ndarray
    threshold_no: np.ndarray
    values: np.ndarray
    value_no: np.ndarray
    steps: np.ndarray
    n_rows: np.ndarray | int
    depth: np.ndarray

    @classmethod
    def from_nodes(cls, tree_no: int, nodes: pa.StructArray) -> "Tree":
        def read_field(name: str, fill_value: int = 0) -> np.ndarray:
            return nodes.field(name).fill_null(fill_value).to_numpy()

        def dictionary_encode(name: str) -> tuple[np.ndarray, np.ndarray]:
            encoded = nodes.field(name).fill_null(0).dictionary_encode()
            return encoded.dictionary.to_numpy(), _downcast_integers(
                encoded.indices.to_numpy()
            )

        feature = read_field("feature_index", _LEAF)
        children = np.column_stack(
            [read_field("left_child"), read_field("right_child")]
        )
        offsets = (children - np.arange(len(nodes))[:, None]) * (feature != _LEAF)[
            :, None
        ]
        return cls(
            tree_no,
            _downcast_integers(feature),
            *dictionary_encode("threshold"),
            *dictionary_encode("leaf_value"),
            steps=_downcast_integers(offsets),
            n_rows=(
                _downcast_integers(read_field("n_rows"))
                if "n_rows" in nodes.type.names
                else 0
            ),
            depth=_downcast_integers(_compute_node_depths(feature != _LEAF, children)),
        )

    def packed(self) -> pa.RecordBatch:
        """Serialize to a ``PACKED_SCHEMA`` row, which Spark transfers without per-node overhead."""
        metadata = {"tree_no": self.tree_no, "n_nodes": len(self.feature)}
        columns = {
            name: pa.array([value], pa.int32()) for name, value in metadata.items()
        }
        return pa.record_batch(columns | {"fields": [pickle.dumps(vars(self))]})

    def nodes(self) -> pa.StructArray:
        """Reconstruct the node array that a fitted tree was built from."""
        is_leaf = self.feature == _LEAF
        left, right = (self.steps.T + np.arange(len(is_leaf))).astype(np.int32)
        fields = {
            "feature_index": pa.array(self.feature.astype(np.int32), mask=is_leaf),
            "threshold": pa.array(self.thresholds[self.threshold_no], mask=is_leaf),
            "left_child": pa.array(left, mask=is_leaf),
            "right_child": pa.array(right, mask=is_leaf),
            "leaf_value": pa.array(self.values[self.value_no]),
            "n_rows": pa.array(self.n_rows.astype(np.int64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def walk(
        self, columns: np.ndarray, cut: Cut, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf index, traversing level by level from ``start_nodes``."""
        is_split = self._splits(cut)
        n_rows = np.intp(columns.shape[1])
        row_indices = np.arange(n_rows)
        nodes = start_nodes
        leaves = np.empty_like(start_nodes)
        while len(row_indices):
            if not (is_active := is_split.take(nodes)).all():
                leaves[row_indices] = nodes
                active_indices = np.flatnonzero(is_active)
                row_indices = row_indices.take(active_indices)
                nodes = nodes.take(active_indices)
            inputs = columns.take(self.feature.take(nodes) * n_rows + row_indices)
            goes_right = inputs > self.thresholds.take(self.threshold_no.take(nodes))
            nodes = nodes + self.steps.take(2 * nodes + goes_right)
        return leaves

    def blend(
        self, evaluate_split: Callable[[int, float], np.ndarray], cut: Cut
    ) -> np.ndarray:
        """Return the same leaves as ``walk``, evaluating both subtrees of each node and selecting.

        The selection is branchless byte arithmetic, which processes many rows per instruction.
        """
        fields = (
            self._splits(cut),
            self.feature,
            self.thresholds[self.threshold_no],
            self.steps,
        )
        is_split, feature, threshold, offsets = (field.tolist() for field in fields)

        def find_leaves(node: int) -> np.ndarray:
            if not is_split[node]:
                return np.uint8(node)
            left, right = [find_leaves(node + offset) for offset in offsets[node]]
            return left ^ (left ^ right) * evaluate_split(
                feature[node], threshold[node]
            )

        return find_leaves(0)

    def _splits(self, cut: Cut) -> np.ndarray:
        is_split = (self.feature != _LEAF) & (self.n_rows >= cut.min_samples_split)
        return (
            is_split
            if cut.max_depth == math.inf
            else is_split & (self.depth < cut.max_depth)
        )


def unpack_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize fitted trees from ``PACKED_SCHEMA`` into rows of ``tree_no`` and ``nodes``."""
    for batch in batches:
        for i, fields in enumerate(batch["fields"]):
            nodes = Tree(**pickle.loads(fields.as_buffer())).nodes()
            node_list = pa.ListArray.from_arrays([0, len(nodes)], nodes)
            yield pa.record_batch(
                {"tree_no": batch["tree_no"][i : i + 1], "nodes": node_list}
            )


def _compute_node_depths(is_split: np.ndarray, children: np.ndarray) -> np.ndarray:
    depths = np.zeros(len(is_split), np.intp)
    frontier = np.zeros(1, np.intp)
    for depth in range(1, len(is_split)):
        if not len(frontier := children[frontier[is_split[frontier]]].ravel()):
            break
        depths[frontier] = depth
    return depths


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))


def sum_leaves(
    trees: Sequence[Tree], inputs: np.ndarray, cuts: Sequence[Cut]
) -> np.ndarray:
    """Sum the leaf values across trees for each row of ``inputs`` and each cut.

    Values are added in tree order, so a row's sum does not depend on the other rows in the batch.
    """
    columns = np.ascontiguousarray(inputs.T)

    @lru_cache(_CACHED_TESTS)
    def evaluate_split(feature: int, threshold: float) -> np.ndarray:
        return (columns[feature] > threshold).view(np.uint8)

    # Process stricter pruning settings first, so later traversals can resume from their leaves.
    cuts_by_pruning = defaultdict(list)
    for cut in sorted(
        cuts, key=lambda cut: (cut.max_depth, -cut.min_samples_split, -cut.n_trees)
    ):
        cuts_by_pruning[cut._replace(n_trees=math.inf)].append(cut)

    totals = {pruning: np.zeros(len(inputs)) for pruning in cuts_by_pruning}
    sums = {
        cut: totals[pruning]
        for pruning, pending in cuts_by_pruning.items()
        for cut in pending
    }
    roots = np.zeros(len(inputs), np.intp)
    for tree in trees:
        traversals = []
        for pruning, pending in cuts_by_pruning.items():
            while pending and pending[-1].n_trees <= tree.tree_no:
                sums[pending.pop()] = totals[pruning].copy()
            if not pending or tree.tree_no < 0:
                continue
            if len(tree.feature) <= _SMALL_TREE:
                totals[pruning] += tree.values[tree.value_no].take(
                    tree.blend(evaluate_split, pruning)
                )
            else:
                resume_points = (
                    leaves
                    for other, leaves in reversed(traversals)
                    if other.prunes_within(pruning)
                )
                leaves = tree.walk(columns, pruning, next(resume_points, roots))
                traversals.append((pruning, leaves))
                totals[pruning] += tree.values.take(tree.value_no.take(leaves))
    return np.stack([sums[cut] for cut in cuts]).T
