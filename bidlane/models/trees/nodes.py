"""Array-backed binary trees over binned features, serialized as one table row per tree."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

_INT_FIELDS = ("feature", "edge", "left", "depth")
_FLOAT_FIELDS = ("weight", "gain", "value")
_NODE_DTYPE = np.dtype(
    [
        *((name, np.int64) for name in _INT_FIELDS),
        *((name, np.float64) for name in _FLOAT_FIELDS),
    ]
)
_MAX_BIN_INDEX = 255
# Rows are routed through a tree in batches so the working arrays stay in the CPU cache.
_ROUTING_BATCH_SIZE = 12_288

TREE_SCHEMA = ", ".join(
    [
        "tree long",
        *(f"`{name}` array<long>" for name in _INT_FIELDS),
        *(f"{name} array<double>" for name in _FLOAT_FIELDS),
    ]
)


class BinaryTree:
    """Decision tree that routes a row to node `left`, or to `left + 1` if its bin for `feature` exceeds `edge`.

    A leaf is its own left child and has an edge that no bin exceeds, so all rows can take the same number of steps.
    Internal nodes also retain their `weight` and `value` to support post-pruning.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    def __getitem__(self, field: str) -> np.ndarray:
        return self.nodes[field]

    @classmethod
    def leaf(cls, depth: int = 0) -> "BinaryTree":
        return cls(_create_leaves(np.arange(1), depth))

    @property
    def depth(self) -> int:
        return int(self["depth"][-1] - self["depth"][0])

    def split(
        self,
        parents: np.ndarray,
        features: np.ndarray,
        edges: np.ndarray,
        gains: np.ndarray,
    ) -> np.ndarray:
        """Split the given leaves of the deepest level and return the child IDs, alternating left and right."""
        children = np.arange(len(self.nodes), len(self.nodes) + 2 * len(parents))
        for field, values in {
            "feature": features,
            "edge": edges,
            "gain": gains,
            "left": children[::2],
        }.items():
            self[field][parents] = values
        self.nodes = np.concatenate(
            [self.nodes, _create_leaves(children, self["depth"][-1] + 1)],
            dtype=_NODE_DTYPE,
        )
        return children

    def pruned(self, max_depth: int, min_weight: float) -> "BinaryTree":
        """Return a copy in which nodes at or beyond `max_depth`, or with weight below `min_weight`, become leaves."""
        nodes = self.nodes.copy()
        leaf_ids = np.flatnonzero(
            (self["depth"] >= max_depth) | (self["weight"] < min_weight)
        )
        nodes["left"][leaf_ids], nodes["edge"][leaf_ids] = leaf_ids, _MAX_BIN_INDEX
        return BinaryTree(nodes)

    def leaves_when_pruned(self, max_depth: int, min_weight: float) -> np.ndarray:
        """Return a boolean mask of the reachable leaves in the `pruned` tree."""
        is_internal = (self["left"] > np.arange(len(self.nodes))) & (
            self["depth"] < max_depth
        )
        is_internal &= self["weight"] >= min_weight
        is_reachable = np.arange(len(self.nodes)) == 0
        is_reachable[self["left"][is_internal, None] + [0, 1]] = True
        return is_reachable & ~is_internal

    def step(self, binned: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Route each row of `binned` one level down from its current node."""
        row_bins = binned.take(
            np.arange(0, binned.size, binned.shape[1]) + self["feature"].take(nodes)
        )
        return self["left"].take(nodes) + (row_bins > self["edge"].take(nodes))

    def reach(self, binned: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each row."""
        leaves = np.zeros(len(binned), np.int64)
        n_features = binned.shape[1]
        depth = self.depth
        if not depth:
            return leaves
        features = self["feature"].copy()
        edges = self["edge"].astype(np.uint8)
        left_ids = self["left"].copy()
        for start in range(0, len(binned), _ROUTING_BATCH_SIZE):
            batch = np.ascontiguousarray(binned[start : start + _ROUTING_BATCH_SIZE])
            row_starts = np.arange(0, batch.size, n_features)
            nodes = left_ids[0] + (batch[:, features[0]] > edges[0])
            for _ in range(depth - 1):
                flat_idx = features.take(nodes)
                flat_idx += row_starts
                goes_right = batch.take(flat_idx) > edges.take(nodes)
                nodes = left_ids.take(nodes)
                nodes += goes_right
            leaves[start : start + len(batch)] = nodes
        return leaves

    def predict(self, binned: np.ndarray) -> np.ndarray:
        return self["value"].take(self.reach(binned))


def serialize_trees(trees: Mapping[int, BinaryTree]) -> pa.Table:
    """Convert trees keyed by ID to an Arrow table matching `TREE_SCHEMA`, with one row per tree."""
    types = {
        field: pa.list_(pa.from_numpy_dtype(_NODE_DTYPE[field]))
        for field in _NODE_DTYPE.names
    }
    fields = {
        field: pa.array([tree[field].copy() for tree in trees.values()], dtype)
        for field, dtype in types.items()
    }
    return pa.table({"tree": pa.array(list(trees), pa.int64()), **fields})


def deserialize_trees(table: pa.Table) -> dict[int, BinaryTree]:
    """Rebuild trees from the output of `serialize_trees`, ordered by tree ID."""
    table = table.sort_by("tree")
    fields = (
        [table[field][idx].values.to_numpy() for field in _NODE_DTYPE.names]
        for idx in range(len(table))
    )
    trees = (
        BinaryTree(np.rec.fromarrays(arrays, _NODE_DTYPE).view(_NODE_DTYPE, np.ndarray))
        for arrays in fields
    )
    return dict(zip(table["tree"].to_pylist(), trees))


def _create_leaves(node_ids: np.ndarray, depth: int) -> np.ndarray:
    nodes = np.zeros(len(node_ids), _NODE_DTYPE)
    nodes["left"], nodes["edge"], nodes["depth"] = node_ids, _MAX_BIN_INDEX, depth
    return nodes
