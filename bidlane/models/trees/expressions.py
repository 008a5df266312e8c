"""Compile small trees to nested SQL conditionals that score rows in the JVM without assembling feature vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from bidlane.models.trees.binning import Bins
from bidlane.models.trees.nodes import BinaryTree

# Limit expression size: Spark plans and compiles every node, and each tree nests the sum one level deeper.
_MOST_NODES = 2_000
_MAX_TREES = 50


def can_inline_trees(trees: Sequence[BinaryTree]) -> bool:
    return (
        len(trees) <= _MAX_TREES
        and sum(len(tree.nodes) for tree in trees) <= _MOST_NODES
    )


def build_leaf_expression(
    tree: BinaryTree, bins: Bins, positions: Sequence[str], node_values: Sequence[float]
) -> Column:
    """Build a column that looks up a row's leaf in `node_values`. `positions` holds one SQL expression per feature."""

    def build_subtree_sql(node: int) -> str:
        feature, edge, left = (
            int(tree[field][node]) for field in ("feature", "edge", "left")
        )
        if left == node:
            return f"double('{node_values[node]}')"
        left_condition = (
            f"float({positions[feature]}) < float('{bins.thresholds[feature][edge]}')"
        )
        return f"if({left_condition}, {build_subtree_sql(left)}, {build_subtree_sql(left + 1)})"

    return expr(build_subtree_sql(0))
