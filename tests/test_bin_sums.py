"""Test the gradient and Hessian histograms used to split boosted trees, using synthetic rows."""

import numpy as np

from bidlane.models.trees.binning import Bins
from bidlane.models.trees.newton import SplitCandidates, quantize
from tests.memory import measure_peak_memory


def test_bin_sums_cover_every_split_without_copying_rows_per_feature():
    rng = np.random.default_rng(4)
    edge_counts = [0, 255, 3, 0, *[1] * 40, 0]
    n_rows = 5_000
    splits = SplitCandidates(Bins([list(range(n_edges)) for n_edges in edge_counts]))
    node_ids = rng.integers(0, 3, n_rows)
    binned = np.column_stack(
        [rng.integers(0, n_edges + 1, n_rows) for n_edges in edge_counts]
    ).astype(np.uint8)
    derivatives = quantize(rng.normal(size=n_rows)) + 1j * quantize(
        rng.uniform(size=n_rows)
    )
    bin_sums = np.zeros((4, splits.bin_count), complex)
    _, peak_bytes = measure_peak_memory(
        lambda: splits.add_by_bin(bin_sums, binned, derivatives, node_ids)
    )

    goes_right = (binned[:, splits.feature] > splits.edge) | (
        np.arange(splits.count) == 0
    )
    expected = [
        derivatives[node_ids == node] @ goes_right[node_ids == node]
        for node in range(4)
    ]
    assert (
        np.array_equal(splits.accumulate(splits.histograms(bin_sums)), expected)
        and peak_bytes < binned.size
    )
    assert np.array_equal(
        splits.right_sums(splits.first_passed(binned), derivatives, node_ids, 4),
        expected,
    )
