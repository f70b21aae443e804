"""Find the best splits for a batch of nodes using histogram subtraction.

A histogram holds a node's target statistics for each value of each predictor. Sibling histograms
add up to their parent's, so Spark aggregates only the smaller sibling and the larger one is derived
by subtraction. All sums are 64-bit integers, so the subtraction is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.models.tree import Split
from creditroll.models.tree_routing import UNROUTED_ID
from creditroll.models.tree_sums import Finding, SplitRequest, NodeRef, TargetStats

SUM_COLUMNS = ("n", "total", "squares", "cell_squares")

# Maximum total histogram bins per pass. They use 64 MB and are retained until the next pass ends.
BINS_PER_PASS = 2**21

Router = Callable[[Sequence[NodeRef]], tuple[DataFrame, list[int]]]


class HistogramSplitSearch:
    """Evaluate candidate splits on histograms collected to the driver.

    `values` maps each predictor to its categorical levels or its sorted distinct numeric values.
    `route` returns the cells with their destination ID (`stop`), and the destination ID of each
    node. Cell sums are expressed in multiples of `unit` billionths.
    """

    def __init__(
        self, route: Router, values: dict[str, Sequence], n_categorical: int, unit: int
    ):
        self._route, self._unit = route, unit
        self._bins = [
            (name, value) for name, bin_values in values.items() for value in bin_values
        ]
        offsets = [0, *accumulate(map(len, values.values()))]
        self._slices = [slice(*pair) for pair in pairwise(offsets)]
        self._numbers = dict(list(enumerate(values.values()))[n_categorical:])
        self._first_number = offsets[n_categorical]
        self._has_test = ~np.isin(np.arange(len(self._bins)), offsets[:n_categorical])
        self._parents: dict[tuple, np.ndarray] = {}

    @property
    def nodes_per_pass(self) -> int:
        return max(BINS_PER_PASS // len(self._bins), 1)

    def best_splits(self, nodes: Sequence[SplitRequest]) -> list[Finding | None]:
        """Return the highest-gain valid split for each node, or None if none reduces its error."""
        histograms = self._histograms(nodes)
        left_sums = histograms.copy()
        for predictor in self._numbers:
            predictor_sums = left_sums[:, self._slices[predictor]]
            np.cumsum(predictor_sums, axis=1, out=predictor_sums)

        results: list[Finding | None] = [None] * len(nodes)
        candidates = np.argwhere(
            self._may_be_best(nodes, histograms, left_sums)
        ).tolist()
        for node_idx, group in groupby(candidates, itemgetter(0)):
            stats = nodes[node_idx].sums, histograms[node_idx], left_sums[node_idx]
            best = max(
                (self._finding(bin_idx, *stats) for _, bin_idx in group),
                key=Finding.gain,
            )
            if (
                best.passing.total * best.failing.n
                != best.failing.total * best.passing.n
            ):
                results[node_idx] = best
        return results

    def _histograms(self, nodes: Sequence[SplitRequest]) -> np.ndarray:
        def get_parent_histogram(ref: NodeRef) -> np.ndarray | None:
            return self._parents.get(ref.at(ref.node_id // 2).key)

        def select_node_to_aggregate(ref: NodeRef) -> NodeRef:
            """Return the smaller sibling if the parent histogram is cached, else the given node."""
            if get_parent_histogram(ref) is None:
                return ref
            sibling_ids = sorted([ref.node_id, ref.node_id ^ 1])
            return ref.at(
                min(sibling_ids, key=lambda node_id: ref.tree.nodes[node_id].n_rows)
            )

        node_refs = [node.place for node in nodes]
        sources = list(map(select_node_to_aggregate, node_refs))
        source_histograms = self._sum(
            list({source.key: source for source in sources}.values())
        )
        histograms = np.stack([source_histograms[source.key] for source in sources])
        for hist, ref, source in zip(histograms, node_refs, sources, strict=True):
            if source.node_id != ref.node_id:
                np.subtract(get_parent_histogram(ref), hist, out=hist)
        self._parents = {
            ref.key: hist for ref, hist in zip(node_refs, histograms, strict=True)
        }
        return histograms

    def _sum(self, node_refs: Sequence[NodeRef]) -> dict[tuple, np.ndarray]:
        """Aggregate the histograms of all given nodes in a single Spark job."""
        cells, dest_ids = self._route(node_refs)
        codes = (
            f"posexplode(if(stop = {UNROUTED_ID}, NULL, codes)) AS (predictor, code)"
        )
        binned = cells.selectExpr("stop", codes, *SUM_COLUMNS).groupBy(
            "stop", "predictor", "code"
        )
        arrow_table = binned.agg(*map(F.sum, SUM_COLUMNS)).toArrow()
        dest_id, predictor, code, *sums = [values.to_numpy() for values in arrow_table]

        bins = code - 1
        for index, values in self._numbers.items():
            bins[predictor == index] = np.searchsorted(values, code[predictor == index])
        bins = (
            bins.astype(int)
            + np.array([span.start for span in self._slices])[predictor]
        )
        node_indices = np.zeros(max(dest_ids) + 1, int)
        node_indices[dest_ids] = np.arange(len(dest_ids))
        histograms = np.zeros(
            (len(node_refs), len(self._bins), len(SUM_COLUMNS)), np.int64
        )
        histograms[node_indices[dest_id], bins] = np.stack(sums, axis=1)
        return {ref.key: hist for ref, hist in zip(node_refs, histograms, strict=True)}

    def _may_be_best(
        self,
        nodes: Sequence[SplitRequest],
        histograms: np.ndarray,
        left_sums: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of valid splits within floating-point error of each node's best gain."""
        stats = [
            (node.sums.n, node.sums.total // self._unit, node.least_rows)
            for node in nodes
        ]
        node_n, node_total, min_rows = np.array(stats, float).T[:, :, None]
        n, total = left_sums[..., 0], left_sums[..., 1]
        is_valid = (np.minimum(n, node_n - n) >= min_rows) & (histograms[..., 0] > 0)
        is_valid &= self._has_test
        weights = is_valid / np.sqrt(np.maximum(n * (node_n - n), 1))
        observed = total * node_n
        expected = node_total * n
        contrast = np.abs(observed - expected)
        tolerance = 1e-14 * (np.abs(observed) + np.abs(expected))
        best_lower_bound = ((contrast - tolerance) * weights).max(axis=1, keepdims=True)
        return is_valid & ((contrast + tolerance) * weights >= best_lower_bound)

    def _finding(
        self,
        bin_idx: int,
        node_stats: TargetStats,
        hist: np.ndarray,
        left_sums: np.ndarray,
    ) -> Finding:
        name, value = self._bins[bin_idx]
        if bin_idx < self._first_number:
            split = Split(name, level=value)
        else:
            _, next_value = self._bins[
                bin_idx + 1 + hist[bin_idx + 1 :, 0].nonzero()[0][0]
            ]
            split = Split(name, threshold=(value + next_value) / 2)
        left_stats = TargetStats.of_units(self._unit, *left_sums[bin_idx].tolist())
        return Finding(split, left_stats, node_stats.without(left_stats))
