"""Distributed split search: score all candidate splits for many nodes and trees in one pass.

The input is scanned once and pre-aggregated into cells, one per tree and combination of predictor
values. Each pass routes the cells to the nodes being searched and aggregates their histograms,
following Panda et al. (2009). Small histograms of 64-bit sums are evaluated by `split_histograms`.
If numeric predictors have high cardinality or the sums require decimals, splits are evaluated in
Spark instead. Both paths produce identical trees.

MLlib's tree is not used: it takes thresholds from a sample, lacks cost-complexity pruning, and
needs a separate run over the data for each resample.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.frames import column, columns, nested_literal, create_local_df
from creditroll.functions.arithmetic import ROUNDING_TOLERANCE
from creditroll.functions.indicators import level_index
from creditroll.models.split_histograms import SUM_COLUMNS, HistogramSplitSearch
from creditroll.models.tree import ROOT, RegressionTree, Split
from creditroll.models.tree_routing import (
    UNROUTED_ID,
    EncodedSplitCondition,
    RoutingTable,
)
from creditroll.models.tree_sums import (
    DECIMALS,
    SCALE,
    Finding,
    SplitRequest,
    NodeRef,
    TargetStats,
)
from creditroll.operators.cleaning import drop_incomplete_rows
from creditroll.operators.encoding import fit_levels
from creditroll.scratch import materialize

# Index of the tree trained on the full dataset. Trees trained on resamples are numbered from 1.
ALL_ROWS = 0

CELLS_PER_TASK = 25_000

# Limits the data broadcast and collected per pass. Remaining nodes are deferred to the next pass.
NODES_PER_PASS = 16_384

# Maximum number of distinct numeric values for which histograms are collected to the driver.
MOST_NUMBERS = 20_000

# To fit 38-digit decimal precision, squares are summed in two parts: `whole_squares` for the
# target's integer part, and `rest_squares` for the remainder, in squared billionths.
_DECIMAL_SUMS = ("n", "total", "whole_squares", "rest_squares", "cell_squares")

# `tests` has one row per node (`stop`), predictor and valid split. A categorical split sends rows
# equal to a value to the left child, and a numeric split sends rows up to that value. Using a SQL
# string requires only one JVM call per pass.
_TESTS = """
    WITH histograms AS (
        SELECT stop, predictor, value, predictor >= :categories AS is_number,
            sum(n) AS n, sum(total) AS total, sum(whole_squares) AS whole_squares,
            sum(rest_squares) AS rest_squares, sum(cell_squares) AS cell_squares
        FROM {cells} LATERAL VIEW posexplode(if(stop = :dead_end, NULL, codes)) AS predictor, value
        GROUP BY stop, predictor, value),
    passing AS (
        SELECT stop, predictor, value, is_number,
            sum(n) OVER node AS node_n, sum(total) OVER node AS node_total,
            if(is_number, (value + lead(value) OVER upto) / 2, NULL) AS threshold,
            if(is_number, sum(n) OVER upto, n) AS n,
            if(is_number, sum(total) OVER upto, total) AS total,
            if(is_number, sum(whole_squares) OVER upto, whole_squares) AS whole_squares,
            if(is_number, sum(rest_squares) OVER upto, rest_squares) AS rest_squares,
            if(is_number, sum(cell_squares) OVER upto, cell_squares) AS cell_squares
        FROM histograms WINDOW upto AS (PARTITION BY stop, predictor ORDER BY value),
            node AS (PARTITION BY stop, predictor ORDER BY value
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
    tests AS (
        SELECT *, pow(total * node_n - node_total * n, 2) / node_n / n / (node_n - n) AS gain
        FROM passing WHERE (is_number OR value > 1)
            AND least(n, node_n - n) >= from_json(:leaf, 'array<int>')[stop])
"""

_BEST_TEST_PER_PREDICTOR = f"""{_TESTS},
    compared AS (SELECT *, max(gain) OVER (PARTITION BY stop, predictor) AS best FROM tests)
    SELECT stop, predictor, max(gain) AS gain, min(value) AS value, min(threshold) AS threshold,
        min_by(n, value) AS n, min_by(total, value) AS total,
        min_by(whole_squares, value) AS whole_squares, min_by(rest_squares, value) AS rest_squares,
        min_by(cell_squares, value) AS cell_squares
    FROM compared WHERE gain > best * (1 - {ROUNDING_TOLERANCE})
    GROUP BY stop, predictor
"""


@dataclass(frozen=True)
class TreeSpec:
    """Target column, predictor columns and stopping criteria for a regression tree.

    Ties between splits are broken by the order of `predictors`, then by the smaller value. As in
    dummy encoding, the first level of a categorical predictor has no candidate split.
    """

    target: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    least_rows_to_split: int = 20
    least_rows_per_leaf: int = 7
    greatest_depth: int = 30

    @property
    def predictors(self) -> tuple[str, ...]:
        return self.categories + self.numbers


class Resamples(NamedTuple):
    """`count` resampled training sets. The `draws` array holds a row's sample count in each."""

    count: int
    draws: Column


class SplitSearch:
    """Split search for one tree on all complete rows and one tree per resample.

    `roots` holds the root target statistics of each non-empty tree.
    """

    def __init__(
        self, df: DataFrame, spec: TreeSpec, resamples: Resamples | None = None
    ):
        self.spec = spec
        self.n_trees = 1 + (resamples.count if resamples else 0)
        counts_df = materialize(_count_outcomes(df, spec, resamples))
        self._levels = fit_levels(counts_df, spec.categories) if spec.categories else {}
        codes = [
            level_index(column(name), self._levels[name]) for name in spec.categories
        ]
        encoded = F.array(
            *[code.cast("double") for code in [*codes, *columns(spec.numbers)]]
        )
        self._outcomes = counts_df.select(
            encoded.alias("codes"), "_target", "_drawn", "_held_out"
        )

        numeric_values = _collect_distinct_numeric_values(counts_df, spec.numbers)
        unit = _find_int64_unit(counts_df)
        self._unit = None if numeric_values is None else unit
        cells = materialize(self._sum_cells(self._unit))
        sum_exprs = [F.sum(name).alias(name) for name in cells.columns[2:]]
        tree_stats = (
            cells.groupBy("tree_no")
            .agg(F.count("*").alias("cells"), *sum_exprs)
            .collect()
        )
        self.roots = {row.tree_no: self._to_sums(row.asDict()) for row in tree_stats}
        self._cells = cells.coalesce(
            sum(row.cells for row in tree_stats) // CELLS_PER_TASK + 1
        )

        self._histograms = None
        self.nodes_per_pass = NODES_PER_PASS
        if self._unit:
            route = partial(self._route, self._cells)
            values = {**self._levels, **numeric_values}
            self._histograms = HistogramSplitSearch(
                route, values, len(self._levels), self._unit
            )
            self.nodes_per_pass = min(NODES_PER_PASS, self._histograms.nodes_per_pass)

    def best_splits(self, nodes: Sequence[SplitRequest]) -> list[Finding | None]:
        """Return the highest-gain valid split for each node, or None if none reduces its error."""
        if self._histograms:
            return self._histograms.best_splits(nodes)
        splits_df, dest_ids = self._search(_BEST_TEST_PER_PREDICTOR, self._cells, nodes)
        candidates = {dest_id: [] for dest_id in dest_ids}
        for row in splits_df.toArrow().to_pylist():
            candidates[row["stop"]].append(row)
        return [
            self._best_of(candidates[dest_id], node)
            for dest_id, node in zip(dest_ids, nodes, strict=True)
        ]

    def first_splits(self) -> DataFrame:
        """Return each valid root split on the full dataset and its relative squared error gain."""
        root = self.roots.get(ALL_ROWS)
        root_ref = NodeRef(ALL_ROWS, None, ROOT, RegressionTree({}))
        root_error = root.to_node().squared_error * SCALE**2 if root else 0
        nodes = (
            [SplitRequest(root_ref, root, max(self.spec.least_rows_per_leaf, 1))]
            if root
            else []
        )
        splits_df, _ = self._search(
            f"{_TESTS} FROM tests", self._sum_cells(None), nodes
        )

        predictor = F.col("predictor")
        scale = float(SCALE)
        levels = nested_literal(list(self._levels.values()), "array<array<string>>")
        level = F.when(
            ~F.col("is_number"), levels[predictor][F.col("value").cast("int") - 1]
        )
        n_left, total_left = F.col("n"), F.col("total")
        n_right = F.col("node_n") - n_left
        total_right = F.col("node_total") - total_left
        return splits_df.select(
            nested_literal(self.spec.predictors, "array<string>")[predictor].alias(
                "split_column"
            ),
            level.alias("split_level"),
            F.col("threshold").alias("split_threshold"),
            n_left.alias("n_pass"),
            (total_left / scale / n_left).alias("mean_pass"),
            n_right.alias("n_fail"),
            (total_right / scale / n_right).alias("mean_fail"),
            F.try_divide("gain", F.lit(float(root_error))).alias("gain"),
        )

    def held_out_predictions(self, leaves: Sequence[NodeRef]) -> DataFrame:
        """Predict the held-out rows of each resample without rescanning the input.

        Returns each leaf's `tree_no`, `candidate_no` (its `walk`) and `prediction`, along with each
        `actual` value routed to the leaf and its row count, `n`.
        """
        held_out_df = self._outcomes.select(
            "codes",
            F.col("_target").alias("actual"),
            F.posexplode("_held_out").alias("tree_no", "n"),
        )
        routed_df, dest_ids = self._route(held_out_df.filter(F.col("n") > 0), leaves)
        rows = [
            (dest_id, leaf.walk, leaf.tree.nodes[leaf.node_id].mean)
            for dest_id, leaf in zip(dest_ids, leaves, strict=True)
        ]
        schema = "stop int, candidate_no int, prediction double"
        return routed_df.join(
            F.broadcast(create_local_df(routed_df.sparkSession, rows, schema)), "stop"
        )

    def _sum_cells(self, unit: int | None) -> DataFrame:
        """Aggregate cell sums in multiples of `unit` billionths, or as decimals if it is None."""
        n = F.col("n")
        decimal_target = F.col("_target").cast("decimal(27, 9)")
        if unit:
            target = (decimal_target * (SCALE // unit)).cast("long")
            squares = [
                F.sum(n * target * target),
                F.ceil(F.sum(n * target) ** 2 / F.sum(n)),
            ]
        else:
            target = (decimal_target * SCALE).cast("decimal(38, 0)")
            rounded = F.round(decimal_target)
            remainder = n * (target - rounded * SCALE) * (target + rounded * SCALE)
            squares = [
                F.sum(n * rounded * rounded),
                F.sum(remainder),
                F.sum(n * target) ** 2 / F.sum(n),
            ]
        sum_cols = SUM_COLUMNS if unit else _DECIMAL_SUMS
        sum_exprs = zip([F.sum(n), F.sum(n * target), *squares], sum_cols, strict=True)
        codes = [F.col("codes")[index] for index in range(len(self.spec.predictors))]
        return (
            self._outcomes.select(
                "codes", "_target", F.posexplode("_drawn").alias("tree_no", "n")
            )
            .filter(n > 0)
            .groupBy("tree_no", *codes)
            .agg(
                F.array(*codes).alias("codes"),
                *[expr.alias(name) for expr, name in sum_exprs],
            )
            .select("tree_no", "codes", *sum_cols)
        )

    def _search(
        self, statement: str, cells: DataFrame, nodes: Sequence[SplitRequest]
    ) -> tuple[DataFrame, list[int]]:
        """Run `statement` on the routed cells. Return the result and each node's destination ID."""
        cells, dest_ids = self._route(cells, [node.place for node in nodes])
        min_rows = [0] * (max(dest_ids, default=0) + 1)
        for dest_id, node in zip(dest_ids, nodes, strict=True):
            min_rows[dest_id] = node.least_rows
        params = {
            "categories": len(self._levels),
            "leaf": str(min_rows),
            "dead_end": UNROUTED_ID,
        }
        return cells.sparkSession.sql(statement, args=params, cells=cells), dest_ids

    def _route(
        self, df: DataFrame, node_refs: Iterable[NodeRef]
    ) -> tuple[DataFrame, list[int]]:
        """Return the rows with their destination ID (`stop`), and each node's destination ID."""
        routing_table = RoutingTable(self.n_trees, self._to_code_test)
        dest_ids = list(map(routing_table.add, node_refs))
        return routing_table.with_stops(df), dest_ids

    def _to_code_test(self, split: Split) -> EncodedSplitCondition:
        predictor = self.spec.predictors.index(split.column)
        if split.column in self._levels:
            return EncodedSplitCondition(
                predictor, self._levels[split.column].index(split.level) + 1, sign=0
            )
        return EncodedSplitCondition(predictor, split.threshold, sign=-1)

    def _best_of(
        self, candidates: Sequence[dict], node: SplitRequest
    ) -> Finding | None:
        """Return the best split, using exact sums to compare gains within rounding tolerance."""
        min_gain = max((row["gain"] for row in candidates), default=0) * (
            1 - ROUNDING_TOLERANCE
        )
        top_splits = []
        for row in sorted(candidates, key=lambda row: row["predictor"]):
            if row["gain"] > min_gain:
                left_stats = self._to_sums(row)
                top_splits.append(
                    Finding(
                        self._to_split(row), left_stats, node.sums.without(left_stats)
                    )
                )
        return max(top_splits, key=Finding.gain, default=None)

    def _to_sums(self, row: dict) -> TargetStats:
        if self._unit:
            return TargetStats.of_units(
                self._unit, *[row[name] for name in SUM_COLUMNS]
            )
        n, total, whole_squares, rest_squares, cell_squares = [
            row[name] for name in _DECIMAL_SUMS
        ]
        return TargetStats(
            n,
            int(total),
            int(whole_squares) * SCALE**2 + int(rest_squares),
            cell_squares,
        )

    def _to_split(self, row: dict) -> Split:
        name = self.spec.predictors[row["predictor"]]
        if name in self._levels:
            return Split(name, level=self._levels[name][int(row["value"]) - 1])
        return Split(name, threshold=row["threshold"])


def _count_outcomes(
    df: DataFrame, spec: TreeSpec, resamples: Resamples | None
) -> DataFrame:
    """Count each tree's training and held-out rows, grouped by predictors and target."""
    complete_df = drop_incomplete_rows(df, [spec.target, *spec.predictors])
    train_exprs, held_out_exprs = ["count(*)"], ["0"]
    if resamples:
        complete_df = complete_df.withColumn("_draws", resamples.draws)
        train_exprs += [f"sum(_draws[{index}])" for index in range(resamples.count)]
        held_out_exprs += [
            f"count_if(_draws[{index}] = 0)" for index in range(resamples.count)
        ]
    return complete_df.groupBy(
        *columns(spec.predictors), column(spec.target).alias("_target")
    ).agg(
        F.array(*map(F.expr, train_exprs)).alias("_drawn"),
        F.array(*map(F.expr, held_out_exprs)).alias("_held_out"),
    )


def _collect_distinct_numeric_values(
    counts_df: DataFrame, cols: Sequence[str]
) -> dict[str, list[float]] | None:
    """Return sorted distinct values per column, or None if their count exceeds `MOST_NUMBERS`."""
    values = F.array(*[column(name).cast("double") for name in cols]).cast(
        "array<double>"
    )
    rows = counts_df.select(F.posexplode(values)).distinct().take(MOST_NUMBERS + 1)
    if len(rows) > MOST_NUMBERS:
        return None
    return {
        name: sorted(v for pos, v in rows if pos == i) for i, name in enumerate(cols)
    }


def _find_int64_unit(counts_df: DataFrame) -> int | None:
    """Return the target's last decimal place in billionths, if all sums in that unit fit in int64.

    Returns None if they do not fit or the input is empty. Raises `ValueError` if a sum could also
    overflow a 38-digit decimal, which for ratings happens at roughly 10^13 rows.
    """
    n = "double(array_max(_drawn))"
    magnitude = "(abs(_target) + 1)"
    fraction = (
        "substring_index(string(try_cast(abs(_target) AS decimal(27, 9)) + 1), '.', -1)"
    )
    n_rows, sum_bound, squares_bound, decimals = counts_df.selectExpr(
        f"sum({n})",
        f"sum({n} * {magnitude})",
        f"sum({n} * pow({magnitude}, 2))",
        f"max(length(trim(TRAILING '0' FROM {fraction})))",
    ).first()
    if not n_rows:
        return None
    if max(squares_bound, sum_bound * max(n_rows, SCALE) * SCALE) >= 1e36:
        raise ValueError("The targets are too large to be summed exactly")
    return (
        10 ** (DECIMALS - decimals) if squares_bound * 100**decimals < 2**62 else None
    )
