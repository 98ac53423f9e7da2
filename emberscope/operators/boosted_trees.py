"""Gradient-boosted trees on the sparse design table of :mod:`emberscope.operators.boosting`.

The method is Friedman's (*Greedy Function Approximation*, 2001) for the log loss, with leaves from one Newton step.
Spark's own boosted trees keep a number per row and feature, absent ones included; with an indicator per
neighbourhood, that grows with the square of the city. Here a row is the list of its codes, and each level of a tree
is one pass, which returns three sums per open node and code. Rows keep no state between passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberscope.operators.boosting import Codes, Fit, StumpBooster, blocks_of

# Each node is split ``DEPTH`` levels deep; node ``i`` has the children ``2 * i + 1`` (at or below) and ``2 * i + 2``.
DEPTH = 3
NODES = 2 ** DEPTH - 1

# The least sum of p * (1 - p) on either side of a split.
MIN_CURVATURE = 1.0

SUMS_SCHEMA = "place bigint, fires double, others double, curvature double"


@dataclass
class Tree:
    """The splits of a tree by node, None where all rows take the lower side, and the values of its leaves."""

    splits: list[tuple[str, float] | None]
    leaves: list[float]

    def value(self, features: Column, node: int = 0) -> Column:
        """The leaf value of a row, given the map of its nonzero features."""
        if node >= NODES:
            return F.lit(float(self.leaves[node - NODES]))
        if self.splits[node] is None:
            return self.value(features, 2 * node + 1)
        name, threshold = self.splits[node]
        found = F.coalesce(F.try_element_at(features, F.lit(name)), F.lit(0.0))
        return F.when(found <= threshold, self.value(features, 2 * node + 1)).otherwise(self.value(features, 2 * node + 2))


@dataclass
class TreeEnsemble:
    """Fitted trees; ``start`` is the log odds of the training rows."""

    start: float
    trees: list[Tree]

    def features(self) -> list[str]:
        return sorted({split[0] for tree in self.trees for split in tree.splits if split})

    def score(self, features: Column) -> Column:
        """The log odds of label 1, given the map of a row's nonzero features."""
        return reduce(add, [tree.value(features) for tree in self.trees], F.lit(float(self.start)))


class CodedTree:
    """A tree for rows of codes: per code, one bit for each node at which it takes another side than zero does."""

    def __init__(self, n_codes: int):
        self.sides = np.zeros(n_codes, dtype=np.uint8)
        self.at_zero = np.uint8(0)
        self.leaves = np.zeros(NODES + 1)

    def split(self, codes: Codes, node: int, code: int) -> None:
        threshold, bit = codes.edges[code], np.uint8(1 << node)
        zero_above = 0.0 > threshold
        self.at_zero |= bit * np.uint8(zero_above)
        of_feature = codes.segment == codes.segment[code]
        self.sides[of_feature & ((codes.edges > threshold) != zero_above)] |= bit

    def places(self, block: list[np.ndarray], depth: int) -> np.ndarray:
        """The place of each row among the nodes of a level."""
        y, _, group_of_row, codes, row_of_code, shared, group_of_shared = block
        own, common = np.append(self.sides, self.sides)[codes], self.sides[shared]
        rows, groups = np.zeros(len(y), np.uint8), np.zeros(int(group_of_row[-1]) + 1, np.uint8)
        for bits, found, at in ((rows, own, row_of_code), (groups, common, group_of_shared)):
            differs = np.flatnonzero(found)
            np.bitwise_or.at(bits, at[differs], found[differs])
        bits = ((rows | groups[group_of_row]) ^ self.at_zero).astype(np.int64)
        node = np.zeros(len(y), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + ((bits >> node) & 1)
        return node - (2 ** depth - 1)


def _level_sums(start: float, trees: list[CodedTree], current: CodedTree, depth: int, n_codes: int):
    """The ``mapInArrow`` function of one level: sums per open node and code, and per node under one more code."""
    nodes, width = 2 ** depth, n_codes + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, nodes * width))
        for block in blocks_of(batches):
            y, _, group_of_row, codes, row_of_code, shared, group_of_shared = block
            if not len(y):
                continue
            score = start + sum((tree.leaves[tree.places(block, DEPTH)] for tree in trees), np.zeros(len(y)))
            p = 1.0 / (1.0 + np.exp(-score))
            node, groups = current.places(block, depth), int(group_of_row[-1]) + 1
            code_at = node[row_of_code] * width + codes - n_codes * y[row_of_code].astype(np.int64)
            for total, weight in zip(sums, (y * (1.0 - p), (1 - y) * p, p * (1.0 - p))):
                total += np.bincount(code_at, weight[row_of_code], nodes * width)
                per_group = np.bincount(node * groups + group_of_row, weight, nodes * groups).reshape(nodes, groups)
                for of_node, w in zip(total.reshape(nodes, width), per_group):
                    of_node[:n_codes] += np.bincount(shared, w[group_of_shared], n_codes)
                    of_node[n_codes] += w.sum()
        held = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *[pa.array(s[held]) for s in sums]],
                                         names=["place", "fires", "others", "curvature"])

    return run


def best_gain(codes: Codes, sums: np.ndarray) -> tuple[int | None, np.ndarray, np.ndarray]:
    """The split of a node that lowers the loss most, or None, and the three sums below and above it.

    Ties on the gain (rounded to 9 places) go to the smallest feature name, then the smallest threshold.
    """
    totals = sums[:, -1]
    below = np.array([codes.below(s[:-1], t) for s, t in zip(sums, totals)])
    above = np.maximum(totals[:, None] - below, 0.0)
    valid = ~codes.is_last & (below[2] >= MIN_CURVATURE) & (above[2] >= MIN_CURVATURE)
    if not valid.any():
        return None, totals, totals
    gain = sum((side[0] - side[1]) ** 2 / np.maximum(side[2], MIN_CURVATURE) for side in (below, above))
    gain = np.where(valid, np.round(gain - (totals[0] - totals[1]) ** 2 / totals[2], 9), 0.0)
    at = int(np.argmax(gain))
    return (at, below[:, at], above[:, at]) if gain[at] > 0 else (None, totals, totals)


class TreeBooster:
    """Fits a :class:`TreeEnsemble` of ``trees`` trees; all but the first count by ``step``."""

    def __init__(self, trees: int = 20, step: float = 0.1, label: str = "fire"):
        self.trees = trees
        self.step = step
        self.label = label

    def fit(self, rows: DataFrame, row_keys: list[str], row_entries: DataFrame,
            group_keys: list[str], group_entries: DataFrame) -> TreeEnsemble:
        """Trees for all ``rows``; the arguments are those of :meth:`StumpBooster.fit`."""
        codes, design = StumpBooster(label=self.label)._design([Fit(F.lit(True))], rows, row_keys, row_entries,
                                                               group_keys, group_entries)
        design = design.persist()
        size = [F.coalesce(F.sum(F.col("sizes")[i]), F.lit(0)) for i in range(2)]
        fires, others = design.agg(*size).first()
        n_codes = len(codes.edges)
        # Half a row more of each class keeps the log odds finite.
        start = math.log((fires + 0.5) / (others + 0.5))
        fitted, coded = [], []
        for i in range(self.trees if n_codes and fires and others else 0):
            tree, current = Tree([None] * NODES, [0.0] * (NODES + 1)), CodedTree(n_codes)
            for depth in range(DEPTH):
                partial = design.mapInArrow(_level_sums(start, coded, current, depth, n_codes), SUMS_SCHEMA)
                found = partial.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("fires", "others", "curvature")]).toArrow()
                place, *columns = (c.to_numpy() for c in found.columns)
                sums = np.zeros((3, 2 ** depth * (n_codes + 1)))
                sums[:, place] = columns
                for at, of_node in enumerate(np.split(sums, 2 ** depth, axis=1)):
                    node = 2 ** depth - 1 + at
                    code, *sides = best_gain(codes, of_node)
                    if code is not None:
                        tree.splits[node] = (str(codes.features[code]), float(codes.edges[code]))
                        current.split(codes, node, code)
                    if depth == DEPTH - 1:
                        for leaf, (up, down, curvature) in zip((2 * at, 2 * at + 1), sides):
                            tree.leaves[leaf] = (self.step if i else 1.0) * float(up - down) / max(float(curvature), MIN_CURVATURE)
            current.leaves = np.array(tree.leaves)
            fitted.append(tree)
            coded.append(current)
        design.unpersist()
        return TreeEnsemble(start, fitted)
