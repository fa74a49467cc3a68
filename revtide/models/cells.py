"""A hierarchical k-means tree that partitions profiles into small cells for approximate nearest-neighbor search."""

import math
import sys
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from revtide.models.centres import compute_centroids

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BRANCHES = 128

# Cells are only used to narrow the search, so a few k-means iterations per level are enough.
ITERATIONS_PER_LEVEL = 3


class CellTree(NamedTuple):
    """A k-means tree stored as per-level centroids (``centres``) and node masks (``in_use``). Cells are its leaves.

    The children of node n start at index ``n * branches``. With one cell per 16 of the 1,110,000 possible company
    codes, the tree takes 14 MB, so it is always small enough to send to every task.
    """

    branches: int
    centres: list[np.ndarray]
    in_use: list[np.ndarray]

    def nearest(self, profiles: np.ndarray, count: int) -> np.ndarray:
        """Return ``count`` cells per profile, nearest first, using a beam search of width ``count``."""
        batch_size = max(2**17 // (count * self.branches), 1)
        return np.vstack(
            [
                self._descend(profiles[i : i + batch_size], count)
                for i in range(0, len(profiles), batch_size)
            ]
        )

    def holding(self, cells: np.ndarray) -> "CellTree":
        """Return a copy of the tree with only the given cells and their ancestors marked as in use."""
        levels = list(enumerate(reversed(self.centres)))[::-1]
        in_use = [
            np.isin(np.arange(len(centroids)), cells // self.branches**height)
            for height, centroids in levels
        ]
        return self._replace(in_use=in_use)

    def _descend(self, profiles: np.ndarray, count: int) -> np.ndarray:
        nodes = np.zeros((len(profiles), 1), np.int64)
        for centroids, in_use in zip(self.centres, self.in_use):
            nodes = (
                nodes[:, :, None] * self.branches + np.arange(self.branches)
            ).reshape(len(profiles), -1)
            similarity = np.where(
                in_use[nodes],
                np.einsum("pnd,pd->pn", centroids[nodes], profiles),
                -np.inf,
            )
            nodes = np.take_along_axis(
                nodes, np.argsort(-similarity, axis=1, kind="stable")[:, :count], axis=1
            )
        return nodes


def fit_cells(companies: DataFrame, n_cells: int, n_dimensions: int) -> CellTree:
    """Fit a tree of about ``n_cells`` cells, level by level, on the unit-norm profiles of all companies."""
    depth = max(math.ceil(math.log(n_cells, MAX_BRANCHES)), 1)
    tree = CellTree(math.ceil(n_cells ** (1 / depth)), [], [])
    rng = np.random.default_rng(0)
    for level in range(1, depth + 1):
        means = rng.normal(size=(tree.branches**level, n_dimensions))
        next_tree = _append_level(tree, means, np.ones(len(means)))
        for _ in range(ITERATIONS_PER_LEVEL):
            next_tree = _append_level(
                tree,
                *compute_centroids(
                    companies, partial(next_tree.nearest, count=1), means.shape
                )
            )
        tree = next_tree
    return tree


def _append_level(tree: CellTree, means: np.ndarray, sizes: np.ndarray) -> CellTree:
    unit_centroids = means / np.maximum(
        np.linalg.norm(means, axis=1, keepdims=True), 1e-12
    )
    return CellTree(
        tree.branches, [*tree.centres, unit_centroids], [*tree.in_use, sizes > 0]
    )
