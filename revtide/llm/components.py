"""Distributed connected components for graphs that need not fit on one machine.

The algorithm alternates two steps, following Kiveris et al., "Connected components in MapReduce and beyond" (2014).
Each edge is redirected to the smallest neighbour of its smaller endpoint, then each task replaces its edges with stars
rooted at the smallest node of each local component. Neither step increases the edge count, and edges are partitioned
by their larger endpoint, so the root of a very large component does not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from revtide.llm.frames import join_salted
from revtide.sources.workspace import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Convert node pairs to star edges with the same connectivity: each ``node`` to its smallest reachable ``root``."""
    nodes, endpoints = np.unique(
        np.stack([left, right]).astype(np.int64), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node of a component has no output row of its own.
    """

    def build_local_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from build_star_edges(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                )
            ).to_batches()

    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        num_partitions = max(parallelism, edges.count() // EDGES_PER_TASK)
        min_neighbours = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("smaller")
        )
        redirected = join_salted(edges, min_neighbours, "root", "node", "left").select(
            "node", coalesce("smaller", "root")
        )
        edges = materialize(
            redirected.repartition(num_partitions, "node")
            .mapInArrow(build_local_stars, EDGE_SCHEMA)
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return not degrees.filter("has_root = 1 AND links > 1").count()
