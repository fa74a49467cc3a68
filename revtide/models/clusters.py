"""Cluster companies by seasonality, using k-means on their twelve seasonal factors.

A single random initialization often converges to a poor local optimum, and MLlib runs only one at a time. This module
initializes, iterates and compares many restarts on the full dataset, updating all of them in each pass.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from revtide.models.centres import compute_centroids
from revtide.operators.series import compute_seasonal_index
from revtide.sources.tables import empty_table
from revtide.sources.workspace import materialize

MONTHS_PER_YEAR = 12
RESTARTS = 20

# Stop iterating once at most this fraction of companies would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005


def seasonality_clusters(
    facts: DataFrame, n_clusters: int = 6, n_restarts: int = RESTARTS
) -> DataFrame:
    """Return each company's ``cluster`` and the squared ``distance`` from its seasonal factors to the cluster mean."""
    factors = sort_array(collect_list(struct("month", "factor")))["factor"]
    companies = materialize(
        compute_seasonal_index(facts).groupBy("code").agg(factors.alias("profile"))
    )
    if companies.isEmpty():
        return empty_table(
            facts.sparkSession, "code string, cluster int, distance double"
        )

    centroids = _init_centroids(companies, n_clusters, n_restarts)
    means, _, scores = _kmeans_step(companies, centroids, centroids)
    while True:
        next_means, reassigned_fraction, next_scores = _kmeans_step(
            companies, means, centroids
        )
        if reassigned_fraction[best := scores.argmax()] <= CONVERGENCE_THRESHOLD:
            return companies.select(
                "code", _assign_cluster(centroids[best], means[best]).alias("in")
            ).select("code", "in.*")
        centroids = means
        means = next_means
        scores = next_scores


def _make_distance_fn(centroids: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps profiles to squared distances, indexed by company, restart and centroid."""
    return lambda profiles: sum(
        np.square(profiles[:, None, None, m] - centroids[..., m])
        for m in range(MONTHS_PER_YEAR)
    )


def _init_centroids(
    companies: DataFrame, n_clusters: int, n_restarts: int
) -> np.ndarray:
    """Initialize centroids with k-means++, sampling companies by squared distance to the nearest existing centroid."""
    centroids = np.empty((n_restarts, 0, MONTHS_PER_YEAR))
    for cluster in range(n_clusters):
        hashes = [
            xxhash64("code", lit(cluster), lit(restart))
            for restart in range(n_restarts)
        ]
        candidates = companies.select("profile", array(*hashes).alias("draws"))
        batch_samples = candidates.mapInArrow(
            _make_weighted_sampler(centroids),
            "start long, speed double, profile array<double>",
        )
        samples = (
            batch_samples.groupBy("start")
            .agg(F.max(struct("speed", "profile"))["profile"])
            .collect()
        )
        centroids = np.concatenate(
            [centroids, [[profile] for _, profile in sorted(samples)]], axis=1
        )
    return centroids


def _make_weighted_sampler(centroids: np.ndarray) -> Callable:
    """Return a ``mapInArrow`` function that draws one weighted sample per restart from each batch.

    Each weight is divided by an exponential variate and the largest result is kept, so the total weight is not needed.
    """
    distance_fn = _make_distance_fn(centroids)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles, hashes = (
                column.flatten().to_numpy().reshape(batch.num_rows, -1)
                for column in batch.columns
            )
            weights = distance_fn(profiles).min(axis=2) if centroids.size else 1.0
            priorities = weights / -np.log(
                ((hashes.view(np.uint64) >> 12) + 0.5) / 2**52
            )
            samples = (
                batch["profile"]
                .take(priorities.argmax(axis=0))
                .cast(pa.list_(pa.float64()))
            )
            yield pa.record_batch(
                {
                    "start": range(len(centroids)),
                    "speed": priorities.max(axis=0),
                    "profile": samples,
                }
            )

    return sample_batches


def _kmeans_step(
    companies: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one k-means iteration and return each restart's cluster means, reassigned fraction and score.

    The reassigned fraction is relative to the assignment under ``prev_centroids``. The score is the sum of the squared
    norms of the means, weighted by cluster size. A higher score means a lower within-cluster sum of squares.
    """
    n_restarts, n_clusters, _ = centroids.shape
    distance_fn = _make_distance_fn(centroids)
    prev_distance_fn = _make_distance_fn(prev_centroids)

    def label_transitions(profiles: np.ndarray) -> np.ndarray:
        transition = (
            np.arange(n_restarts),
            distance_fn(profiles).argmin(axis=2),
            prev_distance_fn(profiles).argmin(axis=2),
        )
        return np.ravel_multi_index(transition, (n_restarts, n_clusters, n_clusters))

    transition_means, transition_counts = compute_centroids(
        companies, label_transitions, (n_restarts * n_clusters**2, MONTHS_PER_YEAR)
    )
    sums = (
        (transition_means * transition_counts[:, None])
        .reshape(n_restarts, n_clusters, n_clusters, MONTHS_PER_YEAR)
        .sum(axis=2)
    )
    transition_counts = transition_counts.reshape(n_restarts, n_clusters, n_clusters)
    sizes = transition_counts.sum(axis=2, keepdims=True)
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), np.inf)
    scores = (np.square(sums) / np.maximum(sizes, 1)).sum(axis=(1, 2))
    return (
        means,
        1 - transition_counts.trace(axis1=1, axis2=2) / transition_counts[0].sum(),
        scores,
    )


def _assign_cluster(centroids: np.ndarray, means: np.ndarray) -> Column:
    distance_fn = _make_distance_fn(np.stack([centroids, means]))

    def assign_batch(batch: pa.Array) -> pa.Array:
        to_centroids, to_means = distance_fn(
            batch.flatten().to_numpy().reshape(-1, MONTHS_PER_YEAR)
        ).swapaxes(0, 1)
        cluster = to_centroids.argmin(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [cluster, to_means[np.arange(len(batch)), cluster]], ["cluster", "distance"]
        )

    return arrow_udf(assign_batch, "cluster int, distance double")("profile")
