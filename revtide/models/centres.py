"""The k-means update step: compute the mean profile per label in a single pass over all companies."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_centroids(
    companies: DataFrame,
    label_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean ``profile`` per label as a matrix of the given ``shape``, and the company count per label.

    ``label_fn`` maps each row of a profile matrix to a row of labels, so one pass can update several clusterings.
    Only partial sums are shuffled. A label with no companies gets a zero vector.
    """

    def sum_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = (
                batch["profile"].flatten().to_numpy().reshape(batch.num_rows, shape[1])
            )
            labels, label_indices, sizes = np.unique(
                label_fn(profiles), return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(labels), shape[1]))
            np.add.at(sums, label_indices, profiles[:, None])
            yield pa.record_batch(
                [labels, sizes, *sums.T], names=["label", "size", *dimension_cols]
            )

    dimension_cols = [f"x{i}" for i in range(shape[1])]
    schema = ", ".join(
        ["label long", "size long", *(f"{name} double" for name in dimension_cols)]
    )
    partial_sums = companies.select("profile").mapInArrow(sum_by_label, schema)
    totals = (
        partial_sums.groupBy("label")
        .agg(*map(F.sum, partial_sums.columns[1:]))
        .toArrow()
    )
    labels, counts, *sums = (column.to_numpy() for column in totals.columns)
    means = np.zeros(shape)
    sizes = np.zeros(shape[0], np.int64)
    means[labels], sizes[labels] = np.column_stack(sums) / counts[:, None], counts
    return means, sizes
