"""Risk factors (PCA) and peer groups (k-means) derived from true returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from exdate.models.vectors import ReturnVectors
from exdate.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

# One row per cluster, NaN for an empty cluster; None before the first iteration.
Centroids = np.ndarray | None


def _sum_over_rows(
    df: DataFrame, batch_fn: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape matrix from ``batch_fn`` over all batches, collecting only the total."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(batch_fn, batches))
        if np.ndim(total):
            yield pd.DataFrame({"line": range(len(total)), "entries": list(total)})

    matrix_rows = (
        df.mapInPandas(sum_partition, "line INT, entries ARRAY<DOUBLE>")
        .groupBy("line")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("entries"))).alias("entries")
        )
    )
    return np.stack(matrix_rows.toArrow().sort_by("line")["entries"].to_numpy())


def principal_components(vectors: ReturnVectors, n_components: int = 3) -> DataFrame:
    """Return the leading eigenvectors of the return vectors' date-by-date Gram matrix.

    Spark sums the matrix over all tickers. Its size depends only on the calendar (4 MB for three
    years), so it is decomposed on the driver. Each component's weights have a non-negative sum.
    """
    k = min(n_components, vectors.count)
    n_days = len(vectors.days)
    gram = _sum_over_rows(vectors.rows, _sum_outer_products) if k else np.zeros((0, 0))
    eigenvalues, weights = np.linalg.eigh(gram)
    eigenvalues = eigenvalues[::-1][:k]
    weights = weights.T[::-1][:k]
    weights = weights * np.where(weights.sum(axis=1, keepdims=True) < 0, -1, 1)
    table = pa.table(
        {
            "component": np.arange(1, k + 1, dtype=np.int32).repeat(n_days),
            "trade_date": pa.array(np.tile(vectors.days, k)).cast(pa.date32()),
            "eigenvalue": eigenvalues.repeat(n_days),
            "variance_share": eigenvalues.repeat(n_days) / max(vectors.count, 1),
            "weight": weights.ravel(),
        }
    )
    return vectors.rows.sparkSession.createDataFrame(table)


def _sum_outer_products(batch: pd.DataFrame) -> np.ndarray:
    points = np.stack(batch["vector"])
    return points.T @ points


def cluster_by_returns(
    vectors: ReturnVectors,
    clusters: int = 12,
    tolerance: float = 0.02,
    max_passes: int = 500,
) -> DataFrame:
    """Cluster tickers with k-means and return each one's squared distance to its cluster mean.

    Clusters are initialised by ticker hash. MLlib would seed them with far-apart tickers, which
    here are outliers with a bad tick that remain singleton clusters. The algorithm converges once
    the fraction of tickers closer to another cluster's mean is at most ``tolerance``. Raises
    ``RuntimeError`` if it does not converge within ``max_passes`` iterations.
    """
    if vectors.count == 0:
        return vectors.rows.selectExpr(
            "ticker", "n_days", "0 AS cluster_id", "0D AS distance_sq"
        )
    vectors_df = checkpoint(
        vectors.rows.selectExpr("*", f"pmod(hash(ticker), {clusters}) AS lot")
    )

    def compute_means(
        centres: Centroids, prev_centres: Centroids
    ) -> tuple[np.ndarray, float]:
        totals = _sum_over_rows(
            vectors_df, partial(_cluster_totals, clusters, centres, prev_centres)
        )
        sizes, n_reassigned, sums = np.hsplit(totals, [1, 2])
        return sums / np.where(sizes > 0, sizes, np.nan), n_reassigned.sum()

    # Invariant: ``means`` holds the means of the clusters assigned using ``centres``.
    centres, (means, _) = None, compute_means(None, None)
    for _ in range(max_passes):
        next_means, n_reassigned = compute_means(means, centres)
        if n_reassigned <= tolerance * vectors.count:
            break
        centres, means = means, next_means
    else:
        raise RuntimeError(f"the groups have not settled after {max_passes} passes")

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = _assign_clusters(batch, centres)
            distance_sq = ((np.stack(batch["vector"]) - means[labels]) ** 2).sum(axis=1)
            yield batch[["ticker", "n_days"]].assign(
                cluster_id=labels, distance_sq=distance_sq
            )

    schema = "ticker STRING, n_days BIGINT, cluster_id INT, distance_sq DOUBLE"
    return vectors_df.mapInPandas(label_batches, schema)


def _assign_clusters(batch: pd.DataFrame, centres: Centroids) -> np.ndarray:
    """Return each ticker's nearest centroid index, or its initial cluster if ``centres`` is None."""
    if centres is None:
        return batch["lot"].to_numpy()
    distances = (centres**2).sum(axis=1) - 2 * np.stack(batch["vector"]) @ centres.T
    return np.nanargmin(distances, axis=1)


def _cluster_totals(
    clusters: int, centres: Centroids, earlier: Centroids, batch: pd.DataFrame
) -> np.ndarray:
    """Return each cluster's size, reassignment count since the ``earlier`` centroids, and vector sum."""
    labels = _assign_clusters(batch, centres)
    membership = np.eye(clusters)[labels].T
    is_reassigned = labels != _assign_clusters(batch, earlier)
    return membership @ np.column_stack(
        [np.ones(len(batch)), is_reassigned, np.stack(batch["vector"])]
    )
