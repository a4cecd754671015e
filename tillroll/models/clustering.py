"""Deterministic k-means clustering of branches."""

import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, Vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_concurrently
from tillroll.storage import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESTARTS = 4
MAX_STEPS = 500
BRANCHES_PER_TASK = 100_000

# MLlib collects dense centres on every iteration, so it only iterates if k * dimensions <= this.
SMALL_CENTRES = 1 << 16

_MOVERS_PER_TASK = 5_000


def cluster_branches(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add each branch's ``cluster``, by the Euclidean distance of ``profile`` arrays or vectors.

    k-means samples its initial centres per partition, so the rows are first partitioned and sorted
    deterministically. Each restart runs to convergence, and the one with the fewest empty clusters
    is selected, with ties broken by lowest cost.
    """
    spark = profiles.sparkSession
    profiles = checkpoint(profiles)
    num_branches = profiles.count()
    if min(num_branches, num_clusters) < 2:
        return profiles.selectExpr("*", "0 AS cluster")
    is_array = dict(profiles.dtypes)["profile"].startswith("array")
    points = checkpoint(
        profiles.repartition(1 + num_branches // BRANCHES_PER_TASK, "branch")
        .sortWithinPartitions("branch")
        .withColumn(
            "features", array_to_vector("profile") if is_array else profiles["profile"]
        )
    )
    is_small = num_clusters * len(points.first().features) <= SMALL_CENTRES
    params = {"initSteps": 4, "tol": 1e-12, "maxIter": MAX_STEPS if is_small else 0}
    estimators = (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster", **params)
        for seed in range(RESTARTS)
    )
    models = run_concurrently(
        spark, (partial(estimator.fit, points) for estimator in estimators)
    )
    if not is_small:
        repartitioned = points.repartition(
            1 + num_branches // _MOVERS_PER_TASK, "branch"
        )
        return _assign_best_clusters(
            repartitioned, [np.array(model.clusterCenters()) for model in models]
        )
    best_model = min(
        models,
        key=lambda m: (
            m.summary.clusterSizes.count(0),
            float(f"{m.summary.trainingCost:.9e}"),
        ),
    )
    return best_model.transform(points).drop("features")


def _assign_best_clusters(
    points: DataFrame, initial_centres: list[np.ndarray]
) -> DataFrame:
    """Run k-means per initialization and replace ``features`` with the best run's ``cluster``."""
    spark = points.sparkSession
    vectors = points.select("features").rdd.map(lambda row: row.features).cache()
    try:
        results = run_concurrently(
            spark,
            (partial(_run_kmeans, vectors, centres) for centres in initial_centres),
        )
    finally:
        vectors.unpersist()
    _, best_centres = min(results, key=lambda result: result[0])
    predict_udf = F.udf(
        lambda vector: _nearest_centre(vector, best_centres)[0], "int", useArrow=False
    )
    return checkpoint(
        points.withColumn("cluster", predict_udf("features")).drop("features")
    )


def _run_kmeans(
    vectors: RDD, centres: np.ndarray
) -> tuple[tuple[int, float], Broadcast]:
    """Run k-means to convergence and return ((empty cluster count, cost), broadcast centres).

    Iterations collect only the cluster sum deltas from reassigned branches, which are mostly zeros.
    """
    totals, now = np.zeros((len(centres), centres.shape[1] + 1)), None
    for _ in range(MAX_STEPS):
        before, now = now, vectors.context.broadcast(
            (centres.T.copy(), (centres**2).sum(axis=1))
        )
        partition_deltas = vectors.mapPartitions(
            partial(_cluster_deltas, before=before, now=now)
        )
        deltas = partition_deltas.reduceByKey(add).mapValues(zlib.compress).collect()
        if before:
            before.destroy()
        if not deltas:
            break
        for cluster, delta in deltas:
            totals[cluster] += np.frombuffer(zlib.decompress(delta))
            if cluster_size := totals[cluster, -1]:
                centres[cluster] = totals[cluster, :-1] / cluster_size
    cost = vectors.map(lambda vector: _nearest_centre(vector, now)[1]).sum()
    return (int(np.sum(totals[:, -1] == 0)), float(f"{cost:.9e}")), now


def _cluster_deltas(
    vectors: Iterator[Vector], before: Broadcast | None, now: Broadcast
) -> Iterator[tuple[int, np.ndarray]]:
    """Return the vector sum and count deltas for each cluster that gains or loses members."""
    deltas = defaultdict(float)
    for vector in vectors:
        old = _nearest_centre(vector, before)[0] if before else None
        new = _nearest_centre(vector, now)[0]
        if new != old:
            contribution = np.append(vector.toArray(), 1)
            deltas[new] += contribution
            if old is not None:
                deltas[old] -= contribution
    return iter(deltas.items())


def _nearest_centre(vector: Vector, centres: Broadcast) -> tuple[int, float]:
    """Return the index of the nearest centre and the squared distance to it."""
    centres_t, squared_norms = centres.value
    active_coords = (
        centres_t[vector.indices] if isinstance(vector, SparseVector) else centres_t
    )
    distances = (
        squared_norms
        - 2 * (vector.values @ active_coords)
        + vector.values @ vector.values
    )
    return int(distances.argmin()), float(distances.min())
