"""Cluster vectors around centroids, keeping every vector's dot products up to date instead of computing them anew.

Components are integers, so dot products, distances and means are exact and
don't depend on how Spark splits the rows. Each round writes a table that
holds the vectors with their dot product with each centroid. The next round
adds only what the centroids' changed components change, and picks the nearest
centroid again. Late rounds, in which few components move, cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.repeats import to_batch
from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

SIZE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
SCALE = 64
LARGEST = 1 << 27  # components beyond this could carry a distance past 64 bits


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down. A component too large for exact distances is an error."""
    scaled = lambda x: x.cast("double") * scale
    return F.transform(vector, lambda x: F.when(F.abs(scaled(x)) <= LARGEST, F.floor(scaled(x))).otherwise(
        F.raise_error(F.lit(f"Vector components times {scale} must not exceed {LARGEST}"))))


def rows_of(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the least digests, in that order; equal ids by their vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], np.int64)


def update(change: np.ndarray, norms: np.ndarray, size: int):
    """The task that adds a change of the centroids to all dot products and assigns each vector to the nearest one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, dots = rows_of(batch, "vector", size), rows_of(batch, "dots", len(change))
            for centroid, moved in enumerate(change):
                if len(parts := np.flatnonzero(moved)):
                    dots[:, centroid] += vectors[:, parts] @ moved[parts]
            # The vector's own length is the same for all centroids.
            apart = norms - 2 * dots
            cluster = apart.argmin(axis=1)
            distance = np.take_along_axis(apart, cluster[:, None], 1)[:, 0] + (vectors * vectors).sum(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(dots) + 1, dtype=np.int32) * len(change)),
                                             pa.array(dots.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), lists, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "vector", "dots", "cluster", "distance"])
    return run


def cluster_means(assigned: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down by component; a cluster without vectors keeps its centroid."""
    clusters, size = before.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            vectors = np.pad(rows_of(batch, "vector", size), ((0, 0), (0, 1)), constant_values=1)
            for one in np.unique(cluster):
                sums[one] += vectors[cluster == one].sum(axis=0)
        yield to_batch("cell int, total long", cell=np.arange(sums.size), total=sums.ravel())

    sums = np.zeros(clusters * (size + 1), np.int64)
    for cell, total in assigned.select("cluster", "vector").mapInArrow(run, "cell int, total long").groupBy("cell").agg(
            F.sum("total")).collect():
        sums[cell] = total
    sums = sums.reshape(clusters, size + 1)
    members = sums[:, size:]
    return np.where(members > 0, sums[:, :size] // np.maximum(members, 1), before)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE,
                    seed: int = SEED, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's cluster after ``rounds`` moves of the centroids, and how far it is from its centroid.

    Returns vec_id, cluster, distance (squared, of components times ``scale``
    rounded down), cluster_inertia and inertia (the distances summed over the
    cluster and over all vectors) and centroid (an array). Vectors that are
    null, of another size, or with a null or non-finite component are left
    out. Ties go to the smaller cluster number. With fewer vectors than
    clusters, each starts one. Repeated ids count one by one.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    component = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    vector = F.col(vector_column)
    kept = (vectors.where((F.size(vector) == size) & F.forall(vector, component))
            .select(F.col(id_column).alias("vec_id"), whole_components(vector, scale).alias("vector")))
    centroids = first_centroids(kept, clusters, seed)
    result = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result)
    state = kept.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    schema = f"vec_id {kind}, vector array<long>, dots array<long>, cluster int, distance long"
    change = centroids
    for number in range(rounds + 1):
        norms = (centroids * centroids).sum(axis=1)
        state = written(state.select("vec_id", "vector", "dots").mapInArrow(update(change, norms, size), schema), "dot-products")
        if number < rounds:
            moved = cluster_means(state, centroids)
            change, centroids = moved - centroids, moved
    # One row for each cluster, whatever the number of vectors.
    sums = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, total, sum(sums.values()), centroids[c].tolist()) for c, total in sums.items()]
    about = state.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    return F.sha2(F.array_join(F.transform(centroid, lambda x: x.cast("string")), ","), 256)


def vector_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters after three rounds."""
    return cluster_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid_digest(F.col("centroid")).alias("centroid_sha256"))
