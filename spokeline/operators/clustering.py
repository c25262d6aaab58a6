"""Station usage clusters: k-means over the daily departure profile.

A station's profile is its share of departures in each hour of day (24
numbers). MLlib's k-means (k-means|| seeding, distributed Lloyd steps) gives
the first clustering; further Lloyd steps run until no station changes
cluster, so the result is a fixed point: every station sits in the cluster
whose centroid (the mean of its members) is nearest. Only the k centroids
travel to the driver between steps.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.config import work_root

HOURS = list(range(24))
MIN_DEPARTURES = 50


def hourly_profiles(trips: DataFrame, min_departures: int = MIN_DEPARTURES) -> DataFrame:
    """(station_id, h0..h23): departure shares per hour, for stations with enough departures."""
    counts = (trips.where(F.col("start_station_id").isNotNull() & F.col("starttime").isNotNull())
              .groupBy(F.col("start_station_id").alias("station_id"), F.hour("starttime").alias("h"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = (counts.groupBy("station_id").agg(F.sum("n").alias("_total"))
              .where(F.col("_total") >= min_departures))
    shares = counts.join(totals, "station_id").select(
        "station_id", "h", (F.col("n") / F.col("_total")).alias("share"))
    wide = shares.groupBy("station_id").pivot("h", HOURS).agg(F.first("share")).na.fill(0.0)
    return wide.select("station_id", *[F.col(str(h)).alias(f"h{h}") for h in HOURS])


def _sq_distance(centroid: list[float]) -> Column:
    return sum((F.col(f"h{h}") - F.lit(float(c))) ** 2 for h, c in zip(HOURS, centroid))


def _assign(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    dist = F.array(*[_sq_distance(c) for c in centroids])
    return profiles.withColumn("_d", dist).withColumn(
        "cluster", (F.array_position("_d", F.array_min("_d")) - 1).cast("int"))


def _centroids(assigned: DataFrame, k: int) -> list[list[float] | None]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f"h{h}").alias(f"h{h}") for h in HOURS]).collect()
    out: list[list[float] | None] = [None] * k
    for r in rows:
        out[r["cluster"]] = [r[f"h{h}"] for h in HOURS]
    return out


def kmeans_clusters(profiles: DataFrame, k: int = 6, seed: int = 7, max_steps: int = 200) -> DataFrame:
    """(station_id, cluster) at a k-means fixed point with no empty cluster."""
    work_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    k = min(k, profiles.select(*[f"h{h}" for h in HOURS]).distinct().count())
    if k <= 1:
        # No stations, or one cluster holding every station: trivially a fixed point.
        return profiles.select("station_id", F.lit(0).cast("int").alias("cluster"))
    features = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(features)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(profiles, centroids).cache()
    for _ in range(max_steps):
        means = _centroids(assigned, k)
        empty = [i for i, c in enumerate(means) if c is None]
        if empty:
            # Seed each empty cluster with the station farthest from its own centroid.
            far = (assigned.withColumn("_own", F.element_at("_d", F.col("cluster") + 1))
                   .orderBy(F.col("_own").desc(), "station_id").limit(len(empty)).collect())
            for i, r in zip(empty, far):
                means[i] = [r[f"h{h}"] for h in HOURS]
        step = _assign(profiles, means).cache()
        moved = step.join(assigned.select("station_id", F.col("cluster").alias("_prev")), "station_id") \
            .where(F.col("cluster") != F.col("_prev")).count()
        assigned.unpersist()
        assigned = step
        if moved == 0 and not empty:
            break
    else:
        raise RuntimeError(f"stations still change clusters after {max_steps} steps")
    return assigned.select("station_id", "cluster")
