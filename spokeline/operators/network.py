"""Station importance in the trip network (weighted PageRank).

Nodes are station ids; an edge from start to end carries its trip count.
A node passes its rank to successors in proportion to edge weight; nodes
without outgoing edges spread theirs evenly; the teleport share is uniform.
Each iteration is one join of the edge list with the rank vector and one
aggregation by destination. Edges stay where their source's rank is sent, so
ranks never pass through Spark's driver; lineage is cut with a checkpoint
every few iterations so a lost executor never replays the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.config import work_root

DAMPING = 0.85


def trip_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): station ids, and (src, dst, share) with each source's shares summing to 1."""
    pairs = (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("w")))
    out = pairs.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = pairs.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    nodes = (pairs.select(F.col("src").alias("station_id"))
             .union(pairs.select(F.col("dst").alias("station_id"))).distinct())
    return nodes, edges


def next_ranks(ranks: DataFrame, edges: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """One step from ``ranks`` (station_id, has_out, rank), with the rank before it as ``old``.

    Every node contributes a zero row and every edge its source's rank times
    the edge share, all summed per node; the rank held by nodes without
    outgoing edges is a scalar computed in the same step and spread evenly.
    """
    # The hint keeps Spark from collecting the ranks on its driver in every step to broadcast them.
    flows = (edges.join(ranks.select(F.col("station_id").alias("src"), "rank").hint("shuffle_hash"), "src")
             .select(F.col("dst").alias("station_id"), (F.col("rank") * F.col("share")).alias("c"))
             .unionByName(ranks.select("station_id", "has_out", F.col("rank").alias("old"), F.lit(0.0).alias("c")),
                          allowMissingColumns=True))
    dangling = ranks.where(~F.col("has_out")).select(F.sum("rank")).scalar()
    spread = (F.lit(1 - damping) + F.lit(damping) * F.coalesce(dangling, F.lit(0.0))) / F.lit(n)
    return (flows.groupBy("station_id").agg(F.max("has_out").alias("has_out"), F.max("old").alias("old"), F.sum("c").alias("_in"))
            .select("station_id", "has_out", "old", (spread + F.lit(damping) * F.col("_in")).alias("rank")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tol: float = 1e-12, max_iter: int = 200, checkpoint_every: int = 3) -> DataFrame:
    """Stationary PageRank of every node; ranks sum to 1."""
    spark = nodes.sparkSession
    work_root(spark)
    has_out = edges.select(F.col("src").alias("station_id")).distinct().withColumn("has_out", F.lit(True))
    nodes = (nodes.join(has_out, "station_id", "left")
             .select("station_id", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(None).cast("double").alias("rank"))
    # Kept by source, in as many parts as joins use, so that no step shuffles the edges again.
    edges = edges.checkpoint().repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").cache()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    cached: list[DataFrame] = []
    for i in range(max_iter):
        new = next_ranks(ranks, edges, n, damping)
        if i % checkpoint_every != checkpoint_every - 1:
            # Each step reads the previous ranks more than once; caching computes them once.
            ranks = new.cache()
            cached.append(ranks)
            continue
        # Every few steps: cut lineage and test convergence on the last step.
        ranks = new.checkpoint()
        delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        for old in cached:
            old.unpersist()
        cached = []
        if delta is not None and delta < tol:
            break
    edges.unpersist()
    return ranks.select("station_id", "rank")
