"""Graph algorithms as iterative DataFrame jobs: connected components and
PageRank. Each round is a join plus an aggregation keyed by node; lineage is
cut with ``checkpoint()`` in the session's checkpoint folder, so a lost
executor recomputes at most one round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import ensure_checkpoint_dir


def _fingerprint_of_rows(edges: DataFrame) -> tuple:
    """Row count and order-free hash sum of an edge table, to see change."""
    h = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(h)).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has ``id``; ``edges`` has ``src, dst`` (undirected). Alternates
    two rewiring steps until no edge changes: every node first points its
    larger neighbours at its least neighbour (large star), then its smaller
    ones (small star). What remains is one star per component, centred on its
    least node, after about log(n) rounds even for long chains. Each step is a
    partial aggregation plus a join, so a hub's neighbours can be split over
    tasks. Returns ``id, component``."""
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct().checkpoint()
    before, now = None, _fingerprint_of_rows(links)
    while now[0] and now != before:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.where(F.col("lo") > F.col("hi")).join(least, "hi") \
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where(F.col("lo") != F.col("m")) \
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = small.unionByName(least.withColumnRenamed("m", "lo")).distinct().checkpoint()
        before, now = now, _fingerprint_of_rows(links)
    stars = links.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return nodes.select("id").distinct().join(stars, "id", "left") \
        .select("id", F.coalesce("component", "id").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """Stationary scores of a weighted random walk with uniform teleport.

    ``nodes`` has ``id``; ``edges`` has ``src, dst, w`` (directed; pass both
    directions for an undirected graph). A node without edges jumps
    uniformly. With uniform teleport and uniform jumps from such nodes, the
    scores are proportional to the solution of
    ``x = (1 - d) / N + d * M x`` over the non-dangling transitions, so the
    iteration needs no per-round total of dangling mass; scores are
    normalized to sum to 1 at the end. Returns ``id, rank``."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    ids = nodes.select("id").distinct().checkpoint()
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(0.0))
    if edges.isEmpty():
        return ids.withColumn("rank", F.lit(1.0 / n))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("_out")).cast("double").alias("p")).checkpoint()
    base = (1.0 - damping) / n
    # Nodes that receive no flow keep the teleport share for good; they are
    # added once instead of being re-joined every round.
    fixed = ids.join(trans.select(F.col("dst").alias("id")).distinct(), "id", "left_anti") \
        .withColumn("x", F.lit(base)).checkpoint()
    x = trans.select(F.col("dst").alias("id")).distinct().withColumn("x", F.lit(1.0 / n))
    prev = x
    for i in range(1, max_iter + 1):
        sources = x.unionByName(fixed).withColumnRenamed("id", "src")
        x = (
            trans.join(sources, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("x"))).alias("x"))
        )
        if i % check_every == 0:
            x = x.checkpoint()
            diff = x.join(prev.withColumnRenamed("x", "_p"), "id") \
                .agg(F.sum(F.abs(F.col("x") - F.col("_p")))).first()[0]
            prev = x
            if diff is not None and diff < tol:
                break
    else:
        raise RuntimeError(f"PageRank has not settled within {max_iter} rounds")
    x = x.unionByName(fixed)
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))
