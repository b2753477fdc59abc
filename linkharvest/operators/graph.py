"""Graph algorithms over the related-video graph, as iterated joins.

Every iteration is a join of the current state with the edge list, hash
partitioned on the node key, followed by an aggregation. The state is
checkpointed into the shared checkpoint folder each round (reliable
``checkpoint()``, not a local one), which cuts the lineage so that a lost
executor recomputes at most one round. The driver only loops over rounds and
reads one number per round to test convergence; no node or edge passes
through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkharvest.sources.scratch import shared_dir


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    shared_dir(spark)
    return df.checkpoint(eager=True)


def crawl_depth(spark: SparkSession, edges: DataFrame, seeds: DataFrame, max_depth: int = 3) -> DataFrame:
    """Least number of hops from any seed, for nodes at most ``max_depth`` hops away.

    edges: (from_video, to_video); seeds: (video_id). Breadth-first: each round
    expands only the newly reached nodes and drops nodes already reached.
    """
    e = edges.select(F.col("from_video").alias("src"), F.col("to_video").alias("dst")).distinct()
    reached = _cut(spark, seeds.select("video_id").where(F.col("video_id").isNotNull()).distinct()
                   .withColumn("depth", F.lit(0)))
    frontier = reached
    for d in range(1, max_depth + 1):
        nxt = (frontier.select(F.col("video_id").alias("src")).join(e, "src")
               .select(F.col("dst").alias("video_id")).distinct()
               .join(reached.select("video_id"), "video_id", "left_anti")
               .withColumn("depth", F.lit(d)))
        nxt = _cut(spark, nxt)
        if nxt.isEmpty():
            break
        reached = _cut(spark, reached.unionByName(nxt))
        frontier = nxt
    return reached.select("video_id", F.col("depth").cast("int"))


def component_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the undirected edges (a, b): the least node it is connected with.

    Alternating star contraction: nodes are hung below the least neighbour they
    know, first their larger neighbours, then their smaller ones, until only
    stars are left. Edges to a giant component's least node are spread over its
    members, not gathered at one label, and the least neighbour is found with a
    combinable minimum. That minimum is staged before it is joined, so that adaptive
    execution can split the edges of a node that has a large share of them.
    """
    links = _cut(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a IS NOT NULL AND b IS NOT NULL").distinct())
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("label"))
    links, before = links.where("a != b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _cut(spark, both.groupBy("a").agg(F.min("b").alias("m")))
        links = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        links = _cut(spark, links)
        least = _cut(spark, links.groupBy("a").agg(F.min("b").alias("m")))
        links = _cut(spark, links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("label"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots).unionByName(
        alone).groupBy("node").agg(F.min("label").alias("label"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component of every node: the least node key in it, and the component size."""
    labels = _cut(spark, component_labels(spark, edges.select(F.col("from_video").alias("a"),
                                                              F.col("to_video").alias("b"))))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("video_id"), F.col("label").alias("component"),
                                              "size")


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, rel_error: float = 1e-3) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    Power iteration until every score is within ``rel_error`` of the exact
    solution: the remaining error is at most d/(1-d) times the L1 change of the
    last step, and every score is at least (1-d)/N, so iterating until the L1
    change is below (1-d)^2/d * rel_error/N (with a safety factor) suffices at
    any graph size.
    """
    e = edges.select(F.col("from_video").alias("src"), F.col("to_video").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()
    nodes = edges.select(F.col("from_video").alias("v")).unionByName(edges.select(F.col("to_video").alias("v"))) \
        .where(F.col("v").isNotNull()).distinct()
    nodes = _cut(spark, nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("v").alias("video_id"), F.lit(0.0).alias("score"))
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    w = _cut(spark, e.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    has_out = out.select(F.col("src").alias("v"), F.lit(True).alias("o"))
    ranks = _cut(spark, nodes.withColumn("r", F.lit(1.0 / n)))
    bound = 0.5 * (1 - damping) ** 2 / damping * rel_error / n
    while True:
        dangling = ranks.join(has_out, "v", "left").where(F.col("o").isNull()).agg(F.sum("r")).scalar()
        contrib = ranks.withColumnRenamed("v", "src").join(w, "src").groupBy(F.col("dst").alias("v")).agg(
            F.sum(F.col("r") * F.col("w")).alias("c"))
        new = nodes.join(contrib, "v", "left").select(
            "v", (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                                              + F.coalesce(dangling, F.lit(0.0)) / F.lit(n))).alias("r"))
        new = _cut(spark, new)
        delta = new.alias("a").join(ranks.alias("b"), "v").agg(F.sum(F.abs(F.col("a.r") - F.col("b.r")))).collect()[0][0]
        ranks = new
        if delta is None or delta <= bound:
            break
    return ranks.select(F.col("v").alias("video_id"), F.col("r").alias("score"))
