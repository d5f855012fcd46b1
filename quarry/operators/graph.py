"""Graph algorithms as iterated DataFrame joins and aggregates.

Both algorithms keep their state (one row per node) in a DataFrame and materialize it with a
reliable ``checkpoint()`` into the session's checkpoint folder after every round, so each round is
one Spark job over the previous round's stored state and an executor lost late in the loop costs
one round. The scalars a round needs (the next round's dangling mass, the change, the number of
moved labels) are observed metrics of that same job, not extra passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.skew import join_per_key
from quarry.session import checkpoint_dir


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 200) -> DataFrame:
    """PageRank over weighted directed edges.

    ``nodes``: one column ``node``. ``edges``: ``src, dst, weight`` with positive weights and
    endpoints among the nodes. Returns ``node, rank`` with ranks summing to 1:

        r(b) = (1 - d) / N + d * (sum_a r(a) * w(a, b) / out(a) + sum over dangling a of r(a) / N)

    Power iteration until the L1 change between rounds is below ``tol``. A round joins the
    transition edges with the current ranks and aggregates by destination; the dangling mass (the
    rank held by pages without out-links) is spread evenly as a scalar.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    transitions = (edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
                   .checkpoint())
    flagged = (nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
               .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
               .checkpoint())
    teleport = (1.0 - damping) / n

    ranks = flagged.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = flagged.where("dangling").count() / n
    for _ in range(max_iter):
        contrib = (transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        spread = teleport + damping * dangling_mass / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "dangling",
                       (F.lit(spread) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("old")))
        obs = Observation("pagerank_round")
        ranks = (new.observe(obs, F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling"),
                             F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"))
                 .drop("old").checkpoint())
        metrics = obs.get
        dangling_mass = float(metrics["dangling"] or 0.0)
        if float(metrics["change"] or 0.0) < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not reach a change of {tol} within {max_iter} rounds")
    return ranks.select("node", "rank")


def link_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links ``a, b``: ``node, component`` per linked node.

    ``component`` is the smallest node reachable. Alternates two star steps: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Distances shrink geometrically, so a
    chain of n nodes takes O(log n) rounds; the loop ends when a round leaves the links as they were. A
    node's neighbours are never gathered in one place: the smallest is a partial aggregate.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    size, before = links.count(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count(F.lit(1)).alias("rows"))
        large = (join_per_key(both, lowest, ["a"], 2 * size).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("rows"))
        small = (join_per_key(large, lowest, ["a"], size)
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
                 .select("l.a", "l.b").where("a <> b").distinct())
        seen = Observation("star_round")
        links = small.observe(seen, F.count(F.lit(1)).alias("n"),
                              F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("mark")).checkpoint()
        now = (seen.get["n"], seen.get["mark"])
        if now == before:
            break
        size, before = now[0], now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Components of the graph linking items that share a group, without building item pairs.

    ``memberships``: ``group, item`` rows (an item in a group). Two items are linked when some group
    holds both; linking every item with its group's smallest one gives the same components. Returns
    ``item, component, component_size``, where ``component`` is the component's smallest item.
    """
    checkpoint_dir(memberships.sparkSession)
    pairs = memberships.select("group", "item").distinct().checkpoint()
    heads = pairs.groupBy("group").agg(F.min("item").alias("b"))
    found = link_components(pairs.join(heads, "group").select(F.col("item").alias("a"), "b"))
    labels = (pairs.select("item").distinct().join(found, F.col("item") == F.col("node"), "left")
              .select("item", F.coalesce("component", "item").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("item", "component", F.col("component_size").cast("long"))
