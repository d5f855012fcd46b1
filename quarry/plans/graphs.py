"""Graph analytics over the collections: page importance and product clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, pagerank
from quarry.plans import replication
from quarry.plans.replication import USER_RECOMMENDATIONS, USER_SESSIONS


def page_transitions(docs: DataFrame) -> DataFrame:
    """``src, dst, weight``: how often page ``dst`` directly follows page ``src`` in a visit list.

    Self-loops are left out and a NULL element breaks the chain. Pairs come from index arithmetic
    inside each list (no join), then one aggregate by pair.
    """
    pages = F.col("pages_visited")
    idx = F.sequence(F.lit(1), F.size(pages) - 1)
    steps = F.when(F.size(pages) >= 2,
                   F.transform(idx, lambda i: F.struct(F.element_at(pages, i).alias("src"),
                                                       F.element_at(pages, i + 1).alias("dst"))))
    pairs = docs.select(F.explode(steps).alias("s")).select("s.src", "s.dst")
    pairs = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def page_rank_sessions(spark: SparkSession, source_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every visited page over the graph of consecutive visits within sessions,
    with the number of distinct pages linking in and out."""
    docs = replication.first_documents(spark, source_dir, USER_SESSIONS).select("pages_visited")
    nodes = (docs.select(F.explode("pages_visited").alias("node")).where(F.col("node").isNotNull())
             .distinct())
    edges = page_transitions(docs).checkpoint()
    ranks = pagerank(nodes, edges, damping=damping)
    ins = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    outs = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_links"))
    return (ranks.join(ins, "node", "left").join(outs, "node", "left")
            .select(F.col("node").alias("page"), F.col("rank").alias("pagerank"),
                    F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
                    F.coalesce("out_links", F.lit(0)).cast("long").alias("out_links")))


def product_co_recommendation_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected clusters of products linked by appearing in the same user's recommendation list;
    each product's component is named by its smallest product id."""
    docs = replication.first_documents(spark, source_dir, USER_RECOMMENDATIONS)
    members = (docs.select(F.col("_id").alias("group"), F.explode("recommended_products").alias("item"))
               .where(F.col("item").isNotNull()))
    comps = connected_components(members)
    return comps.select(F.col("item").alias("product_id"), F.col("component").alias("component_id"),
                        "component_size")
