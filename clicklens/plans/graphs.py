"""Click-graph analyses: keywords linked through the urls their searchers clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.predicates import non_empty
from clicklens.operators.graph import connected_components, weighted_random_walk
from clicklens.session import ScratchTables


def click_edges(log: DataFrame) -> DataFrame:
    """Distinct (keyword, url) pairs with their clicks; empty keywords and urls left out."""
    rows = log.where(non_empty("keyword") & non_empty("url"))
    return rows.groupBy("keyword", "url").agg(F.count(F.lit(1)).alias("clicks"))


def query_clusters(log: DataFrame) -> DataFrame:
    """Clusters of keywords connected through shared clicked urls.

    Each non-empty keyword gets the least keyword (byte order) of its connected
    component and the component's size; a keyword sharing no url is its own
    cluster of size 1.
    """
    nodes = log.where(non_empty("keyword")).select(F.col("keyword").alias("node")).distinct()
    edges = click_edges(log).select(F.col("keyword").alias("left"), F.col("url").alias("right"))
    labels = connected_components(nodes, edges)
    # Written first, so that the join reads plain shuffles and can split a giant cluster.
    sizes, _ = ScratchTables(log.sparkSession, "clusters").write(
        labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")), "sizes")
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("keyword"), F.col("label").alias("cluster"), "size"))


def url_walk_scores(log: DataFrame, damping: float = 0.85, max_iterations: int = 1000,
                    tolerance: float = 1e-4) -> DataFrame:
    """Random-walk importance of keywords and urls on the click graph.

    Edges are weighted by clicks.  Returns (node, kind, score, clicks): kind is
    'keyword' or 'url', scores sum to 1 over all nodes, clicks is the node's
    total clicks.
    """
    edges = click_edges(log)
    scores = weighted_random_walk(edges.select(F.col("keyword").alias("left"), F.col("url").alias("right"),
                                               F.col("clicks").alias("weight")),
                                  damping=damping, max_iterations=max_iterations, tolerance=tolerance)
    kind = F.when(F.col("side") == F.lit("left"), F.lit("keyword")).otherwise(F.lit("url"))
    clicks = (edges.groupBy(F.col("keyword").alias("node")).agg(F.sum("clicks").alias("clicks"))
              .select("node", F.lit("keyword").alias("kind"), "clicks")
              .unionByName(edges.groupBy(F.col("url").alias("node")).agg(F.sum("clicks").alias("clicks"))
                           .select("node", F.lit("url").alias("kind"), "clicks")))
    return (scores.select("node", kind.alias("kind"), "score")
            .join(clicks, ["node", "kind"]).select("node", "kind", "score", "clicks"))
