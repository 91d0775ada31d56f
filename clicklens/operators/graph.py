"""Iterative graph algorithms over a bipartite (left, right) edge table.

Both algorithms work on the edges as they are, never on the left-to-left
projection, so a right node shared by very many left nodes (a popular url)
costs rows proportional to its edges, not to their pairs.  Every step is a
join of the edge table with a per-node table followed by one aggregation
that also carries each node's previous value (a union, not a second join);
adaptive execution splits the join partitions of hot nodes.  Each round's
per-node table is written as Parquet under the checkpoint folder, which cuts
the lineage: a lost executor costs a recomputation from the last written round
only.  Rounds no longer needed are removed as the loop goes on.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import ScratchTables


def ordered_ids(scratch: ScratchTables, values: DataFrame, name: str) -> DataFrame:
    """Distinct values with 64-bit ids that follow the values' byte order.

    A range-partitioned sort followed by ``monotonically_increasing_id`` gives
    ids increasing with the values, unique and computed in parallel; writing
    the table fixes them, since the ids would change if recomputed differently.
    """
    ordered = values.distinct().orderBy("value").select("value", F.monotonically_increasing_id().alias("id"))
    return scratch.write(ordered, name)[0]


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         left: str = "left", right: str = "right",
                         max_iterations: int | None = None) -> DataFrame:
    """Label every left node with the least left node (byte order) of its component.

    ``nodes`` holds the left nodes (column ``node``); ``edges`` links left to
    right nodes.  Two left nodes are connected when a chain of shared right
    nodes joins them.  Nodes are first given 64-bit ids in byte order, so the
    loop shuffles longs, not strings, and the least id is the least node.
    Labels start as the nodes' own ids; each round takes, for every right node,
    the least label of its left nodes, gives every left node the least label
    among its right nodes, and lets every node adopt its label's own label
    (pointer jumping), which shortens long chains.  The loop ends when no
    label changes, so the result is exact.  Returns (node, label).
    ``max_iterations`` only guards against runaway jobs: it raises instead of
    returning a partial answer.
    """
    spark = nodes.sparkSession
    scratch = ScratchTables(spark, "components")
    left_ids = ordered_ids(scratch, nodes.select(F.col(node).alias("value")), "left-ids")
    right_ids = ordered_ids(scratch, edges.select(F.col(right).alias("value")), "right-ids")
    e = (edges.select(F.col(left).alias("lv"), F.col(right).alias("rv")).distinct()
         .join(left_ids.select(F.col("value").alias("lv"), F.col("id").alias("l")), "lv")
         .join(right_ids.select(F.col("value").alias("rv"), F.col("id").alias("r")), "rv")
         .select("l", "r"))
    e = scratch.write(e, "edges")[0]
    labels, labels_path = scratch.write(left_ids.select(F.col("id").alias("l"), F.col("id").alias("label")),
                                        "labels")
    iteration = 0
    while True:
        iteration += 1
        right_labels = e.join(labels, "l").groupBy("r").agg(F.min("label").alias("rlabel"))
        candidates = e.join(right_labels, "r").select("l", F.lit(None).cast("long").alias("old"),
                                                      F.col("rlabel").alias("cand"))
        own = labels.select("l", F.col("label").alias("old"), F.col("label").alias("cand"))
        stepped = (own.unionByName(candidates).groupBy("l")
                   .agg(F.min("cand").alias("label"), F.min("old").alias("old")))
        parent = stepped.select(F.col("l").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("l", F.least("label", F.coalesce("grand", "label")).alias("label"), "old"))
        jumped, jumped_path, seen = scratch.write(
            jumped, f"round-{iteration}", changed=F.count_if(F.col("label") < F.col("old")))
        changed = seen["changed"]
        scratch.drop(labels_path)
        labels, labels_path = jumped.select("l", "label"), jumped_path
        if changed == 0:
            break
        if max_iterations is not None and iteration >= max_iterations:
            raise RuntimeError(f"components did not converge in {max_iterations} rounds")
    names = left_ids.select(F.col("id").alias("l"), F.col("value").alias(node))
    label_names = left_ids.select(F.col("id").alias("label"), F.col("value").alias("label_value"))
    return (labels.join(names, "l").join(label_names, "label")
            .select(node, F.col("label_value").alias("label")))


def weighted_random_walk(edges: DataFrame, left: str = "left", right: str = "right",
                         weight: str = "weight", damping: float = 0.85,
                         max_iterations: int = 1000, tolerance: float = 1e-4) -> DataFrame:
    """Stationary scores of a random walk with restarts on a weighted bipartite graph.

    From a node the walk follows an edge with probability proportional to its
    weight; with probability ``1 - damping`` it restarts at a uniformly chosen
    node.  Every node has an edge, so no score leaks.  Each round gives the left
    nodes new scores from the right ones and then the right nodes from those, and
    goes beyond each change by the factor that suits the damping best (successive
    over-relaxation), which takes about a fifth of the rounds of plain steps.
    Iterates until the total (L1) score change of a round is below ``tolerance``;
    ``max_iterations`` only guards against runaway jobs and raises an error.
    Nodes are numbered first, so every round shuffles longs.  Returns
    (node, side, score) with side 'left' or 'right'; scores sum to 1.
    """
    spark = edges.sparkSession
    scratch = ScratchTables(spark, "random-walk")
    tagged = edges.select(F.concat(F.lit("L"), F.col(left)).alias("a"),
                          F.concat(F.lit("R"), F.col(right)).alias("b"),
                          F.col(weight).cast("double").alias("w"))
    ids = ordered_ids(scratch, tagged.select(F.col("a").alias("value"))
                       .unionByName(tagged.select(F.col("b").alias("value"))), "ids")
    numbered = scratch.write(tagged.join(ids.select(F.col("value").alias("a"), F.col("id").alias("x")), "a")
                             .join(ids.select(F.col("value").alias("b"), F.col("id").alias("y")), "b")
                             .select("x", "y", "w"), "edges")[0]
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "node string, side string, score double")
    # A right node with one edge follows from its left node alone, so it needs no rounds: its edge stays out of
    # them, and its left node gets back ``fixed`` and the share ``back`` of its own score.
    totals = {key: scratch.write(numbered.groupBy(key).agg(F.sum("w").alias("total"), F.count(F.lit(1)).alias("edges")),
                                 f"totals-{key}")[0] for key in ("x", "y")}
    single = totals["y"].where("edges = 1").select("y")
    leaves = scratch.write(numbered.join(single, "y", "left_semi")
                           .join(totals["x"].select("x", F.col("total").alias("of")), "x")
                           .select("x", "y", (F.col("w") / F.col("of")).alias("p")), "leaves")[0]
    core = scratch.write(numbered.join(single, "y", "left_anti"), "core")[0]
    rest = F.lit((1.0 - damping) / n)
    returned = leaves.groupBy("x").agg((F.count(F.lit(1)) * rest).alias("fixed"), (F.sum("p") * damping).alias("back"))
    # For each side its nodes with their scores and total weights, and where they are written.
    sides = {"x": totals["x"].join(returned, "x", "left").withColumnRenamed("x", "node"),
             "y": totals["y"].where("edges > 1").select(F.col("y").alias("node"), "total", F.lit(0.0).alias("fixed"), F.lit(0.0).alias("back"))}
    sides = {key: scratch.write(nodes.select("node", F.lit(1.0 / n).alias("score"), "total", F.coalesce("fixed", F.lit(0.0)).alias("fixed"),
                                             F.coalesce("back", F.lit(0.0)).alias("back")), f"scores-{key}-0")
             for key, nodes in sides.items()}
    beyond = 2.0 / (1.0 + math.sqrt(1.0 - damping * damping))
    for round_no in range(1, max_iterations + 1):
        delta = mass = 0.0
        for key, other in (("x", "y"), ("y", "x")):
            (own, own_path), (source, _) = sides[key], sides[other]
            inflow = (core.join(source.select(F.col("node").alias(other), (F.col("score") / F.col("total")).alias("share")), other)
                      .select(F.col(key).alias("node"), (F.col("w") * F.col("share")).alias("inflow"),
                              *[F.lit(0.0).alias(c) for c in ("old", "total", "fixed", "back")]))
            new = (inflow.unionByName(own.select("node", F.lit(0.0).alias("inflow"), F.col("score").alias("old"), "total", "fixed", "back"))
                   .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("inflow", "old", "total", "fixed", "back")]))
            plain = (rest + F.lit(damping) * (F.col("inflow") + F.col("fixed"))) / (1.0 - F.lit(damping) * F.col("back"))
            step = plain - F.col("old")
            new, new_path, seen = scratch.write(
                new.select("node", (F.col("old") + F.lit(beyond) * step).alias("score"), "total", "fixed", "back", "old"),
                f"scores-{key}-{round_no}", delta=F.sum(F.abs(F.col("score") - F.col("old")) * (1.0 + F.col("back"))),
                mass=F.sum(F.col("score") * (1.0 + F.col("back")) + F.col("fixed")))
            delta, mass = delta + (seen.get("delta") or 0.0), mass + (seen.get("mass") or 0.0)
            scratch.drop(own_path)
            sides[key] = new.drop("old"), new_path
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"the walk did not converge in {max_iterations} rounds")
    ends = leaves.join(sides["x"][0].select(F.col("node").alias("x"), "score"), "x").select(
        F.col("y").alias("node"), (rest + F.lit(damping) * F.col("p") * F.col("score")).alias("score"))
    scores = reduce(DataFrame.unionByName, [ends, *(nodes.select("node", "score") for nodes, _ in sides.values())]).select("node", (F.col("score") / F.lit(mass)).alias("score"))
    named = scores.join(ids.select(F.col("id").alias("node"), "value"), "node")
    side = F.when(F.substring("value", 1, 1) == F.lit("L"), F.lit("left")).otherwise(F.lit("right"))
    return named.select(F.expr("substring(value, 2)").alias("node"), side.alias("side"), "score")
