"""Related queries: the keywords whose clicked urls overlap most.

Two keywords are as similar as the share of urls that both have among those that either has.
Pairs are found through the urls they share.  A url that very many keywords lead to would
pair them all, so such popular urls take another way: keywords with the same popular urls
and as many urls in all look the same from there, and only the first few of each such group
can be among anyone's best.  Both ways together give the exact result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.graph import ordered_ids
from clicklens.operators.ranking import top_k_per_group
from clicklens.plans.graphs import click_edges
from clicklens.session import ScratchTables


def related_queries(log: DataFrame, k: int = 10, popular: int = 200) -> DataFrame:
    """For each keyword the ``k`` most similar others: (keyword, related, shared_urls, similarity, position).

    ``popular`` is the number of keywords above which a url counts as popular; it changes
    the cost, not the result.
    """
    scratch = ScratchTables(log.sparkSession, "related-queries")

    def write(table: DataFrame, name: str) -> DataFrame:
        """Tables that joins read are written first, so that hot keys can be split."""
        return scratch.write(table, name)[0]

    edges = click_edges(log).select("keyword", F.xxhash64("url").alias("_hash"), "url")
    ids = ordered_ids(scratch, edges.select(F.col("keyword").alias("value")), "keywords")  # ids follow byte order
    edges = write(edges.join(ids.withColumnRenamed("value", "keyword"), "keyword").select("id", "url", "_hash"), "edges")
    busy = write(edges.groupBy("url").agg(F.count(F.lit(1)).alias("keywords")).where("keywords > 1"), "busy-urls")
    shared = edges.join(busy, "url").select("id", "url", "_hash", (F.col("keywords") > popular).alias("popular"))
    shared = write(shared, "shared-edges")
    rare, common = shared.where(~F.col("popular")).select("id", "url"), shared.where("popular")

    # ``look`` numbers the different sets of popular urls by the first keyword that has each.  A set is known by
    # its size and two sums of hashes, so no keyword's urls are ever gathered in one place.
    second_hash = F.xxhash64("_hash", "url")
    prints = common.groupBy("id").agg(F.struct(F.count(F.lit(1)), F.sum(F.col("_hash").cast("decimal(20,0)")),
                                               F.sum(second_hash.cast("decimal(20,0)"))).alias("print"))
    prints = write(prints, "prints")
    looks = write(prints.groupBy("print").agg(F.min("id").alias("look")), "looks")
    sizes = edges.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    keywords = write(sizes.join(prints.join(looks, "print").select("id", "look"), "id", "left"), "sizes")
    members = common.join(looks.select(F.col("look").alias("id")), "id", "left_semi").select(F.col("id").alias("look"), "url")
    members = write(members, "look-urls")
    overlaps = write(members.join(members.withColumnRenamed("look", "other_look"), "url")
                     .groupBy("look", "other_look").agg(F.count(F.lit(1)).alias("common")), "overlaps")

    def similarity(both: str) -> F.Column:
        return F.col(both) / (F.col("size") + F.col("other_size") - F.col(both))

    # By popular urls alone: the k + 1 best for each kind of keyword, of which the keyword itself may be one.
    order = [F.col("similarity").desc(), F.col("other").asc()]
    kinds = keywords.where("look IS NOT NULL")
    heads = top_k_per_group(kinds, ["look", "size"], [F.col("id").asc()], k + 1).select(
        F.col("look").alias("other_look"), F.col("size").alias("other_size"), F.col("id").alias("other"))
    of_kind = (kinds.select("look", "size").distinct().join(overlaps, "look").join(heads, "other_look")
               .select("look", "size", "other", F.col("common").alias("both"), similarity("common").alias("similarity")))
    best = write(top_k_per_group(of_kind, ["look", "size"], order, k + 1).drop("position"), "best-by-popular")
    by_popular = kinds.join(best, ["look", "size"]).where("id <> other").select("id", "other", "both", "similarity")

    # By rare urls: every pair that shares one, with all urls that it shares.
    pairs = (rare.join(rare.withColumnRenamed("id", "other"), "url").where("id < other")
             .groupBy("id", "other").agg(F.count(F.lit(1)).alias("rare")))
    others = keywords.select(F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("look").alias("other_look"))
    both = F.col("rare") + F.coalesce("common", F.lit(0))
    exact = (pairs.join(keywords, "id").join(others, "other").join(overlaps, ["look", "other_look"], "left")
             .withColumn("both", both).select("id", "other", "both", similarity("both").alias("similarity")))
    exact = write(exact, "pairs")
    turned = exact.select(F.col("other").alias("id"), F.col("id").alias("other"), "both", "similarity")

    # A pair found both ways counts with all its urls.
    found = by_popular.unionByName(exact).unionByName(turned).groupBy("id", "other").agg(
        F.max("both").alias("both"), F.max("similarity").alias("similarity"))
    ranked = write(top_k_per_group(found, ["id"], order, k), "ranked")
    names = ids.select(F.col("id"), F.col("value").alias("keyword"))
    other_names = ids.select(F.col("id").alias("other"), F.col("value").alias("related"))
    return ranked.join(names, "id").join(other_names, "other").select(
        "keyword", "related", F.col("both").alias("shared_urls"), "similarity", "position")


RELATED_QUERIES_SQL = """
WITH e AS (SELECT DISTINCT keyword, url FROM search_log WHERE keyword <> '' AND url <> ''),
s AS (SELECT keyword, count(*) AS n FROM e GROUP BY keyword),
p AS (SELECT a.keyword, b.keyword AS related, count(*) AS shared_urls FROM e a JOIN e b ON a.url = b.url AND a.keyword <> b.keyword
      GROUP BY a.keyword, b.keyword),
r AS (SELECT p.*, shared_urls / (a.n + b.n - shared_urls) AS similarity
      FROM p JOIN s a ON p.keyword = a.keyword JOIN s b ON p.related = b.keyword)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY keyword ORDER BY similarity DESC, related) AS INTEGER) AS position
               FROM r) o
WHERE position <= 10
"""
