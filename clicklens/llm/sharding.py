"""Extendible hashing: shards of bounded size that split only where they must.

A document's shard is a prefix of its 64 hash bits.  The directory starts with
one shard; a shard over the byte limit splits on one more bit, and only there.
The upper 40 bits come from the id, the lower 24 from the row, so a key is
found in one shard unless its own rows exceed the limit, and even then they
split.

The directory grows by ten bits a round: document sizes are summed by the next
ten bits, and the shortest prefix that fits is read off those sums.  Only rows
of shards that still exceed the limit enter the next round.

Defined cases: a missing text has no bytes; a missing id is a key like any
other; repeated rows are placed one by one; a document larger than the limit has
a shard to itself; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import ScratchTables

ROUND_BITS = 10
KEY_BITS = 40


def _prefix(bits: Column, length: Column | int) -> Column:
    return F.substring(bits, F.lit(1), length if isinstance(length, Column) else F.lit(length))


def hash_bits(key: Column, row: Column) -> Column:
    """64 bits as text: KEY_BITS of the key's hash, then bits of the row's."""
    def binary(value: Column) -> Column:
        return F.lpad(F.bin(F.xxhash64(value)), 64, "0")
    return F.concat(_prefix(binary(key), KEY_BITS), _prefix(binary(row), 64 - KEY_BITS))


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """One row per document: ``doc_id``, its ``n_bytes``, its ``shard`` as the prefix bits, and the shard's ``depth``."""
    scratch = ScratchTables(docs.sparkSession, "sharding")
    # Written once, as the row number in the hash must not change between rounds.
    rows, _ = scratch.write(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        hash_bits(F.col("doc_id"), F.monotonically_increasing_id()).alias("bits")), "rows")
    open_rows, placed = rows, []
    for depth in range(0, 64, ROUND_BITS):
        deepest = min(depth + ROUND_BITS, 64)
        sums = (open_rows.groupBy(_prefix(F.col("bits"), deepest).alias("leaf"))
                .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")))
        # At most 2 ** ROUND_BITS leaves share one of these prefixes.
        shard = Window.partitionBy("depth", "shard")
        fits = (F.sum("n_bytes").over(shard) <= max_bytes) | (F.sum("n").over(shard) == 1)
        leaves = (sums.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
                  .withColumn("shard", _prefix(F.col("leaf"), F.col("depth")))
                  .withColumn("fits", fits)
                  .groupBy("leaf").agg(F.min(F.when(F.col("fits") | (F.col("depth") == 64), F.col("depth"))).alias("depth")))
        directory, _, seen = scratch.write(leaves, f"directory-{deepest}", open=F.count_if(F.col("depth").isNull()))
        located = open_rows.join(directory, _prefix(open_rows.bits, deepest) == directory.leaf)
        placed.append(located.where("depth IS NOT NULL"))
        if not seen["open"]:
            break
        open_rows = located.where("depth IS NULL").select(open_rows["*"])
    result = placed[0]
    for more in placed[1:]:
        result = result.unionAll(more)
    return result.select("doc_id", "n_bytes", _prefix(F.col("bits"), F.col("depth")).alias("shard"), "depth")
