"""Language-model scores of documents by context-tree weighting over bytes.

Each byte is eight binary decisions.  A node of the tree is the last 0 to
``DEPTH`` bytes and the bits decided so far; it estimates the next bit from its
own counts (Krichevsky-Trofimov) and mixes this with what the nodes of longer
contexts say, weighted by how well either explains the training text.  A score is
the log10 probability of the whole text with its end, so a document's code
length per byte is its score over its bytes.  A word unigram score with add-one
smoothing comes with it.

Counts are gathered from all training documents and stay distributed; they grow
with the corpus.  Tasks get a table of the most frequent n-grams and words, of
bounded size, and everything else is joined.

Defined cases: a missing text counts as empty, and only its end is scored;
repeated rows are learned from and scored one by one; a missing id trains the
model; an empty table gives an empty result; columns other than id and text are
ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.corpus import id_and_text
from clicklens.llm.shingles import lower_words, scramble, word_hashes
from clicklens.session import ScratchTables

DEPTH = 4
END_TOKEN = b" "       # no word holds a space
FREQUENT = 1_000_000   # entries sent to every task at most
HOLD = 2_000_000       # distinct keys that a task gathers before it passes them on
_WORD = np.uint64(1 << 63)


def text_keys(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's words and end, which are negative as signed numbers, and of its bytes with their contexts."""
    words = word_hashes([*lower_words(text), END_TOKEN]) | _WORD
    data = np.frombuffer(bytes(DEPTH) + text.encode() + b"\0", np.uint8).astype(np.uint64)
    n = len(data) - DEPTH
    grams = np.zeros(n, np.uint64)
    for k in range(DEPTH + 1):
        grams = grams << np.uint64(8) | data[k:k + n]
    return words, grams


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def key_counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``n``, its count in training documents; keys of held-out documents only have 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                for held in (False, True):
                    found = [k for i, t in zip(part["doc_id"].to_pylist(), part["text"]) if is_held_out(i) == held
                             for k in text_keys(t.as_py())]
                    if found:
                        new, n = np.unique(np.concatenate(found), return_counts=True)
                        merged, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
                        counts = np.bincount(place, np.concatenate([counts, n * (not held)]), len(merged)).astype(np.int64)
                        keys = merged
                if len(keys) > HOLD:
                    yield _rows(key=keys.view(np.int64), n=counts)
                    keys, counts = keys[:0], counts[:0]
        yield _rows(key=keys.view(np.int64), n=counts)

    return docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def log_gamma(x: Column) -> Column:
    """Stirling's series at x + 6, brought back to x; for x of a half or more."""
    y = x + 6
    back = F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - back


def gram_scores(grams: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``key`` and ``value``: the log10 probability of the last byte of each n-gram after the ones before it."""
    bits = (grams.select("key", "n", F.shiftright("key", 8).alias("context"), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i"))
            .select("key", "n", "context", F.expr("((key & 255) | 256) >> (8 - i)").alias("node"),
                    F.expr("(key >> (7 - i)) & 1").alias("bit")))
    estimate = (log_gamma(F.col("zeros") + 0.5) + log_gamma(F.col("ones") + 0.5)
                - log_gamma(F.col("zeros") + F.col("ones") + 1.0) - math.log(math.pi))
    level = bits.groupBy("context", "node").agg(F.sum(F.expr("n * (1 - bit)")).alias("zeros"), F.sum(F.expr("n * bit")).alias("ones"))
    level = level.withColumn("own", estimate).withColumn("mixed", F.col("own"))
    levels = [scratch.write(level, f"depth-{DEPTH}")[0]]
    for depth in range(DEPTH - 1, -1, -1):
        # Log of the mean of the node's own probability and that of its longer contexts.
        high, low = F.greatest("own", "longer"), F.least("own", "longer")
        level = (levels[-1].groupBy(F.expr(f"context & {(1 << 8 * depth) - 1}").alias("context"), "node")
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("longer"))
                 .withColumn("own", estimate)
                 .withColumn("mixed", high + F.log1p(F.exp(low - high)) - math.log(2)))
        levels.append(scratch.write(level, f"depth-{depth}")[0])
    one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    chance = levels[0].select("context", "node", one.alias("one"))
    for depth, level in zip(range(DEPTH - 1, -1, -1), levels[1:]):
        weight = F.exp(F.col("own") - F.col("mixed") - math.log(2))
        shorter = level.select(F.col("context").alias("suffix"), "node", weight.alias("weight"), one.alias("here"))
        chance = (chance.withColumn("suffix", F.expr(f"context & {(1 << 8 * depth) - 1}")).join(shorter, ["suffix", "node"])
                  .select("context", "node", F.expr("weight * here + (1 - weight) * one").alias("one")))
    return (bits.join(chance, ["context", "node"])
            .groupBy("key").agg(F.sum(F.log10(F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one")))).alias("value")))


def most_frequent(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and values of whole frequency classes, from the top, while they fit into FREQUENT entries."""
    group = F.floor(F.log2(F.col("n") + 1))
    sizes = values.groupBy(group.alias("g")).count().orderBy(F.desc("g")).collect()  # 64 classes at most
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > FREQUENT:
            break
        least = row.g
    if least is None:
        return np.zeros(1, np.uint64), np.full(1, np.nan)
    table = values.where(group >= least).select("key", "value").toArrow()
    keys, found = table["key"].to_numpy().view(np.uint64), table["value"].to_numpy()
    order = np.argsort(keys)
    return keys[order], found[order]


class Lookup:
    """Values of keys by a direct-mapped table, or by search where another key has the slot; NaN for others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, bits: int = 22):
        self.keys, self.values, self.shift = keys, values, np.uint64(64 - bits)
        slots = self.slots(keys)
        self.slot_keys = np.full(1 << bits, keys[0])
        self.slot_values = np.full(1 << bits, values[0])
        self.slot_keys[slots] = keys
        self.slot_values[slots] = values

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (scramble(keys) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self.slots(keys)
        values = self.slot_values[slots]
        other = np.flatnonzero(self.slot_keys[slots] != keys)
        at = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        values[other] = np.where(self.keys[at] == keys[other], self.values[at], np.nan)
        return values


def model_scores(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word unigrams) and ``score`` (context tree), both log10 probabilities."""
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "context-tree")
    docs = id_and_text(docs)
    counts, _ = scratch.write(key_counts(docs), "counts")
    words = counts.where("key < 0").withColumn("value", F.log10(F.col("n") + 1))
    grams = gram_scores(counts.where("key >= 0"), scratch).join(counts, "key")
    values, _ = scratch.write(words.unionByName(grams.select("key", "n", "value")), "values")
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    frequent = spark.sparkContext.broadcast(most_frequent(values))  # FREQUENT entries at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(*frequent.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    word_keys, gram_keys = text_keys(text.as_py())
                    w, g = lookup(word_keys), lookup(gram_keys)
                    rest, times = np.unique(np.concatenate([word_keys[np.isnan(w)], gram_keys[np.isnan(g)]]), return_counts=True)
                    rows.append((row, doc_id, is_held_out(doc_id), len(w), int((w > 0).sum()), float(np.nansum(w)),
                                 float(np.nansum(g)), rest.view(np.int64), times))
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "words", "grams", "rest", "times"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
             pa.list_(pa.int64()), pa.list_(pa.int64())]
    scored, _ = scratch.write(docs.mapInArrow(
        run, "`row` long, doc_id long, held_out boolean, n_tokens long, n_known long, words double, grams double, "
             "rest array<long>, times array<long>"), "scored")
    more = (scored.select("row", F.explode(F.arrays_zip("rest", "times")).alias("x"))
            .select("row", F.col("x.rest").alias("key"), "x.times").join(values, "key")
            .groupBy("row").agg(F.sum(F.expr("if(key < 0, times * value, 0D)")).alias("more_words"),
                                F.sum(F.expr("if(key >= 0, times * value, 0D)")).alias("more_grams"),
                                F.sum(F.expr("if(key < 0 AND n > 0, times, 0L)")).alias("more_known")))

    def total(name: str, extra: str) -> Column:
        return F.col(name) + F.coalesce(extra, F.lit(0))

    per_token = math.log10(seen.tokens + seen.distinct + 1)
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", total("n_known", "more_known").alias("n_known"),
        F.lit(seen.tokens).cast("long").alias("train_tokens"),
        (total("words", "more_words") - F.col("n_tokens") * per_token).alias("base_score"),
        total("grams", "more_grams").alias("score"))
