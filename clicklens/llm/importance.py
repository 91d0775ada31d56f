"""Draw the documents that look most like a target collection.

Every text is a bag of features: its runs of one to three words, hashed into a
fixed number of buckets.  A bucket that is more common in the target than in the
corpus gains, one that is rarer loses; a document's weight is the sum over its
features.  Gumbel noise from a hash of ``doc_id`` turns weights into a sample
without replacement: the documents with the highest noisy scores are drawn.

The cutoff is found without sorting the corpus.  Every task reports the median of
its remaining keys, the driver takes the median of these weighted by how many keys
each task has left, and the tasks drop all keys on the wrong side of it.  Each round
so discards at least a quarter of what is left, and ends at the exact cutoff key.
Only the drawn documents are sorted, to number them.

Defined cases: a missing text has no features and weight 0; a document without
``doc_id`` has no score and is never drawn; repeated rows are drawn one by one;
with an empty corpus or target the formulas hold with zero counts; columns other
than id and text are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import ScratchTables

#: Feature words keep digits, letters and all that is not ASCII; A-Z become lower case, other bytes part words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))

#: Bits that ``monotonically_increasing_id`` keeps for the row within a partition.
_ROW_BITS = 33

_SCORED = "doc_id long, n_features long, weight long, score long, enough boolean"

#: Orders documents from the highest score on, ties by doc_id: (-score, doc_id).
Key = tuple[int, int]


def feature_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def feature_buckets(found: list[bytes], buckets: int) -> np.ndarray:
    """The bucket of every run of one to three words; a run's checksum goes on from that of the shorter run."""
    spaced = [b" " + word for word in found]
    one = list(map(crc32, found))
    two = list(map(crc32, spaced[1:], one))
    three = list(map(crc32, spaced[2:], two))
    return np.array(one + two + three, np.int64) % buckets


def _texts(docs: DataFrame, text_col: str) -> F.Column:
    return F.coalesce(docs[text_col].cast("string"), F.lit("")).cast("binary").alias("text")


def bucket_counts(texts: DataFrame, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts each bucket holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(feature_words(text.as_py()), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(_texts(texts, text_col)).mapInArrow(run, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on seed and document alone."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, min_words: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its features, weight and score, and whether it has enough words to be drawn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = feature_words(text.as_py())
                used = feature_buckets(found, len(gains))
                weight = int(gains[used].sum())
                score = None if doc_id is None else weight + noise(doc_id, seed)
                rows.append({"doc_id": doc_id, "n_features": len(used), "weight": weight, "score": score,
                             "enough": score is not None and len(found) >= min_words})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_features", "weight", "score")]
                       + [("enough", pa.bool_())])
    return docs.select(docs[id_col].cast("long").alias("doc_id"), _texts(docs, text_col)).mapInArrow(run, _SCORED)


def _before(scores: np.ndarray, ids: np.ndarray, key: Key) -> np.ndarray:
    return (scores < key[0]) | ((scores == key[0]) & (ids < key[1]))


def _middle(scores: np.ndarray, ids: np.ndarray) -> tuple[int | None, int | None, int]:
    """The median key and the number of keys."""
    if not len(ids):
        return None, None, 0
    at = np.lexsort((ids, scores))[len(ids) // 2]
    return int(scores[at]), int(ids[at]), len(ids)


def cutoff_key(scored: DataFrame, k: int) -> Key:
    """The key of the ``k``-th document in drawing order; ``scored`` holds at least that many."""
    def split(pivot: Key | None, after: Key | None, until: Key | None) -> list[tuple]:
        """For each task the middle and number of its open keys before and after the pivot, and how many equal it."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = []
            for batch in batches:
                scores, ids = -batch["score"].to_numpy(), batch["doc_id"].to_numpy()
                open_keys = np.ones(len(ids), bool)
                if after is not None:
                    open_keys &= ~_before(scores, ids, (after[0], after[1] + 1))
                if until is not None:
                    open_keys &= _before(scores, ids, until)
                parts.append((scores[open_keys], ids[open_keys]))
            if not parts:
                return
            scores, ids = map(np.concatenate, zip(*parts))
            better = np.zeros(len(ids), bool) if pivot is None else _before(scores, ids, pivot)
            equal = np.zeros(len(ids), bool) if pivot is None else (scores == pivot[0]) & (ids == pivot[1])
            worse = ~better & ~equal
            row = (*_middle(scores[better], ids[better]), int(equal.sum()), *_middle(scores[worse], ids[worse]))
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], list("abcdefg"))

        rows = scored.where("enough").select("score", "doc_id")
        if after is not None:
            rows = rows.where(F.col("score") <= -after[0])
        if until is not None:
            rows = rows.where(F.col("score") >= -until[0])
        return rows.mapInArrow(run, ", ".join(f"{c} long" for c in "abcdefg")).collect()  # one row a task

    def weighted_median(middles: list[tuple]) -> Key:
        middles = sorted(m for m in middles if m[2])
        half, seen = sum(m[2] for m in middles) / 2, 0
        for score, doc_id, n in middles:
            seen += n
            if seen >= half:
                return score, doc_id
        raise ValueError("fewer documents than are to be drawn")

    after = until = None
    pivot = weighted_median([row[4:7] for row in split(None, None, None)])
    while True:
        found = split(pivot, after, until)
        better, equal = sum(row[2] for row in found), sum(row[3] for row in found)
        if k <= better:
            until, middles = pivot, [row[0:3] for row in found]
        elif k <= better + equal:
            return pivot
        else:
            k, after, middles = k - better - equal, pivot, [row[4:7] for row in found]
        pivot = weighted_median(middles)


def _numbered(drawn: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``rank`` from 1 in drawing order: rows are sorted over many partitions, whose sizes give each one's first rank."""
    placed, _ = scratch.write(drawn.orderBy(F.col("score").desc(), "doc_id")
                              .withColumn("_place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("_place", _ROW_BITS).alias("_part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()  # one row a partition
    starts, before = [], 0
    for row in sizes:
        starts.append((row[0], before))
        before += row.n
    first = drawn.sparkSession.createDataFrame(starts, "_part long, _first long")
    row_in_part = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return (placed.withColumn("_part", part).join(F.broadcast(first), "_part")
            .withColumn("rank", F.col("_first") + row_in_part + 1))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
             seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, the likelier the more they resemble ``target``.

    Returns every document: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which numbers the drawn ones from the highest score on and is NULL for others.
    """
    scratch = ScratchTables(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored, _, seen = scratch.write(score_documents(docs, gains, seed, min_words), "scored",
                                    enough=F.count_if(F.col("enough")))
    k = percent * seen["enough"] // 100
    columns = ("doc_id", "n_features", "weight", "score")
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    least, last_id = cutoff_key(scored, k)
    score = F.col("score")
    within = F.col("enough") & ((score > -least) | ((score == -least) & (F.col("doc_id") <= last_id)))
    drawn = _numbered(scored.where(within), scratch)
    # Copies of the last drawn row share its key; only as many as fit are drawn.
    rank = F.when(F.col("rank") <= k, F.col("rank")).alias("rank")
    return drawn.select(*columns, rank).unionByName(
        scored.where(~within).select(*columns, F.lit(None).cast("long").alias("rank")))
