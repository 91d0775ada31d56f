"""Lexical retrieval packing: related documents share a training sequence.

Documents are tokenised, dealt into shards by their rarest token (so copies and
documents with the same unusual vocabulary meet), and packed shard by shard.  A
shard holds a BM25 index over its documents.  The next document in line seeds a
sequence; its best unused neighbours by BM25 fill the window in turn.  A
document that doesn't fit is cut, and its rest opens the next sequence.  Only
the last sequence of a partition is short.

Defined cases: a missing text counts as empty and gives just the end id;
repeated rows are packed one by one; an empty corpus gives an empty result;
columns other than id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clicklens.llm.token_files import count_ids, id_type, tokenize
from clicklens.session import ScratchTables

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, `offset` long")
_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class Bm25:
    """An inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        self.n = len(docs)
        pairs = np.concatenate([ids.astype(np.int64) * self.n + i for i, ids in enumerate(docs)])
        pairs, times = np.unique(pairs, return_counts=True)
        terms, self.docs = np.divmod(pairs, self.n)
        self.terms, first, df = np.unique(terms, return_index=True, return_counts=True)
        self.first = np.append(first, len(terms))
        length = np.bincount(self.docs, times, self.n)
        idf = np.log1p((self.n - df + 0.5) / (df + 0.5))
        norm = k1 * (1 - b + b * length / length.mean())
        self.weights = np.repeat(idf, df) * times * (k1 + 1) / (times + norm[self.docs])

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of every document for the distinct ids of ``query``."""
        at = np.searchsorted(self.terms, np.unique(query))
        first, df = self.first[at], self.first[at + 1] - self.first[at]
        rows = np.repeat(first - np.cumsum(df) + df, df) + np.arange(df.sum())
        return np.bincount(self.docs[rows], self.weights[rows], self.n)


def reading_order(docs: list[np.ndarray], window: int, room: int) -> Iterator[int]:
    """All documents of a shard, each seed followed by the neighbours that fill its window.
    ``room`` is what the open sequence still takes."""
    index = Bm25(docs)
    unused = np.ones(len(docs), bool)
    for seed in range(len(docs)):
        if not unused[seed]:
            continue
        unused[seed] = False
        yield seed
        room = (room - len(docs[seed])) % window
        if not room:
            continue
        scores = np.where(unused, index.scores(docs[seed]), -1.0)
        for best in np.argsort(-scores, kind="stable"):
            if not unused[best] or scores[best] <= 0:
                break
            unused[best] = False
            yield int(best)
            room -= len(docs[best])
            if room <= 0:
                room %= window
                break


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048,
                   shard_docs: int = 512) -> DataFrame:
    """One row per piece of a document: where it starts in the document, and in which sequence and
    at which offset it lies.  Each id lies in exactly one piece."""
    spark = docs.sparkSession
    kind = id_type(tokenizer, end_id)
    scratch = ScratchTables(spark, "packing")
    tokens, _ = scratch.write(tokenize(docs, tokenizer, end_id), "tokens")
    counts = count_ids(tokens, kind).collect()  # one row for each id of the vocabulary at most
    times = np.zeros(max((row.id for row in counts), default=0) + 1, np.int64)
    times[[row.id for row in counts]] = [row.n for row in counts]

    def topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = []
            for value in batch["ids"]:
                ids = np.frombuffer(value.as_py(), kind)
                rarest.append(int(ids[np.argmin(times[ids])]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rarest, pa.int64())],
                                             ["doc_id", "ids", "topic"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        for doc_ids, shard in shards(batches):
            pieces = []
            for i in reading_order(shard, window, window - filled):
                start, n = 0, len(shard[i])
                while start < n:
                    if filled == window:
                        sequence, filled = sequence + 1, 0
                    length = min(n - start, window - filled)
                    crc = zlib.crc32(shard[i][start:start + length].astype("<u4").tobytes())
                    pieces.append((doc_ids[i], start, length, crc, n, sequence, filled))
                    start, filled = start + length, filled + length
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], _NAMES)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
        doc_ids: list[int | None] = []
        shard: list[np.ndarray] = []
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"], batch["ids"]):
                doc_ids.append(doc_id.as_py())
                shard.append(np.frombuffer(value.as_py(), kind))
                if len(shard) == shard_docs:
                    yield doc_ids, shard
                    doc_ids, shard = [], []
        if shard:
            yield doc_ids, shard

    return (tokens.mapInArrow(topic, "doc_id long, ids binary, topic long")
            .repartitionByRange("topic", "doc_id").sortWithinPartitions("topic", "doc_id", "ids")
            .drop("topic").mapInArrow(run, SCHEMA))
