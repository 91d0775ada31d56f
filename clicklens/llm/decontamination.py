"""Benchmark passages in training text, exact or edited.

All three-word runs of the benchmark items seed the search.  Where a document
shares a seed with an item, a Smith-Waterman alignment of their words scores the
passage around it, so changed, missing and added words only lower the score.
Common phrases lead to many passages that hold too few of an item's words to
reach the least score; those are not aligned.

Items are taken in blocks of bounded size, which are sent to all tasks; the
corpus is never shuffled.

Defined cases: a missing or blank text, and a blank item, match nothing; items
shorter than three words are one seed; repeated rows and items are reported one
by one; an empty table gives an empty result; other columns are ignored
(``leaks``) or passed through (``without_leaks``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.corpus import id_and_text
from clicklens.llm.shingles import lower_words, shingle_hashes, word_hashes

SEED_WORDS = 3
BLOCK_CHARS = 4 << 20


@dataclass(frozen=True)
class Scoring:
    match: int = 2
    mismatch: int = -1
    gap: int = -1
    least: float = 0.4  # of the score that a full copy of the item has


def best_alignment(item: np.ndarray, text: np.ndarray, rule: Scoring = Scoring()) -> tuple[int, int]:
    """The Smith-Waterman score of two word sequences, and where in ``text`` the best alignment ends."""
    slope = np.arange(len(text) + 1) * -rule.gap
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row + rule.gap, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, rule.match, rule.mismatch))
        row = np.maximum.accumulate(new + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class Items:
    """One block of benchmark items with the seeds that find them."""

    def __init__(self, rows: list[tuple[int | None, str]]):
        self.ids = [item_id for item_id, _ in rows]
        hashes = [word_hashes(lower_words(text)) for _, text in rows]
        self.vocabulary = np.unique(np.concatenate(hashes))
        self.words = [np.searchsorted(self.vocabulary, found) for found in hashes]
        runs = [shingle_hashes(text, SEED_WORDS) for _, text in rows]
        self.seeds = np.unique(np.concatenate(runs))
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, found in enumerate(runs):
            for k, seed in enumerate(np.searchsorted(self.seeds, found).tolist()):
                self.places[seed].append((item, k))

    def hits(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Places of seeds in a text, and which seeds they are."""
        runs = shingle_hashes(text, SEED_WORDS)
        at = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        places = np.flatnonzero(self.seeds[at] == runs)
        return places, at[places]

    def numbered(self, text: str) -> np.ndarray:
        """The text's words by their place in the vocabulary; those of no item have the place after the last."""
        found = word_hashes(lower_words(text))
        at = np.minimum(np.searchsorted(self.vocabulary, found), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == found, at, len(self.vocabulary))

    def matches(self, text: str, rule: Scoring) -> Iterator[tuple]:
        """(item id, score from 0 to 1, first and last word) of each item that the text holds."""
        diagonals: dict[int, set[int]] = defaultdict(set)
        for place, seed in zip(*(x.tolist() for x in self.hits(text))):
            for item, k in self.places[seed]:
                diagonals[item].add(place - k)
        if not diagonals:
            return
        found = self.numbered(text)
        present = np.zeros(len(self.vocabulary) + 1, bool)
        for item, starts in diagonals.items():
            words, best = self.words[item], (0.0, 0, 0)
            reach = len(words) // 2 + 2
            last = None
            for start in sorted(starts):
                if last is not None and start - last < reach // 2:
                    continue
                last, first = start, max(0, start - reach)
                part = found[first:start + len(words) + reach]
                present[part] = True
                shared = np.count_nonzero(present[words])
                present[part] = False
                if shared / len(words) < rule.least:  # no alignment scores more than its shared words
                    continue
                score, end = best_alignment(words, part, rule)
                if (share := score / (rule.match * len(words))) > best[0]:
                    _, length = best_alignment(words[::-1], part[:end][::-1], rule)
                    best = share, first + end - length, first + end - 1
            if best[0] >= rule.least:
                yield self.ids[item], *best


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    rows, size = [], 0
    for row in benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        if row.text.strip():
            rows.append((row.item_id, row.text))
            size += len(row.text)
        if size >= BLOCK_CHARS:
            yield Items(rows)
            rows, size = [], 0
    if rows:
        yield Items(rows)


def leaks(docs: DataFrame, benchmark: DataFrame, rule: Scoring = Scoring()) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``score`` and the
    passage as ``first_word`` and ``last_word``."""
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    docs = id_and_text(docs)

    def search(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for match in items.matches(text.as_py(), rule)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                        ["doc_id", "item_id", "score", "first_word", "last_word"])
        return docs.mapInArrow(run, schema)

    blocks = [search(items) for items in item_blocks(benchmark)]
    return reduce(DataFrame.unionAll, blocks) if blocks else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, rule: Scoring = Scoring()) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    def clean(docs: DataFrame, items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([next(items.matches(t.as_py() or "", rule), None) is None
                                             for t in batch["text"]], pa.bool_()))
        return docs.mapInArrow(run, docs.schema)

    return reduce(clean, item_blocks(benchmark), docs)
