"""Exact removal of long repeated byte strings, by refining buckets of suffixes.

A byte goes when it lies in a string of ``length`` bytes that starts anywhere else too.
Such strings are found as in a suffix sort: suffixes begin in buckets of equal first bytes, and
buckets are refined by the buckets of later offsets.  The bucket of 2h bytes follows from the
buckets of h bytes here and h bytes later, and every deeper level reuses the ones before it.
Identifiers are hashes in place of ranks, so buckets of different texts compare as they are.

Not every suffix is sorted.  Each window of ``length`` bytes is represented by its anchor, the
least of the 145-byte buckets that start in its first 256 bytes (for 400 bytes), which equal
windows share.  Neighbouring windows with the same anchor form a run.  Of each bucket of anchors

* a lone anchor has no repeated window and is dropped;
* runs whose bytes are all equal are repeated as a whole;
* other runs are refined: cut into blocks of 16 windows and compared again, and then window by
  window.  Of equal runs one goes on, as others may share a part of it.

Strings count as equal when the identifiers of two different parts agree, 128 bits in all.
Copies of a whole text are compared once.

Defined cases: a missing text counts as empty; a text shorter than ``length``
keeps all its bytes; repeated rows are copies of each other; an empty table
gives an empty result; columns other than id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.corpus import id_and_text
from clicklens.llm.shingles import scramble
from clicklens.session import ScratchTables

BLOCK = 256
_LATER = np.uint64(0x9E3779B97F4A7C15)


class Buckets:
    """Bucket identifiers of all suffixes of one text, at any depth."""

    def __init__(self, text: bytes):
        first = np.frombuffer(text, np.uint8).astype(np.uint64)
        self.levels = [scramble(first + np.uint64(1))]

    def at(self, starts: np.ndarray | slice, depth: int) -> np.ndarray:
        """Identifiers of the ``depth`` bytes from each start, which must lie within the text."""
        level = depth.bit_length() - 1
        while len(self.levels) <= level:
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(_join(last[:-step], last[step:]))
        known, rest = self.levels[level], depth - (1 << level)
        if isinstance(starts, slice):
            return _join(known[:len(known) - rest], known[rest:]) if rest else known
        return _join(known[starts], known[starts + rest]) + np.uint64(depth)


def _join(here: np.ndarray, later: np.ndarray) -> np.ndarray:
    return scramble(here * _LATER + later)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


@dataclass
class Runs:
    """Runs of window starts ``low`` to ``high`` with their anchor; ``shared`` is the bucket of bytes
    that all windows of a run have in common, ``whole`` that of all their bytes."""
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shared: np.ndarray
    whole: np.ndarray

    def columns(self) -> list[np.ndarray]:
        return [self.anchor, self.low, self.high, self.shared.view(np.int64), self.whole.view(np.int64)]


_RUN = ["anchor", "low", "high", "shared", "whole"]


def runs_of(text: bytes, length: int) -> Runs:
    """All windows of a text as runs; ``shared`` is the bucket of the anchor."""
    if len(text) < length:
        return Runs(*np.zeros((3, 0), np.int64), *np.zeros((2, 0), np.uint64))
    suffixes = Buckets(text)
    buckets = suffixes.at(slice(None), length - BLOCK + 1)
    least = window_minimum(buckets, BLOCK)
    # A run ends where another bucket becomes the least, or where its anchor leaves and an equal one follows.
    ends = (least[1:] != least[:-1]) | (buckets[:len(least) - 1] == least[:-1])
    high = np.append(np.flatnonzero(ends), len(least) - 1)
    low = np.append(0, high[:-1] + 1)
    # The anchor is where the run ends, or entered last as the run began, or lies between.
    value = least[low]
    entered = np.append(False, least[low[1:] - 1] > value[1:])
    anchor = np.where(buckets[high] == value, high, low + BLOCK - 1)
    for k in np.flatnonzero((buckets[high] != value) & ~entered).tolist():
        anchor[k] = high[k] + np.argmax(buckets[high[k]:low[k] + BLOCK] == value[k])
    # Three overlapping parts cover a run, whose length varies.
    span = high - low + length
    part = 1 << (length.bit_length() - 1)
    known = suffixes.at(slice(None), part)
    whole = _join(_join(known[low], known[low + (span - part) // 2]), known[low + span - part]) + span.astype(np.uint64)
    return Runs(anchor, low, high, buckets[anchor], whole)


def blocks_of(text: bytes, text_key: int, length: int, runs: Runs, size: int) -> Runs:
    """The runs cut into blocks of ``size`` windows, counted from each anchor backwards."""
    last = len(text) - length
    first, blocks = (runs.anchor - runs.high) // size, (runs.anchor - runs.low) // size
    count = blocks - first + 1
    run = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + first[run]
    anchor, suffixes = runs.anchor[run], Buckets(text)
    # Blocks may reach over their run, so those of two anchors can be the same.
    high, one_each = np.unique(anchor - number * size, return_index=True)
    anchor, low = anchor[one_each], high - size + 1
    if size == 1:
        return Runs(anchor, low, high, suffixes.at(low, length - BLOCK + 1), suffixes.at(low, length))
    # A block that reaches over the text is equal to no other; its windows are compared one by one.
    inside = (low >= 0) & (high <= last)
    whole = _join(np.full(len(low), text_key).view(np.uint64), low.view(np.uint64))
    whole[inside] = suffixes.at(low[inside], length + size - 1)
    return Runs(anchor, np.maximum(low, 0), np.minimum(high, last), suffixes.at(high, length - size + 1), whole)


def compare(runs: DataFrame, scratch: ScratchTables, level: str) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole (``text_key``, ``low``, ``high``), and those to be refined.
    Every table that a join reads is written first, so that Spark can split it where one bucket is very large."""
    kinds, _ = scratch.write(
        runs.groupBy("shared").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
        .where("n > 1").select("shared", F.expr("a = b").alias("all_equal")), f"{level}-buckets")
    repeated, _ = scratch.write(runs.join(kinds, "shared"), f"{level}-repeated")
    mixed = repeated.where("NOT all_equal")
    one_each = [F.first(c).alias(c) for c in ("text_key", "anchor", "low", "high")]
    classes, _ = scratch.write(mixed.groupBy("shared", "whole").agg(F.count(F.lit(1)).alias("n"), *one_each), f"{level}-classes")
    equal = mixed.join(classes.where("n > 1").select("shared", "whole"), ["shared", "whole"], "left_semi")
    places = ["text_key", "low", "high"]
    return (repeated.where("all_equal").select(*places).unionAll(equal.select(*places)),
            classes.select("text_key", "anchor", "low", "high"))


def refined(texts: DataFrame, runs: DataFrame, length: int, size: int) -> DataFrame:
    """``runs`` cut into blocks of ``size`` windows, with the buckets of these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(*(batch[c] for c in ("text_key", "text", "runs"))):
                given = [found.values.field(c).to_numpy() for c in ("anchor", "low", "high")]
                none = np.zeros(0, np.uint64)
                blocks = blocks_of(text.as_py().encode(), key.as_py(), length, Runs(*given, none, none), size).columns()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(blocks[0]), key.as_py())), *map(pa.array, blocks)], ["text_key", *_RUN])

    per_text = runs.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs"))  # no longer than the text
    return texts.join(per_text, "text_key").mapInArrow(run, ", ".join(f"{c} long" for c in ["text_key", *_RUN]))


def spans(low: np.ndarray, high: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the windows starting from ``low`` to ``high`` cover."""
    merged: list[tuple[int, int]] = []
    for start, last in sorted(zip(low.tolist(), high.tolist())):
        end = last + length
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the bytes that stay."""
    scratch = ScratchTables(docs.sparkSession, "repeats")
    docs = id_and_text(docs).withColumn("text_key", F.xxhash64("text", F.octet_length("text")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t.as_py().encode() for t in part["text"]]
                runs = zip(*(runs_of(t, length).columns() for t in texts))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                     *(pa.array(values, pa.list_(pa.int64())) for values in runs)],
                    ["doc_id", "text_key", "n_bytes", "sha256", *_RUN])

    scanned, _ = scratch.write(docs.mapInArrow(
        scan, "doc_id long, text_key long, n_bytes long, sha256 string, " + ", ".join(f"{c} array<long>" for c in _RUN)), "runs")
    copies, _ = scratch.write(scanned.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id")), "copies")
    copied = copies.where("copies > 1").select("text_key")  # removed whole, but others may share a part
    runs = scanned.select("text_key", F.explode(F.arrays_zip(*_RUN)).alias("run")).select("text_key", "run.*")
    found, open_runs = compare(runs, scratch, "runs")
    found = found.join(copied, "text_key", "left_anti")
    wanted = found.select("text_key").union(open_runs.select("text_key")).distinct().join(copies, "text_key")
    same = (docs.text_key == wanted.text_key) & docs.doc_id.eqNullSafe(wanted.doc_id)
    texts, _ = scratch.write(docs.join(wanted, same).select(docs.text_key, docs.text).dropDuplicates(["text_key"]), "texts")
    for size in (16, 1):
        blocks, _ = scratch.write(refined(texts, open_runs, length, size), f"blocks-{size}")
        more, open_runs = compare(blocks, scratch, f"blocks-{size}")
        found = found.unionAll(more.join(copied, "text_key", "left_anti"))
    blocks = (found.groupBy("text_key")
              .agg(F.collect_list(F.struct("low", "high")).alias("blocks")))  # no longer than the text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, found in zip(*(batch[c] for c in ("text_key", "text", "blocks"))):
                data, place = text.as_py().encode(), found.values
                runs = spans(place.field("low").to_numpy(), place.field("high").to_numpy(), length)
                kept, end = [], 0
                for start, stop in runs:
                    kept.append(data[end:start])
                    end = stop
                rows.append((key.as_py(), sum(b - a for a, b in runs), len(runs),
                             hashlib.sha256(b"".join([*kept, data[end:]])).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["text_key", "n_removed", "n_spans", "kept_sha256"])

    removed, _ = scratch.write(texts.join(blocks, "text_key").mapInArrow(
        cut, "text_key long, n_removed long, n_spans long, kept_sha256 string"), "removed")
    is_copied = F.expr(f"copies > 1 AND n_bytes >= {length}")
    return (scanned.select("doc_id", "text_key", "n_bytes", "sha256").join(copies.drop("doc_id"), "text_key")
            .join(removed, "text_key", "left")
            .select("doc_id", "n_bytes",
                    F.when(is_copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(is_copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(is_copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256")))
