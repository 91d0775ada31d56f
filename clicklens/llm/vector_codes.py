"""Compress vectors to one byte a part with codebooks learned by k-means.

Vectors become integers and are cut into equal parts; every part position has a
codebook, and a part is coded as the index of its nearest entry.  Rounds of k-means
move the entries.  All distances that decide are exact integers.

Most parts keep their entry from round to round, and bounds prove it without a look at
the other entries: each part remembers how far its nearest and its second nearest entry
were, and in which round that was measured.  As all earlier codebooks are kept, the
bounds are corrected by how far entries really are from where they stood in that round,
which is less than the sum of their steps.  Where the bounds cross, the distance to the
own entry is measured anew, and only if they still cross all entries are searched.

Each round reads and writes one table of vectors with their bounds, which takes about
as much room as the vectors; the sums that move the entries are added up by Spark.

Defined cases: vectors that are missing, hold missing or non-finite components, or are not as
long as most of the first ones are left out; with fewer vectors than entries each vector is
an entry; components beyond 2^24 after scaling count as 2^24, so that no sum overflows;
repeated rows are coded one by one; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import ScratchTables

_LARGEST = 1 << 24

#: Bounds are stored in single precision; they decide only where they differ by more than this share.
_MARGIN = 1e-5


@dataclass(frozen=True)
class Codebooks:
    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


def row_type(parts: int, width: int) -> np.dtype:
    """A vector with, for each part, its entry and the distances of the nearest two with the rounds they date from."""
    return np.dtype([("x", "<i4", (parts, width)), ("code", "u1", parts), ("near", "<f4", parts),
                     ("second", "<f4", parts), ("near_round", "u1", parts), ("second_round", "u1", parts)])


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -_LARGEST, _LARGEST).astype("<i4")


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    apart = x.astype(np.int64) - entries
    return (apart * apart).sum(axis=-1)


def assign(rows: np.ndarray, history: np.ndarray) -> int:
    """Give every part its nearest entry of the last codebook, ties to the lower index.

    ``history`` holds the codebooks of all rounds: (round, part, entry, position).
    Returns for how many parts all entries were searched.
    """
    now, searched = len(history) - 1, 0
    moved = np.sqrt(squared(history, history[-1]))  # (round, part, entry): from where it stood then to now
    n_entries = history.shape[2]
    for p in range(history.shape[1]):
        # The farthest that any entry but a given one has moved since each round.
        others = np.stack([np.delete(moved[:, p], k, axis=1).max(axis=1, initial=0) for k in range(n_entries)], axis=1)
        x, code = rows["x"][:, p], rows["code"][:, p]
        near = rows["near"][:, p] + moved[rows["near_round"][:, p], p, code]
        second = rows["second"][:, p] - others[rows["second_round"][:, p], code]
        unsure = np.flatnonzero(~(near * (1 + _MARGIN) < second * (1 - _MARGIN)))
        exact = np.sqrt(squared(x[unsure], history[-1, p, code[unsure]]))
        rows["near"][unsure, p] = exact
        rows["near_round"][unsure, p] = now
        unsure = unsure[~(exact * (1 + _MARGIN) < second[unsure] * (1 - _MARGIN))]
        if not len(unsure):
            continue
        searched += len(unsure)
        every = squared(x[unsure][:, None], history[-1, p])
        best = every.argmin(axis=1)
        rows["code"][unsure, p] = best
        rows["near"][unsure, p] = np.sqrt(every[np.arange(len(best)), best])
        rest = every.astype(np.float64)
        rest[np.arange(len(best)), best] = np.inf
        rows["second"][unsure, p] = np.sqrt(rest.min(axis=1))
        rows["near_round"][unsure, p] = rows["second_round"][unsure, p] = now
    return searched


def moved_entries(sums: np.ndarray, counts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its parts, rounded down; one without parts stays."""
    return np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], before)


def _packed(rows: np.ndarray) -> pa.Array:
    """Rows as binary values."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.dtype.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def usable(vectors: DataFrame, col: str) -> DataFrame:
    """Rows whose vector is whole: no missing or non-finite component."""
    finite = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(col).isNotNull() & finite)


def compress(vectors: DataFrame, books: Codebooks = Codebooks(), id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, and the codebooks (part, entry, position).

    Rows are ``vec_id``, ``label``, ``code`` (binary, one byte a part) and ``error``,
    the squared distance between the vector and its coded form.
    """
    spark = vectors.sparkSession
    scratch = ScratchTables(spark, "vector-codes")
    kept = usable(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                                 F.col(vector_col).cast("array<double>").alias("vector")), "vector")
    label_type = kept.schema["label"].dataType.simpleString()
    seeds = [row.vector for row in kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(books.entries).collect()]
    length = max(map(len, seeds), key=[len(s) for s in seeds].count, default=0)
    if length % books.parts:
        raise ValueError(f"vectors of {length} components can't be cut into {books.parts} equal parts")
    if not length:
        return spark.createDataFrame([], f"vec_id long, label {label_type}, code binary, error long"), np.zeros(
            (books.parts, 0, 0), np.int64)
    kept, width = kept.where(F.size("vector") == length), length // books.parts
    kind = row_type(books.parts, width)
    first = to_integers(np.array([s for s in seeds if len(s) == length]), books.scale)
    history = first.reshape(-1, books.parts, width).swapaxes(0, 1)[None].astype(np.int64)
    shape = history.shape[1:3]

    def begin(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.zeros(batch.num_rows, kind)
        rows["x"] = to_integers(np.array(batch["vector"].flatten()), books.scale).reshape(-1, books.parts, width)
        rows["near"], rows["second"] = np.inf, -np.inf
        return rows

    def stored(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch["row"].to_pylist()), kind).copy()

    def one_round(table: DataFrame, load, history: np.ndarray) -> DataFrame:
        """Assign all parts; a task's last row holds, for each entry, the sum of its parts and their number."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, label = np.zeros((*shape, width + 1), np.int64), None
            for batch in filter(len, batches):
                rows, label = load(batch), batch["label"].slice(0, 1)
                assign(rows, history)
                for p in range(books.parts):
                    np.add.at(sums[p, :, :width], rows["code"][:, p], rows["x"][:, p])
                    sums[p, :, width] += np.bincount(rows["code"][:, p], minlength=shape[1])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], _packed(rows),
                                                  pa.nulls(len(rows), pa.list_(pa.int64()))], names)
            if label is not None:
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), label, pa.nulls(1, pa.binary()),
                                                  pa.array([sums.ravel()], pa.list_(pa.int64()))], names)

        return table.mapInArrow(run, f"vec_id long, label {label_type}, row binary, sums array<long>")

    names = ["vec_id", "label", "row", "sums"]
    table, load, path = kept, begin, None
    for number in range(books.rounds + 1):
        done, written = scratch.write(one_round(table, load, history), f"round-{number}")
        if path:
            scratch.drop(path)
        table, load, path = done.where(F.col("row").isNotNull()).select("vec_id", "label", "row"), stored, written
        if number < books.rounds:
            totals = np.zeros((*shape, width + 1), np.int64)
            summed = done.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("at", "n"))
            for row in summed.groupBy("at").agg(F.sum("n").alias("n")).collect():  # as many rows as the codebooks have numbers
                totals.flat[row["at"]] = row.n
            entries = moved_entries(totals[..., :width], totals[..., width], history[-1])
            history = np.concatenate([history, entries[None]])
    last = history[-1]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = stored(batch)
            error = sum(squared(rows["x"][:, p], last[p, rows["code"][:, p]]) for p in range(books.parts))
            codes = [code.tobytes() for code in rows["code"]]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.binary()),
                                              pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    return table.mapInArrow(finish, f"vec_id long, label {label_type}, code binary, error long"), last


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position, separated by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the same label; missing labels count as one."""
    scratch = ScratchTables(codes.sparkSession, "label-errors")
    coded, _ = scratch.write(codes, "codes")
    # Written first, so that the join can split the rows of a very common label.
    totals, _ = scratch.write(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "totals")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
