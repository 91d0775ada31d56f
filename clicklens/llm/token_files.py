"""Token ids of a corpus in a compact binary format, written and read back.

Ids are renumbered by frequency, so that the common ones need one byte.  A
value takes one to four bytes; a separate control stream holds its byte count
in two bits, four values to a control byte.  A reader turns control bytes into
lengths with one table lookup, and so decodes whole blocks with numpy.

The files are a folder of Parquet tables:

* ``vocabulary``: ``rank``, ``id``, ``n`` - the code of each id and its count;
* ``blocks``: runs of documents in ascending ``doc_id`` order: ``part`` and
  ``block`` (their order), ``doc_ids``, ``n_tokens`` per document,
  ``first`` (ids before the block within its part), ``control`` and ``data``.

Defined cases: a missing text counts as empty and gives just the end id;
repeated rows and ids are written one by one; a missing id sorts first; an
empty corpus gives empty tables; columns other than id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.corpus import id_and_text
from clicklens.llm.tokens import encoder
from clicklens.session import ScratchTables, freeing_shuffles

#: Byte lengths of the four values that one control byte describes, lowest bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1

BLOCK_TOKENS = 1 << 20

#: Texts are encoded together up to about this size; a longer one alone.
JOINED_BYTES = 1 << 22

_BLOCKS = ("part long, block long, first long, doc_ids array<long>, n_tokens array<long>, "
           "control binary, data binary")


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    lengths = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    stream = np.frombuffer(data + bytes(3), np.uint8)
    values = stream[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        more = np.flatnonzero(lengths > k)
        values[more] |= stream[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, its token ids and the end id, 16 bits each
    where the vocabulary allows it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        narrow = id_type(tokenizer, end_id)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            group = (np.cumsum(sizes) - sizes) // JOINED_BYTES
            starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, stop - start)
                ids, ends = tokens.encode_all(part["text"].cast(pa.binary()).to_pylist())
                data = np.insert(ids.astype(narrow), ends, end_id).tobytes()
                ends = ((ends + np.arange(1, len(ends) + 1)) * np.dtype(narrow).itemsize).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([data[a:b] for a, b in zip([0, *ends], ends)], pa.binary())], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids binary")


def id_type(tokenizer: str, end_id: int) -> str:
    return "<u2" if max(encoder(tokenizer).vocabulary, end_id + 1) <= 1 << 16 else "<u4"


def count_ids(tokens: DataFrame, kind: str) -> DataFrame:
    """``id`` and ``n``, how often each id occurs in ``tokens``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                found = np.frombuffer(b"".join(batch["ids"].slice(at, 500).to_pylist()), kind)
                counts = np.bincount(found, minlength=len(total))
                counts[:len(total)] += total
                total = counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return (tokens.select("ids").mapInArrow(run, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document and write the corpus to the new folder ``path``."""
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "token-files")
    kind = id_type(tokenizer, end_id)
    tokens, where = scratch.write(tokenize(docs, tokenizer, end_id), "tokens")
    # One row for each id of the vocabulary at most.
    ranked = sorted(count_ids(tokens, kind).collect(), key=lambda row: (-row.n, row.id))
    spark.createDataFrame([(rank, row.id, row.n) for rank, row in enumerate(ranked)],
                          "rank long, id long, n long").coalesce(1).write.parquet(f"{path}/vocabulary")
    rank_of = np.zeros(max((row.id for row in ranked), default=0) + 1, "<u4")
    rank_of[[row.id for row in ranked]] = np.arange(len(ranked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def row() -> pa.RecordBatch:
            values = rank_of[np.frombuffer(b"".join(ids), kind)]
            control, data = pack(values)
            counts = [len(x) // np.dtype(kind).itemsize for x in ids]
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first": first, "doc_ids": doc_ids, "n_tokens": counts,
                "control": control, "data": data}], schema=blocks_schema)

        for batch in batches:
            for doc_id, value in zip(batch["doc_id"], batch["ids"]):
                ids.append(value.as_py())
                doc_ids.append(doc_id.as_py())
                size += len(ids[-1]) // np.dtype(kind).itemsize
                if size >= BLOCK_TOKENS:
                    yield row()
                    block, first, size, ids, doc_ids = block + 1, first + size, 0, [], []
        if ids:
            yield row()

    blocks_schema = pa.schema([
        ("part", pa.int64()), ("block", pa.int64()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
    blocks = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(run, _BLOCKS)
    with freeing_shuffles(spark):
        blocks.write.parquet(f"{path}/blocks")
    scratch.drop(where)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    id_of = np.array([row.id for row in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()], "<u4")
    # One number for each part that was written, as for numbering the rows of a table.
    sizes = (blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect())
    before = dict(zip((row.part for row in sizes), np.cumsum([0, *(row.n for row in sizes)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, _, first, doc_ids, counts, control, data = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(counts)
                ids = id_of[unpack(control, data, int(ends[-1]))].tobytes()
                starts = ends - counts
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(starts + first + before[part]), pa.array(counts, pa.int64()),
                    pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
