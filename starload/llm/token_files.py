"""Token files: the ids of a corpus in blocks of patched frames of reference.

A file is a table of segments. A segment holds whole documents in ascending
order of their ids and encodes their tokens in blocks: every id less the
smallest of its block, in as many bits as most of the block needs. The few
larger ones are patched in from a list. An index of block starts lets a
reader decode any range without what lies before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tokens import encoded_slices

BLOCK = 512
#: Share of a block's ids that fit the block's width.
FITTING = 0.95
HEADER = "<4sIII"
MAGIC = b"PFR1"
SEGMENT_FIELDS = "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"


def encode_blocks(ids: np.ndarray) -> bytes:
    """Bytes of a sequence of unsigned 32-bit ids."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[:n] = ids
    if n:
        padded[n:] = ids[-1]
    grid = padded.reshape(blocks, BLOCK)
    least = grid.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = grid - least[:, None]
    at = int(FITTING * (BLOCK - 1))
    typical = np.partition(above, at, axis=1)[:, at] if blocks else least
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    limit = np.left_shift(np.uint64(1), width.astype(np.uint64))
    row, column = np.nonzero(above >= limit[:, None])
    starts = np.concatenate([[0], np.cumsum(width.astype(np.uint32) * (BLOCK // 8))]).astype(np.uint32)
    patches = np.searchsorted(row, np.arange(blocks + 1)).astype(np.uint32)
    packed = np.zeros(starts[-1], np.uint8)
    for bits in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == bits)
        planes = (above[rows, :, None] >> np.arange(bits, dtype=np.uint32)).astype(np.uint8) & 1
        packed[starts[rows][:, None] + np.arange(int(bits) * (BLOCK // 8))] = np.packbits(planes.reshape(len(rows), -1), axis=1)
    parts = [least, width, starts, patches, column.astype(np.uint16), above[row, column], packed]
    return struct.pack(HEADER, MAGIC, n, blocks, len(row)) + b"".join(p.tobytes() for p in parts)


def decode_blocks(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` up to ``last``; only the blocks that hold them are unpacked."""
    magic, n, blocks, patched = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    at, parts = struct.calcsize(HEADER), []
    for kind, number in ((np.uint32, blocks), (np.uint8, blocks), (np.uint32, blocks + 1), (np.uint32, blocks + 1), (np.uint16, patched), (np.uint32, patched)):
        parts.append(np.frombuffer(data, kind, number, at))
        at += parts[-1].nbytes
    least, width, starts, patches, columns, values = parts
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    a, b = first // BLOCK, -(-last // BLOCK)
    packed = np.frombuffer(data, np.uint8, offset=at)
    above = np.zeros((b - a, BLOCK), np.uint32)
    for bits in np.unique(width[a:b][width[a:b] > 0]):
        rows = np.flatnonzero(width[a:b] == bits)
        planes = np.unpackbits(packed[starts[a + rows][:, None] + np.arange(int(bits) * (BLOCK // 8))], axis=1).reshape(len(rows), BLOCK, bits)
        total = np.zeros((len(rows), BLOCK), np.uint32)
        for bit in range(bits):
            total |= planes[:, :, bit].astype(np.uint32) << np.uint32(bit)
        above[rows] = total
    some = slice(patches[a], patches[b])
    above[np.repeat(np.arange(b - a), np.diff(patches[a : b + 1].astype(np.int64))), columns[some]] = values[some]
    return (above + least[a:b, None]).ravel()[first - a * BLOCK : last - a * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document, in ascending order of ids, into token files in a new folder.

    A document is its ids and an end mark; a null text has the mark alone.
    Documents without an id come first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for names, ids, starts in encoded_slices(batches, tokenizer, end_id):
            row = [[part], [start], [len(ids)], [names.to_pylist()], [np.diff(starts)], [encode_blocks(ids)]]
            start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema({"part": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(), "doc_ids": longs, "lengths": longs, "payload": pa.binary()})
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SEGMENT_FIELDS).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``."""
    return _read(spark, folder, "ids array<int>", lambda ids: pa.array(ids.view(np.int32)), pa.list_(pa.int32()))


def check_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_token_files``, with the checksum ``ids_crc32`` of each document's ids instead of the ids."""
    return _read(spark, folder, "ids_crc32 long", crc32, pa.int64())


def _read(spark: SparkSession, folder: str, field: str, of, kind: pa.DataType) -> DataFrame:
    segments = spark.read.schema(SEGMENT_FIELDS).parquet(folder)
    sizes = sorted((r["part"], r["n"]) for r in segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before, total = {}, 0
    for part, n in sizes:
        before[part] = total
        total += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, _, names, lengths, payload = (c[i] for c in batch.columns)
                ids, lengths = decode_blocks(payload.as_buffer()), lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                values = [of(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                starts = ends - lengths + start.as_py() + before[part.as_py()]
                yield pa.RecordBatch.from_arrays([names.values, pa.array(starts), pa.array(lengths), pa.array(values, kind)], ["doc_id", "start", "n_tokens", field.split()[0]])

    return segments.mapInArrow(run, f"doc_id long, start long, n_tokens long, {field}")
