"""Packing documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. Where a piece goes depends on
its length alone, and there are no more lengths than tokens in a sequence.
So the packing is worked out on the driver from a histogram of lengths, which
does not grow with the input, and pieces then take their places in parallel
by their rank among pieces of equal length. Each piece carries its token ids,
which are joined to the ids of whole sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import stored
from starload.llm.tokens import encoded_slices

#: Most counts of pieces, by length and part of the documents, that are copied to every executor.
BROADCAST = 2_000_000


class Packing:
    """Places for given numbers of pieces of each length.

    Pieces above a third of a sequence can only pair up, so the longest is
    matched with the longest that still fits beside it. The others then go,
    longest first, where they leave the smallest gap.
    ``places`` holds runs of equal pieces as (length, first rank, pieces, first
    sequence, pieces per sequence, offset); ``sequences`` counts sequences.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self._left = {n: c for n, c in counts.items() if c}
        self._ranks: dict[int, int] = defaultdict(int)
        self._gaps: list[int] = []
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._match_large()
        self._fill_gaps()
        self.places.sort()

    def _put(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.places.append((length, self._ranks[length], pieces, sequence, each, offset))
        self._ranks[length] += pieces
        self._left[length] -= pieces

    def _leave(self, gap: int, first: int, number: int) -> None:
        if gap and number:
            if not self._open[gap]:
                insort(self._gaps, gap)
            self._open[gap].append((first, number))

    def _match_large(self) -> None:
        large = sorted(n for n in self._left if 3 * n > self.capacity)
        while large:
            a = large[-1]
            if not self._left[a]:
                large.pop()
                continue
            fits = bisect_left(large, self.capacity - a + 1) - 1
            b = large[fits] if fits >= 0 else None
            if b is not None and not self._left[b]:
                large.pop(fits)
                continue
            if b == a and self._left[a] == 1:
                b = large[fits - 1] if fits else None
                if b is not None and not self._left[b]:
                    large.pop(fits - 1)
                    continue
            first = self.sequences
            number = self._left[a] if b is None else self._left[a] // 2 if a == b else min(self._left[a], self._left[b])
            self.sequences += number
            self._put(a, number, first, 1, 0)
            if b is not None:
                self._put(b, number, first, 1, a)
            self._leave(self.capacity - a - (b or 0), first, number)

    def _fill_gaps(self) -> None:
        for length in sorted((n for n in self._left if 3 * n <= self.capacity), reverse=True):
            while left := self._left[length]:
                at = bisect_left(self._gaps, length)
                if at == len(self._gaps):
                    each = self.capacity // length
                    self._leave(self.capacity, self.sequences, -(-left // each))
                    self.sequences += -(-left // each)
                    continue
                gap = self._gaps[at]
                first, number = self._open[gap].pop()
                if not self._open[gap]:
                    self._gaps.pop(at)
                each = min(gap // length, left)
                filled = min(number, left // each)
                self._put(length, filled * each, first, each, self.capacity - gap)
                self._leave(gap - each * length, first, filled)
                self._leave(gap, first + filled, number - filled)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is its token ids and an end mark; a null text has the mark alone.
    ``ids`` are unsigned 32-bit numbers, smallest byte first. ``nth`` counts the
    pieces of equal length before this one in its ``part`` of the documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for names, ids, starts in encoded_slices(batches, tokenizer, end_id):
            lengths = np.diff(starts)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            order = np.argsort(length, kind="stable")
            equal, nth = length[order], np.empty(len(row), np.int64)
            nth[order] = seen[equal] + np.arange(len(row)) - np.searchsorted(equal, equal)
            seen += np.bincount(length, minlength=capacity + 1)
            # Pieces follow one another in the ids, so their ends alone divide them.
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4", copy=False))])
            parts = pa.array(np.full(len(row), part, np.int32))
            columns = [names.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data, parts, pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of ``cut_documents``.

    Sequences are filled from offset 0 without gaps. Repeated rows each get a
    place. The pieces are written first, so that their order is settled when
    those of equal length are ranked.
    """
    kept = stored(pieces)
    sizes = kept.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = sizes.groupBy("length").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).collect()
    packing = Packing({r["length"]: r["n"] for r in counts}, capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    if sum(r["parts"] for r in counts) <= BROADCAST:
        firsts = F.broadcast(firsts)
    table = np.array(packing.places, np.int64).reshape(-1, 6)
    keys = table[:, 0] << 48 | table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            row = table[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            at = rank - row[:, 1]
            sequence, offset = row[:, 3] + at // row[:, 4], row[:, 5] + at % row[:, 4] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(sequence), pa.array(offset)], names)

    columns = ["doc_id", "piece", "start", "length", "ids"]
    names = [*columns, "sequence_id", "offset"]
    rank = (F.col("_first") + F.col("nth")).cast("long").alias("_rank")
    ranked = kept.join(firsts, ["part", "length"]).select(F.col("length").alias("_length"), rank, *columns)
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Training sequences of all documents: ``sequence_id``, ``ids`` and the ``pieces`` that lie in them.

    ``ids`` holds the tokens of the whole sequence as unsigned 32-bit numbers,
    smallest byte first. ``pieces`` says for each ``offset`` which part of which
    document starts there. See ``cut_documents`` and ``place_pieces``.
    """
    placed = place_pieces(cut_documents(docs, tokenizer, capacity, end_id, doc_id, text), capacity)
    return placed.repartition("sequence_id").groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length"))).alias("pieces"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place in the sequences of ``pack_sequences``.

    Its ``ids`` and their checksum ``ids_crc32`` are read from the sequence.
    """
    def found(p: Column) -> Column:
        ids = F.substring(F.col("ids"), (p["offset"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))
        return F.struct(p["doc_id"].alias("doc_id"), p["piece"].alias("piece"), p["start"].alias("start"), p["length"].alias("length"),
                        F.crc32(ids).alias("ids_crc32"), F.col("sequence_id").alias("sequence_id"), p["offset"].alias("offset"), ids.alias("ids"))

    sequences = pack_sequences(docs, tokenizer, capacity, end_id, doc_id, text)
    return sequences.select(F.inline(F.transform("pieces", found)))
