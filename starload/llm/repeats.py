"""Removing passages that occur more than once, byte for byte.

A passage of ``length`` bytes is repeated if the same bytes start anywhere
else. Sorting all suffixes of a corpus would show that, but most suffixes have
nothing like them. So the sort works on buckets that are refined only where
that can change something:

1. Among the q-grams of every passage, the one with the smallest hash stands
   for it. Equal passages have the same one at the same place, so a bucket of
   equal q-grams holds all passages that can be equal; those alone are unique.
2. Neighbouring passages share their q-gram. A bucket is refined by what
   follows and precedes the q-gram as far as all these passages reach. Members
   that agree there are repeated as a whole and stay in one bucket.
3. Only where a bucket still holds different members are passages compared one
   by one, once for all members that agree. These are the ends of repeats.
   Members are sorted by bucket, so most buckets are settled where they lie.
4. A bucket that goes on in another batch of rows is refined by the bytes at
   later offsets first: sorted by what follows the q-gram, a member shares most
   with its neighbours, and passages that reach further have no equal. The same
   is done with what precedes the q-gram. Passages still left are settled by
   counting. So a common passage in many different surroundings does not list
   every one of these surroundings.

Buckets are named by 64-bit hashes, and passages are compared within a bucket,
so that two names of 64 bits must agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import stored
from starload.llm.tokens import text_slices

GRAM = 40
SLICE_BYTES = 2_000_000
#: An odd base for hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(MIX)
    return x ^ (x >> np.uint64(29))


class Bytes:
    """The texts of an array in one row of bytes, with hashes of any stretch of them."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.starts = offsets - offsets[0]
        n = len(self.data)
        powers, self._back = (np.full(n + 1, base, np.uint64) for base in (BASE, INVERSE))
        powers[0] = self._back[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self._back, out=self._back)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self._sums[1:])

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._back[start]


def bucket_passages(texts: Bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with the same standing q-gram.

    Returns for each run the text's number, where its first passage starts in
    the text, its number of passages, how many bytes of it precede the q-gram,
    the q-gram's bucket and the refined one.
    """
    n = len(texts.data)
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none, none, none
    grams = mix(texts.hashes(slice(0, n - GRAM + 1), slice(GRAM, n + 1)))
    low = np.uint64(0xFFFFFFFF)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    wide, reach = length - GRAM + 1, 1
    while 2 * reach <= wide:
        ranked = np.minimum(ranked[:-reach], ranked[reach:])
        reach *= 2
    if wide > reach:
        ranked = np.minimum(ranked[: len(ranked) - wide + reach], ranked[wide - reach :])
    standing = (ranked & low).astype(np.int64)
    # Passages that lie in one text.
    sizes = np.diff(texts.starts)
    whole = np.zeros(len(standing) + 1, np.int64)
    long = sizes >= length
    np.add.at(whole, texts.starts[:-1][long], 1)
    np.add.at(whole, texts.starts[1:][long] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(whole[:-1]))
    if not len(at):
        return none, none, none, none, none, none
    first = np.flatnonzero((np.diff(standing[at], prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    last = np.append(first[1:], len(at)) - 1
    start, end, gram = at[first], at[last], standing[at[first]]
    around = texts.hashes(start, end + length) + ((end - start) << 32 | (gram - start)).astype(np.uint64) * np.uint64(MIX)
    text = np.searchsorted(texts.starts, start, "right") - 1
    return text, start - texts.starts[text], end - start + 1, gram - start, grams[gram].view(np.int64), mix(around).view(np.int64)


def compare_passages(stretches: pa.Array, n: np.ndarray, gram: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The first ``n`` passages of every stretch, compared with those of other stretches in the same bucket.

    Returns for each passage its stretch, its start there, its hash, whether an
    equal one was found, and whether it stands for those that equal it.
    """
    texts = Bytes(stretches)
    row = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at = texts.starts[row] + start
    passage = mix(texts.hashes(at, at + length))
    order = np.lexsort((passage, gram[row]))
    same = (np.diff(passage[order]) == 0) & (np.diff(gram[row][order]) == 0)
    found, stands = np.zeros(len(row), bool), np.zeros(len(row), bool)
    found[order] = np.append(same, False) | np.append(False, same)
    stands[order] = np.append(True, ~same)
    return row, start, passage.view(np.int64), found, stands


def shared_with_neighbours(gram: np.ndarray, contexts: list[bytes], most: int) -> np.ndarray:
    """How many leading bytes of each context one of its neighbours in the same bucket shares, at least.

    Rows are sorted by bucket and context. The first and the last may share
    more with rows elsewhere and get ``most``.
    """
    wide = np.frombuffer(b"".join(c[:most].ljust(most, b"\0") for c in contexts), np.uint8).reshape(len(contexts), most)
    differs = np.column_stack([wide[1:] != wide[:-1], np.ones(len(wide) - 1, bool)])
    common = np.where(gram[1:] == gram[:-1], differs.argmax(axis=1), 0)
    return np.maximum(np.append(most, common), np.append(common, most))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans without overlap or contact that cover what the given ones do."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def neighbouring(row: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first passage and the number of passages of each run of neighbours in one stretch among ``known`` ones."""
    first = np.flatnonzero((np.diff(known, prepend=-2) != 1) | (np.diff(row[known], prepend=-1) != 0))
    return known[first], np.diff(np.append(first, len(known)))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc``, ``start`` and ``end`` of stretches in which every passage is repeated; ``docs`` has ``doc`` and ``text``."""
    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE_BYTES):
                text, start, n, before, gram, around = bucket_passages(Bytes(batch.column(1).slice(a, b - a)), length)
                columns = [batch.column(0).slice(a, b - a).take(pa.array(text)), *(pa.array(c) for c in (start.astype(np.int32), n.astype(np.int32), before.astype(np.int32), gram, around))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "n", "before", "gram", "around"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*batch.columns):
                data, rows = text.as_py().encode(), runs.as_py()
                bytes_of = [data[r["start"] : r["start"] + r["n"] - 1 + length] for r in rows]
                columns = [[doc.as_py()] * len(rows), *([r[k] for r in rows] for k in ("start", "n", "before", "gram", "single")), bytes_of]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, stretch_types)], stretch_names)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of repeated passages, and whole stretches of buckets that may go on elsewhere."""
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column(4).to_numpy()
            elsewhere = (gram == gram[0]) | (gram == gram[-1])
            yield batch.filter(pa.array(elsewhere))
            here = batch.filter(pa.array(~elsewhere))
            if not here.num_rows:
                continue
            doc, start, n, _, gram, single = (c.to_numpy(zero_copy_only=False) for c in here.columns[:6])
            row, within, _, found, _ = compare_passages(here.column(6), n, gram, length)
            first, count = neighbouring(row, np.flatnonzero(found & single[row]))
            columns = [doc[row[first]], start[row[first]] + within[first], count, np.zeros(len(first)), gram[row[first]], np.ones(len(first), bool), [None] * len(first)]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(kind) for c, kind in zip(columns, stretch_types)], stretch_names)

    def end_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches without the passages at their end that reach beyond what others share; sorted by what follows."""
        for batch in batches:
            if not batch.num_rows:
                continue
            n, before, gram = (batch.column(i).to_numpy() for i in (2, 3, 4))
            stretches = batch.column(6).to_pylist()
            shared = shared_with_neighbours(gram, [s[b + GRAM :] for s, b in zip(stretches, before)], length - GRAM)
            n = np.minimum(n, shared + before + GRAM - length + 1)
            left = np.flatnonzero(n > 0)
            columns = [batch.column(i).take(pa.array(left)) for i in range(6)]
            columns[2] = pa.array(n[left].astype(np.int32))
            columns.append(pa.array([stretches[i][: n[i] - 1 + length] for i in left], pa.binary()))
            columns.append(pa.array([stretches[i][: before[i]][::-1] for i in left], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [*stretch_names, "backwards"])

    def start_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages of stretches that are sorted by what precedes the q-gram, without those that reach beyond what others share."""
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, start, n, before, gram, single = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:6])
            shared = shared_with_neighbours(gram, batch.column(7).to_pylist(), length - GRAM)
            skipped = np.minimum(np.maximum(before - shared, 0), n)
            start, n = start + skipped, n - skipped
            stretches = pa.array([s[k:] for s, k in zip(batch.column(6).to_pylist(), skipped)], pa.binary())
            row, within, passage, found, stands = compare_passages(stretches, n, gram, length)
            # The first and the last bucket may go on elsewhere: one of each of their passages is counted with those there.
            open_end = stands & ((gram == gram[0]) | (gram == gram[-1]))[row]
            first, count = neighbouring(row, np.flatnonzero(found & single[row]))
            at = np.concatenate([first, np.flatnonzero(open_end)])
            count = np.concatenate([count, np.ones(open_end.sum(), np.int64)]).astype(np.int32)
            columns = [doc[row[at]], (start[row[at]] + within[at]).astype(np.int32), count, gram[row[at]], passage[at], single[row[at]] & ~found[at], np.arange(len(at)) >= len(first)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "n", "gram", "passage", "single", "open"])

    stretch_names = ["doc", "start", "n", "before", "gram", "single", "bytes"]
    stretch_types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
    stretch_row = "doc long, start int, n int, before int, gram long, single boolean, bytes binary"
    # Hashing texts again costs less than keeping a row for every few dozen bytes of them.
    runs = docs.mapInArrow(sort_out, "doc long, start int, n int, before int, gram long, around long")
    buckets = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("members"), F.min("around").alias("least"), F.max("around").alias("most"))
    # Kept apart from the join, so that Spark can split a bucket with very many members there.
    buckets = buckets.where("members > 1").select("gram", (F.col("least") == F.col("most")).alias("alike")).checkpoint()
    shared = stored(runs.join(buckets, "gram"))
    # One run stands for all that agree with it.
    place = F.struct("doc", "start", "n", "before")
    kinds = shared.where(~F.col("alike")).groupBy("gram", "around").agg(F.count(F.lit(1)).alias("same"), F.min(place).alias("run")).checkpoint()
    several = kinds.where("same > 1").select("gram", "around")
    whole = shared.where("alike").select("doc", "start", "n").union(
        shared.where(~F.col("alike")).join(several, ["gram", "around"], "left_semi").select("doc", "start", "n")
    )
    listed = kinds.select("run.doc", F.struct("run.start", "run.n", "run.before", "gram", (F.col("same") == 1).alias("single")).alias("run"))
    listed = listed.groupBy("doc").agg(F.collect_list("run").alias("runs"))
    stretches = stored(docs.join(listed, "doc").select("doc", "text", "runs").mapInArrow(cut_out, stretch_row))
    sorted_stretches = stretches.repartitionByRange("gram", "doc").sortWithinPartitions("gram")
    settled = stored(sorted_stretches.mapInArrow(settle, stretch_row))
    after = F.expr(f"substring(bytes, before + {GRAM + 1})")
    onward = settled.where("bytes is not null").withColumn("after", after)
    onward = onward.repartitionByRange("gram", "after", "doc").sortWithinPartitions("gram", "after").drop("after")
    onward = stored(onward.mapInArrow(end_earlier, f"{stretch_row}, backwards binary"))
    onward = onward.repartitionByRange("gram", "backwards", "doc").sortWithinPartitions("gram", "backwards")
    spread = stored(onward.mapInArrow(start_later, "doc long, start int, n int, gram long, passage long, single boolean, open boolean"))
    counted = spread.where("open").groupBy("gram", "passage").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    ends = settled.where("bytes is null").select("doc", "start", "n").union(spread.where("not open").select("doc", "start", "n")).union(
        spread.where("open and single").join(counted, ["gram", "passage"], "left_semi").select("doc", "start", "n")
    )
    return whole.union(ends).select("doc", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the bytes of any ``length``-byte passage that also starts anywhere else.

    Texts count as UTF-8 bytes, a null text as empty. Every occurrence is
    removed, overlapping ones too, judged on the texts as given. Returns
    ``doc_id``, ``n_bytes``, ``spans`` (removed stretches as start and end) and
    ``kept``, the remaining bytes. If ids are missing or repeated, rows are told
    apart by their texts too; a row that is there twice repeats itself.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    unclear = named.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    named = named.withColumn("doc", F.col("doc_id") if unclear.isEmpty() else F.xxhash64("doc_id", "text"))
    spans = repeated_spans(named.select("doc", "text"), length)
    listed = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1), 4 * SLICE_BYTES):
                sizes, found, kept = [], [], []
                for text, spans in zip(batch.column(1).slice(a, b - a), batch.column(2).slice(a, b - a)):
                    data = (text.as_py() or "").encode()
                    merged: list[tuple[int, int]] = []
                    if spans.is_valid:
                        starts, ends = (c.to_numpy() for c in spans.values.flatten())
                        merged = list(zip(*(m.tolist() for m in merge_spans(starts, ends))))
                    edges = [0, *(x for span in merged for x in span), len(data)]
                    kept.append(b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2])))
                    found.append([{"start": x, "end": y} for x, y in merged])
                    sizes.append(len(data))
                columns = [batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    joined = named.join(listed, "doc", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start int, end int>>, kept binary")
