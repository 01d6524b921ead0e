"""Splitting a corpus into shards of equal size by histogram sort.

Documents are ordered by a hash of their text, then by id, so that copies are
neighbours. Where the order must be cut is found by counting: all partitions
add up the exact bytes between probe keys, and the probes close in on the
wanted positions. The documents themselves move once, when the cuts are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import stored

#: Probes in each round between the bounds of one cut.
PROBES = 32
#: Bytes of documents that one task sorts.
PART_BYTES = 64 << 20
#: How far a cut may be off, as a share of a part.
TOLERANCE = 0.001


def sort_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of signed integers as 16 bytes that sort like the pairs."""
    pair = np.stack([first, second], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pair.astype(">u8")).view("S16").ravel()


def _key(number: int) -> bytes:
    return number.to_bytes(16, "big")


def count_between(keys: DataFrame, probes: list[bytes]) -> dict[int, tuple[int, int, int, int]]:
    """Bytes, rows, least and greatest key of the rows between neighbouring probes; intervals without rows are left out.

    Interval ``i`` holds the keys from probe ``i - 1`` on and below probe ``i``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array(probes, "S16")
        for batch in batches:
            first, second, size = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(first):
                continue
            key = sort_keys(first, second)
            order = np.argsort(key)
            key, size = key[order], size[order]
            interval = np.searchsorted(bounds, key, "right")
            starts = np.flatnonzero(np.diff(interval, prepend=-1))
            ends = np.append(starts[1:], len(key))
            edges = [pa.array([k.ljust(16, b"\0") for k in key[at].tolist()], pa.binary()) for at in (starts, ends - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(interval[starts]), pa.array(np.add.reduceat(size, starts)), pa.array(ends - starts), *edges],
                ["interval", "size", "n", "least", "greatest"],
            )

    counted = keys.select("first", "second", "size").mapInArrow(run, "interval long, size long, n long, least binary, greatest binary")
    rows = counted.groupBy("interval").agg(F.sum("size"), F.sum("n"), F.min("least"), F.max("greatest")).collect()
    return {r[0]: (r[1], r[2], int.from_bytes(r[3], "big"), int.from_bytes(r[4], "big")) for r in rows}


def find_cuts(keys: DataFrame, parts: int) -> list[tuple[int, int]]:
    """Keys that cut the rows into ``parts`` of equal size, each with the number of rows below it."""
    whole = count_between(keys, []).get(0)
    if not whole:
        return [(0, 0)] * (parts - 1)
    total, n, least, greatest = whole
    slack = TOLERANCE * total / parts
    wanted = [total * j / parts for j in range(1, parts)]
    # Bounds of each cut: (key, bytes below, rows below).
    bounds = [((least, 0, 0), (greatest + 1, total, n))] * len(wanted)
    cuts: dict[int, tuple[int, int]] = {}
    while len(cuts) < len(wanted):
        for j, (low, high) in enumerate(bounds):
            nearest = min((low, high), key=lambda b: abs(b[1] - wanted[j]))
            if j not in cuts and (abs(nearest[1] - wanted[j]) <= slack or high[0] - low[0] <= 1 or high[2] - low[2] <= 1):
                cuts[j] = nearest[0], nearest[2]
        open_cuts = [j for j in range(len(wanted)) if j not in cuts]
        if not open_cuts:
            break
        probes = sorted({low[0] + (high[0] - low[0]) * i // PROBES for low, high in (bounds[j] for j in open_cuts) for i in range(PROBES + 1)})
        counted = count_between(keys, [_key(min(p, (1 << 128) - 1)) for p in probes])
        marks, size, rows = [], 0, 0
        for i in range(len(probes) + 1):
            if i in counted:
                # The interval's own least and greatest keys bound a cut more closely than the probes do.
                marks.append((counted[i][2], size, rows))
                size, rows = size + counted[i][0], rows + counted[i][1]
                marks.append((counted[i][3] + 1, size, rows))
        sizes = [m[1] for m in marks]
        for j in open_cuts:
            at = int(np.searchsorted(sizes, wanted[j], "right"))
            bounds[j] = marks[at - 1], marks[min(at, len(marks) - 1)]
    return [cuts[j] for j in range(len(wanted))]


def shard_documents(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to documents; shards are nearly equal in total size.

    A document's size is the UTF-8 bytes of its text plus one; a null text has
    none. Slots count from 0 in every shard. Equal texts lie together unless a
    shard ends among them. Columns with these names are replaced.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    first, second = F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    keys = stored(docs.select(first.alias("first"), second.alias("second"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = -(-total // (shards * PART_BYTES)) or 1
    cuts = find_cuts(keys, shards * each)
    splitters = [_key(min(key, (1 << 128) - 1)) for key, _ in cuts]
    below = [0, *(rows for _, rows in cuts)]

    @F.pandas_udf("int")
    def part_of(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(splitters, "S16"), sort_keys(first.to_numpy(), second.to_numpy()), "right").astype(np.int32))

    # Slots before each part within its shard: one number for each part.
    offsets = docs.sparkSession.createDataFrame(
        [(p, p // each, below[p] - below[p - p % each]) for p in range(len(below))], "_part int, shard int, _before long"
    )
    keyed = docs.drop("shard", "slot").withColumns({"size": size, "_first": first, "_second": second})
    dealt = keyed.withColumn("_part", part_of("_first", "_second"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy("_first", "_second")))
    placed = ranked.join(offsets, "_part").withColumn("slot", F.col("_before") + F.col("_rank") - 1)
    return placed.drop("_part", "_first", "_second", "_rank", "_before")
