"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes the majority of every bit over the hashes of
its word shingles, so texts that share most shingles differ in few bits. All
pairs of fingerprints within a number of bits are found by walking a binary
trie against itself: a pair of nodes adds up the bits in which their paths
differ and is left as soon as the sum exceeds what is allowed.

The upper levels of the trie are walked by Spark, which deals blocks of
fingerprints with a common prefix to tasks; a task walks the lower levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.storage import stored

SEED = 42
#: Fingerprints in one block; a pair of blocks is one piece of work.
BLOCK = 8192
#: Node pairs that a task follows at once.
FRONTIER = 400_000
#: Pairs of trie nodes with so few pairs of fingerprints below them are compared directly.
SMALL = 32


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text: lower-case A-Z, words between ASCII white space; no words give zero."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    last = ends[shingle:] or ends[-1:]
    counts, n = np.zeros(64, np.int64), len(last)
    for at in range(0, n, 1 << 18):
        spans = zip(ends[at : at + (1 << 18)], last[at : at + (1 << 18)])
        hashes = b"".join([xxh64_digest(joined[a : b - 1], SEED) for a, b in spans])
        counts += np.add.reduce(np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed integer) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    named = docs.select(*_row_key(doc_id, text), F.col(text).cast("string").alias("text"))
    return named.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _row_key(doc_id: str, text: str) -> list[Column]:
    """What tells rows apart, also where an id is missing or repeated."""
    return [F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text).cast("string")).alias("text_hash")]


def near_duplicates(docs: DataFrame, max_bits: int = 4, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    document id of the group (the own id for a document without a partner).
    Null and empty texts have fingerprint zero and are linked like others. A
    null id names a group only if all its ids are null.
    """
    return _grouped(docs, max_bits, shingle, doc_id, text).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, max_bits: int, shingle: int, doc_id: str, text: str) -> DataFrame:
    """Every document's ``doc_id``, ``text_hash`` and ``fingerprint``, with the key of the ``first`` document of its group."""
    marked = stored(fingerprints(docs, doc_id, text, shingle))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = connected_components(near_pairs(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.drop("first").join(groups, "root").select("fingerprint", "first")
    return marked.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, max_bits: int = 4, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies, with all its columns: that with the smallest id.

    A row without an id stays only if its whole group has none. Of rows that
    agree in id and text, any one stays. Other columns may have any name.
    """
    groups = stored(_grouped(docs, max_bits, shingle, doc_id, text))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    copies = groups.where(~stays).select("doc_id", "text_hash")
    again = groups.where(stays).groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    def matching(keys: DataFrame, how: str) -> DataFrame:
        rows = docs.select(F.struct("*").alias("row"))
        rows = rows.select("row", *_row_key(f"row.{doc_id}", f"row.{text}"))
        return rows.join(keys, rows["doc_id"].eqNullSafe(keys["doc_id"]) & (rows["text_hash"] == keys["text_hash"]), how)

    if again.isEmpty():
        return matching(copies, "left_anti").select("row.*")
    single = matching(copies.union(again), "left_anti")
    return single.union(matching(again, "left_semi").dropDuplicates(["doc_id", "text_hash"])).select("row.*")


def near_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    Returns columns ``a`` and ``b``. Every task reports a spanning set of its
    links: fingerprints are connected in the result exactly if they are by links.
    """
    n = distinct.count()
    depth = max(0, (n // BLOCK).bit_length())
    node = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    nodes = distinct.select("fingerprint", node.alias("node"))
    # A node with more fingerprints than a block holds is split by hash.
    splits = nodes.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("splits"))
    blocks = (
        nodes.join(splits, "node")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "splits"))
        .groupBy("node", "part").agg(F.sort_array(F.collect_list("fingerprint")).alias("fingerprints"))
        .checkpoint()
    )
    flips = [sum(1 << bit for bit in bits) for k in range(min(max_bits, depth) + 1) for bits in combinations(range(depth), k)]
    keys = blocks.select("node", "part")
    near = keys.select(F.col("node").alias("node_a"), F.col("part").alias("part_a"), F.explode(F.lit(flips).cast("array<long>")).alias("flip"))
    pairs = near.withColumn("node", F.col("node_a").bitwiseXOR(F.col("flip"))).where("node >= node_a").join(keys, "node")
    pairs = pairs.where("node > node_a or part >= part_a").select("node_a", "part_a", F.col("node").alias("node_b"), F.col("part").alias("part_b"))
    left = blocks.select(F.col("node").alias("node_a"), F.col("part").alias("part_a"), F.col("fingerprints").alias("left"))
    right = blocks.select(F.col("node").alias("node_b"), F.col("part").alias("part_b"), F.col("fingerprints").alias("right"))
    work = pairs.join(left, ["node_a", "part_a"]).join(right, ["node_b", "part_b"])
    tasks = max(1, min(pairs.count() // 8, 100_000))
    same = (F.col("node_a") == F.col("node_b")) & (F.col("part_a") == F.col("part_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, alone in zip(*batch.columns):
                x = np.sort(left.values.to_numpy(zero_copy_only=False).view(np.uint64))
                y = x if alone.as_py() else np.sort(right.values.to_numpy(zero_copy_only=False).view(np.uint64))
                a, b = spanning_links(x, y, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return work.select("left", "right", same.alias("alone")).repartition(tasks).mapInArrow(run, "a long, b long")


def trie_join(x: np.ndarray, y: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sorted arrays of 64-bit values that differ in at most ``max_bits`` bits.

    A trie node is a range of a sorted array. If ``x is y``, each pair is found
    once and no value is paired with itself.
    """
    if not len(x) or not len(y):
        return
    alone = x is y
    start = np.array([[0, len(x), 0, len(y), 0]], np.int64)
    stack = [(64, start)]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [(level, pairs[: len(pairs) // 2]), (level, pairs[len(pairs) // 2 :])]
            continue
        work = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        direct = pairs[(work <= SMALL) | (level == 0)]
        if len(direct):
            yield from _compare(x, y, direct, max_bits, alone)
        pairs = pairs[(work > SMALL) & (level > 0)]
        if not len(pairs):
            continue
        bit = np.uint64(1 << (level - 1))
        cut_x, cut_y = _cut(x, pairs[:, 0], bit), _cut(y, pairs[:, 2], bit)
        cut_x, cut_y = np.clip(cut_x, pairs[:, 0], pairs[:, 1]), np.clip(cut_y, pairs[:, 2], pairs[:, 3])
        x0, x1, y0, y1, differ = pairs.T
        children = [
            np.stack([x0, cut_x, y0, cut_y, differ], 1), np.stack([cut_x, x1, cut_y, y1, differ], 1),
            np.stack([x0, cut_x, cut_y, y1, differ + 1], 1), np.stack([cut_x, x1, y0, cut_y, differ + 1], 1),
        ]
        if alone:  # a node against itself has each mixed pair twice
            children[3] = children[3][x0 != y0]
        after = np.concatenate(children)
        keep = (after[:, 1] > after[:, 0]) & (after[:, 3] > after[:, 2]) & (after[:, 4] <= max_bits)
        stack.append((level - 1, after[keep]))


def _cut(values: np.ndarray, first: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where the values with ``bit`` set begin, in the nodes that start at ``first``."""
    above = ~np.uint64(2 * int(bit) - 1)
    return np.searchsorted(values, (values[first] & above) | bit)


def _compare(x: np.ndarray, y: np.ndarray, pairs: np.ndarray, max_bits: int, alone: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    wide = pairs[:, 3] - pairs[:, 2]
    sizes = (pairs[:, 1] - pairs[:, 0]) * wide
    ends = np.cumsum(sizes)
    for a in range(0, len(pairs), FRONTIER // 4):
        some = slice(a, a + FRONTIER // 4)
        within = np.arange(sizes[some].sum()) - np.repeat(ends[some] - sizes[some] - (ends[a] - sizes[a]), sizes[some])
        width = np.repeat(wide[some], sizes[some])
        i = np.repeat(pairs[some, 0], sizes[some]) + within // width
        j = np.repeat(pairs[some, 2], sizes[some]) + within % width
        near = np.bitwise_count(x[i] ^ y[j]) <= max_bits
        if alone:
            near &= i < j
        if near.any():
            yield i[near], j[near]


def spanning_links(x: np.ndarray, y: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the near pairs of ``x`` and ``y`` connect, one at most for each value."""
    values = x if x is y else np.concatenate([x, y])
    shift = 0 if x is y else len(x)
    root = np.arange(len(values))
    for i, j in trie_join(x, y, max_bits):
        j = j + shift
        while True:
            a, b = root[i], root[j]
            if (a == b).all():
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]
