"""The trie of all beginnings that conversations share, and what sharing them saves.

A node stands for a sequence of first turns. Sums over the nodes below a node
come from an Euler tour: the walk around the trie enters every node once and
leaves it once, in between it visits exactly the nodes below. The tour is a
linked list of such arcs. Once the place of every arc is known, a sum over a
subtree is the difference of two running totals along the tour. So no task
follows a branch, however deep or wide the trie is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.ordering import number_rows, running_totals
from starload.llm.storage import stored

#: Of so many list elements, one is a station: others only look for the next station.
STATIONS = 32
#: Ids that are joined to one string before they are hashed.
IDS = 1000
#: Stands for a missing conversation id while rows are joined.
NO_ID = -(1 << 63)
LANE = 1 << 32
WORD = r"[^\x20\x09-\x0D]+"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go in
    ascending order, nulls first, then by role and text. A null role or text
    counts as empty. ``conversations`` may list more ids, of conversations
    without a turn. Rows without an id are one conversation, whose id reads null.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``, its number of turns; ``parent_conv_id`` with one turn
    less names its parent. ``n_convs`` conversations start with it. ``n_leaves``
    and ``saved_tokens`` cover the nodes below it and itself: nodes without
    children, and words that are read once instead of for every conversation.
    ``ends_sha256`` digests the ids of the conversations that end there. Without
    any conversation there are no rows.
    """
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")
    ids = turns.select(conv_id)
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id))
    beginnings = _beginnings(turns.select(conv_id, "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]))
    nodes = _nodes(beginnings, stored(ids.distinct()))
    sums = _subtree_sums(nodes)
    ends = _end_digests(beginnings, ids)
    whole = nodes.join(sums, "number").join(ends, "key", "left")
    shown = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return whole.select(
        shown("conv_id"), "depth", shown("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def _key(depth: Column, lanes: list[Column]) -> Column:
    return F.struct(depth.alias("depth"), *[lane.alias(f"lane{i}") for i, lane in enumerate(lanes)])


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, its ``key`` and ``parent``, whether it is the ``last``, and ``words`` of its last turn.

    A key is the sum of the digests of all turns up to there, each taken with its
    place. Sums add up in any order, so a long conversation needs no single task.
    """
    placed = number_rows(turns, [F.col("conv_id")], [F.col("turn"), F.col("role"), F.col("text")])
    said = F.sha2(F.concat(F.length("row.role").cast("string"), F.lit(":"), "row.role", "row.text"), 256)
    hashes = [F.xxhash64("place", said, F.lit(salt)) for salt in (1, 2)]
    own = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(LANE - 1))]
    words = F.regexp_count("row.text", F.lit(WORD)).cast("long")
    rows = stored(placed.select("group", "place", "total", words.alias("words"), *[c.alias(f"own{i}") for i, c in enumerate(own)]))
    lanes = [f"lane{i}" for i in range(4)]
    summed = running_totals(stored(rows.select("*", *[F.col(f"own{i}").alias(f"lane{i}") for i in range(4)])), "group", "place", lanes)
    return stored(summed.select(
        F.col("group.conv_id").alias("conv_id"), "words", (F.col("place") + 1 == F.col("total")).alias("last"),
        _key(F.col("place") + 1, [F.col(c) % LANE for c in lanes]).alias("key"),
        _key(F.col("place"), [(F.col(f"lane{i}") - F.col(f"own{i}")) % LANE for i in range(4)]).alias("parent"),
    ))


def _nodes(beginnings: DataFrame, ids: DataFrame) -> DataFrame:
    """Nodes with the ids of their parents and first children, numbered so that siblings are neighbours."""
    top = _key(F.lit(0).cast("long"), [F.lit(0).cast("long")] * 4)
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        top.alias("key"), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"), F.lit(None).cast(beginnings.schema["parent"].dataType).alias("parent")
    )
    inner = beginnings.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), F.max("parent").alias("parent"))
    found = stored(inner.unionByName(root))
    parents = found.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = stored(found.join(parents, "parent", "left"))
    order = number_rows(known, [F.col("key.depth"), F.col("parent_conv_id")], [F.col("conv_id")])
    nodes = stored(order.select("row.*", "place", "total", "number"))
    # The first of some siblings knows how many they are and, by its number, where all of them are.
    children = nodes.where("place = 0").select(F.col("parent").alias("key"), F.col("total").alias("n_children"), F.col("number").alias("child"))
    return stored(nodes.join(children, "key", "left").withColumns({"depth": F.col("key.depth"), "n_children": F.coalesce("n_children", F.lit(0).cast("long"))}))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node's subtree, by ``number``."""
    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    arc = lambda at, following: F.struct(at.alias("id"), following.alias("next"))
    none = F.lit(None).cast("long")
    last_child = F.col("child") + F.col("n_children") - 1
    arcs = F.array(
        arc(enter, F.when(F.col("n_children") > 0, F.col("child") * 2).otherwise(leave)),
        # Siblings are neighbours; the last one leads back to the parent, which sets that arc below.
        F.when((F.col("place") + 1 < F.col("total")) | (F.col("depth") == 0), arc(leave, F.when(F.col("depth") > 0, enter + 2).otherwise(none))),
        F.when(F.col("n_children") > 0, arc(last_child * 2 + 1, leave)),
    )
    tour = stored(nodes.select(F.explode(F.array_compact(arcs)).alias("arc")).select("arc.*"))
    leaf = (F.col("n_children") == 0).cast("long")
    saved = (F.col("n_convs") - 1) * F.col("words")
    values = nodes.select(enter.alias("id"), leaf.alias("n_leaves"), saved.alias("saved_tokens"))
    zero = F.lit(0).cast("long")
    placed = stored(
        places_in_list(tour).join(values, "id", "left")
        .select(F.lit(0).alias("tour"), "id", "place", *[F.coalesce(c, zero).alias(c) for c in ("n_leaves", "saved_tokens")])
    )
    totals = running_totals(placed, "tour", "place", ["n_leaves", "saved_tokens"])
    # On the way from entering a node to leaving it, the totals grow by what is below it; its own values are added.
    grown = totals.groupBy(F.floor(F.col("id") / 2).alias("number")).agg(*[(F.max(c) - F.min(c)).alias(f"{c}_below") for c in ("n_leaves", "saved_tokens")])
    return nodes.select("number", leaf.alias("leaf"), saved.alias("saved")).join(grown, "number").select(
        "number", (F.col("leaf") + F.col("n_leaves_below")).alias("n_leaves"), (F.col("saved") + F.col("saved_tokens_below")).alias("saved_tokens")
    )


def places_in_list(links: DataFrame) -> DataFrame:
    """Place of every element of a linked list of (``id``, ``next``), from 0; ``next`` of the last one is null.

    First each element finds the next station, an element that its hash has
    chosen, then stations find the end. Whoever looks takes over what the
    element it has reached knows, so that distances double in each round.
    """
    station = lambda c: F.pmod(F.xxhash64(c), F.lit(STATIONS)) == 0
    start = links.select("id", F.col("next").alias("at"), F.lit(1).cast("long").alias("steps"))
    near = _follow(start, F.col("at").isNotNull() & ~station("at"))
    far = _follow(near.where(station("id")), F.col("at").isNotNull())
    rest = far.select(F.col("id").alias("at"), F.col("steps").alias("more"))
    to_end = stored(near.join(rest, "at", "left").select("id", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("to_end")))
    return to_end.select("id", (F.lit(to_end.count()) - F.col("to_end")).alias("place"))


def _follow(state: DataFrame, looking: Column) -> DataFrame:
    """Let elements move on for as long as they are ``looking``."""
    state = stored(state)
    while not state.where(looking).isEmpty():
        reached = state.select(F.col("id").alias("at"), F.col("at").alias("further"), F.col("steps").alias("more"))
        moved = state.where(looking).join(reached, "at").select("id", F.col("further").alias("at"), (F.col("steps") + F.col("more")).alias("steps"))
        # Files are read in parts of a fixed size, so the number of tasks does not grow with the rounds.
        state = stored(state.where(~looking | F.col("at").isNull()).union(moved))
    return state


def _end_digests(beginnings: DataFrame, ids: DataFrame) -> DataFrame:
    """For every node where conversations end: SHA-256 of their ids, ascending, with commas between."""
    from hashlib import sha256

    ended = beginnings.where("last").select("key", "conv_id")
    silent = ids.distinct().join(ended.select("conv_id"), "conv_id", "left_anti")
    top = _key(F.lit(0).cast("long"), [F.lit(0).cast("long")] * 4)
    placed = number_rows(ended.union(silent.select(top, "conv_id")), [F.col("key")], [F.col("conv_id")])
    name = F.coalesce(F.nullif(F.col("row.conv_id"), F.lit(NO_ID)).cast("string"), F.lit(""))
    listed = F.transform(F.sort_array(F.collect_list(F.struct("place", name.alias("name")))), lambda p: p["name"])
    # Whatever the number of conversations, the last step reads few rows of each node, in order.
    pieces = placed.groupBy(F.col("group.key").alias("key"), F.floor(F.col("place") / IDS).alias("piece")).agg(F.array_join(listed, ",").alias("ids"))
    text = F.to_json("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for key, some in zip(*(c.to_pylist() for c in batch.columns)):
                if key == last:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = key, sha256()
                digest.update(some.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["name", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (last, digest.hexdigest())], ["name", "ends_sha256"])

    ordered = pieces.select(text.alias("name"), "piece", "ids").repartition("name").sortWithinPartitions("name", "piece")
    hashed = ordered.select("name", "ids").mapInArrow(run, "name string, ends_sha256 string")
    return hashed.select(F.from_json("name", beginnings.schema["key"].dataType).alias("key"), "ends_sha256")
