"""A Merkle tree over the rows of a dataset, so that any row can be proven to belong to it.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of a
few neighbours, and so are their hashes, until one is left for the group; the
hashes of all groups give the root in the same way. A row and the hashes beside
its way up are enough to compute the root again: a changed row gives another.

The levels are climbed with windows. Where a node starts is a fixed number of
rows from where its siblings start, so ``lag`` and ``lead`` with that offset
fetch them, masked by the node's slot in its run and by the length of the group.
Several levels share one window over a block of leaves, which bounds the rows
that meet in a task whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.ordering import number_rows
from starload.llm.storage import stored

#: Most leaves in a block; the levels below it share one window.
BLOCK = 2500
PATH = "array<struct<before string, after string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of some values, in lower-case hex.

    A value counts as its length in bytes, a colon and its text; a null as a dash.
    So no two different rows are hashed as the same bytes.
    """
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def dataset_manifest(leaves: DataFrame, group: str = "source", order: str = "doc_id", run: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with a ``leaf``.

    ``subroot`` is the hash of the row's group and ``root`` that of the dataset;
    ``path`` lists the hashes before and after the row's own ancestor in each
    run up to the root. Groups and rows in them go in ascending order, nulls
    first; rows with the same ``order`` go by ``leaf``. A single node is not
    hashed again. An empty table gives no rows. Columns with these names are
    replaced; all others stay.
    """
    given = leaves.drop("subroot", "root", "path")
    ranked = number_rows(given, [F.col(group)], [F.col(order), F.col("leaf")])
    nodes = ranked.select("row", "group", "place", "total", F.col("row.leaf").alias("node"))
    whole = _climb(nodes, run)
    tops = stored(whole.where("place = 0").select("group", F.col("top").alias("node")))
    # The groups are the leaves of a last tree, which has one group.
    upper = number_rows(tops, [F.lit(0)], [F.col("group")]).select(F.col("row.group").alias("row"), "group", "place", "total", F.col("row.node").alias("node"))
    roots = _climb(upper, run).select(F.col("row").alias("group"), F.col("top").alias("root"), F.col("path").alias("further"))
    return whole.join(roots, "group").select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "further").alias("path"))


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the hashes beside its way up give."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all hashes of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _climb(nodes: DataFrame, run: int) -> DataFrame:
    """Give every node of (row, group, place, total, node) the ``top`` of its group and the ``path`` to it."""
    levels = 1
    while run ** (levels + 1) <= BLOCK:
        levels += 1
    width = run**levels
    block = F.floor(F.col("place") / width)
    climbed = stored(_climb_block(nodes.withColumn("block", block), run, levels))
    if climbed.where(F.col("total") > width).isEmpty():
        return climbed.withColumn("top", F.first("node").over(Window.partitionBy("group", "block").orderBy("place"))).drop("node", "block")
    heads = climbed.where(F.col("place") % width == 0).select(
        F.lit(None).cast("int").alias("row"), "group", F.col("block").alias("place"), F.ceil(F.col("total") / width).alias("total"), "node"
    )
    above = _climb(heads, run).select("group", F.col("place").alias("block"), "top", F.col("path").alias("further"))
    return climbed.drop("node").join(above, ["group", "block"]).withColumn("path", F.concat("path", "further")).drop("further", "block")


def _climb_block(nodes: DataFrame, run: int, levels: int) -> DataFrame:
    """Climb some levels inside every block; its first row then has the block's ``node``, each row its ``path``."""
    ordered = Window.partitionBy("group", "block").orderBy("place")
    nodes = nodes.withColumn("path", F.array().cast(PATH))
    for level in range(levels):
        step = run**level
        first, several = F.col("place") % step == 0, F.col("total") > step
        slot = F.floor(F.col("place") / step) % run
        # Offsets in rows are fixed for a level: only the rows where nodes start are read.
        before = [F.when(slot >= j, F.lag("node", j * step).over(ordered)) for j in range(run - 1, 0, -1)]
        after = [F.when(slot < run - j, F.lead("node", j * step).over(ordered)) for j in range(1, run)]
        beside = F.when(first & several, F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")))
        nodes = nodes.withColumn("beside", beside)
        parent = F.when(several, F.sha2(F.concat("node", "beside.after"), 256)).otherwise(F.col("node"))
        nodes = nodes.withColumns({
            "node": F.when(first & (slot == 0), parent),
            "path": F.when(several, F.concat("path", F.array(F.last("beside", True).over(ordered)))).otherwise(F.col("path")),
        }).drop("beside")
    return nodes
