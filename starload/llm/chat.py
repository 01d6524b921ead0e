"""Conversations as training text, from trees of replies.

A message may have several replies, so a conversation is a path from a first
message to a leaf. Paths are found by joining the table of ancestors with
itself: each round doubles the distance that is known, so a path of a thousand
turns takes ten rounds. The best branches by mean message score are formatted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.session import shared_folder

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.S)
#: Stands for a missing tree id while rows are joined.
NO_ID = -(1 << 63)
ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """The text without anything that reads like a mark of the template; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turns(turns: Iterable[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """A conversation as one text, and the (start, end) of what a model is to learn: the texts of one role."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{CLOSE}", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def chain_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees with one branch: every turn answers the one before.

    Rows of a ``conv_id`` follow by ``turn``, null first, then by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", number.alias("message_id"), "role", "text", F.lit(0.0).alias("score")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the best root-to-leaf paths of every tree.

    Returns ``conv_id``, ``branch`` (from 1, best mean score first, then by leaf),
    ``up`` (steps above the leaf) and ``message_id``. A message whose parent is
    missing starts a tree; replies that go in a circle have no root and no path.
    """
    shared_folder(messages.sparkSession)  # where checkpoints go
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known")).distinct()
    state = nodes.join(parents, ["conv_id", "parent_id"], "left").select(
        "conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("top"), "score", F.lit(1).cast("long").alias("depth")
    ).checkpoint()
    n, jumps = state.count(), []
    while 1 << len(jumps) <= n and state.where("top is not null").limit(1).count():
        jumps.append(state.where("top is not null").select("conv_id", "message_id", "top"))
        above = state.select("conv_id", F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further"))
        # Messages that have reached their root wait; only the others are joined.
        risen = state.where("top is not null").join(above, ["conv_id", "top"]).select(
            "conv_id", "message_id", F.col("next").alias("top"),
            (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("further")).alias("depth"),
        )
        state = state.where("top is null").select("conv_id", "message_id", "top", "score", "depth").union(risen).checkpoint()
    answered = nodes.where("parent_id is not null").select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = state.where("top is null").join(answered, ["conv_id", "message_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("depth")), "message_id"))
    path = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("conv_id", "branch", "message_id", F.lit(0).cast("long").alias("up"))
    # Every distance is a sum of different powers of two, so each ancestor is added once.
    for k in reversed(range(len(jumps))):
        higher = path.join(jumps[k], ["conv_id", "message_id"]).select("conv_id", "branch", F.col("top").alias("message_id"), (F.col("up") + (1 << k)).alias("up"))
        path = path.union(higher).checkpoint()
    return path


def format_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen path.

    ``messages`` has ``conv_id``, ``message_id`` (unique in a tree), ``parent_id``,
    ``role``, ``text`` and ``score``. Returns ``conv_id``, ``branch``, ``text`` and
    ``loss_spans``, the (start, end) of the parts to learn. A null role or text
    counts as empty. Messages without a ``conv_id`` form one tree, without an id.
    """
    messages = messages.withColumn("conv_id", F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)))
    turn = F.struct((-F.col("up")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = best_paths(messages, branches).join(messages.select("conv_id", "message_id", "role", "text"), ["conv_id", "message_id"])
    whole = turns.groupBy(F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"), "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns(((t["role"], t["text"]) for t in turns.as_py()), learn) for turns in batch.column(2)]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], spans_type)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([t for t, _ in done], pa.string()), spans], ["conv_id", "branch", "text", "loss_spans"])

    return whole.mapInArrow(run, "conv_id long, branch int, text string, loss_spans array<struct<start long, end long>>")


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from their texts and spans alone."""
    from hashlib import sha256

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((conv_id, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learnt), digest(learnt), len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
