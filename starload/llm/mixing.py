"""Mixing sources to target weights by balanced sampling.

Every source gets a number of words to contribute. A source that has more
than that gives some of its documents, one that has less gives all of them
and some twice. Which ones is drawn by the cube method: all documents of a
source start with the same probability; then probabilities move in directions
that change neither the expected words nor the expected documents, until each
has reached zero or one. The longest documents are decided first, while many
shorter ones can make up for them. The few that no direction is left for are
drawn last; they are short, so totals miss their targets by a few words. Only
a document that is too long for all others of its source leaves a larger gap.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.storage import stored

#: Documents that one task balances at a time; what they leave open is balanced again, together.
GROUP = 20_000
CERTAIN = 1e-9
#: Shorter documents that are asked first to make up for a longer one.
NEXT = 64


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, by weight.

    No source gives more than ``most`` times its size; what exceeds that is
    shared out again among the others, until none is above.
    """
    left, open_to = share * sum(sizes.values()), set(sizes)
    targets = dict.fromkeys(sizes, 0.0)
    while open_to:
        total = sum(weights[s] for s in open_to)
        part = {s: left * weights[s] / total if total else 0.0 for s in open_to}
        full = {s for s in open_to if part[s] > most * sizes[s]}
        targets |= {s: most * sizes[s] for s in full} if full else part
        if not full:
            break
        left -= sum(most * sizes[s] for s in full)
        open_to -= full
    return targets


def mix_sources(sized: DataFrame, weights: Mapping[str | None, float], share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` has columns ``doc_id``, ``source`` and ``size``; ``weights`` names
    every source, also None if there are rows without one. Returns these columns
    with ``source_size``, ``target`` and ``copies``. The draw depends on the
    rows and ``seed`` alone. A source without words has target zero, and its
    documents are not taken.
    """
    spark = sized.sparkSession
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights, share, most)
    rates = [(s, int(totals[s]), float(t), t / totals[s] if totals[s] else 0.0) for s, t in targets.items()]
    plan = spark.createDataFrame(rates, "source string, source_size long, target double, rate double")
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    rows = (
        sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
        .withColumn("base", F.floor(F.col("rate") + CERTAIN).cast("int"))
        .withColumn("chance", F.greatest(F.col("rate") - F.col("base"), F.lit(0.0)))
        .withColumn("order", order)
    )
    decided = rows.where(F.col("chance") <= CERTAIN).withColumn("extra", F.lit(0))
    still = rows.where(F.col("chance") > CERTAIN)
    results = [decided]
    most_rows = max((r["n"] for r in still.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()), default=0)
    while most_rows:
        groups = -(-most_rows // GROUP)
        drawn = stored(_draw(still, groups, seed))
        results.append(drawn.where("extra is not null"))
        still = drawn.where("extra is null").drop("extra")
        most_rows = 3 * groups if groups > 1 else 0
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "source", "size", "source_size", "target", (F.col("base") + F.col("extra")).alias("copies"))


def _draw(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """Balance the documents of each source in ``groups`` groups; with one group, decide all."""
    final = groups == 1

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], ignore_index=True)
        random = np.random.default_rng([seed, len(part), int(part["order"].iloc[0]) & 0xFFFFFFFF])
        chance = decide_longest(part["chance"].to_numpy(), part["size"].to_numpy(), random)
        chance = balance(chance, part["size"].to_numpy(), random)
        if final:
            chance = land(chance, part["size"].to_numpy(), random)
        extra = pd.Series(np.rint(chance), dtype="Int32").where((chance == 0) | (chance == 1))
        return part.assign(chance=chance, extra=extra).drop(columns="group")

    grouped = rows.withColumn("group", F.pmod(F.xxhash64("order"), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", extra int"
    return grouped.groupBy("source", "group").applyInPandas(run, fields)


def decide_longest(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Draw one document after another, and let shorter ones make up for each; ``size`` falls.

    The next shorter ones take over the difference in expected words and
    documents, by the room that their chances have; as many take part as are
    needed. If all together cannot keep both, they keep the words as far as they
    can. The last ones, with room for less than one document, stay open.
    """
    chance, size = chance.astype(float), size.astype(float)
    room = np.minimum(chance, 1 - chance)
    left = room.sum()
    for i, draw in enumerate(random.random(len(chance)).tolist()):
        left -= room[i]
        if left < 1:
            break
        p = float(chance[i])
        if not 0 < p < 1:
            continue
        most, end, parts = 1 / max(p, 1 - p), i + 1, None
        while parts is None:
            end += max(NEXT, 3 * (end - i - 1))
            free = room[i + 1 : end]
            parts = _parts(free, size[i + 1 : end], size[i], most, end >= len(chance))
        taken = float(draw < p)
        moved = chance[i + 1 : end] - (taken - p) * parts * free
        moved[moved < CERTAIN] = 0.0
        moved[moved > 1 - CERTAIN] = 1.0
        left -= free.sum()
        chance[i], chance[i + 1 : end] = taken, moved
        room[i + 1 : end] = np.minimum(moved, 1 - moved)
        left += room[i + 1 : end].sum()
    return chance


def _parts(free: np.ndarray, size: np.ndarray, words: float, most: float, last: bool) -> np.ndarray | None:
    """What share of its room each document gives to make up for one of ``words``; None if ``most`` is too little.

    The longer half gives, and the shorter half gives or takes, so that words
    and documents stay the same. If these are the last that can be asked, the
    words come first.
    """
    upto = np.cumsum(free)
    half = int(np.searchsorted(upto, upto[-1] / 2, "right"))
    long, short = free[:half].sum(), free[half:].sum()
    long_words, short_words = free[:half] @ size[:half], free[half:] @ size[half:]
    apart = short * long_words - long * short_words
    if apart > CERTAIN * short * long_words:
        gives = (short * words - short_words) / apart, (long_words - long * words) / apart
    elif long and (not long_words or long_words > (1 - CERTAIN) * words * long):
        gives = (min(1 / (long + short), most if last else np.inf),) * 2
    else:
        gives = np.inf, np.inf
    if gives[0] > most:
        if not last:
            return None
        gives = most, min((words - most * long_words) / short_words if short_words else 0.0, most)
    return np.repeat(gives, (half, len(free) - half))


def balance(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move probabilities, three at a time, without changing their sum or the expected size.

    At most two are left strictly between zero and one.
    """
    chance = chance.astype(float).tolist()
    sizes = size.tolist()
    draws = iter(random.random(len(chance) + 3).tolist())
    held: list[int] = []
    for i in [i for i, p in enumerate(chance) if 0 < p < 1]:
        held.append(i)
        if len(held) == 3:
            a, b, c = (sizes[k] for k in held)
            # The direction that is orthogonal to (1, 1, 1) and to the sizes.
            move = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
            _step(chance, held, move, next(draws))
            held = [k for k in held if 0 < chance[k] < 1]
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide what balancing leaves: keep the expected size only, then draw the last one."""
    values = chance.tolist()
    held = [i for i, p in enumerate(values) if 0 < p < 1]
    while len(held) > 1:
        a, b = held[:2]
        move = (int(size[b]), -int(size[a])) if size[a] or size[b] else (1, -1)
        _step(values, held[:2], move, random.random())
        held = [i for i in held if 0 < values[i] < 1]
    for i in held:
        values[i] = float(random.random() < values[i])
    return np.array(values)


def _step(chance: list[float], at: list[int], move: tuple, draw: float) -> None:
    """Go as far as possible along ``move`` or against it, so that no chance changes on average."""
    ahead = min((1 - chance[k]) / m if m > 0 else -chance[k] / m for k, m in zip(at, move) if m)
    back = min(chance[k] / m if m > 0 else (chance[k] - 1) / m for k, m in zip(at, move) if m)
    way = ahead if draw * (ahead + back) < back else -back
    for k, m in zip(at, move):
        p = chance[k] + way * m
        chance[k] = 0.0 if p < CERTAIN else 1.0 if p > 1 - CERTAIN else p


def count_words(text: str = "text") -> Column:
    """Number of runs of anything but ASCII white space; zero for a null text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: Iterable[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights in turn for the sources by name; the unnamed source comes last."""
    ordered = sorted(set(sources), key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_documents(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``mix_sources`` over whole documents, sized in words, with weights given in turn."""
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(text).alias("size")))
    names = [r["source"] for r in sized.select("source").distinct().collect()]
    return mix_sources(sized, cycled_weights(names, cycle))


def take_mix(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns.

    Rows that share an id, or have none, are matched by source and number of
    words too; of those that agree in all three, any may take another's place.
    Other columns may have any name. The join moves whole texts once, at any size.
    """
    docs = docs.select(F.struct("*").alias("row"))
    doc_id, text, source = (f"row.{c}" for c in (doc_id, text, source))
    mix = stored(mix.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies")))
    ids = mix.groupBy("_id").agg(F.count(F.lit(1)).alias("_rows"), F.max("_copies").alias("_copies"))
    # Sorting both sides costs the same for each row of small and large tables, unlike a broadcast that large ones outgrow.
    taken = _repeated(docs.join(ids.where("_rows = 1 and _copies > 0").hint("merge"), F.col(doc_id).eqNullSafe(F.col("_id"))))
    shared = ids.where("_rows > 1").select(F.col("_id").alias("_shared"))
    if shared.isEmpty():
        return taken
    is_shared = F.col("_id").eqNullSafe(F.col("_shared"))
    alike = Window.partitionBy("_id", "_source", "_size")
    offered = mix.join(shared, is_shared, "left_semi").withColumn("_row", F.row_number().over(alike.orderBy("_copies"))).where("_copies > 0")
    asked = docs.withColumns({"_id": F.col(doc_id), "_source": F.col(source), "_size": count_words(text)})
    asked = asked.join(shared, is_shared, "left_semi").withColumn("_row", F.row_number().over(alike.orderBy(F.xxhash64(text))))
    same = [asked[c].eqNullSafe(offered[c]) for c in ("_id", "_source", "_size", "_row")]
    return taken.union(_repeated(asked.join(offered, same)))


def _repeated(taken: DataFrame) -> DataFrame:
    """The given ``row`` as often as ``_copies`` says."""
    return taken.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")
