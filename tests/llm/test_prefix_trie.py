"""Prefix tries of conversations against nested dictionaries, and list ranking against a walk."""

import random
from hashlib import sha256

from starload.llm import ordering, prefix_trie as module
from starload.llm.prefix_trie import places_in_list, prefix_trie

FIELDS = "conv_id long, turn long, role string, text string, place int"


def expected(turns, silent=()):
    """Nodes by plain loops over every beginning of every conversation."""
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    said = {c: [] for c in silent}
    for r in sorted(turns, key=order):
        said.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    smallest = lambda ids: None if None in ids else min(ids)
    nodes = {}
    for c, own in said.items():
        for n in range(len(own) + 1):
            nodes.setdefault(tuple(own[:n]), []).append(c)
    found, below = [], {}
    for path in sorted(nodes, key=len, reverse=True):
        ids, children = nodes[path], [p for p in nodes if p and p[:-1] == path]
        leaves = sum(below[p][0] for p in children) or 1
        saved = sum(below[p][1] for p in children) + ((len(ids) - 1) * len(path[-1][1].split()) if path else 0)
        below[path] = leaves, saved
        ended = sorted((c for c in ids if len(said[c]) == len(path)), key=lambda c: (c is not None, c or 0))
        listed = ",".join("" if c is None else str(c) for c in ended)
        parent = smallest(nodes[path[:-1]]) if path else None
        found.append((smallest(ids), len(path), parent, len(ids), len(children), leaves, saved, sha256(listed.encode()).hexdigest()))
    return sorted(found, key=str)


def test_trie_equals_nested_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK", 8)
    monkeypatch.setattr(module, "IDS", 4)
    draw = random.Random(3)
    # Made-up turns from few words, so that conversations share beginnings.
    turns = [(c, t, "user" if t % 2 == 0 else None, draw.choice(["a b", "c", "", None]), 1) for c in range(60) for t in range(draw.randrange(1, 5))]
    turns += [(100 + c, t, "user", f"same {t}", 1) for c in range(30) for t in range(3)]  # copies
    turns += [(200, t, "user", f"long {t}", 1) for t in range(50)]
    turns += [(300, None, "user", "first", 1), (300, 0, "user", "a b", 1), (300, 0, "user", "a a", 1), (300, 0, "user", "a a", 1), (None, 3, "x", "y", 1)]
    ids = spark.createDataFrame([(c,) for c in (5, 400, 401)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(turns, FIELDS), ids).collect()
    assert sorted(map(tuple, got), key=str) == expected(turns, (400, 401))


def test_no_conversations_and_silent_ones(spark):
    none = spark.createDataFrame([], FIELDS)
    assert prefix_trie(none).count() == 0
    silent = spark.createDataFrame([(7,), (8,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(none, silent).collect()] == expected([], (7, 8))


def test_places_in_a_list_equal_those_of_a_walk(spark):
    ids = random.Random(1).sample(range(10_000), 700)
    links = spark.createDataFrame(list(zip(ids, [*ids[1:], None])), "id long, next long")
    assert {r["id"]: r["place"] for r in places_in_list(links).collect()} == {x: i for i, x in enumerate(ids)}
