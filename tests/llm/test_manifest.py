"""Merkle trees over rows against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starload.llm import manifest, ordering
from starload.llm.manifest import dataset_manifest, fold_path, path_digest, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves, run):
    """Root of a list of hashes, and for each the hashes before and after it in every run."""
    paths, own, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        above, owned = [], []
        for a in range(0, len(nodes), run):
            part = nodes[a : a + run]
            for j in range(len(part)):
                for i in own[a + j]:
                    paths[i].append(("".join(part[:j]), "".join(part[j + 1 :])))
            above.append(digest("".join(part)))
            owned.append(sum(own[a : a + run], []))
        nodes, own = above, owned
    return nodes[0], paths


def expected(rows, run):
    """Of each (order, group, leaf): its subroot, the root and its path."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = [tree([r[2] for r in groups[g]], run) for g in names]
    root, above = tree([top for top, _ in below], run)
    return sorted((str(r), top, root, paths[i] + above[k]) for k, (top, paths) in enumerate(below) for i, r in enumerate(groups[names[k]]))


@pytest.mark.parametrize("run", [2, 3])
def test_tree_equals_a_recursive_one(spark, monkeypatch, run):
    monkeypatch.setattr(manifest, "BLOCK", 10)  # so that small groups span several blocks
    rows = [(i * 7 % 101, "hot", digest(f"a{i}")) for i in range(100)] + [(i, None, digest(f"b{i}")) for i in range(4)]
    rows += [(None, "é", digest("c")), (5, "é", digest("d")), (5, "é", digest("d")), (1, "z", digest("e"))]
    # Clashing names: columns that the operator uses itself.
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, source string, leaf string, place int, node string, total int")
    found = dataset_manifest(df, run=run)
    assert found.columns == [*df.columns, "subroot", "root", "path"]
    got = found.withColumn("again", fold_path(F.col("leaf"), F.col("path"))).withColumn("proof", path_digest(F.col("path"))).collect()
    assert all(r["again"] == r["root"] for r in got)
    assert all(r["proof"] == digest("".join(b + a for b, a in r["path"])) for r in got)
    mine = sorted((str((r["doc_id"], r["source"], r["leaf"])), r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in got)
    assert mine == expected(rows, run)


def test_single_and_no_rows(spark):
    one = spark.createDataFrame([(1, "s", "ab")], "doc_id long, source string, leaf string")
    row = dataset_manifest(one).first()
    assert (row["subroot"], row["root"], row["path"]) == ("ab", "ab", [])
    assert dataset_manifest(one.where("false")).count() == 0


def test_rows_differ_where_any_value_does(spark):
    rows = [("a", None), (None, "a"), ("1:a", ""), ("", "1:a"), ("a", "-"), ("-", "a"), (None, None), ("é", "\n")]
    df = spark.createDataFrame(rows, "a string, b string").select("a", "b", row_digest([F.col("a"), F.col("b")]).alias("d"))
    plain = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert {(r["a"], r["b"]): r["d"] for r in df.collect()} == {r: digest("".join(map(plain, r))) for r in rows}


def test_places_and_running_totals(spark, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK", 5)
    rows = [(g, i, i * i) for g, n in (("a", 140), (None, 7), ("b", 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, v long").repartition(6)
    placed = ordering.number_rows(df, [F.col("g")], [F.col("i")]).select("row.*", "group", "place", "total", "number")
    got = placed.orderBy("number").collect()
    assert [r["number"] for r in got] == list(range(len(rows)))
    assert all(r["place"] == r["i"] for r in got) and {(r["g"], r["total"]) for r in got} == {("a", 140), (None, 7), ("b", 1)}
    summed = ordering.running_totals(placed, "group", "place", ["v"]).collect()
    assert all(r["v"] == sum(j * j for j in range(r["i"] + 1)) for r in summed) and len(summed) == len(rows)
