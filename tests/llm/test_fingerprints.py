"""Fingerprints against the exact generalised Jaccard similarity."""

import random
from collections import Counter

import pyarrow as pa

from starload.llm import fingerprints
from starload.llm.fingerprints import DIGITS, SAMPLES, fingerprint, fingerprint_texts, likeness


def shared_weight(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    weigh = lambda pick: sum(len(w.encode()) * pick(a[w], b[w]) for w in a | b)
    return weigh(min) / weigh(max)


def test_equal_samples_estimate_the_similarity():
    draw, pairs = random.Random(1), []
    for trial in range(1500):
        words = [f"t{trial}é{i}" * (1 + i % 3) for i in range(draw.choice([3, 20, 200]))]
        a = [draw.choice(words) for _ in range(2 * len(words))]
        b = a[: draw.randrange(len(a))] + [draw.choice(words) for _ in words]
        pairs.append((" ".join(a), " ".join(b)))
    marks = fingerprint_texts(pa.array([t for pair in pairs for t in pair]))
    off = []
    for pair, x, y in zip(pairs, marks[::2], marks[1::2]):
        true = shared_weight(*pair)
        found = sum(x[i : i + DIGITS] == y[i : i + DIGITS] for i in range(0, len(x), DIGITS)) / SAMPLES
        if 0 < true < 1:
            off.append((found - true) / (true * (1 - true) / SAMPLES) ** 0.5)
    # In units of the standard error: no bias, and the spread of independent samples.
    assert abs(sum(off) / len(off)) < 0.1 and 0.9 < (sum(x * x for x in off) / len(off)) ** 0.5 < 1.1


def test_fingerprints_do_not_depend_on_what_is_compared_at_once(monkeypatch):
    texts = [" ".join(random.Random(i).choices("abcdefghij", k=50 * i)) for i in range(12)]
    whole = fingerprint_texts(pa.array(texts))
    monkeypatch.setattr(fingerprints, "AT_ONCE", 7)
    assert fingerprint_texts(pa.array(texts)) == whole == [fingerprint_texts(pa.array([t]))[0] for t in texts]


def test_likeness_of_odd_texts(spark):
    # Clashing names: columns that the operator could use itself.
    rows = [("b a  b\n", "a b b", 1), ("a b", "a b b", 2), (None, " \t", 3), ("", "a", 4), ("漢字", "漢字", 5), ("x " * 300_000, "x " * 300_000 + "y", 6)]
    df = spark.createDataFrame(rows, "text string, other string, fingerprint int")
    marked = df.select("fingerprint", fingerprint("text").alias("a"), fingerprint("other").alias("b"))
    got = marked.select("fingerprint", likeness("a", "b").alias("near")).collect()
    near = {r["fingerprint"]: r["near"] for r in got}
    assert (near[1], near[3], near[4], near[5]) == (1, 1, 0, 1) and 0.3 < near[2] < 1 and near[6] > 0.9
    assert df.where("false").select(fingerprint("text")).count() == 0
