"""Fingerprints of texts by consistent weighted sampling.

A word weighs as many bytes as it takes up in the text. For every sample, each
word draws a number that depends on the word and its weight alone, and the word
with the smallest number is chosen. Two texts choose the same word at the same
level of weight with a chance equal to their generalised Jaccard similarity: the
weight they share, over the weight of both together. So the share of equal
samples estimates how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.llm.tokens import text_slices

#: Samples in a fingerprint. The error of a likeness is at most about 0.5 / sqrt(SAMPLES).
SAMPLES = 64
#: Hex digits of one sample; different samples agree by chance once in 65,536 times.
DIGITS = 4
#: Bytes of text handled at once; words that recur among them are drawn once.
SLICE_BYTES = 4_000_000
#: Words of texts whose drawn numbers are compared at once.
AT_ONCE = 2000
ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def uniform(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1 from each 64-bit number."""
    halves = bits.view(np.uint32).astype(float)
    halves += 0.5
    halves *= 2.0**-32
    return halves[:, ::2], halves[:, 1::2]


def draw(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For hashed words with weights, a row of ``SAMPLES`` draws; the least draw of a text is its choice.

    The lowest bits of a draw tell apart words and levels of weight. Rates and
    heights are gamma-distributed, as products of uniform numbers from the hash.
    """
    seeds = mix(words[:, None] + ODD[0] * np.arange(1, SAMPLES + 1, dtype=np.uint64))
    first, second = seeds * ODD[1], seeds * ODD[2]
    first ^= first >> np.uint64(32)
    second ^= second >> np.uint64(32)
    a, b = uniform(first)
    rate = -np.log(a * b)
    a, b = uniform(second)
    height = -np.log(a * b)
    offset = uniform(seeds)[0]
    level = np.floor(np.log(weights)[:, None] / rate + offset)
    number = np.log(height) - rate * (level + 1 - offset)
    code = (seeds + level.astype(np.int64).view(np.uint64)) * ODD[0] >> np.uint64(64 - 4 * DIGITS)
    # Floats as integers of the same order: negative ones are turned round, positive ones follow them.
    bits = number.view(np.int64)
    ranked = (bits ^ (bits >> 63 & np.int64(2**63 - 1))).view(np.uint64) ^ np.uint64(1 << 63)
    return ranked & ~np.uint64(16**DIGITS - 1) | code


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """Fingerprints of some texts."""
    from xxhash import xxh64_intdigest

    least = np.full((len(texts), SAMPLES), np.iinfo(np.uint64).max, np.uint64)
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    sizes = pc.binary_length(words.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = np.array([xxh64_intdigest(w) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    # One number for each text and word in it, so that sorting counts the words of every text.
    pairs = np.repeat(np.arange(len(texts)) * len(sizes), np.diff(np.asarray(split.offsets))) + words.indices.to_numpy(zero_copy_only=False)
    del split, words
    pairs, counts = np.unique(pairs, return_counts=True)
    text, word = np.divmod(pairs, max(len(sizes), 1))
    order = np.lexsort((counts, word))
    order = order[sizes[word[order]] > 0]
    for at in range(0, len(order), AT_ONCE):
        some = order[at : at + AT_ONCE]
        new = (np.diff(word[some], prepend=-1) != 0) | (np.diff(counts[some], prepend=-1) != 0)
        drawn = draw(hashes[word[some[new]]], (sizes[word[some[new]]] * counts[some[new]]).astype(float))
        by_text = np.argsort(text[some], kind="stable")
        owner = text[some][by_text]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.minimum.reduceat(drawn[(np.cumsum(new) - 1)[by_text]], starts)
        least[owner[starts]] = np.minimum(least[owner[starts]], best)
    codes = (least & np.uint64(16**DIGITS - 1)).astype(">u2")
    return [c.tobytes().hex() if some else "" for c, some in zip(codes, least[:, 0] < np.iinfo(np.uint64).max)]


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a whole text in hex, ``DIGITS`` for each sample; empty if the text is null or has no word.

    Words are what stands between ASCII white space; their order does not count.
    Equal texts have equal fingerprints in every run.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = []
            for a, b in text_slices(texts, SLICE_BYTES):
                done += fingerprint_texts(texts.slice(a, b - a))
            yield pa.array(done, pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(text)


def likeness(a: str, b: str) -> Column:
    """Share of equal samples, 0 to 1, of two columns of fingerprints. Texts without words are alike, but unlike all others."""
    a, b = F.col(a), F.col(b)
    sample = lambda c, i: F.substr(c, i * DIGITS + 1, F.lit(DIGITS))
    equal = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: sample(a, i) == sample(b, i))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.size(equal) / SAMPLES)
