"""Quality rules for documents, with verdicts shared by all documents of a host.

Every document is measured by itself and fails or passes the base rules. A
host whose documents mostly fail is then rejected as a whole. Few documents
say little about a host, so its failure rate is shrunk towards the rate of all
hosts: the beta distribution fitted to the hosts' own rates serves as prior.

Column expressions only: no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bits that hold a word's position in a sorted key; the others hold a hash of the words there.
POSITION_BITS = 30
HASH_MASK = (1 << 63) - (1 << POSITION_BITS)
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Limits of the base rules and of the host rule."""

    min_words: int = 50
    #: Largest share, in percent, of words inside three-word sequences that the text repeats.
    max_repeat_percent: int = 50
    #: Shrunk failure rate from which on a host's documents are all rejected.
    max_host_failure: float = 0.8


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words inside three-word windows that occur at least twice in the text.
    A null text has no words. Columns named like a measure are replaced.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(full, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(full, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    words, n, joined = F.col("_words"), F.size("_words"), F.col("_joined")
    split = docs.withColumns({
        "_words": F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")),
        "_lines": lines,
    })
    hashed = split.withColumns({"_joined": F.array_join(words, ""), "_windows": _window_hashes(words)})
    keyed = hashed.withColumn("_keys", _sorted_keys(F.col("_windows")))
    spelled = keyed.withColumn("_repeats", _repeated_windows(words, F.col("_keys")))
    return spelled.withColumn("_starts", _repeat_starts(F.col("_repeats"))).withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.char_length(joined).cast("long"),
        "n_symbols": F.regexp_count(joined, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _covered(F.col("_starts")),
    }).drop("_words", "_lines", "_windows", "_joined", "_keys", "_repeats", "_starts")


def _following(items: Column, by: int) -> Column:
    return F.slice(items, by + 1, F.size(items))


def _window_hashes(words: Column) -> Column:
    """One hash for every three words in a row."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(firsts, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))


def _sorted_keys(hashes: Column) -> Column:
    """Each hash above its position, sorted, so that equal windows are neighbours; empty if all hashes differ."""
    keys = F.transform(hashes, lambda x, i: x.bitwiseAND(HASH_MASK).bitwiseOR(i.cast("long")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(keys)).otherwise(F.array().cast("array<bigint>"))


def _repeated_windows(words: Column, keys: Column) -> Column:
    """Windows whose hash has an equal neighbour, spelled out and sorted: (window, at)."""
    near = F.lit(1 << POSITION_BITS)
    alike = F.zip_with(keys, _following(keys, 1), lambda a, b: F.when(b - a < near, F.array(a, b)))
    starts = F.transform(
        F.array_distinct(F.flatten(F.filter(alike, lambda pair: pair.isNotNull()))),
        lambda x: x.bitwiseAND((1 << POSITION_BITS) - 1),
    )
    spelled = F.transform(starts, lambda at: F.struct(F.array_join(F.slice(words, (at + 1).cast("int"), 3), " ").alias("window"), at.alias("at")))
    return F.sort_array(spelled)


def _repeat_starts(windows: Column) -> Column:
    """Sorted positions of the windows that are spelled like a neighbour."""
    twice = F.zip_with(windows, _following(windows, 1), lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda pair: pair.isNotNull()))))


def _covered(starts: Column) -> Column:
    """Number of words inside the three-word windows that start at the given positions."""
    gaps = F.zip_with(starts, _following(starts, 1), lambda at, then: F.least(then - at, F.lit(3)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(), doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, ``host``, the five measures, ``base_failed`` (too short
    or too repetitive), ``host_failure`` (the host's shrunk failure rate) and
    ``kept``. Documents without a host are judged by the base rules alone.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    judged = stored(measure_texts(texts).drop("text").withColumn("base_failed", _failed(rules)))
    hosts = host_failures(judged)
    return judged.join(hosts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_failure", F.lit(0.0)) < rules.max_host_failure)
    )


def _failed(rules: QualityRules) -> Column:
    return (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))


def host_failures(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk towards the rate of all hosts.

    The prior is the beta distribution with the mean and variance of the hosts'
    own rates (weighted by documents), less the variance that chance alone adds.
    Hosts that do not differ get a prior as strong as all documents together.
    """
    counts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failures")
    )
    rate = F.col("failures") / F.col("n")
    total = counts.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("hosts"), F.sum("failures").alias("failures"),
        F.sum(F.col("n") * rate * rate).alias("squares"),
    ).first()
    n = total["n"] or 1
    mean = (total["failures"] or 0) / n
    chance = mean * (1 - mean) * total["hosts"] / n
    between = (total["squares"] or 0.0) / n - mean * mean - chance
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), float(n)) if between > 0 else float(n)
    return counts.select("host", ((F.col("failures") + mean * strength) / (F.col("n") + strength)).alias("host_failure"))


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns as they are.

    Texts are measured twice, for the hosts' verdicts and for their own, which
    costs less than moving them to meet a verdict.
    """
    rows = docs.select(F.col(host).alias("host"), F.col(text).alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    failed = measure_texts(rows.select("host", "text")).select("host", _failed(rules).alias("base_failed"))
    rejected = stored(host_failures(stored(failed)).where(F.col("host_failure") >= rules.max_host_failure))
    # A filter does not move below a row number. Below the measures it would compute each of them anew for every use.
    measured = measure_texts(rows).select("host", "row", _failed(rules).alias("failed"), F.monotonically_increasing_id().alias("at"))
    return measured.where("not failed and at >= 0").join(rejected, "host", "left_anti").select("row.*")
