"""Approximate frequent items per group with mergeable counter summaries.

Each partition keeps at most ``k`` counters per group (a Misra-Gries summary):
when a group holds more than ``k`` items, the (k+1)-th largest count is taken
off every counter and counters at zero are dropped. Such summaries merge by
adding counters, and every estimate undercounts by at most ``n / (k + 1)``
for a group of ``n`` rows. Partitions are summarized in Arrow batches, so a
task holds ``k`` counters per group, never the rows of a group; the summaries
are then summed with a ``groupBy``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship these small helpers with each task by value, so executors need only
# pandas, not this package, on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    return counts[counts > cut] - cut


def _summaries(group_col: str, item_col: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[object, pd.Series] = {}
        for pdf in batches:
            for group, part in pdf.groupby(group_col, sort=False):
                counts = part[item_col].value_counts()
                current = held.get(group)
                merged = counts if current is None else current.add(counts, fill_value=0)
                held[group] = _prune(merged, k)
        for group, counts in held.items():
            yield pd.DataFrame(
                {group_col: group, item_col: counts.index.values, "count": counts.values.astype("int64")}
            )

    return run


def frequent_items(df: DataFrame, group_col: str, item_col: str, k: int = 999) -> DataFrame:
    """Estimated row count per (group, item) for items that survive the summaries.

    Every item with more than ``n / (k + 1)`` rows in its group is present;
    ``est`` undercounts the true count by at most ``n / (k + 1)``.
    """
    fields = df.select(group_col, item_col).schema.fields
    schema = T.StructType([*fields, T.StructField("count", T.LongType())])
    partial = df.select(group_col, item_col).where(F.col(item_col).isNotNull()).mapInPandas(
        _summaries(group_col, item_col, k), schema
    )
    return partial.groupBy(group_col, item_col).agg(F.sum("count").cast("double").alias("est"))
