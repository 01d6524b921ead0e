"""Extracts that arrive after later ones were loaded.

The history is rebuilt from the day of the late extract on, by replaying the
stages of the later loads from the versions that were open before. What lies
further back is not touched. Facts point to surrogate keys, so every key that
exists stays with its member: the versions of a member that the replay opens take
over the keys of those they replace, the latest first. A later extract can only
add versions to a member, never remove one, so all keys find a place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_KEY, day_of, key_of
from starload.operators.scd2 import DimensionSpec, split_snapshot
from starload.plans.loads import EmptyExtract, LoadSettings, dimension_part, load_dimension, next_history
from starload.plans.star import DIMENSIONS, STAGERS
from starload.plans.warehouse import Unit, Warehouse
from starload.sources.extracts import Sources


def load_late_dimension(wh: Warehouse, src: Sources, table: str, day: dt.date, settings: LoadSettings | None = None) -> Unit | None:
    """Load the extract of ``day`` as if it had come on time; later loads of the table may exist.

    The new units of this and all later days come into force together. Does
    nothing if the day is logged already.
    """
    settings, spec, dk = settings or LoadSettings(), DIMENSIONS[table], key_of(day)
    later = [u.day_key for u in wh.units(table) if u.day_key > dk]
    if not later or wh.is_logged(table, dk):
        return load_dimension(wh, src, table, day, settings)
    before = wh.last_unit(table, dk)
    opened = wh.open_versions(table, dk) if before else None
    given = wh.dimension(table)
    replaced = given.where(F.col("ValidFrom") > dk) if before else given
    used = known = max(u.max_key or 0 for u in wh.units(table))
    steps = []
    for key in [dk, *later]:
        run = wh.new_run_id()
        staged = STAGERS[table](src, day) if key == dk else wh.load_input(table, key)
        path, rows = wh.write("stage", table, key, run, staged)
        if not rows and before and not settings.allow_empty_snapshot:
            raise EmptyExtract(f"the extract of {key} has no rows for {table}; loading it would close every member")
        members, rejected = split_snapshot(wh.spark.read.parquet(path), spec)
        history = next_history(opened, members, rejected, spec, day_of(key), used, settings).checkpoint()
        used = max(used, history.agg(F.max(spec.surrogate)).first()[0] or 0)
        opened = history.where(F.col("ValidTo") == OPEN_KEY)
        steps.append((key, run, history, rejected))
    fresh = steps[0][2]
    for _, _, history, _ in steps[1:]:
        fresh = fresh.unionByName(history)
    keys = _inherited_keys(fresh.where(F.col(spec.surrogate) > known), replaced, spec).checkpoint()
    units, previous = [], before.day_key if before else None
    for key, run, history, rejected in steps:
        kept = history.join(keys, spec.surrogate, "left").withColumn(spec.surrogate, F.coalesce("_inherited", spec.surrogate))
        out = kept.select(*spec.history_columns).unionByName(rejected.withColumn("LoadDay", F.lit(key)), allowMissingColumns=True)
        written = wh.write_unit(table, key, run, out, dimension_part(), key=spec.surrogate)
        units.append(Unit(table, key, run, written.kept, written.quarantined, previous, used, written.closed))
        previous = key
    if settings.after_write:
        settings.after_write(table, dk)
    wh.replace(table, dk, units)
    return units[0]


def _inherited_keys(opened: DataFrame, replaced: DataFrame, spec: DimensionSpec) -> DataFrame:
    """For newly opened versions, the surrogate keys of the versions that they replace."""
    latest_first = Window.partitionBy(*spec.identity).orderBy(F.desc("ValidFrom"))
    ranked = lambda df: df.select(*spec.identity, "ValidFrom", spec.surrogate).distinct().withColumn("_nth", F.row_number().over(latest_first))
    old = ranked(replaced).select(*spec.identity, "_nth", F.col(spec.surrogate).alias("_inherited"))
    return ranked(opened).join(old, [*spec.identity, "_nth"]).select(spec.surrogate, "_inherited")
