"""Type-2 history maintenance by snapshot comparison.

A refresh compares a full snapshot of a dimension's members with the open
versions of its history. New members (including ones that only have closed
versions) get an open version from the load day; members whose tracked columns
changed get their open version closed the day before and a new open version;
open members missing from the snapshot are closed the day before. Closed
versions are never touched and surrogate keys never change.

Parquet tables cannot be updated in place, so the whole refresh is one full
outer join of snapshot and open versions on the identity, classified per row,
and the new history is written as a new unit of the dimension.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import OPEN_KEY, key_of, previous_day_key
from starload.functions.text import comparable
from starload.operators.keys import assign_surrogate_keys, max_key


@dataclass(frozen=True)
class DimensionSpec:
    """What a versioned dimension is keyed and versioned on.

    ``identity`` names a member, ``tracked`` the columns whose change opens a
    new version. ``text`` columns compare without letter case and trailing
    spaces. ``required`` columns must be filled and ``positive`` ones exceed 0,
    or the staged row is quarantined. ``max_length`` holds column widths that
    are reported, never enforced by truncation.
    """

    name: str
    surrogate: str
    identity: tuple[str, ...]
    tracked: tuple[str, ...]
    text: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    # Identity used when reproducing the literal single-key behaviour.
    compat_identity: tuple[str, ...] | None = None

    @property
    def member_columns(self) -> list[str]:
        return [*self.identity, *self.tracked]

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, *self.member_columns]

    @property
    def history_columns(self) -> list[str]:
        return [*self.columns, "ValidFrom", "ValidTo"]

    def same(self, left: str, right: str) -> Column:
        """True when the tracked columns of two prefixed sides agree (nulls equal)."""
        checks = []
        for c in self.tracked:
            a, b = F.col(f"{left}{c}"), F.col(f"{right}{c}")
            if c in self.text:
                a, b = comparable(a), comparable(b)
            checks.append(a.eqNullSafe(b))
        return reduce(lambda x, y: x & y, checks)


def rejection_reason(spec: DimensionSpec) -> Column:
    """First failed check of a staged row, or null when it passes."""
    reason = F.lit(None).cast("string")
    for c in reversed(spec.positive):
        reason = F.when(F.col(c) <= 0, F.lit(f"not_positive_{c}")).otherwise(reason)
    for c in reversed(spec.required):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")).otherwise(reason)
    return reason


def refused_identities(rejected: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Identities refused for conflicting rows; their history must stay as it is."""
    return rejected.where(F.col("reason") == "conflicting_rows").select(*spec.identity).distinct()


def _checked(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    return staged.select(*spec.member_columns).where(rejection_reason(spec).isNull())


def _per_identity(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First and last of the rows that pass for each identity; they differ if the identity carries different rows.

    Copies are combined before the shuffle, also those of an identity with very many.
    """
    row = F.struct(*spec.tracked)
    return _checked(staged, spec).groupBy(*spec.identity).agg(F.min(row).alias("_row"), F.max(row).alias("_last"))


def accepted_members(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members of a staged snapshot that pass all checks, one row per identity."""
    return _per_identity(staged, spec).where(F.col("_row").eqNullSafe(F.col("_last"))).select(*spec.identity, "_row.*")


def split_snapshot(staged: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Split a staged snapshot into accepted members and rejected rows.

    Identical rows count once. Rows failing a check are rejected with the
    check's name; an identity carrying two different rows that pass is refused
    as ``conflicting_rows``, leaving its history as it was. Few snapshots have
    such identities, so this is looked up first: only then are their rows
    searched for by a join. Pass a materialized ``staged`` for large plans.
    """
    accepted = accepted_members(staged, spec)
    rejected = (
        staged.select(*spec.member_columns).withColumn("reason", rejection_reason(spec)).where(F.col("reason").isNotNull()).distinct()
    )
    differing = _per_identity(staged, spec).where(~F.col("_row").eqNullSafe(F.col("_last"))).select(*spec.identity)
    if differing.isEmpty():
        return accepted, rejected
    conflicting = _checked(staged, spec).join(differing, list(spec.identity), "left_semi").distinct()
    return accepted, rejected.unionByName(conflicting.withColumn("reason", F.lit("conflicting_rows")))


def _prefixed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def scd2_merge(
    history: DataFrame,
    members: DataFrame,
    spec: DimensionSpec,
    day: dt.date,
    after: int | None = None,
    checkpoint: bool = True,
    close_missing: bool = True,
    untouched: DataFrame | None = None,
) -> DataFrame:
    """New history after comparing ``members`` (one row per identity) on ``day``.

    With ``close_missing=False`` the members are upserts rather than a full
    snapshot: open versions absent from ``members`` stay open. Identities in
    ``untouched`` (for example ones refused for conflicting rows) keep their
    open version as it is.

    ``history`` holds every version with ``ValidFrom``/``ValidTo`` keys; new
    versions are numbered after ``after`` (default: the largest key in
    ``history``). The classified diff is checkpointed so the version rows, the
    new rows and their key numbering all read one frozen result.
    """
    open_key = F.lit(OPEN_KEY)
    day_key = key_of(day)
    close_key = previous_day_key(day)
    cols = spec.columns
    is_open = F.col("ValidTo") == open_key

    open_versions = history.where(is_open)
    held = None
    if untouched is not None:
        ids = untouched.select(*spec.identity).distinct()
        held = open_versions.join(ids, list(spec.identity), "left_semi").select(*spec.history_columns)
        open_versions = open_versions.join(ids, list(spec.identity), "left_anti")
    current = _prefixed(open_versions, "o_", [*cols, "ValidFrom", "ValidTo"])
    snapshot = _prefixed(members.select(*spec.member_columns), "s_", spec.member_columns)
    on = [F.col(f"o_{c}") == F.col(f"s_{c}") for c in spec.identity]
    diff = current.join(snapshot, reduce(lambda a, b: a & b, on), "full_outer")
    has_old = F.col(f"o_{spec.surrogate}").isNotNull()
    has_new = F.col(f"s_{spec.identity[0]}").isNotNull()
    unchanged = has_old & has_new & spec.same("o_", "s_")
    closing = has_old & ~unchanged if close_missing else has_old & has_new & ~unchanged
    diff = diff.withColumn("_close", closing).withColumn("_open", has_new & ~unchanged)
    if checkpoint:
        diff = diff.checkpoint(eager=True)

    kept = diff.where(has_old).select(
        *[F.col(f"o_{c}").alias(c) for c in cols],
        F.col("o_ValidFrom").alias("ValidFrom"),
        F.when(F.col("_close"), F.lit(close_key)).otherwise(F.col("o_ValidTo")).alias("ValidTo"),
    )
    opened = diff.where(F.col("_open")).select(*[F.col(f"s_{c}").alias(c) for c in spec.member_columns])
    start = max_key(history, spec.surrogate) if after is None else after
    keyed = assign_surrogate_keys(
        opened, spec.surrogate, list(spec.member_columns), after=start
    ).select(*cols, F.lit(day_key).alias("ValidFrom"), open_key.alias("ValidTo"))
    closed = history.where(~is_open).select(*spec.history_columns)
    out = closed.unionByName(kept).unionByName(keyed)
    return out.unionByName(held) if held is not None else out


def scd2_merge_compat(
    history: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    day: dt.date,
) -> DataFrame:
    """Literal reproduction of the set-difference refresh.

    Differences from :func:`scd2_merge`: closing keys are ``day_key - 1``
    (``20240300`` on a month start); a change closes every version of the
    identity opened before the day, rewriting closed ones; staged copies of a
    new identity each get a version; versions opened the same day stay open.
    Identity is ``spec.compat_identity`` when set.
    """
    ident = list(spec.compat_identity or spec.identity)
    day_key = key_of(day)
    close_key = day_key - 1
    members = staged.select(*spec.member_columns)
    current = history.where(F.col("ValidTo") == F.lit(OPEN_KEY))

    has_identity = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ident])
    open_ids = current.select(*ident).distinct().withColumn("_known", F.lit(True))
    tagged = members.join(open_ids, ident, "left")
    is_new = F.col("_known").isNull() & has_identity
    new_rows = tagged.where(is_new).select(*spec.member_columns, F.lit(False).alias("_changed"))

    # Staged rows that equal no open version, each once: one grouping compares and merges them.
    rest = [c for c in spec.member_columns if c not in ident]
    compare = [(comparable(F.col(c)) if c in spec.text else F.col(c)).alias(f"_n_{c}") for c in rest]
    sides = tagged.where(~is_new).select(*ident, *compare, F.struct(*rest).alias("_staged"), F.lit(False).alias("_open"))
    sides = sides.unionByName(current.select(*ident, *compare, F.lit(True).alias("_open")), allowMissingColumns=True)
    changed = (
        sides.groupBy(*ident, *[f"_n_{c}" for c in rest])
        .agg(F.max("_open").alias("_open"), F.min("_staged").alias("_staged"))
        .where(~F.col("_open"))
        .select(*ident, "_staged.*", F.lit(True).alias("_changed"))
    )

    # Few rows, which the numbering and the closing below read several times.
    added = new_rows.unionByName(changed).checkpoint()
    inserted = assign_surrogate_keys(
        added, spec.surrogate, list(spec.member_columns), after=max_key(history, spec.surrogate)
    ).select(*spec.columns, F.lit(day_key).alias("ValidFrom"), F.lit(OPEN_KEY).alias("ValidTo"))

    changed_ids = added.where("_changed").select(*ident, "_changed").distinct()
    deleted_ids = history.select(*ident).subtract(members.select(*ident)).withColumn("_deleted", F.lit(True))
    old = history.select(*spec.history_columns).join(changed_ids, ident, "left").join(deleted_ids, ident, "left")
    valid_to = (
        F.when(F.col("_changed") & (F.col("ValidFrom") < day_key), F.lit(close_key))
        .when(F.col("_deleted") & (F.col("ValidTo") == F.lit(OPEN_KEY)), F.lit(close_key))
        .otherwise(F.col("ValidTo"))
    )
    expired = old.withColumn("ValidTo", valid_to).select(*spec.history_columns)
    return expired.unionByName(inserted)


def enable_history(dim: DataFrame, start_key: int) -> DataFrame:
    """Add ``ValidFrom = start_key`` and an open ``ValidTo``; no-op when present."""
    if "ValidFrom" in dim.columns and "ValidTo" in dim.columns:
        return dim
    return dim.withColumns({"ValidFrom": F.lit(start_key).cast("int"), "ValidTo": F.lit(OPEN_KEY).cast("int")})


def snapshot_diff(old: DataFrame, new: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Identities that are ``new``, ``deleted`` or ``changed`` between two snapshots.

    Each side holds one row per identity (identical copies merged). Unchanged
    identities give no row.
    """
    cols = spec.member_columns
    a = _prefixed(old.select(*cols).distinct(), "o_", cols)
    b = _prefixed(new.select(*cols).distinct(), "s_", cols)
    on = reduce(lambda x, y: x & y, [F.col(f"o_{c}") == F.col(f"s_{c}") for c in spec.identity])
    j = a.join(b, on, "full_outer")
    has_old = F.col(f"o_{spec.identity[0]}").isNotNull()
    has_new = F.col(f"s_{spec.identity[0]}").isNotNull()
    kind = (
        F.when(~has_old, F.lit("new"))
        .when(~has_new, F.lit("deleted"))
        .when(~spec.same("o_", "s_"), F.lit("changed"))
    )
    ids = [F.coalesce(F.col(f"o_{c}"), F.col(f"s_{c}")).alias(c) for c in spec.identity]
    return j.select(*ids, kind.alias("change_kind")).where(F.col("change_kind").isNotNull()).distinct()
