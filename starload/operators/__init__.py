"""Generic DataFrame operators for star-schema loads.

Calendar generation, surrogate keys, key lookups, type-2 merges and snapshot
diffs, schema conforming, integrity checks and frequent-item summaries. Each
takes and returns DataFrames; none writes anything.
"""

from starload.operators.calendar import CalendarSpec, calendar_dimension, calendar_key
from starload.operators.checks import (
    check_foreign_keys,
    check_max_length,
    check_not_null,
    check_positive,
    check_unique_key,
)
from starload.operators.conform import conform
from starload.operators.frequent import frequent_items
from starload.operators.keys import assign_surrogate_keys
from starload.operators.lookup import current_versions, key_lookup, one_row_per_key
from starload.operators.scd2 import (
    DimensionSpec,
    accepted_members,
    enable_history,
    scd2_merge,
    scd2_merge_compat,
    snapshot_diff,
    split_snapshot,
)

__all__ = [
    "CalendarSpec",
    "DimensionSpec",
    "accepted_members",
    "assign_surrogate_keys",
    "calendar_dimension",
    "calendar_key",
    "check_foreign_keys",
    "check_max_length",
    "check_not_null",
    "check_positive",
    "check_unique_key",
    "conform",
    "current_versions",
    "enable_history",
    "frequent_items",
    "key_lookup",
    "one_row_per_key",
    "scd2_merge",
    "scd2_merge_compat",
    "snapshot_diff",
    "split_snapshot",
]
