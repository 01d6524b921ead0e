"""Type-2 history: one member's history through sequences of snapshots."""

import datetime as dt

import pytest
from starload.functions.dates import OPEN_KEY
from starload.operators.scd2 import (
    DimensionSpec,
    enable_history,
    scd2_merge,
    scd2_merge_compat,
    snapshot_diff,
    split_snapshot,
)

SPEC = DimensionSpec(name="DimThing", surrogate="K", identity=("ID",), tracked=("Name",), text=("Name",))
CUSTOMER = DimensionSpec(
    name="DimCustomer",
    surrogate="C_ID",
    identity=("CustomerID", "Type"),
    tracked=("Name",),
    text=("Name",),
    required=("Type", "Name"),
    compat_identity=("CustomerID",),
)


def day(mmdd: int) -> dt.date:
    return dt.date(2021, mmdd // 100, mmdd % 100)


def start(spark, rows=(("A",),), spec=SPEC):
    """History opened on 2011-05-31, one version per row."""
    if spec is SPEC:
        data = [(i + 1, 7, name, 20110531, OPEN_KEY) for i, (name,) in enumerate(rows)]
        return spark.createDataFrame(data, "K bigint, ID bigint, Name string, ValidFrom int, ValidTo int")
    return spark.createDataFrame(
        [(i + 1, *r, 20110531, OPEN_KEY) for i, r in enumerate(rows)],
        "C_ID bigint, CustomerID bigint, Type string, Name string, ValidFrom int, ValidTo int",
    )


def snapshot(spark, names, spec=SPEC):
    if spec is SPEC:
        return spark.createDataFrame([(7, n) for n in names], "ID bigint, Name string")
    return spark.createDataFrame(list(names), "CustomerID bigint, Type string, Name string")


def refresh(history, staged, when, spec=SPEC, compat=False):
    if compat:
        return scd2_merge_compat(history, staged, spec, when).checkpoint()
    members, _ = split_snapshot(staged, spec)
    return scd2_merge(history, members, spec, when).checkpoint()


def versions(history, cols=("Name", "ValidFrom", "ValidTo")):
    return sorted(tuple(r) for r in history.select(*cols).collect())


def run(spark, steps, compat=False, initial=(("A",),)):
    h = start(spark, initial) if initial else start(spark, ()).limit(0)
    for when, names in steps:
        h = refresh(h, snapshot(spark, names), day(when), compat=compat)
    return versions(h)


OPEN = OPEN_KEY


@pytest.mark.parametrize(
    "steps, expected",
    [
        ([(1109, ["A"])], [("A", 20110531, OPEN)]),
        ([(1109, ["B"])], [("A", 20110531, 20211108), ("B", 20211109, OPEN)]),
        ([(1109, [])], [("A", 20110531, 20211108)]),
        ([(1109, []), (1115, ["A"])], [("A", 20110531, 20211108), ("A", 20211115, OPEN)]),
        ([(1201, ["B"])], [("A", 20110531, 20211130), ("B", 20211201, OPEN)]),
        (
            [(1109, ["B"]), (1115, ["C"])],
            [("A", 20110531, 20211108), ("B", 20211109, 20211114), ("C", 20211115, OPEN)],
        ),
        (
            [(1109, ["B"]), (1109, ["C"])],
            [("A", 20110531, 20211108), ("B", 20211109, 20211108), ("C", 20211109, OPEN)],
        ),
        ([(1109, ["B", "B"])], [("A", 20110531, 20211108), ("B", 20211109, OPEN)]),
        ([(1109, ["abc "])], [("A", 20110531, 20211108), ("abc ", 20211109, OPEN)]),
    ],
    ids=["unchanged", "changed", "deleted", "returns", "month-start", "changed-twice", "twice-a-day",
         "duplicate-change", "changed-then-case"],
)
def test_history_of_one_key(spark, steps, expected):
    assert run(spark, steps) == expected


def test_case_and_trailing_space_edits_make_no_version(spark):
    h = start(spark, (("Abc",),))
    h = refresh(h, snapshot(spark, ["abc "]), day(1109))
    assert versions(h) == [("Abc", 20110531, OPEN)]


def test_added_and_removed_in_a_day_and_duplicate_new(spark):
    assert run(spark, [(1109, ["A"]), (1109, [])], initial=()) == [("A", 20211109, 20211108)]
    assert run(spark, [(1109, ["A", "A"])], initial=()) == [("A", 20211109, OPEN)]


def test_person_and_store_are_separate_members(spark):
    h = start(spark, ((1, "IN", "P"), (1, "ST", "S")), CUSTOMER)
    staged = snapshot(spark, [(1, "IN", "Q"), (1, "ST", "S")], CUSTOMER)
    h = refresh(h, staged, day(1109), CUSTOMER)
    assert versions(h, ("Type", "Name", "ValidFrom", "ValidTo")) == [
        ("IN", "P", 20110531, 20211108),
        ("IN", "Q", 20211109, OPEN),
        ("ST", "S", 20110531, OPEN),
    ]


def test_rejected_and_conflicting_rows_are_quarantined(spark):
    staged = spark.createDataFrame(
        [(1, "IN", "P"), (1, "IN", "P"), (2, "ST", None), (3, "IN", "X"), (3, "IN", "Y")],
        "CustomerID bigint, Type string, Name string",
    )
    members, rejected = split_snapshot(staged, CUSTOMER)
    assert sorted(tuple(r) for r in members.collect()) == [(1, "IN", "P")]
    assert sorted((r["CustomerID"], r["reason"]) for r in rejected.collect()) == [
        (2, "missing_Name"),
        (3, "conflicting_rows"),
        (3, "conflicting_rows"),
    ]


def test_a_refused_member_keeps_its_open_version(spark):
    h = start(spark, ((3, "IN", "X"), (4, "IN", "Z")), CUSTOMER)
    staged = spark.createDataFrame(
        [(3, "IN", "X2"), (3, "IN", "Y"), (4, "IN", "Z")], "CustomerID bigint, Type string, Name string"
    )
    members, rejected = split_snapshot(staged, CUSTOMER)
    from starload.operators.scd2 import refused_identities

    out = scd2_merge(h, members, CUSTOMER, day(1109), untouched=refused_identities(rejected, CUSTOMER))
    assert versions(out, ("CustomerID", "Name", "ValidFrom", "ValidTo")) == [
        (3, "X", 20110531, OPEN),
        (4, "Z", 20110531, OPEN),
    ]


def test_surrogate_keys_never_move_and_continue(spark):
    h = start(spark, ())
    h = refresh(h.limit(0), snapshot(spark, ["A"]), day(1109))
    first = {(r["Name"], r["ValidFrom"]): r["K"] for r in h.collect()}
    h = refresh(h, snapshot(spark, ["B"]), day(1115))
    later = {(r["Name"], r["ValidFrom"]): r["K"] for r in h.collect()}
    assert later[("A", 20211109)] == first[("A", 20211109)]
    assert sorted(later.values()) == [1, 2]


@pytest.mark.parametrize(
    "steps, expected",
    [
        ([(1201, ["B"])], [("A", 20110531, 20211200), ("B", 20211201, OPEN)]),
        (
            [(1109, ["B"]), (1115, ["C"])],
            [("A", 20110531, 20211114), ("B", 20211109, 20211114), ("C", 20211115, OPEN)],
        ),
        (
            [(1109, ["B"]), (1109, ["C"])],
            [("A", 20110531, 20211108), ("B", 20211109, OPEN), ("C", 20211109, OPEN)],
        ),
        ([(1109, []), (1115, ["A"])], [("A", 20110531, 20211108), ("A", 20211115, OPEN)]),
    ],
    ids=["month-start", "changed-twice", "twice-a-day", "returns"],
)
def test_compat_reproduces_literal_results(spark, steps, expected):
    assert run(spark, steps, compat=True) == expected


def test_compat_keeps_duplicate_new_rows_and_pairs_person_with_store(spark):
    assert run(spark, [(1109, ["A", "A"])], compat=True, initial=()) == [
        ("A", 20211109, OPEN),
        ("A", 20211109, OPEN),
    ]
    h = start(spark, ((1, "IN", "P"), (1, "ST", "S")), CUSTOMER)
    staged = snapshot(spark, [(1, "IN", "Q"), (1, "ST", "S")], CUSTOMER)
    h = scd2_merge_compat(h, staged, CUSTOMER, day(1109))
    assert versions(h, ("Type", "Name", "ValidFrom", "ValidTo")) == [
        ("IN", "P", 20110531, 20211108),
        ("IN", "Q", 20211109, OPEN),
        ("ST", "S", 20110531, 20211108),
    ]


def test_enable_history_is_idempotent(spark):
    dim = spark.createDataFrame([(1, 7, "A")], "K bigint, ID bigint, Name string")
    once = enable_history(dim, 20210101)
    assert [tuple(r) for r in once.collect()] == [(1, 7, "A", 20210101, OPEN)]
    assert enable_history(once, 19990101) is once


def test_snapshot_diff_classifies_and_swaps(spark):
    old = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (3, "C")], "ID bigint, Name string")
    new = spark.createDataFrame([(2, "b "), (3, "D"), (4, "E")], "ID bigint, Name string")
    forward = sorted(tuple(r) for r in snapshot_diff(old, new, SPEC).collect())
    assert forward == [(1, "deleted"), (3, "changed"), (4, "new")]
    backward = sorted(tuple(r) for r in snapshot_diff(new, old, SPEC).collect())
    assert backward == [(1, "new"), (3, "changed"), (4, "deleted")]


def test_random_refreshes_keep_history_invariants(spark):
    """Over random snapshots: open rows equal the snapshot, one open row per
    member, intervals never overlap, and a repeated snapshot changes nothing."""
    import random

    rnd = random.Random(7)
    h = start(spark, ()).limit(0)
    when = dt.date(2021, 1, 10)
    for _ in range(4):
        members = {i: rnd.choice(["a", "b", "B ", None]) for i in range(30) if rnd.random() < 0.8}
        staged = spark.createDataFrame(list(members.items()), "ID bigint, Name string")
        h = scd2_merge(h, split_snapshot(staged, SPEC)[0], SPEC, when).checkpoint()
        rows = h.collect()
        open_rows = [r for r in rows if r["ValidTo"] == OPEN]
        assert sorted(r["ID"] for r in open_rows) == sorted(members)
        for r in open_rows:
            cur = members[r["ID"]]
            assert (r["Name"] or "").rstrip().lower() == (cur or "").rstrip().lower()
            assert (r["Name"] is None) == (cur is None)
        by_id = {}
        for r in rows:
            by_id.setdefault(r["ID"], []).append((r["ValidFrom"], r["ValidTo"]))
        for spans in by_id.values():
            spans = sorted(s for s in spans if s[0] <= s[1])
            assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        assert len({r["K"] for r in rows}) == len(rows)
        again = scd2_merge(h, split_snapshot(staged, SPEC)[0], SPEC, when)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
        when += dt.timedelta(days=rnd.choice([1, 30]))


def test_conflicting_rows_are_searched_for_only_if_there_are_any(spark):
    """An ordinary snapshot is split without a join, and its members are grouped in one shuffle."""
    staged = snapshot(spark, [(1, "IN", "P"), (1, "IN", "P"), (2, "ST", None)], CUSTOMER)
    members, rejected = split_snapshot(staged, CUSTOMER)
    assert [r["reason"] for r in rejected.collect()] == ["missing_Name"]
    assert "Join" not in rejected._jdf.queryExecution().optimizedPlan().toString()
    assert members._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_the_literal_refresh_compares_staged_rows_once(spark):
    """Rows to add are kept, so that numbering them and closing old versions does not compare all rows again."""
    history = start(spark, ((1, "IN", "P"), (2, "IN", "R")), CUSTOMER)
    out = scd2_merge_compat(history, snapshot(spark, [(1, "IN", "Q"), (3, "IN", "S"), (3, "IN", "S")], CUSTOMER), CUSTOMER, day(1109))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join LeftAnti") == 1
    assert versions(out, ("CustomerID", "Name", "ValidFrom", "ValidTo")) == [
        (1, "P", 20110531, 20211108),
        (1, "Q", 20211109, OPEN),
        (2, "R", 20110531, 20211108),
        (3, "S", 20211109, OPEN),
        (3, "S", 20211109, OPEN),
    ]
