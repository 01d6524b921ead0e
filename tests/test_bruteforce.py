"""Dimension histories and fact keys of the cycle against plain-Python models."""

import datetime as dt
import os

import pytest

from starload.functions.dates import OPEN_KEY, key_of
from starload.plans.loads import LoadSettings, run_cycle
from starload.plans.star import DIMENSIONS, STAGERS
from starload.plans.warehouse import Warehouse
from starload.session import shared_folder
from starload.sources.extracts import Sources


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cycle(spark, data_dir, request):
    src = Sources(spark, os.path.join(data_dir, request.param))
    wh = run_cycle(Warehouse(spark, f"{shared_folder(spark)}/test-bruteforce-{request.param}"), src)
    return src, wh


def norm(v):
    return v.rstrip(" ").lower() if isinstance(v, str) else v


def model_history(spec, snapshots, history_start):
    """Versions (identity, tracked as stored, ValidFrom, ValidTo) by the refresh rules."""
    versions = []
    open_at = {}
    for n, (day, rows) in enumerate(snapshots):
        seen = {}
        for r in map(dict, {tuple(sorted(x.items())) for x in rows}):
            ident = tuple(r[c] for c in spec.identity)
            if any(r[c] is None for c in spec.required) or any(
                r[c] is not None and r[c] <= 0 for c in spec.positive
            ):
                continue
            seen.setdefault(ident, set()).add(tuple(r[c] for c in spec.tracked))
        refused = {i for i, s in seen.items() if len(s) > 1}
        accepted = {i: next(iter(s)) for i, s in seen.items() if len(s) == 1}
        dk = key_of(day)
        close = key_of(day - dt.timedelta(days=1))
        if n == 0:
            for ident, tracked in accepted.items():
                open_at[ident] = len(versions)
                versions.append([ident, tracked, history_start, OPEN_KEY])
            continue
        for ident, idx in list(open_at.items()):
            if ident in refused:
                continue
            new = accepted.get(ident)
            same = new is not None and all(
                (norm(a) == norm(b)) if c in spec.text else (a == b)
                for c, a, b in zip(spec.tracked, versions[idx][1], new)
            )
            if not same:
                versions[idx][3] = close
                del open_at[ident]
        for ident, tracked in accepted.items():
            if ident not in open_at:
                open_at[ident] = len(versions)
                versions.append([ident, tracked, dk, OPEN_KEY])
    return sorted(((*v[0], *v[1], v[2], v[3]) for v in versions), key=repr)


@pytest.mark.parametrize("table", ["DimTerritory", "DimProduct", "DimEmployee", "DimCustomer"])
def test_history_matches_the_model(cycle, table):
    src, wh = cycle
    spec = DIMENSIONS[table]
    snapshots = [(d, [r.asDict() for r in STAGERS[table](src, d).collect()]) for d in src.extract_days()]
    expected = model_history(spec, snapshots, LoadSettings().history_start)
    cols = [*spec.identity, *spec.tracked, "ValidFrom", "ValidTo"]
    got = sorted((tuple(r) for r in wh.dimension(table).select(*cols).collect()), key=repr)
    assert got == expected
    keys = [r[0] for r in wh.dimension(table).select(spec.surrogate).collect()]
    assert len(keys) == len(set(keys)) and sorted(keys) == list(range(1, len(keys) + 1))


def test_first_load_keys_match_the_model(cycle):
    src, wh = cycle
    day = src.extract_days()[0]
    dk = key_of(day)
    dims = {t: [r.asDict() for r in wh.dimension(t, dk).collect()] for t in DIMENSIONS}
    customers = {}
    for r in dims["DimCustomer"]:
        best = customers.get(r["CustomerID"])
        rank = (r["Type"] == "ST", r["C_ID"])
        if best is None or rank > best[0]:
            customers[r["CustomerID"]] = (rank, r["C_ID"])
    simple = {
        "ProductID": {r["ProductID"]: r["P_ID"] for r in dims["DimProduct"]},
        "EmployeeID": {r["EmployeeID"]: r["E_ID"] for r in dims["DimEmployee"]},
        "TerritoryID": {r["TerritoryID"]: r["T_ID"] for r in dims["DimTerritory"]},
    }
    stage = wh.stage("FactSales", dk).collect()
    assert stage
    for line in stage:
        c = customers.get(line["CustomerID"])
        assert line["C_ID"] == (c[1] if c else None)
        assert line["P_ID"] == simple["ProductID"].get(line["ProductID"])
        assert line["T_ID"] == simple["TerritoryID"].get(line["TerritoryID"])
        if line["E_ID"] is not None:
            assert simple["EmployeeID"][line["EmployeeID"]] == line["E_ID"]
        od = line["OrderDate"]
        midnight = od == dt.datetime(od.year, od.month, od.day)
        assert line["D_ID"] == (key_of(od.date()) if midnight else None)
