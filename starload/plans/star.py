"""The sales star: dimension specifications and their staging functions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from starload.operators.scd2 import DimensionSpec
from starload.plans import staging
from starload.sources.extracts import Sources

TERRITORY = DimensionSpec(
    name="DimTerritory",
    surrogate="T_ID",
    identity=("TerritoryID",),
    tracked=("Name", "CountryCode", "Group"),
    text=("Name", "CountryCode", "Group"),
    max_length={"Name": 50, "CountryCode": 3, "Group": 50},
)

PRODUCT = DimensionSpec(
    name="DimProduct",
    surrogate="P_ID",
    identity=("ProductID",),
    tracked=("Name", "Model", "SaleCost", "ProductionCost"),
    text=("Name", "Model"),
    positive=("SaleCost", "ProductionCost"),
    max_length={"Name": 50, "Model": 50},
)

EMPLOYEE = DimensionSpec(
    name="DimEmployee",
    surrogate="E_ID",
    identity=("EmployeeID",),
    tracked=("Name", "Age", "YearsOfExperience", "Gender"),
    text=("Name", "Gender"),
    max_length={"Name": 25, "Gender": 1},
)

# A customer with both a person and a store account has two members, told
# apart by Type, so a change to one never closes the other.
CUSTOMER = DimensionSpec(
    name="DimCustomer",
    surrogate="C_ID",
    identity=("CustomerID", "Type"),
    tracked=("Name", "CountryCode", "TerritoryName"),
    text=("Name", "CountryCode", "TerritoryName"),
    required=("Type", "Name", "CountryCode", "TerritoryName"),
    max_length={"Type": 2, "Name": 50, "CountryCode": 3, "TerritoryName": 50},
    compat_identity=("CustomerID",),
)

DIMENSIONS: dict[str, DimensionSpec] = {
    s.name: s for s in (TERRITORY, PRODUCT, EMPLOYEE, CUSTOMER)
}

# Refresh order within a load day; facts load after all four.
REFRESH_ORDER = ("DimTerritory", "DimProduct", "DimEmployee", "DimCustomer")

STAGERS: dict[str, Callable[[Sources, dt.date], DataFrame]] = {
    "DimTerritory": staging.stage_territories,
    "DimProduct": staging.stage_products,
    "DimEmployee": staging.stage_employees,
    "DimCustomer": staging.stage_customers,
}
