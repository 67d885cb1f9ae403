"""Comparing built warehouse tables whatever their surrogate keys are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung import schemas as S
from lumbung.plans.dimensions import DIMENSION_KEYS


def without_numbers(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with natural keys in place of surrogate ones."""
    out = {}
    for name, table in tables.items():
        for child, column, parent, parent_column in S.WAREHOUSE_REFERENCES:
            if child == name and parent in DIMENSION_KEYS:
                natural = F.to_json(F.struct(*DIMENSION_KEYS[parent][1]))
                parents = tables[parent].select(F.col(parent_column).alias(column), natural.alias(f"{column}_natural"))
                table = table.join(parents, column, "left").drop(column)
        own = DIMENSION_KEYS[name][0] if name in DIMENSION_KEYS else "transaction_id"
        out[name] = table.drop(own)
    return out


def assert_same_warehouse(a: dict[str, DataFrame], b: dict[str, DataFrame]) -> None:
    a, b = without_numbers(a), without_numbers(b)
    for name in S.WAREHOUSE_TABLES:
        other = b[name].select(a[name].columns)
        assert a[name].exceptAll(other).count() == 0 and other.exceptAll(a[name]).count() == 0, name
