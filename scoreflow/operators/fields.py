"""Typed rows from a declared field spec."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame, spec: dict[str, tuple[str, Column | str]]) -> DataFrame:
    """Select ``expr.cast(type).alias(name)`` for each ``name: (type, expr)`` of ``spec``.

    The spec fixes both the column order and the column types of the result.
    """
    cols = []
    for name, (dtype, expr) in spec.items():
        c = F.col(expr) if isinstance(expr, str) else expr
        cols.append(c.cast(dtype).alias(name))
    return df.select(*cols)
