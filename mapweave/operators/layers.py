"""Layer-level transforms: current-state merges, geometry columns, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapweave.functions import geometry as G


def latest_by_key(df: DataFrame, key: str | list[str], order: str | list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Rows equal in key and order must be copies.  Each column is its own
    ``max_by`` (a partial aggregate), so each map task collapses its repeats
    before the shuffle and Catalyst drops the aggregates, and the scanned
    columns, that a later projection does not use.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    ordering = F.struct(*[F.col(c) for c in orders]) if len(orders) > 1 else F.col(orders[0])
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(*[F.max_by(F.col(c), ordering).alias(c) for c in rest])
    return agg.select(*df.columns)


def with_wkt_geometry(df: DataFrame, wkt_col: str, out: str = "geometry") -> DataFrame:
    """Parse a WKT column into the geometry struct."""
    return df.withColumn(out, G.from_wkt(F.col(wkt_col)))


def with_point_geometry(df: DataFrame, x: str = "longitude", y: str = "latitude",
                        out: str = "geometry") -> DataFrame:
    return df.withColumn(out, G.point(F.col(x), F.col(y)))


def union_layers(layers: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a layer is NULL there."""
    if not layers:
        raise ValueError("union_layers needs at least one layer")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers)


def drop_private_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose names start with '$' or '_' (export and dissolve rule)."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not c.startswith(("$", "_"))])


def attr(df: DataFrame, name: str) -> Column:
    return F.col(f"`{name}`")
