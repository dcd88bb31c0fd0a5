"""Geodesic buffers of whole layers, for every geometry kind.

Points are buffered by a column expression in the JVM.  Lines and polygons
go through an Arrow-batched UDF that builds geodesic corridors per edge and
unions them (with the polygon itself for polygons).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapweave.functions import geometry as G
from mapweave.operators.overlay import packed, unpacked

_RESULT_T = T.StructType([T.StructField("kind", T.StringType()), T.StructField("parts", G.PARTS_T)])


@F.pandas_udf(_RESULT_T)
def _buffer_udf(kind: pd.Series, parts: pd.Series, metres: pd.Series) -> pd.DataFrame:
    from mapweave.functions.geodesic import line_corridor, polygon_buffer
    kinds, out = [], []
    for k, ps, m in zip(kind, parts, metres):
        geoms = unpacked(ps)
        if k in ("LineString", "MultiLineString"):
            from mapweave.functions.planar import union_all
            poly = union_all([line_corridor(part[0], float(m)) for part in geoms if len(part[0]) >= 2])
        else:
            poly = polygon_buffer(geoms, float(m))
        kinds.append("MultiPolygon" if len(poly) > 1 else "Polygon")
        out.append([[[{"x": x, "y": y} for x, y in ring + ring[:1]] for ring in part] for part in poly])
    return pd.DataFrame({"kind": kinds, "parts": out})


def buffer_geometry(g: Column, metres: float) -> Column:
    """Geodesic buffer of a geometry column by ``metres`` (points in the JVM, others per batch)."""
    point = G.point_buffer(g["xmin"], g["ymin"], metres)
    other = G.let(_buffer_udf(g["kind"], packed(g), F.lit(float(metres))),
                  lambda r: G.make_geometry(r["kind"], r["parts"]))
    return F.when(g.isNull(), F.lit(None)).when(g["kind"] == "Point", point).otherwise(other)


def buffer(df: DataFrame, metres: float, geom: str = "geometry") -> DataFrame:
    """Replace each feature's geometry with its buffer in metres; attributes are kept."""
    return df.withColumn(geom, buffer_geometry(F.col(geom), metres))
