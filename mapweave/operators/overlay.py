"""Overlay and polygon predicates as Spark jobs.

Candidate pairs come from the grid-cell box join; each pair (or each
group of pairs collected per base feature) is then clipped by the planar
helper in :mod:`mapweave.functions.planar`, one Arrow batch at a time.
Only geometry columns travel to Python; attributes stay in the JVM and are
joined back by key.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapweave.functions import geometry as G
from mapweave.functions import planar as P
from mapweave.operators.ids import materialize
from mapweave.operators.spatial import box_pairs, choose_cell, layer_stats

RESULT_T = T.StructType([T.StructField("kind", T.StringType()),
                         T.StructField("parts", G.PARTS_T)])


def packed(g: Column) -> Column:
    """A geometry's parts as JSON text, in which they travel to Python.

    Arrow's pandas conversion fails on nested lists of unequal lengths, such as a shell and its hole.
    """
    return F.to_json(g["parts"])


def unpacked(text: str | list | None) -> list:
    """The parts of a packed geometry, or of one that was read from a packed list."""
    found = json.loads(text) if isinstance(text, str) else text
    return [[[(float(v["x"]), float(v["y"])) for v in ring] for ring in part] for part in found or []]


def _from_parts(parts: list, kind: str | None = None) -> dict:
    closed = [[[{"x": x, "y": y} for x, y in ring + ring[:1]] for ring in part] for part in parts]
    if kind is None:
        kind = "MultiPolygon" if len(parts) > 1 else "Polygon"
    return {"kind": kind, "parts": closed}


def _lines(lines: list) -> dict:
    parts = [[[{"x": x, "y": y} for x, y in line]] for line in lines]
    return {"kind": "MultiLineString" if len(lines) > 1 else "LineString", "parts": parts}


def _points(points: list) -> dict:
    parts = [[[{"x": x, "y": y}]] for x, y in points]
    return {"kind": "MultiPoint" if len(points) > 1 else "Point", "parts": parts}


@F.pandas_udf(RESULT_T)
def cut_parts(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    kinds, parts = [], []
    for x, y in zip(a, b):
        pa, pb = unpacked(x), unpacked(y)
        res = P.overlay(pa, pb, "intersection")
        if res:
            d = _from_parts(res)
        else:
            kind, items = P.contact(pa, pb)
            d = _lines(items) if kind == "LineString" else _points(items) if kind == "Point" else \
                {"kind": "Polygon", "parts": []}
        kinds.append(d["kind"])
        parts.append(d["parts"])
    return pd.DataFrame({"kind": kinds, "parts": parts})


@F.pandas_udf(RESULT_T)
def _subtract_udf(base: pd.Series, others: pd.Series) -> pd.DataFrame:
    kinds, parts = [], []
    for x, ys in zip(base, others):
        res = P.subtract_all(unpacked(x), [unpacked(y) for y in (json.loads(ys) if ys else [])])
        d = _from_parts(res) if res else {"kind": "Polygon", "parts": []}
        kinds.append(d["kind"])
        parts.append(d["parts"])
    return pd.DataFrame({"kind": kinds, "parts": parts})


@F.pandas_udf(RESULT_T)
def united_parts(members: pd.Series) -> pd.DataFrame:
    kinds, parts = [], []
    for ms in members:
        res = P.union_all([unpacked(m) for m in (json.loads(ms) if ms else [])])
        d = _from_parts(res) if res else {"kind": "Polygon", "parts": []}
        kinds.append(d["kind"])
        parts.append(d["parts"])
    return pd.DataFrame({"kind": kinds, "parts": parts})


@F.pandas_udf(T.DoubleType())
def _intersection_area_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([P.area(P.overlay(unpacked(x), unpacked(y), "intersection")) for x, y in zip(a, b)])


RELATION_T = T.StructType([T.StructField("inter", T.DoubleType()), T.StructField("area_a", T.DoubleType()),
                           T.StructField("area_b", T.DoubleType()), T.StructField("inside", T.BooleanType()),
                           T.StructField("outside", T.BooleanType())])


@F.pandas_udf(RELATION_T)
def _relation_udf(a: pd.Series, a_kind: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Areas of A, B and A∩B; for a line A, whether it has pieces inside and outside B."""
    inter, aa, ab, ins, outs = [], [], [], [], []
    for x, k, y in zip(a, a_kind, b):
        pa, pb = unpacked(x), unpacked(y)
        nb = P.normalize(pb)
        if k in ("LineString", "MultiLineString"):
            lines = [[seg for seg in part[0]] for part in pa]
            inside = outside = False
            for line in lines:
                for i in range(len(line) - 1):
                    pieces = P._pieces([[[line[i], line[i + 1]]]], nb)
                    for p, q in pieces:
                        if P._key(p) == P._key(q):
                            continue
                        m = ((p[0] + q[0]) / 2, (p[1] + q[1]) / 2)
                        pos = P.position(m, nb)
                        inside |= pos == 1
                        outside |= pos == -1
            inter.append(0.0)
            aa.append(0.0)
            ab.append(P.area(nb))
            ins.append(inside)
            outs.append(outside)
            continue
        inter.append(P.area(P.overlay(pa, pb, "intersection")))
        aa.append(P.area(pa))
        ab.append(P.area(pb))
        ins.append(None)
        outs.append(None)
    return pd.DataFrame({"inter": inter, "area_a": aa, "area_b": ab, "inside": ins, "outside": outs})


@F.pandas_udf(T.BooleanType())
def lies_within(a: pd.Series, kind: pd.Series, b: pd.Series) -> pd.Series:
    """Whether line or polygon A lies in the closed polygon B and shares interior with it; false without shapes."""
    found = _relation_udf.func(a, kind, b)
    areal = (found["inter"] > 1e-15) & (found["area_a"] - found["inter"] <= 1e-9 * found["area_a"])
    return pd.Series([whole if inside is None else inside and not outside
                      for whole, inside, outside in zip(areal, found["inside"], found["outside"])], dtype=bool)


@F.pandas_udf(T.DoubleType())
def gap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Least planar distance between shapes that don't meet."""
    return pd.Series([P.gap(unpacked(x), unpacked(y)) if x and y else None for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(RESULT_T)
def grown_parts(shapes: pd.Series, kinds: pd.Series, radii: pd.Series) -> pd.DataFrame:
    """All points within a planar radius of each shape."""
    found = [_from_parts(P.buffer(unpacked(shape), radius, kind in ("Polygon", "MultiPolygon")))
             for shape, kind, radius in zip(shapes, kinds, radii)]
    return pd.DataFrame(found, columns=["kind", "parts"])


def geometry_of(result: Column) -> Column:
    """Geometry struct (with bounds) from a UDF result of kind and parts."""
    return G.let(result, lambda r: F.when(r.isNotNull(), G.make_geometry(r["kind"], r["parts"])))


def intersection(a: Column, b: Column) -> Column:
    return geometry_of(cut_parts(packed(a), packed(b)))


def subtract_many(base: Column, others: Column) -> Column:
    """``base`` minus every geometry in the array ``others``."""
    return geometry_of(_subtract_udf(packed(base), F.to_json(F.transform(others, lambda g: g["parts"]))))


def union_many(members: Column) -> Column:
    return geometry_of(united_parts(F.to_json(F.transform(members, lambda g: g["parts"]))))


def intersection_area(a: Column, b: Column) -> Column:
    return _intersection_area_udf(packed(a), packed(b))


def relation(a: Column, b: Column) -> Column:
    return _relation_udf(packed(a), a["kind"], packed(b))


CUT_EXTENTS = 4
"""Shapes this many times wider than the median one of their layer are cut before they are joined."""

GROWTH = 4
"""How much wider the cells are in each round of a union."""

SPLIT = 8
"""Parts that the shapes of one cell are first dealt into, for places where very many lie on each other."""


def cut_by_cell(shapes: DataFrame, geom: str = "geometry") -> DataFrame:
    """Cut large polygons at the borders of grid cells; each piece is a row with the other columns repeated.

    Smaller polygons, lines and points stay whole. The pieces of a polygon cover it without overlap.
    """
    stats = layer_stats(shapes, geom)
    cell = choose_cell(stats) * CUT_EXTENTS
    g = F.col(geom)
    large = (F.greatest(g["xmax"] - g["xmin"], g["ymax"] - g["ymin"]) > cell) & g["kind"].isin("Polygon", "MultiPolygon")
    if (stats["max"] or 0) <= cell:
        return shapes
    columns, rows = (F.sequence(F.floor(g[low] / cell), F.floor(g[high] / cell)) for low, high in (("xmin", "xmax"), ("ymin", "ymax")))
    cells = (shapes.where(large).withColumn("__cx", F.explode(columns)).withColumn("__cy", F.explode(rows))
             .repartition(F.xxhash64(g["xmin"], g["ymin"], "__cx", "__cy")))
    x, y = F.col("__cx") * cell, F.col("__cy") * cell
    # The pieces are stored, since the joins that follow read them more than once.
    pieces = materialize(cells.withColumn(geom, intersection(g, G.box(x, y, x + cell, y + cell)))).where(G.planar_area(g) > 0)
    return shapes.where(~F.coalesce(large, F.lit(False))).unionByName(pieces.select(shapes.columns))


def gathered_unions(shapes: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """``keys`` and ``members``: what is left of each group's shapes after neighbouring ones were united.

    The shapes of one small cell are united first, then what they gave in ever larger cells, so each task
    merges a few neighbours and edges between them are gone early, however many shapes a group has.
    """
    g = F.col(geom)
    rows = shapes.select(*keys, geom)
    stats = layer_stats(rows, geom)
    bounds = stats["bounds"]
    if bounds[0] is not None:
        cell = choose_cell(stats)
        rounds = max(0, math.ceil(math.log(max(bounds[2] - bounds[0], bounds[3] - bounds[1], cell) / cell, GROWTH)))
        for size, split in [(cell, SPLIT), *((cell * GROWTH**i, 1) for i in range(rounds))]:
            place = [F.floor((g["xmin"] - bounds[0]) / size).alias("__cx"), F.floor((g["ymin"] - bounds[1]) / size).alias("__cy"),
                     F.pmod(F.xxhash64(g["xmax"], g["ymax"], g["parts"]), F.lit(split)).alias("__part")]
            several = F.size("members") > 1
            # Shapes alone in their cell are not sent to Python.
            united = union_many(F.when(several, F.col("members")))
            rows = (rows.groupBy(*keys, *place).agg(F.collect_list(geom).alias("members"))
                    .select(*keys, F.when(several, united).otherwise(F.col("members")[0]).alias(geom)))
    return (rows.groupBy(*keys) if keys else rows.groupBy()).agg(F.collect_list(geom).alias("members"))


def _tol(x: Column) -> Column:
    return F.greatest(F.abs(x) * 1e-9, F.lit(1e-15))


PREDICATES = ("intersects", "contains", "within", "touches", "crosses", "overlaps")


def _box_within(a: Column, b: Column) -> Column:
    return (a["xmin"] >= b["xmin"]) & (a["xmax"] <= b["xmax"]) & (a["ymin"] >= b["ymin"]) & (a["ymax"] <= b["ymax"])


def _box_overlap_area(a: Column, b: Column) -> Column:
    w = F.least(a["xmax"], b["xmax"]) - F.greatest(a["xmin"], b["xmin"])
    h = F.least(a["ymax"], b["ymax"]) - F.greatest(a["ymin"], b["ymin"])
    return F.greatest(w, F.lit(0.0)) * F.greatest(h, F.lit(0.0))


def predicate_join(base: DataFrame, bgeom: str, other: DataFrame, ogeom: str, predicate: str) -> DataFrame:
    """Pairs of rows whose geometries satisfy ``predicate(base, other)``, planar in degrees.

    Candidate pairs come from the box cell join and the exact ``intersects``
    expression.  Pairs the boxes already decide (a zero-area box overlap
    means no shared interior; containment needs the boxes nested) skip the
    clipping UDF; only the rest are clipped, in Arrow batches.
    """
    if predicate not in PREDICATES:
        raise ValueError(f"unknown predicate: {predicate}")
    pairs = box_pairs(base, bgeom, other, ogeom)
    a, b = F.col(bgeom), F.col(ogeom)
    hit = pairs.where(G.intersects(a, b))
    if predicate == "intersects":
        return hit
    flat = _box_overlap_area(a, b) <= 0
    if predicate == "touches":
        decided, undecided = flat, ~flat
    elif predicate == "contains":
        decided, undecided = None, ~flat & _box_within(b, a)
    elif predicate == "within":
        decided, undecided = None, ~flat & _box_within(a, b)
    elif predicate == "overlaps":
        decided, undecided = None, ~flat
    else:
        decided, undecided = None, F.lit(True)
    hit = materialize(hit.withColumn("__undecided", F.coalesce(undecided, F.lit(True))))
    rel = hit.where(F.col("__undecided")).withColumn("__rel", relation(a, b))
    inter, aa, ab = F.col("__rel.inter"), F.col("__rel.area_a"), F.col("__rel.area_b")
    if predicate == "crosses":
        cond = F.col("__rel.inside") & F.col("__rel.outside")
    elif predicate == "touches":
        cond = inter <= _tol(F.greatest(aa, ab))
    elif predicate == "contains":
        cond = (inter > _tol(ab)) & ((ab - inter) <= _tol(ab))
    elif predicate == "within":
        cond = (inter > _tol(aa)) & ((aa - inter) <= _tol(aa))
    else:
        cond = (inter > _tol(F.greatest(aa, ab))) & ((aa - inter) > _tol(aa)) & ((ab - inter) > _tol(ab))
    clipped = rel.where(F.coalesce(cond, F.lit(False))).drop("__rel", "__undecided")
    if decided is None:
        return clipped
    by_box = hit.where(~F.col("__undecided") & decided).drop("__undecided")
    return by_box.unionByName(clipped)
