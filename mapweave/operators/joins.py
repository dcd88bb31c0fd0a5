"""General spatial join, aggregate and pivot operators over layers.

A layer is a DataFrame with a ``geometry`` struct column.  Points against
polygons use the point cell join; everything else uses the box cell join
and the exact predicate.  A private row id keys the base layer, so
duplicate or NULL attributes never merge or drop base rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.operators import overlay as O
from mapweave.operators import spatial
from mapweave.operators.ids import materialize

AGGREGATES = {"count": F.count, "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}
_BID = "__mw_bid"


def _is_points(df: DataFrame, geom: str) -> bool:
    kinds = {r[0] for r in df.where(F.col(geom).isNotNull()).select(F.col(geom)["kind"]).distinct().limit(3).collect()}
    return kinds == {"Point"}


def matches(base: DataFrame, other: DataFrame, predicate: str = "intersects", geom: str = "geometry") -> DataFrame:
    """(base row id, other columns) for every pair where predicate(base, other) holds."""
    b = base.select(F.col(_BID), F.col(geom).alias("__gb"))
    o = other.select(*[F.col(c).alias(f"__o_{c}") for c in other.columns])
    og = f"__o_{geom}"
    if predicate in ("intersects", "contains") and _is_points(other, geom) and not _is_points(base, geom):
        pts = o.withColumn("__px", F.col(og)["xmin"]).withColumn("__py", F.col(og)["ymin"])
        test = "covers" if predicate == "intersects" else "interior"
        pairs = spatial.point_polygon_join(pts, "__px", "__py", b, "__gb", test).drop("__px", "__py")
    else:
        pairs = O.predicate_join(b, "__gb", o, og, predicate)
    return pairs.select(_BID, *[F.col(f"__o_{c}").alias(c) for c in other.columns])


def with_row_id(df: DataFrame) -> DataFrame:
    """Attach a private, materialised row id (stable across the joins that use it)."""
    return materialize(df.withColumn(_BID, F.monotonically_increasing_id()))


def spatial_join(base: DataFrame, other: DataFrame, how: str = "inner", predicate: str = "intersects",
                 base_cols: list[str] | None = None, join_cols: list[str] | None = None,
                 geom: str = "geometry") -> DataFrame:
    """Pairs of base and other rows by a planar predicate, columns suffixed ``_b`` and ``_j``.

    ``how`` is inner, left (unmatched base rows kept with NULL other columns)
    or right, which keeps every base row but takes the other side's geometry.
    Unknown column names are skipped; if none is valid the call fails.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"unknown join type: {how}")
    bcols = [c for c in (base_cols if base_cols is not None else base.columns) if c in base.columns and c != geom]
    jcols = [c for c in (join_cols if join_cols is not None else other.columns) if c in other.columns and c != geom]
    if not bcols and not jcols:
        raise ValueError("none of the requested columns exists")
    b = with_row_id(base)
    m = matches(b, other.select(*jcols, geom), predicate, geom)
    kind = "inner" if how == "inner" else "left"
    out = b.join(m.withColumnRenamed(geom, "__og"), _BID, kind)
    geometry = F.col("__og") if how == "right" else F.col(geom)
    return out.select(*[F.col(c).alias(f"{c}_b") for c in bcols], *[F.col(f"`{c}`").alias(f"{c}_j") for c in jcols],
                      geometry.alias(geom))


def spatial_aggregate(base: DataFrame, other: DataFrame, predicate: str, aggregations: list[dict],
                      geom: str = "geometry") -> DataFrame:
    """Aggregates of matching other rows per base row; no match gives count 0 and NULL otherwise.

    ``aggregations`` holds {"function": count|sum|avg|min|max, "attribute", "alias"}.
    """
    exprs: list[Column] = []
    counts = []
    for a in aggregations:
        fn = a["function"].lower()
        if fn not in AGGREGATES:
            raise ValueError(f"unknown aggregate: {fn}")
        alias = a.get("alias") or fn
        attr = a.get("attribute")
        col = F.lit(1) if fn == "count" or attr is None else F.col(f"`{attr}`")
        exprs.append(AGGREGATES[fn](col).alias(alias))
        if fn == "count":
            counts.append(alias)
    attrs = sorted({a["attribute"] for a in aggregations if a.get("attribute")} & set(other.columns))
    b = with_row_id(base)
    m = matches(b, other.select(*attrs, geom), predicate, geom)
    agg = m.groupBy(_BID).agg(*exprs)
    out = b.join(agg, _BID, "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out.drop(_BID)


def spatial_pivot(base: DataFrame, other: DataFrame, predicate: str, split_by: str, aggregation: dict,
                  geom: str = "geometry") -> DataFrame:
    """One column per sorted non-NULL value of ``split_by`` over the whole other layer; empty cells 0."""
    labels = [r[0] for r in other.where(F.col(split_by).isNotNull()).select(split_by).distinct()
              .orderBy(split_by).collect()]
    fn = aggregation.get("function", "count").lower()
    attr = aggregation.get("attribute")
    b = with_row_id(base)
    keep = sorted({split_by} | ({attr} if attr else set()))
    m = matches(b, other.select(*keep, geom), predicate, geom)

    def cell(v):
        hit = F.col(split_by) == v
        if fn == "count":
            return F.count_if(hit)
        return AGGREGATES[fn](F.when(hit, F.col(f"`{attr}`")))

    agg = m.groupBy(_BID).agg(*[cell(v).alias(f"__p{i}") for i, v in enumerate(labels)])
    out = b.join(agg, _BID, "left")
    cols = [c for c in base.columns]
    out = out.select(*cols, *[F.coalesce(F.col(f"__p{i}"), F.lit(0)) for i in range(len(labels))])
    return out.toDF(*cols, *[str(v) for v in labels])


def point_layer(df: DataFrame, x: str = "longitude", y: str = "latitude") -> DataFrame:
    return df.withColumn("geometry", G.point(F.col(x), F.col(y)))
