"""Boundary-layer jobs: selection, per-feature measures and place enrichment.

Per-feature measures are column expressions.  Everything that relates
places to regions goes through the grid-cell join of
:mod:`mapweave.operators.spatial`, then aggregates per region id and joins
the (small) aggregate back, so NULL attributes never drop a region.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapweave.functions import geometry as G
from mapweave.operators.overlay import packed, unpacked
from mapweave.plans.places import load_current_places, places_in_regions, regions
from mapweave.sources.tables import read_table

BOUNDARY_COLUMNS = ["region_id", "name", "level", "state_name", "district_name", "code", "boundary"]


def boundaries_of_level(boundaries: DataFrame, level: str) -> DataFrame:
    """Boundaries of one level; its name may be written in any case."""
    lvl = level.strip().lower()
    allowed = {"state", "district", "rto", "tehsil", "town", "village", "pincode"}
    if lvl not in allowed:
        raise ValueError(f"unknown boundary level: {level}")
    return boundaries.where(F.col("level") == lvl.upper())


def select_boundaries(boundaries: DataFrame, level: str, states: list[str] | None = None,
                      districts: list[str] | None = None) -> DataFrame:
    """Boundaries of one level filtered by parent names, as the boundary node requires.

    state takes no filter; district needs states; rto uses districts (with
    states) or else states; tehsil, town, village and pincode prefer
    districts to states.  A missing required filter is an error.
    """
    df = boundaries_of_level(boundaries, level)
    lvl = level.strip().lower()

    def norm(values):
        return [v.strip().lower() for v in values or [] if v is not None]

    st, ds = norm(states), norm(districts)
    state_ok = F.lower(F.trim("state_name")).isin(st)
    district_ok = F.lower(F.trim("district_name")).isin(ds)
    if lvl == "state":
        pass
    elif lvl == "district":
        if not st:
            raise ValueError("district boundaries need at least one state")
        df = df.where(state_ok)
    elif lvl == "rto":
        if ds:
            df = df.where(district_ok & state_ok)
        elif st:
            df = df.where(state_ok)
        else:
            raise ValueError("rto boundaries need districts or states")
    else:
        if ds:
            df = df.where(district_ok)
        elif st:
            df = df.where(state_ok)
        else:
            raise ValueError(f"{lvl} boundaries need districts or states")
    return df.select(*BOUNDARY_COLUMNS)


def boundary_selection(spark: SparkSession, base: str, level: str | None = None,
                       states: list[str] | None = None, districts: list[str] | None = None) -> DataFrame:
    """Boundaries of one level in the given states or districts; without any choice, the tehsils of all states.

    A level below the states needs the filters that it is selected by, else the job fails.
    """
    b = read_table(spark, base, "boundaries")
    if level is None and states is None and districts is None:
        return boundaries_of_level(b, "tehsil").where(F.col("state_name").isNotNull()).select(*BOUNDARY_COLUMNS)
    return select_boundaries(b, level or "tehsil", states, districts)


# ---------------------------------------------------------------------------
# Per-feature geometry

def boundary_area(spark: SparkSession, base: str) -> DataFrame:
    b = read_table(spark, base, "boundaries").withColumn("g", G.from_wkt(F.col("boundary")))
    return b.select("region_id", "level", G.geodesic_area(F.col("g")).alias("area"))


def feature_envelope(spark: SparkSession, base: str) -> DataFrame:
    b = read_table(spark, base, "boundaries").withColumn("g", G.from_wkt(F.col("boundary")))
    g = F.col("g")
    return b.select("region_id", "name", g["xmin"].alias("xmin"), g["ymin"].alias("ymin"),
                    g["xmax"].alias("xmax"), g["ymax"].alias("ymax"),
                    G.to_wkt(G.envelope(g)).alias("envelope"))


def boundary_centroid(spark: SparkSession, base: str) -> DataFrame:
    b = read_table(spark, base, "boundaries").withColumn("c", G.centroid(G.from_wkt(F.col("boundary"))))
    return b.select("region_id", F.col("c.xmin").alias("longitude"), F.col("c.ymin").alias("latitude"))


def geometry_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 of the canonical GeoJSON text of each boundary."""
    b = read_table(spark, base, "boundaries").withColumn("g", G.from_wkt(F.col("boundary")))
    return b.select("region_id", F.sha2(G.to_geojson(F.col("g")), 256).alias("fingerprint"))


@F.pandas_udf(T.BinaryType())
def wkb(kind: pd.Series, parts: pd.Series) -> pd.Series:
    """Little-endian WKB of polygonal and point geometries."""
    codes = {"Point": 1, "LineString": 2, "Polygon": 3, "MultiPoint": 4, "MultiLineString": 5,
             "MultiPolygon": 6}

    def ring_bytes(ring) -> bytes:
        xy = np.array(ring, dtype="<f8")
        return np.uint32(len(xy)).astype("<u4").tobytes() + xy.tobytes()

    def body(k: str, part) -> bytes:
        if k == "Point":
            return np.array(part[0][0], dtype="<f8").tobytes()
        if k == "LineString":
            return ring_bytes(part[0])
        return np.uint32(len(part)).astype("<u4").tobytes() + b"".join(ring_bytes(r) for r in part)

    def header(code: int) -> bytes:
        return b"\x01" + np.uint32(code).astype("<u4").tobytes()

    out = []
    for k, text in zip(kind, parts):
        if k is None or text is None:
            out.append(None)
            continue
        ps = unpacked(text)
        if k.startswith("Multi"):
            single = k[5:]
            blob = header(codes[k]) + np.uint32(len(ps)).astype("<u4").tobytes() + \
                b"".join(header(codes[single]) + body(single, p) for p in ps)
        else:
            blob = header(codes[k]) + body(k, ps[0] if len(ps) else [[]])
        out.append(blob)
    return pd.Series(out, dtype=object)


def to_wkb(g) -> F.Column:
    return F.when(g.isNotNull(), wkb(g["kind"], packed(g)))


def boundary_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Each boundary as GeoJSON, WKT and WKB."""
    b = read_table(spark, base, "boundaries").withColumn("g", G.from_wkt(F.col("boundary")))
    g = F.col("g")
    return b.select("region_id", G.to_geojson(g).alias("geojson"), G.to_wkt(g).alias("wkt"),
                    to_wkb(g).alias("wkb"))


def planar_measures(spark: SparkSession, base: str) -> DataFrame:
    """Planar area of boundaries, length of road edges, origin-destination distance of trips."""
    b = read_table(spark, base, "boundaries").select(
        F.lit("region").alias("kind"), F.col("region_id").cast("bigint").alias("id"),
        G.planar_area(G.from_wkt(F.col("boundary"))).alias("measure"))
    r = read_table(spark, base, "roads").select(
        F.lit("edge").alias("kind"), F.col("edge_id").alias("id"),
        G.planar_length(G.from_wkt(F.col("geometry"))).alias("measure"))
    t = read_table(spark, base, "trips").select(
        F.lit("trip").alias("kind"), F.col("trip_id").alias("id"),
        F.hypot(F.col("destination_longitude") - F.col("origin_longitude"),
                F.col("destination_latitude") - F.col("origin_latitude")).alias("measure"))
    return b.unionByName(r).unionByName(t)


WEB_MERCATOR_R = 6378137.0


def reproject_places(spark: SparkSession, base: str, grid: float = 0.01) -> DataFrame:
    """Places in Web Mercator metres, and their coordinates snapped to a degree grid."""
    p = load_current_places(spark, base)
    lon, lat = F.col("longitude"), F.col("latitude")
    x = F.lit(WEB_MERCATOR_R) * F.radians(lon)
    y = F.lit(WEB_MERCATOR_R) * F.log(F.tan(F.lit(np.pi / 4) + F.radians(lat) / 2))

    def snap(v):
        return F.bround(v / grid, 0) * grid

    return p.select("place_id", x.alias("x"), y.alias("y"), snap(lon).alias("snap_lon"),
                    snap(lat).alias("snap_lat"))


def trip_geometries(spark: SparkSession, base: str) -> DataFrame:
    """Origin-destination lines of trips, their GeoJSON, triangle area and text round trips."""
    t = read_table(spark, base, "trips")
    ox, oy = F.col("origin_longitude"), F.col("origin_latitude")
    dx, dy = F.col("destination_longitude"), F.col("destination_latitude")
    ok = ox.isNotNull() & oy.isNotNull() & dx.isNotNull() & dy.isNotNull()

    def v(x, y):
        return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))

    line = G.make_geometry(F.lit("LineString"), F.array(F.array(F.array(v(ox, oy), v(dx, dy)))))
    tri = G.make_geometry(F.lit("Polygon"), F.array(F.array(F.array(v(ox, oy), v(dx, dy), v(dx, oy),
                                                                    v(ox, oy)))))
    t = t.withColumn("line", F.when(ok, line)).withColumn("tri", F.when(ok, tri))
    t = t.withColumn("gj", G.to_geojson(F.col("line")))
    back = G.from_wkt(G.to_wkt(F.col("line")))
    same = F.col("line")["parts"] == back["parts"]
    gj_parts = F.from_json(F.col("gj"), "struct<type:string,coordinates:array<array<double>>>")
    same_gj = F.transform(gj_parts["coordinates"], lambda c: F.struct(c[0].alias("x"), c[1].alias("y"))) == \
        F.col("line")["parts"][0][0]
    return t.select("trip_id", F.col("gj").alias("line_geojson"),
                    G.planar_area(F.col("tri")).alias("triangle_area"),
                    F.when(ok, same & same_gj).alias("round_trip"))


# ---------------------------------------------------------------------------
# Places related to regions

LEVEL_FIELDS = [("PINCODE", "code", "postal_code"), ("STATE", "name", "state"),
                ("TOWN", "name", "city"), ("DISTRICT", "name", "district"),
                ("TEHSIL", "name", "tehsil"), ("VILLAGE", "name", "locality")]


def reverse_geocode(places: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Postal code, state, city, district, tehsil and locality of each place (one cell join)."""
    rg = regions(boundaries, [lvl for lvl, _, _ in LEVEL_FIELDS]).select(
        "region_id", "level", "name", "code", "geometry")
    pairs = places_in_regions(places.select("place_id", "longitude", "latitude"), rg,
                              ["place_id"], ["region_id", "level", "name", "code"])
    aggs = []
    for lvl, field, out in LEVEL_FIELDS:
        pick = F.when(F.col("level") == lvl, F.struct(F.col("region_id"), F.col(field).alias("v")))
        aggs.append(F.min(pick)["v"].alias(out))
    found = pairs.groupBy("place_id").agg(*aggs)
    return places.select("place_id").join(found, "place_id", "left").select(
        "place_id", *[out for _, _, out in LEVEL_FIELDS])


def reverse_geocode_places(spark: SparkSession, base: str) -> DataFrame:
    return reverse_geocode(load_current_places(spark, base), read_table(spark, base, "boundaries"))


def aggregate_places_per_region(spark: SparkSession, base: str) -> DataFrame:
    """count, review sum, avg, min and max rating of current places per postal-code region."""
    b = read_table(spark, base, "boundaries")
    base_rows = regions(b, "PINCODE", keep_null=True)
    pairs = places_in_regions(load_current_places(spark, base), base_rows.where(F.col("geometry").isNotNull()),
                              ["place_id", "rating", "user_rating_count"], ["region_id"])
    agg = pairs.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("count"), F.sum("user_rating_count").alias("reviews"),
        F.avg("rating").alias("avg"), F.min("rating").alias("min"), F.max("rating").alias("max"))
    out = base_rows.select("region_id", "code").join(agg, "region_id", "left")
    return out.select("region_id", "code", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.col("reviews").cast("long"), "avg", "min", "max")


def pivot_places_per_region(spark: SparkSession, base: str, split_by: str = "category") -> DataFrame:
    """Place counts per district, one column per sorted category of the whole layer.

    Categories may differ only in case. Spark writes such columns only if the session tells names
    apart by case, so this turns that on.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")
    b = read_table(spark, base, "boundaries")
    places = load_current_places(spark, base)
    # Pivot labels are the only values brought to the driver.
    labels = [r[0] for r in places.where(F.col(split_by).isNotNull()).select(split_by).distinct()
              .orderBy(split_by).collect()]
    districts = regions(b, "DISTRICT", keep_null=True)
    pairs = places_in_regions(places.where(F.col(split_by).isNotNull()),
                              districts.where(F.col("geometry").isNotNull()),
                              ["place_id", split_by], ["region_id"])
    # One conditional count per label, named by position: labels may differ only in
    # case, which Spark's case-insensitive name resolution would confuse.
    counts = pairs.groupBy("region_id").agg(
        *[F.count_if(F.col(split_by) == v).alias(f"__c{i}") for i, v in enumerate(labels)])
    out = districts.select("region_id", "name").join(counts, "region_id", "left")
    out = out.select("region_id", "name",
                     *[F.coalesce(F.col(f"__c{i}"), F.lit(0)).cast("long") for i in range(len(labels))])
    return out.toDF("region_id", "name", *labels)


def count_poi(spark: SparkSession, base: str, categories: list[str] | None = None,
              subcategories: list[str] | None = None) -> DataFrame:
    """Counts of current places per tehsil for each requested category ('a:b' reads as 'a')."""
    requested = categories if categories is not None else ["food", "health", "retail:pharmacy"]
    cats: list[str] = []
    for c in requested:
        head = c.split(":", 1)[0]
        if head not in cats:
            cats.append(head)
    if not cats:
        raise ValueError("count_poi needs at least one category")
    places = load_current_places(spark, base).where(F.col("category").isin(cats))
    if subcategories:
        places = places.where(F.col("subcategory").isin(subcategories))
    tehsils = regions(read_table(spark, base, "boundaries"), "TEHSIL", keep_null=True)
    pairs = places_in_regions(places, tehsils.where(F.col("geometry").isNotNull()),
                              ["place_id", "category"], ["region_id"])
    counts = pairs.groupBy("region_id").agg(
        *[F.count_if(F.col("category") == c).alias(c) for c in cats])
    out = tehsils.select("region_id").join(counts, "region_id", "left")
    return out.select("region_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c)
                                     for c in cats])


def place_insights(spark: SparkSession, base: str,
                   place_types: list[str] | None = None, primary_only: bool = True,
                   min_rating: float | None = 4.0, max_rating: float | None = 4.8,
                   min_reviews: int | None = 5, price_levels: list[str] | None = None,
                   statuses: list[str] | None = None, with_ratings: bool = True) -> DataFrame:
    """Filtered place statistics per district (count, mean rating, total reviews)."""
    types = place_types or ["restaurant", "cafe", "bakery", "supermarket", "pharmacy"]
    prices = price_levels or ["PRICE_LEVEL_INEXPENSIVE", "PRICE_LEVEL_MODERATE"]
    states = statuses or ["OPERATIONAL"]
    p = load_current_places(spark, base)
    cond = F.col("primary_type").isin(types) if primary_only else \
        F.arrays_overlap(F.col("types"), F.array(*[F.lit(t) for t in types]))
    if min_rating is not None:
        cond = cond & (F.col("rating") >= min_rating)
    if max_rating is not None:
        cond = cond & (F.col("rating") < max_rating)
    if min_reviews is not None:
        cond = cond & (F.col("user_rating_count") >= min_reviews)
    cond = cond & F.col("price_level").isin(prices) & F.col("business_status").isin(states)
    p = p.where(F.coalesce(cond, F.lit(False)))
    districts = regions(read_table(spark, base, "boundaries"), "DISTRICT", keep_null=True)
    pairs = places_in_regions(p, districts.where(F.col("geometry").isNotNull()),
                              ["place_id", "rating", "user_rating_count"], ["region_id"])
    agg = pairs.groupBy("region_id").agg(F.count(F.lit(1)).alias("place_count"),
                                         F.avg("rating").alias("avg_rating"),
                                         F.sum("user_rating_count").alias("total_reviews"))
    out = districts.select("region_id").join(agg, "region_id", "left")
    cols = [F.coalesce("place_count", F.lit(0)).cast("long").alias("place_count")]
    if with_ratings:
        cols += [F.col("avg_rating"),
                 F.coalesce("total_reviews", F.lit(0)).cast("long").alias("total_reviews")]
    return out.select("region_id", *cols)


def spatial_join_intersects(spark: SparkSession, base: str) -> DataFrame:
    """Current places paired with every postal-code region they intersect."""
    places = load_current_places(spark, base)
    pins = regions(read_table(spark, base, "boundaries"), "PINCODE")
    pairs = places_in_regions(places, pins, ["place_id", "category", "longitude", "latitude"],
                              ["region_id", "code"])
    return pairs.select(F.col("place_id").alias("place_id_b"), F.col("category").alias("category_b"),
                        F.col("region_id").alias("region_id_j"), F.col("code").alias("code_j"),
                        G.to_wkt(G.point(F.col("longitude"), F.col("latitude"))).alias("geometry"))


def spatial_join_left(spark: SparkSession, base: str) -> DataFrame:
    """Villages with the places they intersect, keeping villages without any place."""
    villages = regions(read_table(spark, base, "boundaries"), "VILLAGE", keep_null=True)
    pairs = places_in_regions(load_current_places(spark, base), villages.where(F.col("geometry").isNotNull()),
                              ["place_id"], ["region_id"])
    matched = pairs.select(F.col("region_id"), F.col("place_id").alias("place_id_j"))
    out = villages.select("region_id", "name", "geometry").join(matched, "region_id", "left")
    return out.select(F.col("region_id").alias("region_id_b"), F.col("name").alias("name_b"),
                      "place_id_j", G.to_wkt(F.col("geometry")).alias("geometry"))


def spatial_join_right(spark: SparkSession, base: str) -> DataFrame:
    """Every town, with the matched place's point geometry (NULL when unmatched)."""
    towns = regions(read_table(spark, base, "boundaries"), "TOWN", keep_null=True)
    pairs = places_in_regions(load_current_places(spark, base), towns.where(F.col("geometry").isNotNull()),
                              ["place_id", "longitude", "latitude"], ["region_id"])
    matched = pairs.select("region_id", F.col("place_id").alias("place_id_j"),
                           F.col("longitude").alias("geometry_x"), F.col("latitude").alias("geometry_y"))
    out = towns.select("region_id").join(matched, "region_id", "left")
    return out.select(F.col("region_id").alias("region_id_b"), "place_id_j", "geometry_x", "geometry_y",
                      G.to_wkt(G.point(F.col("geometry_x"), F.col("geometry_y"))).alias("geometry"))


def state_place_relations(spark: SparkSession, base: str) -> DataFrame:
    """Per state: places intersecting it (edges count) and strictly within it."""
    states = regions(read_table(spark, base, "boundaries"), "STATE", keep_null=True)
    pairs = places_in_regions(load_current_places(spark, base), states.where(F.col("geometry").isNotNull()),
                              ["place_id", "longitude", "latitude"], ["region_id", "geometry"])
    inside = G.interior_contains_point(F.col("geometry"), F.col("longitude"), F.col("latitude"))
    agg = pairs.groupBy("region_id").agg(F.count(F.lit(1)).alias("n_intersects"),
                                         F.count_if(inside).alias("n_within"))
    out = states.select("region_id").join(agg, "region_id", "left")
    return out.select("region_id", F.coalesce("n_intersects", F.lit(0)).cast("long").alias("n_intersects"),
                      F.coalesce("n_within", F.lit(0)).cast("long").alias("n_within"))


# ---------------------------------------------------------------------------
# Proximity

def nearest_hospital(spark: SparkSession, base: str, subcategory: str = "hospital") -> DataFrame:
    """Nearest current place of a subcategory to every town centroid, in km."""
    from mapweave.operators.nearest import nearest
    towns = regions(read_table(spark, base, "boundaries"), "TOWN").select(
        "region_id", G.centroid(F.col("geometry")).alias("c"))
    towns = towns.select("region_id", F.col("c.xmin").alias("x"), F.col("c.ymin").alias("y"))
    targets = load_current_places(spark, base).where(F.col("subcategory") == subcategory).select(
        "place_id", "name", "longitude", "latitude")
    res = nearest(towns, "x", "y", "region_id", targets, "longitude", "latitude", "place_id")
    return res.select("region_id", F.col("t_place_id").alias("place_id"), F.col("t_name").alias("name"),
                      (F.col("distance_m") / 1000.0).alias("nearest_km_distance"))


def nearest_other_place(spark: SparkSession, base: str) -> DataFrame:
    """Nearest other current place of the same layer, in metres."""
    from mapweave.operators.nearest import nearest
    places = load_current_places(spark, base).select("place_id", "category", "longitude", "latitude")
    res = nearest(places, "longitude", "latitude", "place_id", places, "longitude", "latitude", "place_id",
                  exclude_same_key=True)
    return res.select("place_id", F.col("t_place_id").alias("place_id_1"),
                      F.col("t_category").alias("category_1"), F.col("distance_m").alias("nearest_m_distance"))


# ---------------------------------------------------------------------------
# Stored geocoder responses

GEOCODER_RESPONSE_T = T.StructType([T.StructField("results", T.ArrayType(T.StructType([
    T.StructField("address_components", T.ArrayType(T.StructType([
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("short_name", T.StringType()),
        T.StructField("long_name", T.StringType())])))])))])


def address_components(df: DataFrame, response_col: str = "response") -> DataFrame:
    """Flatten stored geocoder responses into postal code, state, city, district and tehsil.

    Each component counts for the first field its types match (postal code;
    locality, administrative levels 2, 1 and 3 when also political), and the
    last matching component over all results wins.  Other columns are kept.
    Text that is not valid JSON to its end gives no fields.
    """
    valid = F.try_parse_json(F.col(response_col)).isNotNull()
    parsed = F.when(valid, F.from_json(F.col(response_col), GEOCODER_RESPONSE_T))
    comps = F.flatten(F.transform(F.coalesce(parsed["results"], F.array()),
                                  lambda r: F.coalesce(r["address_components"], F.array())))

    def category(c):
        t = F.coalesce(c["types"], F.array().cast("array<string>"))
        political = F.array_contains(t, "political")
        return (F.when(F.array_contains(t, "postal_code"), F.lit("postal_code"))
                .when(F.array_contains(t, "locality") & political, F.lit("city"))
                .when(F.array_contains(t, "administrative_area_level_2") & political, F.lit("district"))
                .when(F.array_contains(t, "administrative_area_level_1") & political, F.lit("state"))
                .when(F.array_contains(t, "administrative_area_level_3") & political, F.lit("tehsil")))

    def last_of(field: str, name: str):
        return F.try_element_at(F.filter(comps, lambda c: category(c) == field), F.lit(-1))[name]

    return df.select("*", last_of("postal_code", "short_name").alias("postal_code"),
                     last_of("state", "long_name").alias("state"), last_of("city", "long_name").alias("city"),
                     last_of("district", "long_name").alias("district"),
                     last_of("tehsil", "long_name").alias("tehsil")).drop(response_col)


def geocoded_addresses(spark: SparkSession, base: str) -> DataFrame:
    """The address fields of every stored geocoder response; copies of a response count once."""
    stored = read_table(spark, base, "geocodes").select("geocode_id", "place_id", "response")
    return address_components(stored.dropDuplicates(["geocode_id"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names), used as tests.

def _pairs_sql(region_alias: str, extra: str = "") -> str:
    from mapweave.plans import spatial_sql as S
    return (f"{region_alias}.parts IS NOT NULL AND " + S.in_box(region_alias, "cp.longitude", "cp.latitude")
            + " AND " + S.covers(f"{region_alias}.parts", "cp.longitude", "cp.latitude") + extra)


def _reference_sql() -> dict:
    from mapweave.plans import spatial_sql as S
    levels = "'PINCODE', 'STATE', 'TOWN', 'DISTRICT', 'TEHSIL', 'VILLAGE'"
    out = {}
    out["reverse_geocode"] = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("r", f"level IN ({levels})") + f""",
  pairs AS (SELECT cp.place_id, r.level, r.region_id, r.name, r.code FROM r JOIN cp ON {_pairs_sql('r')})
SELECT cp.place_id,
       first(p.code ORDER BY p.region_id) FILTER (WHERE p.level = 'PINCODE') AS postal_code,
       first(p.name ORDER BY p.region_id) FILTER (WHERE p.level = 'STATE') AS state,
       first(p.name ORDER BY p.region_id) FILTER (WHERE p.level = 'TOWN') AS city,
       first(p.name ORDER BY p.region_id) FILTER (WHERE p.level = 'DISTRICT') AS district,
       first(p.name ORDER BY p.region_id) FILTER (WHERE p.level = 'TEHSIL') AS tehsil,
       first(p.name ORDER BY p.region_id) FILTER (WHERE p.level = 'VILLAGE') AS locality
FROM cp LEFT JOIN pairs p ON p.place_id = cp.place_id GROUP BY cp.place_id""")
    out["pincode_aggregates"] = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("r", "level = 'PINCODE'") + f""",
  pairs AS (SELECT r.region_id, cp.place_id, cp.rating, cp.user_rating_count FROM r JOIN cp ON {_pairs_sql('r')})
SELECT r.region_id, r.code, count(p.place_id) AS count, sum(p.user_rating_count) AS reviews, avg(p.rating) AS avg,
       min(p.rating) AS min, max(p.rating) AS max
FROM r LEFT JOIN pairs p ON p.region_id = r.region_id GROUP BY r.region_id, r.code""")
    out["tehsil_poi_counts"] = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("r", "level = 'TEHSIL'") + f""",
  pairs AS (SELECT r.region_id, cp.category FROM r JOIN cp ON {_pairs_sql('r')}
            WHERE cp.category IN ('food', 'health', 'retail'))
SELECT r.region_id, count(*) FILTER (WHERE p.category = 'food') AS food,
       count(*) FILTER (WHERE p.category = 'health') AS health, count(*) FILTER (WHERE p.category = 'retail') AS retail
FROM r LEFT JOIN pairs p ON p.region_id = r.region_id GROUP BY r.region_id""")
    out["district_insights"] = ("WITH " + S.CURRENT_PLACES + """, ok AS (SELECT * FROM cp
     WHERE primary_type IN ('restaurant', 'cafe', 'bakery', 'supermarket', 'pharmacy') AND rating >= 4.0
       AND rating < 4.8 AND user_rating_count >= 5
       AND price_level IN ('PRICE_LEVEL_INEXPENSIVE', 'PRICE_LEVEL_MODERATE') AND business_status = 'OPERATIONAL'), """
        + S.regions_cte("r", "level = 'DISTRICT'") + f""",
  pairs AS (SELECT r.region_id, cp.rating, cp.user_rating_count FROM r JOIN ok AS cp ON {_pairs_sql('r')})
SELECT r.region_id, count(p.region_id) AS place_count, avg(p.rating) AS avg_rating,
       coalesce(sum(p.user_rating_count), 0) AS total_reviews
FROM r LEFT JOIN pairs p ON p.region_id = r.region_id GROUP BY r.region_id""")
    inside = S.interior("r.parts", "cp.longitude", "cp.latitude")
    out["state_relations"] = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("r", "level = 'STATE'") + f""",
  pairs AS (SELECT r.region_id, {inside} AS inside FROM r JOIN cp ON {_pairs_sql('r')})
SELECT r.region_id, count(p.region_id) AS n_intersects, count(*) FILTER (WHERE p.inside) AS n_within
FROM r LEFT JOIN pairs p ON p.region_id = r.region_id GROUP BY r.region_id""")
    out["pincode_pairs"] = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("r", "level = 'PINCODE' AND boundary IS NOT NULL") + f"""
SELECT cp.place_id AS place_id_b, cp.category AS category_b, r.region_id AS region_id_j, r.code AS code_j,
       'POINT(' || CAST(cp.longitude AS VARCHAR) || ' ' || CAST(cp.latitude AS VARCHAR) || ')' AS geometry
FROM r JOIN cp ON {_pairs_sql('r')}""")
    return out


_REFERENCE = _reference_sql()
# Region enrichment of current places: containing region of each level, smallest id first.
REVERSE_GEOCODE_DUCKDB_SQL = _REFERENCE["reverse_geocode"]
# Place statistics per postal-code region.
PINCODE_PLACE_AGGREGATES_DUCKDB_SQL = _REFERENCE["pincode_aggregates"]
# Requested category counts per tehsil.
TEHSIL_POI_COUNTS_DUCKDB_SQL = _REFERENCE["tehsil_poi_counts"]
# Filtered place statistics per district.
DISTRICT_PLACE_INSIGHTS_DUCKDB_SQL = _REFERENCE["district_insights"]
# Places intersecting and strictly within each state.
STATE_PLACE_RELATIONS_DUCKDB_SQL = _REFERENCE["state_relations"]
# Place and postal-code region pairs.
PLACE_PINCODE_PAIRS_DUCKDB_SQL = _REFERENCE["pincode_pairs"]


def _nearest_sql() -> tuple[str, str]:
    from mapweave.plans import spatial_sql as S
    d = S.haversine("a.longitude", "a.latitude", "b.longitude", "b.latitude")
    other = ("WITH " + S.CURRENT_PLACES + f""",
  pairs AS (SELECT a.place_id, b.place_id AS pid, b.category, {d} AS dist FROM cp a JOIN cp b ON a.place_id <> b.place_id)
SELECT cp.place_id, first(p.pid ORDER BY p.dist, p.pid) AS place_id_1,
       first(p.category ORDER BY p.dist, p.pid) AS category_1, min(p.dist) AS nearest_m_distance
FROM cp LEFT JOIN pairs p ON p.place_id = cp.place_id GROUP BY cp.place_id""")
    cx, cy = S.centroid_xy("t.parts")
    dh = S.haversine("t.cx", "t.cy", "h.longitude", "h.latitude")
    hospital = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("r", "level = 'TOWN' AND boundary IS NOT NULL")
                + f""", t AS (SELECT region_id, {cx.replace('t.parts', 'parts')} AS cx, {cy.replace('t.parts', 'parts')} AS cy FROM r),
  h AS (SELECT place_id, name, longitude, latitude FROM cp WHERE subcategory = 'hospital'),
  pairs AS (SELECT t.region_id, h.place_id, h.name, {dh} AS dist FROM t CROSS JOIN h)
SELECT t.region_id, first(p.place_id ORDER BY p.dist, p.place_id) AS place_id,
       first(p.name ORDER BY p.dist, p.place_id) AS name, min(p.dist) / 1000.0 AS nearest_km_distance
FROM t LEFT JOIN pairs p ON p.region_id = t.region_id GROUP BY t.region_id""")
    return other, hospital


# Nearest other current place of every place, by brute force over all pairs.
NEAREST_OTHER_PLACE_DUCKDB_SQL, NEAREST_HOSPITAL_DUCKDB_SQL = _nearest_sql()


def _boundary_measure_sql() -> dict:
    from mapweave.plans import spatial_sql as S
    parts = "CASE WHEN boundary IS NULL THEN NULL ELSE " + S.WKT_PARTS.replace("{w}", "boundary") + " END"
    cx, cy = S.centroid_xy("parts")
    verts = "flatten(flatten(parts))"
    out = {}
    out["centroid"] = f"""WITH b AS (SELECT region_id, {parts} AS parts FROM boundaries)
SELECT region_id, {cx} AS longitude, {cy} AS latitude FROM b"""
    lo_x, hi_x = f"list_min(list_transform({verts}, lambda v: v[1]))", f"list_max(list_transform({verts}, lambda v: v[1]))"
    lo_y, hi_y = f"list_min(list_transform({verts}, lambda v: v[2]))", f"list_max(list_transform({verts}, lambda v: v[2]))"
    out["envelope"] = f"""WITH b AS (SELECT region_id, name, {parts} AS parts FROM boundaries),
  e AS (SELECT region_id, name, {lo_x} AS xmin, {lo_y} AS ymin, {hi_x} AS xmax, {hi_y} AS ymax FROM b)
SELECT region_id, name, xmin, ymin, xmax, ymax,
       CASE WHEN xmin IS NULL THEN NULL ELSE 'POLYGON((' || xmin || ' ' || ymin || ', ' || xmax || ' ' || ymin || ', '
            || xmax || ' ' || ymax || ', ' || xmin || ' ' || ymax || ', ' || xmin || ' ' || ymin || '))' END AS envelope
FROM e"""
    ring_area = "abs(list_sum(list_transform(range(1, len(r)), lambda i: r[i][1] * r[i + 1][2] - r[i + 1][1] * r[i][2])) / 2)"
    part_area = (f"list_transform([q[1]], lambda r: {ring_area})[1] - "
                 f"coalesce(list_sum(list_transform(q[2:], lambda r: {ring_area})), 0)")
    seg = "sqrt(pow(r[i + 1][1] - r[i][1], 2) + pow(r[i + 1][2] - r[i][2], 2))"
    line = ("list_transform([list_transform(string_split(regexp_replace(regexp_replace(trim(geometry), "
            "'^[A-Za-z]+\\s*\\(\\s*', ''), '\\s*\\)\\s*$', ''), ','), lambda v: [CAST(string_split(trim(v), ' ')[1] AS DOUBLE), "
            "CAST(string_split(trim(v), ' ')[2] AS DOUBLE)])], lambda r: list_sum(list_transform(range(1, len(r)), "
            f"lambda i: {seg})))[1]")
    out["measures"] = f"""SELECT 'region' AS kind, CAST(region_id AS BIGINT) AS id,
       list_sum(list_transform({parts}, lambda q: {part_area})) AS measure FROM boundaries
UNION ALL SELECT 'edge', edge_id, {line} FROM roads
UNION ALL SELECT 'trip', trip_id, sqrt(pow(destination_longitude - origin_longitude, 2)
       + pow(destination_latitude - origin_latitude, 2)) FROM trips"""
    return out


_MEASURES = _boundary_measure_sql()
# Planar centroid of every boundary (area-weighted, holes subtracted).
BOUNDARY_CENTROID_DUCKDB_SQL = _MEASURES["centroid"]
# Per-feature bounding boxes and their polygons.
FEATURE_ENVELOPE_DUCKDB_SQL = _MEASURES["envelope"]
# Planar area of boundaries, length of road edges and origin-destination distance of trips.
PLANAR_MEASURES_DUCKDB_SQL = _MEASURES["measures"]


def district_road_edges(spark: SparkSession, base: str) -> DataFrame:
    """Road edges meeting each district: edge count, their total length in km, and toll plazas among them."""
    from mapweave.operators.joins import spatial_aggregate
    districts = regions(read_table(spark, base, "boundaries"), "DISTRICT").select("region_id", "name", "geometry")
    roads = (read_table(spark, base, "roads")
             .select("edge_id", (F.col("length_m") / 1000.0).alias("length_km"),
                     F.col("toll_booth").isNotNull().cast("int").alias("tolled"),
                     G.from_wkt(F.col("geometry")).alias("geometry")))
    out = spatial_aggregate(districts, roads, "intersects", [
        {"function": "count", "alias": "edges"}, {"function": "sum", "attribute": "length_km", "alias": "length_km"},
        {"function": "sum", "attribute": "tolled", "alias": "toll_plazas"}])
    return out.select("region_id", "name", F.col("edges").cast("long"), "length_km",
                      F.coalesce(F.col("toll_plazas"), F.lit(0)).cast("long").alias("toll_plazas"))


def _outer_join_sql() -> tuple[str, str]:
    from mapweave.plans import spatial_sql as S
    ring = "'(' || array_to_string(list_transform(r, lambda v: CAST(v[1] AS VARCHAR) || ' ' || CAST(v[2] AS VARCHAR)), ', ') || ')'"
    poly = "'(' || array_to_string(list_transform(q, lambda r: " + ring + "), ', ') || ')'"
    wkt = ("CASE WHEN v.parts IS NULL THEN NULL WHEN starts_with(upper(trim(v.boundary)), 'MULTIPOLYGON') "
           "THEN 'MULTIPOLYGON(' || array_to_string(list_transform(v.parts, lambda q: " + poly + "), ', ') || ')' "
           "ELSE 'POLYGON' || list_transform([v.parts[1]], lambda q: " + poly + ")[1] END")
    left = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("v", "level = 'VILLAGE'") + f""",
  pairs AS (SELECT v.region_id, cp.place_id FROM v JOIN cp ON {_pairs_sql('v')})
SELECT v.region_id AS region_id_b, v.name AS name_b, p.place_id AS place_id_j, {wkt} AS geometry
FROM v LEFT JOIN pairs p ON p.region_id = v.region_id""")
    right = ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("v", "level = 'TOWN'") + f""",
  pairs AS (SELECT v.region_id, cp.place_id, cp.longitude, cp.latitude FROM v JOIN cp ON {_pairs_sql('v')})
SELECT v.region_id AS region_id_b, p.place_id AS place_id_j, p.longitude AS geometry_x, p.latitude AS geometry_y,
       CASE WHEN p.place_id IS NULL THEN NULL
            ELSE 'POINT(' || CAST(p.longitude AS VARCHAR) || ' ' || CAST(p.latitude AS VARCHAR) || ')' END AS geometry
FROM v LEFT JOIN pairs p ON p.region_id = v.region_id""")
    return left, right


# Villages with the places they hold, villages without any kept; and every town with matched place points.
VILLAGE_PLACES_LEFT_DUCKDB_SQL, TOWN_PLACES_RIGHT_DUCKDB_SQL = _outer_join_sql()
