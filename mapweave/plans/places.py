"""Jobs over the places crawl: the current-places merge, market scores, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.operators import ids, scoring, spatial
from mapweave.operators.layers import latest_by_key
from mapweave.sources.tables import read_table

PLACE_COLUMNS = ["place_id", "name", "category", "subcategory", "primary_type", "types",
                 "rating", "user_rating_count", "price_level", "business_status",
                 "latitude", "longitude", "address", "updated_at"]


def current_places(places: DataFrame) -> DataFrame:
    """Latest observation of each place_id (repeated crawl rows collapse)."""
    return latest_by_key(places.select(*PLACE_COLUMNS), "place_id", "updated_at")


def load_current_places(spark: SparkSession, base: str) -> DataFrame:
    """Current places of the crawl table in ``base``: the newest observation of each place."""
    return current_places(read_table(spark, base, "places"))


def upsert_current_places(spark: SparkSession, observations: DataFrame, table_path: str,
                          out_path: str) -> DataFrame:
    """Merge new observations into a stored current-places table.

    Reads the table at ``table_path`` if it exists, keeps the newest row per
    place and writes the merged table to ``out_path``.  Re-running with the
    same or only older observations yields the same table.
    """
    try:
        existing = spark.read.parquet(table_path).select(*PLACE_COLUMNS)
        merged = current_places(existing.unionByName(observations.select(*PLACE_COLUMNS)))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        merged = current_places(observations)
    merged.write.parquet(out_path)
    return spark.read.parquet(out_path)


def regions(boundaries: DataFrame, level: str | list[str], keep_null: bool = False) -> DataFrame:
    """Boundaries of one or more levels with a parsed ``geometry`` column."""
    levels = [level] if isinstance(level, str) else list(level)
    df = boundaries.where(F.col("level").isin(levels))
    if not keep_null:
        df = df.where(F.col("boundary").isNotNull())
    return df.withColumn("geometry", G.from_wkt(F.col("boundary")))


def places_in_regions(places: DataFrame, region_df: DataFrame, place_cols: list[str],
                      region_cols: list[str], predicate: str = "covers") -> DataFrame:
    """Pairs of current places and the regions whose closed polygon holds them."""
    pts = places.select(*place_cols, F.col("longitude").alias("__px"),
                        F.col("latitude").alias("__py"))
    polys = region_df.select(*region_cols, F.col("geometry").alias("__rg"))
    return spatial.point_polygon_join(pts, "__px", "__py", polys, "__rg", predicate)


def district_market_score(spark: SparkSession, base: str) -> DataFrame:
    """Rank districts as markets from the places inside them.

    Per district: place_count and avg_rating of the current places its closed
    polygon holds; score = 2 × minmax(place_count) + 1 × minmax(avg_rating)
    with the null-term rule; rank 1 is best, ties by region_id.
    """
    places = load_current_places(spark, base)
    districts = regions(read_table(spark, base, "boundaries"), "DISTRICT")
    pairs = places_in_regions(places, districts, ["place_id", "rating"], ["region_id"])
    stats = pairs.groupBy("region_id").agg(F.count(F.lit(1)).alias("place_count"),
                                           F.avg("rating").alias("avg_rating"))
    base_df = (districts.select("region_id", "name")
               .join(stats, "region_id", "left")
               .withColumn("place_count", F.coalesce("place_count", F.lit(0)).cast("long")))
    scored = scoring.weighted_score(
        base_df, [("place_count", "MinMax", 2.0), ("avg_rating", "MinMax", 1.0)], "score")
    out = ids.ranked(scored, [F.col("score").desc(), F.col("region_id").asc()], "rank")
    return out.select("region_id", "name", "place_count", "avg_rating", "score", "rank")


# ---------------------------------------------------------------------------
# Attribute filters and pickers

FILTER_COLUMNS = ["place_id", "name", "category", "rating", "user_rating_count",
                  "business_status", "latitude", "longitude", "updated_at"]


def filter_compare_places(spark: SparkSession, base: str, attribute: str = "rating",
                          operator: str = "greater_than_equals", value: str = "4.5") -> DataFrame:
    """Current places whose attribute compares true to a typed value."""
    from mapweave.operators.filters import filter_compare
    return filter_compare(load_current_places(spark, base), attribute, operator, value) \
        .select(*FILTER_COLUMNS)


def filter_text_places(spark: SparkSession, base: str, attribute: str = "name",
                       operator: str = "contains", value: str = "Cafe") -> DataFrame:
    """Current places whose text attribute matches a contains/starts/ends pattern."""
    from mapweave.operators.filters import filter_text
    return filter_text(load_current_places(spark, base), attribute, operator, value) \
        .select("place_id", "name", "address", "category", "updated_at")


def distinct_place_values(spark: SparkSession, base: str, column: str = "category") -> DataFrame:
    """Distinct values (as text, NULL once) of one column over every stored observation."""
    from mapweave.operators.filters import distinct_values
    return distinct_values(read_table(spark, base, "places"), column)


# ---------------------------------------------------------------------------
# Scores

def score_places(spark: SparkSession, base: str, column: str, method: str,
                 approx: bool = False) -> DataFrame:
    """Normalise one attribute of every current place by ``method``."""
    places = load_current_places(spark, base).select("place_id", column)
    return scoring.normalize(places, column, method, "score", approx).select("place_id", "score")


def score_minmax(spark, base):
    return score_places(spark, base, "user_rating_count", "MinMax")


def score_zscore(spark, base):
    return score_places(spark, base, "user_rating_count", "ZScore")


def score_robust(spark, base):
    return score_places(spark, base, "user_rating_count", "RobustScaling")


def score_robust_approx(spark, base):
    return score_places(spark, base, "rating", "RobustScaling", approx=True)


def score_maxabs(spark, base):
    return score_places(spark, base, "rating", "MaxAbsScaling")


def score_mean(spark, base):
    return score_places(spark, base, "rating", "MeanNormalization")


def score_log(spark, base):
    return score_places(spark, base, "user_rating_count", "LogTransformation")


def weighted_place_score(spark: SparkSession, base: str,
                         spec: list[tuple[str, str, float]] | None = None) -> DataFrame:
    """Weighted sum of normalised attributes of every current place."""
    spec = spec or [("rating", "MinMax", 2.0), ("user_rating_count", "LogTransformation", 1.0),
                    ("rating", "ZScore", 0.0)]
    places = load_current_places(spark, base).select("place_id", "rating", "user_rating_count")
    return scoring.weighted_score(places, spec, "score").select("place_id", "score")


# ---------------------------------------------------------------------------
# Export and per-feature geometry

def place_features(places: DataFrame) -> DataFrame:
    """GeoJSON Feature text per place: Point geometry, every column as a property."""
    props = F.struct(*[F.col(c) for c in places.columns])
    geometry = F.to_json(F.struct(F.lit("Point").alias("type"),
                                  F.array(F.col("longitude"), F.col("latitude")).alias("coordinates")))
    feature = F.concat(F.lit('{"type":"Feature","geometry":'),
                       F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), geometry)
                       .otherwise(F.lit("null")),
                       F.lit(',"properties":'),
                       F.to_json(props, {"ignoreNullFields": "false",
                                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}),
                       F.lit("}"))
    return places.select("place_id", feature.alias("feature"))


def export_places_geojson(spark: SparkSession, base: str) -> DataFrame:
    """Current places as GeoJSON Feature text, one per place."""
    return place_features(load_current_places(spark, base))


def write_feature_collections(features: DataFrame, path: str, rows_per_file: int = 50000) -> None:
    """Write a ``feature`` text column as FeatureCollection documents, one per file.

    Rows are spread over shards of about ``rows_per_file`` features by a
    hash of the whole feature, so every document stays bounded in size.
    """
    n = features.count()
    shards = max(1, -(-n // rows_per_file))
    doc = F.concat(F.lit('{"type":"FeatureCollection","features":['),
                   F.concat_ws(",", F.collect_list("feature")), F.lit("]}"))
    (features.withColumn("__shard", F.pmod(F.xxhash64("feature"), F.lit(shards)))
     .repartition(shards, "__shard")
     .groupBy("__shard").agg(doc.alias("value"))
     .select("value").write.option("maxRecordsPerFile", 1).text(path))


def buffer_points(spark: SparkSession, base: str, metres: float = 500.0) -> DataFrame:
    """Each current place replaced by its geodesic buffer polygon (WKT)."""
    places = load_current_places(spark, base)
    geom = G.point_buffer(F.col("longitude"), F.col("latitude"), metres)
    return places.select("place_id", "category", "rating", G.to_wkt(geom).alias("geometry"))


def catchment_buffer(spark: SparkSession, base: str, km: float = 2.0,
                     subcategory: str = "supermarket") -> DataFrame:
    """Circular catchment around every current place of one subcategory."""
    metres = km * 1000.0
    places = load_current_places(spark, base).where(F.col("subcategory") == subcategory)
    geom = G.point_buffer(F.col("longitude"), F.col("latitude"), metres)
    return places.select("place_id", "latitude", "longitude",
                         F.lit("buffer").alias("catchment_type"),
                         F.lit(metres).alias("distance_m"),
                         G.to_wkt(geom).alias("geometry"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names), used as tests.

CURRENT_PLACES_DUCKDB_SQL = """
SELECT * FROM places
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) = 1
"""

_CP = "WITH cp AS (" + CURRENT_PLACES_DUCKDB_SQL + ")"

PLACES_RATED_AT_LEAST_DUCKDB_SQL = _CP + """
SELECT place_id, name, category, rating, user_rating_count, business_status, latitude, longitude, updated_at
FROM cp WHERE rating >= 4.5
"""

PLACES_NAMED_LIKE_DUCKDB_SQL = _CP + """
SELECT place_id, name, address, category, updated_at FROM cp WHERE name LIKE '%Cafe%'
"""

DISTINCT_CATEGORIES_DUCKDB_SQL = "SELECT DISTINCT CAST(category AS VARCHAR) AS value FROM places"

REVIEW_COUNT_MINMAX_DUCKDB_SQL = _CP + """
, s AS (SELECT min(user_rating_count)::DOUBLE mn, max(user_rating_count)::DOUBLE mx FROM cp)
SELECT place_id, CASE WHEN user_rating_count IS NULL THEN 0.0 WHEN mx = mn THEN 0.0
                      ELSE (user_rating_count - mn) / (mx - mn) END AS score
FROM cp, s
"""

REVIEW_COUNT_ZSCORE_DUCKDB_SQL = _CP + """
, s AS (SELECT avg(user_rating_count::DOUBLE) m, stddev_samp(user_rating_count::DOUBLE) sd FROM cp)
SELECT place_id, CASE WHEN user_rating_count IS NULL THEN 0.0 WHEN sd IS NULL OR sd = 0 THEN 0.0
                      ELSE (user_rating_count - m) / sd END AS score
FROM cp, s
"""

REVIEW_COUNT_ROBUST_DUCKDB_SQL = _CP + """
, s AS (SELECT quantile_cont(user_rating_count::DOUBLE, 0.25) q1, quantile_cont(user_rating_count::DOUBLE, 0.5) q2,
               quantile_cont(user_rating_count::DOUBLE, 0.75) q3 FROM cp)
SELECT place_id, CASE WHEN user_rating_count IS NULL THEN 0.0 WHEN q3 = q1 THEN 0.0
                      ELSE (user_rating_count - q2) / (q3 - q1) END AS score
FROM cp, s
"""

RATING_MAXABS_DUCKDB_SQL = _CP + """
, s AS (SELECT max(abs(rating)) m FROM cp)
SELECT place_id, CASE WHEN rating IS NULL THEN 0.0 WHEN m = 0 THEN 0.0 ELSE rating / m END AS score FROM cp, s
"""

RATING_MEAN_NORMALISED_DUCKDB_SQL = _CP + """
, s AS (SELECT avg(rating) m, min(rating) mn, max(rating) mx FROM cp)
SELECT place_id, CASE WHEN rating IS NULL THEN 0.0 WHEN mx = mn THEN 0.0 ELSE (rating - m) / (mx - mn) END AS score
FROM cp, s
"""

REVIEW_COUNT_LOG_DUCKDB_SQL = _CP + """
SELECT place_id, CASE WHEN user_rating_count IS NULL OR user_rating_count < 0 THEN 0.0
                      ELSE ln(user_rating_count + 1) END AS score
FROM cp
"""

WEIGHTED_PLACE_SCORE_DUCKDB_SQL = _CP + """
, s AS (SELECT min(rating) mn, max(rating) mx FROM cp)
SELECT place_id,
       coalesce(2.0 * CASE WHEN rating IS NULL THEN NULL WHEN mx = mn THEN 0.0 ELSE (rating - mn) / (mx - mn) END
                + 1.0 * CASE WHEN user_rating_count IS NULL OR user_rating_count < 0 THEN NULL
                             ELSE ln(user_rating_count + 1) END, 0.0) AS score
FROM cp, s
"""


def _district_market_sql() -> str:
    from mapweave.plans import spatial_sql as S
    hit = S.in_box("d", "cp.longitude", "cp.latitude") + " AND " + S.covers("d.parts", "cp.longitude", "cp.latitude")
    return ("WITH " + S.CURRENT_PLACES + ", " + S.regions_cte("d", "level = 'DISTRICT' AND boundary IS NOT NULL") + f""",
  pairs AS (SELECT d.region_id, cp.place_id, cp.rating FROM d JOIN cp ON {hit}),
  s AS (SELECT d.region_id, d.name, count(pairs.place_id) AS place_count, avg(pairs.rating) AS avg_rating
        FROM d LEFT JOIN pairs ON pairs.region_id = d.region_id GROUP BY d.region_id, d.name),
  st AS (SELECT min(place_count)::DOUBLE a, max(place_count)::DOUBLE b, min(avg_rating) c, max(avg_rating) e FROM s),
  sc AS (SELECT s.*, coalesce(2.0 * CASE WHEN b = a THEN 0.0 ELSE (place_count - a) / (b - a) END
                       + 1.0 * CASE WHEN avg_rating IS NULL THEN NULL WHEN e = c THEN 0.0
                                    ELSE (avg_rating - c) / (e - c) END, 0.0) AS score FROM s, st)
SELECT region_id, name, place_count, avg_rating, score,
       CAST(row_number() OVER (ORDER BY score DESC, region_id) AS INTEGER) AS rank FROM sc""")


# Districts ranked as markets, with the closed point-in-polygon rule written in list lambdas.
DISTRICT_MARKET_SCORE_DUCKDB_SQL = _district_market_sql()
