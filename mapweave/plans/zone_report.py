"""An assessment of planning zones, written in SQL over polygon layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapweave.plans.sql_geometry import geometry_sql
from mapweave.sources.tables import read_table

# Zones and other regions meet in grid cells half a degree wide; a pair counts in the cell that holds the lower
# left corner of what their boxes share. Towns around a zone are cut at the cells before they are united, and the
# areas are added up, so that no row holds all towns of a large zone. The nearest town is looked for in cells that
# double in width: a town's corner in a cell beside that of a zone's corner bounds the distance, and only towns
# within that bound are measured.
ZONE_REPORT_SQL = """
WITH shapes AS (
  SELECT * FROM (SELECT region_id, level, ST_GeomFromText(boundary) AS g FROM $t0
                 WHERE level IN ('CUSTOM', 'DISTRICT', 'TOWN', 'STATE') AND boundary IS NOT NULL) WHERE g IS NOT NULL),
zones AS (SELECT region_id AS zone, g AS z FROM shapes WHERE level = 'CUSTOM'),
cells AS (
  SELECT region_id, level, g, cx, cy FROM shapes
  LATERAL VIEW explode(sequence(CAST(floor(g.xmin * 2) AS BIGINT), CAST(floor(g.xmax * 2) AS BIGINT))) xs AS cx
  LATERAL VIEW explode(sequence(CAST(floor(g.ymin * 2) AS BIGINT), CAST(floor(g.ymax * 2) AS BIGINT))) ys AS cy),
near AS (
  SELECT a.region_id AS zone, a.g AS z, b.level, b.region_id, b.g
  FROM cells a JOIN cells b ON a.cx = b.cx AND a.cy = b.cy
  WHERE a.level = 'CUSTOM' AND b.level <> 'CUSTOM'
    AND floor(greatest(a.g.xmin, b.g.xmin) * 2) = a.cx AND floor(greatest(a.g.ymin, b.g.ymin) * 2) = a.cy),
met AS (SELECT * FROM near WHERE ST_Intersects(z, g)),
counted AS (
  SELECT zone, count_if(level = 'DISTRICT') AS districts_met, count_if(level = 'TOWN') AS towns_met,
         count_if(level = 'TOWN' AND ST_Within(CASE WHEN level = 'TOWN' THEN g END, z)) AS towns_inside,
         count_if(level = 'STATE' AND ST_Contains(CASE WHEN level = 'STATE' THEN g END, z)) AS states_around
  FROM met GROUP BY zone),
members AS (SELECT zone, g FROM met WHERE level = 'TOWN' UNION ALL SELECT zone, z FROM zones),
pieces AS (
  SELECT zone, cx, cy, ST_Intersection(g, ST_MakeEnvelope(cx / 2D, cy / 2D, (cx + 1) / 2D, (cy + 1) / 2D)) AS piece FROM members
  LATERAL VIEW explode(sequence(CAST(floor(g.xmin * 2) AS BIGINT), CAST(floor(g.xmax * 2) AS BIGINT))) xs AS cx
  LATERAL VIEW explode(sequence(CAST(floor(g.ymin * 2) AS BIGINT), CAST(floor(g.ymax * 2) AS BIGINT))) ys AS cy),
merged AS (
  SELECT zone, sum(ST_Area(shape)) AS merged_area
  FROM (SELECT zone, ST_Union(members) AS shape
        FROM (SELECT zone, cx, cy, collect_list(piece) AS members FROM pieces WHERE ST_Area(piece) > 0 GROUP BY zone, cx, cy))
  GROUP BY zone),
apart AS (SELECT zone, z FROM zones LEFT ANTI JOIN (SELECT zone FROM counted WHERE towns_met > 0) USING (zone)),
towns AS (
  SELECT g, width, g.parts[0][0][0] AS corner FROM shapes
  LATERAL VIEW explode(transform(sequence(0, 10), k -> 0.5D * power(2D, k))) ws AS width WHERE level = 'TOWN'),
corners AS (SELECT DISTINCT width, floor(corner.x / width) AS cx, floor(corner.y / width) AS cy FROM towns),
probes AS (
  SELECT zone, width, floor(z.parts[0][0][0].x / width) + dx AS cx, floor(z.parts[0][0][0].y / width) + dy AS cy FROM apart
  LATERAL VIEW explode(transform(sequence(0, 10), k -> 0.5D * power(2D, k))) ws AS width
  LATERAL VIEW explode(array(-1, 0, 1)) xs AS dx LATERAL VIEW explode(array(-1, 0, 1)) ys AS dy),
bounds AS (SELECT zone, min(width) AS width FROM probes JOIN corners USING (width, cx, cy) GROUP BY zone),
reached AS (
  SELECT zone, z, width, 3 * width AS reach, cx, cy FROM apart JOIN bounds USING (zone)
  LATERAL VIEW explode(sequence(CAST(floor(z.xmin / width) AS BIGINT) - 3, CAST(floor(z.xmax / width) AS BIGINT) + 3)) xs AS cx
  LATERAL VIEW explode(sequence(CAST(floor(z.ymin / width) AS BIGINT) - 3, CAST(floor(z.ymax / width) AS BIGINT) + 3)) ys AS cy),
town_cells AS (
  SELECT g, width, cx, cy FROM towns
  LATERAL VIEW explode(sequence(CAST(floor(g.xmin / width) AS BIGINT), CAST(floor(g.xmax / width) AS BIGINT))) xs AS cx
  LATERAL VIEW explode(sequence(CAST(floor(g.ymin / width) AS BIGINT), CAST(floor(g.ymax / width) AS BIGINT))) ys AS cy),
nearest AS (
  SELECT zone, min(ST_Distance(z, g)) AS town_distance FROM reached r JOIN town_cells t USING (width, cx, cy)
  WHERE t.g.xmin <= r.z.xmax + reach AND t.g.xmax >= r.z.xmin - reach AND t.g.ymin <= r.z.ymax + reach AND t.g.ymax >= r.z.ymin - reach
  GROUP BY zone)
SELECT zone AS region_id, coalesce(districts_met, 0) AS districts_met, coalesce(towns_inside, 0) AS towns_inside,
       coalesce(states_around, 0) AS states_around, CASE WHEN towns_met > 0 THEN 0D ELSE town_distance END AS town_distance,
       merged_area, ST_AsBinary(ST_Envelope(z)) AS envelope, ST_Area(ST_Buffer(z, 0.1D)) AS reach_area
FROM zones LEFT JOIN counted USING (zone) LEFT JOIN merged USING (zone) LEFT JOIN nearest USING (zone)
"""


def zone_report(spark: SparkSession, base: str) -> DataFrame:
    """Each planning zone: districts met, towns inside, states around it, its nearest town, its area with the
    towns that it meets, its envelope and the area within a tenth of a degree. Planar, in degrees."""
    return geometry_sql(spark, ZONE_REPORT_SQL, [read_table(spark, base, "boundaries")])
