"""The SQL node: one user SELECT over bound layers, run by Spark SQL.

Layers are bound as temporary views and ``$t0``, ``$t1``, ... in the query
are replaced by the view names; Spark parses, optimises and runs the text,
so CTEs and top-level UNION ALL work as in any Spark SQL query.  Queries are
written in Spark's SQL dialect.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from mapweave.plans.places import load_current_places
from mapweave.sources.tables import read_table

_TOKEN = re.compile(r"\$t(\d+)\b")


def sql_layers(spark: SparkSession, query: str, layers: list[DataFrame]) -> DataFrame:
    """Run ``query`` with ``$tN`` bound to ``layers[N]``."""
    tag = uuid.uuid4().hex[:12]
    names = {}
    for i, layer in enumerate(layers):
        name = f"mw_layer_{tag}_{i}"
        layer.createOrReplaceTempView(name)
        names[i] = name

    def bind(m: re.Match) -> str:
        i = int(m.group(1))
        if i not in names:
            raise ValueError(f"query refers to ${m.group(0)[1:]} but only {len(layers)} layers are bound")
        return names[i]

    return spark.sql(_TOKEN.sub(bind, query))


def alias_layer(df: DataFrame, name: str) -> DataFrame:
    """Name a layer as a view, replacing an older view of that name."""
    df.createOrReplaceTempView(name)
    return df


# Operational places per category plus an overall row, in one query with a CTE.
OPERATIONAL_SUMMARY_SQL = """
WITH ok AS (SELECT * FROM $t0 WHERE business_status = 'OPERATIONAL')
SELECT category, COUNT(*) AS n, AVG(rating) AS avg_rating FROM ok GROUP BY category
UNION ALL
SELECT 'all', COUNT(*), AVG(rating) FROM ok
"""

# String functions over user profiles.  CONCAT that skips NULLs is concat_ws('').
PROFILE_STRINGS_SQL = """
SELECT user_id,
       lower(trim(email)) AS email_clean,
       substring(lower(trim(email)), position('@' IN lower(trim(email))) + 1) AS domain,
       char_length(full_name) AS name_chars,
       concat_ws('', full_name, ' <', lower(trim(email)), '>') AS label,
       replace(lower(trim(full_name)), ' ', '-') AS slug,
       upper(full_name) AS upper_name
FROM $t0
"""

# Date parts and age of every project at a fixed as-of time (session zone UTC).
PROJECT_DATES_SQL = """
SELECT project_id,
       CAST(EXTRACT(YEAR FROM created_at) AS INT) AS year,
       CAST(date_part('month', created_at) AS INT) AS month,
       CAST(date_part('dow', created_at) - 1 AS INT) AS dow,
       CAST(EXTRACT(HOUR FROM created_at) AS INT) AS hour,
       CAST(floor((unix_micros(TIMESTAMP '{as_of}') - unix_micros(created_at)) / 86400000000D) AS BIGINT)
         AS age_days,
       updated_at > created_at AS updated_after
FROM $t0
"""

# Math functions over current places; ROUND of a double rounds halves to even.
PLACE_MATH_SQL = """
SELECT place_id,
       abs(rating - 4) AS abs_dev,
       bround(rating, 0) AS r0,
       CAST(ceil(rating) AS DOUBLE) AS c,
       CAST(floor(rating) AS DOUBLE) AS f,
       power(rating, 2) AS sq,
       mod(user_rating_count, 7) AS m7,
       greatest(rating, 3.0D) AS g,
       least(rating, 3.0D) AS l,
       rand() AS rnd
FROM $t0
"""

# Aggregates per place category, with the sorted distinct subcategory list.
PLACE_AGGREGATES_SQL = """
SELECT category,
       COUNT(*) AS n,
       COUNT(rating) AS n_rated,
       SUM(user_rating_count) AS reviews,
       AVG(rating) AS avg_rating,
       MIN(rating) AS min_rating,
       MAX(rating) AS max_rating,
       string_agg(DISTINCT subcategory, ',') WITHIN GROUP (ORDER BY subcategory) AS subcategories
FROM $t0
GROUP BY category
"""

# Conditional expressions over current places.
PLACE_CONDITIONALS_SQL = """
SELECT place_id,
       CASE WHEN rating >= 4.5 THEN 'top'
            WHEN rating >= 3.5 THEN 'good'
            WHEN rating IS NOT NULL THEN 'low'
            ELSE 'unrated' END AS tier,
       COALESCE(business_status, 'UNKNOWN') AS status,
       NULLIF(price_level, 'PRICE_LEVEL_FREE') AS price
FROM $t0
"""

# Array functions: element count, a built array, and types unnested and re-aggregated.
PLACE_ARRAYS_SQL = """
SELECT p.place_id,
       array_size(p.types) AS n_types,
       array('poi', p.category) AS tags,
       coalesce(s.types_sorted, CAST(array() AS ARRAY<STRING>)) AS types_sorted
FROM $t0 p
LEFT JOIN (SELECT place_id, array_sort(collect_set(t)) AS types_sorted
           FROM $t0 LATERAL VIEW explode(types) e AS t
           GROUP BY place_id) s
  ON p.place_id = s.place_id
"""


def sql_over_layers(spark: SparkSession, base: str) -> DataFrame:
    return sql_layers(spark, OPERATIONAL_SUMMARY_SQL, [load_current_places(spark, base)])


def sql_string(spark: SparkSession, base: str) -> DataFrame:
    return sql_layers(spark, PROFILE_STRINGS_SQL, [read_table(spark, base, "profiles")])


def sql_datetime(spark: SparkSession, base: str, as_of: str = "2025-04-01 00:00:00") -> DataFrame:
    return sql_layers(spark, PROJECT_DATES_SQL.format(as_of=as_of), [read_table(spark, base, "projects")])


def sql_math(spark: SparkSession, base: str) -> DataFrame:
    return sql_layers(spark, PLACE_MATH_SQL, [load_current_places(spark, base)])


def sql_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return sql_layers(spark, PLACE_AGGREGATES_SQL, [load_current_places(spark, base)])


def sql_conditional(spark: SparkSession, base: str) -> DataFrame:
    return sql_layers(spark, PLACE_CONDITIONALS_SQL, [load_current_places(spark, base)])


def sql_array(spark: SparkSession, base: str) -> DataFrame:
    return sql_layers(spark, PLACE_ARRAYS_SQL, [load_current_places(spark, base)])


# ---------------------------------------------------------------------------
# The same queries in DuckDB's dialect over the raw tables, used as tests.

_CURRENT = """WITH cp AS (SELECT * FROM places
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC) = 1)"""

OPERATIONAL_SUMMARY_DUCKDB_SQL = _CURRENT + """, ok AS (SELECT * FROM cp WHERE business_status = 'OPERATIONAL')
SELECT category, COUNT(*) AS n, AVG(rating) AS avg_rating FROM ok GROUP BY category
UNION ALL SELECT 'all', COUNT(*), AVG(rating) FROM ok
"""

PROFILE_STRINGS_DUCKDB_SQL = """
SELECT user_id, lower(trim(email, ' ')) AS email_clean,
       substring(lower(trim(email, ' ')), strpos(lower(trim(email, ' ')), '@') + 1) AS domain,
       CAST(length(full_name) AS INTEGER) AS name_chars,
       concat(full_name, ' <', lower(trim(email, ' ')), '>') AS label,
       replace(lower(trim(full_name, ' ')), ' ', '-') AS slug,
       upper(full_name) AS upper_name
FROM profiles
"""

PROJECT_DATES_DUCKDB_SQL = """
SELECT project_id,
       CAST(extract(year FROM timezone('UTC', created_at)) AS INTEGER) AS year,
       CAST(extract(month FROM timezone('UTC', created_at)) AS INTEGER) AS month,
       CAST(dayofweek(timezone('UTC', created_at)) AS INTEGER) AS dow,
       CAST(extract(hour FROM timezone('UTC', created_at)) AS INTEGER) AS hour,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(created_at)) / 86400000000.0) AS BIGINT)
         AS age_days,
       updated_at > created_at AS updated_after
FROM projects
"""

PLACE_AGGREGATES_DUCKDB_SQL = _CURRENT + """
SELECT category, COUNT(*) AS n, COUNT(rating) AS n_rated, SUM(user_rating_count) AS reviews,
       AVG(rating) AS avg_rating, MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       string_agg(DISTINCT subcategory, ',' ORDER BY subcategory) AS subcategories
FROM cp GROUP BY category
"""

PLACE_CONDITIONALS_DUCKDB_SQL = _CURRENT + """
SELECT place_id,
       CASE WHEN rating >= 4.5 THEN 'top' WHEN rating >= 3.5 THEN 'good'
            WHEN rating IS NOT NULL THEN 'low' ELSE 'unrated' END AS tier,
       COALESCE(business_status, 'UNKNOWN') AS status,
       NULLIF(price_level, 'PRICE_LEVEL_FREE') AS price
FROM cp
"""
