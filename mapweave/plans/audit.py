"""Audits of the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapweave.plans.accounts import clean_events
from mapweave.sources.tables import read_table


def endpoint_grants(events: DataFrame) -> DataFrame:
    """``key_id``, ``endpoint``, ``granted`` and the time from ``since`` until before ``until`` for which it held."""
    changes = (clean_events(events).where(F.col("etype").isin("endpoint_add", "endpoint_remove") & F.col("key_id").isNotNull()
                                          & F.col("endpoint").isNotNull())
               .groupBy("key_id", "endpoint", F.col("created_at").alias("since"))
               .agg((F.max_by("etype", "event_id") == "endpoint_add").alias("granted")))
    # The window sees the changes of one key's right to one endpoint, not its requests.
    return changes.withColumn("until", F.lead("since").over(Window.partitionBy("key_id", "endpoint").orderBy("since")))


def unpermitted_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests that were served although their key had no right to the endpoint at that moment.

    ``revoked_at`` is when the right was last taken away, if it ever was. Requests with an unknown key are
    listed without ``key_id``. Each request meets only the change that held at its time; the join splits busy keys.
    """
    hits = (read_table(spark, base, "hits").where("api_key IS NOT NULL AND path IS NOT NULL AND status_code BETWEEN 200 AND 299")
            .select("id", "created_at", "api_key", F.rtrim("path", F.lit("/")).alias("endpoint")).dropDuplicates(["id"]))
    keys = read_table(spark, base, "api_keys").groupBy("api_key").agg(F.min_by(F.struct("key_id", "allowed_endpoints"), "key_id").alias("k"))
    keys = keys.select("api_key", "k.*")
    grants = endpoint_grants(read_table(spark, base, "account_events")).withColumnRenamed("endpoint", "changed")
    used = hits.join(keys, "api_key", "left").alias("u")
    held = ((F.col("u.key_id") == F.col("g.key_id")) & (F.col("endpoint") == F.col("changed")) & (F.col("created_at") >= F.col("since"))
            & (F.col("until").isNull() | (F.col("created_at") < F.col("until"))))
    allowed = F.coalesce("granted", F.array_contains("allowed_endpoints", F.col("endpoint")), F.lit(False))
    return used.join(grants.alias("g"), held, "left").where(~allowed).select(
        "id", "created_at", "api_key", "u.key_id", "endpoint", F.col("since").alias("revoked_at"))


# Reference SQL (DuckDB, tables as views under their names), used as a test.
UNPERMITTED_REQUESTS_DUCKDB_SQL = """
WITH h AS (SELECT DISTINCT ON (id) id, created_at, api_key, rtrim(path, '/') AS endpoint FROM hits
           WHERE api_key IS NOT NULL AND path IS NOT NULL AND status_code BETWEEN 200 AND 299),
  k AS (SELECT * FROM api_keys QUALIFY row_number() OVER (PARTITION BY api_key ORDER BY key_id) = 1),
  e AS (SELECT DISTINCT ON (event_id) event_id, created_at, key_id, endpoint, lower(trim(event_type)) AS kind FROM account_events),
  last AS (SELECT h.id, arg_max(e.kind, (e.created_at, e.event_id)) AS kind,
                  max(e.created_at) FILTER (WHERE e.kind = 'endpoint_remove') AS revoked_at
           FROM h JOIN k USING (api_key) JOIN e ON e.key_id = k.key_id AND e.endpoint = h.endpoint AND e.created_at <= h.created_at
           WHERE e.kind IN ('endpoint_add', 'endpoint_remove') GROUP BY h.id)
SELECT h.id, h.created_at, h.api_key, k.key_id, h.endpoint, last.revoked_at
FROM h LEFT JOIN k USING (api_key) LEFT JOIN last ON last.id = h.id
WHERE coalesce(last.kind = 'endpoint_remove', NOT coalesce(list_contains(k.allowed_endpoints, h.endpoint), false))
"""
