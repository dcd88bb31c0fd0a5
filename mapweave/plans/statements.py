"""Monthly account statements: credits at the start and end of each month, and what API requests cost.

Events and requests are summed by account and month first. The running balance then combines these sums,
at most one row for a month: a reset of an account's credits starts a new sum, to which later months add.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapweave.plans.accounts import credit_events
from mapweave.plans.usage import DEFAULT_TIERS, called_service, tiered_cost
from mapweave.session import shared_folder
from mapweave.sources.stored import replace_table
from mapweave.sources.tables import read_table

ACCOUNT = ("account_type", "account_id")


def _month(instant: str) -> F.Column:
    return F.trunc(F.col(instant), "month")


def monthly_credits(events: DataFrame) -> DataFrame:
    """What credit events do to each account in each month.

    ``counted`` is the last reset of the month and all that was added after it, or all that was added in a
    month without one; ``consumed`` is all consumption.
    """
    known = credit_events(events).select(F.col("owner_type").alias("account_type"), F.col("owner_id").alias("account_id"),
                                         _month("created_at").alias("month"), "etype", "amount", "ord")
    resets = (known.where(F.col("etype") == "credit_set").groupBy(*ACCOUNT, "month")
              .agg(F.max("ord").alias("reset_ord"), F.max_by("amount", "ord").alias("reset")))
    counts = (F.col("etype") == "credit_add") & (F.col("reset_ord").isNull() | (F.col("ord") > F.col("reset_ord")))
    summed = lambda when: F.coalesce(F.sum(F.when(when, F.col("amount"))), F.lit(0.0))
    return (known.join(resets, [*ACCOUNT, "month"], "left").groupBy(*ACCOUNT, "month")
            .agg(F.count("reset_ord").alias("resets"), F.max("reset").alias("reset"), summed(counts).alias("later"),
                 summed(F.col("etype") == "credit_consume").alias("consumed"))
            .select(*ACCOUNT, "month", (F.col("resets") > 0).cast("int").alias("is_reset"),
                    (F.coalesce("reset", F.lit(0.0)) + F.col("later")).alias("counted"), "consumed"))


def key_accounts(keys: DataFrame) -> DataFrame:
    """``(api_key, account_type, account_id)``: the organisation that pays for a key's requests, else the user."""
    owner = F.struct(F.when(F.col("organization_id").isNotNull(), "organization").otherwise("user").alias("account_type"),
                     F.coalesce("organization_id", "user_id").alias("account_id"))
    return keys.groupBy("api_key").agg(F.min_by(owner, "key_id").alias("owner")).select("api_key", "owner.*")


def monthly_requests(hits: DataFrame) -> DataFrame:
    """``(api_key, service, month, consumed)``: priced requests, each id once."""
    priced = hits.select("id", "api_key", called_service().alias("service"), _month("created_at").alias("month")).where(
        F.col("api_key").isNotNull() & (F.col("service") != ""))
    return priced.dropDuplicates(["id"]).groupBy("api_key", "service", "month").agg(F.count(F.lit(1)).alias("consumed"))


def account_statements(events: DataFrame, hits: DataFrame, keys: DataFrame, pricing: DataFrame | None = None,
                       default_tiers: list | None = DEFAULT_TIERS) -> DataFrame:
    """One row for each account and month with a credit event or a priced request.

    ``closing`` is ``opening`` and ``added`` less ``consumed``; a reset to fewer credits makes ``added``
    negative. The price tiers start anew for each key, service and month.
    """
    costs = (tiered_cost(monthly_requests(hits), pricing, default_tiers).join(key_accounts(keys), "api_key")
             .groupBy(*ACCOUNT, "month").agg(F.sum("consumed").alias("requests"), F.sum("cost").alias("request_cost")))
    months = monthly_credits(events).join(costs, [*ACCOUNT, "month"], "full").na.fill(
        0, ["is_reset", "counted", "consumed", "requests", "request_cost"])
    in_order = Window.partitionBy(*ACCOUNT).orderBy("month")
    total = F.sum("counted").over(Window.partitionBy(*ACCOUNT, "since").orderBy("month"))
    running = (months.withColumn("since", F.sum("is_reset").over(in_order)).withColumn("total", total)
               .withColumn("before", F.coalesce(F.lag("total").over(in_order), F.lit(0.0)))
               .withColumn("used", F.sum("consumed").over(in_order)))
    return running.select(
        *ACCOUNT, "month", (F.col("before") - F.col("used") + F.col("consumed")).alias("opening"), (F.col("total") - F.col("before")).alias("added"),
        "consumed", (F.col("total") - F.col("used")).alias("closing"), "requests", "request_cost")


def unbilled_requests(spark: SparkSession, base: str) -> DataFrame:
    """Priced requests of each month whose API key is not known, so that no account pays for them."""
    requests = monthly_requests(read_table(spark, base, "hits")).join(read_table(spark, base, "api_keys"), "api_key", "left_anti")
    return requests.withColumnRenamed("consumed", "requests")


def monthly_account_statements(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write the statements of all accounts as a table by month, replacing those of an earlier run.

    ``store`` defaults to a new folder in the session's shared one.
    """
    statements = account_statements(*(read_table(spark, base, name) for name in ("account_events", "hits", "api_keys")))
    store = store or f"{shared_folder(spark)}/statements-{uuid.uuid4().hex}"
    return replace_table(statements, store, partition_by=("month",)).select(statements.columns)


# Reference SQL (DuckDB, tables as views under their names), used as a test. The balance is replayed for
# each month from all events up to its end.
MONTHLY_STATEMENTS_DUCKDB_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) event_id, created_at, lower(trim(event_type)) AS kind, amount,
                   CASE WHEN user_id IS NOT NULL THEN 'user' ELSE 'organization' END AS account_type, coalesce(user_id, organization_id) AS account_id,
                   CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
            FROM account_events
            WHERE lower(trim(event_type)) IN ('credit_add', 'credit_set', 'credit_consume') AND amount IS NOT NULL
              AND coalesce(user_id, organization_id) IS NOT NULL),
  h AS (SELECT DISTINCT id, api_key, regexp_extract(path, '^/api/v[12]/([^/?#]+)', 1) AS service,
               CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
        FROM hits WHERE api_key IS NOT NULL),
  u AS (SELECT api_key, service, month, count(*) AS n FROM h WHERE service <> '' GROUP BY ALL),
  k AS (SELECT DISTINCT ON (api_key) api_key, CASE WHEN organization_id IS NOT NULL THEN 'organization' ELSE 'user' END AS account_type,
               coalesce(organization_id, user_id) AS account_id FROM api_keys ORDER BY api_key, key_id),
  c AS (SELECT account_type, account_id, month, sum(n) AS requests,
               sum(CASE WHEN n > 1 THEN least(n, 100) * 2.0 ELSE 0 END + CASE WHEN n > 101 THEN n - 100 ELSE 0 END) AS request_cost
        FROM u JOIN k USING (api_key) GROUP BY ALL),
  m AS (SELECT account_type, account_id, month FROM ev UNION SELECT account_type, account_id, month FROM c),
  ends AS (SELECT m.*, m.month AS until, false AS closing FROM m UNION ALL SELECT m.*, CAST(m.month + INTERVAL 1 MONTH AS DATE), true FROM m),
  s AS (SELECT e.account_type, e.account_id, e.month, e.closing, max((ev.created_at, ev.event_id)) FILTER (WHERE ev.kind = 'credit_set') AS reset
        FROM ends e LEFT JOIN ev ON ev.account_type = e.account_type AND ev.account_id = e.account_id AND ev.month < e.until GROUP BY ALL),
  b AS (SELECT e.account_type, e.account_id, e.month, e.closing,
               coalesce(sum(ev.amount) FILTER (WHERE ev.kind <> 'credit_consume' AND (s.reset IS NULL OR (ev.created_at, ev.event_id) >= s.reset)), 0) AS total,
               coalesce(sum(ev.amount) FILTER (WHERE ev.kind = 'credit_consume'), 0) AS consumed
        FROM ends e JOIN s USING (account_type, account_id, month, closing)
        LEFT JOIN ev ON ev.account_type = e.account_type AND ev.account_id = e.account_id AND ev.month < e.until GROUP BY ALL)
SELECT o.account_type, o.account_id, o.month, o.total - o.consumed AS opening, n.total - o.total AS added, n.consumed - o.consumed AS consumed,
       n.total - n.consumed AS closing, coalesce(c.requests, 0) AS requests, coalesce(c.request_cost, 0) AS request_cost
FROM b o JOIN b n USING (account_type, account_id, month) LEFT JOIN c USING (account_type, account_id, month)
WHERE NOT o.closing AND n.closing
"""
