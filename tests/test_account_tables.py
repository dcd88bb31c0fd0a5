"""Account tables kept by a stream: batches of any order, size and repetition give what one run gives."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from mapweave.plans import accounts, statements
from mapweave.sources.stored import newest_version, replace_table, stored_table
from mapweave.streaming.accounts import follow_account_events, lasting_events
from tests.conftest import data_root

TABLES = ("organization_roles", "project_roles", "credits", "api_keys")


def rows(df):
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.select(sorted(df.columns)).collect())


def expected(keys, events):
    return {"organization_roles": rows(accounts.org_roles(events)), "project_roles": rows(accounts.project_roles(events)),
            "credits": rows(accounts.credit_changes(events)), "api_keys": rows(accounts.key_endpoints(keys, events).select(keys.columns))}


def found(spark, store):
    return {name: rows(stored_table(spark, f"{store}/{name}")) for name in TABLES}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_any_split_of_the_events_gives_the_same_tables(spark, scratch_dir, folder):
    base = os.path.join(data_root(), folder)
    events, keys = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("account_events", "api_keys"))
    source, store = f"{scratch_dir}/events", f"{scratch_dir}/store"
    # Late events come first, and every third event comes again in another file.
    part = F.pmod(F.xxhash64("event_id"), F.lit(3))
    for batch in (events.where(part == 2), events.where(part == 0), events.where(part != 2)):
        batch.coalesce(1).write.mode("append").parquet(source)
        follow_account_events(spark, source, keys, store, f"{scratch_dir}/checkpoint", max_files_per_trigger=1)
    whole = expected(keys, events)
    assert all(whole.values())
    assert found(spark, store) == whole
    follow_account_events(spark, source, keys, store, f"{scratch_dir}/checkpoint")
    assert found(spark, store) == whole
    follow_account_events(spark, source, keys, store, f"{scratch_dir}/new-checkpoint", max_files_per_trigger=1)
    assert found(spark, store) == whole


def test_late_events_take_their_place(spark, scratch_dir):
    # Made-up events: a role that is removed before it arrives, and a credit reset that arrives after later additions.
    schema = spark.read.parquet(os.path.join(data_root(), "odd", "account_events.parquet")).schema
    keys = spark.read.parquet(os.path.join(data_root(), "odd", "api_keys.parquet"))

    def event(number, kind, day, **values):
        row = dict.fromkeys(schema.names) | {"event_id": number, "event_type": kind, "actor_id": "a", "organization_id": "o", "user_id": "u"}
        return spark.createDataFrame([tuple((row | values).values())], schema).withColumn(
            "created_at", F.lit(f"2025-01-{day:02}").cast("timestamp"))

    batches = [event(1, "org_role_remove", 3), event(2, "org_role_set", 2, role="admin"), event(3, "credit_add", 5, amount=10.0),
               event(3, "credit_add", 5, amount=10.0), event(4, "credit_set", 4, amount=1.0), event(5, "credit_add", 1, amount=100.0)]
    for batch in batches:
        batch.write.mode("append").parquet(f"{scratch_dir}/events")
        follow_account_events(spark, f"{scratch_dir}/events", keys, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint")
    assert stored_table(spark, f"{scratch_dir}/store/organization_roles").count() == 0
    assert [row["total"] for row in stored_table(spark, f"{scratch_dir}/store/credits").collect()] == [11.0]


def test_lasting_events_keep_what_counts(spark):
    events = spark.read.parquet(os.path.join(data_root(), "sf0.01", "account_events.parquet"))
    kept = lasting_events(events)
    assert kept.count() < events.count()
    assert rows(accounts.org_roles(kept)) == rows(accounts.org_roles(events))


def test_statements_close_where_the_next_month_opens(spark, scratch_dir):
    base, store = os.path.join(data_root(), "sf0.01"), f"{scratch_dir}/statements"
    first = statements.monthly_account_statements(spark, base, store)
    again = statements.monthly_account_statements(spark, base, store)
    assert rows(first) == rows(again) == rows(stored_table(spark, store))
    months = {}
    for row in again.orderBy("month").collect():
        assert row["closing"] == pytest.approx(row["opening"] + row["added"] - row["consumed"])
        assert row["opening"] == pytest.approx(months.get((row["account_type"], row["account_id"]), 0))
        months[row["account_type"], row["account_id"]] = row["closing"]
    balances = {(row["owner_type"], row["owner_id"]): row["remaining"] for row in accounts.apply_credit_changes(spark, base).collect()}
    assert {account: months[account] for account in balances} == pytest.approx(balances)


def test_requests_of_unknown_keys_are_reported(spark):
    base = os.path.join(data_root(), "sf0.01")
    hits, keys = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("hits", "api_keys"))
    billed = statements.monthly_account_statements(spark, base).agg(F.sum("requests")).first()[0]
    unbilled = statements.unbilled_requests(spark, base).agg(F.coalesce(F.sum("requests"), F.lit(0))).first()[0]
    assert billed + unbilled == statements.monthly_requests(hits).agg(F.sum("consumed")).first()[0]


def test_an_unfinished_write_is_not_read(spark, scratch_dir):
    path = f"{scratch_dir}/table-{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError):
        stored_table(spark, path)
    replace_table(spark.range(3), path)
    os.makedirs(f"{path}/version=2")
    assert stored_table(spark, path).count() == 3
    assert replace_table(spark.range(4), path).count() == 4
    assert newest_version(spark, path) == 3
