"""Membership, permission and credit state rebuilt from the account event log.

Every replay is written as "latest event per key" aggregates (``max_by`` on
(created_at, event_id), a partial aggregate) plus anti-conditions on later
delete events, instead of a sequential per-row procedure.  A hot key (one
user or organisation holding a third of all events) therefore costs one
combined row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapweave.sources.tables import read_table


def event_order() -> Column:
    """Replay order of account events: created_at, then event_id."""
    return F.struct(F.col("created_at"), F.col("event_id"))


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event_id, with a lower-cased, trimmed ``etype``."""
    return (events.dropDuplicates(["event_id"])
            .withColumn("etype", F.lower(F.trim("event_type")))
            .withColumn("ord", event_order()))


def _role(c: str = "role") -> Column:
    return F.lower(F.trim(F.col(c)))


# ---------------------------------------------------------------------------
# Roles

def _latest_set(events: DataFrame, etype: str, keys: list[str], extra: list[str]) -> DataFrame:
    cond = F.col("etype") == etype
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    sets = events.where(cond)
    packed = F.struct(F.col("ord"), _role().alias("role"), F.col("created_at"),
                      *[F.col(c) for c in extra])
    agg = sets.groupBy(*keys).agg(F.max_by(packed, F.col("ord")).alias("s"))
    return agg.select(*keys, F.col("s.ord").alias("set_ord"), F.col("s.role").alias("role"),
                      F.col("s.created_at").alias("assigned_at"),
                      *[F.col(f"s.{c}").alias(c) for c in extra])


def _latest(events: DataFrame, etypes: list[str], keys: list[str], name: str) -> DataFrame:
    cond = F.col("etype").isin(etypes)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond).groupBy(*keys).agg(F.max("ord").alias(name))


def org_roles(events: DataFrame, include_leave: bool = True) -> DataFrame:
    """Current organisation roles: (organization_id, user_id, role, assigned_at)."""
    ev = clean_events(events)
    keys = ["organization_id", "user_id"]
    sets = _latest_set(ev, "org_role_set", keys, [])
    deletes = ["org_role_remove"] + (["member_leave"] if include_leave else [])
    dels = _latest(ev, deletes, keys, "del_ord")
    out = sets.join(dels, keys, "left").where(F.col("del_ord").isNull()
                                              | (F.col("del_ord") < F.col("set_ord")))
    return out.select("organization_id", "user_id", "role", "assigned_at")


def project_roles(events: DataFrame, include_leave: bool = True) -> DataFrame:
    """Current project roles: (project_id, user_id, organization_id, role, assigned_at)."""
    ev = clean_events(events)
    keys = ["project_id", "user_id"]
    sets = _latest_set(ev, "project_role_set", keys, ["organization_id"])
    removes = _latest(ev, ["project_role_remove"], keys, "rm_ord")
    out = sets.join(removes, keys, "left").where(F.col("rm_ord").isNull()
                                                 | (F.col("rm_ord") < F.col("set_ord")))
    if include_leave:
        leaves = _latest(ev, ["member_leave"], ["organization_id", "user_id"], "leave_ord")
        out = out.join(leaves, ["organization_id", "user_id"], "left").where(
            F.col("leave_ord").isNull() | (F.col("leave_ord") < F.col("set_ord")))
    return out.select("project_id", "user_id", "organization_id", "role", "assigned_at")


def apply_role_changes(spark: SparkSession, base: str) -> DataFrame:
    """Both role tables in one scope-keyed result."""
    events = read_table(spark, base, "account_events")
    orgs = org_roles(events).select(
        F.lit("organization").alias("scope"), F.col("organization_id").alias("scope_id"),
        "user_id", "organization_id", F.lit(None).cast("bigint").alias("project_id"),
        "role", "assigned_at")
    projects = project_roles(events).select(
        F.lit("project").alias("scope"), F.col("project_id").cast("string").alias("scope_id"),
        "user_id", "organization_id", "project_id", "role", "assigned_at")
    return orgs.unionByName(projects)


# ---------------------------------------------------------------------------
# Credits

def credit_events(events: DataFrame) -> DataFrame:
    """Credit events that change an owner's credits, each once: ``(owner_type, owner_id, etype, amount, created_at, ord)``."""
    ev = clean_events(events).where(
        F.col("etype").isin("credit_add", "credit_set", "credit_consume")
        & F.col("amount").isNotNull()
        & (F.col("user_id").isNotNull() | F.col("organization_id").isNotNull()))
    return ev.select(
        F.when(F.col("user_id").isNotNull(), F.lit("user")).otherwise(F.lit("organization"))
        .alias("owner_type"),
        F.coalesce("user_id", "organization_id").alias("owner_id"),
        "etype", "amount", "created_at", "ord")


def credit_changes(events: DataFrame) -> DataFrame:
    """Per-owner balances from credit_add, credit_set and credit_consume events."""
    ev = credit_events(events)
    keys = ["owner_type", "owner_id"]
    last_set = (ev.where(F.col("etype") == "credit_set").groupBy(*keys)
                .agg(F.max_by("amount", "ord").alias("set_amount"), F.max("ord").alias("set_ord")))
    joined = ev.join(last_set, keys, "left")
    after_set = F.col("set_ord").isNull() | (F.col("ord") > F.col("set_ord"))
    out = joined.groupBy(*keys).agg(
        (F.coalesce(F.first("set_amount", ignorenulls=True), F.lit(0.0))
         + F.coalesce(F.sum(F.when((F.col("etype") == "credit_add") & after_set, F.col("amount"))),
                      F.lit(0.0))).alias("total"),
        F.coalesce(F.sum(F.when(F.col("etype") == "credit_consume", F.col("amount"))),
                   F.lit(0.0)).alias("consumed"),
        F.max("created_at").alias("updated_at"))
    return out.select(*keys, "total", "consumed", (F.col("total") - F.col("consumed")).alias("remaining"),
                      "updated_at")


def apply_credit_changes(spark: SparkSession, base: str) -> DataFrame:
    return credit_changes(read_table(spark, base, "account_events"))


def user_balances(events: DataFrame) -> DataFrame:
    return (credit_changes(events).where(F.col("owner_type") == "user")
            .select(F.col("owner_id").alias("user_id"), "total", "consumed", "remaining"))


def credit_balances(spark: SparkSession, base: str) -> DataFrame:
    """Balances of every owner, with zero rows for profiles without credit events."""
    balances = credit_changes(read_table(spark, base, "account_events"))
    users = read_table(spark, base, "profiles").select(
        F.lit("user").alias("owner_type"), F.col("user_id").alias("owner_id")).distinct()
    out = users.join(balances, ["owner_type", "owner_id"], "full")
    return out.select("owner_type", "owner_id",
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total", "consumed", "remaining")])


# ---------------------------------------------------------------------------
# API key endpoints

def key_endpoints(keys: DataFrame, events: DataFrame) -> DataFrame:
    """``keys`` with the endpoints that each allows after all additions and removals, and whether they changed."""
    keys = keys.withColumn("start", F.array_distinct(F.coalesce("allowed_endpoints", F.array().cast("array<string>"))))
    ev = clean_events(events).where(
        F.col("etype").isin("endpoint_add", "endpoint_remove")
        & F.col("key_id").isNotNull() & F.col("endpoint").isNotNull())
    last = ev.groupBy("key_id", "endpoint").agg(F.max_by("etype", "ord").alias("op"))
    per_key = last.groupBy("key_id").agg(
        F.collect_set(F.when(F.col("op") == "endpoint_add", F.col("endpoint"))).alias("adds"),
        F.collect_set(F.when(F.col("op") == "endpoint_remove", F.col("endpoint"))).alias("removes"))
    out = keys.join(per_key, "key_id", "left")
    empty = F.array().cast("array<string>")
    final = F.array_sort(F.array_except(F.array_union(F.col("start"), F.coalesce("adds", empty)),
                                        F.coalesce("removes", empty)))
    return (out.withColumn("allowed_endpoints", final).withColumn("changed", F.col("allowed_endpoints") != F.array_sort("start"))
            .drop("start", "adds", "removes"))


def apply_endpoint_changes(spark: SparkSession, base: str) -> DataFrame:
    found = key_endpoints(read_table(spark, base, "api_keys"), read_table(spark, base, "account_events"))
    return found.select("key_id", "allowed_endpoints", "changed")


# ---------------------------------------------------------------------------
# Membership views

def tenant_counts(spark: SparkSession, base: str) -> DataFrame:
    """Projects, organisations and users overall and per organisation."""
    roles = org_roles(read_table(spark, base, "account_events"))
    projects = read_table(spark, base, "projects")
    overall = roles.agg(F.count_distinct("organization_id").alias("orgs"),
                        F.count_distinct("user_id").alias("users"))
    n_projects = projects.agg(F.count(F.lit(1)).alias("projects"))
    all_row = n_projects.crossJoin(overall).select(F.lit("all").alias("scope"), "projects", "orgs",
                                                   "users")
    per_org_users = roles.groupBy("organization_id").agg(F.count(F.lit(1)).alias("users"))
    per_org_projects = projects.groupBy("organization_id").agg(F.count(F.lit(1)).alias("projects"))
    per_org = (per_org_users.join(per_org_projects, "organization_id", "left")
               .crossJoin(F.broadcast(overall.select("orgs")))
               .select(F.col("organization_id").alias("scope"),
                       F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
                       "orgs", "users"))
    return all_row.unionByName(per_org)


def memberships(spark: SparkSession, base: str) -> DataFrame:
    roles = org_roles(read_table(spark, base, "account_events"))
    profiles = read_table(spark, base, "profiles").select("user_id", "full_name", "email")
    return (roles.select("organization_id", "user_id", "role").distinct()
            .join(profiles, "user_id", "left")
            .select("organization_id", "user_id", "role", "full_name", "email"))


def role_claims(spark: SparkSession, base: str) -> DataFrame:
    """Per user, organisation id → sorted distinct roles."""
    roles = org_roles(read_table(spark, base, "account_events")).where(F.col("role").isNotNull())
    per_org = roles.groupBy("user_id", "organization_id").agg(
        F.array_sort(F.collect_set("role")).alias("roles"))
    return per_org.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("organization_id", "roles"))).alias("claims"))


def _grants(events: DataFrame) -> DataFrame:
    """Latest grant_set per (level, scope, permission)."""
    ev = clean_events(events).where((F.col("etype") == "grant_set") & F.col("permission").isNotNull())
    ev = ev.withColumn("glevel", F.lower(F.trim("level"))).withColumn("grole", _role())
    return ev


def role_catalog(spark: SparkSession, base: str) -> DataFrame:
    g = _grants(read_table(spark, base, "account_events")).where(
        (F.col("glevel") == "role") & F.col("organization_id").isNotNull() & F.col("grole").isNotNull())
    latest = g.groupBy("organization_id", "grole", "permission").agg(
        F.max_by("is_granted", "ord").alias("is_granted"))
    return latest.groupBy("organization_id", F.col("grole").alias("role")).agg(
        F.array_sort(F.collect_list(F.struct("permission", "is_granted"))).alias("grants"))


PERMISSIONS = ["project.read", "project.write", "project.share", "project.delete", "layer.export",
               "layer.publish", "workflow.run", "billing.view", "members.manage"]


def _permission_levels(spark: SparkSession, base: str) -> DataFrame:
    events = read_table(spark, base, "account_events")
    projects = read_table(spark, base, "projects").select("project_id",
                                                         F.col("organization_id").alias("org"))
    members = (project_roles(events).select("project_id", "user_id", F.col("role").alias("mrole"))
               .join(projects, "project_id", "inner"))
    req = members.withColumn("permission", F.explode(F.array(*[F.lit(p) for p in PERMISSIONS])))
    g = _grants(events)

    def latest(level: str, keys: list[tuple[str, str]], name: str) -> DataFrame:
        cond = F.col("glevel") == level
        for src, _ in keys:
            cond = cond & F.col(src).isNotNull()
        sel = g.where(cond)
        return (sel.groupBy(*[F.col(s).alias(d) for s, d in keys], "permission")
                .agg(F.max_by("is_granted", "ord").alias(name)))

    user_g = latest("user", [("user_id", "user_id"), ("project_id", "project_id")], "g_user")
    role_g = latest("role", [("organization_id", "org"), ("grole", "mrole")], "g_role")
    proj_g = latest("project", [("project_id", "project_id")], "g_project")
    org_g = latest("organization", [("organization_id", "org")], "g_org")
    return (req.join(user_g, ["user_id", "project_id", "permission"], "left")
            .join(role_g, ["org", "mrole", "permission"], "left")
            .join(proj_g, ["project_id", "permission"], "left")
            .join(org_g, ["org", "permission"], "left"))


def project_permissions(spark: SparkSession, base: str) -> DataFrame:
    """Each member's permissions from the first level that mentions them."""
    t = _permission_levels(spark, base)
    levels = [("g_user", "user"), ("g_role", "role"), ("g_project", "project"),
              ("g_org", "organization")]
    granted = F.coalesce(*[F.col(c) for c, _ in levels], F.lit(False))
    source = F.lit(None).cast("string")
    for c, name in reversed(levels):
        source = F.when(F.col(c).isNotNull(), F.lit(name)).otherwise(source)
    return t.select("project_id", "user_id", "permission", granted.alias("is_granted"),
                    source.alias("source_level"))


def access_audit(spark: SparkSession, base: str) -> DataFrame:
    """Allow or deny: a user-level grant is final, else any granting level allows."""
    t = _permission_levels(spark, base)
    any_true = F.coalesce(F.col("g_role"), F.lit(False)) | F.coalesce(F.col("g_project"), F.lit(False)) \
        | F.coalesce(F.col("g_org"), F.lit(False))
    allowed = F.when(F.col("g_user").isNotNull(), F.col("g_user")).otherwise(any_true)
    return t.select("project_id", "user_id", "permission", allowed.alias("allowed"))


def member_roster(spark: SparkSession, base: str, filter_name: str = "ka", filter_email: str = "",
                  filter_role: str = "", page: int = 1, page_size: int = 10) -> DataFrame:
    """One page of each organisation's member list with credits and project counts."""
    events = read_table(spark, base, "account_events")
    roles = org_roles(events)
    profiles = read_table(spark, base, "profiles").select("user_id", "full_name", "email")
    balances = user_balances(events)
    projects = (read_table(spark, base, "projects")
                .groupBy("organization_id", "user_id").agg(F.count(F.lit(1)).alias("project_count")))
    t = (roles.join(profiles, "user_id", "left").join(balances, "user_id", "left")
         .join(projects, ["organization_id", "user_id"], "left"))
    if filter_name:
        t = t.where(F.lower("full_name").contains(filter_name.lower()))
    if filter_email:
        t = t.where(F.lower("email").contains(filter_email.lower()))
    if filter_role:
        t = t.where(F.lower("role").contains(filter_role.lower()))
    totals = t.groupBy("organization_id").agg(F.count(F.lit(1)).alias("total_count"))
    w = Window.partitionBy("organization_id").orderBy(F.col("full_name").asc_nulls_last(),
                                                      F.col("user_id").asc())
    lo, hi = (max(page, 1) - 1) * page_size + 1, max(page, 1) * page_size
    # The filter on row_number becomes a per-partition group limit before the shuffle.
    paged = t.withColumn("row_no", F.row_number().over(w)).where(F.col("row_no").between(lo, hi))
    out = paged.join(totals, "organization_id", "inner")
    return out.select("organization_id", "user_id", "role", "full_name", "email",
                      *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total", "consumed", "remaining")],
                      F.coalesce("project_count", F.lit(0)).cast("long").alias("project_count"),
                      "total_count", F.col("row_no").cast("int")) \
        .withColumnRenamed("total", "credits")


def user_directory(spark: SparkSession, base: str, text: str = "ra", sort: str = "full_name",
                   page: int = 0, page_size: int = 10) -> DataFrame:
    """Search profiles by name or email; one page (from 0) with summed credits."""
    profiles = read_table(spark, base, "profiles").select("user_id", "full_name", "email")
    needle = text.lower()
    matched = profiles.where(F.lower("full_name").contains(needle) | F.lower("email").contains(needle))
    balances = user_balances(read_table(spark, base, "account_events"))
    t = matched.join(balances, "user_id", "left").select(
        "user_id", "full_name", "email",
        F.coalesce("total", F.lit(0.0)).alias("total_credits"),
        F.coalesce("consumed", F.lit(0.0)).alias("consumed_credits"),
        F.coalesce("remaining", F.lit(0.0)).alias("remaining_credits"))
    sort_col = sort if sort in t.columns else "full_name"
    order = [F.col(sort_col).asc_nulls_last(), F.col("user_id").asc()]
    start = page * page_size
    top = t.orderBy(*order).limit(start + page_size)
    # The page holds at most page_size rows, so numbering it in one task is bounded.
    numbered = top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")) \
        .where(F.col("position") >= start)
    total = matched.agg(F.count(F.lit(1)).alias("total_count"))
    return numbered.crossJoin(F.broadcast(total))


def visible_projects(spark: SparkSession, base: str) -> DataFrame:
    """User and project pairs the user may see, with the effective project role."""
    events = read_table(spark, base, "account_events")
    projects = read_table(spark, base, "projects").select(
        "project_id", "organization_id", "visibility", F.col("user_id").alias("owner_id"))
    proles = project_roles(events).select("project_id", "user_id", F.col("role").alias("project_role"))
    oroles = org_roles(events).select("organization_id", "user_id").distinct()
    with_role = proles.join(projects, "project_id", "inner")
    open_projects = projects.where(F.col("visibility").isin("internal", "public"))
    by_org = (open_projects.join(oroles, "organization_id", "inner")
              .join(proles.select("project_id", "user_id"), ["project_id", "user_id"], "left_anti")
              .withColumn("project_role", F.when(F.col("visibility") == "internal", F.lit("viewer"))))
    cols = ["user_id", "project_id", "project_role", "visibility", "owner_id"]
    return with_role.select(*cols).unionByName(by_org.select(*cols))


def project_sharing(spark: SparkSession, base: str) -> DataFrame:
    """Per project: users by role, their organisations, last saver name, share count."""
    events = read_table(spark, base, "account_events")
    projects = read_table(spark, base, "projects").select(
        "project_id", F.col("user_id").alias("owner_id"), "saved_by")
    proles = project_roles(events).select("project_id", "user_id", "role")
    oroles = org_roles(events).select("user_id", "organization_id").distinct()
    by_role = (proles.where(F.col("role").isNotNull()).groupBy("project_id", "role")
               .agg(F.array_sort(F.collect_set("user_id")).alias("users"))
               .groupBy("project_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("role", "users"))).alias("users_by_role")))
    orgs = (proles.select("project_id", "user_id").distinct().join(oroles, "user_id", "inner")
            .groupBy("project_id").agg(F.array_sort(F.collect_set("organization_id")).alias("member_orgs")))
    shared = (proles.join(projects.select("project_id", "owner_id"), "project_id", "inner")
              .where(F.col("user_id") != F.col("owner_id"))
              .groupBy("project_id").agg(F.count_distinct("user_id").alias("shared_with")))
    names = read_table(spark, base, "profiles").select(F.col("user_id").alias("saved_by"),
                                                       F.col("full_name").alias("saved_by_name"))
    out = (projects.join(by_role, "project_id", "left").join(orgs, "project_id", "left")
           .join(shared, "project_id", "left").join(names, "saved_by", "left"))
    return out.select(
        "project_id", "owner_id",
        F.coalesce("users_by_role", F.create_map().cast("map<string,array<string>>")).alias("users_by_role"),
        F.coalesce("member_orgs", F.array().cast("array<string>")).alias("member_orgs"),
        "saved_by_name", F.coalesce("shared_with", F.lit(0)).cast("long").alias("shared_with"))


def apply_reassignment(projects: DataFrame, project_role_table: DataFrame, org_role_table: DataFrame,
                       moves: DataFrame, leavers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Updated (projects, project roles, organisation roles) after hand-over ``moves``.

    Moved projects get their new owner, whose project role becomes owner;
    every leaver ``(organization_id, leaver_id)``, with projects or without, loses all roles in that
    organisation only.
    """
    m = moves.select("project_id", "organization_id", "leaver_id", "new_owner_id")
    new_projects = projects.join(m.select("project_id", "new_owner_id"), "project_id", "left") \
        .withColumn("user_id", F.coalesce("new_owner_id", "user_id")).drop("new_owner_id")
    leavers = leavers.select("organization_id", F.col("leaver_id").alias("user_id")).distinct()
    kept = project_role_table.join(leavers, ["organization_id", "user_id"], "left_anti") \
        .join(m.select("project_id", F.col("new_owner_id").alias("user_id")), ["project_id", "user_id"], "left_anti")
    owners = m.select("project_id", F.col("new_owner_id").alias("user_id"), "organization_id",
                      F.lit("owner").alias("role"), F.current_timestamp().alias("assigned_at"))
    new_project_roles = kept.unionByName(owners.select(*kept.columns))
    new_org_roles = org_role_table.join(leavers, ["organization_id", "user_id"], "left_anti")
    return new_projects, new_project_roles, new_org_roles


def leaving_members(events: DataFrame) -> DataFrame:
    """``(organization_id, leaver_id, heir_id)``, with the heir that the latest leave event names."""
    return (clean_events(events).where((F.col("etype") == "member_leave") & F.col("organization_id").isNotNull()
                                       & F.col("user_id").isNotNull())
            .groupBy("organization_id", F.col("user_id").alias("leaver_id"))
            .agg(F.max_by("heir_id", "ord").alias("heir_id")))


def reassign_projects(spark: SparkSession, base: str) -> DataFrame:
    """Hand each leaver's projects in an organisation to the heir, an editor or an admin."""
    events = read_table(spark, base, "account_events")
    leavers = leaving_members(events)
    oroles = org_roles(events, include_leave=False)
    admins = (oroles.where(F.col("role") == "admin").groupBy("organization_id")
              .agg(F.min("user_id").alias("admin_id")))
    proles = project_roles(events, include_leave=False)
    editors = proles.where(F.col("role") == "editor").select("project_id", F.col("user_id").alias("editor_id"))
    projects = read_table(spark, base, "projects").select(
        "project_id", "organization_id", F.col("user_id").alias("leaver_id"), "visibility")
    t = (projects.join(leavers, ["organization_id", "leaver_id"], "inner")
         .join(admins, "organization_id", "left"))
    first_editor = (t.select("project_id", "leaver_id").join(editors, "project_id", "inner")
                    .where(F.col("editor_id") != F.col("leaver_id"))
                    .groupBy("project_id").agg(F.min("editor_id").alias("editor_id")))
    t = t.join(first_editor, "project_id", "left")
    heir = F.col("heir_id").isNotNull()
    private = F.col("visibility") == "private"
    opened = F.col("visibility").isin("internal", "public")
    new_owner = (F.when(heir, F.col("heir_id"))
                 .when(opened, F.col("admin_id"))
                 .when(private, F.coalesce("editor_id", "admin_id")))
    reason = (F.when(heir, F.lit("heir"))
              .when(opened, F.lit("admin"))
              .when(private & F.col("editor_id").isNotNull(), F.lit("editor"))
              .when(private, F.lit("admin")))
    out = t.select("project_id", "organization_id", "leaver_id", new_owner.alias("new_owner_id"),
                   reason.alias("reason"))
    return out.where(F.col("new_owner_id").isNotNull())


def org_endpoint_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits per organisation member, key and path; a key without hits gives one zero row."""
    events = read_table(spark, base, "account_events")
    members = org_roles(events).select("organization_id", "user_id").distinct()
    profiles = read_table(spark, base, "profiles").select("user_id", "full_name")
    keys = read_table(spark, base, "api_keys").select("organization_id", "user_id", "api_key")
    member_keys = members.join(profiles, "user_id", "inner").join(keys, ["organization_id", "user_id"],
                                                                  "inner")
    per_key = (read_table(spark, base, "hits").where(F.col("api_key").isNotNull())
               .groupBy("api_key", "path").agg(F.count(F.lit(1)).alias("hit_count")))
    out = member_keys.join(per_key, "api_key", "left")
    return out.select("organization_id", "user_id", "full_name", "api_key", "path",
                      F.coalesce("hit_count", F.lit(0)).cast("long").alias("hit_count"))


# ---------------------------------------------------------------------------
# Profiles

# Public webmail domains: users of these are not grouped into a domain organisation.
WEBMAIL_DOMAINS = ["gmail.com", "yahoo.com", "hotmail.com", "outlook.com", "live.com",
                   "postbox.example", "mailhub.example", "inbox.test", "letters.test",
                   "webpost.example"]


def derive_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Display names from emails, personal organisations and email-domain organisations."""
    p = read_table(spark, base, "profiles")
    email = F.lower(F.trim("email"))
    at = F.instr(email, "@")
    local = F.when(at > 0, F.substring_index(email, "@", 1)).otherwise(email)
    derived = F.initcap(F.translate(local, "._", "  "))
    name = F.when(F.col("full_name").isNotNull() & (F.length("full_name") > 0), F.col("full_name")) \
        .otherwise(derived)
    domain = F.when(at > 0, F.expr("substr(lower(trim(email)), instr(lower(trim(email)), '@') + 1)"))
    t = p.select("user_id", "created_at", name.alias("full_name"), domain.alias("domain"))
    company = F.col("domain").isNotNull() & ~F.col("domain").isin(WEBMAIL_DOMAINS)
    t = t.withColumn("domain_org", F.when(company, F.substring_index("domain", ".", 1)))
    firsts = (t.where(company).groupBy("domain")
              .agg(F.min_by("user_id", F.struct("created_at", "user_id")).alias("first_user")))
    out = t.join(firsts, "domain", "left")
    return out.select("user_id", "full_name",
                      F.concat(F.col("full_name"), F.lit("'s Org")).alias("personal_org"),
                      "domain", "domain_org",
                      F.coalesce(F.col("first_user") == F.col("user_id"), F.lit(False))
                      .alias("is_domain_admin"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names), used as tests.

_EVENTS_SQL = """
WITH ev AS (SELECT *, lower(trim(event_type)) AS et FROM (
              SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY created_at) AS dup FROM account_events)
            WHERE dup = 1)
"""

ROLE_TABLES_DUCKDB_SQL = _EVENTS_SQL + """
, oset AS (SELECT * FROM ev WHERE et = 'org_role_set' AND organization_id IS NOT NULL AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY organization_id, user_id ORDER BY created_at DESC, event_id DESC) = 1),
  odel AS (SELECT organization_id, user_id, created_at, event_id FROM ev
           WHERE et IN ('org_role_remove', 'member_leave') AND organization_id IS NOT NULL AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY organization_id, user_id ORDER BY created_at DESC, event_id DESC) = 1),
  pset AS (SELECT * FROM ev WHERE et = 'project_role_set' AND project_id IS NOT NULL AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY project_id, user_id ORDER BY created_at DESC, event_id DESC) = 1),
  pdel AS (SELECT project_id, user_id, created_at, event_id FROM ev
           WHERE et = 'project_role_remove' AND project_id IS NOT NULL AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY project_id, user_id ORDER BY created_at DESC, event_id DESC) = 1),
  leave AS (SELECT organization_id, user_id, created_at, event_id FROM ev
            WHERE et = 'member_leave' AND organization_id IS NOT NULL AND user_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY organization_id, user_id ORDER BY created_at DESC, event_id DESC) = 1)
SELECT 'organization' AS scope, s.organization_id AS scope_id, s.user_id, s.organization_id,
       CAST(NULL AS BIGINT) AS project_id, lower(trim(s.role)) AS role, s.created_at AS assigned_at
FROM oset s LEFT JOIN odel d USING (organization_id, user_id)
WHERE d.created_at IS NULL OR d.created_at < s.created_at OR (d.created_at = s.created_at AND d.event_id < s.event_id)
UNION ALL
SELECT 'project', CAST(s.project_id AS VARCHAR), s.user_id, s.organization_id, s.project_id,
       lower(trim(s.role)), s.created_at
FROM pset s LEFT JOIN pdel d USING (project_id, user_id)
LEFT JOIN leave l ON l.organization_id = s.organization_id AND l.user_id = s.user_id
WHERE (d.created_at IS NULL OR d.created_at < s.created_at OR (d.created_at = s.created_at AND d.event_id < s.event_id))
  AND (l.created_at IS NULL OR l.created_at < s.created_at OR (l.created_at = s.created_at AND l.event_id < s.event_id))
"""

CREDIT_BALANCES_REPLAY_DUCKDB_SQL = _EVENTS_SQL + """
, c AS (SELECT CASE WHEN user_id IS NOT NULL THEN 'user' ELSE 'organization' END AS owner_type,
               coalesce(user_id, organization_id) AS owner_id, et, amount, created_at, event_id
        FROM ev WHERE et IN ('credit_add', 'credit_set', 'credit_consume') AND amount IS NOT NULL
          AND coalesce(user_id, organization_id) IS NOT NULL),
  ls AS (SELECT owner_type, owner_id, amount AS set_amount, created_at AS set_at, event_id AS set_id FROM c
         WHERE et = 'credit_set'
         QUALIFY row_number() OVER (PARTITION BY owner_type, owner_id ORDER BY created_at DESC, event_id DESC) = 1)
SELECT c.owner_type, c.owner_id,
       coalesce(max(ls.set_amount), 0.0)
         + coalesce(sum(CASE WHEN c.et = 'credit_add' AND (ls.set_at IS NULL OR c.created_at > ls.set_at
                         OR (c.created_at = ls.set_at AND c.event_id > ls.set_id)) THEN c.amount END), 0.0) AS total,
       coalesce(sum(CASE WHEN c.et = 'credit_consume' THEN c.amount END), 0.0) AS consumed,
       coalesce(max(ls.set_amount), 0.0)
         + coalesce(sum(CASE WHEN c.et = 'credit_add' AND (ls.set_at IS NULL OR c.created_at > ls.set_at
                         OR (c.created_at = ls.set_at AND c.event_id > ls.set_id)) THEN c.amount END), 0.0)
         - coalesce(sum(CASE WHEN c.et = 'credit_consume' THEN c.amount END), 0.0) AS remaining,
       max(c.created_at) AS updated_at
FROM c LEFT JOIN ls USING (owner_type, owner_id)
GROUP BY 1, 2
"""

MEMBERSHIP_PROFILES_DUCKDB_SQL = "WITH r AS (" + ROLE_TABLES_DUCKDB_SQL + """)
SELECT DISTINCT r.organization_id, r.user_id, r.role, p.full_name, p.email
FROM r LEFT JOIN profiles p ON p.user_id = r.user_id
WHERE r.scope = 'organization'
"""

TENANT_COUNTS_DUCKDB_SQL = "WITH r AS (" + ROLE_TABLES_DUCKDB_SQL + """), o AS (SELECT * FROM r WHERE scope = 'organization'),
  tot AS (SELECT count(DISTINCT organization_id) AS orgs, count(DISTINCT user_id) AS users FROM o)
SELECT 'all' AS scope, (SELECT count(*) FROM projects) AS projects, orgs, users FROM tot
UNION ALL
SELECT o.organization_id, (SELECT count(*) FROM projects p WHERE p.organization_id = o.organization_id),
       (SELECT orgs FROM tot), count(*)
FROM o GROUP BY o.organization_id
"""

ALL_CREDIT_BALANCES_DUCKDB_SQL = "WITH b AS (" + CREDIT_BALANCES_REPLAY_DUCKDB_SQL + """),
  u AS (SELECT DISTINCT 'user' AS owner_type, user_id AS owner_id FROM profiles)
SELECT coalesce(u.owner_type, b.owner_type) AS owner_type, coalesce(u.owner_id, b.owner_id) AS owner_id,
       coalesce(b.total, 0.0) AS total, coalesce(b.consumed, 0.0) AS consumed, coalesce(b.remaining, 0.0) AS remaining
FROM u FULL OUTER JOIN b ON u.owner_type = b.owner_type AND u.owner_id = b.owner_id
"""

PROFILE_SEARCH_PAGE_DUCKDB_SQL = "WITH b AS (" + CREDIT_BALANCES_REPLAY_DUCKDB_SQL + """),
  m AS (SELECT user_id, full_name, email FROM profiles
        WHERE contains(lower(full_name), 'ra') OR contains(lower(email), 'ra')),
  t AS (SELECT count(*) AS total_count FROM m)
SELECT m.user_id, m.full_name, m.email, coalesce(b.total, 0.0) AS total_credits,
       coalesce(b.consumed, 0.0) AS consumed_credits, coalesce(b.remaining, 0.0) AS remaining_credits,
       CAST(row_number() OVER (ORDER BY m.full_name ASC NULLS LAST, m.user_id) - 1 AS INTEGER) AS position,
       t.total_count
FROM m LEFT JOIN b ON b.owner_type = 'user' AND b.owner_id = m.user_id CROSS JOIN t
QUALIFY position < 10
"""

KEY_ENDPOINT_REPLAY_DUCKDB_SQL = _EVENTS_SQL + """
, last AS (SELECT key_id, endpoint, et FROM ev
           WHERE et IN ('endpoint_add', 'endpoint_remove') AND key_id IS NOT NULL AND endpoint IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key_id, endpoint ORDER BY created_at DESC, event_id DESC) = 1),
  per AS (SELECT key_id, list(endpoint) FILTER (WHERE et = 'endpoint_add') AS adds,
                 list(endpoint) FILTER (WHERE et = 'endpoint_remove') AS removes FROM last GROUP BY key_id),
  k AS (SELECT key_id, list_sort(list_distinct(coalesce(allowed_endpoints, []))) AS start FROM api_keys),
  f AS (SELECT k.key_id, k.start,
               list_sort(list_distinct(list_concat(
                 list_filter(k.start, lambda e: NOT list_contains(coalesce(p.removes, []), e)),
                 coalesce(p.adds, [])))) AS final
        FROM k LEFT JOIN per p ON p.key_id = k.key_id)
SELECT key_id, final AS allowed_endpoints, final <> start AS changed FROM f
"""

DOMAIN_PROFILES_DUCKDB_SQL = """
WITH p AS (SELECT user_id, created_at, full_name AS stored, lower(trim(email, ' ')) AS em FROM profiles),
  d AS (SELECT user_id, created_at,
               CASE WHEN stored IS NOT NULL AND length(stored) > 0 THEN stored
                    ELSE array_to_string(list_transform(string_split(
                           translate(CASE WHEN strpos(em, '@') > 0 THEN split_part(em, '@', 1) ELSE em END, '._', '  '),
                           ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END AS full_name,
               CASE WHEN strpos(em, '@') > 0 THEN substr(em, strpos(em, '@') + 1) END AS domain
        FROM p),
  c AS (SELECT *, domain IS NOT NULL AND domain NOT IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com',
          'live.com', 'postbox.example', 'mailhub.example', 'inbox.test', 'letters.test', 'webpost.example')
          AS company FROM d),
  firsts AS (SELECT domain, arg_min(user_id, (created_at, user_id)) AS first_user FROM c WHERE company GROUP BY domain)
SELECT c.user_id, c.full_name, c.full_name || '''s Org' AS personal_org, c.domain,
       CASE WHEN c.company THEN split_part(c.domain, '.', 1) END AS domain_org,
       coalesce(f.first_user = c.user_id, false) AS is_domain_admin
FROM c LEFT JOIN firsts f ON f.domain = c.domain
"""

ROLE_GRANT_CATALOG_DUCKDB_SQL = _EVENTS_SQL + """
, g AS (SELECT organization_id, lower(trim(role)) AS role, permission, is_granted FROM ev
        WHERE et = 'grant_set' AND lower(trim(level)) = 'role' AND organization_id IS NOT NULL
          AND role IS NOT NULL AND permission IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY organization_id, lower(trim(role)), permission
                                   ORDER BY created_at DESC, event_id DESC) = 1)
SELECT organization_id, role, list(struct_pack(permission := permission, is_granted := is_granted)
                                   ORDER BY permission) AS grants
FROM g GROUP BY organization_id, role
"""

ROLE_CLAIMS_DUCKDB_SQL = "WITH r AS (" + ROLE_TABLES_DUCKDB_SQL + """),
  o AS (SELECT user_id, organization_id, list_sort(list_distinct(list(role))) AS roles FROM r
        WHERE scope = 'organization' AND role IS NOT NULL GROUP BY user_id, organization_id)
SELECT user_id, map_from_entries(list(struct_pack(k := organization_id, v := roles))) AS claims FROM o GROUP BY user_id
"""
