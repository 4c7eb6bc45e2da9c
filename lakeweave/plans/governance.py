"""Governance checks over tag, catalog and entitlement tables, and per-user views.

Each check is a query over ordinary tables; the report collects eight named results
(``name, passed, detail``) and fails the run if any failed.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.operators.governance import (
    COUNTRY_FILTER_EXEMPT,
    NAME_MASK_EXEMPT,
    PII_MASK,
    PII_MASK_EXEMPT,
    REGION_COLUMN,
    REGION_FILTER_EXEMPT,
    Entitlements,
    TableRef,
    decide_access,
    effective_tags,
    governed_read,
    mask_columns,
    table_policy_tags,
)
from lakeweave.plans.reports import COUNTRY_VOCABULARY, money_sum
from lakeweave.session import computed_once

REQUIRED_TABLE_TAGS = ("owner_team", "data_sensitivity")
SKIPPED_TABLE_PATTERNS = ("__materialization%", "event_log%")

# Columns expected to carry the PII classification tag: (schema, table, column).
EXPECTED_PII_COLUMNS = (
    ("bronze", "raw_customers", "customer_address"),
    ("silver", "silver_customers", "customer_address"),
    ("gold", "dim_customers", "customer_address"),
)
# Of those, the ones that the governance report requires.
REPORTED_PII_COLUMNS = (
    ("bronze", "raw_customers", "customer_address"),
    ("silver", "silver_customers", "customer_address"),
)
# Objects the governance setup must contain.
REQUIRED_POLICIES = ("pii_column_mask", "region_row_filter")
REQUIRED_FUNCTIONS = ("mask_pii_fn", "filter_by_region_fn")
AUDIT_TABLE = ("audit", "audit_logs")
REQUIRED_AUDIT_COLUMNS = ("log_id", "pipeline_name", "execution_status", "start_time", "log_timestamp")

# Users whose masking is verified at run time.
VERIFIED_USERS = (
    "etl@example.com",
    "ca@example.com",
    "mx@example.com",
    "admin@example.com",
    "audit@example.com",
    "guest@example.com",
)


class GovernanceCheckFailed(RuntimeError):
    pass


def tag_compliance_audit(catalog_objects: DataFrame, object_tags: DataFrame, schema: str = "gold") -> DataFrame:
    """Tables of ``schema`` lacking a required tag, with each tag's value or MISSING."""
    tables = (
        catalog_objects.filter(
            (F.col("table_schema") == schema) & ~F.col("object_type").isin("FUNCTION", "POLICY")
        )
        .filter(~F.col("table_name").like(SKIPPED_TABLE_PATTERNS[0]) & ~F.col("table_name").like(SKIPPED_TABLE_PATTERNS[1]))
        .select("table_name")
        .distinct()
    )
    tags = effective_tags(object_tags).filter(
        (F.col("schema_name") == schema) & F.col("column_name").isNull() & F.col("tag_name").isin(*REQUIRED_TABLE_TAGS)
    )
    per_table = tags.groupBy("table_name").agg(
        *[F.max_by(F.when(F.col("tag_name") == t, F.col("tag_value")), F.when(F.col("tag_name") == t, F.col("set_at"))).alias(t) for t in REQUIRED_TABLE_TAGS]
    )
    joined = tables.join(per_table, "table_name", "left")
    out = joined.select(
        "table_name",
        F.coalesce(F.col("owner_team"), F.lit("MISSING")).alias("owner_team_status"),
        F.coalesce(F.col("data_sensitivity"), F.lit("MISSING")).alias("data_sensitivity_status"),
    )
    return out.filter((F.col("owner_team_status") == "MISSING") | (F.col("data_sensitivity_status") == "MISSING")).orderBy(
        "table_name"
    )


def _effective_by_object(object_tags: DataFrame) -> DataFrame:
    """Effective tag per (schema, table, column, tag), whatever the catalog."""
    keys = ["schema_name", "table_name", "column_name", "tag_name"]
    eff = effective_tags(object_tags)
    return eff.groupBy(*keys).agg(F.max(F.struct("set_at", "tag_value")).alias("_l")).select(
        *keys, F.col("_l.tag_value").alias("tag_value")
    )


def pii_tag_coverage(object_tags: DataFrame, expected=EXPECTED_PII_COLUMNS) -> DataFrame:
    """Expected PII columns whose effective classification tag is not PII (or absent)."""
    spark = object_tags.sparkSession
    wanted = spark.createDataFrame(list(expected), "schema_name string, table_name string, column_name string")
    pii = _effective_by_object(object_tags).filter(
        (F.col("tag_name") == "classification") & (F.col("tag_value") == "PII") & F.col("column_name").isNotNull()
    ).select("schema_name", "table_name", "column_name")
    return wanted.join(pii, ["schema_name", "table_name", "column_name"], "left_anti")


def required_objects_check(
    catalog_objects: DataFrame,
    policies=REQUIRED_POLICIES,
    functions=REQUIRED_FUNCTIONS,
    audit_table=AUDIT_TABLE,
    audit_columns=REQUIRED_AUDIT_COLUMNS,
) -> DataFrame:
    """Required policies, functions and audit columns missing from the catalog."""
    spark = catalog_objects.sparkSession
    required = spark.createDataFrame(
        [("policy", p) for p in policies] + [("function", f) for f in functions] + [("column", c) for c in audit_columns],
        "kind string, name string",
    )
    present_objects = catalog_objects.filter(F.col("object_type").isin("POLICY", "FUNCTION")).select(
        F.when(F.col("object_type") == "POLICY", F.lit("policy")).otherwise(F.lit("function")).alias("kind"),
        F.col("table_name").alias("name"),
    )
    present_columns = catalog_objects.filter(
        (F.col("table_schema") == audit_table[0]) & (F.col("table_name") == audit_table[1]) & F.col("column_name").isNotNull()
    ).select(F.lit("column").alias("kind"), F.col("column_name").alias("name"))
    present = present_objects.unionByName(present_columns).distinct()
    return required.join(present, ["kind", "name"], "left_anti")


def mask_verification(
    customers: DataFrame,
    object_tags: DataFrame,
    grants: DataFrame,
    users=VERIFIED_USERS,
    ref: TableRef = TableRef("silver", "silver_customers"),
    column: str = "customer_address",
) -> DataFrame:
    """For each user, every row's address as the masking operator returns it, beside the
    real one.

    Exempt users must see the real value (NULL equal to NULL); others must see the mask.
    """
    ents = Entitlements(grants)
    tags = effective_tags(object_tags)
    results = []
    for user in users:
        decision = decide_access(customers, ref, user, tags, ents)
        seen = customers.withColumn("_real", F.col(column))
        if not decision.pii_exempt:
            seen = mask_columns(seen, decision.pii_columns, PII_MASK)
        expected = F.col("_real") if decision.pii_exempt else F.lit(PII_MASK)
        wrong = F.count_if(~F.col(column).eqNullSafe(expected))
        none = F.lit(0).cast("long")
        results.append(
            seen.agg(F.count(F.lit(1)).alias("rows_checked"), wrong.alias("wrong")).select(
                F.lit(user).alias("user_email"),
                F.lit(decision.pii_exempt).alias("exempt"),
                "rows_checked",
                (none if decision.pii_exempt else F.col("wrong")).alias("leaked"),
                (F.col("wrong") if decision.pii_exempt else none).alias("wrongly_masked"),
            )
        )
    return reduce(DataFrame.unionByName, results).withColumn("passed", (F.col("leaked") == 0) & (F.col("wrongly_masked") == 0))


def governance_report(
    spark: SparkSession,
    catalog_objects: DataFrame,
    object_tags: DataFrame,
    grants: DataFrame,
    silver_customers: DataFrame,
) -> DataFrame:
    """Eight named pass or fail results. A check passes if it has no finding; ``detail``
    counts the findings and names the first."""
    of_object = {("policy", name): f"ABAC policy: {name}" for name in REQUIRED_POLICIES}
    of_object |= {("function", name): f"UDF: {name}" for name in REQUIRED_FUNCTIONS}
    of_object |= {("column", name): "audit_logs table" for name in REQUIRED_AUDIT_COLUMNS}
    objects = spark.createDataFrame([(*key, check) for key, check in of_object.items()], "kind string, name string, check_name string")
    findings = [
        pii_tag_coverage(object_tags, REPORTED_PII_COLUMNS).select(
            F.lit("PII column tags").alias("check_name"), F.concat_ws(".", "schema_name", "table_name", "column_name").alias("finding")
        ),
        tag_compliance_audit(catalog_objects, object_tags).select(F.lit("Gold structural compliance"), "table_name"),
        required_objects_check(catalog_objects).join(objects, ["kind", "name"]).select("check_name", "name"),
        mask_verification(silver_customers, object_tags, grants, users=("guest@example.com",))
        .where(~F.col("passed"))
        .select(F.lit("Runtime: masking enforced"), "user_email"),
    ]
    found = reduce(DataFrame.union, findings).groupBy("check_name").agg(F.count("*").alias("n"), F.min("finding").alias("first"))
    names = ["PII column tags", "Gold structural compliance", *dict.fromkeys(of_object.values()), "Runtime: masking enforced"]
    checks = spark.createDataFrame([(name,) for name in names], "check_name string")
    return checks.join(found, "check_name", "left").select(
        "check_name",
        F.col("n").isNull().alias("passed"),
        F.when(F.col("n").isNull(), "in order").otherwise(F.format_string("%d to mend, first %s", "n", "first")).alias("detail"),
    )


def enforce(report: DataFrame) -> DataFrame:
    """Raise after reporting if any check failed; return the report otherwise."""
    failed = [r["check_name"] for r in report.filter(~F.col("passed")).collect()]
    if failed:
        raise GovernanceCheckFailed(f"{len(failed)} governance checks failed: {failed}")
    return report


def visible_rows_by_country(
    tables: dict, user: str, object_tags: DataFrame, grants: DataFrame
) -> DataFrame:
    """Rows of each governed table the user can see, per country value.

    ``tables`` maps a table name to (DataFrame, TableRef, country column).
    """
    ents = Entitlements(grants)
    tags = effective_tags(object_tags)
    parts = []
    for name, (df, ref, country_col) in tables.items():
        view = governed_read(df, ref, user, tags, ents)
        parts.append(
            view.groupBy(F.col(country_col).alias("country")).agg(F.count(F.lit(1)).cast("long").alias("visible_rows")).select(
                F.lit(name).alias("table_name"), "country", "visible_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("table_name").asc(), F.col("country").asc_nulls_first())


def _visible_counts(df: DataFrame, ref: TableRef, tags, grants: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``df`` each user sees under the row filters, for all users at once.

    The table is reduced to row counts per combination of filter-column values in one
    scan. Users are grouped by which filters they are exempt from; for each group, the
    combinations are joined to the user's values of the first filter column they are
    subject to and semi-joined on the others, so every emitted row is a combination the
    user can see. No per-user job, no product of users and rows, and no pairing of a
    user's values with each other.
    """
    table_tags = {
        (r["column_name"], r["tag_name"]): r["tag_value"]
        for r in tags.filter((F.col("schema_name") == ref.schema) & (F.col("table_name") == ref.table)).collect()
    }
    country_cols = (
        [c for c in df.columns if (c, "data_country") in table_tags] if (None, "data_country") in table_tags else []
    )
    region_cols = [REGION_COLUMN] if REGION_COLUMN in df.columns else []
    filter_cols = country_cols + region_cols
    kinds = ["country"] * len(country_cols) + ["region"] * len(region_cols)
    keys = [f"_f{i}" for i in range(len(filter_cols))]
    combos = computed_once(df.groupBy(*[F.col(c).alias(k) for c, k in zip(filter_cols, keys)]).agg(F.count(F.lit(1)).alias("_n")))
    total = combos.agg(F.sum("_n")).scalar()

    def members(groups):
        g = grants.filter((F.col("grant_type") == "group") & F.col("grant_value").isin(list(groups)))
        return g.select("user_email").distinct()

    exempt = {"country": members(COUNTRY_FILTER_EXEMPT), "region": members(REGION_FILTER_EXEMPT)}

    def values(kind, key):
        return (
            grants.filter((F.col("grant_type") == kind) & F.col("grant_value").isNotNull())
            .select("user_email", F.col("grant_value").alias(key))
            .distinct()
        )

    flags = users.select("user_email")
    for kind in sorted(set(kinds)):
        flags = flags.join(exempt[kind].withColumn(f"_x_{kind}", F.lit(True)), "user_email", "left")
    pieces = []
    for mask in range(1 << len(set(kinds))):
        exempt_kinds = {k for j, k in enumerate(sorted(set(kinds))) if (mask >> j) & 1}
        group = flags
        for kind in sorted(set(kinds)):
            flag = F.col(f"_x_{kind}").isNotNull()
            group = group.filter(flag if kind in exempt_kinds else ~flag)
        group = group.select("user_email")
        subject = [(k, kind) for k, kind in zip(keys, kinds) if kind not in exempt_kinds]
        if not subject:
            pieces.append(group.select("user_email", total.alias("_n")))
            continue
        (first_key, first_kind), rest = subject[0], subject[1:]
        matched = values(first_kind, first_key).join(group, "user_email", "left_semi").join(combos, first_key)
        for key, kind in rest:
            matched = matched.join(values(kind, key), ["user_email", key], "left_semi")
        pieces.append(matched.select("user_email", "_n"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    per_user = out.groupBy("user_email").agg(F.sum("_n").alias("visible"))
    return users.select("user_email").join(per_user, "user_email", "left").select(
        "user_email", F.coalesce(F.col("visible"), F.lit(0)).cast("long").alias("visible")
    )


def access_matrix(
    stores: DataFrame, customers: DataFrame, object_tags: DataFrame, grants: DataFrame
) -> DataFrame:
    """For every user in the grants: visible store and customer rows, and whether
    addresses and names reach them masked."""
    tags = _effective_by_object(object_tags)
    users = grants.select("user_email").distinct()
    stores_ref, customers_ref = TableRef("gold", "dim_stores"), TableRef("gold", "dim_customers")
    s = _visible_counts(stores, stores_ref, tags, grants, users).withColumnRenamed("visible", "stores_visible")
    c = _visible_counts(customers, customers_ref, tags, grants, users).withColumnRenamed("visible", "customers_visible")
    address_tagged = (
        tags.filter(
            (F.col("schema_name") == customers_ref.schema)
            & (F.col("table_name") == customers_ref.table)
            & (F.col("column_name") == "customer_address")
            & (F.col("tag_name") == "classification")
            & (F.col("tag_value") == "PII")
        ).limit(1).count()
        > 0
    )

    def member_of(groups, alias):
        g = grants.filter((F.col("grant_type") == "group") & F.col("grant_value").isin(list(groups)))
        return g.select("user_email").distinct().withColumn(alias, F.lit(True))

    flags = users.join(member_of(PII_MASK_EXEMPT, "_pii_ex"), "user_email", "left").join(
        member_of(NAME_MASK_EXEMPT, "_name_ex"), "user_email", "left"
    )
    return (
        flags.join(s, "user_email", "left")
        .join(c, "user_email", "left")
        .select(
            "user_email",
            "stores_visible",
            "customers_visible",
            (F.lit(address_tagged) & F.col("_pii_ex").isNull()).alias("address_masked"),
            F.col("_name_ex").isNull().alias("names_masked"),
        )
    )


def _group_members(grants: DataFrame, groups) -> DataFrame:
    return grants.filter((F.col("grant_type") == "group") & F.col("grant_value").isin(list(groups))).select("user_email").distinct()


def _countries_of_users(grants: DataFrame) -> DataFrame:
    """(user_email, country) as granted, for users whom the country filter applies to."""
    countries = grants.filter((F.col("grant_type") == "country") & F.col("grant_value").isNotNull())
    named = countries.select("user_email", F.col("grant_value").alias("country")).distinct()
    return named.join(_group_members(grants, COUNTRY_FILTER_EXEMPT), "user_email", "left_anti")


def territory_sales_by_user(sales: DataFrame, grants: DataFrame) -> DataFrame:
    """What each user may see of the sales fact, per country. Sales are summed per country once;
    users only meet those sums."""
    per_country = computed_once(
        sales.groupBy(F.col("store_country").alias("country")).agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("total_revenue").alias("revenue"),
            money_sum("total_profit").alias("profit"),
        )
    )
    everything = per_country.agg(F.collect_list(F.struct(*per_country.columns))).scalar()
    exempt = _group_members(grants, COUNTRY_FILTER_EXEMPT).select("user_email", F.inline(everything))
    seen = _countries_of_users(grants).join(per_country, "country").select("user_email", *per_country.columns)
    return exempt.unionByName(seen).withColumnRenamed("country", "store_country")


def store_country_normalization(stores: DataFrame, object_tags: DataFrame, grants: DataFrame) -> DataFrame:
    """Stores whose country is a known one but for case and outer blanks, and the users who would
    gain or lose sight of them if it were corrected."""
    plain = F.translate(F.trim("store_country"), string.ascii_uppercase, string.ascii_lowercase)
    known = F.coalesce(*[F.when(plain == country.lower(), country) for country in COUNTRY_VOCABULARY])
    listed = stores.select("store_id", "store_country", known.alias("normalized_country")).where(
        F.col("normalized_country").isNotNull() & ~F.col("store_country").isin(*COUNTRY_VOCABULARY)
    )
    tags = table_policy_tags(effective_tags(object_tags), TableRef("gold", "dim_stores"))
    filtered = (None, "data_country") in tags and ("store_country", "data_country") in tags
    spellings = F.array(
        F.struct(F.lit(-1).alias("sight"), F.col("store_country").alias("country")),
        F.struct(F.lit(1).alias("sight"), F.col("normalized_country").alias("country")),
    )
    change = (
        listed.select("store_id", F.inline(spellings))
        .join(_countries_of_users(grants), "country")
        .groupBy("store_id", "user_email")
        .agg(F.sum("sight").alias("sight"))
        .where((F.col("sight") != 0) & F.lit(filtered))
        .select(F.col("store_id").alias("_store"), "user_email", F.when(F.col("sight") > 0, "gained").otherwise("lost").alias("impact"))
    )
    # The store without an id is one store.
    return listed.join(change, F.col("store_id").eqNullSafe(F.col("_store")), "left").drop("_store")
