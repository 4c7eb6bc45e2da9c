import datetime as dt

from lakeweave.operators.governance import (
    NAME_MASK,
    PII_MASK,
    Entitlements,
    TableRef,
    effective_tags,
    governed_read,
    mask_name_columns,
    mask_pii_columns,
    rejected_tags,
    row_filter_by_country,
    row_filter_by_region,
)
from lakeweave.plans import governance

# Users, groups and tag assignments below are made up for the tests.
T0, T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2026, 1, 1)
TAG_SCHEMA = "catalog_name string, schema_name string, table_name string, column_name string, tag_name string, tag_value string, set_at timestamp"
GRANT_SCHEMA = "user_email string, grant_type string, grant_value string, granted_by string, granted_at timestamp"


def tags(spark, extra=()):
    rows = [
        ("c", "gold", "dim_customers", None, "data_country", "USA", T0),
        ("c", "gold", "dim_customers", "customer_country", "data_country", "USA", T0),
        ("c", "gold", "dim_customers", "customer_address", "classification", "PII", T0),
        ("c", "gold", "dim_customers", "customer_address", "classification", "pii", T2),
        ("c", "gold", "dim_customers", "email", "classification", "PII", T0),
        ("c", "gold", "dim_customers", "email", "classification", "Public", T1),
        ("c", "gold", "dim_stores", None, "owner_team", "Nobody", T1),
    ]
    return spark.createDataFrame(rows + list(extra), TAG_SCHEMA)


def grants(spark):
    rows = [
        ("admin@x", "group", "Admin", None, T0),
        ("etl@x", "group", "pipeline_service_principals", None, T0),
        ("etl@x", "country", "USA", None, T0),
        ("ca@x", "country", "Canada", None, T0),
        ("ca@x", "country", "Canada", None, T1),
        ("ca@x", "region", "West", None, T0),
        ("two@x", "country", "Canada", None, T0),
        ("two@x", "country", "Mexico", None, T0),
        ("CA@x", "country", "Mexico", None, T0),
        ("nul@x", "country", None, None, T0),
        ("audit@x", "group", "Data_Compliance", None, T0),
    ]
    return spark.createDataFrame(rows, GRANT_SCHEMA)


def customers(spark):
    rows = [
        ("1", "Ann", "Lee", "1 Main", "USA", "a@x"),
        ("2", "Bo", "Ng", None, "Canada", "b@x"),
        ("3", "Cy", "Oh", "3 Side", "Mexico", None),
        ("4", "Di", "Po", "4 Loop", None, "d@x"),
    ]
    return spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, customer_address string, customer_country string, email string")


REF = TableRef("gold", "dim_customers")


def ids(df):
    return sorted(r.customer_id for r in df.collect())


def test_effective_tags_reject_out_of_vocabulary(spark):
    eff = {(r.table_name, r.column_name, r.tag_name): r.tag_value for r in effective_tags(tags(spark)).collect()}
    assert eff[("dim_customers", "customer_address", "classification")] == "PII"
    assert eff[("dim_customers", "email", "classification")] == "Public"
    assert ("dim_stores", None, "owner_team") not in eff
    assert rejected_tags(tags(spark)).count() == 2


def test_country_filter_by_entitlements(spark):
    t, g = effective_tags(tags(spark)), Entitlements(grants(spark))
    df = customers(spark)
    assert ids(row_filter_by_country(df, REF, "ca@x", t, g)) == ["2"]
    assert ids(row_filter_by_country(df, REF, "two@x", t, g)) == ["2", "3"]
    assert ids(row_filter_by_country(df, REF, "CA@x", t, g)) == ["3"]
    assert ids(row_filter_by_country(df, REF, "nul@x", t, g)) == []
    assert ids(row_filter_by_country(df, REF, "nobody@x", t, g)) == []
    assert ids(row_filter_by_country(df, REF, "etl@x", t, g)) == ["1", "2", "3", "4"]
    assert ids(row_filter_by_country(df, REF, "admin@x", t, g)) == ["1", "2", "3", "4"]


def test_masks(spark):
    t, g = effective_tags(tags(spark)), Entitlements(grants(spark))
    df = customers(spark)
    guest = mask_pii_columns(df, REF, "guest@x", t, g).collect()
    assert {r.customer_address for r in guest} == {PII_MASK}
    assert {r.email for r in guest} == {"a@x", "b@x", None, "d@x"}
    assert mask_pii_columns(df, REF, "audit@x", t, g).collect() == df.collect()
    assert {r.first_name for r in mask_name_columns(df, "etl@x", g).collect()} == {NAME_MASK}
    assert mask_name_columns(df, "audit@x", g).collect() == df.collect()


def test_governed_read_filters_then_masks(spark):
    t, g = effective_tags(tags(spark, [("c", "gold", "dim_customers", "first_name", "classification", "PII", T0)])), Entitlements(grants(spark))
    rows = governed_read(customers(spark), REF, "ca@x", t, g).collect()
    assert [(r.customer_id, r.first_name, r.customer_address) for r in rows] == [("2", NAME_MASK, PII_MASK)]


def test_region_filter(spark):
    g = Entitlements(grants(spark))
    stores = spark.createDataFrame([("1", "West"), ("2", "west"), ("3", None)], "store_id string, sales_region string")
    assert [r.store_id for r in row_filter_by_region(stores, "ca@x", g).collect()] == ["1"]
    assert len(row_filter_by_region(stores, "admin@x", g).collect()) == 3
    assert row_filter_by_region(stores, "etl@x", g).count() == 0


def test_access_matrix_matches_per_user_reads(spark):
    t_raw, gr = tags(spark), grants(spark)
    stores = spark.createDataFrame(
        [("1", "USA", "West"), ("2", "Canada", "West"), ("3", "Canada", "East"), ("4", None, "West")],
        "store_id string, store_country string, sales_region string",
    )
    stores_tags = spark.createDataFrame(
        [("c", "gold", "dim_stores", None, "data_country", "USA", T0), ("c", "gold", "dim_stores", "store_country", "data_country", "USA", T0)],
        TAG_SCHEMA,
    )
    all_tags = t_raw.unionByName(stores_tags)
    m = {r.user_email: r for r in governance.access_matrix(stores, customers(spark), all_tags, gr).collect()}
    eff, ents = effective_tags(all_tags), Entitlements(gr)
    for user in m:
        assert m[user].stores_visible == governed_read(stores, TableRef("gold", "dim_stores"), user, eff, ents).count(), user
        assert m[user].customers_visible == governed_read(customers(spark), REF, user, eff, ents).count(), user
    assert m["admin@x"].names_masked is False and m["ca@x"].address_masked is True
    assert m["audit@x"].address_masked is False and m["etl@x"].names_masked is True


def test_mask_verification_notices_a_broken_mask(spark, monkeypatch):
    """Customers, tags and grants are made up."""
    from datetime import datetime

    from lakeweave.plans import governance

    customers = spark.createDataFrame([(1, "1 Main St"), (2, None)], "customer_id long, customer_address string")
    tags = spark.createDataFrame(
        [("retail", "silver", "silver_customers", "customer_address", "pii", "true", datetime(2026, 1, 1))],
        "catalog_name string, schema_name string, table_name string, column_name string, tag_name string, tag_value string, set_at timestamp",
    )
    grants = spark.createDataFrame([("someone@example.com", "country", "USA")], "user_email string, grant_type string, grant_value string")
    monkeypatch.setattr(governance, "mask_columns", lambda df, columns, mask: df)
    row = governance.mask_verification(customers, tags, grants, users=("guest@example.com",)).collect()[0]
    assert (row.rows_checked, row.leaked, row.passed) == (2, 2, False)
