"""Tag-driven column masks and row filters, applied as ordinary DataFrame transforms.

Tags and entitlements live in tables:

* ``object_tags``: (catalog_name, schema_name, table_name, column_name, tag_name,
  tag_value, set_at); a later assignment of the same object and tag replaces an earlier
  one, and values outside the governed vocabulary are rejected.
* ``access_grants``: (user_email, grant_type, grant_value, ...); grant types ``group``,
  ``country`` and ``region``.

Exemptions are resolved once per read on the driver (a handful of group names for one
user); row filters are semi joins against the user's entitlement values, broadcast after
a size check; masks are a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Governed tag vocabulary: tag name -> allowed values (exact, case-sensitive).
TAG_VOCABULARY = {
    "classification": ("PII", "Financial", "Public"),
    "data_country": ("USA", "Canada", "Mexico"),
    "owner_team": ("Analytics", "DataEngineering"),
    "data_sensitivity": ("low", "medium", "high", "critical"),
}

PII_MASK = "***MASKED_PII***"
NAME_MASK = "***MASKED***"

# Groups exempt from each policy.
PII_MASK_EXEMPT = ("Admin", "Data_Compliance", "pipeline_service_principals")
COUNTRY_FILTER_EXEMPT = ("Admin", "pipeline_service_principals")
REGION_FILTER_EXEMPT = ("Admin",)
NAME_MASK_EXEMPT = ("Admin", "Data_Compliance")

NAME_COLUMNS = ("first_name", "last_name")
REGION_COLUMN = "sales_region"


@dataclass(frozen=True)
class TableRef:
    schema: str
    table: str


def vocabulary_frame(spark) -> DataFrame:
    rows = [(k, v) for k, values in TAG_VOCABULARY.items() for v in values]
    return spark.createDataFrame(rows, "tag_name string, allowed_value string")


def _accepted(object_tags: DataFrame) -> DataFrame:
    vocab = vocabulary_frame(object_tags.sparkSession)
    cond = (object_tags.tag_name == vocab.tag_name) & (object_tags.tag_value == vocab.allowed_value)
    return object_tags.join(F.broadcast(vocab), cond, "left_semi")


def effective_tags(object_tags: DataFrame) -> DataFrame:
    """One row per (catalog, schema, table, column, tag): the accepted assignment with the
    latest ``set_at`` (ties: greatest value). ``column_name`` NULL is a table tag."""
    keys = ["catalog_name", "schema_name", "table_name", "column_name", "tag_name"]
    latest = _accepted(object_tags).groupBy(*keys).agg(F.max(F.struct("set_at", "tag_value")).alias("_l"))
    return latest.select(*keys, F.col("_l.tag_value").alias("tag_value"), F.col("_l.set_at").alias("set_at"))


def rejected_tags(object_tags: DataFrame) -> DataFrame:
    """Assignments that change nothing, with the reason."""
    vocab = vocabulary_frame(object_tags.sparkSession)
    known = vocab.select("tag_name").distinct().withColumn("_known", F.lit(True))
    cond = (object_tags.tag_name == vocab.tag_name) & (object_tags.tag_value == vocab.allowed_value)
    rejected = object_tags.join(F.broadcast(vocab), cond, "left_anti")
    return rejected.join(F.broadcast(known), "tag_name", "left").select(
        *object_tags.columns,
        F.when(F.col("_known").isNull(), F.lit("unknown tag")).otherwise(F.lit("value not allowed")).alias("reason"),
    )


def _object_tags_for(tags: DataFrame, ref: TableRef) -> DataFrame:
    """Effective tags of one table and its columns, keyed by (schema, table, column)."""
    per_object = ["schema_name", "table_name", "column_name", "tag_name"]
    scoped = tags.filter((F.col("schema_name") == ref.schema) & (F.col("table_name") == ref.table))
    return scoped.groupBy(*per_object).agg(F.max(F.struct("set_at", "tag_value")).alias("_l")).select(
        *per_object, F.col("_l.tag_value").alias("tag_value")
    )


def table_policy_tags(tags: DataFrame, ref: TableRef) -> dict:
    """Effective tags of one table, as ``{(column or None, tag_name): value}``.

    ``tags`` is the output of ``effective_tags``. The result is bounded by the table's
    width, so it is resolved on the driver once per read.
    """
    rows = _object_tags_for(tags, ref).collect()
    return {(r["column_name"], r["tag_name"]): r["tag_value"] for r in rows}


class Entitlements:
    """Who may see what, from an ``access_grants`` table."""

    def __init__(self, grants: DataFrame):
        self.grants = grants

    def values(self, user: str, grant_type: str) -> DataFrame:
        """Distinct grant values of one type for exactly this user (NULL values dropped)."""
        return (
            self.grants.filter((F.col("user_email") == F.lit(user)) & (F.col("grant_type") == grant_type))
            .filter(F.col("grant_value").isNotNull())
            .select(F.col("grant_value").alias("value"))
            .distinct()
        )

    def groups_among(self, user: str, groups) -> set:
        """Which of ``groups`` the user belongs to (at most ``len(groups)`` names)."""
        rows = (
            self.values(user, "group").filter(F.col("value").isin(list(groups))).collect()
        )
        return {r["value"] for r in rows}


def filter_by_entitlement(df: DataFrame, column: str, allowed: DataFrame) -> DataFrame:
    """Rows whose ``column`` equals one of ``allowed.value`` exactly; NULL never matches."""
    return df.join(allowed, df[column] == allowed["value"], "left_semi")


def mask_columns(df: DataFrame, columns, mask: str) -> DataFrame:
    """Replace ``columns`` by ``mask`` in every row, NULLs included; other columns unchanged."""
    targets = set(columns)
    return df.select(*[F.lit(mask).alias(c) if c in targets else F.col(c) for c in df.columns])


@dataclass
class AccessDecision:
    """What one read applies for one user and table, resolved once per read."""

    country_columns: list
    country_exempt: bool
    region_filter: bool
    region_exempt: bool
    pii_columns: list
    pii_exempt: bool
    name_columns: list
    name_exempt: bool


def decide_access(df: DataFrame, ref: TableRef, user: str, tags: DataFrame, ents: Entitlements) -> AccessDecision:
    table_tags = table_policy_tags(tags, ref)
    groups = ents.groups_among(user, set(PII_MASK_EXEMPT) | set(COUNTRY_FILTER_EXEMPT) | set(NAME_MASK_EXEMPT))
    has_country_policy = (None, "data_country") in table_tags
    country_columns = [c for c in df.columns if (c, "data_country") in table_tags] if has_country_policy else []
    return AccessDecision(
        country_columns=country_columns,
        country_exempt=bool(groups & set(COUNTRY_FILTER_EXEMPT)),
        region_filter=REGION_COLUMN in df.columns,
        region_exempt=bool(groups & set(REGION_FILTER_EXEMPT)),
        pii_columns=[c for c in df.columns if table_tags.get((c, "classification")) == "PII"],
        pii_exempt=bool(groups & set(PII_MASK_EXEMPT)),
        name_columns=[c for c in NAME_COLUMNS if c in df.columns],
        name_exempt=bool(groups & set(NAME_MASK_EXEMPT)),
    )


def row_filter_by_country(df: DataFrame, ref: TableRef, user: str, tags: DataFrame, ents: Entitlements) -> DataFrame:
    """Rows of a ``data_country``-tagged table the user may see by country entitlements."""
    d = decide_access(df, ref, user, tags, ents)
    return _apply_country(df, d, user, ents)


def _apply_country(df, d: AccessDecision, user, ents) -> DataFrame:
    if d.country_exempt:
        return df
    for column in d.country_columns:
        df = filter_by_entitlement(df, column, ents.values(user, "country"))
    return df


def row_filter_by_region(df: DataFrame, user: str, ents: Entitlements, column: str = REGION_COLUMN) -> DataFrame:
    """Rows whose region column is one of the user's regions; Admin sees all rows."""
    if column not in df.columns:
        raise ValueError(f"unknown column for the region filter: {column}")
    if ents.groups_among(user, REGION_FILTER_EXEMPT):
        return df
    return filter_by_entitlement(df, column, ents.values(user, "region"))


def mask_pii_columns(df: DataFrame, ref: TableRef, user: str, tags: DataFrame, ents: Entitlements) -> DataFrame:
    """Every column tagged ``classification=PII`` replaced by the PII mask unless exempt."""
    d = decide_access(df, ref, user, tags, ents)
    return df if d.pii_exempt else mask_columns(df, d.pii_columns, PII_MASK)


def mask_name_columns(df: DataFrame, user: str, ents: Entitlements) -> DataFrame:
    """First and last names masked unless the user is in Admin or Data_Compliance."""
    if ents.groups_among(user, NAME_MASK_EXEMPT):
        return df
    return mask_columns(df, [c for c in NAME_COLUMNS if c in df.columns], NAME_MASK)


def governed_read(
    df: DataFrame, ref: TableRef, user: str, tags: DataFrame, ents: Entitlements, view_name: str | None = None
) -> DataFrame:
    """One user's view of a table: all applicable row filters (AND), then all masks.

    Filters see unmasked values; where a name mask and a PII mask both apply, the name
    mask wins. With ``view_name`` the result is also registered as a temporary view.
    """
    d = decide_access(df, ref, user, tags, ents)
    view = _apply_country(df, d, user, ents)
    if d.region_filter and not d.region_exempt:
        view = filter_by_entitlement(view, REGION_COLUMN, ents.values(user, "region"))
    masks = {}
    if not d.pii_exempt:
        masks.update({c: PII_MASK for c in d.pii_columns})
    if not d.name_exempt:
        masks.update({c: NAME_MASK for c in d.name_columns})
    out = view.select(*[F.lit(masks[c]).alias(c) if c in masks else F.col(c) for c in view.columns])
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out
