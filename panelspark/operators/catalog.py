"""Entity catalog built from landed catalog pages.

Arrival order of catalog records is (fetched_at, page_id, pos). A later record
overwrites an earlier one with the same code, so the catalog keeps each code's
last record. Choosing it is a ``max`` over a struct that leads with the arrival
order: an aggregate with map-side partial combining, exact whatever the
partitioning, and unaffected by re-delivered page copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.numeric import strip_ws
from panelspark.sources.pages import field, page_records

AGGREGATES = "Aggregates"
NOT_CLASSIFIED = "Not classified"

ATTRS = ["iso3", "name", "region", "tier", "is_sovereign"]


def _present(text: Column) -> Column:
    """True when the text holds a non-white-space character; NULL counts as blank."""
    return F.coalesce(F.length(strip_ws(text)) > 0, F.lit(False))


def catalog_records(country_pages: DataFrame) -> DataFrame:
    """Every record of every well-formed catalog page, flattened.

    Columns: page_id, fetch_id, fetched_at, pos, entity_id, iso3, name, region,
    tier, is_sovereign. Copies of a page give identical rows.
    """
    recs = page_records(country_pages, ["page_id", "fetch_id", "fetched_at"])
    r = F.col("rec")
    tier = F.coalesce(field(r, "$.incomeLevel.value"), F.lit(""))
    sovereign = (
        (tier != NOT_CLASSIFIED)
        & _present(field(r, "$.capitalCity"))
        & _present(field(r, "$.latitude"))
        & _present(field(r, "$.longitude"))
    )
    return recs.select(
        "page_id",
        "fetch_id",
        "fetched_at",
        "pos",
        field(r, "$.iso2Code").alias("entity_id"),
        field(r, "$.id").alias("iso3"),
        field(r, "$.name").alias("name"),
        F.coalesce(field(r, "$.region.value"), F.lit("")).alias("region"),
        tier.alias("tier"),
        sovereign.alias("is_sovereign"),
    )


def _eligible(records: DataFrame) -> DataFrame:
    return records.where(
        (F.col("region") != AGGREGATES)
        & F.col("entity_id").isNotNull()
        & (F.col("entity_id") != "")
    )


def last_per_entity(records: DataFrame, group: list[str]) -> DataFrame:
    """The last eligible record per ``group`` in arrival order, with its order columns."""
    best = F.max(F.struct("fetched_at", "page_id", "pos", *ATTRS)).alias("_best")
    return (
        _eligible(records)
        .groupBy(*group)
        .agg(best)
        .select(*group, "_best.*")
    )


def entity_catalog(country_pages: DataFrame) -> DataFrame:
    """One row per entity code: its last non-aggregate record, with the sovereignty flag.

    Columns: entity_id, iso3, name, region, tier, is_sovereign.
    """
    return last_per_entity(catalog_records(country_pages), ["entity_id"]).select(
        "entity_id", *ATTRS
    )


def catalog_rejects(country_pages: DataFrame) -> DataFrame:
    """Catalog records that do not become an entity's current row, with the reason.

    'aggregate' for an aggregate region, 'no_code' for a missing or empty code,
    'superseded' when a later eligible record has the same code.
    """
    recs = catalog_records(country_pages).dropDuplicates(["page_id", "pos"])
    kept = last_per_entity(recs, ["entity_id"]).select(
        "entity_id",
        F.col("page_id").alias("_kp"),
        F.col("pos").alias("_kpos"),
    )
    reason = (
        F.when(F.col("region") == AGGREGATES, F.lit("aggregate"))
        .when(F.col("entity_id").isNull() | (F.col("entity_id") == ""), F.lit("no_code"))
        .when(
            (F.col("page_id") != F.col("_kp")) | (F.col("pos") != F.col("_kpos")),
            F.lit("superseded"),
        )
    )
    return (
        recs.join(kept, "entity_id", "left")
        .select("page_id", "pos", "entity_id", "name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def catalog_history(country_pages: DataFrame) -> DataFrame:
    """Slowly changing history of each entity's attributes across catalog fetches.

    Within a fetch the last eligible record per code counts. Fetches are
    ordered by their least fetched_at, then fetch_id. A new version starts at
    an entity's first fetch and at every fetch whose attributes differ from
    the version before it. Columns: entity_id, valid_from, valid_to,
    is_current and the catalog attributes.
    """
    recs = catalog_records(country_pages)
    # A fetch's time is the least fetched_at of all its pages, malformed ones included.
    fetch_time = country_pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("fetch_time"))
    per_fetch = last_per_entity(recs, ["fetch_id", "entity_id"]).join(
        fetch_time, "fetch_id"
    )
    w = Window.partitionBy("entity_id").orderBy("fetch_time", "fetch_id")
    attrs = F.struct(*ATTRS)
    changed = (
        per_fetch.withColumn("_prev", F.lag(attrs).over(w))
        .where(~F.col("_prev").eqNullSafe(attrs))
    )
    wv = Window.partitionBy("entity_id").orderBy("fetch_time", "fetch_id")
    return changed.select(
        "entity_id",
        F.col("fetch_time").alias("valid_from"),
        F.lead("fetch_time").over(wv).alias("valid_to"),
        F.lead("fetch_time").over(wv).isNull().alias("is_current"),
        *ATTRS,
    )
