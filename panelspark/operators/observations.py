"""Observation panel: from landed metric pages to one clean row per key.

The key is K = (entity_id, metric_id, period) and arrival order is
(fetched_at, page_id, pos). Picking the first (or last) valid row per key is a
``min`` (or ``max``) over a struct that leads with the arrival order. Spark
plans that as an aggregate with map-side partial combining, so a key that
holds a large share of all rows (the refetched population metric) is reduced
inside each map task before the shuffle, and re-delivered page copies, which
produce identical rows, cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import parse_period, parse_value
from panelspark.sources.pages import allow_repeated_keys, numbers_as_text, record_array

#: What is read of a record; every leaf is taken as text.
RECORD = "struct<country: struct<id: string, value: string>, indicator: struct<id: string, value: string>, date: string, value: string>"
KEY = ["entity_id", "metric_id", "period"]
ORDER = ["fetched_at", "page_id", "pos"]
PAYLOAD = [
    "entity_name",
    "region",
    "tier",
    "is_sovereign",
    "metric_name",
    "value",
    "fetch_id",
]
#: The payload that comes with an observation; the rest is the catalog's.
MEASURED = [c for c in PAYLOAD if c not in ("region", "tier", "is_sovereign")]
CLEAN_COLUMNS = [
    "entity_id",
    "entity_name",
    "entity_label",
    "region",
    "tier",
    "is_sovereign",
    "metric_id",
    "metric_name",
    "period",
    "value",
    "fetched_at",
    "page_id",
    "pos",
]
RAW_COLUMNS = [
    "page_id",
    "pos",
    "fetched_at",
    "entity_id",
    "entity_name",
    "region",
    "tier",
    "is_sovereign",
    "metric_id",
    "metric_name",
    "period",
    "value",
]


def fetched_metric_pages(indicator_pages: DataFrame, metric_config: DataFrame) -> DataFrame:
    """Pages of metrics that the configuration fetches (a semi-join on a small table)."""
    fetched = metric_config.where(F.col("fetched")).select("metric_id")
    return indicator_pages.join(fetched, "metric_id", "left_semi")


def observation_records(indicator_pages: DataFrame, metric_config: DataFrame, periods: tuple[int, int] | None = None) -> DataFrame:
    """Every record of every well-formed page of a fetched metric, as text.

    With ``periods`` only records of these years, both included, are taken; those
    whose period is no whole number are then left out.

    Columns: page_id, fetch_id, fetched_at, pos, entity_id, entity_name,
    metric_id, metric_name, period, value. ``value`` is the JSON number as
    written or the JSON string's content; nothing is trimmed or parsed.
    """
    pages = allow_repeated_keys(fetched_metric_pages(indicator_pages, metric_config))
    body = numbers_as_text(F.col("body"), ("date", "value"))
    # All fields of a page are taken in one pass; a field of another kind is null.
    records = pages.select("page_id", "fetch_id", "fetched_at", F.posexplode(record_array(body, RECORD)).alias("_pos0", "_r")).select(
        "page_id",
        "fetch_id",
        "fetched_at",
        (F.col("_pos0") + 1).cast("int").alias("pos"),
        F.col("_r.country.id").alias("entity_id"),
        F.col("_r.country.value").alias("entity_name"),
        F.col("_r.indicator.id").alias("metric_id"),
        F.col("_r.indicator.value").alias("metric_name"),
        F.col("_r.date").alias("period"),
        F.col("_r.value").alias("value"),
    )
    return records if periods is None else records.where(parse_period(F.col("period")).between(*periods))


def enrich(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner match on the catalog code; adds region, tier and is_sovereign.

    The catalog is a small dimension, so Spark broadcasts it from its size
    estimate (or AQE does from the measured size) and the records never shuffle.
    """
    dims = catalog.select("entity_id", "region", "tier", "is_sovereign")
    return records.join(dims, "entity_id", "inner")


def raw_panel(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog-matched records, one row per (page_id, pos); copies count once."""
    return enrich(records, catalog).dropDuplicates(["page_id", "pos"]).select(*RAW_COLUMNS)


def typed(df: DataFrame) -> DataFrame:
    """Parse the period and value texts; unparseable text becomes NULL."""
    return df.withColumn("period_text", F.col("period")).withColumn(
        "value_text", F.col("value")
    ).withColumn("period", parse_period(F.col("period_text"))).withColumn(
        "value", parse_value(F.col("value_text"))
    )


def valid_rows(enriched: DataFrame) -> DataFrame:
    """Typed, complete, catalog-matched rows, before deduplication (copies included)."""
    return typed(enriched).where(
        F.col("entity_id").isNotNull()
        & F.col("metric_id").isNotNull()
        & F.col("period").isNotNull()
        & F.col("value").isNotNull()
    )


def pick_per_key(valid: DataFrame, last: bool = False, payload: list[str] = PAYLOAD) -> DataFrame:
    """The first (or last) valid row per key in arrival order."""
    pick = F.max if last else F.min
    best = pick(F.struct(*ORDER, *payload)).alias("_b")
    return valid.groupBy(*KEY).agg(best).select(*KEY, "_b.*")


def localize(df: DataFrame, entity_labels: DataFrame) -> DataFrame:
    """Add entity_label: the label table's name for the code, else entity_name."""
    labels = entity_labels.select("entity_id", F.col("label").alias("_label"))
    return (
        df.join(labels, "entity_id", "left")
        .withColumn("entity_label", F.coalesce("_label", "entity_name"))
        .drop("_label")
    )


def clean_panel(valid: DataFrame, entity_labels: DataFrame, last: bool = False) -> DataFrame:
    """One row per key: the first valid row (or the last, for upserts), labelled."""
    return localize(pick_per_key(valid, last), entity_labels).select(*CLEAN_COLUMNS)


def duplicate_keys(valid: DataFrame) -> DataFrame:
    """Keys with at least two valid observations, their distinct values and the kept one."""
    once = valid.groupBy(*KEY, "page_id", "pos").agg(
        F.first("value").alias("value"), F.first("fetched_at").alias("fetched_at")
    )
    kept = F.min(F.struct(*ORDER, "value")).alias("_k")
    return (
        once.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("value").alias("distinct_values"),
            kept,
        )
        .where(F.col("rows") >= 2)
        .select(*KEY, "rows", "distinct_values", F.col("_k.value").alias("kept_value"))
    )


def revision_log(valid: DataFrame) -> DataFrame:
    """Keys delivered by two or more fetches, with first and last valid value."""
    first = F.min(F.struct(*ORDER, "value")).alias("_f")
    last = F.max(F.struct(*ORDER, "value")).alias("_l")
    return (
        valid.groupBy(*KEY)
        .agg(F.count_distinct("fetch_id").alias("fetches"), first, last)
        .where(F.col("fetches") >= 2)
        .select(
            *KEY,
            "fetches",
            F.col("_f.value").alias("first_value"),
            F.col("_l.value").alias("last_value"),
            (F.col("_f.value") != F.col("_l.value")).alias("changed"),
        )
    )


def rejected_observations(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records that never reach the clean panel, each with the first reason that excludes it.

    Reasons, in order: unknown_entity, missing_metric, bad_period, no_value,
    bad_value, duplicate_key. Rejected rows plus clean rows are all records.
    """
    codes = catalog.select("entity_id", F.lit(True).alias("_known"))
    recs = typed(records.dropDuplicates(["page_id", "pos"]).join(codes, "entity_id", "left"))
    base_reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_entity"))
        .when(F.col("metric_id").isNull(), F.lit("missing_metric"))
        .when(F.col("period").isNull(), F.lit("bad_period"))
        .when(F.col("value_text").isNull(), F.lit("no_value"))
        .when(F.col("value").isNull(), F.lit("bad_value"))
    )
    recs = recs.withColumn("reason", base_reason)
    valid = recs.where(F.col("reason").isNull())
    kept = (
        valid.groupBy(*KEY)
        .agg(F.min(F.struct(*ORDER)).alias("_k"))
        .select(*KEY, F.col("_k.page_id").alias("_kp"), F.col("_k.pos").alias("_kpos"))
    )
    dups = (
        valid.join(kept, KEY, "inner")
        .where((F.col("page_id") != F.col("_kp")) | (F.col("pos") != F.col("_kpos")))
        .withColumn("reason", F.lit("duplicate_key"))
    )
    cols = [
        "page_id",
        "pos",
        "entity_id",
        "metric_id",
        F.col("period_text"),
        F.col("value_text"),
        "reason",
    ]
    return recs.where(F.col("reason").isNotNull()).select(*cols).unionByName(dups.select(*cols))
