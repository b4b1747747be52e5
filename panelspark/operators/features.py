"""Derived metrics and reshaping of the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.numeric import ratio

POPULATION = "SP.POP.TOTL"
OUTPUT = "NY.GDP.MKTP.CD"
JOBLESS = "SL.UEM.TOTL.ZS"
PER_CAPITA = "GDP.PER.CAP.CALC"
PER_CAPITA_NAME = "GDP per capita (calc)"

DESCRIPTIVE = ["entity_name", "entity_label", "region", "tier"]
FEATURED_COLUMNS = [
    "entity_id",
    "entity_name",
    "entity_label",
    "region",
    "tier",
    "metric_id",
    "metric_name",
    "period",
    "value",
]


def entity_attributes(clean: DataFrame) -> DataFrame:
    """Per entity, the descriptive attributes of its first clean row, as one unit."""
    first = F.min(F.struct("fetched_at", "page_id", "pos", *DESCRIPTIVE)).alias("_a")
    return clean.groupBy("entity_id").agg(first).select("entity_id", *[f"_a.{c}" for c in DESCRIPTIVE])


def wide_panel(clean: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """One row per (entity_id, period) seen in any metric, one column per named metric.

    ``metrics`` maps output column to metric_id. Conditional aggregates need a
    single shuffle; ``pivot`` would add a pass to find the pivot values.
    """
    cols = [
        F.max(F.when(F.col("metric_id") == mid, F.col("value"))).alias(name)
        for name, mid in metrics.items()
    ]
    return clean.groupBy("entity_id", "period").agg(*cols)


def derive_ratio_metric(
    clean: DataFrame,
    num_id: str = OUTPUT,
    den_id: str = POPULATION,
    metric_id: str = PER_CAPITA,
    metric_name: str = PER_CAPITA_NAME,
) -> DataFrame:
    """Derived rows ``num / den`` for every (entity, period) seen in any metric.

    Null ratios (a missing side or a zero denominator) are kept. When either
    metric is wholly absent from the panel, no row is derived; that test is a
    scalar subquery evaluated once, not a join. Names, label, region and tier
    come from the entity's first clean row.
    """
    wide = wide_panel(clean, {"_num": num_id, "_den": den_id})
    both_present = (
        clean.where(F.col("metric_id") == num_id).exists()
        & clean.where(F.col("metric_id") == den_id).exists()
    )
    attrs = entity_attributes(clean)
    return (
        wide.where(both_present)
        .join(attrs, "entity_id", "left")
        .select(
            "entity_id",
            *DESCRIPTIVE,
            F.lit(metric_id).alias("metric_id"),
            F.lit(metric_name).alias("metric_name"),
            "period",
            ratio(F.col("_num"), F.col("_den")).alias("value"),
        )
    )
