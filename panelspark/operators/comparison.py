"""Comparing entities and groups of entities over the analysis view.

One metric in one period has at most one row per entity, which bounds the
windows here by the number of entities. That number stays as it is while
metrics and fetches grow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.features import OUTPUT, PER_CAPITA, POPULATION
from panelspark.operators.ranking import top_k_per_group


def group_output_per_head(view: DataFrame) -> DataFrame:
    """Summed output over summed population by region and tier, by each of them, and in all.

    A null label stands for all regions or tiers. Only entities with both
    values in a period count.
    """
    def of(metric: str):
        return F.max(F.when(F.col("metric_id") == metric, F.col("value")))

    both = (
        view.where(F.col("metric_id").isin(OUTPUT, POPULATION))
        .groupBy("period", "entity_id", "region_label", "tier_label")
        .agg(of(OUTPUT).alias("_output"), of(POPULATION).alias("_population"))
        .where("_output is not null and _population is not null")
    )
    period, region, tier = (F.col(c) for c in ("period", "region_label", "tier_label"))
    sets = [[period, region, tier], [period, region], [period, tier], [period]]
    sums = both.groupingSets(sets, period, region, tier).agg(
        F.count(F.lit(1)).alias("entities"), F.sum("_output").alias("output"), F.sum("_population").alias("population")
    )
    return sums.withColumn("output_per_head", F.try_divide("output", "population"))


def wealth_links(view: DataFrame) -> DataFrame:
    """Rank correlation of every metric with output per head across entities, by period.

    Equal values share the mean of their ranks. Ranks are doubled to keep them
    whole, so the sums are exact.
    """
    wealth = view.where(F.col("metric_id") == PER_CAPITA).select("entity_id", "period", F.col("value").alias("_wealth"))
    pairs = view.where(F.col("metric_id") != PER_CAPITA).join(wealth, ["entity_id", "period"])
    group = ["metric_id", "period"]

    def doubled_rank(col: str):
        equal = F.count(F.lit(1)).over(Window.partitionBy(*group, col))
        return 2 * F.rank().over(Window.partitionBy(*group).orderBy(col)) + equal - 1

    ranks = pairs.select(*group, doubled_rank("value").alias("x"), doubled_rank("_wealth").alias("y"))
    sums = ranks.groupBy(*group).agg(
        F.count(F.lit(1)).alias("entities"), *(F.sum(F.expr(e)).alias(e.replace("*", "")) for e in ("x", "y", "x*y", "x*x", "y*y"))
    )
    spread = (F.expr("entities * xx - x * x").cast("double"), F.expr("entities * yy - y * y").cast("double"))
    corr = F.try_divide(F.expr("entities * xy - x * y"), F.sqrt(spread[0]) * F.sqrt(spread[1]))
    return sums.select(*group, "entities", F.round(corr, 6).alias("rank_corr"))


def _latest_values(rows: DataFrame) -> DataFrame:
    """Every entity's value at its own latest period of each metric."""
    return rows.groupBy("metric_id", "entity_id").agg(F.max(F.struct("period", "value"))["value"].alias("value"))


def _levels(latest: DataFrame) -> DataFrame:
    """The share of a metric's entities below each one; those with an equal value count half, itself included."""
    metric = Window.partitionBy("metric_id")
    equal = F.count(F.lit(1)).over(Window.partitionBy("metric_id", "value"))
    level = (2 * (F.rank().over(metric.orderBy("value")) - 1) + equal) / (2 * F.count(F.lit(1)).over(metric))
    return latest.select("metric_id", "entity_id", level.alias("level"))


def entity_peers(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities most similar to each one over the metrics that both have.

    An entity's level in a metric is the share of entities below it at their
    latest values, so metrics of any scale compare. Each pair of entities is
    compared once; partial averages leave one row per pair and task to shuffle.
    """
    levels = _levels(_latest_values(view))
    a = levels.select("metric_id", F.col("entity_id").alias("a"), F.col("level").alias("_a"))
    b = levels.select("metric_id", F.col("entity_id").alias("b"), F.col("level").alias("_b"))
    pairs = (
        a.join(b, "metric_id")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"), F.round(F.avg(F.abs(F.col("_a") - F.col("_b"))), 6).alias("distance"))
    )
    sides = [F.struct(F.col(x).alias("entity_id"), F.col(y).alias("peer_id")) for x, y in ("ab", "ba")]
    own = levels.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_own"))
    candidates = pairs.select("shared", "distance", F.inline(F.array(*sides))).join(own, "entity_id")
    best = top_k_per_group(
        candidates.where("2 * shared >= _own"), ["entity_id"], "distance", k, descending=False, tiebreak=["peer_id"]
    )
    return best.select("entity_id", "position", "peer_id", "shared", "distance")


def world_inequality(view: DataFrame, metric_config: DataFrame) -> DataFrame:
    """How unequally each counted or money quantity is spread over people, by period.

    Everyone in an entity is taken to have the same. ``gini`` comes from one pass
    over the entities by value per head instead of all their pairs; ``between``
    is the part of ``theil`` that remains if everyone in a region has the same.
    """
    group = ["metric_id", "period"]
    spread = metric_config.where(F.col("fetched") & F.col("kind").isin("count", "money")).select("metric_id")
    people = view.where((F.col("metric_id") == POPULATION) & (F.col("value") > 0))
    rows = (
        view.where((F.col("metric_id") != POPULATION) & (F.col("value") >= 0))
        .join(spread, "metric_id", "left_semi")
        .join(people.select("entity_id", "period", F.col("value").alias("_people")), ["entity_id", "period"])
    )
    world = Window.partitionBy(*group)
    shares = rows.withColumn("_all", F.sum("value").over(world)).where("_all > 0").select(
        *group,
        "entity_id",
        "region_label",
        (F.col("value") / F.col("_all")).alias("v"),
        (F.col("_people") / F.sum("_people").over(world)).alias("p"),
    )
    poorer = world.orderBy(F.try_divide("v", "p"), "entity_id").rowsBetween(Window.unboundedPreceding, -1)
    gaps = F.col("v") * F.sum("p").over(poorer) - F.col("p") * F.sum("v").over(poorer)
    theil = F.when(F.col("v") > 0, F.col("v") * F.ln(F.try_divide("v", "p"))).otherwise(0.0)
    regions = (
        shares.withColumn("gap", F.coalesce(gaps, F.lit(0.0)))
        .groupBy(*group, "region_label")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("gap").alias("gap"), F.sum(theil).alias("theil"), F.sum("v").alias("v"), F.sum("p").alias("p"))
    )
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return regions.groupBy(*group).agg(
        F.sum("n").alias("entities"),
        *((F.round(F.sum(c), 9) + 0.0).alias(name) for c, name in ((F.col("gap"), "gini"), (F.col("theil"), "theil"), (theil, "between"))),
    )


def development_levels(clean: DataFrame, metric_config: DataFrame) -> DataFrame:
    """Every entity's level in each configured metric, from -0.5 to 0.5; counts and money are taken per head.

    A figure is the latest value, or the latest one with a population where it is taken per head.
    """
    config = metric_config.where(F.col("metric_id") != POPULATION).select("metric_id", F.col("kind").isin("count", "money").alias("_per_head"))
    people = clean.where((F.col("metric_id") == POPULATION) & (F.col("value") > 0))
    rows = clean.join(config, "metric_id").join(
        people.select("entity_id", "period", F.col("value").alias("_people")), ["entity_id", "period"], "left"
    )
    figure = F.when(F.col("_per_head"), F.col("value") / F.col("_people")).otherwise(F.col("value"))
    figures = rows.withColumn("value", figure).where("value is not null")
    return _levels(_latest_values(figures)).withColumn("level", F.col("level") - 0.5)


def development_index(levels: DataFrame, metrics: list[str] | None = None, upward: str = OUTPUT) -> DataFrame:
    """One score from 0 to 100 per entity, along the first principal component of its levels.

    The levels of a metric average 0, and a missing one counts as 0, so they are
    centred. ``upward`` is the metric that rises with the score. With ``metrics``
    only these count. Entities stay few while metrics grow, so the component
    comes from the products of entities, summed over all metrics.
    """
    rows = levels if metrics is None else levels.where(F.col("metric_id").isin(metrics))
    entities = levels.groupBy("entity_id").agg(F.count(F.lit(1)).alias("metrics")).orderBy("entity_id").collect()
    place = {r.entity_id: i for i, r in enumerate(entities)}
    a, b = (rows.select("metric_id", F.col("entity_id").alias(x), F.col("level").alias(f"_{x}")) for x in "ab")
    products = a.join(b, "metric_id").where("a <= b").groupBy("a", "b").agg(F.sum(F.col("_a") * F.col("_b")).alias("product"))
    gram = np.zeros((len(entities), len(entities)))
    for r in products.collect():
        gram[place[r.a], place[r.b]] = gram[place[r.b], place[r.a]] = r.product
    score = np.zeros(len(entities))
    if len(entities) > 1:  # a component needs two rows
        sizes, components = np.linalg.eigh(gram)
        raw = components[:, -1] * np.sqrt(max(sizes[-1], 0.0))
        along = sum(raw[place[r.entity_id]] * r.level for r in rows.where(F.col("metric_id") == upward).collect())
        raw = -raw if along < 0 else raw
        if raw.max() > raw.min():
            score = (raw - raw.min()) / (raw.max() - raw.min()) * 100
    found = [(r.entity_id, r.metrics, float(x)) for r, x in zip(entities, score, strict=True)]
    return levels.sparkSession.createDataFrame(found, "entity_id string, metrics bigint, score double")
