"""Projecting series into the years after a base year, with a range learned from past projections.

Values are projected on a scale that is linear near 0 and logarithmic beyond,
so growing quantities follow their growth rate and rates near 0 their steps.
Medians of recent steps keep single wrong values out of the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.series import SERIES

#: Rows that a series needs before it is projected.
LEAST_ROWS = 5
#: Steps between rows that give a series its trend, and rows that give its level.
TREND_STEPS, LEVEL_ROWS = 10, 3
#: How much of the trend may continue; each metric gets the share that was best in the past.
TREND_SHARES = (0.0, 0.5, 1.0)
#: Least typical deviation of a step, so that constant series can be compared with others.
LEAST_SPREAD = 1e-3
#: Width of 80% of a normal distribution on either side, in median deviations.
NORMAL_WIDTH = 1.9


def _scaled(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _unscaled(z: Column) -> Column:
    """The value behind ``z``; the bound keeps it finite."""
    return F.signum(z) * F.expm1(F.least(F.abs(z), F.lit(709.0)))


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _origins(rows: DataFrame, years: int) -> DataFrame:
    """Level, trend and spread of every series as known at each of its rows, for each share of the trend.

    ``later`` holds the next rows, against which a projection from there can be measured.
    """
    w = Window.partitionBy(*SERIES).orderBy("period")
    point = F.struct("period", "z")
    known = rows.select(
        *SERIES,
        "period",
        F.collect_list(point).over(w.rowsBetween(-TREND_STEPS, 0)).alias("recent"),
        F.collect_list(point).over(w.rowsBetween(1, years)).alias("later"),
        F.row_number().over(w).alias("n"),
    ).where(F.col("n") >= LEAST_ROWS)
    recent = F.col("recent")

    def step(i: Column) -> Column:
        a, b = F.get(recent, i - 1), F.get(recent, i)
        return (b["z"] - a["z"]) / (b["period"] - a["period"])

    steps = known.withColumn("steps", F.transform(F.sequence(F.lit(1), F.size(recent) - 1), step))
    trends = steps.withColumn("trend", _median(F.col("steps"))).withColumn("share", F.explode(F.array(*map(F.lit, TREND_SHARES))))
    trend = F.col("trend") * F.col("share")
    level = _median(F.transform(F.slice(recent, -LEVEL_ROWS, LEVEL_ROWS), lambda r: r["z"] + trend * (F.col("period") - r["period"])))
    spread = _median(F.transform("steps", lambda s: F.abs(s - trend)))
    return trends.select(
        *SERIES, "period", "later", "share", level.alias("level"), trend.alias("trend"), F.greatest(spread, F.lit(LEAST_SPREAD)).alias("spread")
    )


def metric_projection(clean: DataFrame, base_year: int, years: int = 5, covered: float = 0.8) -> DataFrame:
    """Every series with enough rows up to ``base_year``, projected over the ``years`` after it.

    ``low``..``high`` should hold the true value in the share ``covered`` of
    cases. Its width comes from projections made the same way from earlier rows:
    their errors, in units of each series' own spread, by metric and distance.
    Rows after the base year are never read.
    """
    known = clean.where(F.col("period") <= base_year).select(*SERIES, "period", _scaled(F.col("value")).alias("z"))
    origins = _origins(known, years)
    ahead = F.col("to.period") - F.col("period")
    off = F.abs(F.col("to.z") - F.col("level") - F.col("trend") * ahead)
    errors = (
        origins.withColumn("to", F.explode("later"))
        .where(ahead <= years)
        .groupBy("metric_id", "share", ahead.alias("ahead"))
        .agg(F.percentile_approx(off, 0.5).alias("typical"), F.percentile_approx(off / F.col("spread"), covered).alias("width"))
    )
    best = errors.groupBy("metric_id", "share").agg(F.avg("typical").alias("typical")).groupBy("metric_id").agg(F.min(F.struct("typical", "share"))["share"].alias("best"))
    last = origins.groupBy(*SERIES, "share").agg(F.max(F.struct("period", "level", "trend", "spread")).alias("o")).select(*SERIES, "share", "o.*")
    chosen = last.join(best, "metric_id", "left").where(F.col("share") == F.coalesce("best", F.lit(TREND_SHARES[0])))
    distance = F.col("year") - F.col("period")
    projected = chosen.withColumn("year", F.explode(F.sequence(F.lit(base_year + 1), F.lit(base_year + years)))).withColumn(
        "ahead", F.least(distance, F.lit(years))
    )
    # Past the measured distances errors grow with the root of the distance.
    width = F.coalesce("width", NORMAL_WIDTH * F.sqrt("ahead")) * F.sqrt(distance / F.col("ahead")) * F.col("spread")
    estimate = F.col("level") + F.col("trend") * distance
    return projected.join(errors.drop("typical"), ["metric_id", "share", "ahead"], "left").select(
        *SERIES,
        F.col("year").alias("period"),
        _unscaled(estimate).alias("estimate"),
        _unscaled(estimate - width).alias("low"),
        _unscaled(estimate + width).alias("high"),
    )
