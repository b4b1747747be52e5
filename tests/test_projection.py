"""Projections against held-out years, and the development score against numpy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import comparison, projection
from panelspark.plans import jobs

CLEAN = "entity_id string, metric_id string, period int, value double"


def test_projections_hold_on_later_years(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    clean, found = jobs.clean_panel(spark, root), jobs.metric_projection(spark, root)
    last = clean.where("period <= 2021").groupBy("entity_id", "metric_id").agg(F.max_by("value", "period").alias("last"))
    rows = found.join(clean.select("entity_id", "metric_id", "period", "value"), ["entity_id", "metric_id", "period"]).join(last, ["entity_id", "metric_id"]).toPandas()
    assert len(rows) > 500
    within = ((rows.low <= rows.value) & (rows.value <= rows.high)).mean()
    assert 0.7 <= within <= 0.9
    people = rows[(rows.metric_id == "SP.POP.TOTL") & (rows.value != 0)]
    off = lambda guess: (abs(guess - people.value) / abs(people.value)).median()
    assert off(people.estimate) <= off(people["last"]) / 2


def test_projection_reads_no_later_year_and_is_always_finite(spark):
    odd = [[0.0] * 6, [-5.0, 3.0, -1.0, 0.0, 2.0], [1e308, -1e308] * 3, [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0], [1.0] * 4]
    rows = [(f"E{i}", "M", 2010 + t, v) for i, values in enumerate(odd) for t, v in enumerate(values)]
    later = [("E3", "M", 2022, -7.0), ("E4", "M", 2022, 1.0)]
    runs = [projection.metric_projection(spark.createDataFrame(r, CLEAN), 2021).orderBy("entity_id", "period").collect() for r in (rows, rows + later)]
    assert runs[0] == runs[1]
    assert [(r.entity_id, r.period) for r in runs[0]] == [(f"E{i}", y) for i in range(4) for y in range(2022, 2027)]
    assert all(np.isfinite([r.low, r.estimate, r.high]).all() and r.low <= r.estimate <= r.high for r in runs[0])
    assert projection.metric_projection(spark.createDataFrame([], CLEAN), 2021).count() == 0


def test_development_score_follows_the_first_component(spark):
    rng = np.random.default_rng(3)
    wealth = rng.normal(size=40)
    metrics = {"NY.GDP.MKTP.CD": wealth, "ACCESS": wealth + rng.normal(size=40) * 0.5, "JOBLESS": -wealth + rng.normal(size=40)}
    rows = [(f"E{i:02}", m, 2020, float(np.exp(v))) for m, values in metrics.items() for i, v in enumerate(values)]
    rows += [(f"E{i:02}", "SP.POP.TOTL", 2020, 1.0) for i in range(40)]
    config = spark.createDataFrame([("NY.GDP.MKTP.CD", "money"), ("ACCESS", "rate"), ("JOBLESS", "rate"), ("SP.POP.TOTL", "count")], "metric_id string, kind string")
    levels = comparison.development_levels(spark.createDataFrame(rows, CLEAN), config)
    found = comparison.development_index(levels, list(metrics)).orderBy("entity_id").collect()
    table = np.array([(np.argsort(np.argsort(v)) + 0.5) / 40 - 0.5 for v in metrics.values()]).T
    raw = table @ np.linalg.svd(table)[2][0]
    raw *= np.sign(raw @ table[:, 0])
    assert [r.score for r in found] == pytest.approx((raw - raw.min()) / (raw.max() - raw.min()) * 100, abs=1e-6)
    assert {r.metrics for r in found} == {3}


def test_development_score_of_one_entity_and_of_none(spark):
    levels = "metric_id string, entity_id string, level double"
    one = comparison.development_index(spark.createDataFrame([("M", "A", 0.0)], levels), ["M"]).collect()
    assert [(r.entity_id, r.metrics, r.score) for r in one] == [("A", 1, 0.0)]
    assert comparison.development_index(spark.createDataFrame([], levels), ["M"]).count() == 0


def test_development_score_over_thousands_of_metrics(spark):
    table = np.random.default_rng(5).normal(size=(6, 3000))
    table -= table.mean(0)
    levels = spark.createDataFrame([("NY.GDP.MKTP.CD" if not m else f"M{m}", f"E{e}", float(table[e, m])) for e in range(6) for m in range(3000)], "metric_id string, entity_id string, level double")
    found = comparison.development_index(levels).orderBy("entity_id").collect()
    raw = table @ np.linalg.svd(table, full_matrices=False)[2][0]
    raw *= np.sign(raw @ table[:, 0])
    assert [r.score for r in found] == pytest.approx((raw - raw.min()) / (raw.max() - raw.min()) * 100, abs=1e-6)
    assert {r.metrics for r in found} == {3000}
