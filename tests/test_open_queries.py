"""Queries without an exact reference: checked against brute force or by their laws."""

import os

import pytest

from pyspark.sql import functions as F

from panelspark.plans import jobs
from panelspark.plans.merge import merge_star
from panelspark.plans.panel import Panel


def test_approx_coverage_stays_within_error_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = jobs.metric_coverage(spark, root).select("metric_id", "period", "entities_with_value")
    approx = jobs.approx_metric_coverage(spark, root)
    both = exact.join(approx, ["metric_id", "period"], "full_outer").collect()
    assert all(r.entities_with_value is not None and r.approx_entities is not None for r in both)
    errors = [abs(r.approx_entities - r.entities_with_value) / r.entities_with_value for r in both]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_incremental_star_keeps_keys_and_upserts_facts(spark, data_dir, tmp_path):
    p = Panel(spark, os.path.join(data_dir, "sf0.001"))
    full = p.featured_full
    base = str(tmp_path / "star")
    # First load: only population rows; second load: everything.
    e1, m1, f1 = merge_star(full.where(F.col("metric_id") == "SP.POP.TOTL"), base)
    first_keys = {(r.entity_id, r.name, r.region, r.tier): r.entity_key for r in e1.collect()}
    e2, m2, f2 = merge_star(full, base)
    second = {(r.entity_id, r.name, r.region, r.tier): r.entity_key for r in e2.collect()}
    assert all(second[k] == v for k, v in first_keys.items())
    keys = sorted(second.values())
    assert keys == list(range(1, len(keys) + 1))
    assert f2.count() == full.count()
    assert f2.groupBy("entity_key", "metric_key", "period").count().where("count > 1").count() == 0
    # Reloading the same refresh changes nothing.
    e3, m3, f3 = merge_star(full, base)
    assert e3.count() == e2.count() and m3.count() == m2.count() and f3.count() == f2.count()


def test_shares_sum_to_one_hundred(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for name, group in (("region_share_all", ["metric_id", "period"]), ("region_share_history", ["period"])):
        sums = getattr(jobs, name)(spark, root).groupBy(*group).agg(F.sum("share_pct").alias("s")).collect()
        assert sums and all(abs(r.s - 100.0) < 1e-6 for r in sums), name
    latest = jobs.region_share(spark, root).agg(F.sum("share_pct")).first()[0]
    assert abs(latest - 100.0) < 1e-6


def test_cleaning_is_idempotent(spark, data_dir):
    from panelspark.operators import observations as obs

    p = Panel(spark, os.path.join(data_dir, "sf0.001"))
    clean = p.clean
    as_valid = clean.withColumn("fetch_id", F.lit(None).cast("bigint"))
    again = obs.clean_panel(as_valid, p.tables.entity_labels)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, clean.select(*again.columns).collect()))


def test_star_joined_back_reproduces_the_featured_panel(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cols = ["entity_id", "metric_id", "period", "value"]
    star = jobs.star_denormalized(spark, root).select(*cols)
    featured = jobs.featured_panel(spark, root).select(*cols)
    assert sorted(map(repr, star.collect())) == sorted(map(repr, featured.collect()))


def test_merges_into_stored_tables_are_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("catalog_history", "latest_fetch_panel"):
        first = sorted(map(repr, getattr(jobs, name)(spark, root).collect()))
        again = sorted(map(repr, getattr(jobs, name)(spark, root).collect()))
        assert first == again, name
