"""Incremental jobs when tables are folders, and when the catalog changes between runs."""

import pytest
from landing import PAGE_SCHEMA_C, PAGE_SCHEMA_I, at, body, country, obs
from pyspark.sql import functions as F

from panelspark.functions.numeric import cents
from panelspark.operators import view as vw
from panelspark.operators.ranking import number_rows
from panelspark.plans import jobs, merge
from panelspark.plans.panel import Panel

STATIC = ("metric_config", "entity_labels", "translations", "view_requests")


def test_newly_computed_catalog_versions_win(spark, tmp_path):
    columns = "entity_id string, valid_from int, valid_to int, is_current boolean, iso3 string, name string, region string, tier string, is_sovereign boolean"
    version = lambda region: spark.createDataFrame([("DE", 1, None, True, "DEU", "Germany", region, "High", True)], columns)
    landed = spark.createDataFrame([], "fetched_at int")
    merge.merge_history(version("Stale"), landed, str(tmp_path))
    assert [r.region for r in merge.merge_history(version("Europe"), landed, str(tmp_path)).collect()] == ["Europe"]


def test_late_pages_between_two_runs(spark, tmp_path):
    root, region = str(tmp_path), {"first": "Asia", "late": "Europe"}
    c = lambda page, minute, name: (page, 1, "/country", 1, at(minute), at(minute), body([country("DE", "Germany", region[name], "High")]))
    o = lambda page, minute, *values: (page, 1, "POP", "2000:2026", 1, at(minute), at(minute), body([obs("POP", "DE", year, v) for year, v in values]))
    land = lambda name, schema, *rows: spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/{name}.parquet")
    land("country_pages", PAGE_SCHEMA_C, c(1, 0, "first"))
    land("indicator_pages", PAGE_SCHEMA_I, o(1, 0, ("2020", 1), ("2024", 2)))
    land("metric_config", "metric_id string, fetched boolean", ("POP", True))
    land("entity_labels", "entity_id string, label string", ("DE", "Deutschland"))
    assert [r.region for r in jobs.catalog_history(spark, root).collect()] == ["Asia"]
    assert jobs.recent_years_backfill(spark, root).count() == 2
    # The same fetch has one more page, whose record of the entity counts.
    land("country_pages", PAGE_SCHEMA_C, c(2, 5, "late"))
    land("indicator_pages", PAGE_SCHEMA_I, o(2, 5, ("2010", 3), ("2020", 9), ("2024", 4)))
    history = jobs.catalog_history(spark, root).collect()
    assert [(r.region, r.is_current) for r in history] == [("Europe", True)]
    assert {r.region for r in jobs.entity_catalog(spark, root).collect()} == {"Europe"}
    rows = jobs.recent_years_backfill(spark, root).collect()
    assert sorted((r.period, r.value) for r in rows) == [(2010, 3.0), (2020, 1.0), (2024, 4.0)]


def test_rows_are_numbered_over_ranges(spark):
    rows = spark.range(5000).selectExpr("id % 7 as a", "case when id % 11 = 0 then null else id end as b", "id").repartition(6)
    found = number_rows(rows, ["a", "b", "id"], "n").collect()
    expected = sorted(((r.a, -1 if r.b is None else r.b, r.id) for r in found))
    assert [(r.a, -1 if r.b is None else r.b, r.id) for r in sorted(found, key=lambda r: r.n)] == expected
    assert sorted(r.n for r in found) == list(range(1, 5001))
    assert number_rows(rows.limit(0), ["a"], "n").count() == 0


def test_totals_of_large_values(spark):
    total = spark.createDataFrame([(1e20,), (1e20,), (0.25,)], "x double").agg(F.sum(cents(F.col("x")))).first()[0]
    assert int(total) == 2 * 10**22 + 25


def test_detail_rows_of_a_metric_with_two_names(spark, data_dir):
    panel = Panel(spark, f"{data_dir}/sf0.001")
    # The second name is invented: half of the periods carry it.
    view = panel.view.withColumn("metric_name", F.when(F.col("period") % 2 == 0, F.lit("Other name")).otherwise(F.col("metric_name")))
    selection = panel.default_selection()
    catalog = vw.metric_catalog(view, panel.tables.translations)
    rows = vw.detail_table(view, selection, panel.units, catalog)
    assert rows.count() == selection.apply(view).count() > 0
