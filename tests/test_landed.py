"""Landed files are parsed once: later refreshes open only new ones, and the result is that of a full build."""

import os

from pyspark.sql import functions as F

from panelspark.plans import jobs, landed
from panelspark.plans.panel import Panel
from panelspark.sources import pages as pg


def test_only_new_files_are_parsed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landed, "MOST_BATCHES", 3)
    table, base = str(tmp_path / "pages.parquet"), str(tmp_path / "state")
    land = lambda mode, *ids: spark.createDataFrame([(i, f"body {i}") for i in ids], "page_id long, body string").coalesce(1).write.mode(mode).parquet(table)

    def refresh(run):
        # The mark shows which refresh parsed a page.
        found = landed.parsed_once(spark, table, base, lambda pages: pages.select("page_id", F.upper("body").alias("text"), F.lit(run).alias("run")))
        return sorted(map(tuple, found.collect()))

    land("overwrite", 1, 2, 2)
    expected = [(1, "BODY 1", 0), (2, "BODY 2", 0)]
    assert refresh(0) == expected
    assert refresh(1) == expected
    for run in range(2, 9):  # each file has one new page and a copy of an old one
        land("append", run + 1, 1)
        expected.append((run + 1, f"BODY {run + 1}", run))
        assert refresh(run) == expected
    assert len(spark.read.parquet(landed.current_version(spark, base)).select("batch").distinct().collect()) <= 4
    land("overwrite", 7, 8)
    assert refresh(9) == [(7, "BODY 7", 9), (8, "BODY 8", 9)]


def test_panel_built_file_by_file_equals_a_full_build(spark, data_dir, tmp_path):
    source, root = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    for name in ("metric_config", "entity_labels", "country_pages"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    pages = spark.read.parquet(f"{source}/indicator_pages.parquet")
    for part in range(3):
        pages.where(F.col("page_id") % 3 == part).write.mode("append").parquet(f"{root}/indicator_pages.parquet")
        Panel(spark, root).clean.count()
    for job in (jobs.clean_panel, jobs.raw_panel, jobs.bad_pages, jobs.fetch_completeness, jobs.download_plan):
        assert sorted(map(repr, job(spark, root).collect())) == sorted(map(repr, job(spark, source).collect())), job.__name__


def test_pages_of_one_file_are_parsed_by_several_tasks_few_at_once(spark, tmp_path):
    table = str(tmp_path / "pages.parquet")
    # Random texts made up for the test; they don't shrink when packed.
    rows = [(i, os.urandom(50_000).hex()) for i in range(80)]
    spark.createDataFrame(rows, "page_id long, body string").coalesce(1).write.parquet(table)
    before = spark.conf.get(pg._BATCH)

    def parse(pages):
        return pages.select("page_id", F.hash("body").alias("text"), F.spark_partition_id().alias("task"))

    found = landed.parsed_once(spark, table, str(tmp_path / "state"), parse).collect()
    assert sorted(r.page_id for r in found) == list(range(80))
    assert len({r.task for r in found}) > 1
    with pg.few_at_once(spark):
        assert int(spark.conf.get(pg._BATCH)) == pg.PAGES_AT_ONCE
    assert spark.conf.get(pg._BATCH) == before
