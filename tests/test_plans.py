"""Plan properties: no Python UDFs, metric filters reach the stored panel's scan, results ignore partitioning."""

import os
import re

from pyspark.sql import functions as F

from panelspark.operators import observations as obs
from panelspark.operators import catalog as cat
from panelspark.plans import jobs
from panelspark.plans.panel import Panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_use_no_python_udfs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("featured_panel", "region_share", "request_top_movers", "detail_table", "raw_panel"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_metric_filter_prunes_the_stored_panel(spark, data_dir):
    p = Panel(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(p.clean.where(F.col("metric_id") == "SP.POP.TOTL"))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(metric_id,SP\.POP\.TOTL\)", plan), plan
    # The filter skips parts of a file because each file is sorted by metric; metrics have no folders, so files don't grow in number with them.
    places = p.clean.select("metric_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).collect()
    files = {r.file for r in places}
    for file in files:
        metrics = [r.metric_id for r in sorted((r for r in places if r.file == file), key=lambda r: r.row)]
        assert metrics == sorted(metrics)
    assert not [file for file in files if "metric_id=" in file]


def test_clean_panel_does_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pages = spark.read.parquet(f"{root}/indicator_pages.parquet")
    cfg = spark.read.parquet(f"{root}/metric_config.parquet")
    labels = spark.read.parquet(f"{root}/entity_labels.parquet")
    catalog = cat.entity_catalog(spark.read.parquet(f"{root}/country_pages.parquet"))

    def build(pg):
        valid = obs.valid_rows(obs.enrich(obs.observation_records(pg, cfg), catalog))
        return sorted(map(repr, obs.clean_panel(valid, labels).collect()))

    assert build(pages) == build(pages.repartition(7).sortWithinPartitions(F.rand(3)))
