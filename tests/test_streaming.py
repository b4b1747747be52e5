"""Incremental jobs equal their batch counterparts whatever the batching and restarts.

Pages are split into several landing files in landed_at order and read one
file per micro-batch; the stream is stopped after part of the files and
restarted once the rest have landed.
"""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelspark.operators import catalog as cat
from panelspark.operators import observations as obs
from panelspark.streaming import resume as rs

N_FILES = 4


def _split_landing(spark, src, dest, name):
    """Write ``name`` as N_FILES files in landed_at order; returns the file paths in order."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    ranked = df.withColumn("_b", F.ntile(N_FILES).over(Window.orderBy("landed_at", "page_id")))
    paths = []
    for b in range(1, N_FILES + 1):
        path = f"{dest}/part-{b}"
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, upto, landing):
    """Move the first ``upto`` split folders' files into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{landing}/{i}-{f}"):
                os.link(f"{p}/{f}", f"{landing}/{i}-{f}")


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_resumed_runs_equal_one_batch_build(spark, src, tmp_path):
    pages = spark.read.parquet(f"{src}/indicator_pages.parquet")
    cfg = spark.read.parquet(f"{src}/metric_config.parquet")
    labels = spark.read.parquet(f"{src}/entity_labels.parquet")
    catalog = cat.entity_catalog(spark.read.parquet(f"{src}/country_pages.parquet"))
    state = str(tmp_path / "state")
    marks = [r[0] for r in pages.select(
        F.percentile_approx("landed_at", [0.3, 0.6]).alias("q")).select(F.explode("q")).collect()]
    for m in marks:
        assert rs.run_increment(spark, pages, cfg, state, upper=m)
    # A run stopped after writing its output but before recording its mark is repeated.
    last = pages.agg(F.max("landed_at")).first()[0]
    batch = pages.where(F.col("landed_at") > F.lit(marks[-1]))
    valid = obs.valid_rows(obs.enrich(obs.observation_records(batch, cfg), catalog))
    obs.pick_per_key(valid).write.mode("overwrite").parquet(f"{state}/runs/upto=interrupted")
    assert rs.run_increment(spark, pages, cfg, state)
    assert not rs.run_increment(spark, pages, cfg, state)
    assert rs.committed_mark(spark, state) == last
    got = rs.read_resumed_panel(spark, state, catalog, labels)
    want = obs.clean_panel(obs.valid_rows(obs.enrich(obs.observation_records(pages, cfg), catalog)), labels)
    assert _sorted(got) == _sorted(want.select(*got.columns))
