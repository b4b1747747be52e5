"""Restartable incremental batch build of the clean panel.

Each run takes the pages that landed after the last committed mark (up to the
newest landing time present when the run starts), reduces them to the first
valid row per key, and writes that reduction into its own folder named after
the run's upper mark, replacing any earlier attempt of the same run. Only
then is the mark recorded. A run stopped at any point is simply repeated:
its pages are selected again and the reduction is rewritten; a page processed
twice counts once, because the panel is the per-key ``min`` over all runs'
reductions, and ``min`` is idempotent and independent of run order. A
late-landing page whose fetched_at precedes rows already kept therefore
replaces them. Old runs are compacted into a base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import observations as obs
from panelspark.sources.pages import few_at_once, spread
from panelspark.sources.tables import if_present
from panelspark.streaming.store import BatchStore


def _mark_path(state: str) -> str:
    return f"{state}/_mark"


def _runs(spark: SparkSession, state: str) -> BatchStore:
    schema = (
        "entity_id string, metric_id string, period int, fetched_at timestamp_ntz, page_id bigint, pos int, "
        "entity_name string, metric_name string, value double, fetch_id bigint"
    )
    return BatchStore(spark, f"{state}/runs", schema, lambda rows: obs.pick_per_key(rows, payload=obs.MEASURED), "upto string")


def committed_mark(spark: SparkSession, state: str):
    """The landed_at mark of the last committed run, or None before the first run."""
    marks = if_present(lambda: spark.read.parquet(_mark_path(state)))
    return None if marks is None else marks.agg(F.max("mark")).first()[0]


def run_increment(
    spark: SparkSession,
    pages: DataFrame,
    metric_config: DataFrame,
    state: str,
    upper=None,
) -> bool:
    """Process the pages landed after the committed mark; returns False when none are new.

    ``upper`` bounds the run (pages with landed_at <= upper); by default it is
    the newest landed_at present when the run starts.
    """
    mark = committed_mark(spark, state)
    new = pages if mark is None else pages.where(F.col("landed_at") > F.lit(mark))
    if upper is None:
        upper = new.agg(F.max("landed_at")).first()[0]
        if upper is None:
            return False
    batch = new.where(F.col("landed_at") <= F.lit(upper))
    reduced = obs.pick_per_key(obs.valid_rows(obs.observation_records(spread(batch), metric_config)), payload=obs.MEASURED)
    tag = upper.strftime("%Y%m%dT%H%M%S%f")
    runs = _runs(spark, state)
    with few_at_once(pages.sparkSession):
        runs.write(reduced, tag)
    spark.createDataFrame([(upper,)], "mark timestamp_ntz").write.mode("append").parquet(_mark_path(state))
    runs.compact()
    return True


def read_resumed_panel(spark: SparkSession, state: str, catalog: DataFrame, entity_labels: DataFrame) -> DataFrame:
    """The panel built so far: per key the first valid row over all committed runs, with the catalog as it is now."""
    current = _runs(spark, state).read()
    return obs.localize(obs.enrich(current, catalog), entity_labels).select(*obs.CLEAN_COLUMNS)
