"""The refresh chain from landed pages to the dashboard view, built lazily.

Each property is a DataFrame plan; nothing runs until a job calls an action
or writes. Shared stages are plain Python properties, so one job's plan is
one Catalyst plan and Spark reuses common exchanges inside it.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Callable
from functools import cached_property, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import default_period_range
from panelspark.operators import catalog as cat
from panelspark.operators import features as feat
from panelspark.operators import observations as obs
from panelspark.operators import quarantine
from panelspark.operators import view as vw
from panelspark.plans.landed import FILE, listed_files, parsed_once
from panelspark.plans.merge import commit_version, current_version
from panelspark.plans.outputs import state_dir
from panelspark.sources.tables import Tables

# Bumped whenever the stored stages change meaning, so older stores are not reused.
STAGE_VERSION = "stages-5"

# Inclusive period range of the configured fetch: 2000 to the last completed year as
# of the start of 2027, after the fetches of 2026. Fixed rather than read from the
# clock, so that checks over the same data give the same result on any date.
PERIOD_RANGE = default_period_range(datetime.date(2027, 1, 1))


def _code_digest() -> str:
    """Digest of the source that stages depend on, so a stage stored by other code is never reused."""
    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    parts = ("functions", "operators", "plans", "sources")
    for path in sorted(p for part in parts for p in (root / part).rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode("utf-8"))
        h.update(path.read_bytes())
    return h.hexdigest()


class Panel:
    """Operators wired together over the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables(spark, root)

    # Ingest -------------------------------------------------------------

    def _digest(self, *names: str) -> str:
        """Digest of the files of some tables (path, size, modification time) and the build version."""
        files = reduce(DataFrame.unionByName, (listed_files(self.spark, f"{self.tables.root}/{name}.parquet") for name in names))
        # Two sums of differently seeded hashes stand for the whole list, however long it is.
        hashes = (F.sum(F.xxhash64(F.lit(seed), *FILE).cast("decimal(38,0)")) for seed in (1, 2))
        state = files.agg(F.count(F.lit(1)), *hashes).first()
        return hashlib.sha1("\n".join([STAGE_VERSION, _code_digest(), *map(str, state)]).encode("utf-8")).hexdigest()[:16]

    @cached_property
    def fingerprint(self) -> str:
        """A stored stage is reused only while this is the same, so while every input file is unchanged."""
        return self._digest("country_pages", "indicator_pages", "metric_config", "entity_labels")

    def _parsed(self, table: str, name: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What ``parse`` makes of a landing table's pages; a refresh parses the pages of new files only."""
        base = f"{state_dir(self.spark, 'parsed', self.tables.root)}/{self._digest('metric_config')}/{name}"
        return parsed_once(self.spark, f"{self.tables.root}/{table}.parquet", base, parse)

    def stored(self, name: str, build, sort_by: list[str] | None = None) -> DataFrame:
        """A stage written once as Parquet under the shared folder and read back.

        Later jobs over the same unchanged inputs read the stored table instead
        of re-parsing the landed pages; writing it also cuts the lineage. Each
        build writes its own version folder and then points to it, so builders
        running at the same time never write into one folder and a reader only
        ever sees a complete version.
        """
        base = f"{state_dir(self.spark, 'stages', self.tables.root)}/{self.fingerprint}/{name}"
        current = current_version(self.spark, base)
        if current is not None:
            return self.spark.read.parquet(current)
        return commit_version(build(), base, sort_by)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.stored("entity_catalog", lambda: cat.entity_catalog(self.tables.country_pages))

    @cached_property
    def country_page_summaries(self) -> DataFrame:
        """One narrow row per distinct catalog page (reason, meta)."""
        return self._parsed(
            "country_pages", "country_page_summaries", lambda pages: quarantine.summarized(pages, F.lit(None).cast("string"))
        )

    @cached_property
    def indicator_page_summaries(self) -> DataFrame:
        """One narrow row per distinct metric page (reason, meta)."""
        return self._parsed(
            "indicator_pages", "indicator_page_summaries", lambda pages: quarantine.summarized(pages, F.col("metric_id"), "date_range")
        )

    @cached_property
    def records(self) -> DataFrame:
        """Every record of every well-formed page, as text, re-delivered copies removed."""
        cols = ["page_id", "fetch_id", "fetched_at", "pos", "entity_id", "entity_name",
                "metric_id", "metric_name", "period", "value"]
        config = self.tables.metric_config
        return self._parsed("indicator_pages", "records", lambda pages: obs.observation_records(pages, config)).select(*cols)

    @cached_property
    def enriched(self) -> DataFrame:
        return obs.enrich(self.records, self.catalog)

    @cached_property
    def raw(self) -> DataFrame:
        return obs.raw_panel(self.records, self.catalog)

    @cached_property
    def valid(self) -> DataFrame:
        """Typed, complete, catalog-matched rows, stored once per input state."""
        cols = [*obs.KEY, *obs.ORDER, *obs.PAYLOAD]
        return self.stored(
            "valid_rows", lambda: obs.valid_rows(self.enriched).select(*cols), ["metric_id"]
        ).select(*cols)

    # Clean and featured panels -------------------------------------------

    @cached_property
    def clean(self) -> DataFrame:
        """The clean panel, stored once per input state, each file sorted by metric.

        Every later stage (derived metric, presence tests, attributes, view)
        reads it, and metric filters skip the other metrics' parts of a file.
        """
        return self.stored(
            "clean_panel", lambda: obs.clean_panel(self.valid, self.tables.entity_labels), ["metric_id"]
        ).select(*obs.CLEAN_COLUMNS)

    @cached_property
    def latest_clean(self) -> DataFrame:
        return obs.clean_panel(self.valid, self.tables.entity_labels, last=True)

    @cached_property
    def featured_full(self) -> DataFrame:
        """Featured rows with their arrival order (derived rows order last), stored once per input state."""

        def build() -> DataFrame:
            base = self.clean.select(
                *feat.FEATURED_COLUMNS, "fetched_at", "page_id", "pos", F.lit(0).alias("_derived")
            )
            derived = feat.derive_ratio_metric(self.clean).select(
                *feat.FEATURED_COLUMNS,
                F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                F.lit(None).cast("bigint").alias("page_id"),
                F.lit(None).cast("int").alias("pos"),
                F.lit(1).alias("_derived"),
            )
            return base.unionByName(derived)

        cols = [*feat.FEATURED_COLUMNS, "fetched_at", "page_id", "pos", "_derived"]
        full = self.stored("featured_full", build, ["metric_id"]).select(*cols)
        return full.withColumn("_ord", F.struct("_derived", "fetched_at", "page_id", "pos"))

    @cached_property
    def featured(self) -> DataFrame:
        return self.featured_full.select(*feat.FEATURED_COLUMNS)

    # Dashboard ------------------------------------------------------------

    @cached_property
    def view(self) -> DataFrame:
        return vw.analysis_view(self.featured, self.tables.translations)

    @cached_property
    def latest_labelled(self) -> DataFrame:
        """The last valid values and the metric derived from them, labelled; derived rows without a value included."""
        latest = self.latest_clean.select(*obs.CLEAN_COLUMNS)
        featured = latest.select(*feat.FEATURED_COLUMNS).unionByName(feat.derive_ratio_metric(latest))
        return vw.with_labels(featured, self.tables.translations)

    @cached_property
    def units(self) -> DataFrame:
        return vw.metric_units(self.view, self.tables.metric_config)

    @cached_property
    def metric_catalog(self) -> DataFrame:
        return vw.metric_catalog(self.view, self.tables.translations)

    @property
    def latest(self):
        """Greatest period of the whole view, all metrics (a scalar subquery)."""
        return vw.latest_period(self.view)

    def default_selection(self) -> vw.Selection:
        """Population, the whole period range, every region and tier, all entities."""
        return vw.Selection(metric=feat.POPULATION)
