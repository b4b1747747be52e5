"""Named batch jobs. Each takes a SparkSession and the folder holding the tables.

A job wires operators over the landed tables and returns a DataFrame. Jobs
that publish a table write it under the session's shared checkpoint folder
(see :mod:`panelspark.plans.outputs`) and return it read back from storage,
which also cuts the lineage for whoever consumes the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import catalog as cat
from panelspark.operators import change as chg
from panelspark.operators import comparison as cmp
from panelspark.operators import features as feat
from panelspark.operators import observations as obs
from panelspark.operators import quality as qc
from panelspark.operators import requests as rq
from panelspark.operators import series as sr
from panelspark.operators import shares as sh
from panelspark.operators import star as st
from panelspark.operators import view as vw
from panelspark.operators.projection import metric_projection as project_series
from panelspark.operators.quarantine import bad_pages_of, completeness_of
from panelspark.operators.quarantine import download_plan as plan_download
from panelspark.operators.ranking import extremes, top_k, top_k_per_group
from panelspark.operators.view import Selection
from panelspark.plans.merge import (
    Star,
    backfill_periods,
    current_version,
    merge_history,
    merge_star,
    publish_star,
    replace_star,
    upsert_latest,
    with_empty_codes,
)
from panelspark.plans.outputs import output_dir
from panelspark.plans.panel import PERIOD_RANGE, Panel
from panelspark.sources.csv import read_csv, write_csv
from panelspark.sources.tables import Tables

K = 10
#: What the dashboard shows at first: population, the whole period range, every region and tier, all entities.
DEFAULT = Selection()
#: Inclusive range of the periods that every fetch asks for.
FETCHED_PERIODS = (2000, 2026)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


# Ingest and cleaning -------------------------------------------------------


def entity_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog row per entity code, with the sovereignty flag."""
    return Panel(spark, root).catalog


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records that are not an entity's current row, written to a quarantine table."""
    rejects = cat.catalog_rejects(Tables(spark, root).country_pages)
    return materialize(rejects, output_dir(spark, "catalog_rejects", root))


def raw_panel(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalog-matched observations; also replaces the raw CSV snapshot."""
    p = Panel(spark, root)
    unique = obs.enrich(p.records, p.catalog).select(*obs.RAW_COLUMNS)
    raw = materialize(unique, output_dir(spark, "raw_panel", root))
    write_csv(raw, output_dir(spark, "raw_snapshot_csv", root))
    return raw


def clean_panel(spark: SparkSession, root: str) -> DataFrame:
    """First valid observation per (entity, metric, period), typed and labelled."""
    return Panel(spark, root).clean


def latest_fetch_panel(spark: SparkSession, root: str) -> DataFrame:
    """Last valid observation per key, merged into the stored panel without deletes."""
    return upsert_latest(Panel(spark, root).latest_clean, output_dir(spark, "latest_fetch_panel", root))


def featured_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean panel plus the derived output-per-head metric."""
    return Panel(spark, root).featured


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The four advisory checks over the featured panel."""
    lo, hi = PERIOD_RANGE
    return qc.quality_checks(Panel(spark, root).featured, lo, hi)


def rejected_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observation records that never reach the clean panel, in a quarantine table."""
    p = Panel(spark, root)
    rejected = obs.rejected_observations(p.records, p.catalog)
    return materialize(rejected, output_dir(spark, "rejected_observations", root))


def bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages of both landing tables that yield no records, in a quarantine table."""
    p = Panel(spark, root)
    bad = bad_pages_of(p.country_page_summaries, p.indicator_page_summaries)
    return materialize(bad, output_dir(spark, "bad_pages", root))


def fetch_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Pages and records each fetch promised against those that landed well-formed."""
    return completeness_of(Panel(spark, root).indicator_page_summaries)


def download_plan(spark: SparkSession, root: str, periods: tuple[int, int] = FETCHED_PERIODS) -> DataFrame:
    """What the next download of a period range has to request: every page that has not landed."""
    p = Panel(spark, root)
    return plan_download(p.indicator_page_summaries, p.tables.metric_config, "{}:{}".format(*periods))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return obs.duplicate_keys(Panel(spark, root).valid)


def revision_log(spark: SparkSession, root: str) -> DataFrame:
    return obs.revision_log(Panel(spark, root).valid)


def wide_panel(spark: SparkSession, root: str) -> DataFrame:
    metrics = {"pop": feat.POPULATION, "gdp": feat.OUTPUT, "uem": feat.JOBLESS}
    return feat.wide_panel(Panel(spark, root).clean, metrics)


def entity_attributes(spark: SparkSession, root: str) -> DataFrame:
    return feat.entity_attributes(Panel(spark, root).clean)


def completed_panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean panel without gaps: values interpolated, carried forward and marked by origin."""
    return sr.completed_panel(Panel(spark, root).clean, *FETCHED_PERIODS)


def suspect_values(spark: SparkSession, root: str) -> DataFrame:
    """Clean values that break out of their own series, for review."""
    return sr.suspect_values(Panel(spark, root).clean)


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that each observation has had, and when it was known."""
    p = Panel(spark, root)
    return sr.value_history(p.valid, p.tables.indicator_pages)


def metric_projection(spark: SparkSession, root: str, base_year: int = 2021) -> DataFrame:
    """Every series projected over the five years after ``base_year``, with a range for 80% of cases."""
    return project_series(Panel(spark, root).clean, base_year)


def recent_years_backfill(spark: SparkSession, root: str, lo: int = 2022, hi: int = 2026) -> DataFrame:
    """The stored clean panel with the periods ``lo``..``hi`` brought up to the newest fetches."""
    p = Panel(spark, root)
    base = output_dir(spark, "backfilled_panel", root)
    current = current_version(spark, base)
    stored = p.clean
    if current is not None:
        stored = with_empty_codes(spark.read.schema(p.clean.schema).parquet(current), ["metric_id"])
    return backfill_periods(stored, p.clean, p.valid, p.tables.entity_labels, lo, hi, base)


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned catalog attributes, merged into the stored history."""
    pages = Tables(spark, root).country_pages
    return merge_history(cat.catalog_history(pages), pages, output_dir(spark, "catalog_history", root))


# Reports -------------------------------------------------------------------


def _latest_top(p: Panel, metric: str) -> DataFrame:
    rows = vw.slice_latest(p.featured, metric)
    return top_k(rows, "value", K).select("position", "entity_id", "entity_label", "value")


def top_population_latest(spark: SparkSession, root: str) -> DataFrame:
    """The ten most populous entities in the featured panel's latest period."""
    report = _latest_top(Panel(spark, root), feat.POPULATION)
    return materialize(report, output_dir(spark, "report_top_population", root))


def top_per_capita_latest(spark: SparkSession, root: str) -> DataFrame:
    """The ten entities with the highest output per head in the latest period."""
    report = _latest_top(Panel(spark, root), feat.PER_CAPITA)
    return materialize(report, output_dir(spark, "report_top_per_capita", root))


def _population_growth(p: Panel) -> DataFrame:
    pop = p.featured_full.where(F.col("metric_id") == feat.POPULATION)
    growth = chg.endpoint_growth(pop, ["metric_id"])
    labels = chg.first_label(pop)
    return growth.join(labels, "entity_id", "left").select(
        "entity_id", "entity_label", "first_period", "last_period", "v_start", "v_end", "change_pct"
    )


def population_growth(spark: SparkSession, root: str) -> DataFrame:
    """Rounded percent change of population between the metric's first and last period."""
    return _population_growth(Panel(spark, root))


def _growth_extremes(p: Panel) -> DataFrame:
    return extremes(_population_growth(p), "change_pct", K).select(
        "side", "position", "entity_id", "entity_label", "change_pct"
    )


def growth_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom ten by population growth; writes both report tables."""
    table = materialize(_growth_extremes(Panel(spark, root)), output_dir(spark, "report_growth_extremes", root))
    for side in ("top", "bottom"):
        table.where(F.col("side") == side).write.mode("overwrite").parquet(
            output_dir(spark, f"report_growth_{side}", root)
        )
    return table


def growth_extent(spark: SparkSession, root: str) -> DataFrame:
    """Axis range of the growth charts."""
    g = _growth_extremes(Panel(spark, root))
    return g.agg(
        F.max(F.when(F.col("side") == "top", F.col("change_pct"))).alias("max_change"),
        F.min(F.when(F.col("side") == "bottom", F.col("change_pct"))).alias("min_change"),
    )


# Dashboard (default selection) -----------------------------------------------


def analysis_view(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).view


def metric_units(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).units


def scaled_panel(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return vw.scaled_panel(p.view, p.units)


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).metric_catalog


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    return vw.facet_values(Panel(spark, root).view)


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    return vw.period_bounds(Panel(spark, root).view)


def overview_counts(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """Numbers of entities, metrics and periods for a selection."""
    return vw.overview_counts(Panel(spark, root).view, selection)


def log_scale_ok(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """Whether the selected values can be drawn on a log scale."""
    return vw.log_scale_ok(Panel(spark, root).view, selection)


def _download(p: Panel, selection: Selection, rows_path: str, csv_path: str) -> DataFrame:
    """Selected rows, also written as CSV in as many files as Spark has parts of them."""
    rows = materialize(vw.export_rows(p.view, selection), rows_path)
    write_csv(rows, csv_path)
    return rows


def export_selection(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """Selected rows, unscaled; also written as UTF-8 CSV files with header."""
    paths = (output_dir(spark, name, root) for name in ("export_rows", "export_selection_csv"))
    return _download(Panel(spark, root), selection, *paths)


def detail_table(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """Selected rows as the dashboard lists them, numbered by period and entity."""
    p = Panel(spark, root)
    return vw.detail_table(p.view, selection, p.units, p.metric_catalog)


def _extremes(p: Panel, selection: Selection) -> DataFrame:
    rows = selection.apply(p.view, use_entities=False).where(F.col("period") == p.latest)
    ranked = vw.with_scaled(extremes(rows, "value", K), p.units)
    return ranked.select("side", "position", "entity_id", "entity_label", "value", "value_scaled", "unit")


def ranked_extremes(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """Top and bottom ten of the selection at the view's latest period, entity list ignored."""
    return _extremes(Panel(spark, root), selection)


def _movers(p: Panel, selection: Selection) -> DataFrame:
    changes = chg.period_change(selection.apply(p.view), ["entity_id"])
    return chg.top_movers(changes, K).select("entity_id", "entity_label", "period", "prev_period", "change_pct")


def top_movers_history(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """All changes of the ten entities that rose most in the last selected period."""
    return _movers(Panel(spark, root), selection)


def _start_end(p: Panel, selection: Selection) -> DataFrame:
    rows = selection.apply(p.view)
    labels = rows.groupBy("entity_id").agg(F.min("entity_label").alias("entity_label"))
    ends = chg.start_end(rows).join(labels, "entity_id", "left")
    best = top_k(ends.withColumn("metric_id", F.lit(selection.metric)), "delta", K)
    scaled = vw.with_scaled(best, p.units, ("v_start", "v_end"))
    return scaled.select(
        "position", "entity_id", "entity_label", "v_start", "v_end", "delta", "v_start_scaled", "v_end_scaled"
    )


def start_end_comparison(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """The ten entities whose value rose most from the first to the last selected period."""
    return _start_end(Panel(spark, root), selection)


def _leaders(p: Panel) -> DataFrame:
    return sh.region_leader(p.view, p.latest)


def region_leader(spark: SparkSession, root: str) -> DataFrame:
    return _leaders(Panel(spark, root))


def _region_share(p: Panel, selection: Selection) -> DataFrame:
    rows = vw.with_scaled(selection.apply(p.view).where(F.col("period") == p.latest), p.units)
    totals = sh.region_totals(rows, ["region_label"])
    if selection.regions is None:
        region_list = p.view.where(F.col("region_label").isNotNull()).select("region_label").distinct()
    else:
        region_list = p.spark.createDataFrame([(r,) for r in dict.fromkeys(selection.regions)], "region_label string")
    table = sh.region_share_table(region_list, totals, _leaders(p))
    return table.select(
        "position", "region_label", "total", "share_pct", "display", "bar_value", "has_data", "leader_label"
    )


def region_share(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """Each selected region's share of the selection's latest-period total."""
    return _region_share(Panel(spark, root), selection)


def region_share_history(spark: SparkSession, root: str, selection: Selection = DEFAULT) -> DataFrame:
    """Each region's share of the selection's total in every selected period, for a trend of shares.

    Totals add scaled values exactly as in the latest-period shares; a period
    whose grand total is not above 0 gives no rows, and a region without rows
    in a period is absent from it.
    """
    p = Panel(spark, root)
    rows = vw.with_scaled(selection.apply(p.view), p.units)
    totals = sh.region_totals(rows, ["period", "region_label"])
    return sh.shares_of_grand(totals, ["period"]).select("period", "region_label", "rows", "total", "share_pct")


#: Output of the richer half of the world since 2010, as an example of a selection.
RICHER_OUTPUT = Selection(metric=feat.OUTPUT, lo=2010, hi=2026, tiers=("Hohes Einkommen", "Oberes mittleres Einkommen"))


def dashboard_page(spark: SparkSession, root: str, selection: Selection = RICHER_OUTPUT) -> DataFrame:
    """Every point of every chart for one selection: chart, item, label, period, value.

    The page's folder also gets the headline counts (``counts``), whether a log
    scale fits (``log_scale``), the data table (``table``) and the selected rows
    (``rows``, and as CSV in ``download``).
    """
    p = Panel(spark, root)
    folder = output_dir(spark, "dashboard_page", root)
    materialize(vw.overview_counts(p.view, selection), f"{folder}/counts")
    materialize(vw.log_scale_ok(p.view, selection), f"{folder}/log_scale")
    materialize(vw.detail_table(p.view, selection, p.units, p.metric_catalog), f"{folder}/table")
    rows = _download(p, selection, f"{folder}/rows", f"{folder}/download")

    def points(found: DataFrame, chart: str | Column, item: str, label: str, period: str | Column, value: str) -> DataFrame:
        chart = F.lit(chart) if isinstance(chart, str) else chart
        period = F.col(period) if isinstance(period, str) else period
        return found.select(chart.alias("chart"), F.col(item).alias("item"), F.col(label).alias("label"), period.alias("period"), F.col(value).alias("value"))

    entity = ("entity_id", "entity_label")
    ends = _start_end(p, selection)
    charts = [
        points(_extremes(p, selection), F.col("side"), *entity, p.latest, "value_scaled"),
        points(_region_share(p, selection), "share", "region_label", "region_label", p.latest, "bar_value"),
        points(_movers(p, selection), "change", *entity, "period", "change_pct"),
        points(ends, "start", *entity, rows.agg(F.min("period")).scalar(), "v_start_scaled"),
        points(ends, "end", *entity, rows.agg(F.max("period")).scalar(), "v_end_scaled"),
    ]
    return materialize(reduce(DataFrame.unionByName, charts), f"{folder}/charts")


# Whole-view analytics ----------------------------------------------------------


def top_k_every_metric(spark: SparkSession, root: str) -> DataFrame:
    view = Panel(spark, root).view
    last = view.groupBy("metric_id").agg(F.max("period").alias("_last"))
    rows = view.join(last, "metric_id").where(F.col("period") == F.col("_last"))
    return top_k_per_group(rows, ["metric_id"], "value", K).select(
        "metric_id", "period", "position", "entity_id", "value"
    )


def growth_every_metric(spark: SparkSession, root: str) -> DataFrame:
    return chg.endpoint_growth(Panel(spark, root).view, ["metric_id"]).select(
        "metric_id", "entity_id", "first_period", "last_period", "v_start", "v_end", "change_pct"
    )


def _period_change_all(p: Panel) -> DataFrame:
    return chg.period_change(p.view, ["entity_id", "metric_id"]).select(
        "entity_id", "metric_id", "period", "prev_period", "prev_value", "change_pct"
    )


def period_change_all(spark: SparkSession, root: str) -> DataFrame:
    return _period_change_all(Panel(spark, root))


def top_movers_every_metric(spark: SparkSession, root: str) -> DataFrame:
    changes = _period_change_all(Panel(spark, root))
    return chg.movers_at_last(changes, K, ["metric_id"]).select(
        "metric_id", "period", "position", "entity_id", "change_pct"
    )


def _region_totals_all(p: Panel) -> DataFrame:
    scaled = vw.with_scaled(p.view, p.units)
    return sh.region_totals(scaled, ["metric_id", "period", "region_label"])


def region_totals_all(spark: SparkSession, root: str) -> DataFrame:
    return _region_totals_all(Panel(spark, root)).select("metric_id", "period", "region_label", "rows", "total")


def region_share_all(spark: SparkSession, root: str) -> DataFrame:
    totals = _region_totals_all(Panel(spark, root))
    return sh.shares_of_grand(totals, ["metric_id", "period"]).select(
        "metric_id", "period", "region_label", "share_pct"
    )


def group_output_per_head(spark: SparkSession, root: str) -> DataFrame:
    """Output per head of every region, tier, their combinations and the world, by period."""
    return cmp.group_output_per_head(Panel(spark, root).view)


def wealth_links(spark: SparkSession, root: str) -> DataFrame:
    """Which metrics go along with output per head, by period."""
    return cmp.wealth_links(Panel(spark, root).view)


def entity_peers(spark: SparkSession, root: str) -> DataFrame:
    """The ten entities most similar to each one over all metrics."""
    return cmp.entity_peers(Panel(spark, root).view, K)


def world_inequality(spark: SparkSession, root: str) -> DataFrame:
    """How unequally counted and money quantities are spread over the world's people, by period."""
    p = Panel(spark, root)
    return cmp.world_inequality(p.view, p.tables.metric_config)


def development_index(spark: SparkSession, root: str) -> DataFrame:
    """One development score per entity from all configured metrics."""
    p = Panel(spark, root)
    levels = materialize(cmp.development_levels(p.clean, p.tables.metric_config), output_dir(spark, "development_levels", root))
    return cmp.development_index(levels)


def metric_coverage(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    n_catalog = p.catalog.agg(F.count(F.lit(1))).scalar()
    return (
        p.clean.groupBy("metric_id", "period")
        .agg(F.count_distinct("entity_id").alias("entities_with_value"))
        .withColumn("catalog_entities", n_catalog)
        .withColumn("coverage_pct", F.col("entities_with_value") / F.col("catalog_entities") * 100)
    )


def approx_metric_coverage(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of entities with a value per metric and period."""
    return (
        Panel(spark, root)
        .clean.groupBy("metric_id", "period")
        .agg(F.approx_count_distinct("entity_id", rsd=0.01).alias("approx_entities"))
    )


def metric_freshness(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    per_period = p.view.groupBy("metric_id", "period").agg(F.count_distinct("entity_id").alias("_n"))
    last = per_period.groupBy("metric_id").agg(F.max(F.struct("period", "_n")).alias("_l"))
    return last.select(
        "metric_id",
        F.col("_l.period").alias("last_period"),
        (p.latest - F.col("_l.period")).cast("int").alias("lag"),
        F.col("_l._n").alias("entities_at_last"),
    )


def entity_metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Data availability per entity and metric: span, count, longest gap and latest value."""
    return chg.entity_metric_summary(Panel(spark, root).view)


# Request log ------------------------------------------------------------------


def _resolved(p: Panel) -> DataFrame:
    return rq.resolve_requests(p.tables.view_requests, p.metric_catalog)


def request_resolution(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(Panel(spark, root)).select("request_id", "metric_id", "valid")


def request_row_counts(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return rq.request_row_counts(_resolved(p), p.view)


def request_overview_counts(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return rq.request_overview_counts(_resolved(p), p.view)


def request_log_scale_ok(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return rq.request_log_scale_ok(_resolved(p), p.view)


def request_ranked_extremes(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return rq.request_ranked_extremes(_resolved(p), p.view, p.latest, p.units, K)


def request_region_share(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return rq.request_region_share(_resolved(p), p.view, p.latest, p.units, _leaders(p))


def request_start_end(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return rq.request_start_end(_resolved(p), p.view, p.units, K)


def request_top_movers(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return rq.request_top_movers(_resolved(p), p.view, K)


def request_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every selection users made; each selection is also written as a CSV file of its own."""
    p = Panel(spark, root)
    rows = materialize(rq.request_downloads(_resolved(p), p.view), output_dir(spark, "download_rows", root))
    # One file each: a selection has one metric, so at most one row per entity and period.
    write_csv(rows.repartition("download_id"), output_dir(spark, "downloads_csv", root), ["download_id"])
    return rows


def request_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per request, how many of the values it showed have been revised, added or withdrawn since."""
    p = Panel(spark, root)
    history = sr.value_history(p.valid, p.tables.indicator_pages)
    return rq.request_revisions(_resolved(p), history.unionByName(sr.ratio_history(history)), p.latest_labelled)


def request_metric_popularity(spark: SparkSession, root: str) -> DataFrame:
    return rq.request_metric_popularity(Tables(spark, root).view_requests)


# Star schema ------------------------------------------------------------------


def _star(p: Panel) -> tuple[DataFrame, DataFrame, DataFrame]:
    full = p.featured_full
    entities = st.star_entities(full)
    metrics = st.star_metrics(full)
    facts = st.star_facts(full, entities, metrics)
    return entities, metrics, facts


def _published(spark: SparkSession, root: str) -> Star:
    """The star, built and audited anew; it replaces the published one if it passes."""
    return replace_star(Panel(spark, root).featured_full, output_dir(spark, "star", root))[0]


def star_entities(spark: SparkSession, root: str) -> DataFrame:
    """The entity dimension of a newly published star."""
    return _published(spark, root).entities


def star_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metric dimension of a newly published star."""
    return _published(spark, root).metrics


def star_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts of a newly published star, stored by metric."""
    return _published(spark, root).facts


def star_audit(spark: SparkSession, root: str) -> DataFrame:
    return qc.star_audit(*_star(Panel(spark, root)))


def star_publish(spark: SparkSession, root: str) -> DataFrame:
    """Build, audit and publish the star schema, all three tables together or none."""
    return publish_star(Panel(spark, root).featured_full, output_dir(spark, "star", root))


def star_denormalized(spark: SparkSession, root: str) -> DataFrame:
    return st.star_denormalized(*_star(Panel(spark, root)))


def star_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Load this refresh into the stored star, keeping earlier surrogate keys stable.

    Returns the merged fact table joined back to natural keys.
    """
    entities, metrics, facts = merge_star(Panel(spark, root).featured_full, output_dir(spark, "star_incremental", root))
    return st.star_denormalized(entities, metrics, facts)


def featured_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Featured snapshot written as CSV and read back with an explicit schema."""
    from panelspark.plans.schemas import FEATURED_SCHEMA

    path = output_dir(spark, "featured_snapshot_csv", root)
    write_csv(Panel(spark, root).featured, path)
    return read_csv(spark, path, FEATURED_SCHEMA)


def refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh; returns the featured panel as published."""
    from panelspark.plans.refresh import run_refresh

    return run_refresh(spark, root, output_dir(spark, "refresh", root))
