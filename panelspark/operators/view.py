"""The dashboard's analysis view, its selection and the queries over it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.labels import translate
from panelspark.functions.numeric import round2
from panelspark.operators.features import FEATURED_COLUMNS, POPULATION
from panelspark.operators.ranking import number_rows

VIEW_COLUMNS = [*FEATURED_COLUMNS, "region_label", "tier_label"]
DEFAULT_UNIT = "Wert"


def with_labels(featured: DataFrame, translations: DataFrame) -> DataFrame:
    """Featured rows plus German region and tier labels."""
    v = translate(featured, translations, "region", "region", "region_label")
    v = translate(v, translations, "tier", "tier", "tier_label")
    return v.select(*VIEW_COLUMNS)


def analysis_view(featured: DataFrame, translations: DataFrame) -> DataFrame:
    """Featured rows with a value, plus German region and tier labels."""
    return with_labels(featured.where(F.col("value").isNotNull()), translations)


def latest_period(df: DataFrame) -> Column:
    """The greatest period of ``df`` as a scalar subquery (evaluated once, no join)."""
    return df.agg(F.max("period")).scalar()


def slice_latest(df: DataFrame, metric: str, anchor: DataFrame | None = None) -> DataFrame:
    """Rows of ``metric`` at the greatest period of ``anchor`` (by default ``df`` itself, all metrics).

    With the whole panel as anchor a lagging metric gives no rows, as the reports
    expect; passing the metric's own rows as anchor gives per-metric scope.
    """
    latest = latest_period(df if anchor is None else anchor)
    return df.where((F.col("metric_id") == metric) & (F.col("period") == latest))


@dataclass(frozen=True)
class Selection:
    """A dashboard selection.

    ``regions`` and ``tiers`` are label lists; ``None`` stands for every label of
    the view, an empty list keeps nothing. An empty ``entities`` list means all
    entities. ``lo``/``hi`` of ``None`` leave that side of the range open.
    """

    metric: str = POPULATION
    lo: int | None = None
    hi: int | None = None
    regions: Sequence[str] | None = None
    tiers: Sequence[str] | None = None
    entities: Sequence[str] = field(default_factory=tuple)

    @staticmethod
    def _member(col: str, labels: Sequence[str] | None) -> Column:
        if labels is None:
            return F.col(col).isNotNull()
        if len(labels) == 0:
            return F.lit(False)
        return F.col(col).isin(list(labels))

    def facets(self) -> Column:
        """Region and tier membership only."""
        return self._member("region_label", self.regions) & self._member("tier_label", self.tiers)

    def predicate(self, use_entities: bool = True) -> Column:
        p = (F.col("metric_id") == self.metric) & self.facets()
        if self.lo is not None:
            p = p & (F.col("period") >= self.lo)
        if self.hi is not None:
            p = p & (F.col("period") <= self.hi)
        if use_entities and len(self.entities) > 0:
            p = p & F.col("entity_label").isin(list(self.entities))
        return p

    def apply(self, view: DataFrame, use_entities: bool = True) -> DataFrame:
        return view.where(self.predicate(use_entities))


def metric_units(view: DataFrame, metric_config: DataFrame) -> DataFrame:
    """Display divisor and unit per metric of the view; defaults 1 and 'Wert'."""
    cfg = metric_config.select(
        "metric_id",
        F.when(~F.isnan("unit_factor"), F.col("unit_factor")).alias("_f"),
        F.col("unit_label").alias("_u"),
    )
    return (
        view.select("metric_id")
        .distinct()
        .join(cfg, "metric_id", "left")
        .select(
            "metric_id",
            F.coalesce("_f", F.lit(1.0)).alias("factor"),
            F.coalesce("_u", F.lit(DEFAULT_UNIT)).alias("unit"),
        )
    )


def with_scaled(df: DataFrame, units: DataFrame, cols: Sequence[str] = ("value",)) -> DataFrame:
    """Add ``<col>_scaled`` for each column and ``unit`` from the metric's units."""
    out = df.join(units, "metric_id", "left")
    for c in cols:
        out = out.withColumn(f"{c}_scaled", round2(F.col(c) / F.col("factor")))
    return out.drop("factor")


def scaled_panel(view: DataFrame, units: DataFrame) -> DataFrame:
    return with_scaled(view, units).select(
        "entity_id", "metric_id", "period", "value", "value_scaled", "unit"
    )


def metric_catalog(view: DataFrame, translations: DataFrame) -> DataFrame:
    """Distinct metrics sorted by source name, with translated labels and positions."""
    metrics = view.select("metric_id", "metric_name").distinct()
    metrics = translate(
        metrics, translations, "metric", "metric_id", "metric_label", F.col("metric_name")
    )
    w = Window.orderBy(F.col("metric_name").asc(), F.col("metric_id").asc())
    return metrics.select(
        F.row_number().over(w).cast("int").alias("position"),
        "metric_id",
        "metric_name",
        "metric_label",
    )


def resolve_labels(catalog: DataFrame) -> DataFrame:
    """Label -> metric_id of the lowest-position row carrying that label."""
    best = F.min(F.struct("position", "metric_id")).alias("_b")
    return catalog.groupBy("metric_label").agg(best).select(
        "metric_label", F.col("_b.metric_id").alias("metric_id")
    )


def facet_values(view: DataFrame) -> DataFrame:
    """Choice lists: numbered region and tier labels, and entity labels with codes."""
    def labelled(col: str, facet: str) -> DataFrame:
        vals = view.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
        return vals.select(
            F.lit(facet).alias("facet"),
            F.lit(None).cast("string").alias("code"),
            "value",
            F.row_number().over(Window.orderBy("value")).cast("int").alias("position"),
        )

    entities = view.select("entity_id", "entity_label").distinct().select(
        F.lit("entity").alias("facet"),
        F.col("entity_id").alias("code"),
        F.col("entity_label").alias("value"),
        F.lit(None).cast("int").alias("position"),
    )
    return labelled("region_label", "region").unionByName(labelled("tier_label", "tier")).unionByName(
        entities
    )


def period_bounds(view: DataFrame) -> DataFrame:
    """Least and greatest period per metric, plus a whole-view row with a NULL metric."""
    return view.rollup("metric_id").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )


def overview_counts(view: DataFrame, sel: Selection) -> DataFrame:
    """Distinct entities under the selection's filters, and distinct metrics and periods."""
    if len(sel.entities) > 0:
        ent_pred = sel.predicate(True)
    else:
        ent_pred = sel.facets()
    return view.agg(
        F.count_distinct(F.when(ent_pred, F.col("entity_id"))).alias("entities"),
        F.count_distinct("metric_id").alias("metrics"),
        F.count_distinct("period").alias("periods"),
    )


def log_scale_ok(view: DataFrame, sel: Selection) -> DataFrame:
    """Whether no selected value is zero or negative."""
    n = F.count_if(sel.predicate(True) & (F.col("value") <= 0)).alias("nonpositive")
    return view.agg(n).select((F.col("nonpositive") == 0).alias("ok"), "nonpositive")


def export_rows(view: DataFrame, sel: Selection) -> DataFrame:
    """Selected rows, unscaled, in the eleven view columns."""
    return sel.apply(view).select(*VIEW_COLUMNS)


def detail_table(view: DataFrame, sel: Selection, units: DataFrame, catalog: DataFrame) -> DataFrame:
    """The data table: labels, scaled value and unit, numbered by period then label."""
    rows = with_scaled(sel.apply(view), units).join(
        catalog.select("metric_id", "metric_name", "metric_label"), ["metric_id", "metric_name"], "left"
    )
    numbered = number_rows(rows, ["period", "entity_label", "entity_id"], "Nr")
    return numbered.select(
        F.col("Nr").cast("int").alias("Nr"),
        F.col("entity_label").alias("Land"),
        F.col("metric_label").alias("Indikator"),
        F.col("period").alias("Jahr"),
        F.col("value_scaled").alias("Wert"),
        F.col("unit").alias("Einheit"),
        F.col("region_label").alias("Region"),
        F.col("tier_label").alias("Einkommensgruppe"),
    )
