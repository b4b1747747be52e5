"""The dashboard page against the single dashboard jobs, for the default and another selection."""

import pytest

from panelspark.operators.view import Selection
from panelspark.plans import jobs
from panelspark.plans.outputs import output_dir


@pytest.mark.parametrize("selection", [Selection(), jobs.RICHER_OUTPUT, Selection(entities=("Deutschland", "Frankreich"), lo=2005, hi=2015), Selection(regions=())], ids=["default", "richer", "entities", "nothing"])
def test_charts_equal_the_single_jobs(spark, data_dir, selection):
    root = f"{data_dir}/sf0.001"
    page = jobs.dashboard_page(spark, root, selection).collect()
    assert len({(r.chart, r.item, r.period) for r in page}) == len(page)
    found = {chart: {r.item: r.value for r in page if r.chart == chart} for chart in ("top", "bottom", "share", "start", "end")}
    ranked = jobs.ranked_extremes(spark, root, selection).collect()
    ends = jobs.start_end_comparison(spark, root, selection).collect()
    expected = {side: {r.entity_id: r.value_scaled for r in ranked if r.side == side} for side in ("top", "bottom")}
    expected |= {"share": {r.region_label: r.bar_value for r in jobs.region_share(spark, root, selection).collect()}}
    expected |= {"start": {r.entity_id: r.v_start_scaled for r in ends}, "end": {r.entity_id: r.v_end_scaled for r in ends}}
    assert found == expected
    changes = {(r.item, r.period): r.value for r in page if r.chart == "change"}
    assert changes == {(r.entity_id, r.period): r.change_pct for r in jobs.top_movers_history(spark, root, selection).collect()}
    periods = {chart: {r.period for r in page if r.chart == chart} for chart in ("start", "end")}
    assert all(len(p) == (1 if ends else 0) for p in periods.values())
    folder = output_dir(spark, "dashboard_page", root)
    table, rows = (spark.read.parquet(f"{folder}/{name}") for name in ("table", "rows"))
    assert table.count() == rows.count() == spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(f"{folder}/download").count()
    assert spark.read.parquet(f"{folder}/counts").collect() == jobs.overview_counts(spark, root, selection).collect()
