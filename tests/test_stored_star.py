"""Stored tables survive failed audits, interrupted runs and changed attributes. All rows are made up."""

from datetime import datetime

import pytest

from panelspark.plans import merge

FEATURED = (
    "entity_id string, entity_name string, entity_label string, region string, tier string, metric_id string, metric_name string, "
    "period int, value double, fetched_at timestamp_ntz, page_id bigint, pos int, _derived int"
)


def _panel(spark, *rows):
    """Rows of (entity, region, metric, period, value)."""
    full = [(e, e, e, r, "High", m, m, p, v, datetime(2026, 1, 1), 1, i, 0) for i, (e, r, m, p, v) in enumerate(rows)]
    return spark.createDataFrame(full, FEATURED)


def _facts(star):
    rows = star.facts.join(star.entities, "entity_key").join(star.metrics, "metric_key")
    return sorted((r.entity_id, r.region, r.metric_id, r.period, r.value) for r in rows.collect())


def test_failed_audits_publish_nothing_and_keep_the_last_star(spark, tmp_path):
    base = str(tmp_path)
    good = _panel(spark, ("DE", "Europe", "POP", 2020, 1.0))
    # One code in two regions breaks the uniqueness of entities.
    bad = _panel(spark, ("DE", "Europe", "POP", 2020, 1.0), ("DE", "Asia", "POP", 2021, 2.0))
    for _ in range(2):
        assert {r.published for r in merge.publish_star(bad, base).collect()} == {False}
        assert merge.read_star(spark, base) is None
    published = merge.publish_star(good, base).collect()
    assert {(r.table_name, r.row_count, r.published) for r in published} == {(t, 1, True) for t in ("countries", "indicators", "facts")}
    merge.publish_star(bad, base)
    assert _facts(merge.read_star(spark, base)) == [("DE", "Europe", "POP", 2020, 1.0)]


def test_an_empty_panel_publishes_empty_tables(spark, tmp_path):
    assert {(r.row_count, r.published) for r in merge.publish_star(_panel(spark), str(tmp_path)).collect()} == {(0, True)}


def test_a_version_counts_only_once_committed(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    merge.commit_version(spark.range(1), base)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(merge, "record_commit", stop)
        merge.commit_version(spark.range(2), base)
    assert spark.read.parquet(merge.current_version(spark, base)).count() == 1
    merge.commit_version(spark.range(3), base)
    assert spark.read.parquet(merge.current_version(spark, base)).count() == 3


def test_an_entity_keeps_its_key_and_facts_when_its_region_changes(spark, tmp_path):
    base = str(tmp_path)
    first = merge.merge_star(_panel(spark, ("DE", "Stale", "POP", 2020, 1.0), ("FR", "Europe", "POP", 2020, 3.0)), base)
    keys = {r.entity_id: r.entity_key for r in first.entities.collect()}
    second = merge.merge_star(_panel(spark, ("AT", "Europe", "POP", 2020, 5.0), ("DE", "Europe", "POP", 2021, 2.0)), base)
    assert {r.entity_id: r.entity_key for r in second.entities.collect()} == keys | {"AT": 3}
    assert _facts(second) == [
        ("AT", "Europe", "POP", 2020, 5.0), ("DE", "Europe", "POP", 2020, 1.0),
        ("DE", "Europe", "POP", 2021, 2.0), ("FR", "Europe", "POP", 2020, 3.0),
    ]


def test_empty_metric_codes_survive_storage(spark, tmp_path):
    rows = _panel(spark, ("DE", "Europe", "", 2020, 1.0), ("DE", "Europe", "POP", 2020, 2.0))
    stored = merge.commit_version(rows, str(tmp_path), ["metric_id"])
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
    assert stored.where("metric_id = ''").count() == 1
