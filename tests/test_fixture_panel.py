"""End-to-end jobs over a hand-made landing folder whose results are worked out by hand.

Every entity, value and page below is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from landing import PAGE_SCHEMA_C, PAGE_SCHEMA_I, at, body, country, obs
from panelspark.plans import jobs

POP, GDP, UEM = "SP.POP.TOTL", "NY.GDP.MKTP.CD", "SL.UEM.TOTL.ZS"


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("landing"))
    catalog_records = [
        country("DE", "Germany", "Stale", "High income", "Berlin"),
        country("DE", "Germany", "Europe", "High income", "Berlin"),
        country("FR", "France", "Europe", "High income", "Paris"),
        country("NA", "Namibia", "Africa", "Upper middle income", "Windhoek"),
        country("IN", "India", "Asia", "Lower middle income", None),
        country("JG", "Channel Islands", "Europe", "High income", "\t"),
        country("VE", 'Venezuela, "RB"', "America", "Not classified", "Caracas"),
        country("1W", "World", "Aggregates", "Aggregates", ""),
        country("", "Nowhere", "Europe", "Low income", "Town"),
        country(None, "Nobody", None, None, "Town"),
    ]
    _write(spark, d, "country_pages", [
        (11, 1, "/country", 1, at(0), at(1), body(catalog_records)),
        (12, 1, "/country", 2, at(0.5), at(1), '[{"message": []}]'),
    ], PAGE_SCHEMA_C)
    pop = [obs(POP, "DE", "2020", 80), obs(POP, "DE", "2021", 82), obs(POP, "DE", "2022", 84),
           obs(POP, "FR", "2020", 60), obs(POP, "FR", "2022", 66),
           obs(POP, "NA", "2020", 2), obs(POP, "NA", "2021", 2.5), obs(POP, "NA", "2022", 3),
           obs(POP, "IN", "2021", 1000), obs(POP, "IN", "2022", 1010),
           obs(POP, "JG", "2020", 0), obs(POP, "JG", "2021", 1), obs(POP, "JG", "2022", 1),
           obs(POP, "VE", "2020", 30), obs(POP, "VE", "2021", 27)]
    pop_bad = [obs(POP, "1W", "2022", 8000), obs(POP, "FR", "2021", None), obs(POP, "FR", "2019", "abc"),
               obs(POP, "DE", "2022Q1", 5), obs(POP, "DE", "2022", 999)]
    gdp = [obs(GDP, "DE", "2020", 3200), obs(GDP, "DE", "2021", 4100), obs(GDP, "DE", "2022", 4200),
           obs(GDP, "FR", "2021", 2800), obs(GDP, "FR", "2022", 2640), obs(GDP, "NA", "2022", 12),
           obs(GDP, "JG", "2020", 10)]
    uem = [obs(UEM, "DE", "2022", 3), obs(UEM, "FR", "2022", 7), obs(UEM, "VE", "2022", 5)]
    pages = [
        (101, 7, POP, "2000:2026", 1, at(10), at(11), body(pop, pages=2, total=20)),
        (101, 7, POP, "2000:2026", 1, at(10), at(11), body(pop, pages=2, total=20)),
        (102, 7, POP, "2000:2026", 2, at(11), at(12), body(pop_bad, pages=2, total=20, page=2)),
        (103, 8, GDP, "2000:2026", 1, at(20), at(21), body(gdp)),
        (104, 9, UEM, "2000:2026", 1, at(30), at(31), body(uem, pages=2)),
        (105, 9, UEM, "2000:2026", 2, at(31), at(32), '[{"pages": 0}, null]'),
        (106, 9, UEM, "2000:2026", 2, at(32), at(33), "{}"),
        (107, 9, UEM, "2000:2026", 2, at(33), at(34), "junk"),
    ]
    _write(spark, d, "indicator_pages", pages, PAGE_SCHEMA_I)
    _write(spark, d, "metric_config", [
        (POP, "Population", 1, True, "count", None, None),
        (GDP, "Output", 2, True, "money", None, None),
        (UEM, "Jobless", 3, True, "rate", 1.0, "%"),
        ("GDP.PER.CAP.CALC", "Per head", 4, False, "money", 1000.0, "Tsd. US$"),
    ], "metric_id string, metric_name string, config_pos bigint, fetched boolean, kind string, "
       "unit_factor double, unit_label string")
    _write(spark, d, "entity_labels", [("DE", "Deutschland"), ("FR", "Frankreich"), ("IN", "Indien")],
           "entity_id string, label string")
    _write(spark, d, "translations", [
        ("region", "Europe", "Europa"), ("region", "Africa", "Afrika"), ("region", "Asia", "Asien"),
        ("region", "America", "Amerika"), ("tier", "High income", "Hohes Einkommen"),
        ("metric", POP, "Bevölkerung"), ("metric", POP, "Bevölkerung"),
    ], "domain string, source string, label string")
    _write(spark, d, "view_requests", [
        (1, at(100), "Bevölkerung", 2020, 2022, ["Europa", "Asien", "Afrika", "Amerika"],
         ["Hohes Einkommen", "Upper middle income", "Lower middle income", "Not classified"], []),
        # Decomposed Unicode (NFD) label: it must not resolve to the composed metric label.
        (2, at(101), "Bevo\u0308lkerung", 2020, 2022, ["Europa"], ["Hohes Einkommen"], []),
        (3, at(102), "Bevölkerung", 2020, 2021, ["Europa"], ["Hohes Einkommen"], ["Frankreich"]),
    ], "request_id bigint, requested_at timestamp_ntz, metric_label string, period_from int, period_to int, "
       "regions array<string>, tiers array<string>, entities array<string>")
    return d


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_catalog_keeps_last_record_and_flags_sovereignty(spark, root):
    got = _rows(jobs.entity_catalog(spark, root), "entity_id", "region", "is_sovereign")
    assert got == [("DE", "Europe", True), ("FR", "Europe", True), ("IN", "Asia", False),
                   ("JG", "Europe", False), ("NA", "Africa", True), ("VE", "America", False)]


def test_clean_panel_keeps_first_valid_row_per_key(spark, root):
    clean = jobs.clean_panel(spark, root)
    assert clean.count() == 25
    de = {r.period: r.value for r in clean.where((F.col("entity_id") == "DE") & (F.col("metric_id") == POP)).collect()}
    assert de == {2020: 80.0, 2021: 82.0, 2022: 84.0}
    labels = {r.entity_id: r.entity_label for r in clean.select("entity_id", "entity_label").distinct().collect()}
    assert labels["DE"] == "Deutschland" and labels["NA"] == "NA land"


def test_featured_panel_derives_per_head_with_null_ratios(spark, root):
    f = jobs.featured_panel(spark, root)
    derived = f.where(F.col("metric_id") == "GDP.PER.CAP.CALC")
    assert f.count() == 42 and derived.count() == 17
    got = _rows(derived.where(F.col("value").isNotNull()), "entity_id", "period", "value")
    assert got == [("DE", 2020, 40.0), ("DE", 2021, 50.0), ("DE", 2022, 50.0), ("FR", 2022, 40.0), ("NA", 2022, 4.0)]


def test_quality_checks_report_null_derived_values(spark, root):
    got = {r.check: (r.passed, r.violations) for r in jobs.quality_checks(spark, root).collect()}
    assert got == {"no_missing_country": (True, 0), "year_in_range": (True, 0),
                   "values_non_negative": (False, 12), "no_duplicates": (True, 0)}


def test_reports(spark, root):
    top = _rows(jobs.top_population_latest(spark, root), "position", "entity_id", "value")
    assert top == [(1, "IN", 1010.0), (2, "DE", 84.0), (3, "FR", 66.0), (4, "NA", 3.0), (5, "JG", 1.0)]
    per_head = _rows(jobs.top_per_capita_latest(spark, root), "position", "entity_id", "value")
    assert per_head == [(1, "DE", 50.0), (2, "FR", 40.0), (3, "NA", 4.0)]
    growth = _rows(jobs.population_growth(spark, root), "entity_id", "change_pct")
    assert growth == [("DE", 5.0), ("FR", 10.0), ("NA", 50.0)]


def test_dashboard_queries(spark, root):
    movers = _rows(jobs.top_movers_history(spark, root), "entity_id", "period", "prev_period", "change_pct")
    chosen = {m[0] for m in movers}
    assert ("FR", 2022, 2020, 10.0) in movers and ("NA", 2021, 2020, 25.0) in movers
    assert "JG" in chosen or len(chosen) == 6
    se = _rows(jobs.start_end_comparison(spark, root), "position", "entity_id", "delta")
    assert se == [(1, "FR", 6.0), (2, "DE", 4.0), (3, "JG", 1.0), (4, "NA", 1.0)]
    share = {r.region_label: (r.total, r.display, r.leader_label) for r in jobs.region_share(spark, root).collect()}
    assert share == {"Asien": (1010.0, "86.77%", "Indien"), "Europa": (151.0, "12.97%", "Deutschland"),
                     "Afrika": (3.0, "0.26%", "NA land"), "Amerika": (None, "Keine Daten verfuegbar", None)}
    assert jobs.log_scale_ok(spark, root).first().ok is False
    counts = jobs.overview_counts(spark, root).first()
    assert (counts.entities, counts.metrics, counts.periods) == (6, 4, 3)


def test_star_keys_follow_first_seen_order(spark, root):
    ent = _rows(jobs.star_entities(spark, root), "entity_key", "entity_id")
    assert ent == [(1, "DE"), (2, "FR"), (3, "NA"), (4, "IN"), (5, "JG"), (6, "VE")]
    met = _rows(jobs.star_metrics(spark, root), "metric_key", "metric_id")
    assert [m[1] for m in met] == [POP, GDP, UEM, "GDP.PER.CAP.CALC"]
    assert jobs.star_facts(spark, root).count() == 42
    assert all(r.passed for r in jobs.star_audit(spark, root).collect())


def test_quarantines(spark, root):
    bad = _rows(jobs.bad_pages(spark, root), "source", "page_id", "reason")
    assert bad == [("country", 12, "not_paged"), ("indicator", 105, "no_records"),
                   ("indicator", 106, "not_paged"), ("indicator", 107, "not_json")]
    rejected = _rows(jobs.rejected_observations(spark, root), "page_id", "pos", "reason")
    assert rejected == [(102, 1, "unknown_entity"), (102, 2, "no_value"), (102, 3, "bad_value"),
                        (102, 4, "bad_period"), (102, 5, "duplicate_key")]
    fc = {r.fetch_id: (r.pages_expected, r.pages_landed, r.records_landed, r.complete)
          for r in jobs.fetch_completeness(spark, root).collect()}
    assert fc == {7: (2, 2, 20, True), 8: (1, 1, 7, True), 9: (2, 1, 3, False)}


def test_requests_resolve_exact_labels(spark, root):
    res = _rows(jobs.request_resolution(spark, root), "request_id", "metric_id", "valid")
    assert res == [(1, POP, True), (2, None, False), (3, POP, True)]
    counts = _rows(jobs.request_row_counts(spark, root), "request_id", "selected_rows", "base_rows")
    # Request 3: Europe and high income in 2020-2021 are DE (2 rows), FR (1 row), JG (2 rows); FR only.
    assert counts == [(1, 15, 15), (2, 0, 0), (3, 1, 5)]
