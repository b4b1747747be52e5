"""Parsing of landed page bodies. Every body below is made up for the tests."""

import datetime

from pyspark.sql import functions as F

from panelspark.operators.observations import observation_records
from panelspark.sources.pages import CORES_PER_READER, classify_pages, few_at_once, field, page_records


def test_malformed_pages_yield_no_records_and_a_reason(spark):
    bodies = [
        '[{"pages": 1}, [{"a": "1"}, {"a": "2"}]]',
        '[{"message": [{"id": "120"}]}]',
        "{}",
        "junk",
        '[{"pages": 0}, null]',
        "<html><body>gateway error</body></html>",
        '[{"pages": 1}, [{"a": "1"}',
        '[{"pages": 1}, []]',
        '[{"pages": 1}, "records"]',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    reasons = {r.page_id: r.reason for r in classify_pages(df, ["page_id"]).collect()}
    assert reasons == {
        0: None, 1: "not_paged", 2: "not_paged", 3: "not_json", 4: "no_records",
        5: "not_json", 6: "not_json", 7: None, 8: "no_records",
    }
    recs = page_records(df, ["page_id"]).collect()
    assert [(r.page_id, r.pos) for r in recs] == [(0, 1), (0, 2)]


def _indicator_pages(spark, *bodies):
    schema = "page_id long, fetch_id long, metric_id string, fetched_at timestamp_ntz, body string"
    return spark.createDataFrame([(i, 1, "M", datetime.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)], schema)


def _observations(spark, *bodies, **options):
    config = spark.createDataFrame([("M", True)], "metric_id string, fetched boolean")
    return observation_records(_indicator_pages(spark, *bodies), config, **options).orderBy("page_id", "pos").collect()


def test_numbers_keep_the_text_they_were_written_with(spark):
    written = ["4773034708.1761", "63017301618.0", "2074231", "-13.0", "0.0", "12.50", "1.5e3", "-2E-07", "12345678901234567890", "0.10000000000000000000001"]
    records = [f'{{"value": {x}}}' for x in written] + ['{"value":7.00,"date":2001}', '{"value" :\n 8.10 }', '{"value": " 12.5 "}', '{"value": null}', "{}", '{"value": "NaN"}']
    got = [r.value for r in _observations(spark, '[{"pages": 1}, [' + ", ".join(records) + "]]")]
    assert got == [*written, "7.00", "8.10", " 12.5 ", None, None, "NaN"]


def test_text_that_looks_like_a_number_field_stays(spark):
    name = 'a \\"value\\": 12.50, b'
    row = _observations(spark, f'[{{}}, [{{"country": {{"value": "{name}", "id": ": 5"}}, "value": 1.50}}]]')[0]
    assert (row.entity_name, row.entity_id, row.value) == ('a "value": 12.50, b', ": 5", "1.50")


def test_wrong_numbers_still_make_a_page_malformed(spark):
    assert _observations(spark, '[{}, [{"value": 01}]]', '[{}, [{"value": 1.}]]', '[{}, [{"value": 1.2.3}]]') == []


def test_a_page_with_a_repeated_key_keeps_its_records(spark):
    body = '[{"page": 1, "page": 1}, [{"value": 1, "date": "2001", "value": 2.0}, {"value": 3}]]'
    assert [(r.pos, r.value) for r in _observations(spark, body)] == [(1, "2.0"), (2, "3")]
    assert [r.reason for r in classify_pages(_indicator_pages(spark, body), ["page_id"]).collect()] == [None]
    assert [r.pos for r in page_records(_indicator_pages(spark, body), ["page_id"]).collect()] == [1, 2]


def test_periods_to_take(spark):
    body = '[{}, [{"date": "2001", "value": 1}, {"date": "2003", "value": 3}, {"date": "2002Q1", "value": 2}, {"date": 2002, "value": 4}]]'
    assert [r.value for r in _observations(spark, body, periods=(2001, 2002))] == ["1", "4"]


def test_nested_fields_and_missing_leaves(spark):
    body = '[{"pages": 1}, [{"region": {"value": "North"}}, {"region": null}, {}]]'
    df = spark.createDataFrame([(1, body)], "page_id long, body string")
    got = [r.x for r in page_records(df, ["page_id"]).select(field(F.col("rec"), "$.region.value").alias("x")).collect()]
    assert got == ["North", None, None]


def _readers(spark) -> int:
    return max(1, spark.sparkContext.defaultParallelism // CORES_PER_READER)


def test_page_bodies_are_read_by_few_tasks(spark, tmp_path):
    table = str(tmp_path / "pages")
    spark.range(64).repartition(64, "id").write.parquet(table)
    before = spark.read.parquet(table).rdd.getNumPartitions()
    with few_at_once(spark):
        assert spark.read.parquet(table).rdd.getNumPartitions() <= _readers(spark)
    assert spark.read.parquet(table).rdd.getNumPartitions() == before > _readers(spark)


def _scanned_in(batch) -> int:
    return batch.select(F.spark_partition_id()).distinct().count()
