"""Landed response pages of a paged JSON API.

A well-formed page body is a JSON array ``[meta, records]`` whose second element
is an array of record objects. Each page is parsed on its own with
``try_parse_json`` into a VARIANT, so a malformed page yields no records and
raises no error, and one bad page never affects another.

A repeated key keeps its last value, as most JSON readers have it. Numbers that
must stay as they were written are put in quotes before the page is parsed,
because every JSON parser of Spark's turns ``12.50`` into ``12.5``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reasons a page yields no records, in the order they are tested.
BAD_REASONS = ("not_json", "not_paged", "no_records")


#: Rows that a task reads from a landing table at once; it holds all of their bodies, which may have megabytes each.
PAGES_AT_ONCE = 16
#: Cores for each task that reads page bodies. A file may keep all bodies of a row group in one dictionary, which the
#: task must hold whole, and twice once they are read. That can take gigabytes, so such tasks should not share an executor.
CORES_PER_READER = 4
_BATCH = "spark.sql.parquet.columnarReaderBatchSize"


@contextmanager
def few_at_once(spark: SparkSession) -> Iterator[None]:
    """What runs or starts in here reads Parquet files in few tasks and a few rows at a time, as page bodies need it."""
    readers = spark.sparkContext.defaultParallelism // CORES_PER_READER
    settings = {
        _BATCH: PAGES_AT_ONCE,
        "spark.sql.files.maxPartitionNum": max(1, readers - 1),  # files that don't fill these up make one more
        "spark.sql.files.openCostInBytes": 0,
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` dealt out by their ids, since a file of a few megabytes, read by one task, may hold gigabytes of bodies."""
    return pages.repartition("page_id")


def allow_repeated_keys(pages: DataFrame) -> DataFrame:
    """``pages``, whose session from now on takes JSON objects with a repeated key for valid."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return pages


def numbers_as_text(body: Column, keys: tuple[str, ...]) -> Column:
    """A JSON text in which the numbers of some keys are strings of the same characters.

    Inside a string a quote is escaped, so a quoted key followed by a colon is always a key.
    """
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
    return F.regexp_replace(body, rf'"({"|".join(keys)})"\s*:\s*({number})(?=\s*[,}}])', '"$1":"$2"')


def _parsed(body: Column) -> Column:
    return F.try_parse_json(body)


def _second(v: Column) -> Column:
    return F.try_variant_get(v, "$[1]", "variant")


def _records(v: Column, record: str = "variant") -> Column:
    return F.try_variant_get(v, "$[1]", f"array<{record}>")


def record_array(body: Column, record: str = "variant") -> Column:
    """The record array of a page body, its elements of the type ``record``; NULL for a malformed page."""
    return _records(_parsed(body), record)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed body) and ``reason`` (NULL for a well-formed page)."""
    v = F.col("_v")
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(_second(v).isNull(), F.lit("not_paged"))
        .when(_records(v).isNull(), F.lit("no_records"))
    )
    return allow_repeated_keys(pages).withColumn("_v", _parsed(F.col("body"))).withColumn("reason", reason)


def classify_pages(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per landed row: ``keep`` columns, ``reason`` and the page meta.

    ``meta_pages``, ``meta_per_page`` and ``meta_total`` are read from the first array element of
    well-formed pages; ``n_records`` is the length of the record array.
    """
    parsed = parse_pages(pages)
    v = F.col("_v")
    ok = F.col("reason").isNull()
    return parsed.select(
        *keep,
        "reason",
        F.when(ok, F.try_variant_get(v, "$[0].pages", "int")).alias("meta_pages"),
        F.when(ok, F.try_variant_get(v, "$[0].per_page", "int")).alias("meta_per_page"),
        F.when(ok, F.try_variant_get(v, "$[0].total", "bigint")).alias("meta_total"),
        F.when(ok, F.size(_records(v))).alias("n_records"),
    )


def page_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Explode each well-formed page into its records.

    Output: ``keep`` columns, ``pos`` (1-based position in the page) and ``rec``
    (the record as a VARIANT). Malformed pages contribute no rows.
    """
    return allow_repeated_keys(pages).select(
        *keep, F.posexplode(_records(_parsed(F.col("body")))).alias("_pos0", "rec")
    ).select(*keep, (F.col("_pos0") + 1).cast("int").alias("pos"), "rec")


def field(rec: Column, path: str) -> Column:
    """A record leaf as text (NULL when missing or JSON null)."""
    return F.try_variant_get(rec, path, "string")

