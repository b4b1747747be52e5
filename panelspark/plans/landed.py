"""Parsing every landed file once.

A landing table is a folder that files are added to. What was read from its
files is stored in batches beside a list of these files, so a refresh opens
only what has landed since. If a listed file has changed or is gone,
everything is read anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.merge import commit_version, current_version, written
from panelspark.sources.pages import few_at_once, spread

FILE = ["path", "length", "modificationTime"]
#: Batches that a reader opens at most before they are joined into one.
MOST_BATCHES = 16


def listed_files(spark: SparkSession, table: str) -> DataFrame:
    """One row for each file of a table; the files are listed, not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select(*FILE)


def without_copies(pages: DataFrame) -> DataFrame:
    """One row of those that share a ``page_id``, dealt out by it.

    Only ids and places in the files are grouped for that, never page bodies.
    """
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_place")
    first = (
        pages.select("page_id", place)
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("_place").alias("_first"))
        .where("_copies > 1")
        .drop("_copies")
    )
    kept = F.col("_first").isNull() | (F.col("_place") == F.col("_first"))
    return spread(pages.select("*", place)).join(first, "page_id", "left").where(kept).select(*pages.columns)


def parsed_once(spark: SparkSession, table: str, base: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``parse`` of all pages of ``table``, of which only those of new files are parsed now.

    ``parse`` works on each page alone and keeps its ``page_id``. Results are
    stored under ``base``; a page that lands again counts once.
    """
    files, pages = listed_files(spark, table), spark.read.parquet(table)
    schema = parse(pages).schema

    def rows_of(listed: DataFrame) -> tuple[DataFrame, int]:
        batches = [r.batch for r in listed.select("batch").distinct().collect()]
        if not batches:
            return spark.createDataFrame([], schema), 0
        return spark.read.schema(schema).parquet(*(f"{base}/{b}" for b in batches)), len(batches)

    def store(rows: DataFrame, of: DataFrame) -> DataFrame:
        name = f"batch-{uuid.uuid4().hex}"
        with few_at_once(spark):
            written(rows, f"{base}/{name}")
        return of.select(*FILE, F.lit(name).alias("batch"))

    current = current_version(spark, base)
    known = spark.read.parquet(current) if current else None
    if known is None or not known.join(files, FILE, "left_anti").isEmpty():
        return rows_of(commit_version(store(parse(without_copies(pages)), files), base))[0]
    new = files.join(known, FILE, "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    rows, batches = rows_of(known)
    if not paths:
        return rows
    landed = spark.read.schema(pages.schema).option("basePath", table).parquet(*paths)
    unseen = without_copies(landed).join(rows.select("page_id").distinct(), "page_id", "left_anti")
    known = known.unionByName(store(parse(unseen), new))
    if batches >= MOST_BATCHES:
        known = store(rows_of(known)[0], known)
    return rows_of(commit_version(known, base))[0]
