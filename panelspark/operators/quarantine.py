"""Quarantine and completeness of landed pages.

Both work on one narrow row per landed page (the body is dropped right after
it is classified), so removing re-delivered copies shuffles only ids and
counts, never page bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources.pages import classify_pages

BAD_COLUMNS = ["source", "page_id", "fetch_id", "metric_id", "fetched_at", "reason"]


def summarized(pages: DataFrame, metric_col, *more: str) -> DataFrame:
    """One narrow row per landed row: ids, page number, ``more`` columns, reason and response meta."""
    return classify_pages(pages, ["page_id", "fetch_id", metric_col.alias("metric_id"), "fetched_at", "page", *more])


def page_summaries(pages: DataFrame, metric_col, *more: str) -> DataFrame:
    """One narrow row per distinct landed page."""
    return summarized(pages, metric_col, *more).dropDuplicates(["page_id"])


def bad_pages_of(country: DataFrame, indicator: DataFrame) -> DataFrame:
    """Bad pages from the page summaries of both landing tables."""
    c = country.withColumn("source", F.lit("country")).select(*BAD_COLUMNS)
    i = indicator.withColumn("source", F.lit("indicator")).select(*BAD_COLUMNS)
    return c.unionByName(i).where(F.col("reason").isNotNull())


def bad_pages(country_pages: DataFrame, indicator_pages: DataFrame) -> DataFrame:
    """Pages of either landing table whose body yields no records, with the reason."""
    return bad_pages_of(
        page_summaries(country_pages, F.lit(None).cast("string")),
        page_summaries(indicator_pages, F.col("metric_id")),
    )


def fetch_completeness(indicator_pages: DataFrame) -> DataFrame:
    """Per fetch: pages and records promised by the response metadata against those landed."""
    return completeness_of(page_summaries(indicator_pages, F.col("metric_id")))


def completeness_of(pages: DataFrame) -> DataFrame:
    """Fetch completeness from indicator page summaries."""
    ok = F.col("reason").isNull()
    per_fetch = pages.groupBy("fetch_id").agg(
        F.min_by("metric_id", "fetched_at").alias("metric_id"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(F.when(ok, F.col("meta_pages"))).alias("pages_expected"),
        F.count_distinct(F.when(ok, F.col("page"))).cast("int").alias("pages_landed"),
        F.max(F.when(ok, F.col("meta_total"))).alias("records_expected"),
        F.coalesce(F.sum(F.when(ok, F.col("n_records"))), F.lit(0)).cast("bigint").alias("records_landed"),
    )
    return per_fetch.withColumn(
        "complete",
        F.coalesce(F.col("pages_landed") == F.col("pages_expected"), F.lit(False)),
    ).select(
        "fetch_id",
        "metric_id",
        "first_fetched_at",
        F.col("pages_expected").cast("int"),
        "pages_landed",
        F.col("records_expected").cast("bigint"),
        "records_landed",
        "complete",
    )


def download_plan(pages: DataFrame, metric_config: DataFrame, date_range: str, per_page: int = 20000) -> DataFrame:
    """The state of every page that each configured metric's newest fetch of ``date_range`` promised.

    All pages that are not ``landed`` have to be requested. A metric without a
    usable answer starts at page 1 with ``per_page`` records a page.
    """
    ok = F.col("reason").isNull()
    asked = pages.where(F.col("date_range") == date_range)
    fetches = asked.groupBy("metric_id", "fetch_id").agg(
        F.min("fetched_at").alias("_at"),
        F.max(F.when(ok, F.col("meta_pages"))).alias("_pages"),
        F.max(F.when(ok, F.col("meta_per_page"))).alias("_size"),
    )
    newest = fetches.groupBy("metric_id").agg(F.max(F.struct("_at", "fetch_id", "_pages", "_size")).alias("_f"))
    promised = F.col("_f._pages")
    numbers = (
        F.when(promised.isNull(), F.array(F.lit(1)))
        .when(promised >= 1, F.sequence(F.lit(1), promised))
        .otherwise(F.array().cast("array<int>"))
    )
    size = F.when(promised.isNotNull(), F.col("_f._size"))
    wanted = (
        metric_config.where("fetched")
        .select("metric_id")
        .join(newest, "metric_id", "left")
        .select(
            "metric_id",
            F.col("_f.fetch_id").alias("fetch_id"),
            F.explode(numbers).alias("page"),
            F.coalesce(size, F.lit(per_page)).alias("per_page"),
        )
    )
    seen = asked.groupBy("metric_id", "fetch_id", "page").agg(F.bool_or(ok).alias("_ok"))
    state = F.when(F.col("_ok"), "landed").when(~F.col("_ok"), "malformed").otherwise("missing")
    return wanted.join(seen, ["metric_id", "fetch_id", "page"], "left").select(
        "metric_id", "page", "per_page", state.alias("state")
    )
