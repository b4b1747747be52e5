"""Named Parquet inputs of one data folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path doesn't exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy access to the landing and reference tables stored as ``<root>/<name>.parquet``.

    Reading is lazy: nothing is scanned until a query needs it, and Catalyst
    prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def country_pages(self) -> DataFrame:
        return self.read("country_pages")

    @cached_property
    def indicator_pages(self) -> DataFrame:
        return self.read("indicator_pages")

    @cached_property
    def metric_config(self) -> DataFrame:
        return self.read("metric_config")

    @cached_property
    def entity_labels(self) -> DataFrame:
        return self.read("entity_labels")

    @cached_property
    def translations(self) -> DataFrame:
        return self.read("translations")

    @cached_property
    def view_requests(self) -> DataFrame:
        return self.read("view_requests")
