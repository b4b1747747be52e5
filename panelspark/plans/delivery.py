"""Loading panels that others deliver as CSV."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numeric import parse_period, parse_value
from panelspark.plans.merge import commit_version, written
from panelspark.plans.outputs import run_dir
from panelspark.plans.schemas import FEATURED_SCHEMA
from panelspark.sources.csv import read_delivery


class Delivery(NamedTuple):
    """A loaded delivery: typed panel rows, and the other records as delivered with the reason."""

    panel: DataFrame
    quarantine: DataFrame


def load_delivery(spark: SparkSession, paths: str | list[str], dest: str) -> Delivery:
    """Load panel CSV files, whatever is wrong with single records.

    A record is good if it has a field for each column of the panel, a whole
    number as its period, and a number or nothing as its value. Good ones become
    the current version of ``dest/panel``. The others go, as text, to that of
    ``dest/quarantine`` with the first test they fail as ``reason``: 'fields',
    'period' or 'value'. Every record is in one of the two.
    """
    columns = FEATURED_SCHEMA.fieldNames()
    period, value = parse_period(F.col("period")), parse_value(F.col("value"))
    reason = (
        F.when(F.col("record").isNotNull(), F.lit("fields"))
        .when(period.isNull(), F.lit("period"))
        .when(F.col("value").isNotNull() & value.isNull(), F.lit("value"))
    )
    # Stored once, so that both tables come from one reading of the files.
    records = written(read_delivery(spark, paths, columns).withColumn("reason", reason), run_dir(spark, "delivery"))
    good = records.where("reason is null").withColumns({"period": period, "value": value}).select(*columns)
    return Delivery(commit_version(good, f"{dest}/panel"), commit_version(records.where("reason is not null"), f"{dest}/quarantine"))
