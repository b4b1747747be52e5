"""Top-k, bottom-k and numbering.

Ties are broken by ascending ``entity_id`` (or another given column) so that a
ranking never depends on partitioning. Nulls never rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelspark.plans.outputs import run_dir


def _order(by: str, descending: bool, tiebreak: Sequence[str]) -> list[Column]:
    primary = F.col(by).desc() if descending else F.col(by).asc()
    return [primary, *[F.col(c).asc() for c in tiebreak]]


def top_k(
    df: DataFrame,
    by: str,
    k: int = 10,
    descending: bool = True,
    tiebreak: Sequence[str] = ("entity_id",),
    position: str = "position",
) -> DataFrame:
    """The min(k, n) most extreme non-null rows, numbered from 1.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    k best rows and only those reach the final merge. The numbering window then
    runs over at most k rows.
    """
    order = _order(by, descending, tiebreak)
    best = df.where(F.col(by).isNotNull()).orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    k: int = 10,
    descending: bool = True,
    tiebreak: Sequence[str] = ("entity_id",),
    position: str = "position",
) -> DataFrame:
    """Top k rows of each group, numbered from 1 within the group.

    A rank filter over a partitioned window lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each task forwards at most k rows
    per group even when one group is very large.
    """
    order = _order(by, descending, tiebreak)
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.where(F.col(by).isNotNull())
        .withColumn(position, F.row_number().over(w).cast("int"))
        .where(F.col(position) <= k)
    )


def extremes(
    df: DataFrame, by: str, k: int = 10, group: Sequence[str] = (), tiebreak: Sequence[str] = ("entity_id",)
) -> DataFrame:
    """Top and bottom k as one table with a ``side`` column ('top' or 'bottom')."""
    if group:
        top = top_k_per_group(df, group, by, k, True, tiebreak)
        bottom = top_k_per_group(df, group, by, k, False, tiebreak)
    else:
        top = top_k(df, by, k, True, tiebreak)
        bottom = top_k(df, by, k, False, tiebreak)
    return top.withColumn("side", F.lit("top")).unionByName(
        bottom.withColumn("side", F.lit("bottom"))
    )


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """``df`` with ``name``, the row numbers 1..n in ``order``, which must have no ties.

    Rows are sorted in ranges and numbered within each, and each range is
    offset by the rows of those before it. So no task sorts more than a range.
    The ranges are stored first: sampled anew, their borders might move.
    """
    spark = df.sparkSession
    path = run_dir(spark, "numbered")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)  # the range, then 33 bits for the place in it
    stored = spark.read.schema(StructType([*df.schema.fields, StructField("_place", LongType())])).parquet(path)
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(part.alias("_part")).count()  # one row for each range
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return stored.withColumn("_part", part).join(offsets, "_part").select(*df.columns, place.alias(name))
