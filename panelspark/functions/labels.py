"""Label lookups expressed as joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def translate(
    df: DataFrame,
    translations: DataFrame,
    domain: str,
    source_col: str,
    out_col: str,
    fallback: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the translation of ``source_col`` in ``domain``, else the fallback.

    ``translations`` has columns (domain, source, label) and is unique on
    (domain, source) after removing copies. Matching is exact. The fallback
    defaults to the source text itself.
    """
    lookup = (
        translations.where(F.col("domain") == domain)
        .select(F.col("source").alias("_tr_source"), F.col("label").alias("_tr_label"))
        .dropDuplicates(["_tr_source"])
    )
    fb = F.col(source_col) if fallback is None else fallback
    return (
        df.join(lookup, F.col(source_col) == F.col("_tr_source"), "left")
        .withColumn(out_col, F.coalesce(F.col("_tr_label"), fb))
        .drop("_tr_source", "_tr_label")
    )
