"""Explicit schemas of the published tables; types are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FEATURED_SCHEMA = _s(
    ("entity_id", StringType()),
    ("entity_name", StringType()),
    ("entity_label", StringType()),
    ("region", StringType()),
    ("tier", StringType()),
    ("metric_id", StringType()),
    ("metric_name", StringType()),
    ("period", IntegerType()),
    ("value", DoubleType()),
)
