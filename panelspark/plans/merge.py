"""Merging a refresh into stored tables.

Stored tables are Parquet folders written in versions. Each run writes a new
version folder and then appends a commit record that names it; records are
never rewritten, and the one with the greatest number counts. A run that fails
before its record is written leaves the previous version current, and readers
never see a half-written table.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators import observations as obs
from panelspark.operators import star as st
from panelspark.operators.quality import star_audit
from panelspark.sources.tables import if_present


def _last_commit(spark: SparkSession, base: str):
    commits = if_present(lambda: spark.read.schema("number bigint, name string, star string").parquet(f"{base}/_commits"))
    return None if commits is None else commits.orderBy(F.desc("number"), F.desc("name")).first()


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the committed version under ``base``, or None before the first commit."""
    last = _last_commit(spark, base)
    return f"{base}/{last.name}" if last else None


def record_commit(spark: SparkSession, base: str, name: str, star: str | None = None) -> None:
    """Make the complete version folder ``name`` under ``base`` the current one, and with it the version ``star`` of its star."""
    last = _last_commit(spark, base)
    record = spark.range(1, numPartitions=1).select(
        F.lit(last.number + 1 if last else 1).cast("bigint").alias("number"), F.lit(name).alias("name"), F.lit(star).cast("string").alias("star")
    )
    record.write.mode("append").parquet(f"{base}/_commits")


def with_empty_codes(df: DataFrame, codes: list[str]) -> DataFrame:
    """Give empty texts back to the columns ``codes`` of a table that may have been stored in folders by them.

    Earlier versions were, and Spark stores an empty text as null there. These
    columns have no nulls, so each null was an empty text.
    """
    return df.withColumns({c: F.coalesce(c, F.lit("")) for c in codes})


def written(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` at the new ``path`` and return it read back, also when it has no rows.

    Each file is sorted by ``sort_by``, so a filter on these columns skips most
    of it. Their values get no folders: the number of files would grow with
    theirs, and with thousands of metrics writing takes longer than computing.
    """
    rows = df.sortWithinPartitions(*sort_by) if sort_by else df
    rows.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit_version(df: DataFrame, base: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version under ``base`` and make it current."""
    name = f"v-{uuid.uuid4().hex}"
    stored = written(df, f"{base}/{name}", sort_by)
    record_commit(df.sparkSession, base, name)
    return stored


def upsert_latest(latest: DataFrame, base: str) -> DataFrame:
    """Merge the latest value per key into the stored panel.

    Changed keys are updated and new keys inserted; no key is deleted. Where
    the stored and the new row disagree, the later one in arrival order
    (fetched_at, page_id, pos) wins, so replaying old pages never regresses a
    value. Of the same observation the newly computed row wins, as its catalog
    attributes are newer.
    """
    spark = latest.sparkSession
    stored_path = current_version(spark, base)
    merged = latest
    if stored_path is not None:
        stored = with_empty_codes(spark.read.schema(latest.schema).parquet(stored_path), ["metric_id"]).select(*latest.columns)
        rest = [c for c in latest.columns if c not in obs.KEY + obs.ORDER]
        best = F.max(F.struct(*obs.ORDER, "_new", *rest))
        merged = (
            stored.withColumn("_new", F.lit(0)).unionByName(latest.withColumn("_new", F.lit(1)))
            .groupBy(*obs.KEY)
            .agg(best.alias("_b"))
            .select(*obs.KEY, "_b.*")
            .select(*latest.columns)
        )
    return commit_version(merged, base, ["metric_id"]).select(*latest.columns)


def merge_history(history: DataFrame, landed: DataFrame, base: str) -> DataFrame:
    """Merge new catalog versions into the stored history.

    ``history`` tells all about the fetches that are still landed, whose pages'
    times are in ``landed`` (fetched_at); a late page may have undone a version
    there. So stored versions are kept only where they come from fetches that
    are gone. Validity ends and ``is_current`` are recomputed per entity over the
    union, with repeated unchanged versions collapsed.
    """
    spark = history.sparkSession
    stored_path = current_version(spark, base)
    rows = history.withColumn("_new", F.lit(1))
    if stored_path is not None:
        stored = spark.read.parquet(stored_path).select(*history.columns)
        times = landed.select(F.col("fetched_at").alias("valid_from")).distinct()
        stored = stored.join(times, "valid_from", "left_anti").select(*history.columns)
        rows = rows.unionByName(stored.withColumn("_new", F.lit(0)))
    attrs = ["iso3", "name", "region", "tier", "is_sovereign"]
    rows = rows.groupBy("entity_id", "valid_from").agg(
        F.max(F.struct("_new", *attrs)).alias("_a")
    ).select("entity_id", "valid_from", *(F.col(f"_a.{c}") for c in attrs))
    w = Window.partitionBy("entity_id").orderBy("valid_from")
    changed = rows.withColumn("_prev", F.lag(F.struct(*attrs)).over(w)).where(
        ~F.col("_prev").eqNullSafe(F.struct(*attrs))
    )
    merged = changed.select(
        "entity_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("valid_from").over(w).isNull().alias("is_current"),
        *attrs,
    )
    return commit_version(merged, base)


def backfill_periods(stored: DataFrame, clean: DataFrame, valid: DataFrame, entity_labels: DataFrame, lo: int, hi: int, base: str) -> DataFrame:
    """Bring the periods ``lo``..``hi`` of a stored panel up to the newest valid rows.

    The result has the keys of ``clean``. Outside the range a stored row stays as
    it is, and keys that the store lacks, because they landed later, come from
    ``clean``. The result becomes the current version under ``base`` only once it
    is complete.
    """
    inside = F.col("period").between(lo, hi)
    newest = obs.clean_panel(valid.where(inside), entity_labels, last=True)
    earlier = clean.where(~inside).select(*newest.columns)
    kept = stored.where(~inside).join(earlier.select(*obs.KEY), obs.KEY, "left_semi").select(*newest.columns)
    added = earlier.join(stored.select(*obs.KEY), obs.KEY, "left_anti").select(*newest.columns)
    return commit_version(kept.unionByName(added).unionByName(newest), base, ["metric_id"])


class Star(NamedTuple):
    """The three tables of a star schema."""

    entities: DataFrame
    metrics: DataFrame
    facts: DataFrame


def _star_at(spark: SparkSession, path: str) -> Star:
    entities, metrics, facts = (spark.read.parquet(f"{path}/{t}") for t in Star._fields)
    # Earlier versions have folders by key, which give keys back in the type Spark infers.
    facts = facts.withColumn("metric_key", F.col("metric_key").cast("bigint"))
    return Star(entities, metrics, facts.select("entity_key", "metric_key", "period", "value"))


def read_star(spark: SparkSession, base: str) -> Star | None:
    """The published star under ``base``, all tables from one load; None before the first."""
    current = current_version(spark, base)
    return None if current is None else _star_at(spark, current)


def star_of_refresh(spark: SparkSession, dest: str) -> Star | None:
    """The star that belongs to the current refresh under ``dest``; None if none has passed its audit yet."""
    name = star_version(spark, dest)
    return None if name is None else _star_at(spark, f"{dest}/star/{name}")


def star_version(spark: SparkSession, dest: str) -> str | None:
    """The version of the star that the last commit under ``dest`` names."""
    last = _last_commit(spark, dest)
    return last.star if last else None


def stage_star(featured_full: DataFrame, base: str) -> tuple[Star, str, bool]:
    """Write a new star under ``base`` and audit it.

    Returns its tables, its version name and whether the audit passed. Readers
    see it only after :func:`record_commit` is given that name.
    """
    name = f"v-{uuid.uuid4().hex}"
    entities = written(st.star_entities(featured_full), f"{base}/{name}/entities")
    metrics = written(st.star_metrics(featured_full), f"{base}/{name}/metrics")
    facts = written(st.star_facts(featured_full, entities, metrics), f"{base}/{name}/facts", ["metric_key"])
    passed = star_audit(entities, metrics, facts).where(~F.col("passed")).isEmpty()
    return Star(entities, metrics, facts), name, passed


def replace_star(featured_full: DataFrame, base: str) -> tuple[Star, bool]:
    """A new star, which replaces the published one under ``base`` if it passes its audit; and whether it does."""
    star, name, passed = stage_star(featured_full, base)
    if passed:
        record_commit(featured_full.sparkSession, base, name)
    return star, passed


def publish_star(featured_full: DataFrame, base: str) -> DataFrame:
    """Replace the published star by a new one if that passes its audit; table_name, row_count, published."""
    star, passed = replace_star(featured_full, base)
    counts = [
        table.agg(F.lit(label).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.lit(passed).alias("published"))
        for label, table in zip(("countries", "indicators", "facts"), star, strict=True)
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def merge_star(featured_full: DataFrame, base: str) -> Star:
    """Load a refresh into the stored star, keeping earlier surrogate keys stable.

    A code keeps its key for good and takes the refresh's name and attributes;
    new codes get keys after the largest stored one, in first-seen order. Facts
    are upserted by entity, metric and period; facts absent from the refresh
    stay.
    """
    spark = featured_full.sparkSession
    fresh_e, fresh_m = st.star_entities(featured_full), st.star_metrics(featured_full)
    old = read_star(spark, base)
    name = f"v-{uuid.uuid4().hex}"
    entities = _extend_keys(old.entities if old else fresh_e.limit(0), fresh_e, "entity_key", "entity_id")
    metrics = _extend_keys(old.metrics if old else fresh_m.limit(0), fresh_m, "metric_key", "metric_id")
    entities = written(entities, f"{base}/{name}/entities")
    metrics = written(metrics, f"{base}/{name}/metrics")
    facts = (
        featured_full.join(entities.select("entity_id", "entity_key"), "entity_id")
        .join(metrics.select("metric_id", "metric_key"), "metric_id")
        .select("entity_key", "metric_key", "period", "value")
    )
    if old:
        key = ["entity_key", "metric_key", "period"]
        earlier = old.facts.join(facts.select(*key), key, "left_anti").select(*facts.columns)
        facts = facts.unionByName(earlier)
    facts = written(facts, f"{base}/{name}/facts", ["metric_key"])
    record_commit(spark, base, name)
    return Star(entities, metrics, facts)


def _extend_keys(old: DataFrame, fresh: DataFrame, key: str, code: str) -> DataFrame:
    """One row per code: stored codes keep their keys, unseen ones get new keys after the stored maximum."""
    rest = [c for c in fresh.columns if c not in (key, code)]
    one = fresh.groupBy(code).agg(F.min(F.struct(key, *rest)).alias("_first")).select(code, "_first.*")
    known = one.drop(key).join(old.select(code, key), code)
    top = old.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    new = one.join(old, code, "left_anti").withColumn(
        key, (top + F.row_number().over(Window.orderBy(key))).cast("bigint")
    )
    gone = old.join(one, code, "left_anti")
    return known.unionByName(new).unionByName(gone).select(*fresh.columns)
