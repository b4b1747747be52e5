"""Prepares the ``documents`` of a data folder for language-model training.

Toxic documents, near duplicates, repeated passages and documents with
benchmark items go, one after the other, and the rest is packed into training
sequences. Each stage is written as Parquet before the next one reads it, so a
failed stage starts from its predecessor's files.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.contamination import contaminated
from panelspark.llm.near_duplicates import near_duplicates
from panelspark.llm.packing import pack_documents
from panelspark.llm.queries import table
from panelspark.llm.repeated_passages import cut_passages, repeated_passages
from panelspark.llm.staging import new_path, stored
from panelspark.llm.tokens import vocabulary_path
from panelspark.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, as the folder's ``labels`` mark them; all, if these teach nothing."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels)
    if not model.learned:
        return docs
    scored = score_toxicity(docs, model, "__toxicity")
    return scored.where(F.col("__toxicity") < 0.5).select(*docs.columns)


def _with_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of documents that hold an item of the folder's ``benchmark``."""
    return contaminated(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: that with the least id, of those without benchmark items if there are any."""
    found = stored(near_duplicates(docs, words=3, distance=2).select("doc_id", "component_id"), "groups")
    several = found.where("doc_id <> component_id").select("component_id").distinct()
    members = stored(found.join(several, "component_id", "left_semi"), "members")
    items = _with_items(spark, docs.join(members, "doc_id", "left_semi"), sf_dir).withColumn("late", F.lit(True))
    ranked = members.join(items, "doc_id", "left").withColumn("place", F.struct(F.coalesce("late", F.lit(False)), "doc_id"))
    kept = ranked.groupBy("component_id").agg(F.min("place").alias("first")).select(F.col("first.doc_id").alias("doc_id"))
    return docs.join(members.join(kept, "doc_id", "left_anti").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the passages that others have too, or that come again; ``n_chars`` follows the new text."""
    cut = cut_passages(docs, repeated_passages(docs, last=_with_items(spark, docs, sf_dir)))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the folder's ``benchmark``."""
    return docs.join(_with_items(spark, docs, sf_dir), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 token ids; id 1 ends a document."""
    return pack_documents(docs, Path(vocabulary_path()).read_text("utf-8"), end_id=1, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` and returns the last one's rows."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
