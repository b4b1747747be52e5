"""The operators of this package, applied to the tables of a data folder.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.collocations import collocations
from panelspark.llm.contamination import contaminated
from panelspark.llm.language import fit_dictionaries, identify_languages
from panelspark.llm.metric_search import top_products
from panelspark.llm.near_duplicates import near_duplicates
from panelspark.llm.packing import pack_documents
from panelspark.llm.quality import classify_quality
from panelspark.llm.repeated_passages import repeated_passages
from panelspark.llm.repetition import repetition
from panelspark.llm.staging import new_path
from panelspark.llm.token_files import read_tokens, write_tokens
from panelspark.llm.tokens import vocabulary_path
from panelspark.llm.toxicity import fit_toxicity, score_toxicity
from panelspark.llm.url_filter import filter_urls
from panelspark.llm.whitening import whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as bit-packed token ids and lists each one's place, length and checksum as read back."""
    path = new_path(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, Path(vocabulary_path()).read_text("utf-8"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: Rules of the URL filter: host, then the start of the path.
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the longest rule that fits its URL, and whether that rule blocks it."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, BLOCKED_URLS, ALLOWED_URLS).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth one, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 token ids, with its checksum."""
    vocabulary = Path(vocabulary_path()).read_text("utf-8")
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary, end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of near duplicates that it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"), words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(4, 2)
    found = identify_languages(docs, fit_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "margin", "sure")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is of good quality, learned from two thirds of the labels."""
    held_out = _held_out(3, 1)
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = classify_quality(table(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is toxic, learned from four fifths of the labels."""
    held_out = _held_out(5, 0)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = score_toxicity(docs, fit_toxicity(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that occurs earlier in the documents, with where it is and where it was first."""
    return repeated_passages(table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and their similarity."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, among those found 100 times or more."""
    return collocations(table(spark, folder, "documents"), least=100, longest=5, most=2000)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long enough and repeat themselves little enough to be kept."""
    found = repetition(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*counts, failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), "in_lines", "in_runs")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 strongest components, each with unit variance; entries count in steps of 1/64."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    steps = F.transform("embedding", lambda x: F.try_add(F.floor(x.cast("double") * 64), F.lit(1_000_000)))
    found = whiten(table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("vector")), most=32)
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
