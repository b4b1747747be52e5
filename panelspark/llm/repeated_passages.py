"""Removes passages that documents share, by hashing their lines and sentences.

Units are lines, and the sentences and longer clauses within them. Their normalised forms are
hashed and the digests grouped over the whole corpus. Of each the earliest
occurrence stays, and later ones go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.staging import stored

#: Where a clause ends: behind a line break, or behind marks and white space. Marks are tried from the first of a run only.
_END = re.compile(r"(?<![.,;:!?])[.,;:!?]++\s++|\n\s*+")
#: A clause of fewer words is one unit with what follows it in its line.
LEAST_CLAUSE = 6

UNIT_SCHEMA = "doc_id long, unit int, start int, end int, words int, digest long"


def units(text: str | None) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, number of words and digest of each unit that has words; ends include white space behind it.

    Case, white space and marks around words make no difference.
    """
    text, start, last, words = text or "", 0, 0, []
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        clause = text[last:end].lower().split()
        words += clause
        # Where a unit ends depends on the clause alone, so a passage has the same units wherever it stands.
        if words and (len(clause) >= LEAST_CLAUSE or end == len(text) or "\n" in text[last:end]):
            digest = xxhash.xxh3_64_intdigest(" ".join(words).strip(".,;:!?"))
            yield start, end, len(words), digest - (1 << 63)
            start, words = end, []
        last = end


def hashed_units(docs: DataFrame) -> DataFrame:
    """All units of all texts, numbered within their documents."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                rows = [(k, n, *u) for k, t in zip(part.column(0).to_pylist(), part.column(1), strict=True) for n, u in enumerate(units(t.as_py()))]
                if rows:
                    kinds = [pa.int64(), *[pa.int32()] * 4, pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "unit", "start", "end", "words", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null").mapInArrow(each, UNIT_SCHEMA)


def repeated_passages(docs: DataFrame, least_chars: int = 0, last: DataFrame | None = None) -> DataFrame:
    """Passages that occur earlier in the corpus: doc_id, start, end, words, first_doc_id.

    A passage is one repeated unit or several in a row. ``start`` and ``end``
    are offsets in the original text. Documents rank by doc_id, units by their
    place; the documents whose doc_id is in ``last`` rank behind all others.
    ``first_doc_id`` has the earliest occurrence of the passage's first unit and
    may be the document itself. Passages of fewer than ``least_chars`` characters
    are left out; by default none are. Rows that share a doc_id must be copies:
    they count as one document. Null ids and texts, and texts without words, have
    no passages. Other columns are ignored.
    """
    found = stored(hashed_units(docs), "units")
    late = F.lit(False)
    if last is not None:
        found = found.join(stored(last.select("doc_id").distinct().withColumn("late", F.lit(True)), "last"), "doc_id", "left")
        late = F.coalesce("late", F.lit(False))
    # Counts and minima are combined in each task, so a sentence that is everywhere costs no more than others.
    place = F.struct(late.alias("late"), "doc_id", "unit")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = stored(first.where("first <> last").select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.unit").alias("first_unit")), "repeated")
    again = found.join(first, "digest").where("doc_id <> first_doc_id or unit <> first_unit").drop("digest", "first_unit").distinct()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    passages = again.withColumn("run", F.col("unit") - place).groupBy("doc_id", "run")
    passages = passages.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min_by("first_doc_id", "unit").alias("first_doc_id"))
    return passages.where(F.col("end") - F.col("start") >= least_chars).drop("run")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with their texts less the given passages (doc_id, start, end); all rows and other columns are kept."""

    @F.pandas_udf("string")
    def rest(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_without(t, c) for t, c in zip(texts, cuts, strict=True)])

    cuts = passages.groupBy(F.col("doc_id").alias("__id")).agg(F.array_sort(F.collect_list(F.array("start", "end"))).alias("__cuts"))
    joined = docs.join(cuts, F.col("doc_id") == F.col("__id"), "left")
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(rest("text", "__cuts"))
    return joined.withColumn("text", text).select(*docs.columns)


def _without(text: str | None, cuts: list | None) -> str | None:
    if text is None or cuts is None:
        return text
    parts, last = [], 0
    for start, end in cuts:
        parts.append(text[last:start])
        last = end
    return "".join([*parts, text[last:]])
