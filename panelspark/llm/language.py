"""Language identification by compression.

Each known language has a dictionary of raw text for zstandard. A text is
compressed with each of them, and takes the language whose dictionary makes it
smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The answer for texts that have no language.
UNDETERMINED = "und"

#: Bytes of text that are compressed at once; each part starts from the dictionary alone.
PART = 4096


def fit_dictionaries(docs: DataFrame, excerpts: int = 512, characters: int = 256) -> dict[str, bytes]:
    """Text of each language in ``docs`` (text, lang), from a bounded sample.

    About ``excerpts`` different texts of each language lend up to ``characters``
    characters each, from a place that a hash decides. Rows with a null text or
    lang don't count.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    # Copies are drawn together, so a language is as large as its number of different texts.
    sizes = {row.lang: row.texts for row in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return {}
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    share = F.try_element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, excerpts / n)))), F.col("lang"))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - characters, F.lit(1))) + 1
    part = F.substring("text", start.cast("int"), F.lit(characters)).alias("part")
    # Copies would crowd out other texts.
    rows = known.where(draw < share).select("lang", part).distinct().collect()
    found: dict[str, list[str]] = {lang: [] for lang in sizes}
    for row in sorted(rows):
        found[row.lang].append(row.part)
    return {lang: "\n".join(parts).lower().encode() for lang, parts in found.items() if parts}


class Languages:
    """Compressors with one dictionary each."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 5):
        self.names = sorted(dictionaries)
        self._compressors = []
        for name in self.names:
            held = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=level)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=held, level=level, write_content_size=False))

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of the whole text, in lower case, with each dictionary."""
        data = text.lower().encode("utf-8", "replace")
        parts = [data[i : i + PART] for i in range(0, len(data), PART)]
        return np.array([sum(len(c.compress(p)) for p in parts) for c in self._compressors])

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, score from 0 to 1, and by what share the second smallest result is larger."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = float(others.min() / sizes[best] - 1) if len(others) else 1.0
        score = 1 / np.exp(-20 * (sizes / sizes[best] - 1)).sum()
        return self.names[best], float(score), margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """doc_id, lang, score, margin and ``sure`` of every row of ``docs`` (doc_id, text).

    The result is rejected (``sure`` is false) if the second smallest result is
    less than ``least_margin`` larger; ``lang`` still names the best guess. A
    text that is null, empty or without a letter is ``und`` with score 0 and
    rejected. Equal sizes give the first language by name. Rows that share a
    doc_id are judged each on its own. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = Languages(shared.value)
        for batch in batches:
            lang, score, margin = zip(*(languages.predict(t.as_py()) for t in batch.column(1)), strict=True) if len(batch) else ([], [], [])
            columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(margin, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang", "score", "margin"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, lang string, score double, margin double")
    return found.withColumn("sure", F.col("margin") >= least_margin)
