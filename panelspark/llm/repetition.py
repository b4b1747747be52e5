"""Quality rules on repetition within a text.

Rolling hashes of several lengths find the runs of words that a text repeats.
What counts is how many of its characters lie in such repeats, and in repeated
lines: boilerplate, lists and loops of generated text have many.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The largest share of a text's characters that may lie in repeated runs of so many words, and in repeated lines.
#: These leave room for one sentence that a text of 60 words has twice.
MOST_IN_RUNS = {5: 0.30, 7: 0.25, 10: 0.20}
MOST_IN_LINES = 0.20

_SYMBOLS, _SPACE = b"#*$%&|<>", b" \t\n\v\f\r"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

REPETITION_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
in_lines double, in_runs array<double>, repetitive boolean"""


def _characters(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode())


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand that occur more than once, and where those that occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    every = again.copy()
    every[order[:-1][same]] = True
    return every, again


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """The places within ``length`` behind any of the marked starts."""
    edges = np.zeros(len(starts) + length, np.int32)
    edges[: len(starts)] += starts
    edges[length:] -= starts
    return np.cumsum(edges)[:-1] > 0


def measure(text: bytes | None) -> tuple[int, int, int, int, int, float, list[float], bool]:
    """Counts and shares of a whole text, in the order of ``REPETITION_SCHEMA``."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    size = _characters(text.translate(None, _SPACE))
    again = sum((n - 1) * _characters(line.translate(None, _SPACE)) for line, n in Counter(lines).items() if n > 1)
    in_lines, in_runs, repeated = again / max(1, size), [0.0] * len(MOST_IN_RUNS), 0
    if len(words) > 3:
        known: dict[bytes, int] = {}
        numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
        values = (numbers + np.uint64(1)) * _FACTOR
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(32)
        rolling = values
        for length in range(2, 1 + min(len(words) - 1, max(MOST_IN_RUNS))):
            rolling = rolling[:-1] * _FACTOR + values[length - 1 :]
            if length == 3 or length in MOST_IN_RUNS:
                every, later = repeats(rolling)
                if not later.any():  # then no longer run is repeated either
                    break
                if length == 3:
                    repeated = int(covered(every, 3).sum())
                    sizes = np.array([_characters(w) for w in known])[numbers.astype(np.int64)]
                else:
                    in_runs[list(MOST_IN_RUNS).index(length)] = float(sizes[covered(later, length)].sum() / size)
    bad = in_lines > MOST_IN_LINES or any(x > most for x, most in zip(in_runs, MOST_IN_RUNS.values(), strict=True))
    return len(words), size, symbols, dup_lines, repeated, in_lines, in_runs, bad


def repetition(docs: DataFrame) -> DataFrame:
    """How much each text repeats itself, one row for every row of ``docs``.

    ``n_words`` words, which white space parts, have ``word_chars`` characters.
    ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` the lines
    with words that equal an earlier one, and ``n_repeat_words`` the words in runs
    of three that the text has twice or more. ``in_lines`` and ``in_runs`` are the
    shares of characters in lines, and in runs of 5, 7 and 10 words, that
    occurred before. ``repetitive`` tells whether any of these is too large. Null
    and empty texts have no words and repeat nothing. Other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.int64()] * 5, pa.float64(), pa.list_(pa.float64()), pa.bool_()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "in_lines", "in_runs", "repetitive"]
        for batch in batches:
            if len(batch):
                columns = zip(*(measure(t.as_py()) for t in batch.column(1)), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(each, REPETITION_SCHEMA)
