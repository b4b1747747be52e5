"""Mines phrases whose words occur together more often than apart.

Every place in a text starts a *suffix*: the words from there on, up to the end
of the clause. Suffixes are routed by their leading words, so that equal
beginnings meet in one range. Each range is sorted by a multikey three-way
quicksort of pointers, which splits at one word at a time. The size of a part
that is equal up to some word is the count of that phrase, and parts too small
for any frequent phrase are abandoned at once.

Most pairs of words are rare. Their hashes are counted first, and a bitmap of
fixed size tells where no frequent phrase can go on, which cuts most suffixes
short before they are routed.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.staging import stored

#: Lower-cases A to Z and makes every mark or break that ends a clause a line break.
_CLAUSES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands for the end of a clause; no word can hold it.
_END = b"."

#: Words that are counted together before they leave a task, and known words at which a task forgets them.
BLOCK, MOST_WORDS = 1 << 21, 1 << 18
#: Bits of the bitmap of frequent pairs: 16 MB. Should it fill up, more suffixes are routed; counts stay exact.
BITMAP = 1 << 27
#: About how many suffixes a task sorts.
RANGE = 1 << 19
#: Rows of one batch on its way to Spark.
ROWS = 1 << 16


class Words(dict):
    """Numbers the words of one language in order of appearance; 0 is the end of a clause."""

    def __init__(self, lang: str = ""):
        super().__init__({_END: 0})
        self.seed = xxhash.xxh64_intdigest(lang)
        self.listed, self.hashes = [_END], array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.listed)
        self.listed.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """A well-mixed hash for every two words in a row."""
        hashes = np.array(self.hashes, np.uint64)[numbers]
        mixed = (hashes[:-1] << np.uint64(1) | hashes[:-1] >> np.uint64(63)) ^ hashes[1:]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ mixed >> np.uint64(32)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Languages with the numbers of their words, clause by clause, about ``BLOCK`` at once."""
    known: dict[str, Words] = {}
    held: dict[str, list[np.ndarray]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if lang not in known:
                known[lang] = Words(lang)
            words = (text.as_py() or b"").translate(_CLAUSES).replace(b"\n", b" . ").split()
            words.append(_END)
            held.setdefault(lang, []).append(known[lang].numbers(words))
            size += len(words)
            if size > BLOCK:
                yield from ((name, known[name], np.concatenate(parts)) for name, parts in held.items())
                held, size = {}, 0
                if sum(map(len, known.values())) > MOST_WORDS:
                    known = {}
    yield from ((name, known[name], np.concatenate(parts)) for name, parts in held.items())


def _rows(**columns) -> Iterator[pa.RecordBatch]:
    table = pa.table(columns)
    return iter(table.to_batches(max_chunksize=ROWS))


def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of hashes of pairs, and (as the empty word) of all words."""
    for lang, words, numbers in blocks(batches):
        counts = np.bincount(numbers, minlength=len(words.listed))
        counts[0] = 0
        found = np.flatnonzero(counts)
        texts = pa.array([words.listed[i] for i in found.tolist()] + [b""], pa.binary()).cast(pa.string())
        counts = np.append(counts[found], counts.sum())
        yield from _rows(lang=pa.array([lang] * len(texts), pa.string()), word=texts, pair=pa.nulls(len(texts), pa.int64()), n=counts)
        whole = (numbers[:-1] > 0) & (numbers[1:] > 0)
        pairs, counts = np.unique(words.pairs(numbers)[whole].view(np.int64), return_counts=True)
        yield from _rows(lang=pa.nulls(len(pairs), pa.string()), word=pa.nulls(len(pairs), pa.string()), pair=pairs, n=counts)


def suffixes(numbers: np.ndarray, likely: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes of two or more words, one per row and padded with 0, and how often each occurs.

    ``likely`` tells of every two words in a row whether a phrase may hold them.
    """
    at = np.flatnonzero(likely)
    alive = np.ones(len(at), bool)
    table = np.zeros((len(at), longest), np.int32)
    table[:, 0] = numbers[at]
    likely = np.append(likely, np.zeros(longest, bool))
    for column in range(1, longest):
        alive &= likely[at + column - 1]
        table[alive, column] = numbers[at[alive] + column]
    code = table[:, 0].astype(np.int64)
    for column in range(1, longest):  # equal rows get equal codes, which stay small
        code = np.unique(code * (numbers.max(initial=0) + 1) + table[:, column], return_inverse=True)[1]
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    return table[first], counts


def sort_suffixes(table: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """A row, a number of columns and a count for all beginnings of rows that occur ``least`` times or more.

    Rows end at 0. This is a three-way quicksort of pointers to rows: rows that
    are less, equal or greater at one column are parted, and only those that
    are equal go on to the next column. What can't reach ``least`` is left unsorted.
    """
    waiting = [(np.arange(len(table)), 0)]
    while waiting:
        rows, column = waiting.pop()
        if len(rows) == 0 or (total := int(counts[rows].sum())) < least:
            continue
        keys = table[rows, column]
        some = np.sort(keys[:: max(1, len(keys) // 9)])
        middle = some[len(some) // 2]
        equal = keys == middle
        if not equal.all():
            waiting += [(rows[keys < middle], column), (rows[keys > middle], column)]
            rows = rows[equal]
            total = int(counts[rows].sum())
        if middle and total >= least:
            yield int(rows[0]), column + 1, total
            if column + 1 < table.shape[1]:
                waiting.append((rows, column + 1))


def count_phrases(least: int, longest: int):
    """Counts the beginnings of all suffixes of a range.

    Those of its first and last suffix may go on in the ranges beside it, so
    they are counted however rare they are.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, counts = [], [], []
        for batch in batches:
            names += batch.column(0).to_pylist()
            texts += [t.encode() for t in batch.column(1).to_pylist()]
            counts.append(batch.column(2).to_numpy())
        if not texts:
            return
        counts, words, langs = np.concatenate(counts), Words(), {}
        numbers = words.numbers(b". ".join([*texts, b""]).split())
        ends = np.flatnonzero(numbers == 0)
        lengths = np.diff(ends, prepend=-1) - 1
        table = np.zeros((len(texts), longest + 1), np.int32)
        table[:, 0] = [langs.setdefault(name, len(langs) + 1) for name in names]
        row = np.repeat(np.arange(len(texts)), lengths)
        inside = np.flatnonzero(numbers)
        table[row, inside - np.repeat(ends - lengths, lengths) + 1] = numbers[inside]
        found = {}
        for at, columns, n in sort_suffixes(table, counts, least):
            if columns > 2:  # the language and two words
                found[tuple(table[at, :columns].tolist())] = at, columns - 1, n
        for at in {f(range(len(texts)), key=lambda i: (names[i].encode(), texts[i])) for f in (min, max)}:
            same = np.ones(len(texts), bool)
            for column in range(int(lengths[at]) + 1):
                same &= table[:, column] == table[at, column]
                if column > 1:
                    found[tuple(table[at, : column + 1].tolist())] = at, column, int(counts[same].sum())
        rows = [(names[at], b" ".join(texts[at].split(b" ")[:size]).decode(), size, n) for at, size, n in found.values()]
        lang, phrase, size, n = zip(*rows, strict=True)
        yield from _rows(lang=pa.array(lang, pa.string()), phrase=pa.array(phrase, pa.string()), words=pa.array(size, pa.int32()), n=pa.array(n, pa.int64()))

    return each


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more, and the number of words, by language.

    The first table has lang, phrase, words (their number) and n; the second lang and total.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text"))
    parts = texts.mapInArrow(count_parts, "lang string, word string, pair long, n long").groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
    parts = stored(parts.where((F.col("n") >= least) | (F.col("word") == "")), "counts")
    totals = parts.where("word = ''").select("lang", F.col("n").alias("total"))
    place = F.col("pair").bitwiseAND(BITMAP - 1) + 1  # Spark counts places, and buckets of 2**15, from 1
    bits = parts.where("pair is not null").groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((BITMAP >> 15, 1 << 12), np.uint8)
    for row in bits.toLocalIterator():  # no more than the bitmap's size
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(bitmap.tobytes())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, np.uint8)
        for lang, words, numbers in blocks(batches):
            places = (words.pairs(numbers) & np.uint64(BITMAP - 1)).astype(np.int64)
            likely = (numbers[:-1] > 0) & (numbers[1:] > 0) & (bitmap[places >> 3] >> (places & 7) & 1 > 0)
            table, counts = suffixes(numbers, likely, longest)
            listed = pa.array(words.listed, pa.binary())
            for i in range(0, len(table), ROWS):
                columns = [listed.take(pa.array(c, mask=c == 0)) for c in table[i : i + ROWS].T]
                size = len(columns[0])
                suffix = pc.binary_join_element_wise(*columns, pa.array([b""] * size), b" ", null_handling="skip")  # each word ends with a space
                yield from _rows(lang=pa.array([lang] * size, pa.string()), suffix=suffix.cast(pa.string()), n=counts[i : i + ROWS])

    found = stored(texts.mapInArrow(each, "lang string, suffix string, n long"), "suffixes")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), found.count() // RANGE)
    ordered = found.repartitionByRange(ranges, "lang", "suffix")
    phrases = ordered.mapInArrow(count_phrases(least, longest), "lang string, phrase string, words int, n long")
    phrases = phrases.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = parts.where("word <> ''").select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n")
    return stored(words.unionByName(phrases), "phrases"), totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language that hold together best: lang, rank, phrase, a, l, r, n and score.

    Words are what white space parts, with A to Z in lower case; phrases have
    two or more of them and don't go over line breaks or any of ``.,;:!?``. A
    phrase occurs ``a`` times, its first and second half ``l`` and ``r`` times
    among ``n`` words, and its score is ``1000 * a * n / (l * r)``, rounded
    down, at the cut where that is least. Phrases that never occur outside a
    longer one are left out. Ties go to the more frequent phrase, then to the
    first in the order of bytes. Null texts are empty, null languages ``und``.
    Repeated rows count each time. Other columns are ignored.
    """
    known, totals = frequent_phrases(docs, least, longest)
    phrases = known.where("words > 1")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("rest", F.expr("substring(phrase, length(first) + 2)")).withColumnRenamed("n", "a")
    first, rest = (known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cut = cut.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
    cut = cut.withColumn("over", F.lit(1000) * wide("a") * wide("total")).withColumn("under", wide("l") * wide("r")).withColumn("score", F.expr("over div under"))
    scored = cut.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase is as frequent as some longer one only if it is so with one word more.
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("a")).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.join(longer, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

