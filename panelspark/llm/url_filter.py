"""URL filtering by lists of hosts and paths, through a cascade of Bloom filters.

A rule is a host followed by the start of a path, such as ``example.net/en/``.
The first filter of a cascade holds the listed keys. The second holds those
keys of the corpus that the first accepts wrongly, the third those listed keys
that the second accepts wrongly, and so on until no error is left. For every
key of the corpus the answer is therefore exact, and looking it up joins
nothing. The filters grow with the list and only with the logarithm of the
corpus.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.staging import stored

#: Most bits that a filter may have, as it goes to every executor.
MOST_BITS = 1 << 30


def host_of(url: Column) -> Column:
    """Lower-cased host: what lies between ``://`` and the next ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


@dataclass
class _Filter:
    """One Bloom filter; ``words`` holds its bits as an array of 64-bit integers."""

    level: int
    bits: int
    hashes: int
    words: Column | None = None

    def positions(self, key: Column) -> list[Column]:
        bits = F.lit(self.bits).cast("long")
        first = F.pmod(F.xxhash64(F.lit(self.level), key), bits)
        step = F.pmod(F.xxhash64(key, F.lit(self.level)), bits)
        return [F.pmod(first + F.lit(i) * step, bits) for i in range(self.hashes)]

    def accepts(self, key: Column) -> Column:
        found = F.lit(True)
        for at in self.positions(key):
            word = F.element_at(self.words, (F.floor(at / 64) + 1).cast("int"))
            found = found & (F.getbit(word, F.pmod(at, F.lit(64)).cast("int")) == 1)
        return found


@dataclass
class Cascade:
    """Exact membership of a set of keys among all keys that it was built with."""

    filters: list[_Filter] = field(default_factory=list)

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.filters):
            found = level.accepts(key) & ~found
        return found


def _filled(keys: DataFrame, level: int, n_keys: int, error: float) -> _Filter:
    """A filter of the given keys with about the given rate of false positives."""
    hashes = max(1, round(-math.log2(error)))
    bits = 64 * math.ceil(max(1, n_keys) * hashes / math.log(2) / 64)
    if bits > MOST_BITS:
        raise ValueError(f"a list of {n_keys} keys needs {bits} bits; split it into lists of fewer keys")
    made = _Filter(level, bits, hashes)
    at = keys.select(F.explode(F.array(*made.positions(F.col("key")))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("at", F.lit(64)).cast("int"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    values = [0] * (bits // 64)
    for row in words.collect():  # at most MOST_BITS
        values[row.word] = row.bits
    made.words = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return made


def build_cascade(listed: DataFrame, corpus: DataFrame, corpus_size: int) -> Cascade:
    """A cascade for the keys in ``listed`` among those in ``corpus``; both have one column, ``key``.

    ``corpus`` is read once, may repeat keys and may hold listed ones.
    ``corpus_size`` is a rough count of its rows and decides only the size of
    the first filter. Null keys belong to neither.
    """
    inside = stored(listed.where("key is not null").distinct(), "listed-keys")
    n_inside = inside.count()
    cascade = Cascade()
    if not n_inside:
        return cascade
    outside, error = corpus, min(0.5, n_inside / max(1, corpus_size))
    while n_inside:
        level = _filled(inside, len(cascade.filters), n_inside, error)
        cascade.filters.append(level)
        wrong = outside.where(level.accepts(F.col("key"))).select("key", F.lit(0).alias("listed"))
        if len(cascade.filters) == 1:  # the corpus may hold listed keys
            wrong = wrong.unionByName(inside.select("key", F.lit(1).alias("listed")))
        wrong = wrong.groupBy("key").agg(F.max("listed").alias("listed")).where("listed = 0").select("key")
        inside, outside, error = stored(wrong, "wrong-keys"), inside, 0.5
        n_inside = inside.count()
    return cascade


def filter_urls(
    pages: DataFrame, blocked: Iterable[str], allowed: Iterable[str], url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Adds host, path, rule and verdict to every row, by the longest rule that fits its URL.

    A rule fits its host and all hosts below it if the path starts with the
    rule's. Of rules of equal length the one with the longer host wins; a rule
    on both lists blocks. A URL that no rule fits has a null rule and the
    verdict ``otherwise``. A null URL, or one without ``://``, has an empty
    host and path. Columns of these four names are replaced, all others kept;
    repeated rows stay.
    """
    spark = pages.sparkSession
    block, allow = set(blocked), set(allowed)
    rules = sorted(block | allow)
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = _fitting_shapes(F.col("host"), F.col("path"), rules)
    corpus = pages.select(F.explode(keys).alias("fits")).select("fits.key")
    size = pages.count()
    listed = build_cascade(_keys(spark, rules), corpus, size)
    lets_in = build_cascade(_keys(spark, sorted(allow - block)), _keys(spark, rules), len(rules))
    fits = F.filter(keys, lambda k: listed.contains(k["key"]))
    return pages.withColumn("rule", F.array_max(fits)["key"]).withColumn(
        "verdict",
        F.when(F.col("rule").isNull(), otherwise).when(lets_in.contains(F.col("rule")), "allow").otherwise("block"),
    )


def _keys(spark: SparkSession, keys: list[str]) -> DataFrame:
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(keys)), "array<string>")).alias("key"))


def _fitting_shapes(host: Column, path: Column, rules: list[str]) -> Column:
    """The keys that rules for this host and path could have, each after its length and that of its host.

    Only as many labels and path characters count as some rule has, so long
    URLs give no more keys than short ones.
    """
    hosts = [r.partition("/")[0] for r in rules]
    shapes = sorted({(h.count(".") + 1, len(r) - len(h)) for h, r in zip(hosts, rules, strict=True)})
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    found = []
    for n, length in shapes:
        end = F.substring_index(host, ".", -n)
        key = F.concat(end, F.substring(path, 1, length))
        fits = (labels >= n) & (F.length(path) >= length)
        found.append(F.when(fits, F.struct(F.length(key).alias("length"), F.length(end).alias("host"), key.alias("key"))))
    return F.array_compact(F.array(*found))
