"""Finds benchmark items in documents.

Windows of about an item's size slide over every text, one word at a time, and
each gets a SimHash of its word pairs. A multi-index finds all windows whose
fingerprints are within some distance of an item's: the 64 bits form four
blocks, one of which then differs in at most a quarter as many bits. An edited
item may be further away, but a text that is similar enough always repeats a
run of its words unchanged. So short tiles of each item, placed so that every
such run holds one, are also looked up. What is found is checked by the exact
similarity of five-word shingles.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.simhash import LANES

#: Bits in which the fingerprints of a window and an item may differ.
RADIUS = 7
#: Sizes of windows grow by this factor; none has more than 240 words, so that an octet counts its pairs.
STEP, LARGEST = 1.4, 240
#: Words that are handled at once.
AT_ONCE = 1 << 14
#: The most words of a tile.
TILE = 10

MATCH_SCHEMA = "doc_id long, item_id long, start int, end int, similarity double"


class _Hashes(dict):
    """Hashes of words; case and marks around them make no difference."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.strip(b".,;:!?\"'()"))
        return found


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A well-mixed hash for every two words in a row."""
    mixed = (hashes[:-1] ^ (hashes[1:] << np.uint64(1) | hashes[1:] >> np.uint64(63))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def window_fingerprints(sums: np.ndarray, words: int) -> np.ndarray:
    """SimHash of every ``words`` words in a row, from running sums of the bits of their pairs."""
    pairs = words - 1
    counts = sums[pairs:] - sums[:-pairs]
    over = counts + np.uint64((127 - pairs // 2) * 0x0101010101010101)  # the top bit of an octet: set in over half
    return np.packbits((over & np.uint64(0x8080808080808080)).view(np.uint8), axis=1, bitorder="little").view("<u8").ravel()


def running_sums(hashes: np.ndarray) -> np.ndarray:
    lanes = LANES[_pairs(hashes).view(np.uint8)].reshape(-1, 8)
    return np.concatenate([np.zeros((1, 8), np.uint64), np.cumsum(lanes, axis=0, dtype=np.uint64)])


def shingles(hashes: list[int], words: int) -> Counter:
    """How often each run of ``words`` words occurs; all of them are one if there are fewer."""
    return Counter(tuple(hashes[i : i + words]) for i in range(max(1, len(hashes) - words + 1)))


def unchanged_run(length: int, words: int, least: float) -> int:
    """Words in a row that a text shares with an item of ``length`` words, at least, if their similarity is ``least``.

    Each change inside an item costs ``words - 1`` shingles or more, on both
    sides; a document that ends within the item costs them on one side only.
    """
    words = min(words, length)
    total, cost = length - words + 1, max(1, words - 1)
    changes = int((1 - least) * total / (1 + least) / cost + 1e-9)
    return min(math.ceil(least * (total + cost * n) / (n + 1) - 1e-9) for n in range(changes + 1)) + words - 1


class ItemIndex:
    """Fingerprints of items by size of window, for each block of bits the values that are near one, and those of tiles."""

    def __init__(self, items: list[tuple[int, str]], words: int = 5, least: float = 0.8):
        self.words, self.least, self.hashes = words, least, _Hashes()
        self.items = [(key, self.hash(text)) for key, text in items]
        self.items = [(key, h) for key, h in self.items if len(h)]
        self.shingles = [shingles(h.tolist(), words) for _, h in self.items]
        prints: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        tiles: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        self.short: dict[int, dict[int, list[int]]] = {1: defaultdict(list), 2: defaultdict(list)}
        for at, (_, h) in enumerate(self.items):
            if len(h) < 3:  # too few pairs of words for a fingerprint
                self.short[len(h)][int(h[0] if len(h) == 1 else _pairs(h)[0])].append(at)
                continue
            size = min(LARGEST, int(STEP ** int(np.log(max(2, 0.8 * len(h))) / np.log(STEP) + 1e-9)))
            size = max(2, size)
            own = window_fingerprints(running_sums(h), size)
            for start in {0, len(own) // 2, len(own) - 1}:
                prints[size].append((int(own[start]), at, start))
            run = unchanged_run(len(h), words, least)
            size = max(2, min(TILE, run))
            own = window_fingerprints(running_sums(h), size)
            for start in range(0, len(own), max(1, run - size + 1)):
                tiles[size][int(own[start])].append((at, start))
        near = [0, *(1 << i for i in range(16))]
        for n in range(2, RADIUS // 4 + 1):
            near += [sum(c) for c in combinations(near[1:17], n)]
        self.sizes = {}
        for size, rows in prints.items():
            codes = np.array([r[0] for r in rows], np.uint64)
            blocks = np.zeros((4, 1 << 16), bool)
            for block, values in zip(blocks, codes.view("<u2").reshape(-1, 4).T, strict=True):
                block[np.bitwise_xor.outer(values, np.array(near, np.uint16)).ravel()] = True
            self.sizes[size] = codes, rows, blocks
        self.tiles = {}
        for size, places in tiles.items():
            ends = np.zeros(1 << 16, bool)
            ends[np.array(list(places), np.uint64).view("<u2")[::4]] = True
            self.tiles[size] = places, ends

    def hash(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().encode("utf-8", "replace").split()
        return np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))

    def windows(self, hashes: np.ndarray, of: np.ndarray) -> dict[tuple[int, int], set[int]]:
        """Where items may start, by document and item; ``of`` is each word's document."""
        found = defaultdict(set)
        for size, known in self.short.items():
            own = hashes if size == 1 else _pairs(hashes)
            for place in np.flatnonzero(np.isin(own, np.array([*known], np.uint64)) & (of[: len(own)] == of[size - 1 :])).tolist():
                for item in known[int(own[place])]:
                    found[int(of[place]), item].add(place)
        sums = running_sums(hashes) if len(hashes) > 1 else np.zeros((1, 8), np.uint64)
        for size in self.sizes.keys() | self.tiles.keys():
            if size > len(hashes):
                continue
            own = window_fingerprints(sums, size)
            parts = own.view("<u2").reshape(-1, 4)
            whole = of[: len(own)] == of[size - 1 :]
            if size in self.tiles:
                places, ends = self.tiles[size]
                for place in np.flatnonzero(ends[parts[:, 0]] & whole).tolist():
                    for item, start in places.get(int(own[place]), ()):
                        found[int(of[place]), item].add(place - start)
            if size in self.sizes:
                codes, rows, blocks = self.sizes[size]
                near = blocks[0][parts[:, 0]] | blocks[1][parts[:, 1]] | blocks[2][parts[:, 2]] | blocks[3][parts[:, 3]]
                at = np.flatnonzero(near & whole)
                for i in range(0, len(at), AT_ONCE):
                    some = at[i : i + AT_ONCE]
                    for place, row in zip(*np.nonzero(np.bitwise_count(own[some, None] ^ codes) <= RADIUS), strict=True):
                        _, item, start = rows[row]
                        found[int(of[some[place]]), item].add(int(some[place]) - start)
        return found

    def best(self, item: int, text: list[int], starts: set[int]) -> tuple[float, int, int]:
        """Similarity, first word and end of the best place of an item in a text near one of ``starts``."""
        length, wanted = len(self.items[item][1]), self.shingles[item]
        words, total = min(self.words, length), wanted.total()
        # Words that are put in or left out before an unchanged run move the item's start, each at the cost of a shingle.
        shift = max(2, int((1 - self.least) * total + 1e-9))
        held, both = Counter(), 0
        first = last = max(0, min(starts) - shift)
        found = 0.0, 0, 0
        for start in sorted({s + d for s in starts for d in range(-shift, shift + 1)}):
            a, b = max(start, 0), min(start + length, len(text))
            while last < b - words + 1:
                shingle = tuple(text[last : last + words])
                held[shingle] += 1
                both += held[shingle] <= wanted[shingle]
                last += 1
            while first < min(a, last):
                shingle = tuple(text[first : first + words])
                both -= held[shingle] <= wanted[shingle]
                held[shingle] -= 1
                first += 1
            alike = both / (total + last - first - both)
            if alike > found[0]:
                found = alike, a, b
        return found

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item, first and last word, and similarity of the best match of each item in each text."""
        hashes = [self.hash(t) for t in texts]
        sizes = [len(h) for h in hashes]
        of, firsts = np.repeat(np.arange(len(texts)), sizes), np.cumsum([0, *sizes]).tolist()
        joined = np.concatenate([*hashes, np.empty(0, np.uint64)])
        for (text, item), starts in self.windows(joined, of).items():
            alike, a, b = self.best(item, hashes[text].tolist(), {s - firsts[text] for s in starts})
            if alike >= self.least:
                yield text, self.items[item][0], a, b - 1, alike


def contaminated(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8, items_at_once: int = 2000) -> DataFrame:
    """Items (item_id, text) that occur in ``docs``: doc_id, item_id, start, end and similarity of the best place.

    ``start`` and ``end`` are offsets in the text. Similarity is that of
    ``words``-word shingles, weighted by their counts, between the item and as
    many words of the document. Items of one or two words are looked up as they
    are. Null and empty texts match nothing. Documents are read once for every
    ``items_at_once`` items, so a task never holds more of them. Rows that share
    a doc_id have matches of their own. Other columns are ignored.
    """
    blocks: list[list[tuple[int, str]]] = [[]]
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        if len(blocks[-1]) == items_at_once:
            blocks.append([])
        blocks[-1].append((row.item_id, row.text))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return reduce(DataFrame.unionByName, (texts.mapInArrow(_finder(block, words, least), MATCH_SCHEMA) for block in blocks))


def _finder(items: list[tuple[int, str]], words: int, least: float):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, words, least)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, first, size = [], 0, 0
            for at, text in enumerate(texts, 1):
                size += len(text or "")
                if size > 6 * AT_ONCE or at == len(texts):
                    for i, item, a, b, alike in index.matches(texts[first:at]):
                        places = [m.span() for m in re.finditer(r"[^ \t-\r]+", texts[first + i])]
                        rows.append((keys[first + i], item, places[a][0], places[b][1], alike))
                    first, size = at, 0
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "start", "end", "similarity"])

    return each
