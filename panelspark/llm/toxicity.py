"""Toxicity scores of texts whose words may be disguised.

A disguised word (``1d10t``, ``i d i o t``, ``idiooot``) is read as the output
of a noisy channel. Each of its characters stands for some letters or for
nothing, and a Viterbi search through this lattice finds the likeliest plain
word under a character model counted over the whole corpus. Between letters that
stand alone a word may end or go on; common words are known there. Words are scored after that, by how much
more often they, or their beginnings, occur in texts labelled toxic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.calibration import Isotonic, calibrate
from panelspark.llm.staging import stored

#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
#: Cost, in natural logarithms, of reading a lookalike as a letter, of dropping a repeated letter, and of dropping any other sign.
REPLACED, REPEATED, DROPPED = 1.0, 1.0, 2.0

#: Size of the alphabet: an end of word, a to z, and 37 places that all other letters share.
SYMBOLS = 64
#: The least times that a word must be likelier in toxic texts to count, as a logarithm, and the least number of such texts.
LEAST_ODDS, LEAST_TEXTS = 1.0, 5

_WORD = re.compile(r"[^\W\d_]+")
# Runs of letters are tried from their starts only and never given back, so the time grows with the length of a text.
_DISGUISED = re.compile(r"[$@!+|€£]?(?<![^\W_])[^\W_]++(?:[$@!+|€£.\-_*]++[^\W_]++)++|[$@+|€£][^\W_]++|(?<![^\W_])[^\W\d_]*+\d[^\W_]*+")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(r"[^\W_](?:[.\-_*][^\W_]){2,}")
#: Marks that may stand around a word, and the least number of letters that stand alone in a row to be read as words.
_MARKS, LEAST_SPACED = ".,;:!?\"'()", 3
#: The least share of a word in texts to be known as a whole.
LEAST_SHARE = 5e-5
#: Words that a task remembers at most.
MOST_HELD = 1 << 18
_SYMBOL = np.array([ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 37 if c.isalpha() else 0 for c in map(chr, range(0x250))], np.int32)


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    return np.where(codes < 0x250, _SYMBOL[np.minimum(codes, 0x24F)], 27 + codes % 37).astype(np.int32)


class Restorer:
    """Finds the plain words behind disguised ones."""

    def __init__(self, counts: np.ndarray, shares: dict[str, float] | None = None):
        """``counts`` of every three symbols in a row, and the ``shares`` of common words in texts."""
        self.known = {word: float(-np.log(share)) for word, share in (shares or {}).items()}
        self.begun = {word[:n] for word in self.known for n in range(1, len(word) + 1)}
        counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        pairs = counts.sum(0) + 1.0
        likely = pairs / pairs.sum(1, keepdims=True)
        self.costs = -np.log((counts + 5 * likely) / (counts.sum(2, keepdims=True) + 5))

    def decode(self, word: str) -> str:
        """The cheapest reading of ``word``; costs are those of the channel and of the letters."""
        return "".join(self._read(word, one=True))

    def divide(self, letters: list[str]) -> list[str]:
        """The cheapest words for letters that stand alone; behind each of them a word may end or go on."""
        return self._read(letters, one=False)

    def _read(self, chars: str | list[str], one: bool) -> list[str]:
        """Viterbi search for one word or several.

        What a path may still cost depends on the last two symbols of its last
        word, or, if that is to be a common word, on its beginning. Of paths that
        agree in this the cheapest is kept, so the search is exact.
        """
        start, beginning = (0, 0), ""
        paths = {start: (0.0, None)} if one else {start: (0.0, None), beginning: (0.0, None)}
        codes = {c: int(symbols(c)[0]) for char in {*chars} for c in (char, *LOOKALIKES.get(char, "")) if c.isalpha()}
        before = ""
        for char in chars:
            readings = [(char, 0.0)] if char.isalpha() else [(c, REPLACED) for c in LOOKALIKES.get(char, "")]
            dropped = REPEATED if char == before else DROPPED if not char.isalpha() else None
            found = {} if dropped is None else {key: (cost + dropped, trace) for key, (cost, trace) in paths.items()}
            for key, (cost, trace) in paths.items():
                for letter, extra in readings:
                    if isinstance(key, str):
                        new, total = key + letter, cost + extra
                        if new not in self.begun:
                            continue
                    else:
                        c = codes[letter]
                        new, total = (key[1], c), cost + extra + float(self.costs[key[0], key[1], c])
                    if new not in found or total < found[new][0]:
                        found[new] = total, (trace, letter)
            if not one:
                ends = [(self._ended(key, cost), trace) for key, (cost, trace) in found.items() if key not in (start, beginning)]
                cost, trace = min(ends, key=lambda end: end[0], default=(np.inf, None))
                if start not in found or cost < found[start][0]:
                    found[start] = found[beginning] = cost, (trace, " ")
            paths, before = found, char
        trace = min(paths.items(), key=lambda path: self._ended(path[0], path[1][0]))[1][1] if one else paths[start][1]
        out = []
        while trace:
            trace, letter = trace
            out.append(letter)
        return "".join(reversed(out)).split()

    def _ended(self, key: tuple[int, int] | str, cost: float) -> float:
        return cost + (self.known.get(key, np.inf) if isinstance(key, str) else float(self.costs[key[0], key[1], 0]))

    def words(self, token: str) -> list[str]:
        """The plain words of a run of characters without white space, in lower case."""
        bare = token.strip(_MARKS)
        if bare.isalpha() and not _REPEATED.search(bare):
            return [bare]
        if spaced := _SPACED.fullmatch(token.strip(".,;:!?")):
            return [self.decode(re.sub(r"[.\-_*]", "", spaced[0]))]
        found, last = [], 0
        for match in _DISGUISED.finditer(token):
            if _WORD.search(match[0]):
                found += _WORD.findall(token[last : match.start()])
                last = match.end()
                parts = [match[0]] if re.search(r"[\d$@!+|€£]", match[0]) else re.split(r"[.\-_*]+", match[0])
                found += [self.decode(p) if not p.isalpha() or _REPEATED.search(p) else p for p in parts]
        return found + [self.decode(w) if _REPEATED.search(w) else w for w in _WORD.findall(token[last:])]

    def tokens(self, text: str | None) -> list[str]:
        """A text split at white space, in lower case, with the likeliest words for letters that stand alone."""
        tokens, out, run = (text or "").lower().split(), [], []
        single = [len(t) == 1 or len(t) < 5 and len(t.strip(_MARKS)) == 1 for t in tokens]
        if sum(single) < LEAST_SPACED:
            return tokens
        for token, alone in zip(tokens, single, strict=True):
            if run and (not alone or len(token) > 1 and token[0] in _MARKS):
                out += self._joined(run)
                run = []
            if not alone:
                out.append(token)
                continue
            run.append(token)
            if len(token) > 1 and token[-1] in _MARKS:  # a word ends here
                out += self._joined(run)
                run = []
        return out + self._joined(run)

    def _joined(self, run: list[str]) -> list[str]:
        letters = [t if len(t) == 1 else t.strip(_MARKS) for t in run]
        if len(run) < LEAST_SPACED or not any(map(str.isalpha, letters)):
            return run
        return self.divide(letters)

    def restore(self, text: str | None) -> list[str]:
        """The plain words of a whole text, in lower case."""
        return [w for token in self.tokens(text) for w in self.words(token)]


def beginnings(word: str) -> list[str]:
    """What may mark a word as toxic: its first three to seven letters, and the whole of it, ended by a space."""
    return [*(word[:n] for n in range(3, min(len(word), 8))), word + " "]


class _Weights(dict):
    """The weight of each token, computed when it first appears."""

    def __init__(self, restorer: Restorer, odds: dict[str, float]):
        self.restorer, self.odds = restorer, odds
        self.starts = {beginning[:3] for beginning in odds}  # most words start otherwise and weigh nothing

    def __missing__(self, token: str) -> float:
        words = [w for w in self.restorer.words(token) if w and (w + " ")[:3] in self.starts]
        weight = sum(max(self.odds.get(b, 0.0) for b in beginnings(w)) for w in words)
        if len(self) > MOST_HELD:
            self.clear()
        self[token] = weight
        return weight


@dataclass
class ToxicityModel:
    """Counts of letters, weights of words, and the chance that goes with a text's mean weight."""

    counts: np.ndarray
    odds: dict[str, float]
    chances: Isotonic | None = None
    shares: dict[str, float] = field(default_factory=dict)
    _weights: _Weights | None = field(default=None, repr=False)

    @property
    def learned(self) -> bool:
        """Whether the chance depends on the text; it does not if no label said what sets toxic texts apart."""
        return self.chances is not None and len(self.chances.scores) > 1

    def weight(self, text: str | None) -> float:
        """The mean weight of the words of a whole text; 0 for one without words."""
        if self._weights is None:
            self._weights = _Weights(Restorer(self.counts, self.shares), self.odds)
        tokens = self._weights.restorer.tokens(text)
        return sum(map(self._weights.__getitem__, tokens)) / (len(tokens) + 2)


def _triples(texts: list[str]) -> np.ndarray:
    s = symbols("  ".join(["", *texts, ""]))
    return np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow one another in all texts of ``docs``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(SYMBOLS**3, np.int64), [], 0
        for text in (t.as_py() for batch in batches for t in batch.column(0)):
            held.append(text or "")
            size += len(held[-1])
            if size > 1_000_000:
                total += _triples(held)
                held, size = [], 0
        total += _triples(held)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    counts = np.zeros(SYMBOLS**3)
    rows = docs.select(F.col("text").cast("string")).mapInArrow(each, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["cell"].to_numpy(int)] = rows["n"]  # at most SYMBOLS cubed
    return counts


#: Two hashes of a text, which stand for it where copies are found.
TEXT_KEY = ["_first_hash", "_second_hash"]
#: Bits that tell of a text's hash whether it may have a label: 8 MB.
MARKED_BITS = 1 << 26


def _with_key(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias(TEXT_KEY[0]), F.xxhash64(F.lit(1), text).alias(TEXT_KEY[1]))


def _among(marked: DataFrame):
    """A filter for the hashes of ``marked``, by a bitmap of fixed size; it lets few others pass.

    Most texts without a label are left out by it before the rest is shuffled.
    """
    place = F.col(TEXT_KEY[0]).bitwiseAND(MARKED_BITS - 1) + 1  # Spark counts places, and buckets of 2**15, from 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    bitmap = np.zeros((MARKED_BITS >> 15, 1 << 12), np.uint8)
    for row in marked.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(bits).collect():  # no more than the bitmap's size
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared = marked.sparkSession.sparkContext.broadcast(bitmap.tobytes())

    @F.pandas_udf("boolean")
    def among(hashes: pd.Series) -> pd.Series:
        places = hashes.to_numpy() & (MARKED_BITS - 1)
        return pd.Series(np.frombuffer(shared.value, np.uint8)[places >> 3] >> (places & 7) & 1 > 0)

    return among(TEXT_KEY[0])


class _Plain(dict):
    """The plain words of each token, found when it first appears."""

    def __init__(self, restorer: Restorer):
        self.restorer = restorer

    def __missing__(self, token: str) -> list[str]:
        if len(self) > MOST_HELD:
            self.clear()
        self[token] = words = self.restorer.words(token)
        return words


def count_words(counts: np.ndarray):
    """Sums, over texts with a label, the shares that words have in them, and counts the toxic texts of each beginning.

    A row has either a word with its shares in toxic and in clean texts, or a beginning with a number of toxic texts.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = _Plain(Restorer(counts))
        shares: tuple[dict[str, float], ...] = defaultdict(float), defaultdict(float)
        texts: Counter[str] = Counter()

        def rows() -> pd.DataFrame:
            found = [(word, None, 0.0, share, 0) for word, share in shares[0].items()]
            found += [(word, None, share, 0.0, 0) for word, share in shares[1].items()]
            found += [(None, feature, 0.0, 0.0, n) for feature, n in texts.items()]
            for held in (*shares, texts):
                held.clear()
            return pd.DataFrame(found, columns=["word", "feature", "toxic", "clean", "texts"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = [w for token in plain.restorer.tokens(text) for w in plain[token]]
                own = Counter(words)
                held = shares[label]
                for word, n in own.items():
                    held[word] += n / len(words)
                if label:
                    texts.update({feature for word in own for feature in beginnings(word)})
                if len(shares[0]) + len(shares[1]) + len(texts) > MOST_HELD:
                    yield rows()
        yield rows()

    return each


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns letters from all of ``docs`` and words from all those with a label (doc_id; label 0 or 1).

    Copies of a text count once for each label. Null labels don't count.
    Without labels every text has the chance 0.5.
    """
    counts = count_letters(docs)
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    keyed = _with_key(docs)
    # Labels meet hashes here, never texts.
    marked = stored(keyed.select("doc_id", *TEXT_KEY).join(known, "doc_id").select(*TEXT_KEY, "label").distinct(), "labelled")
    texts = {row.label: row["count"] for row in marked.groupBy("label").count().collect()}
    if not texts:
        return ToxicityModel(counts, {}, Isotonic(np.zeros(1), np.full(1, 0.5)))

    labelled = keyed.select("text", *TEXT_KEY).where(_among(marked)).dropDuplicates(TEXT_KEY).join(marked, TEXT_KEY).select("text", "label")
    found = labelled.mapInPandas(count_words(counts), "word string, feature string, toxic double, clean double, texts long")
    found = found.groupBy("word", "feature").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "texts")))
    starts = F.expr("concat(transform(filter(array(3, 4, 5, 6, 7), n -> n < length(word)), n -> left(word, n)), array(concat(word, ' ')))")
    feature = F.explode(F.when(F.col("word").isNull(), F.array("feature")).otherwise(starts)).alias("feature")
    sums = found.select(feature, "toxic", "clean", "texts").groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "texts")))
    odds = F.log(F.col("toxic") / max(1, texts.get(1, 0)) / ((F.col("clean") + 0.02) / max(1, texts.get(0, 0))))
    share = (F.col("toxic") + F.col("clean")) / max(1, sum(texts.values()))
    common = F.col("feature").endswith(" ") & (F.col("share") >= LEAST_SHARE)  # shares add up to 1, which bounds their number
    rows = sums.select("feature", "texts", odds.alias("odds"), share.alias("share"))
    rows = rows.select("*", ((F.col("texts") >= LEAST_TEXTS) & (F.col("odds") > LEAST_ODDS)).alias("marked"), common.alias("common"))
    rows = rows.where("marked or common").collect()
    model = ToxicityModel(counts, {r.feature: r.odds for r in rows if r.marked}, shares={r.feature[:-1]: r.share for r in rows if r.common})

    scores = score_weights(keyed.where(_among(marked)), model).select(*TEXT_KEY, "score").dropDuplicates(TEXT_KEY).join(marked, TEXT_KEY)
    model.chances = calibrate(scores.select("score", "label", F.lit(1.0).alias("weight")), low=0.0, high=1.0)
    return model


def score_weights(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the mean weight of each text's words as ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.weight(t) for t in texts], dtype=float)

    return docs.withColumn("score", weight("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: the chance from 0 to 1 that the whole ``text`` is toxic.

    Null and empty texts are scored as texts without any marked word. All other
    columns and repeated rows are kept; one called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.chances(np.array([shared.value.weight(t) for t in texts])))

    return docs.withColumn(name, chance(F.col("text").cast("string")))
