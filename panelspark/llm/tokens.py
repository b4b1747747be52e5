"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

VOCABULARY = "word_bpe_49k.json"

#: Encoded in both ways to see whether a tokenizer treats words one by one.
_PROBE = "The cat's 12 dogs, it's (so)\tA\x0bb\x0c«Été»\r\nZoë! don't... x-ray l'été 3.14 É ß"


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in ``folder``, which is ``$TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


#: Marks that may follow a word.
_MARKS = b".,;:!?)|*#$%&"

#: Characters of text whose new words are encoded together.
_CHUNK = 4_000_000


class _Words(dict):
    """Numbers words in order of appearance and lists the new ones."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Encodes whole texts, without special tokens.

    Where the tokenizer ignores case and drops white space, the ids of a text
    are those of its words in a row. Each word is then encoded once and its ids
    are looked up from there on. The table of words is emptied when it holds
    ``most_words``. Other tokenizers encode every text in full.
    """

    def __init__(self, vocabulary: str, most_words: int = 1 << 18):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.most_words = most_words
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()
        self.by_word = True
        whole = self._whole([_PROBE])[0]
        self.by_word = np.array_equal(self.encode([_PROBE])[0], whole)

    def _forget(self) -> None:
        self._words = _Words()
        self._ids = np.empty(0, np.uint32)
        self._first = np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes | None:
        """Ids of a word of lower-case letters, which the tokenizer neither normalises nor splits; else None."""
        if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            tokens = self.tokenizer.model.tokenize(self._bytes.pre_tokenize_str(word)[0][0])
            return array("I", [t.id for t in tokens]).tobytes()
        return None

    def _learn(self) -> None:
        """Adds the ids of the new words to the tables.

        A word with marks behind it has the ids of the word and those of the marks.
        """
        new, known = self._words.new, len(self._first) - 1
        marked = {}
        for at, word in enumerate(new):  # grows meanwhile
            bare = word.rstrip(_MARKS)
            if bare != word and bare.decode().isalpha():
                marked[at] = self._words[bare], word[len(bare) :]
        ids = [None if at in marked else self._letters(word.decode()) for at, word in enumerate(new)]
        rest = [at for at, x in enumerate(ids) if x is None and at not in marked]
        marks = list({m for _, m in marked.values()})
        encoded = self._whole([new[at].decode() for at in rest] + [m.decode() for m in marks])
        for at, x in zip(rest, encoded, strict=False):
            ids[at] = x.tobytes()
        behind = {m: x.tobytes() for m, x in zip(marks, encoded[len(rest) :], strict=True)}
        for at, (bare, mark) in marked.items():
            before = self._ids[self._first[bare] : self._first[bare + 1]].tobytes() if bare < known else ids[bare - known]
            ids[at] = before + behind[mark]
        new.clear()
        self._first = np.append(self._first, self._first[-1] + np.cumsum([len(x) // 4 for x in ids], dtype=np.int64))
        self._ids = np.append(self._ids, np.frombuffer(b"".join(ids), np.uint32))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array of ids for each text; a null text has none."""
        if not self.by_word:
            return self._whole([t or "" for t in texts])
        out, first, size = [], 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text or "")
            if size > _CHUNK or at == len(texts):
                out += self._encode_words(texts[first:at])
                first, size = at, 0
        return out

    def _encode_words(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self._words) > self.most_words:
            self._forget()
        out: list[np.ndarray] = []
        for text in texts:
            lower = (text or "").encode("utf-8", "replace").lower()
            if any(s in lower for s in self._special):  # may be a special token, which keeps its case
                out.append(self._whole([text])[0])
                continue
            words = lower.split()
            out.append(np.fromiter(map(self._words.__getitem__, words), np.int64, len(words)))
        self._learn()
        return [x if x.dtype == np.uint32 else self._look_up(x) for x in out]

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        first = self._first[words]
        counts = self._first[words + 1] - first
        ends = np.cumsum(counts)
        return self._ids[np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a Python worker, kept from task to task."""
    return Encoder(vocabulary)
