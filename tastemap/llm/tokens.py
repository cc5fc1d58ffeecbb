"""Token ids of whole texts, put together from the ids of their words.

The word vocabularies break a text at white space and keep nothing of the
space, so a text's ids are its words' ids in a row.  Words repeat, so a worker
encodes each once, keeps the result as little-endian bytes and joins those.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

from tastemap.llm.tables import release_memory

END_OF_DOCUMENT = 2
CACHED_WORDS = 300_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the letters from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + others.index(b)) if b in others else chr(b) for b in range(256)}


class WordIds(dict):
    """Word to token ids (unsigned 32-bit little-endian bytes), filled as
    words are asked for.  Of the words beyond the limit, those not used since
    the last turn-over are forgotten."""

    def __init__(self, path: str, limit: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.letters = _byte_letters()
        self.limit = limit // 2
        self.older: dict[str, bytes] = {}
        # Words of letters can skip normalising and splitting if this
        # vocabulary treats them as lower-cased byte letters.
        self.direct = all(self._letters(w) == self._any(w) for w in ("The", "onthéère", "Größe", "ÑANDÚ", "语言"))

    def _any(self, word: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def _letters(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(word)])

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if not self.direct:
                ids = self._any(word)
            elif word.isalpha() and (word.isascii() or self._plain(word)):
                ids = self._letters(word)
            elif word[-1:] in (".", ",") and word[:-1].isalpha():
                ids = self[word[:-1]] + self[word[-1]]
            else:
                ids = self._any(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    @staticmethod
    def _plain(word: str) -> bool:
        """Lower-casing needs no context, and the letters are composed."""
        return "Σ" not in word and "İ" not in word and unicodedata.is_normalized("NFC", word)

    def forget(self) -> None:
        """Drops all words, so that an idle worker holds little memory."""
        self.clear()
        self.older = {}
        release_memory()

    def encode(self, text: str | None, end: int | None = END_OF_DOCUMENT) -> bytes:
        """All ids of the text, then ``end``; a null text counts as empty."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words)) + (b"" if end is None else self.packed[end])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table per worker process; tasks ``forget`` its words at their end,
    while the vocabulary stays loaded."""
    return WordIds(path)
