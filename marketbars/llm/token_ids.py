"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import zlib
from array import array
from functools import cache

#: Characters that split words in Python but not in the tokenizer.
_ODD_SPACE = "\x1c\x1d\x1e\x1f"
#: Letters up to this one are never joined with the mark behind them; of later ones some are.
LAST_PLAIN = "ÿ"
#: Longer words are rare, or whole paragraphs in scripts without spaces, and are not kept.
LONGEST = 64


def default_vocabulary() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit integers.

    For tokenizers that lower-case, that keep letters apart from marks, and that
    drop white space and never join text across it. A text's ids are then those
    of its words in turn, and a word's are those of its letters and its mark.
    ``limit`` bounds the words kept, and ``LONGEST`` their length.
    """

    def __init__(self, path: str, limit: int = 700_000):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        letters, mark = (word[:-1], word[-1]) if word[-1] in ",." else (word, "")
        if letters.isalpha():
            if letters.isascii():
                plain = letters.lower()
            else:
                plain = letters if max(letters) <= LAST_PLAIN else word
            if plain != word:
                return self[plain] + (self[mark] if mark else b"")
        ids = self.whole(word)
        if len(word) <= LONGEST:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; none for a null or blank one."""
        if not text:
            return b""
        if any(c in text for c in _ODD_SPACE):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(path: str) -> WordIds:
    """The words of one vocabulary, shared by all tasks that a Python worker runs."""
    return WordIds(path)


def crc32(ids: bytes) -> int:
    return zlib.crc32(ids)
