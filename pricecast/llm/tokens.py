"""Token ids of single words, remembered in each Python worker.

Encoding a word costs far more than looking it up, and most words of a
corpus are repeats.  Tokenizers that cut text at white space give the same
ids word by word as for the whole text.
"""

from __future__ import annotations

import functools
import os
import re
from unicodedata import is_normalized

from tokenizers import Tokenizer, pre_tokenizers

#: Most words that one worker remembers; further ones are encoded each time.
REMEMBERED = 800_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TRAILING_STOP = re.compile(rb"(.*[a-z])([.,])", re.DOTALL)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Tokenizer.from_file(path)


class ByteLetters(dict):
    """A table for ``str.translate`` that spells characters as byte-level models do."""

    spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelling = self.spelled.pre_tokenize_str(chr(code))[0][0]
        return spelling


class WordIds(dict):
    """Ids of white-space separated words, as little-endian 32-bit integers in bytes.

    For tokenizers that fold case, drop white space and part letters from
    full stops and commas, as ``parts_words`` checks.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load(path)
        self.model, self.letters = self.tokenizer.model, ByteLetters()
        if not parts_words(self.tokenizer):
            raise ValueError(f"{path} does not encode text word by word")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        if parts := _TRAILING_STOP.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        else:
            text = word.decode()
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                # Nothing to fold or to part: ask the model, which is several times faster.
                ids = packed([t.id for t in self.model.tokenize(text.translate(self.letters))])
            else:
                ids = packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of one whole text, given in UTF-8."""
        if b"<" in text and any(s.encode() in text for s in self.special):
            return packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.translate(_LOWER).replace(b"\n", b" ").split(b" ")))


def packed(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def parts_words(tokenizer) -> bool:
    """Whether case, spaces and the words around a word leave its ids alone."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids("Some Words, then\n more.") == [i for w in ("some", "words", ",", "then", "more", ".") for i in ids(w)]


@functools.cache
def word_ids(path: str) -> WordIds:
    """The worker's own store for the tokenizer file at ``path``."""
    return WordIds(path)
