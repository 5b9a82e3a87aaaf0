"""Token ids of whole texts under a public vocabulary file, fast enough for large corpora.

The vocabulary splits texts at white space and between letters and punctuation, and encodes
each part on its own.  So equal words have equal ids, and most words of a corpus are old
acquaintances: each Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

#: Full stops and commas behind a letter or digit are parts of their own.
CLOSING = re.compile(r"[.,](?<=[^\W_][.,])(?=\s|$)")
#: Characters that Python and the vocabulary's rules split or lower-case differently.
UNUSUAL = re.compile("[\x1c-\x1fΣ]")
#: Words of Latin letters are a single part, so the vocabulary's merges apply to them directly.
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(f"[a-z{ACCENTED}]+")
#: Words a worker keeps before it sorts out those that it hasn't met again.
MAX_WORDS = 150_000


class WordTokenizer:
    """Encodes texts into little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary``: the content of the tokenizer's JSON file."""
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spelling = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.accents = str.maketrans({c: spelling(c)[0][0] for c in ACCENTED})
        self.merges = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        lower = unicodedata.normalize("NFC", text).lower()
        if UNUSUAL.search(text) or not unicodedata.is_normalized("NFC", lower):
            return self.encode(text)
        words = CLOSING.sub(r" \g<0>", lower).split()
        if new := [w for w in dict.fromkeys(words) if w not in self.known]:
            if len(self.known) > MAX_WORDS:
                self.known, self.older = {}, self.known
                new = list(dict.fromkeys(words))
            for word in new:
                self.known[word] = self.older.get(word) or self.encode_word(word)
        return b"".join(map(self.known.__getitem__, words))

    def encode_word(self, word: str) -> bytes:
        if not PLAIN.fullmatch(word):
            return self.encode(word)
        return b"".join(x.id.to_bytes(4, "little") for x in self.merges.tokenize(word.translate(self.accents)))

    def encode(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def worker_tokenizer(vocabulary: str) -> WordTokenizer:
    """This process's tokenizer, which later tasks find with the words of earlier ones."""
    return WordTokenizer(vocabulary)
