"""Token ids from a public tokenizer file, with repeated words encoded once.

Both supported kinds of vocabulary never build a token across the start of a
word, so a text's ids are its words' ids in a row. Each worker keeps the ids of
the words it has met, up to a bound, and asks the tokenizers library for the
rest. Texts that contain a special token's own string go to the library whole.
"""

from __future__ import annotations

import os
import re
from functools import cached_property
from struct import pack

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Characters with the Unicode property White_Space.
_SPACE = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: A word with the space before it, or white space that belongs to no word.
_WITH_SPACE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_WORDS_ONLY = re.compile(f"[^{_SPACE}]+")
#: The plain case: letters of ASCII or Latin-1, then ASCII marks other than the apostrophe.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
CACHED_WORDS = 1_000_000


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encode texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A vocabulary that marks the end of words lowers the case and drops white space.
        self.lower = self.tokenizer.encode("A b  c\n").tokens == ["a</w>", "b</w>", "c</w>"]
        self.pattern = _WORDS_ONLY if self.lower else _WITH_SPACE
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.cached_words = cached_words

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new words. A plain word needs no normalising or splitting, so the library's model takes it as it is."""
        rest, tokenize = [], self.tokenizer.model.tokenize
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if plain is None:
                rest.append(word)
                continue
            letters, mark = plain.groups()
            if self.lower:
                letters = letters.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1")
            ids = [t.id for t in tokenize(letters.translate(self.letters))]
            if mark:
                ids += [t.id for t in tokenize(mark)]
            self.known[word] = pack(f"<{len(ids)}I", *ids)
        if rest:
            self.known.update(zip(rest, self._library(rest)))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._library([text])[0]
        if self.lower and not any(c in text for c in "\x1c\x1d\x1e\x1f"):  # Python counts these as white space, Unicode does not
            words = text.split()
        else:
            words = self.pattern.findall(text)
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > self.cached_words:
                known.clear()
            self._learn({w for w in words if w not in known})
            return b"".join(map(known.__getitem__, words))


class Vocabulary:
    """A tokenizer file's content (a few MB) and the encoder that a worker process makes of it.

    Sent to workers as a broadcast, so that they need no shared disk. The tasks of one job share the
    encoder and profit from each other's words. When the process turns to another job it drops
    the broadcast, and with it the encoder, which may hold some hundred megabytes.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.definition)


def broadcast_vocabulary(spark: SparkSession, file: str, folder: str | None = None) -> Broadcast[Vocabulary]:
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(Vocabulary(f.read()))
