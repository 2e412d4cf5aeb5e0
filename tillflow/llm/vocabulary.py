"""Words of a text as a lower-casing word-level BPE vocabulary file splits them."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable

import regex


def default_vocabulary() -> str:
    """The 49k-word vocabulary in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Remembered(dict):
    """A function's values by argument; forgets all of them beyond ``limit``."""

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class WordSplitter:
    """Splits texts by the pattern of a vocabulary file; no token spans two words."""

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as f:
            spec = json.load(f)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.symbols = str.maketrans({chr(b): symbol for b, symbol in enumerate(byte_symbols())})
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _plain_words(self, text: str) -> list[str]:
        """Normalised words, written in byte symbols."""
        if not text.isascii():
            # Letters are lower-cased one by one, without the final form of sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        symbols = self.symbols
        return [w.encode().decode("latin-1").translate(symbols) for w in self.pattern.findall(text.lower())]

    def words(self, text: str) -> list[str]:
        """The words of ``text``; special tokens written out in it stand as they are."""
        if not self.special_pattern.search(text):
            return self._plain_words(text)
        out: list[str] = []
        for part in self.special_pattern.split(text):
            out += [part] if part in self.special else self._plain_words(part)
        return out
