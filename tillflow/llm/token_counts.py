"""Token counts from a finite-state transducer compiled out of a BPE vocabulary.

Reading a word symbol by symbol, the number of tokens of the part read so far is
known after every symbol, and it changes by an amount that depends on a bounded
context only. That context is the transducer's state and the change its output,
so a word's count is the sum of the outputs on its path. States and transitions
are compiled when a text first needs them.

Texts are read in chunks. A chunk's effect on the state is summed up by the
broken words at its ends and the count between them; such maps compose
associatively, so those of a text are joined pairwise, as in a parallel scan.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.staging import read_table
from tillflow.llm.vocabulary import Remembered, WordSplitter, byte_symbols, default_vocabulary


class TokenTransducer:
    """Counts the tokens of words under a BPE vocabulary with word-end symbols.

    A state holds a thread for each place where a token could still begin: its
    node in the trie of tokens, the token that ends there, and how many tokens
    follow it so far."""

    def __init__(self, merges: list[tuple[str, str]], word_end: str, max_states: int = 150_000):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.made = {a + b: i for i, (a, b) in enumerate(merges)}
        self.word_end, self.max_states = word_end, max_states
        self.trie: list[dict[str, int]] = [{}]
        self.token_at: dict[int, str] = {}
        letters = {x for pair in merges for t in pair for x in self.symbols(t)} | {
            s + e for s in byte_symbols() for e in ("", word_end)
        }
        for token in [*letters, *self.parts]:
            node = 0
            for s in self.symbols(token):
                if s not in self.trie[node]:
                    self.trie.append({})
                    self.trie[node][s] = len(self.trie) - 1
                node = self.trie[node][s]
            self.token_at[node] = token
        self.follows = lru_cache(maxsize=500_000)(self._follows)
        self.reset()

    def reset(self) -> None:
        start = ((0, None, 0),)
        self.ids, self.threads = {start: 0}, [start]
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.word_end) and token != self.word_end:
            core = token[: -len(self.word_end)]
            return [*core[:-1], core[-1] + self.word_end]
        return list(token)

    def _follows(self, a: str | None, b: str) -> bool:
        """Whether BPE leaves the border between tokens ``a`` and ``b`` alone.

        The merges that made both are undone from the last to the first; the
        border holds if no pair across it would have merged before one of them."""
        if a is None:
            return True
        until, or_same = len(self.rank), False
        while True:
            r = self.rank.get((a, b))
            if r is not None and (r < until or or_same and r == until):
                return False
            made_a, made_b = self.made.get(a, -1), self.made.get(b, -1)
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until, or_same, a = made_a, False, self.parts[a][1]
            else:  # of equal pairs the left one merges first
                until, or_same, b = made_b, True, self.parts[b][0]

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The arc for ``symbol``: next state and change of the token count."""
        ongoing, last, change = [], None, 0
        for node, before, since in self.threads[state]:
            child = self.trie[node].get(symbol)
            if child is None:
                continue
            ongoing.append((child, before, since))
            token = self.token_at.get(child)
            if token is not None and last is None and self.follows(before, token):
                last, change = token, 1 - since
        threads = tuple((n, b, s + change) for n, b, s in ongoing if self.trie[n]) + ((0, last, 0),)
        if threads not in self.ids:
            self.ids[threads] = len(self.threads)
            self.threads.append(threads)
            self.arcs.append({})
        self.arcs[state][symbol] = arc = (self.ids[threads], change)
        return arc

    def count(self, word: str) -> int:
        """Tokens of one word, given in byte symbols without its end mark."""
        if len(self.threads) > self.max_states:
            self.reset()
        state = total = 0
        for symbol in [*word[:-1], word[-1] + self.word_end]:
            state, change = self.arcs[state].get(symbol) or self._compile(state, symbol)
            total += change
        return total


class ChunkMap(NamedTuple):
    """The broken runs at a chunk's ends and the tokens between them; ``tokens``
    is None, and ``tail`` empty, while the chunk holds no white space."""

    head: bytes
    tokens: int | None
    tail: bytes


class TextCounter:
    """Token counts of whole texts. No token spans ASCII white space, so the
    transducer reads each distinct run between it once per worker."""

    def __init__(self, vocabulary_path: str, chunk_bytes: int = 1 << 16, remembered: int = 300_000):
        self.splitter = WordSplitter(vocabulary_path)
        with open(vocabulary_path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.transducer = TokenTransducer(merges, model["end_of_word_suffix"])
        self.words = Remembered(lambda w: 1 if w in self.splitter.special else self.transducer.count(w), remembered)
        self.runs = Remembered(lambda run: sum([self.words[w] for w in self.splitter.words(run.decode())]), remembered)
        self.chunk_bytes = chunk_bytes

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        """What reading ``chunk`` does, whatever was read before it."""
        breaks = [i for i in (chunk.find(b" "), chunk.find(b"\n")) if i >= 0]
        if not breaks:
            return ChunkMap(chunk, None, b"")
        first, last = min(breaks), max(chunk.rfind(b" "), chunk.rfind(b"\n"))
        return ChunkMap(chunk[:first], self._between(chunk[first:last]), chunk[last + 1 :])

    def _between(self, text: bytes) -> int:
        return sum(map(self.runs.__getitem__, text.split()))

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read one after the other."""
        if a.tokens is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self._between(a.tail + b.head) + b.tokens, b.tail)

    def count(self, text: bytes) -> int:
        size = self.chunk_bytes
        maps = [self.chunk_map(text[i : i + size]) for i in range(0, max(1, len(text)), size)]
        while len(maps) > 1:
            maps = [self.join(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self._between(maps[0].head) + (maps[0].tokens or 0) + self._between(maps[0].tail)


@lru_cache(maxsize=2)
def _counter(vocabulary_path: str) -> TextCounter:
    return TextCounter(vocabulary_path)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row; a NULL text
    counts as empty. ``vocabulary_path`` defaults to the 49k-word vocabulary in
    ``$TOKENIZER_DIR``."""
    path = vocabulary_path or default_vocabulary()

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(path).count).astype("int64")

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table against a 2048-token context."""
    return count_tokens(read_table(spark, base_dir, "documents"))
