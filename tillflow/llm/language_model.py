"""Text log-probabilities from a weighted backoff automaton.

The states are the contexts of a smoothed n-gram model: the root, and every run of
one or two words seen in training. A state has an arc for each word seen behind it,
which leads to the state of the longer run, and a failure arc to the state without
its first word; words that training lacks share one arc at the root. A text is read
once, from left to right: a state is carried from word to word, failing until it has
an arc for the next one, and the weights of all arcs taken add up to the score.

The automaton grows with the corpus, so it is never held in one place. Texts lie in
blocks. Each block asks for the arcs that its texts can take, gets them with the counts
of all training texts, and builds its part of the automaton from them. Arcs travel as
sorted runs of hashes. Weights need no more than the counts of an arc and of its state,
so one exchange of arcs is enough: how likely a new word is behind a state is taken from
how often the state was seen, as the number of different words grows with a power of
that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.staging import read_table, staged
from tillflow.llm.vocabulary import Remembered

#: Words of the longest arc with its state.
ORDER = 3
#: What a word seen once gives up for words not seen yet.
DISCOUNT = 0.75
#: How fast new words become rarer behind a state the more often it was seen.
FADING = 0.05
#: The word that ends each text, and stands before its first one.
END = b"\n"
BLOCK_BYTES = 7 << 20
#: Least number of ranges that the hashes of each length are split into.
RANGES = 64
#: Hashes have so many bits more than it takes to count the corpus's bytes, which leaves
#: an arc a chance of about one in a million to share its hash with another.
SPARE_BITS = 20

BLOCKS = "ids binary, has_id binary, held_out binary, sizes binary, texts binary, n_bytes long"
ASKED = "block long, range long, arcs binary, n binary, size long"
ANSWERS = "block long, range long, size long, n binary, total long, kinds long"


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed seventh of the ids that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def fill_blocks(block_bytes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Packs the texts of a task into ``BLOCKS`` rows of about ``block_bytes``."""

    def packed(docs: list[tuple]) -> pd.DataFrame:
        ids, held_out, texts = zip(*docs)
        has_id = np.array([i is not None and i == i for i in ids])
        return pd.DataFrame([(
            np.array([i if known else 0 for i, known in zip(ids, has_id)], "<i8").tobytes(), has_id.tobytes(),
            np.array(held_out, bool).tobytes(), np.array(list(map(len, texts)), "<i8").tobytes(),
            zstandard.ZstdCompressor(6).compress(b"".join(texts)), sum(map(len, texts)),
        )], columns=[c.split()[0] for c in BLOCKS.split(", ")])

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, size = [], 0
        for rows in batches:
            for doc in zip(rows.doc_id.astype(object), rows.held_out, rows.text):
                docs.append(doc)
                size += len(doc[2]) + 64
                if size >= block_bytes:
                    yield packed(docs)
                    docs, size = [], 0
        if docs:
            yield packed(docs)

    return fill


class Block(NamedTuple):
    ids: np.ndarray
    has_id: np.ndarray
    held_out: np.ndarray
    texts: list[bytes]


def unpack_block(row) -> Block:
    ends = np.cumsum(np.frombuffer(row.sizes, "<i8"))
    text = zstandard.ZstdDecompressor().decompress(row.texts)
    texts = [text[a:b] for a, b in zip([0, *ends], ends)]
    return Block(np.frombuffer(row.ids, "<i8"), np.frombuffer(row.has_id, bool), np.frombuffer(row.held_out, bool), texts)


class Arcs(NamedTuple):
    """The different arcs of one length in a block, in order of their hashes."""

    hashes: np.ndarray
    #: How often the block's training texts take each arc.
    n: np.ndarray
    #: A place in the block where each arc is taken.
    place: np.ndarray
    #: The arc taken at each place; no arc of this length is where ``valid`` is false.
    at: np.ndarray
    valid: np.ndarray


def _joined(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = state * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def arcs_of_block(block: Block, bits: int) -> tuple[list[Arcs], np.ndarray]:
    """The arcs of each length from 1 to ``ORDER``, and how many words each text has.

    Places are the words of all texts one after the other, behind one ``END``."""
    known = Remembered(xxhash.xxh64_intdigest, 300_000)
    texts = [np.fromiter(map(known.__getitem__, words), "u8", len(words)) for words in map(words_of, block.texts)]
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    words = np.concatenate([np.array([known[END]], "u8"), *texts])
    del texts
    trained = np.r_[False, np.repeat(~block.held_out, sizes)]
    in_text = np.r_[-1, np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    out, hashes = [], words
    for length in range(1, ORDER + 1):
        valid = in_text >= length - 2
        if length > 1:
            # A text's first words have no more before them than its start.
            hashes = np.where(valid, _joined(np.roll(hashes, 1), words), np.uint64(0))
        distinct, place, at = np.unique(hashes >> np.uint64(64 - bits), return_index=True, return_inverse=True)
        n = np.bincount(at[trained & valid], minlength=len(distinct))
        out.append(Arcs(distinct, n, place.astype("i4"), at.astype("i4"), valid))
    return out, sizes


def _pack(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on up to the last
    that any number needs: bytes that are alike lie together, and so compress."""
    width = -(-int(numbers.max(initial=1)).bit_length() // 8)
    return np.ascontiguousarray(numbers.astype("<u8").view("u1").reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    wide = np.zeros((size, 8), "u1")
    wide[:, : len(packed) // size] = np.frombuffer(packed, "u1").reshape(-1, size).T
    return wide.view("<u8").ravel()


def ask_for_arcs(bits: int, ranges: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``ASKED`` rows: the arcs of each block by length and range of hashes, as steps
    from one hash to the next, with the block's own counts."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for rows in batches for row in rows.itertuples()):
            asked = []
            for k, arcs in enumerate(arcs_of_block(unpack_block(row), bits)[0]):
                edges = np.searchsorted(arcs.hashes, np.arange(1, ranges, dtype="u8") * np.uint64((1 << bits) // ranges))
                for r, (a, b) in enumerate(zip([0, *edges.tolist()], [*edges.tolist(), len(arcs.hashes)])):
                    if a < b:
                        steps = np.diff(arcs.hashes[a:b], prepend=np.uint64(0))
                        asked.append((row.block, k * ranges + r, _pack(steps), _pack(arcs.n[a:b]), b - a))
            yield pd.DataFrame(asked, columns=[c.split()[0] for c in ASKED.split(", ")])

    return ask


def add_up(runs: pd.DataFrame) -> pd.DataFrame:
    """Answers each block's run of a range with the counts of all blocks.

    ``total`` is the run's own count; ``kinds``, on one of the runs, how many arcs of
    the range training has seen."""
    hashes = [np.cumsum(_unpack(arcs, size), dtype="u8") for arcs, size in zip(runs.arcs, runs["size"])]
    own = np.concatenate([_unpack(n, size) for n, size in zip(runs.n, runs["size"])])
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    n = np.bincount(at, own, len(distinct)).astype("u8")
    ends = np.cumsum(runs["size"])[:-1]
    return pd.DataFrame({
        "block": runs.block, "range": runs.range, "size": runs["size"], "n": [_pack(part) for part in np.split(n[at], ends)],
        "total": [part.sum() for part in np.split(own, ends)], "kinds": [(n > 0).sum(), *[0] * (len(runs) - 1)],
    })


def failing(n: np.ndarray) -> np.ndarray:
    """The probability that a state seen ``n`` times in training fails; 1 if never."""
    return np.where(n > 0, DISCOUNT * np.maximum(n, 1.0) ** -FADING, 1.0)


def read_text(arcs: list[tuple], failures: list[tuple]) -> float:
    """Carry a state along a text and add up the weights of its arcs.

    A place has the weight of the arc from the state of each length, or 1 where that
    state has none, and the weights of these states' failure arcs."""
    score, length = 0.0, 1
    for weights, fail in zip(arcs, failures):
        while weights[length] > 0:
            score += fail[length]
            length -= 1
        score += weights[length]
        if length < ORDER - 1:
            length += 1
    return score


def score_block(block: Block, answers: pd.DataFrame, bits: int, tokens: int, kinds: int) -> pd.DataFrame:
    """Build a block's part of the automaton and read its texts; ``tokens`` and ``kinds``
    are the words counted in training and how many different ones."""
    arcs, sizes = arcs_of_block(block, bits)
    answers = answers.sort_values("range")
    counts = np.concatenate([_unpack(n, size) for n, size in zip(answers.n, answers["size"])]).astype("i8")
    n = np.split(counts, np.cumsum([len(a.hashes) for a in arcs])[:-1])
    # Each kind gives up a part of its count for all the words that training lacks;
    # without training texts there is just one unknown word.
    chance = np.where(n[0] > 0, n[0] - DISCOUNT, DISCOUNT * kinds) / tokens if tokens else np.ones(len(n[0]))
    weights, failures = [np.log10(chance)[arcs[0].at]], [np.zeros(len(arcs[0].at))]
    for k in range(1, ORDER):
        # The state is the arc's run without its last word, the shorter arc that without its first.
        states = arcs[k - 1].at[arcs[k].place - 1]
        of_state = np.where(arcs[k].valid[arcs[k].place], n[k - 1][states], 0)
        fails = failing(of_state)
        chance = (1 - fails) * n[k] / np.maximum(of_state, 1) + fails * chance[arcs[k - 1].at[arcs[k].place]]
        weights.append(np.where((n[k] > 0) & arcs[k].valid[arcs[k].place], np.log10(chance), 1.0)[arcs[k].at])
        failures.append(np.log10(failing(n[k - 1]))[np.roll(arcs[k - 1].at, 1)])
    seen = n[0][arcs[0].at][1:]
    starts = np.cumsum(sizes) - sizes
    scores = []
    for a, b in zip(starts + 1, starts + sizes + 1):
        scores.append(read_text(*(list(zip(*(column[a:b].tolist() for column in table))) for table in (weights, failures))))
    return pd.DataFrame({
        "doc_id": pd.Series(block.ids).astype("Int64").where(block.has_id), "held_out": block.held_out, "n_tokens": sizes,
        "n_known": np.add.reduceat((seen > 0).astype("i8"), starts),
        "base_score": np.add.reduceat(np.log10((seen + 1) / (tokens + kinds + 1)), starts), "score": scores,
    })


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, base_score,
    score, train_tokens``.

    ``score`` is the model's log10 probability of the text with its end;
    ``base_score`` that of an add-one model of single words, which also takes all
    unknown words for one. ASCII letters are lower-cased. A NULL text counts as
    empty; rows without a ``doc_id`` are learned from; every copy counts."""
    texts = docs.select(
        F.col("doc_id").cast("long"), is_held_out().alias("held_out"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    blocks = staged(texts.mapInPandas(fill_blocks(block_bytes), BLOCKS).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    n_blocks, size = blocks.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    bits = min(64, SPARE_BITS + size.bit_length())
    # As many ranges as blocks keep a range of all blocks as small as a block.
    ranges = max(RANGES, n_blocks)
    counts = staged(blocks.mapInPandas(ask_for_arcs(bits, ranges), ASKED).groupBy("range").applyInPandas(add_up, ANSWERS), "arc-counts")
    words = counts.where(F.col("range") < ranges).agg(F.sum("total").alias("tokens"), F.sum("kinds").alias("kinds")).first()
    tokens, kinds = words.tokens or 0, words.kinds or 0

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return score_block(unpack_block(next(rows.itertuples())), answers, bits, tokens, kinds)

    return blocks.groupBy("block").cogroup(counts.select("block", "range", "size", "n").groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of the whole ``documents`` table."""
    return score_texts(read_table(spark, base_dir, "documents"))
