"""Packing tokenised documents into fixed-length training sequences.

Every task packs its share of the pieces by best fit. The bins that stay
emptiest are then merged up a tree, each one as an item of its own, and packed
by best fit again; all others are final. A merge reads as many bins from each of
its tasks as it has tasks, so it stays small however many documents there are.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.staging import read_table, staged
from tillflow.llm.vocabulary import Remembered, WordSplitter, default_vocabulary

#: Pieces packed by one task, and tasks whose leftovers one merge packs again.
PIECES_PER_TASK = 200_000
FAN_IN = 16


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    No token spans ASCII white space, so the runs between it are looked up; a new
    run is split into words, and a new word goes through the tokenizer."""

    def __init__(self, vocabulary_path: str, remembered: int = 300_000):
        self.model = Tokenizer.from_file(vocabulary_path).model
        self.splitter = WordSplitter(vocabulary_path)
        self.words = Remembered(self._encode_word, remembered)
        self.runs = Remembered(self._encode_run, remembered)

    def _encode_word(self, word: str) -> bytes:
        special = self.splitter.special.get(word)
        ids = [t.id for t in self.model.tokenize(word)] if special is None else [special]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_run(self, run: bytes) -> bytes:
        return b"".join([self.words[w] for w in self.splitter.words(run.decode())])

    def forget(self) -> None:
        """Give the memory back to what the worker does next."""
        self.words.clear()
        self.runs.clear()

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.runs.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _encoder(vocabulary_path: str) -> WordEncoder:
    return WordEncoder(vocabulary_path)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's token ids with
    ``end_id`` behind them, cut every ``capacity`` ids. A NULL text counts as empty."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, width = _encoder(vocabulary_path), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})
        encoder.forget()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each item, and how full each bin is."""
    bins, offsets, filled = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), []
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes = 0  # bit f is set while some bin has f free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = with_free[free].pop()
            if not with_free[free]:
                open_sizes ^= 1 << free
        else:
            free, chosen = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += size
        with_free[free - size].append(chosen)
        open_sizes |= 1 << (free - size)
    return bins, offsets, np.array(filled, dtype="i8")


def _leftover(filled: np.ndarray, capacity: int) -> np.ndarray:
    """The emptiest bins that a merge can use. Only one bin of a task can be half
    empty, so a merge of ``FAN_IN`` tasks moves at most one bin from each and needs
    no more than that many hosts."""
    passed = np.zeros(len(filled), dtype=bool)
    passed[np.argsort(filled, kind="stable")[:FAN_IN]] = True
    return passed & (filled < capacity)


def _pack_task(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        items, task = pd.concat(parts, ignore_index=True), TaskContext.get().partitionId()
        bins, offsets, filled = best_fit(items.length.to_numpy(), capacity)
        items["bin"], items["at"], items["task"] = (task << 32) + bins, offsets, task
        items["filled"], items["passed"] = filled[bins], _leftover(filled, capacity)[bins]
        yield items

    return pack


def _merge_group(capacity: int):
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, filled = best_fit(group.filled.to_numpy(), capacity)
        first = np.zeros(len(filled), "i8")
        first[bins[offsets == 0]] = group.bin.to_numpy()[offsets == 0]
        return pd.DataFrame({
            "bin": group.bin, "host": first[bins], "shift": offsets, "task": group.task // FAN_IN,
            "filled": filled[bins], "passed": _leftover(filled, capacity)[bins],
        })

    return merge


def pack_pieces(pieces: DataFrame, capacity: int, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds
    ``capacity``, and its pieces lie behind each other from offset 0.

    Nothing is keyed by document, so NULL and repeated ids are packed like others."""
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    extra = ", bin long, at long, task long, filled long, passed boolean"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + extra
    packed = staged(pieces.repartition(tasks).mapInPandas(_pack_task(capacity), schema), "packed")
    placed = packed.withColumnRenamed("bin", "sequence_id").withColumnRenamed("at", "offset")
    if tasks > 1:
        left = packed.where("passed and at = 0").select("bin", "filled", "task")
        moved = left.select("bin", F.col("bin").alias("host"), F.lit(0).cast("long").alias("shift"))
        while tasks > 1:
            tasks = -(-tasks // FAN_IN)
            merged = staged(
                left.groupBy(F.floor(F.col("task") / FAN_IN)).applyInPandas(
                    _merge_group(capacity), "bin long, host long, shift long, task long, filled long, passed boolean"
                ),
                "merged",
            )
            step = merged.select(F.col("bin").alias("host"), F.col("host").alias("to"), F.col("shift").alias("by"))
            moved = moved.join(step, "host", "left").select(
                "bin", F.coalesce("to", "host").alias("host"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift")
            )
            left = merged.where("passed and shift = 0").select("bin", "filled", "task")
        placed = packed.join(staged(moved, "moved"), "bin", "left").select(
            *packed.columns,
            F.coalesce("host", "bin").alias("sequence_id"),
            (F.col("at") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placed.select(*pieces.columns, "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, vocabulary_path: str | None = None, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Pack every document: ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    ``vocabulary_path`` defaults to the 49k-word vocabulary in ``$TOKENIZER_DIR``.
    Only documents longer than ``capacity`` are cut."""
    pieces = token_pieces(docs, vocabulary_path or default_vocabulary(), capacity, end_id)
    return pack_pieces(staged(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
