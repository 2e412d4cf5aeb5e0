"""Near-duplicate documents by SimHash fingerprints.

Fingerprints link when they differ in a few bits. Comparing every pair is out
of the question, so each fingerprint is hashed into a ball: the 64 bits are cut
into blocks, one block at a time is left out (a linked pair can lose at least
one differing bit that way), and every variant of the rest within half the
radius is emitted. Two linked fingerprints meet at a common variant; pairs that
meet are verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.hot_keys import with_smallest
from tillflow.llm.staging import read_table, staged

BITS = 64
#: The eight bits of every byte value, lowest first.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint_of(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of one UTF-8 text.

    ASCII letters are lower-cased; words are runs of anything but ASCII white
    space. A text of fewer words than a shingle counts as one shingle, a text
    without words has fingerprint zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``; a NULL text counts as empty."""

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint_of(t, shingle_words)).astype("int64")

    return docs.select("doc_id", fp(F.coalesce("text", F.lit("")).cast("binary")).alias("fp"))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def ball_variants(max_distance: int) -> list[tuple[int, int]]:
    """``(mask, flips)`` pairs whose ``(fp & mask) ^ flips`` are the variants of
    a fingerprint: one block left out, up to half the radius flipped."""
    blocks = max(2, max_distance)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        kept = [b for b in range(BITS) if not lo <= b < hi]
        mask = sum(1 << b for b in kept)
        for n in range(max_distance // 2 + 1):
            out += [(_signed(mask), _signed(sum(1 << b for b in bits))) for bits in combinations(kept, n)]
    return out


def linked_fingerprints(fps: DataFrame, max_distance: int = 3) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, of the distinct ``fps.fp`` that differ
    in at most ``max_distance`` bits."""
    variants = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(x).alias("flips")) for m, x in ball_variants(max_distance)])
    balls = fps.select("fp", F.explode(variants).alias("v")).select(
        "fp", F.col("v.mask").bitwiseAND(F.col("fp")).bitwiseXOR(F.col("v.flips")).alias("variant")
    )
    a, b = balls.withColumnRenamed("fp", "a"), balls.withColumnRenamed("fp", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # The planner takes the balls for no larger than the fingerprints they come
    # from, and would send them all to every task.
    return a.join(b.hint("merge"), (a.variant == b.variant) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Equal texts share a fingerprint, so only distinct
    fingerprints are compared, however many copies a group has. Rows with a NULL
    ``doc_id`` take part and are returned; repeated rows are returned as often as
    they come; an empty table gives an empty result."""
    of_doc = staged(fingerprints(docs, shingle_words), "fingerprints")
    firsts = staged(of_doc.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(firsts.select("fp"), max_distance), "a", "b")
    labelled = firsts.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    of_fp = with_smallest(labelled, "component", "first_id", "component_id").select("fp", "component_id")
    return of_doc.join(of_fp, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest ``doc_id``. Rows without a ``doc_id`` stay, and rows that repeat a
    ``doc_id`` count as one document."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(staged(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word
    shingles, at most three differing bits."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), 3, 3)
