"""Finding benchmark questions in documents, also with other numbers or names.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by hash, and where enough of an item's
windows turn up in a document, the values in the placeholders are compared: a
re-parameterised question swaps each value for one other, chance hits don't.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.staging import read_table, staged
from tillflow.llm.vocabulary import Remembered
from tillflow.operators.joins import broadcast_if_small

WINDOW = 8
UNITS = frozenset((
    "mm cm m km in inch inches ft foot feet yd yards mile miles mg g gram grams kg ton tons oz lb lbs ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents degrees mph kmh kwh watt watts volt volts"
).split())
_NUMBER = regex.compile(r"[+-]?[$€£]?\p{N}[\p{N}.,:/]*[%°€$£]?")
_EDGES = "\"'()[]{}<>*#&!?.,;:|_~^/\\@=-`«»“”„‘’…¿¡"
#: Flags in the lowest bits of a word's code; the other bits are a hash of the word.
_IS_NUMBER, _IS_CAPITALISED, _IS_UNIT, _FLAGS = 1, 2, 4, 7
_NUMBER_SLOT, _NAME_SLOT, _UNIT_SLOT = 16, 32, 48
_STEPS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(64)], dtype="u8")


def _core(word: str) -> str:
    return word.strip(_EDGES).lower() or word


def _word_code(word: bytes) -> int:
    text = word.decode()
    core = _core(text)
    code = xxhash.xxh64_intdigest(core.encode()) & ~_FLAGS & ((1 << 63) - 1)
    if not core.isalpha() and _NUMBER.fullmatch(core):
        code |= _IS_NUMBER
    if core in UNITS:
        code |= _IS_UNIT
    return code | _IS_CAPITALISED * text.strip(_EDGES).istitle()


def word_codes(remembered: int = 300_000) -> Remembered:
    """Codes of the words met so far."""
    return Remembered(_word_code, remembered)


def template(words: list[bytes], known: Remembered) -> np.ndarray:
    """A code for every word, equal for all numbers, all capitalised words and all units
    behind a number.

    The first word of a sentence may be a name or not, so it is taken for one; whether it
    was is left to the comparison of values."""
    codes = np.fromiter(map(known.__getitem__, words), "i8", len(words))
    number, name = (codes & _IS_NUMBER) > 0, (codes & _IS_CAPITALISED) > 0
    unit = ((codes & _IS_UNIT) > 0) & np.r_[False, number[:-1]][: len(codes)]
    return np.where(number, _NUMBER_SLOT, np.where(unit, _UNIT_SLOT, np.where(name, _NAME_SLOT, codes & ~_FLAGS | 64)))


def windows(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash for each run of ``size`` template words."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, "u8")
    for k in range(size):
        mixed = codes[k : k + n].astype("u8")
        out += (mixed ^ (mixed >> np.uint64(29))) * _STEPS[k]
    return out.view("i8")


def _telling(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Whether at least half of each window's words are not placeholders."""
    literal = np.r_[0, np.cumsum(codes > _UNIT_SLOT)]
    return 2 * (literal[size:] - literal[:-size]) >= size if len(codes) >= size else np.zeros(0, bool)


def slot_consistency(doc: list[bytes], item: list[bytes], coverage: float = 0.6, size: int = WINDOW) -> float:
    """Share of placeholder values, where the item's windows lie in the document,
    that follow one value-for-value exchange; 1 without placeholders."""
    known = word_codes()
    doc_codes, item_codes = template(doc, known), template(item, known)
    at: dict[int, list[int]] = defaultdict(list)
    wanted = set(windows(item_codes, size).tolist())
    for i, h in enumerate(windows(doc_codes, size).tolist()):
        if h in wanted:
            at[h].append(i)
    runs: dict[int, list[int]] = defaultdict(list)
    for j, h in enumerate(windows(item_codes, size).tolist()):
        for i in at.get(h, ()):
            runs[i - j].append(j)
    telling, best = _telling(item_codes, size), 0.0
    # A document may repeat the question: every place that alone has enough of it is looked
    # at, and the best few others, since words put into a question split it over places.
    for nth, (shift, starts) in enumerate(sorted(runs.items(), key=lambda run: -len(run[1]))):
        if best == 1 or nth >= 8 and telling[starts].sum() < coverage * telling.sum():
            continue
        covered = {j + k for j in starts for k in range(size)}
        pairs = [(_core(item[j].decode()), _core(doc[j + shift].decode())) for j in sorted(covered) if item_codes[j] <= _UNIT_SLOT]
        if not pairs:
            return 1.0
        forth, back = defaultdict(Counter), defaultdict(Counter)
        for a, b in pairs:
            forth[a][b] += 1
            back[b][a] += 1
        kept = min(sum(max(c.values()) for c in side.values()) for side in (forth, back))
        best = max(best, kept / len(pairs))
    return best


def window_rows(rows: DataFrame, key: str, telling_only: bool = False) -> DataFrame:
    """``(key, window)`` for every template window of the texts of ``rows``."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_codes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, found = batch.iloc[at : at + 500], []
                for text in part.text:
                    codes = template(text.split(), known)
                    found.append(windows(codes)[_telling(codes)] if telling_only else windows(codes))
                yield pd.DataFrame({key: np.repeat(part[key].to_numpy(), [*map(len, found)]), "window": np.concatenate(found)})

    texts = rows.select(F.col(key).cast("long"), F.col("text").cast("binary"))
    return texts.mapInPandas(hashes, f"{key} long, window long")


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, consistency: float = 0.8
) -> DataFrame:
    """``(doc_id, item_id, coverage, consistency)`` for each document that holds a
    benchmark item, verbatim or with its numbers, names and units exchanged.

    ``coverage`` is the share of the item's template windows found in the
    document. Items of fewer than eight words, or of placeholders mostly, cannot
    be told from chance and are never found. Rows with a NULL id or text are not
    matched; repeated rows count once; clean documents are not returned."""
    items = benchmark.where("item_id is not null and text is not null").groupBy("item_id").agg(F.max("text").alias("text"))
    wanted = staged(window_rows(items, "item_id", telling_only=True).distinct(), "benchmark-windows")
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("size"))
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    shared = (
        window_rows(texts, "doc_id")
        .join(broadcast_if_small(wanted), "window")
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("window").alias("hits"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("hits") / F.col("size")).alias("coverage"))
        .where(F.col("coverage") >= coverage)
    )
    candidates = staged(shared, "candidates").join(items.withColumnRenamed("text", "item_text"), "item_id")

    @F.pandas_udf("double")
    def agreement(texts: pd.Series, item_texts: pd.Series) -> pd.Series:
        return pd.Series([slot_consistency(t.split(), i.split(), coverage) for t, i in zip(texts, item_texts)], dtype="float64")

    checked = texts.join(broadcast_if_small(candidates), "doc_id").select(
        "doc_id", "item_id", "coverage",
        agreement(F.col("text").cast("binary"), F.col("item_text").cast("binary")).alias("consistency"),
    )
    return (
        checked.where(F.col("consistency") >= consistency)
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = contaminated_documents(docs, benchmark).select("doc_id").distinct()
    return docs.join(staged(found, "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
