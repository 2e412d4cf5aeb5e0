"""Ranked search for words, over an index in strata of equally long documents.

A term's weight in a document depends on how often it occurs there (``tf``) and on the
document's length, rounded to a normaliser ``m``. Documents of the same ``m`` form a
stratum; inside it a term's postings are kept by ``tf``, so each impact is computed once
and added to a whole run of documents. The greatest impacts of a stratum bound what any
of its documents can score: strata are visited from the highest bound down, and left
out for the queries whose best results so far are out of reach.

Queries come in blocks of bounded size. The index of a block holds every document, with
the terms that the block asks for.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.staging import read_table, staged

TOP = 50
#: Text of the queries that are answered together.
QUERY_BYTES = 4 << 20
#: Postings that one task searches.
TASK_BYTES = 12 << 20
#: Documents that are scored together.
PART_DOCS = 2048
#: ASCII letters and digits and everything beyond ASCII make terms; the rest parts them.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, ASCII letters lower-cased."""
    return text.translate(_FOLDED).split()


class Queries(NamedTuple):
    """A block of queries: ``pairs`` of query and term numbers, sorted by term."""

    ids: list
    vocabulary: dict[bytes, int]
    query: np.ndarray
    #: The queries of term ``t`` are ``query[start[t]:start[t + 1]]``.
    start: np.ndarray


def read_queries(rows: list) -> Queries:
    """Rows ``(item_id, text)``; rows of one id make one query."""
    terms: dict = {}
    for item_id, text in rows:
        terms.setdefault(item_id, set()).update(terms_of((text or "").encode()))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms.values())))}
    pairs = sorted((vocabulary[t], q) for q, found in enumerate(terms.values()) for t in found)
    term, query = np.array(pairs, "i8").reshape(-1, 2).T
    return Queries(list(terms), vocabulary, query, np.searchsorted(term, np.arange(len(vocabulary) + 1)))


def postings_of(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts all terms of each document and keeps the ``tf`` of those asked for."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            sizes, terms, tfs = [], [], []
            for text in docs.text:
                counts = Counter(terms_of(text))
                asked = [(vocabulary[t], n) for t, n in counts.items() if t in vocabulary]
                found = np.array(asked, "<i4").reshape(-1, 2)
                sizes.append(counts.total())
                terms.append(found[:, 0].tobytes())
                tfs.append(found[:, 1].tobytes())
            yield pd.DataFrame({"doc_id": docs.doc_id, "n": sizes, "terms": terms, "tfs": tfs})

    return read


def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        df = np.bincount(np.frombuffer(b"".join(rows.terms), "<i4"))
        yield pd.DataFrame({"term": np.flatnonzero(df), "df": df[df > 0]})


class Best:
    """The best documents of every query so far."""

    def __init__(self, queries: int) -> None:
        self.found = np.empty((3, 0), "i8")
        #: What a document must score to be among them.
        self.least = np.ones(queries, "i8")

    def add(self, queries: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each of ``queries`` and a column for each of ``docs``."""
        needed = self.least[queries]
        if len(docs) > TOP:
            needed = np.maximum(needed, np.partition(scores, len(docs) - TOP, axis=1)[:, -TOP])
        row, column = np.nonzero(scores >= needed[:, None])
        new = np.stack([queries[row], docs[column], scores[row, column]])
        query, doc, score = found = np.concatenate([self.found, new], axis=1)
        order = np.lexsort((doc, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = found[:, order[place < TOP]]
        full = self.found[:, np.flatnonzero(place[place < TOP] == TOP - 1)]
        self.least[full[0]] = full[2]


def best_of_task(queries: Queries, weights: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``TOP`` documents of a task's part of the index, for each query."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [rows for rows in batches if len(rows)]
        if not parts:
            return
        rows = pd.concat(parts).sort_values("m", kind="stable")
        docs, m = rows.doc_id.to_numpy("i8"), rows.m.to_numpy("i8")
        sizes = rows.terms.map(len).to_numpy("i8") // 4
        term, tf = (np.frombuffer(b"".join(rows[c]), "<i4") for c in ("terms", "tfs"))
        del parts, rows
        # Short neighbouring strata are visited together, and long ones in parts.
        first_doc = np.r_[np.arange(0, len(m), PART_DOCS), len(m)]
        doc = np.repeat(np.arange(len(m)), sizes)
        part = doc // PART_DOCS
        order = np.lexsort((tf, m[doc], term, part))
        doc, term, tf, part = doc[order], term[order], tf[order], part[order]
        # Postings of a stratum with the same term and tf have one impact.
        new_list = np.r_[True, (np.diff(part) > 0) | (np.diff(term) != 0)]
        runs = np.flatnonzero(new_list | np.r_[True, (np.diff(m[doc]) != 0) | (np.diff(tf) != 0)])
        often = tf[runs].astype("i8")
        impact = weights[term[runs]] * (1_000_000_000 * often // (1000 * often + 20 * m[doc[runs]]))
        impact = np.repeat(impact, np.diff(np.r_[runs, len(doc)]))
        lists = np.flatnonzero(new_list)
        greatest = np.maximum.reduceat(impact, lists)
        first_list = np.searchsorted(part[lists], np.arange(len(first_doc)))
        lists = np.r_[lists, len(doc)]

        asking = [queries.query[queries.start[t] : queries.start[t + 1]] for t in range(len(queries.vocabulary))]
        bounds = np.zeros((len(first_doc) - 1, len(queries.ids)), "i8")
        for i, most in enumerate(greatest):
            bounds[part[lists[i]], asking[term[lists[i]]]] += most
        best = Best(len(queries.ids))
        for p in np.argsort(-bounds.max(axis=1), kind="stable"):
            open_ = np.flatnonzero(bounds[p] >= best.least)
            if not len(open_):
                continue
            row_of = np.full(len(queries.ids), -1)
            row_of[open_] = np.arange(len(open_))
            here = docs[first_doc[p] : first_doc[p + 1]]
            scores = np.zeros((len(open_), len(here)), "i8")
            for a, b in zip(lists[first_list[p] : first_list[p + 1]], lists[first_list[p] + 1 : first_list[p + 1] + 1]):
                asked = row_of[asking[term[a]]]
                scores[asked[asked >= 0][:, None], doc[a:b] - first_doc[p]] += impact[a:b]
            best.add(open_, here, scores)
        yield pd.DataFrame(best.found.T, columns=["query", "doc_id", "score"])

    return search


def search_block(docs: DataFrame, queries: Queries) -> DataFrame:
    """``(query, rank, doc_id, score)`` for the numbers of a block's queries."""
    postings = staged(docs.mapInPandas(postings_of(queries.vocabulary), "doc_id long, n long, terms binary, tfs binary"), "postings")
    n_docs, n_terms, size = postings.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.octet_length("terms") * 2 + 24)).first()
    counted = postings.select("terms").mapInPandas(document_frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weights = np.zeros(len(queries.vocabulary), "i8")
    # One row for each term of the block.
    for term, df in counted.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    index = postings.where(F.octet_length("terms") > 0).select(
        "doc_id", F.expr(f"50 + (50 * n * {n_docs}L) div {n_terms or 1}L").alias("m"), "terms", "tfs"
    ).repartitionByRange(max(1, -(-(size or 0) // TASK_BYTES)), "m", "doc_id")
    found = index.mapInPandas(best_of_task(queries, weights), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``TOP`` documents for each item of
    ``items`` (``item_id, text``) that hold any of its terms, equal scores by ``doc_id``.

    Rows with the same ``item_id``, or without one, are one item. NULL texts count as
    empty; an item without terms finds nothing. Repeated documents are ranked each, and
    documents without a ``doc_id`` behind equal ones that have one."""
    spark = docs.sparkSession
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    asked = items.select("item_id", "text")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = max(1, -(-size // QUERY_BYTES))
    found = None
    for block in range(blocks):
        queries = read_queries(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        ids = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        ranked = search_block(texts, queries).join(F.broadcast(ids), "query").select(
            "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(last)).alias("doc_id"), "score"
        )
        ranked = staged(ranked, "ranked") if blocks > 1 else ranked
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best documents of the whole ``documents`` table for each ``benchmark`` item."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
