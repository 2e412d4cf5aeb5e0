"""URL verdicts, conversation tries and ranked search against plain Python versions,
on small made-up rows and on odd tables."""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tillflow.llm import hot_keys, lexical_search, prefix_trie, radix_tree, url_filter

TURNS = "conv_id long, turn long, role string, text string, depth string"
DOCS = "doc_id long, text string, score string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_spread_join_equals_a_plain_join(spark):
    left = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 11 > 0, F.col("id") % 50).alias("k"))
    right = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    for how in ("left", "inner"):
        assert rows(hot_keys.spread_join(left, right, "k", how).select("id", "v")) == rows(left.join(right, "k", how).select("id", "v"))


def test_addresses_and_rules(spark):
    wanted = {
        "HTTP://WWW.Example.COM/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/1.html": ("a.example.com", "/en/1.html", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://b.net/fr/?a://c.org/": ("b.net", "/fr/", "net/fr/", "block"),
        "//b.net/fr/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://ÄB.org?q": ("Äb.org", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(wanted)], "page_id long, url string, host string")
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = url_filter.judge_urls(pages, nothing).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(wanted.values())
    assert url_filter.judge_urls(pages.limit(0), nothing).count() == 0


def test_hosts_with_bad_pages_are_blocked(spark):
    # Made-up hosts: one bad throughout, one good, one hardly known under each domain.
    hosts = [("a.bad.org", 40, 1), ("b.bad.org", 40, 1), ("new.bad.org", 1, None), ("a.good.org", 60, 0), ("new.good.org", 1, 1)]
    pages, labels = [], []
    for host, n, bad in hosts:
        for _ in range(n):
            i = len(pages)
            pages.append((i, f"https://{host}/en/{i}.html"))
            labels += [] if bad is None else [(i, 1 - bad, 0), (i, 1, None)]
    verdicts = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).select("host", "verdict", "n_labelled", "bad_rate").distinct().toPandas().set_index("host")
    assert dict(verdicts.verdict) == {
        "a.bad.org": "block", "b.bad.org": "block", "new.bad.org": "block", "a.good.org": "allow", "new.good.org": "allow",
    }
    assert verdicts.n_labelled["new.bad.org"] == 0 and verdicts.bad_rate["new.good.org"] < 0.9


def test_suffixes_and_domains(spark):
    wanted = {"a.b.co.uk": ("co.uk", "b.co.uk"), "b.org": ("org", "b.org"), "x.y.b.org": ("org", "b.org"), "com": ("com", "com"), "": ("", "")}
    suffix, domain = url_filter.suffix_and_domain(F.col("h"))
    got = spark.createDataFrame([(h,) for h in wanted], "h string").select("h", suffix.alias("s"), domain.alias("d")).collect()
    assert {r.h: (r.s, r.d) for r in got} == wanted


def test_radix_tree_holds_every_key():
    pick = random.Random(3)
    keys = [bytes(pick.choice([pick.randrange(256), 0, 1]) for _ in range(pick.randrange(6))) for _ in range(3000)]
    root = radix_tree.Node(b"")
    for i, key in enumerate(keys):
        radix_tree.insert(root, key, i)
    kinds, ids = set(), []
    for node, _ in radix_tree.children_first(root):
        kinds.add(type(node.children))
        ids += node.ids
        assert len({keys[i] for i in node.ids}) <= 1
        assert node is root or node.ids or len(node.children.nodes) > 1
    assert sorted(ids) == list(range(len(keys)))
    assert kinds == {radix_tree.Few, radix_tree.Some, radix_tree.Every}


def brute_trie(turns, conv_ids):
    said = defaultdict(list, {i: [] for i in conv_ids})
    for conv_id, turn, role, text, *_ in turns:
        said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {i: tuple(t[2:] for t in sorted(ts)) for i, ts in said.items()}
    members = defaultdict(list)
    for i in sorted(said):
        for d in range(len(said[i]) + 1):
            members[said[i][:d]].append(i)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    return sorted((
        (m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
         hashlib.sha256(",".join(str(i) for i in m if len(said[i]) == len(k)).encode()).hexdigest())
        for k, m in members.items()
    ), key=repr)


@pytest.mark.parametrize("range_bytes", [200, 3000, prefix_trie.RANGE_BYTES])
def test_trie_equals_brute_force(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(prefix_trie, "RANGE_BYTES", range_bytes)
    pick = random.Random(range_bytes)
    # Made-up turns: a third of the conversations say the same, the others often begin alike.
    turns = []
    for i in range(150):
        for t in range(4 if i % 3 == 0 else pick.randrange(1, 7)):
            turns.append((i, None if t == 0 else t, pick.choice(["user", None, ""]) if t == 3 and i % 3 else "user", "é" * t if i % 3 == 0 else pick.choice("ab") * t, "x"))
    turns.append((200, 1, "user", "long " * 50_000, "x"))
    ids = [*range(150), 200, 300, 301]
    got = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert rows(got) == brute_trie(turns, ids)


def test_trie_of_no_and_nameless_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert prefix_trie.prefix_trie(spark.createDataFrame([(None, 1, "user", "a", "x")], TURNS)).count() == 0
    twice = [(1, 1, "user", "a", "x")] * 2
    assert rows(prefix_trie.prefix_trie(spark.createDataFrame(twice, TURNS))) == brute_trie(twice, [])


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def brute_search(docs, items):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in df.items()}
    asked = defaultdict(set)
    for item_id, text in items:
        asked[item_id] |= set(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item_id, terms in asked.items():
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(heapq.nsmallest(50, scored), 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("task_bytes, query_bytes, part_docs", [(2000, 100, 16), (1 << 20, 1 << 20, 4096)])
def test_search_equals_brute_force(spark, monkeypatch, task_bytes, query_bytes, part_docs):
    for name, value in (("TASK_BYTES", task_bytes), ("QUERY_BYTES", query_bytes), ("PART_DOCS", part_docs)):
        monkeypatch.setattr(lexical_search, name, value)
    pick = random.Random(5)
    word = lambda: pick.choice(["River", "été", "B12", "x_y", "lamp", "Ä", "stone", "i", "İ"]) + str(int(pick.expovariate(0.3)))
    docs = [(i, " ".join(word() for _ in range(pick.randrange(60))), "x") for i in range(400)]
    docs += [(1000 + i, "the very same river1 text", "x") for i in range(200)]
    docs += [(2000, None, "x"), (2001, "", "x"), (None, "the very same river1 text", "x"), (2002, "stone1 " * 100_000, "x")]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(10)] + [(3, "river1"), (20, None), (21, "-"), (22, "same text"), (None, "lamp2")]
    got = lexical_search.rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got) == brute_search(docs, items)


def test_search_on_odd_and_empty_tables(spark):
    docs, items = (spark.read.parquet(os.path.join(data_dir("odd"), f"{t}.parquet")) for t in ("documents", "benchmark"))
    want = brute_search([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert rows(lexical_search.rank_documents(docs, items)) == want
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
