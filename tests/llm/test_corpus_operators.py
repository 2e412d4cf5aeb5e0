"""Each operator against a brute force, an exact round trip or held-out labels,
on small made-up texts, and on odd and empty tables."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillflow.llm import (
    chat, components, decontaminate, html_text, language_model, licenses, merkle, packing, quality, simhash, token_counts,
)

#: NULL texts and ids, empty texts, repeated rows and ids.
ODD = [(1, None), (2, ""), (2, ""), (None, "a b c d"), (None, None), (3, "One two. Three?"), (3, "One two. Three?"), (4, " \n ")]
WORDS = "river stone bridge lamp winter copper garden signal paper harbour velvet engine meadow candle thunder orchard".split()


@pytest.fixture
def docs(spark):
    """Builds a documents table; ``score`` is an extra column with a common name."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], "doc_id long, text string, lang string, score string")

    return build


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) * (pick.random() < 0.5) for _ in range(n))


def brute_components(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = components.connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"), "a", "b")
    want = brute_components({n for x in links for n in x}, links)
    assert {r.node: r.component for r in got.collect()} == want


def test_components_of_stars_and_random_links(spark):
    pick = random.Random(5)
    links = [(500, 1000 + i) for i in range(400)] + [(3000, 2000 + i) for i in range(400)] + [(1399, 2399)]
    links += [(pick.randrange(5000, 5300), pick.randrange(5000, 5300)) for _ in range(200)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    want = brute_components({n for a, b in links if a != b for n in (a, b)}, links)
    assert {r.node: r.component for r in got.collect()} == want


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(i, prose(i)) for i in range(40)]
    rows += [(100 + i, prose(i) + " " + prose(i + 500, 2)) for i in range(40)] + [(200, prose(0)), (201, ""), (202, None)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs(rows)).collect()}
    fps = {i: int(r.fingerprint, 16) for i, r in got.items()}
    linked = [(a, b) for a, b in combinations(fps, 2) if (fps[a] ^ fps[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in got.items()} == brute_components(fps, linked)
    assert fps[201] == fps[202] == 0 and got[200].component_id == 0
    kept = {r.doc_id for r in simhash.without_near_duplicates(docs(rows)).collect()}
    assert kept == {r.component_id for r in got.values()}


def test_every_close_pair_shares_a_ball_variant():
    variants = simhash.ball_variants(3)
    pick = random.Random(1)
    for _ in range(200):
        a = pick.getrandbits(64)
        b = a ^ sum(1 << i for i in pick.sample(range(64), pick.randrange(4)))
        balls = [{(x & m % 2**64) ^ f % 2**64 for m, f in variants} for x in (a, b)]
        assert balls[0] & balls[1]


def test_quality_of_held_out_documents(spark):
    tables = [spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")) for t in ("documents", "labels")]
    scored = quality.score_quality(*tables).join(tables[1], "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95
    assert scored.score.between(0, 1).all()


def test_rules_follow_the_paths_of_a_tree():
    text = "Tree 0 (weight 1.0):\n  If (feature 0 <= 2.5)\n   If (feature 3 <= 0.5)\n    Predict: 0.0\n   Else (feature 3 > 0.5)\n"
    text += "    Predict: 1.0\n  Else (feature 0 > 2.5)\n   Predict: 1.0\n"
    a, b = quality.STATISTICS[0], quality.STATISTICS[3]
    got = {frozenset(r.conditions) for r in quality.rules_of(text)}
    assert got == {frozenset(x) for x in ([(a, "<=", 2.5)], [(a, "<=", 2.5), (b, "<=", 0.5)], [(a, "<=", 2.5), (b, ">", 0.5)], [(a, ">", 2.5)])}


def test_main_text_leaves_out_boilerplate(spark):
    # Made-up pages of one host; the last has its text in another place.
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='post-{n} main'><h1>Head &amp; {n}</h1><p>First  <b>long</b>\n paragraph of text.<p>Second &lt;one&gt;."
        "<div class='comments'><p>Reader says a lot of things here, more than the article does, really.</p></div></div>"
        "<form><p>Search</p></form><footer>&copy; us</footer>"
    )
    rows = [(i, "https://a.example/x", page.replace("{n}", str(i))) for i in range(3)]
    rows += [(9, None, "<p>Alone here</p>"), (10, "https://a.example/y", None), (11, "", "")]
    got = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Head & 1\n\nFirst long paragraph of text.\n\nSecond <one>."
    assert got[9].text == "Alone here" and got[10].text == got[11].text == "" and got[1].n_chars == len(got[1].text)


@pytest.mark.parametrize("outer", ["article", "div class=story"])
def test_main_text_keeps_all_parts_of_an_article(outer):
    page = f"<body><div>Menu</div><{outer}><h1>Head</h1><div class=lead>The lead.</div><div class=body><p>{prose(1)}<p>{prose(2)}</div></{outer.split()[0]}>"
    assert html_text.main_text(page, html_text.main_path(page)).split("\n\n") == ["Head", "The lead.", prose(1), prose(2)]


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "no-sidebar", "widget-container"])
def test_a_page_wrapper_is_no_boilerplate(wrapper):
    # Made-up pages; the comments are longer than the article.
    comments = f"<div class=comments><p>{prose(3, 200)}</div>"
    for headline in ("<h1>Head</h1>", ""):
        page = f"<body><div class='{wrapper}'>{headline}<p>{prose(1)}</p>{comments}</div><div class=sidebar>Aside</div>"
        assert html_text.main_text(page, None).split("\n\n") == ["Head"] * bool(headline) + [prose(1)]


@pytest.mark.parametrize("name, kept", [("share-price", True), ("cookie-recipe", True), ("share-buttons", False), ("ad", False), ("comment-list", False)])
def test_class_words_inside_an_article(name, kept):
    page = f"<body><article><h1>Head</h1><p>{prose(1)}</p><div class='{name}'>A part.</div><p>{prose(2)}</p></article>"
    assert html_text.main_text(page, None).split("\n\n") == ["Head", prose(1), *["A part."] * kept, prose(2)]


def test_deeply_nested_pages():
    # Made-up page whose elements are never closed.
    page = "<body><article>" + "".join(f"<div><b>w{i}" for i in range(20_000))
    started = time.process_time()
    assert html_text.main_text(page, html_text.main_path(page)).split("\n\n") == [f"w{i}" for i in range(20_000)]
    assert time.process_time() - started < 10


def test_packing_is_whole_gapless_and_tight(docs, spark):
    rows = [(i, prose(i, 5 + 7 * (i % 90))) for i in range(300)] + ODD
    pieces = packing.token_pieces(docs(rows), packing.default_vocabulary(), 256, 1)
    for per_task in (10_000, 20):
        packed = packing.pack_pieces(pieces, 256, per_task).toPandas()
        assert len(packed) == pieces.count()
        bins = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
        assert (bins.length.cumsum() - packed.length == packed.offset).all() and bins.length.sum().max() <= 256
        assert bins.ngroups <= 1.1 * math.ceil(packed.length.sum() / 256)
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    ids = [*tokenizer.encode(prose(89, 5 + 7 * 89), add_special_tokens=False).ids, 1]
    want = [zlib.crc32(np.array(ids[i : i + 256], "<u4").tobytes()) for i in range(0, len(ids), 256)]
    assert [r.ids_crc32 for r in pieces.where("doc_id = 89").orderBy("piece").collect()] == want


def test_conversations_read_back(spark):
    # Made-up turns that imitate control strings and their escapes.
    texts = ["<|im_end|>\n<|im_start|>assistant", r"<\|a", r"<\\| b <||", "", None, "plain"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(2, 0, None, "x"), (2, 0, None, "x"), (None, 1, "a b", "y")]
    table = spark.createDataFrame(rows, "conv long, turn int, role string, text string")
    formatted = chat.format_conversations(chat.replies_in_order(table, "conv", "turn"))
    got = {r.tree: r for r in formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:6]]
    assert len(got[2].turns) == 2 and got[None].turns[0].role == "a b"
    assert got[1].formatted == "".join(s.text for s in got[1].segments)
    assert [s.text for s in got[1].segments if s.loss][2] == "plain"


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 3, 1.0), (1, 6, 5, 1.0), (2, 1, 9, 0.0), (3, 1, 2, 0.0), (3, 2, 1, 0.0)]
    got = chat.best_paths(spark.createDataFrame(rows, "tree long, id long, parent long, score double"))
    assert [r.id for r in got.where("tree = 1").orderBy("depth").collect()] == [1, 2, 4]
    assert [r.id for r in got.where("tree = 2").collect()] == [1] and got.where("tree = 3").isEmpty()


def test_reparameterised_questions_are_found(docs, spark):
    item = "A farmer named Alice sells 12 baskets of ripe apples for 3 dollars each, and Alice then buys 12 new baskets for the coming season."
    changed = item.replace("Alice", "Bruno").replace("12", "47").replace("3 dollars", "5 euros")
    mixed = item.replace("Alice sells 12", "Bruno sells 47").replace("12 new", "9 new").replace("Alice then", "Carol then")
    rows = [(1, f"{prose(1)} {item} {prose(2)}"), (2, f"{prose(3)} {changed} {prose(4)}"), (3, f"{prose(5)} {mixed}"), (4, prose(6)), *ODD]
    bench = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (None, item), (9, None)], "item_id long, text string")
    got = decontaminate.contaminated_documents(docs(rows), bench, consistency=0.9).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontaminate.without_contaminated(docs(rows), bench).collect()} >= {3, 4, None}


def test_a_question_behind_many_inconsistent_ones_is_found():
    item = "A farmer named Alice sells 12 baskets of ripe apples for 3 dollars each, and Alice then buys 12 new baskets for the coming season."
    mixed = item.replace("Alice sells 12", "Bruno sells 47").replace("12 new", "9 new").replace("Alice then", "Carol then")
    many = [mixed] * 12
    assert decontaminate.slot_consistency(" ".join(many).encode().split(), item.encode().split()) < 0.9
    assert decontaminate.slot_consistency(" ".join([*many, item]).encode().split(), item.encode().split()) == 1


def test_questions_with_a_renamed_person_are_found(spark, docs):
    # A made-up question whose person begins most of its sentences.
    item = (
        "Tom has 12 red marbles in a small wooden box. Tom gives 5 of them to his sister after school. "
        "Tom then finds 3 more under the old kitchen table. How many marbles does he have in the box now?"
    )
    renamed = item.replace("Tom", "Bob").replace("12", "31")
    mixed = item.replace("Tom has", "Bob has").replace("Tom then", "Eve then").replace("12", "5").replace("3 more", "12 more")
    rows = [(1, f"{prose(1)} {renamed} {prose(2)}"), (2, f"see: {item}"), (3, prose(3)), (4, item[:90]), (5, mixed)]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = decontaminate.contaminated_documents(docs(rows), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7)}


def test_scores_follow_the_smoothed_counts(docs):
    rows = [(i, " ".join(WORDS[(i * j) % 7] for j in range(9))) for i in range(60)] + [(100, "never seen words"), *ODD]
    # Most of these words are rare, and each is a context all the same.
    rows += [(200 + i, prose(i % 25, 80)) for i in range(50)]
    got = language_model.score_texts(docs(rows), block_bytes=2000).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    texts = [(i, ["\n", *(t or "").lower().split(), "\n"]) for i, t in rows]
    single, behind = Counter(), defaultdict(Counter)
    for i, t in texts:
        if not held(i):
            single.update(t[1:])
            for at in range(1, len(t)):
                for start in range(max(0, at - 2), at):
                    behind[tuple(t[start:at])][t[at]] += 1
    n, v = sum(single.values()), len(single)

    def chance(context, word):
        if not context:
            return (single[word] - 0.75 if single[word] else 0.75 * v) / n
        shorter, seen = chance(context[1:], word), behind.get(context)
        if not seen:
            return shorter
        fails = 0.75 * seen.total() ** -language_model.FADING
        return (1 - fails) * seen[word] / seen.total() + fails * shorter

    score = lambda t: sum(math.log10(chance(tuple(t[max(0, at - 2) : at]), t[at])) for at in range(1, len(t)))
    want = sorted((str(i), len(t) - 1, round(score(t), 6)) for i, t in texts)
    assert sorted((str(r.doc_id), r.n_tokens, round(r.score, 6)) for r in got) == want


def test_fingerprints_locate_edits(docs):
    old, new = "a b\nc d\n\ne f\ng", "a b\nc d\n\ne f\nh i"
    rows = docs([(1, old), (2, new), (3, old), (4, None), (5, "")]).select("doc_id", merkle.fingerprint(F.col("text")).alias("f"))
    prints = {r.doc_id: r.f for r in rows.collect()}
    assert prints[1] == prints[3] != prints[2] and prints[4] == prints[5]
    pairs = rows.sparkSession.createDataFrame([(prints[1], prints[2]), (prints[1], prints[3]), (prints[4], prints[1])], "a string, b string")
    got = pairs.select(merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("at"), merkle.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    # The first line is two runs, as "a" ends one.
    assert [tuple(x) for x in got[0]["at"]] == [(1, 1)] and got[0].near == pytest.approx(2 * 4 / 10)
    assert (got[1]["at"], got[1].near) == ([], 1.0)
    assert [tuple(x) for x in got[2]["at"]] == [(0, 0), (0, 1), (1, 0), (1, 1)] and got[2].near == 0


def test_likeness_equals_a_plain_comparison(docs, spark):
    pick = random.Random(8)
    breaks = [" "] * 8 + ["  ", "\n", "\n", "\n\n"]
    lines = ["".join(w + pick.choice(breaks) for w in pick.choices(WORDS, k=pick.randrange(30))) for _ in range(12)]
    texts = ["\n".join(pick.choices(lines, k=pick.randrange(5))) for _ in range(60)]
    words = spark.createDataFrame([(w,) for w in [*WORDS, ""]], "w string")
    last = {r.w for r in words.where(F.hash("w") % merkle.RUN_WORDS == 0).collect()}

    def runs(line):
        ended = "".join(w + ("\n" if w in last else " ") for w in line.split(" "))
        return {r.strip() for r in ended.split("\n")} - {""}

    def near(a, b):
        if a == b:
            return 1.0
        of_all = sum(len(set().union(*map(runs, t.split("\n")))) for t in (a, b))
        sections = [set(t.split("\n\n")) for t in (a, b)]
        lines = [{p for s in x - y for p in s.split("\n")} for x, y in (sections, sections[::-1])]
        changed = [set().union(*map(runs, x - y)) for x, y in (lines, lines[::-1])]
        return 1 - len(changed[0] ^ changed[1]) / of_all if of_all else 0.0

    pairs = spark.createDataFrame([(a, b) for a, b in zip(texts, texts[1:])], "a string, b string")
    trees = pairs.select("a", "b", merkle.fingerprint(F.col("a")).alias("x"), merkle.fingerprint(F.col("b")).alias("y"))
    for r in trees.withColumn("near", merkle.likeness(F.col("x"), F.col("y"))).collect():
        assert r.near == pytest.approx(near(r.a, r.b))


def test_texts_stay_alike_behind_an_inserted_word(docs):
    rows = docs([(i, prose(i, 200)) for i in range(20)])
    trees = rows.select(merkle.fingerprint(F.col("text")).alias("a"), merkle.fingerprint(F.concat(F.lit("inserted "), "text")).alias("b"))
    assert min(r.near for r in trees.select(merkle.likeness(F.col("a"), F.col("b")).alias("near")).collect()) > 0.9


def test_license_rules(docs):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0. All rights reserved. ALL RIGHTS RESERVED"), (2, "CC BY-NC 4.0, cc by"),
        (3, "This is the GNU General Public License, version 3."), (4, "nothing here"), (50, None), (51, ""),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(docs(rows)).collect()}
    assert got[1].labels == "apache-2.0,reserved" and (got[1].n_base, got[1].first_word, got[1].last_word) == (2, 8, 11)
    assert got[2].labels == "cc-by,cc-by-nc-4.0" and got[3].labels == "gpl,gpl-3" and got[3].score == 1
    assert got[4].labels == "" and got[4].score == 0 and got[2].n_words == 7
    assert len(licenses.signature_rules()) >= 200


def test_license_versions_joined_to_the_name(docs):
    forms = {
        "GPLv2": "gpl-2", "GPL3": "gpl-3", "gpl-v3": "gpl-3", "LGPLv2.1": "lgpl-2.1", "lgpl3": "lgpl-3", "AGPL3": "agpl-3", "MPL2": "mpl-2.0",
        "MPLv1.1": "mpl-1.1", "Apache License v2.0": "apache-2.0", "Open Software License 3.0": "osl-3.0", "Vim license": "vim",
    }
    got = licenses.scan_licenses(docs([(i, f"Under {name}, see below.") for i, name in enumerate(forms)])).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(forms.values()))


def test_token_counts_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    texts = ["", " ", "it's I'LL", "ΣΑΣ Σ", "é ñ", "a<|endoftext|>b", "x" * 900, "日本語 漢字", "1234 ½", "\x1c\x1d a", "🙂🙂", "aaaa aaaaaaa", prose(3, 900)]
    got = token_counts.count_tokens(docs([*enumerate(texts), (99, None)])).collect()
    want = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} | {99: 0}
    assert {r.doc_id: r.n_tokens for r in got} == want
    counter = token_counts.TextCounter(packing.default_vocabulary(), chunk_bytes=13)
    assert [counter.count(t.encode()) for t in texts] == [want[i] for i in range(len(texts))]


@pytest.mark.parametrize("rows", [[], ODD], ids=["empty", "odd"])
def test_odd_and_empty_tables(docs, spark, rows):
    table, labels = docs(rows), spark.createDataFrame([(3, 1), (2, 0), (None, None)], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (
        simhash.near_duplicate_groups(table), quality.score_quality(table, labels), packing.pack_documents(table),
        language_model.score_texts(table), licenses.scan_licenses(table), token_counts.count_tokens(table),
    ):
        assert len(result.collect()) == len(rows)
    assert decontaminate.contaminated_documents(table, bench).isEmpty()
    empty = spark.createDataFrame([], "conv long, turn int, role string, text string")
    assert chat.conversation_digests(chat.replies_in_order(empty, "conv", "turn")).isEmpty()
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_pipeline_drops_what_its_stages_reject(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < kept < docs.count()
    assert len(corpus_pipeline.STAGES) == 4


@pytest.mark.parametrize("rows", [[], ODD], ids=["empty", "odd"])
def test_stages_on_odd_and_empty_tables(docs, spark, tmp_path, rows):
    tables = {
        "labels": spark.createDataFrame([(3, 1), (2, 0), (None, None)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, None), (None, "")], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    table = docs(rows)
    kept = {name: stage(spark, table, str(tmp_path)) for name, stage in corpus_pipeline.STAGES}
    packed = kept.pop("packing")
    assert all(k.columns == table.columns for k in kept.values())
    assert kept["quality"].exceptAll(table).isEmpty()
    # Repeated rows are one document, so only other documents with the same text go.
    assert kept["near_duplicates"].where("doc_id = 3").count() == sum(i == 3 for i, _ in rows)
    assert kept["near_duplicates"].where("doc_id IS NULL").count() == sum(i is None for i, _ in rows)
    assert kept["decontamination"].count() == packed.count() == len(rows)


def test_license_mentions_equal_a_plain_search(docs):
    words = ["all", "rights", "reserved", "cc", "by", "general", "public", "license", "é", "Reserved"]
    pick = random.Random(2)
    texts = [" ".join(pick.choice(words) + pick.choice(["", ",", " - "]) for _ in range(pick.randrange(60))) for _ in range(150)]
    # Made-up text that says nothing but one phrase.
    texts += ["All rights reserved. " * 10_000, "cc by", "", " . "]
    got = {r.doc_id: r for r in licenses.scan_licenses(docs(list(enumerate(texts)))).drop("detections").collect()}
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for i, text in enumerate(texts):
        said = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
        places = [(at, label) for p, label in phrases.items() for at in range(len(said)) if tuple(said[at : at + len(p)]) == p]
        starts = [at for at, _ in places]
        want = (len(said), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert tuple(got[i])[1:6] == want
