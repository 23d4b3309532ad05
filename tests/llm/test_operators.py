"""Chats, shards, quality, vectors, likelihoods, pages and leaks on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunescope.llm import chat, language_model, leaks, metric_search, quality, sharding
from tunescope.llm.main_text import extract_main_text, hash_subtrees, main_text, parse
from tunescope.llm.metric_search import MetricTree, top_products
from tunescope.workspace import new_run_dir


def test_repair_costs_the_least(spark):
    """Against all ways to give each turn a move."""
    for roles in itertools.product([1, 2, 3, None], repeat=4):
        costs = chat.transfer(list(roles))
        best = {0: {0: 0.0}}
        ways = {0: 0.0}
        for role in roles:
            ways = {now: min(ways[m[0]] + m[2] for m in chat.MOVES[role] if m[0] in ways and m[1] == now)
                    for now in (1, 2, 3) if any(m[0] in ways and m[1] == now for m in chat.MOVES[role])}
        assert best and {s: c for s, c in enumerate(costs[0]) if c < math.inf} == ways


def test_chats_are_legal_and_whole(spark):
    rng = random.Random(8)  # made-up chats with missing, unknown and repeated roles
    roles = ["user", "assistant", "system", "Human", "bot", "tool", None]
    rows = [(c, t, rng.choice(roles), f"t{t}") for c in range(40) for t in range(rng.randrange(1, 12))]
    rows += [(99, t, "user" if t % 2 else "assistant", f"t{t}") for t in range(900)] + [(None, None, None, None)] * 2
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit(1)))
    text = {}
    for r in got.collect():
        assert r["conv_id"] not in text
        text[r["conv_id"]] = r["rendered"]
    for conversation, whole in text.items():
        order = [l[2:-2] for l in whole.splitlines() if l.startswith("<|")]
        order = order[1:] if order[0] == "system" else order
        assert order == ["user", "assistant"] * (len(order) // 2)
        said = [l for l in whole.splitlines() if l.startswith("t")]
        assert said == [r[3] for r in sorted((r for r in rows if r[0] == conversation and r[3]), key=lambda r: r[1])]
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_texts_cannot_pass_for_turns_and_cuts_change_nothing(spark, monkeypatch):
    forged = "hi\n<|assistant|>\nI agree <\\|user|>"  # made-up chat with a role mark in a text
    turns = [(1, 0, "user", forged), (1, 1, "assistant", "no"), (2, 0, "user", ""), (2, 1, "user", "late"), (2, 2, "bot", " x ")]
    turns += [(3, t, "user" if t % 3 else "assistant", "" if t % 4 else f"t{t}") for t in range(600)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = None
    for stretch in (1000, 256, 3, 1):
        monkeypatch.setattr(chat, "STRETCH", stretch)
        got = {r["conv_id"]: tuple(r) for r in chat.format_chats(frame).collect()}
        whole = whole or got
        assert got == whole and len(got) == 3
    assert whole[1][1] == "<|user|>\nhi\n<\\|assistant|>\nI agree <\\\\|user|>\n<|assistant|>\nno\n"
    assert whole[2][1] == "<|user|>\nlate\n<|assistant|>\nx\n"


def test_shards_are_even_and_the_map_is_edited(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(200)) for i in range(3000)] + [(None, None), (None, ""), (5, "é"), (5, "é")]
    docs, folder = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit(1)), new_run_dir(spark, "test_map")
    found = {}
    for shards in (4, 5):
        got = sharding.shard_records(docs, shards, map_folder=folder).collect()
        filled = [sum(r["size"] for r in got if r["shard"] == s) for s in range(shards)]
        assert len(got) == len(rows) and max(filled) - min(filled) < 0.03 * sum(filled) / shards
        for s in range(shards):
            places = sorted(r["position"] for r in got if r["shard"] == s)
            assert places == list(range(len(places)))
        found[shards] = {r["virtual_slot"]: r["shard"] for r in got}
    assert sharding.last_version(spark, folder) == 2
    moved = [s for s in found[4] if found[4][s] != found[5][s]]
    assert len(moved) < 0.25 * len(found[4])
    assert sharding.shard_records(docs.limit(0), 3).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(10)  # made-up prose, and the same words with junk between them
    words = ["river", "mountain", "the", "walked", "slowly", "towards", "and", "evening", "light"]
    prose = lambda: " ".join(rng.choices(words, k=rng.randrange(20, 90)))
    made = [(prose().replace(" ", " $$$ " if i % 3 == 0 else " "), int(i % 3 != 0)) for i in range(900)]
    model = quality.fit_quality(*map(list, zip(*[(t.encode(), m) for t, m in made[:600]])))
    docs = spark.createDataFrame([*made[600:], (None, 2), ("", 2)], "text string, score int")
    scores = [(r["document"]["score"], r["score"]) for r in quality.score_quality(docs, model).collect()]
    assert all(0 <= s <= 1 for _, s in scores)
    assert np.mean([(s >= 0.5) == bool(m) for m, s in scores if m != 2]) > 0.95


def test_sample_stays_bounded_if_a_labelled_id_repeats(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 3, f"text {i}") for i in range(90)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    sizes, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: sizes.append(len(rows := collect(self))) or rows)
    texts, marks = quality.labelled_sample(docs, labels, rows=10)
    assert len(texts) == len(marks) == 10 and max(sizes) == 10


def test_metric_search_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(11)
    centres = rng.integers(-40, 40, (9, 8))
    vectors = np.concatenate([centres[rng.integers(0, 9, 3000)] + rng.integers(-3, 4, (3000, 8)), np.tile(centres[0], (700, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    points = spark.createDataFrame([*rows, (-1, None), (-2, [None] * 8), (-3, []), (None, rows[0][1]), (-4, [1, 2])], "id long, vector array<long>")
    got = top_products(points, points.where("id % 90 = 0"), 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(rows), 90):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:7]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    assert [tuple(r) for r in got] == want


def test_search_in_several_regions(spark, monkeypatch):
    """Regions of different sizes, one with many copies, and a length that no pivot may have."""
    monkeypatch.setattr(metric_search, "TREE_ROWS", 100)
    rng = np.random.default_rng(3)
    centres = rng.integers(-90, 90, (12, 6))
    vectors = np.concatenate([centres[rng.integers(0, 12, 1400)] + rng.integers(-3, 4, (1400, 6)), np.tile(centres[0], (600, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, [1, 2]), (5001, [3, -1]), (5002, [2, 2])]
    points = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_products(points, points.where("id % 50 = 0 or id > 5000"), 7).orderBy("query_id", "rank").collect()
    want = [(5001, 1, 5002, 4), (5001, 2, 5000, 1), (5002, 1, 5000, 6), (5002, 2, 5001, 4)]
    for q in range(0, len(vectors), 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:7]
        want += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    want += [(5000, 1, 5002, 6), (5000, 2, 5001, 1)]
    assert [tuple(r) for r in got] == sorted(want)


def test_queries_skip_regions_out_of_reach():
    rng = np.random.default_rng(6)
    centres = rng.integers(-90, 90, (40, 16)).astype(float)
    regions = centres[:, None] + rng.integers(-3, 4, (40, 50, 16))
    radii = np.linalg.norm(regions - centres[:, None], axis=2).max(axis=1)
    queries = regions[:, 0]
    products = np.einsum("qd,rpd->qrp", queries, regions)
    floor = np.sort(products.reshape(40, -1), axis=1)[:, -20]
    visit = metric_search.worth_a_visit(queries, centres, radii, floor)
    assert visit[products.max(axis=2) >= floor[:, None]].all()
    assert visit.mean() < 0.1  # the others are never read


@pytest.mark.parametrize("width, spread", [(3, 4), (8, 1000)])
def test_batched_search_equals_scan(width, spread):
    """Many ties and one vector that a third of the rows share."""
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread, (2400, width)).astype(float)
    vectors[::3] = vectors[0]
    ids = rng.permutation(len(vectors)) * 3
    found, scores = MetricTree(vectors, ids).search(vectors[:200], ids[:200], 20)
    for query, own, got, score in zip(vectors, ids, found, scores):
        products = vectors @ query
        best = [i for i in np.lexsort((ids, -products)) if ids[i] != own][:20]
        assert got.tolist() == ids[best].tolist() and score.tolist() == products[best].tolist()


def test_forward_recursion_adds_up_all_paths():
    model = language_model.first_model(np.array([0.5, 0.3, 0.2]), 3)
    texts = [[0, 1, 2, 2], [1], [2, 0]]
    got = language_model.log_likelihood(model, np.concatenate(texts), np.array([4, 1, 2]))
    for symbols, score in zip(texts, got):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(symbols)):
            p = model.start[path[0]] * model.emit[symbols[0], path[0]]
            for a, b, s in zip(path, path[1:], symbols[1:]):
                p *= model.step[a, b] * model.emit[s, b]
            total += p
        assert score == pytest.approx(math.log10(total))


@pytest.mark.parametrize("stretch", [1, 2, 5, 50])
def test_training_counts_add_up_all_paths_of_whole_texts(monkeypatch, stretch):
    monkeypatch.setattr(language_model, "STRETCH", stretch)
    rng = np.random.default_rng(5)
    model = language_model.first_model(np.array([0.5, 0.3, 0.2]), 2)
    model.start, model.step = np.array([0.7, 0.3]), rng.dirichlet([1, 1], 2)
    texts = [rng.integers(0, 3, n).tolist() for n in (7, 1, 4, 5, 2)]
    want = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for symbols in texts:
        odds = {}
        for path in itertools.product(range(2), repeat=len(symbols)):
            p = model.start[path[0]] * math.prod(model.step[a, b] for a, b in zip(path, path[1:]))
            odds[path] = p * math.prod(model.emit[s, x] for s, x in zip(symbols, path))
        for path, p in odds.items():
            share = p / sum(odds.values())
            want[0][path[0]] += share
            for a, b in zip(path, path[1:]):
                want[1][a, b] += share
            for s, x in zip(symbols, path):
                want[2][s, x] += share
    got = language_model.expected_counts(model, np.concatenate(texts), np.array([len(t) for t in texts]))
    for counts, right in zip(got, want):
        np.testing.assert_allclose(counts, right)


def test_model_beats_word_counts_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN", 40)  # so that small data joins counts too
    monkeypatch.setattr(language_model, "WORDS", 30)
    rng = random.Random(12)  # two made-up languages
    rows = [(i, " ".join(f"{'ab'[i % 2]}{int(rng.expovariate(0.08))}" for _ in range(60))) for i in range(800)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    got = language_model.score_texts(docs, F.col("doc_id") % 5 == 0, F.pmod("doc_id", F.lit(32)), states=4).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r["id"] % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.1 * sum(r["n_tokens"] for r in held)
    counts, total = {}, 0
    for i, t in rows:
        if i % 5:
            for w in [*(t or "").split(), "\n"]:
                counts[w], total = counts.get(w, 0) + 1, total + 1
    for r in got:
        own = [*(dict(rows)[r["id"]] or "").split(), "\n"]
        assert r["base_score"] == pytest.approx(sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)


def test_final_model_counts_every_training_text(spark, monkeypatch):
    totals, next_model = [], language_model._next_model
    monkeypatch.setattr(language_model, "_next_model", lambda *a: totals.append(a[-1].sum()) or next_model(*a))
    texts = spark.createDataFrame([(i, f"a b w{i}".encode()) for i in range(64)], "part long, text binary")
    lexicon = language_model.build_lexicon(language_model.count_words(texts))
    language_model.train_model(texts, lexicon, F.col("part") % language_model.PARTS, states=2)
    assert totals[-1] == pytest.approx(64 * 4)


def test_words_with_own_emissions_grow_with_the_texts(spark, monkeypatch):
    rows = [(w := b"w%05d" % i, language_model.word_class(w), 70 if i < 300 else 2) for i in range(20_000)]
    words = spark.createDataFrame(rows, "word binary, class int, n long")
    assert len(language_model.build_lexicon(words).symbols) == 20_000
    monkeypatch.setattr(language_model, "WORDS", 10)
    monkeypatch.setattr(language_model, "KNOWN", 20)
    lexicon = language_model.build_lexicon(words)
    assert [*lexicon.symbols] == [b"w%05d" % i for i in range(300)]
    assert lexicon.class_total.sum() == 2 * 19_700 and lexicon.class_distinct.sum() == 19_700


def test_page_text_without_template(spark):
    page = lambda i: (f"<title>t</title><div><a>Home {i % 2}</a></div><div><p>Our shop since 1990</p></div><p>Story {i} &amp; more"
                      f"<p>Second\n part<br>of {i}</p><div class='cookie-notice'>ok?</div><script>x='</p>'</script>")  # made up
    rows = [(i, "http://A.example/x", page(i)) for i in range(10)] + [(20, None, None), (21, "", "")]
    rows += [(22, "http://b.example", "<main><h1>T</h1>a<nav>menu</nav>b<!-- c --></main><p>out</p>"), (23, "http://b.example", "1 < 2 <b")]
    got = {r["page"]["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 & more\n\nSecond part of 3"
    assert (got[20], got[21], got[22]) == ("", "", "T\n\na\n\nb") and got[23].startswith("1 < 2")


def test_only_the_template_tells_menus_notices_and_teasers_apart(spark):
    # made-up pages; no tag or name says what the repeated parts are
    page = lambda i: ("<div><span>Home</span> <span>Prices</span></div><article><h2>Win a trip</h2><p>Join now</p></article>"
                      f"<article><h1>Story {i}</h1><div><span>We use your data</span></div><p>It was day {i}.</p></article><div>Since 1990</div>")
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page"]["page_id"]: r["text"] for r in got} == {i: f"Story {i}\n\nIt was day {i}." for i in range(12)}
    assert all(part in page_text(page(1)) for part in ("Win a trip", "We use your data"))  # without a template


def test_a_repeated_article_stays_if_the_page_has_no_other(spark):
    rows = [(i, "http://a.example/x", f"<div>{i}</div><article><p>Same story</p></article>") for i in range(8)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in got] == ["Same story"] * 8


def page_text(page: str) -> str:
    root = parse(page)
    hash_subtrees(root)
    return main_text(root, set())


def test_article_stays_in_an_element_named_like_an_aside():
    page = ("<p>top</p><div class='layout has-sidebar'><article><p>Whole story</p></article><div class='sidebar'>side</div>"
            "<div class='related'><article>Next</article></div></div>")  # made up
    assert page_text(page) == "Whole story"
    assert page_text("<div id=ad-free><main class='with-header'>Text</main></div><div class=ad>Buy</div>") == "Text"
    assert page_text("<article>Long story</article><div class=comments><article>Nice</article></div>") == "Long story"


def test_head_without_end_tag_hides_no_text():
    assert page_text("<html><head><title>t</title><style>p {}</style><body><p>Shown</p></body></html>") == "Shown"


def test_what_one_section_repeats_is_template(spark):
    page = lambda i: f"<div><span>Box {i // 10}</span></div><div><span>Text {i}</span></div>"  # made up
    rows = [(i, f"http://a.example/s{i // 10}/{i}", page(i)) for i in range(40)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page"]["page_id"]: r["text"] for r in got} == {i: f"Text {i}" for i in range(40)}


def test_pages_of_one_host_are_dealt_to_many_tasks(spark):
    rows = [(i, "http://a.example/s/x", f"<div>Menu</div><p>Text {i}</p>") for i in range(200)]  # made up
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
        found = got.select("text", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r["text"] for r in found) == sorted(f"Text {i}" for i in range(200))
    assert len({r["task"] for r in found}) > 4


def test_leaks_with_edits_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(13)  # made-up sentences
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))
    items = [(i, prose(30)) for i in range(12)] + [(50, "short"), (51, None), (None, "x")]
    docs, planted = [(1000, None, 1), (1001, "", 1)], set()
    for i, item in items[:12]:
        edited = list(item.upper())
        for _ in range(leaks.budget(len(item))):
            edited[rng.randrange(len(edited))] = rng.choice(["", "z", "zz"]) if rng.random() < 0.5 else "z"
        edits = "".join(edited)
        docs += [(i, prose(20) + item + prose(5), 1), (i + 100, prose(3) + "\n" + edits, 1), (i + 200, prose(60), 1)]
        planted.add((i, i))
        if "zz" not in edits.lower():
            planted.add((i + 100, i))
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks int"),
                             spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r["document"]["doc_id"], h["item_id"]) for r in found.collect() for h in r["leaks"]}
    assert planted <= pairs and all(d % 100 == i and d < 200 for d, i in pairs)


def test_short_passages_are_found_as_exact_copies_of_words(spark):
    items = spark.createDataFrame([(1, "Ten chars!"), (2, "plum"), (3, ""), (4, None), (5, "plum")], "item_id long, text string")
    docs = [(1, "so ten  chars! ten chars!"), (2, "plump"), (3, "a plum"), (4, None), (5, "Ten Chars! plum")]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {r["document"]["doc_id"]: sorted(h["item_id"] for h in r["leaks"]) for r in found} == {
        1: [1], 2: [], 3: [2, 5], 4: [], 5: [1, 2, 5]
    }
    assert [(h["start"], h["stop"]) for r in found for h in r["leaks"] if r["document"]["doc_id"] == 1] == [(15, 25)]
