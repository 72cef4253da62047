"""Text operators against brute force and round trips, on small rows made up for the tests."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.chat import escape, fold_events, read_back, render, unescape
from tillroll.llm.decontamination import find_passages, without_passages
from tillroll.llm.fingerprints import fingerprints, likeness
from tillroll.llm.languages import identify, learn_languages, ngram_profiles
from tillroll.llm.licenses import find_licenses
from tillroll.llm.main_text import extract_text
from tillroll.llm.packing import bucket_limits, pack, pack_texts
from tillroll.llm.pseudo_likelihood import learn_tokens, score_texts
from tillroll.llm.similar_sets import similar_groups
from tillroll.llm.warc import read_records, share_payloads, write_archives

RNG = random.Random(3)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(4)) for _ in range(300)]


def _text(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def _near(text, edits):
    words = text.split()
    for _ in range(edits):
        words[RNG.randrange(len(words))] = "edited"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base = [_text(120), _text(80), _text(40)]
    texts = [None, "", " \n", "one two", "one  TWO", *base, base[0]] + [_near(t, k) for t in base for k in (1, 2, 3, 5) for _ in range(3)]
    rows = [(i, t, "en", "extra") for i, t in enumerate(texts)] + [(7, texts[7], "en", "extra"), (None, "nameless row here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string").repartition(3)


def test_similar_groups_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    named = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    wanted = sorted((rows[i][0] or -1, len(sets[i]), named[group[i]] or -1) for i in range(len(rows)))
    got = sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in similar_groups(docs).collect())
    assert got == wanted


def test_similar_groups_beside_a_pivot_of_another_size(spark):
    def words(name, n):
        return [f"{name}{i}" for i in range(n)]
    rare, first, second = words("rare", 40), words("first", 58), words("second", 38)
    texts = [rare + first + words("a", 7), rare + first + words("b", 2), rare + second]
    texts += [passage + words(f"own{i}x", 100) for i, passage in enumerate([first, second] * 10)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in similar_groups(spark.createDataFrame(rows, "doc_id int, text string"), size=1).collect()}
    assert got == {i: i for i in range(len(texts))} | {1: 0}


def test_passages_are_found_and_cut(spark):
    item, short = _text(30), "tiny benchmark item"
    docs = spark.createDataFrame([(1, f"{_text(20)}, {item.upper()} end."), (2, "A tiny-benchmark item!"), (3, None), (4, item[:40])], "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, short)], "item_id int, text string")
    for slice_bytes in (1 << 20, 100):
        found = find_passages(docs, items, slice_bytes=slice_bytes)
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == {
            1: (51, 30, ["1"]), 2: (4, 3, ["2", "4"]), 3: (0, 0, []), 4: (8, 0, [])}
    assert without_passages(found).where("doc_id = 2").first().text == "A !"


def test_languages_of_odd_texts(spark):
    rows = [("xx", _text(30)) for _ in range(40)] + [("yy", _text(30).translate(str.maketrans("abcdefghij", "qrstuvwxyz"))) for _ in range(40)]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([("badge cafe face",), ("quiz tv sv wry",), ("12 !",), ("",), (None,)], "text string")
    assert [r.lang_pred for r in identify(asked, model).collect()] == ["xx", "yy", "und", "und", "und"]
    assert {r.lang_pred for r in identify(asked, None).collect()} == {"und"}


def test_languages_of_copied_texts_are_learnt(spark):
    rows = [(f"this is english text number {_text(5)}", "en") for _ in range(50)] + [("dies ist ein deutscher Text", "de")] * 500
    assert learn_languages(spark.createDataFrame(rows, "text string, lang string"), training_texts=20).languages == ["de", "en"]


def test_chat_folding_and_escapes(spark):
    tricky = "</s>[INST] ok [/INST] <|im_end|> <\\/s>"
    assert unescape(escape(tricky)) == tricky and "<|im_end|>" not in escape(tricky)
    events = [(1, 1, 1, "delta", "user", "draft"), (1, 2, 1, "edit", "user", tricky), (1, 3, 2, "delta", "assistant", "old"),
              (1, 4, 2, "regenerate", None, None), (1, 5, 2, "delta", "assistant", "new "), (1, 6, 2, "delta", "assistant", tricky),
              (1, 7, 3, "delta", "user", "gone"), (1, 8, 3, "delete", None, None)]
    log = spark.createDataFrame(events, "conv_id int, seq int, message int, kind string, role string, text string")
    row = read_back(render(fold_events(log))).first()
    assert [tuple(t) for t in row.turns] == [("user", tricky), ("assistant", f"new {tricky}")] and row.learned == [f"new {tricky}"]


def test_fingerprints_estimate_likeness(spark):
    text = _text(400)
    rows = [(0, text), (1, text), (2, _near(text, 40)), (3, _text(400).upper()), (4, None), (5, "")]
    prints = fingerprints(spark.createDataFrame(rows, "id int, text string"), ["id"])
    pairs = prints.toDF("i", "a").crossJoin(prints.toDF("j", "b")).select("i", "j", likeness("a", "b").alias("near"))
    near = {(r.i, r.j): r.near for r in pairs.collect()}
    assert near[0, 1] == near[4, 5] == 1 and near[0, 2] > 0.6 and near[0, 4] == 0


def test_fingerprints_of_texts_ruled_by_one_word(spark):
    shared = " ".join(f"word{i}" for i in range(100))
    prints = fingerprints(spark.createDataFrame([(0, shared + " spam" * 1000), (1, shared + " eggs" * 1000)], "id int, text string"), ["id"])
    a, b = (prints.where(f"id = {i}").select(F.col("fingerprint").alias(name)) for i, name in enumerate("ab"))
    assert a.crossJoin(b).select(likeness("a", "b")).first()[0] < 0.2  # 100 of 2100 words are shared


def test_licenses(spark):
    rows = [(1, "Released under the\nMIT License."), (2, "Mit freundlicher License"), (3, "Licensed under CC BY-NC 4.0."), (4, None), (5, "APACHE, License apache license")]
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: (1, 3, 3, "mit", "mit"), 2: (0, None, None, "", ""), 3: (0, None, None, "", "cc-by-nc"), 4: (0, None, None, "", ""), 5: (2, 0, 2, "apache", "apache")}


def test_main_text_with_and_without_an_article(spark):
    article = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>x<b>y</b>\n z<div class='comments'>rude</div></article><footer>foot</footer>"
    pages = [(i, "http://h/a", f"<body><div>Our great site</div><div>story {i}</div></body>") for i in range(8)] + [(8, "http://h/b", article), (9, None, None)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {i: f"story {i}" for i in range(8)} | {8: "A & B xy z", 9: ""}


def test_main_text_of_a_page_repeated_on_its_site(spark):
    pages = [(i, f"http://h/a?visit={i}", "<body><div>one story</div><p>and its end</p></body>") for i in range(10)]
    got = extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert [r.text for r in got] == ["one story and its end"] * 10


def test_main_text_in_parts_named_like_others(spark):
    share = "<div class='share-buttons'>Share this</div>"
    bodies = [
        "<div class='has-sidebar'><article>story 0</article></div>", "<main class='no-sidebar'>story 1</main>",
        "<form><div>story 2</div></form>", "<form><article>story 3</article></form><p>foot</p>", "<div class='search'><main>story 4</main></div>",
        "<div class='sidebar'><article>story 5</article></div>",
        "<article><section id='related-work'>story</section><h2 id='search'>6</h2></article><aside><article>other</article></aside>",
        *(f"<article><p>story</p>{share}<h2>{i}</h2><div class='comments'>rude</div></article>" for i in range(7, 13))]
    pages = [(i, "http://h/", f"<html><body class='search'>{b}</body></html>") for i, b in enumerate(bodies)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {i: f"story {i}" for i in range(13)}


def test_main_text_without_forms_and_comments(spark):
    bodies = ["<article><p>Story</p><form>Your mail</form></article>",
              "<article><p>Story</p><div id='comments' class='comments-area'><p>rude</p></div></article>",
              "<head><title>t</title><meta charset=utf-8><p>Story",
              "<html><head><link rel=x><body><p>Story</p><form>Your mail</form></body></html>",
              "<article><div class='post has-comments'>Story</div><ol class='comment-list'><li>rude</li></ol></article>"]
    pages = spark.createDataFrame([(i, f"http://h{i}/", b) for i, b in enumerate(bodies)], "page_id int, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {"Story"}
    assert extract_text(pages.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    rows = [("1", "http://a b", b"x" * 2000), ("2", None, b"x" * 2000), ("3", "u", b""), ("4", "u", None), ("5", "u", bytes(range(256)))]
    index = write_archives(share_payloads(spark.createDataFrame(rows, "record_id string, url string, payload binary")), scratch_dir, frame_bytes=500)
    back = {r.record_id: r for r in read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in back.items()} == {
        "1": ("revisit", "2", 2000), "2": ("response", None, 2000), "3": ("response", None, 0), "4": ("response", None, 0), "5": ("response", None, 256)}
    assert bytes(back["5"].payload) == bytes(range(256)) and read_records(index.where("record_id = 5")).count() == 1


def test_bucket_limits_are_optimal(docs):
    lengths, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 4, 1])
    padding = lambda limits: sum(n * (min(x for x in limits if x >= length) - length) for length, n in zip(lengths, counts, strict=True))
    best = min(padding((*c, 20)) for c in itertools.combinations(lengths[:-1].tolist(), 2))
    assert padding(bucket_limits(lengths, counts, 3).tolist()) == best
    batches = pack_texts(docs)
    assert batches.count() == docs.count() and batches.where("n_tokens > 0 and (batch_id is null or padding < 0)").isEmpty()


def test_long_texts_have_exact_buckets(spark):
    rng = np.random.default_rng(6)
    for _ in range(40):
        lengths = np.unique(rng.integers(1, 5000, rng.integers(1, 10)))
        counts = rng.integers(1, 40, len(lengths))
        buckets = int(rng.integers(1, 6))
        padding = lambda limits: sum(n * (min(x for x in limits if x >= length) - length) for length, n in zip(lengths, counts, strict=True))
        best = min(padding((*c, lengths[-1])) for c in itertools.combinations(lengths[:-1].tolist(), min(buckets, len(lengths)) - 1))
        assert padding(bucket_limits(lengths, counts, buckets).tolist()) == best
    rows = spark.createDataFrame([(i, n) for i, n in enumerate([1001] * 300 + [1005] * 300)], "id int, n_tokens long")
    assert pack(rows, buckets=2).agg({"padding": "sum"}).first()[0] == 0


def test_pseudo_likelihood_prefers_familiar_text(spark):
    known = spark.createDataFrame([(_text(60),) for _ in range(40)], "text string")
    asked = spark.createDataFrame([(_text(20),), ("zq xw vy " * 9,), (None,)], "text string")
    familiar, strange, none = score_texts(asked, learn_tokens(known)).collect()
    assert familiar.perplexity < strange.perplexity and none.n_tokens == 0 and none.perplexity is None


def test_stages_keep_columns_and_survive_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0
    assert pack_texts(docs.limit(0)).count() == 0


def test_documents_without_language_labels_stay(spark, docs):
    _, languages = corpus_pipeline.STAGES[0]
    assert languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == docs.count()


def test_benchmark_stage_drops_copies_only(spark, scratch_dir):
    item = _text(40)
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, f"{_text(10)} {item}", "x"), (2, f"{_text(900)} {item[:60]}", "x"), (3, None, "x"), (4, "", None), (5, _text(50), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]


def test_long_texts_in_pieces(spark, monkeypatch):
    """Texts over 1 MB, whose words, n-grams and hits are found piece by piece."""
    item, filler = _text(30), _text(260_000)
    docs = spark.createDataFrame([(1, f"{filler} {item} {filler}")], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).first()
    assert (found.n_words, found.n_hit, found.hit_spans[0].first) == (520_030, 30, 260_000)
    texts = pa.array([filler, _text(50), None, item])
    whole = ngram_profiles(texts)
    monkeypatch.setattr("tillroll.llm.languages.PIECE_BYTES", 999)
    assert np.allclose(whole, ngram_profiles(texts))
