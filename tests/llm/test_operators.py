"""The text operators on small invented rows, against plain definitions of their results."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accountlens.llm import (decontamination, jaccard, language, main_text, mixing, quality, repeats, url_rules,
                             vector_search, warc)
from accountlens.llm.texts import BLOCK_BYTES
from accountlens.session import written

DOCUMENT = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int, words=tuple("abcdefghijklmnopqrstuvwxyz")) -> str:
    """Invented words, for the tests only."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(words, k=pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, null, blank, short and long texts."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[50] = "changed"
    return [(1, base), (2, base), (3, " ".join(near)), (4, prose(3, 50) + " " + passage), (5, passage + " " + prose(4, 9)),
            (6, None), (7, ""), (8, " \n "), (9, "Two words"), (10, "two WORDS"), (11, "é" * 150), (12, prose(5, 3000)),
            (13, "ab " * 120), (13, "ab " * 120), (None, prose(6, 40))]


def test_groups_of_similar_documents(spark, texts):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(texts, group) if h == g and d is not None), default=None) for g in group}
    want = [(d, len(s), least[g]) for (d, _), s, g in zip(texts, sets, group)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    for most in (jaccard.REGION_SHINGLES, 150):
        got = [tuple(r) for r in jaccard.similar_groups(frame, region_shingles=most).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_short_texts_are_linked_too(spark):
    # Made-up texts in pairs: the second has as many words more as the threshold allows.
    for size, percent in ((3, 90), (5, 80)):
        rows = []
        for n in range(10, 40):
            own = [f"w{n}x{k}" for k in range(n + size - 1)]
            more = [f"more{k}" for k in range(n * 100 // percent - n)]
            rows += [(2 * n, " ".join(own)), (2 * n + 1, " ".join(own + more))]
        groups = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
        assert {r.doc_id: r.component_id for r in groups} == {d: d - d % 2 for d, _ in rows}
        assert all(len({r.n_shingles for r in groups if r.component_id == 2 * n}) == 2 for n in range(10, 40))


def test_large_regions_send_each_document_to_few_tasks(spark):
    # Invented near copies of one text, of many lengths, that all belong together.
    base = prose(9, 900).split()
    rows = []
    for k in range(300):
        own = base[:100 + k * 2]
        own[k % 90] = f"own{k}"
        rows.append((k, " ".join(own)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    heads = jaccard.shingle_heads(frame, "doc_id", "text", 3, 90)
    most = 40_000
    sent = jaccard._regions(heads, 90, most, lambda df, name: written(df, "test"))
    per_text = sent.groupBy("key").count().agg(F.max("count"), F.count(F.lit(1))).first()
    assert tuple(per_text)[1] == 300 and per_text[0] <= 8
    whole = jaccard.similar_groups(frame).collect()
    assert sorted(jaccard.similar_groups(frame, region_shingles=most).collect()) == sorted(whole)
    assert {r.component_id for r in whole} == {0}


def test_cut_texts_leave_the_task_in_small_batches():
    # Made-up texts of 300 kB each, of which every other one loses its second half.
    texts = [chr(97 + k) * 300_000 for k in range(20)]
    spans = [[150_000, 300_000] if k % 2 else None for k in range(20)]
    batch = pa.record_batch({"text": texts, "spans": pa.array(spans, pa.list_(pa.int64()))})
    parts = list(repeats._cut("text", "spans", ("kept", "n_bytes", "n_removed", "n_spans"))(iter([batch])))
    assert max(p.num_rows for p in parts) <= BLOCK_BYTES // 300_000
    rows = [r for p in parts for r in p.to_pylist()]
    assert [(r["text"], len(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows] == [
        (t, 150_000 if s else 300_000, 150_000 if s else 0, 1 if s else 0) for t, s in zip(texts, spans)]


def test_repeated_passages_are_cut(spark, texts):
    width, data = 200, [(t or "").encode() for _, t in texts]
    seen = Counter(b[k:k + width] for b in data for k in range(len(b) - width + 1))
    want = []
    for (doc, _), b in zip(texts, data):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - width + 1):
            if seen[b[k:k + width]] > 1:
                gone[k:k + width] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        want.append((doc, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    for most in (repeats.PIECES, 1):
        got = repeats.without_repeats(frame, most_pieces=most).select(
            "doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
        assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == sorted(want, key=str)


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random_.standard_normal(8)]) for i in range(60)]
    rows += [(i, rows[0][1]) for i in range(60, 80)] + [(80, None), (81, [float("nan")] * 8), (82, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    # Floats, as stored, decide the whole numbers.
    exact = {r[0]: np.floor(1024 * np.array(r[1], float)).astype(int) for r in frame.where("vec_id < 80").collect()}
    want = []
    for q in range(0, 80, 10):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    got = vector_search.top_k(frame, frame.where("vec_id % 10 = 0"), k=5, slice_rows=16, query_rows=3)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert vector_search.top_k(frame.limit(0)).count() == 0


def test_a_query_that_ties_with_everything_keeps_few_candidates(spark):
    pick = random.Random(11)
    rows = [(k, [0.0] * 8 if k == 0 else [pick.uniform(-1, 1) for _ in range(8)]) for k in range(600)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = vector_search.whole_vectors(frame, "vec_id", "embedding", 1024)
    low, width = vector_search.grid(whole)
    cells = vector_search.approximation_file(whole, low, width, 1).toArrow()
    asked = whole.where("vec_id < 3").selectExpr("vec_id", "v", "double('-inf') reach").toArrow()
    found = vector_search._scan(low, width, 10)(cells, asked).to_pylist()
    assert [r["vec_id"] for r in found if r["query_id"] == 0] == list(range(1, 11))

    exact = {i: [math.floor(1024 * x) for x in v] for i, v in ((r.vec_id, r.embedding) for r in frame.collect())}
    for slice_rows in (4096, 50):
        got = vector_search.top_k(frame, frame.where("vec_id < 3"), slice_rows=slice_rows).collect()
        for query in range(3):
            scores = sorted((-sum(a * b for a, b in zip(exact[query], v)), i) for i, v in exact.items() if i != query)
            assert sorted((r.rank, r.vec_id, -r.score) for r in got if r.query_id == query) == [
                (k + 1, i, s) for k, (s, i) in enumerate(scores[:10])]


def test_archives_give_payloads_back(spark, tmp_path):
    long = "line\r\n\r\nWARC/1.1\r\n" * 400
    pages = [(1, "http://a/", long), (2, "http://b/\n", long), (3, None, None), (4, "http://c/", "short"),
             (5, "http://d/", "short"), (6, "http://e/", "ü\n")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    chunks = warc.read_warc(spark, f"{tmp_path}/a", chunk_bytes=1000)
    parts = {}
    for r in chunks.select(warc.page_id(chunks.record_id).alias("page"), "*").orderBy("chunk_no").collect():
        assert len(r["data"]) <= 1000
        parts.setdefault(r["page"], []).append(r)
    assert {p: r[0]["record_type"] for p, r in parts.items()} == {1: "revisit"} | dict.fromkeys(range(2, 7), "response")
    for page, _, html in pages:
        payload, last = (html or "").encode(), parts[page][-1]
        assert last["is_last"] and last["payload_bytes"] == len(payload)
        assert last["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert page == 1 or b"".join(r["data"] for r in parts[page]) == payload


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"),
                                   ("a.com", "/x/y", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://a.com/x/1", "https://WWW.A.com/x/1?q", "http://b.a.com/x/yz", "http://ba.com/x/1", "a.com/x/1", None,
            "http://a.org/x/", "http://a.com?x"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for size in (100, 1):
        got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(frame, rules, rules_per_pass=size).collect()}
        assert got == {0: ("a.com/x/", "block"), 1: ("www.a.com/x/", "allow"), 2: ("a.com/x/y", "allow"),
                       3: ("com/", "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(20, 30)
    edited = item.split()
    edited[7] = edited[15] = edited[22] = "other"
    docs = [(1, prose(21, 80) + " " + item + " " + prose(22, 5)), (2, " ".join(edited)), (3, prose(23, 200)), (4, None),
            (5, item[:40])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too few"), (4, prose(24, 20))], "item_id long, text string")
    for size in (100, 1):
        got = decontamination.find_passages(frame, bench, items_per_pass=size).collect()
        assert {(r.doc_id, r.item_id, r.n_words, r.n_agree) for r in got} == {(1, 1, 30, 30), (2, 1, 30, 27)}
        left = decontamination.without_passages(frame, bench, items_per_pass=size)
        assert {r.doc_id for r in left.collect()} == {3, 4, 5}


def test_benchmark_passages_with_a_fifth_of_the_words_replaced(spark):
    # Invented copies: item length and the words replaced in it.
    edits = [(16, (7, 8)), (20, (6, 10, 14)), (40, range(4, 40, 5)), (15, (3, 5, 11)), (30, (0, 1, 2, 27, 28, 29))]
    items = [(k, prose(30 + k, n)) for k, (n, _) in enumerate(edits)]
    docs = [(k, " ".join("other" if i in edits[k][1] else w for i, w in enumerate(text.split()))) for k, text in items]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_passages(frame, bench).collect()
    assert {(r.doc_id, r.item_id, r.n_words, r.n_agree) for r in got} == {
        (k, k, n, n - len(gone)) for k, (n, gone) in enumerate(edits)}


def test_parts_of_long_benchmark_items(spark):
    item, passage = prose(40, 59), prose(41, 1000)
    part = lambda text, a, b: " ".join([prose(42, 30), *text.split()[a:b], prose(43, 30)])
    docs = [(1, part(item, 10, 39)), (2, part(passage, 300, 700)), (3, part(passage, 980, 1000)), (4, part(item, 20, 28)),
            (5, part(passage, 500, 508)), (6, prose(44, 300)), (7, prose(45, 20) + " all of it " + prose(46, 20))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, passage), (3, "All of it")], "item_id long, text string")
    got = decontamination.find_passages(frame, bench).collect()
    assert {(r.doc_id, r.item_id, r.n_agree) for r in got} == {(1, 1, 29), (2, 2, 400), (3, 2, 20)}
    assert {r.doc_id for r in decontamination.without_passages(frame, bench).collect()} == {4, 5, 6, 7}
    assert {r.doc_id for r in decontamination.without_passages(frame, bench, min_words=1).collect()} == {4, 5, 6}


def test_longest_stretch_by_trying_all():
    random_ = np.random.default_rng(2)
    for identity in (0.5, 0.8, 1.0):
        for _ in range(200):
            same = random_.random(int(random_.integers(1, 30))) < 0.7
            start, end = decontamination.longest_stretch(same, identity)
            spans = [(i, j) for i in range(len(same)) for j in range(i + 1, len(same) + 1)
                     if same[i:j].sum() >= identity * (j - i) - 1e-6]
            assert end - start == max((j - i for i, j in spans), default=0)
            assert start == end or (start, end) in spans


def test_quality_language_and_mix(spark):
    # Invented vocabularies: one per language, and words that only bad documents hold.
    kinds = {"xx": "abcdefg", "yy": "mnopqrs"}
    rows = [(i, prose(i, 60, tuple(kinds[lang])) + (" zzzz awful" if i % 7 == 0 else ""), lang, f"s{i % 3}")
            for i, lang in enumerate(["xx", "xx", "xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", "xx", "s1")], DOCUMENT)
    labels = spark.createDataFrame([(i, 1, int(i % 7 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("keep").collect()}
    wrong = kept ^ {i for i in range(240) if i % 7}
    assert len(wrong) <= 2 and not wrong & set(range(200))  # documents from 200 on aren't labelled
    model = language.fit(docs.where("doc_id % 5 <> 0"), "text", "lang", "doc_id", per_language=40, landmarks=10)
    named = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert named == {r[0]: r[2] for r in rows} | {900: "und", 901: "und"}
    rates = mixing.document_rates(docs, docs.selectExpr("doc_id", "lang AS domain"), {"xx": 1, "yy": 1}).collect()
    total = Counter()
    for r in rates:
        total[r.domain] += r.n_tokens * r.rate
    assert len(rates) == 242 and abs(total["xx"] / total["yy"] - 1) < 0.05


def test_mix_needs_one_python_worker_a_task(spark, capsys):
    # Invented texts in two made-up languages.
    docs = spark.createDataFrame([(i, prose(i, 30, ("abc", "xyz")[i % 2]), ("xx", "yy")[i % 2]) for i in range(60)],
                                 "doc_id long, text string, lang string")
    domains, weights = docs.selectExpr("doc_id", "lang AS domain"), {"xx": 1, "yy": 3}
    mixed = mixing.mix(docs, domains, weights)
    mixed.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    # Both fit anew, so their rates agree but for the last digits.
    got, rates = (df.withColumn("rate", F.round("rate", 6)) for df in (mixed, mixing.document_rates(docs, domains, weights)))
    assert sorted(got.select(rates.columns).collect()) == sorted(rates.collect())


def test_article_among_other_blocks(spark):
    page = ("<html><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p>First <b>long</b>er\n "
            "text.<p>Second text here.</article><div class='comments'><p>Nice!</p></div><footer>(c)</footer>")
    pages = spark.createDataFrame([(i, "u", page) for i in range(20)] + [(20, None, None), (21, "u", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(pages, main_text.fit(pages)).collect()}
    text = "A & B\nFirst longer text.\nSecond text here."
    assert got == {i: (text, len(text)) for i in range(20)} | {20: ("", 0), 21: ("", 0)}


@pytest.mark.parametrize("inside, texts", [
    ("<svg-icon name='x'></svg-icon>", ["Before", "after."]),
    ("<template-x>own</template-x>", ["Before", "own", "after."]),
    ("<svg width='1' href='/a>b' />", ["Before after."]),
    ("<svg/>", ["Before after."]),
    ("<svg viewBox='0 0 1 1'><path d='M0'/><text>no</text></svg>", ["Before after."]),
    ("<script>if (a</b/>1) x</script>", ["Before after."]),
    ("<math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math>", ["Before x = 1 2 after."]),
    ("<math/>", ["Before after."]),
])
def test_text_around_drawings_formulas_and_custom_elements(inside, texts):
    page = main_text.Parser().parse(f"<article><p>Before {inside} after.</p><p>Last.</p></article>")
    assert page.texts == [*texts, "Last."]


@pytest.mark.parametrize("source, texts", [
    ("<p data-x=it's>Don't stop</p>", ["Don't stop"]), ('<p title=5">One.', ["One."]),
    ("""<p title="a>b" id = 'c>d'>One.</p>""", ["One."]), ('<p title="never closed>One.', ["One."])])
def test_quotes_in_tags_and_texts(source, texts):
    assert main_text.Parser().parse(source).texts == texts


def test_pages_of_very_many_blocks_and_open_elements():
    parser, model = main_text.Parser(), main_text.Labeller()
    pages = [parser.parse("<td>cell" * 60_000), parser.parse("<div>x" * 20_000), parser.parse("<p>One.")]
    assert [len(p.texts) for p in pages] == [60_000, 20_000, 1]
    alone = [main_text.articles(model, parser, [p])[0] for p in pages]
    assert main_text.articles(model, parser, pages) == alone


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    docs = [(1, "What is the capital of France"), (2, "so what is the capital of the largest country in africa then"),
            (3, "他说今天的天气非常好我们一起去公园散步吧然后回家"), (4, "今天我们不去公园"), (5, "name the longest river here please")]
    bench = [(1, "what is the capital of the largest country in africa"), (2, "今天的天气非常好我们一起去公园散步吧"),
             (3, "Name the longest river here")]
    got = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(2, 1), (3, 2), (5, 3)}


def test_columns_may_have_any_name(spark):
    extra = {"all_quality": 1, "site": 2, "EVERY": 3, "level0": 4, "own_spans": 5, "_spans": 6, "Own_Id": 7}
    rows = [(k, prose(k, 30), "xx", "s", *extra.values()) for k in range(8)]
    frame = spark.createDataFrame(rows, f"{DOCUMENT}, " + ", ".join(f"`{c}` int" for c in extra))
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(8)], "doc_id long, quality int, toxic int")
    for result in (quality.judge(frame, labels), repeats.without_repeats(frame)):
        assert [tuple(r) for r in result.select(*extra).distinct().collect()] == [tuple(extra.values())]
    pages = spark.createDataFrame([(1, "<p>One.", "old")], "page_id long, html string, Text string")
    assert main_text.extract(pages, main_text.Labeller()).columns == ["page_id", "text", "n_chars"]


def test_long_texts_score_as_the_mean_of_their_pieces():
    a, b = (prose(k, 9000)[:language.PIECE_BYTES] for k in (50, 51))
    block = lambda *texts: next(language.blocks(language.pa.array(texts)))
    model = language.Model(["xx"], language.spectrum(block(prose(52, 300))), np.ones((2, 1), np.float32))
    assert np.allclose(model.scores(block(a + b)), model.scores(block(a, b)).mean(axis=0), atol=1e-5)
