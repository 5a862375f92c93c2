"""Operators that judge texts and pages. All texts, URLs and credentials are made up for the tests."""

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm.benchmark_leaks import with_leaks
from fleetwatch.llm.language_tags import forward_backward, train_languages, with_language
from fleetwatch.llm.page_text import main_text, parts_of_page, repeated_words
from fleetwatch.llm.secret_findings import _places, dictionary, found_secrets, train_findings
from fleetwatch.llm.toxicity import train_toxicity, with_toxicity
from fleetwatch.llm.url_rules import judged_urls


def sentence(rng, n, stem="w", of=500):
    return " ".join(f"{stem}{rng.randrange(of)}" for _ in range(n))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        words = sentence(rng, rng.randrange(20, 80)).split()
        for _ in range(toxic * 3):
            words.insert(rng.randrange(len(words)), rng.choice(["vileword", "foulword", "badword"]) + rng.choice(["", "s", ","]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([*rows, (None, None, None), (1000, "", None)], "doc_id long, text string, toxic boolean")
    known = docs.where("doc_id < 700")
    model = train_toxicity(known, known.where("toxic").select("doc_id"), prior=1 / 6)
    found = with_toxicity(docs, model, ["doc_id", "toxic"]).collect()
    assert len(found) == 902
    held_out = [r for r in found if r["doc_id"] is not None and 700 <= r["doc_id"] < 900]
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in held_out) / len(held_out) > 0.97
    assert all(r["score"] < 0.5 for r in found if r["toxic"] is None)


def test_toxicity_without_examples_calls_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = train_toxicity(docs, docs.where("false").select("doc_id"), prior=0.1)
    assert [r["score"] < 0.5 for r in with_toxicity(docs, model, ["doc_id"]).collect()] == [True, True]
    assert with_toxicity(docs.where("false"), model, ["doc_id"]).collect() == []


def test_leaks_are_found_where_they_are(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, rng.randrange(12, 60), "q", 3000)) for i in range(40)]
    rows = [(i, sentence(rng, 300)) for i in range(60)]
    for i in range(40):  # every second copy in capitals and with other white space
        text = items[i][1] if i % 2 else items[i][1].upper().replace(" ", "\n ")
        rows[i] = (i, f"{sentence(rng, i)} {text} {sentence(rng, 50)}")
    long = items[3][1] if len(items[3][1].split()) > 45 else sentence(rng, 60, "z")
    items.append((99, long))
    changed = long.split()
    changed[-2] = "edited"
    rows += [(70, " ".join(["x", *changed, "y"])), (71, None), (72, ""), (None, items[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items += [(None, None), (200, ""), (201, "too short")]
    found = {r["doc_id"]: {(x["item_id"], x["first_word"]) for x in r["leaks"]} for r in with_leaks(
        docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()}
    for i in range(40):
        assert (i, i) in found[i]
    assert all(not found[i] for i in [*range(40, 60), 71, 72]) and (5, 0) in found[None]
    assert 99 in {item for item, _ in found[70]}


def test_items_with_missing_ends_as_whole_documents(spark):
    rng = random.Random(16)
    items = [(i, sentence(rng, 50, "q", 3000)) for i in range(40)]
    rows = []
    for i, text in items:  # 41 of 50 words have 37 of 46 shingles, 40 words too few
        words = text.split()
        rows += [(i, " ".join(words[:-1])), (100 + i, " ".join(words[1:])), (200 + i, " ".join(words[5:-4])),
                 (300 + i, " ".join(words[:40]))]
    found = {r["doc_id"]: [(x["item_id"], x["first_word"], round(x["similarity"], 6)) for x in r["leaks"]] for r in with_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()}
    for i in range(40):
        assert found[i] == found[100 + i] == [(i, 0, round(45 / 46, 6))]
        assert found[200 + i] == [(i, 0, round(37 / 46, 6))] and found[300 + i] == []


def test_leaks_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "kept")], "doc_id long, text string, leaks string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert with_leaks(docs, none, ["doc_id"]).collect() == [(1, [])]
    assert with_leaks(docs.where("false"), none, docs.columns).collect() == []


def plain_verdict(url, rules):
    """The rules read one by one, without hashes or expressions."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_rules_equal_plain_reading(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block"),
             ("a.net", "/fr/x/", "allow")]
    urls = [None, "", "no scheme", "http://", "https://COM", "https://Com/", "http://www.example.com/en/1?x=/en/", "http://example.com/en",
            "http://my.EXAMPLE.com/en/#a", "http://notexample.com/en/", "http://a.net/fr/x/y", "http://b.a.net/fr/x", "x://net/fr/?q",
            "http://u.net?x=://com/", "http://..net//fr/", "http://a.net/fr/" + "d/" * 3000, "http://" + "s." * 3000 + "net/fr/\nx"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    found = {r["page_id"]: r for r in judged_urls(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == plain_verdict(url, rules)


def test_url_rules_without_rules(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    assert [tuple(r) for r in judged_urls(pages, none).collect()] == [(1, "http://a.com/x", "a.com", "/x", None, "allow")]


def test_forward_backward_equals_enumeration():
    from itertools import product

    rng = np.random.default_rng(1)
    lengths, k = np.array([4, 2, 1]), 3
    emitted, moves, start = rng.random((7, k)) + 0.1, rng.random((k, k)) + 0.1, rng.random(k) + 0.1
    found, at = forward_backward(emitted, lengths, moves, start), 0
    for n in lengths:
        chances = np.zeros((n, k))
        for path in product(range(k), repeat=int(n)):
            weight = start[path[0]] * np.prod([emitted[at + i, s] for i, s in enumerate(path)])
            weight *= np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            for i, s in enumerate(path):
                chances[i, s] += weight
        assert np.allclose(found[at:at + n], chances / chances.sum(axis=1, keepdims=True))
        at += n


def test_languages_on_held_out_and_mixed_text(spark):
    rng = random.Random(8)
    syllables = {"xx": ["ka", "ro", "mi", "ta"], "yy": ["schu", "bre", "flo", "gru"], "zz": ["éa", "ñi", "ço", "ûl"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(n))

    rows = [(i, text(lang, rng.randrange(1, 60)), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 80)]
    odd = [(900, None, "xx"), (901, "", None), (902, "123 -- !", "yy"), (903, text("yy", 30), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id < 150 or doc_id >= 900"), steps=60)
    found = {r["doc_id"]: r for r in with_language(docs, model, ["doc_id", "lang"]).collect()}
    held_out = [r for i, r in found.items() if 150 <= i < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) / len(held_out) > 0.97
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "yy"]
    switched = model.tagger()([(text("xx", 15) + " " + text("zz", 15)).split()]).argmax(axis=1)
    assert (switched == np.repeat([0, 2], 15)).mean() > 0.9


def test_language_of_text_without_spaces(spark):
    rng = random.Random(18)
    syllables = {"xx": ["ka", "ro", "mi", "ta"], "yy": ["schu", "bre", "flo", "gru"]}

    def word(lang, n):
        return "".join(rng.choices(syllables[lang], k=n))

    rows = [(i, " ".join(word(lang, 3) for _ in range(20)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), steps=60)
    long = [(i, word("yy", 3) + word("xx", 200) + word("yy", 3)) for i in range(5)]
    found = with_language(spark.createDataFrame(long, "doc_id long, text string"), model, ["doc_id"]).collect()
    assert [r["lang_pred"] for r in found] == ["xx"] * 5


def test_languages_without_examples(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert with_language(docs, train_languages(docs), ["doc_id"]).collect() == [(1, "und", 0.0)]


def test_secrets_among_lookalikes(spark):
    rng = random.Random(9)
    labelled, docs = [], []
    for i in range(400):  # made-up credentials and checksums
        value, real = "".join(rng.choices("0123456789abcdef", k=40)), i % 2
        head = f"{sentence(rng, 9)} {'token = ' if real else 'commit '}"
        (labelled if i < 300 else docs).append((i, None if i % 7 else "src/a.py", f"{head}{value} {sentence(rng, 5)}", len(head), real))
    frame = spark.createDataFrame(labelled, "doc_id long, path string, text string, first_byte long, real int")
    words = dictionary(frame)
    model = train_findings(frame, words, trees=10)
    more = [(900, None, None, 0, 0), (901, "p", "", 0, 0), (902, "p", "ordinary words only", 0, 0)]
    rows = spark.createDataFrame(docs + more, "doc_id long, path string, text string, first_byte long, real int")
    found = {(r["doc_id"], r["first_byte"]) for r in found_secrets(rows, model, words).collect()}
    assert found == {(i, at) for i, _, _, at, real in docs if real}


def test_dictionary_holds_the_commonest_words(spark):
    rng = random.Random(4)
    names = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
    texts = [" ".join(rng.choice(names[:rng.randrange(1, 80)]) for _ in range(20)) for _ in range(60)] + [None, "", "only once"]
    counts = Counter(w for t in texts for w in set((t or "").split()) if len(w) > 3)
    often = sorted((w for w, n in counts.items() if n > 1), key=lambda w: (-counts[w], w))
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    for most in (1, 10, 37, 1_000):
        assert dictionary(frame, most) == frozenset(often[:most])
    assert dictionary(frame.where("text is null")) == frozenset()


def test_short_passwords_with_any_characters(spark):
    rng = random.Random(19)
    rows = []
    for i in range(400):  # made-up passwords of 8 to 15 characters, and words
        real = i % 2
        value = "".join(rng.choices("abcXYZ0189!@#$%^&*", k=rng.randrange(8, 16))) if real else rng.choice(["harbour", "mountains"])
        head = f"{sentence(rng, 9)} {'password' if real else 'title'}{' = ' if i % 3 else ': '}"
        quote = '"' * (i % 5 > 1)
        rows.append((i, "p", f"{head}{quote}{value}{quote} {sentence(rng, 5)}", len(head + quote), real, len(value)))
    frame = spark.createDataFrame(rows, "doc_id long, path string, text string, first_byte long, real int, size int")
    model = train_findings(frame.where("doc_id < 300"), frozenset(["harbour", "mountains"]), trees=10)
    found = {(r["doc_id"], r["first_byte"], r["n_bytes"]) for r in found_secrets(
        frame.where("doc_id >= 300"), model, frozenset(["harbour", "mountains"])).collect()}
    assert {(i, at, size) for i, _, _, at, real, size in rows if real and i >= 300} <= found
    assert not {i for i, *_ in found} & {i for i, _, _, _, real, _ in rows if not real}


def test_values_are_taken_whole():
    text = b"""{"a":1,"b":"x y!z"} u=https://h/?q=1&pw=a!b c: it's, d => 'k#'"""  # made up
    values = {text[a:b] for a, b in _places(text)}
    assert {b"1", b"x y!z", b"https://h/?q=1&pw=a!b", b"a!b", b"it's", b"k#"} <= values


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-menu"><header>Site</header><nav><ul><li>Menu</ul></nav>
<script>var a="</p>";</script><div class="cookie-notice">We use <b>cookies</b></div><article><header><h1>Fish &amp; chips</h1></header>
<p>A  long\n<b>re</b>ad&nbsp;here<br>now<p>Second <!-- not this --> one</p><aside>Sidebar</aside><div id="ad-1"><div>Buy</div> now</div>
<section class="comments"><article class="comment"><p>Nice!</p></article></section><form>Name <input></form>%s</article><footer>&copy; me</footer>"""


def test_article_text_and_nothing_else(spark):
    text = "Fish & chips\nA long read here now\nSecond one"
    pages = [(1, "http://a.com/1", PAGE % ""), (2, None, None), (3, "http://a.com/3", ""), (4, "http://a.com/4", PAGE % "<p>Cut off &am"),
             (1, "http://a.com/1", PAGE % "")]
    found = sorted(tuple(r) for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
                   if r["url"])
    assert found == [(1, "http://a.com/1", text, len(text))] * 2 + [(3, "http://a.com/3", "", 0)] + [
        (4, "http://a.com/4", text + "\nCut off &am", len(text) + 12)]


def test_runs_that_recur_on_a_host_are_dropped_where_markup_says_nothing(spark):
    rng = random.Random(10)
    own = [sentence(rng, 40, "own", 10 ** 6) for _ in range(30)]
    shared = "subscribe to our weekly letter for more of the same every single friday"
    pages = [(i, f"http://h.org/{i}", f"<div>{own[i]}</div><div>{shared}</div>") for i in range(30)]
    pages.append((99, "http://other.org/", f"<div>{shared}</div>"))
    found = {r["page_id"]: r["text"] for r in main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**dict(enumerate(own)), 99: shared}


def test_article_parts_whose_names_only_contain_a_boilerplate_word(spark):
    kept = ['<p class="share-price">one</p>', '<div class="social-history">two</div>', '<section id="notice-period">three</section>',
            '<p class="related-work">four</p>']
    left_out = ['<div class="social-share">five</div>', '<div class="big ad">six</div>', '<p id="newsletter">seven</p>']
    html = f"<html><body><article>{''.join(kept + left_out)}</article></body></html>"
    row, = main_text(spark.createDataFrame([(1, "http://a.example/", html)], "page_id long, url string, html string")).collect()
    assert row["text"] == "one\ntwo\nthree\nfour"


def test_runs_that_recur_on_few_pages_of_a_large_host(spark):
    rng = random.Random(12)
    own = [sentence(rng, 15_000, "own", 10 ** 9) for _ in range(12)]
    shared, twice = (" ".join(f"{stem}{i}" for i in range(12)) for stem in ("s", "t"))
    pages = [(i, f"http://h.org/{i}", f"<div>{own[i]}</div>" + f"<div>{shared}</div>" * (i % 4 == 0) + f"<p>{twice}" * (i % 6 == 1))
             for i in range(12)]
    pages += [(20, "http://h.org/20", "<p>few words"), (21, "http://other.org/", f"<p>{shared}")]
    found = {r["page_id"]: r["text"] for r in main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: own[i] + f"\n{twice}" * (i % 6 == 1) for i in range(12)}, 20: "few words", 21: shared}


def test_doubtful_parts_of_articles_are_compared_with_the_host(spark):
    rng = random.Random(13)
    letter, quote, price = ("every friday we send the best stories of the week to you", "as the old song has it all that glitters is not gold",
                            "one share of the company costs as much as a loaf of bread")
    own = [sentence(rng, 30, "own", 10 ** 6) for _ in range(6)]
    part = '<div class="newsletter-signup"><h3>Our letter</h3><p>%s</div>' % letter
    pages = [(i, f"http://h.org/{i}", f"<article><h1>Title {i}</h1>{part}<p>{own[i]}<p>{quote}</article><footer>{quote}</footer>")
             for i in range(4)]
    pages.append((4, "http://h.org/4", f'<article><h1>Title 4</h1><p class="share-price">{price}</p></article>'))
    pages.append((5, "http://h.org/5", f"<div>{own[5]}</div><div>{quote}</div>"))
    pages += [(i, f"http://copies.org/{i}", f"<div>{own[4]}</div>") for i in range(6, 10)]
    found = {r["page_id"]: r["text"] for r in main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\n{own[i]}\n{quote}" for i in range(4)}, 4: f"Title 4\n{price}", 5: own[5],
                     **dict.fromkeys(range(6, 10), own[4])}


def test_host_of_any_size_equals_one_suffix_array(spark):
    rng = random.Random(14)
    phrases = [sentence(rng, rng.randrange(5, 25), "c", 40) for _ in range(40)]
    texts = [" ".join(rng.choice(phrases) if rng.random() < 0.4 else sentence(rng, 6, "own", 10 ** 6) for _ in range(rng.randrange(1, 40)))
             for _ in range(60)]
    expected = [" ".join(w for w, c in zip(t.split(), gone) if not c) for t, gone in zip(texts, repeated_words([t.split() for t in texts]))]
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", f"<div>{t}") for i, t in enumerate(texts)],
                                  "page_id long, url string, html string").repartition(5)
    assert [r["text"] for r in main_text(pages).orderBy("page_id").collect()] == expected
    assert expected != texts


def test_repeated_words_equal_brute_force():
    rng = random.Random(11)
    common = sentence(rng, 12, "c", 10 ** 6).split()
    pages = [rng.choices("ab", k=rng.randrange(30)) + (common if i % 3 == 0 else common[:7]) for i in range(12)] + [[]]
    found = repeated_words(pages)
    places = {}
    for i, page in enumerate(pages):
        for k in range(len(page) - 7):
            places.setdefault(tuple(page[k:k + 8]), set()).add(i)
    for page, flags in zip(pages, found):
        expected = np.zeros(len(page), bool)
        for k in range(len(page) - 7):
            if len(places[tuple(page[k:k + 8])]) >= 3:
                expected[k:k + 8] = True
        assert (flags == expected).all()


@pytest.mark.parametrize("html, article, loose", [
    ("<head><meta charset=x><title>T</title><body><p>Text", [], ["Text"]),
    ("<head><title>T</title><article>Text</article>", ["Text"], []),
    ("<article>One <svg/>two <svg><path/><g>no</g></svg>three</article>", ["One two three"], []),
    ("<article>One <svg><path/><p>two</article>", ["One", "two"], []),
    ("<article>One <select><option>no</article><p>two", ["One"], ["two"]),
    ('<article><p class="ad">Buy<p>One<p class="ad">Buy<div>Two</div></article>', ["One", "Two"], []),
    ('<article><div><div class="ad">Buy<div>now</div></div><p>One</div></article>', ["One"], []),
    ('<article><ul><li class="ad">Buy<ul><li>now</ul><li>One</ul>Two</article>', ["One", "Two"], []),
    ('<article><section><div class="ad">Buy</section>One <span class="ad">Buy <span>now</span></span>Two</article>', ["One", "Two"], []),
    ('<table><tr><td class="ad">Buy<div>now<td>One<tr class="ad"><td>Buy<tr><td>Two</table>', [], ["One", "Two"]),
    ('<div><article>One</div><p>Two</article></div>', ["One", "Two"], []),
    ('<article><div><object><p>no</div>One<div class="ad"><b><div>Buy</b></div>now</div>Two</article>', ["One", "Two"], []),
    ('<nav>Menu</div></p>more</nav><div>One</div>', [], ["One"]),
])
def test_left_out_end_tags_lose_no_text(html, article, loose):
    assert parts_of_page(html) == (article, loose)


def test_unclosed_markup_takes_little_time():
    start = time.monotonic()
    parts_of_page("<p><object>" + "<div>" * 100_000 + "</i><p>" * 50_000)
    parts_of_page("<p title='" * 20_001)
    parts_of_page("<" * 200_000)
    assert time.monotonic() - start < 20
