"""Operators against brute force on small rows; credentials, insults and passages are made up for the tests."""

import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.llm.decontamination import mark_passages, without_passages
from pricecast.llm.page_text import blocks, extract_main_text
from pricecast.llm.secret_scan import RULES, find_secrets, trigram_query
from pricecast.llm.shingle_join import near_duplicates
from pricecast.llm.token_counts import count_tokens
from pricecast.llm.tokens import load, tokenizer_path
from pricecast.llm.toxicity import score, train
from pricecast.llm.vector_links import joined_links, near_vectors
from pricecast.llm.words import large_batches

ODD = [None, "", "  \n", "one", "ONE", "é 日本 😀", "a b c d"]


def words(seed, n, vocabulary=400):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, n)]


def test_components(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def groups_by_brute_force(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates(spark):
    texts = list(ODD)
    for seed in range(6):
        base = words(seed, 60)
        for change in range(7):
            texts.append(" ".join(base[:50 - change] + words(100 * seed + change, 2 * change) + base[50:]))
    texts += [texts[-1], texts[-1].upper(), "a  b\tc d"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    expected = groups_by_brute_force(texts)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, size string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        **expected, None: (1, None)}


def test_one_family_of_many_sizes(spark):
    rng, base, texts = np.random.default_rng(5), words(9, 90), []
    for n in range(150):
        text = base[:90 - n % 25]
        for at in rng.integers(0, len(text), n % 7):
            text[at] = f"new{n}" if n % 2 else f"w{at}"
        texts.append(" ".join(text))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(texts)


def test_secrets(spark):
    assert trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]] and trigram_query("[0-9a-f]{24,}") == []
    texts = [*ODD, "é Password = 'hunter22' and api_key:abc", "token: token=abcdefgh AKIA" + "Z" * 16, "x" + "0f" * 15 + "g SECRET=\"" + "ab" * 12]
    rows = spark.createDataFrame([(i % 9, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    for r in find_secrets(rows).collect():
        want = [(m.start(), i, m.end(), rule.kind) for i, rule in enumerate(RULES) for m in re.finditer(rule.pattern, r.text or "")
                if len(m[rule.value]) >= rule.least]
        assert [tuple(s) for s in r.secrets] == sorted(want)


def test_thousands_of_secrets_in_one_text(spark):
    text = "".join(f"é token={'x' * (i % 9)} secret: {i:09d}, " for i in range(3000))
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(RULES[0].pattern, text) if len(m[2]) >= 6]


def test_token_counts(spark):
    texts = [*ODD, "Two  spaces.\n\n Then\ttabs <|endoftext|>  end ", "don't stop,ever.. x", "a\x1cb  c"]
    whole = load(tokenizer_path("byte_bpe_50k.json"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(rows, tokenizer_path("byte_bpe_50k.json")).collect()}
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_passages(spark, monkeypatch):
    from pricecast.llm import decontamination
    items = [(1, " ".join(words(1, 25))), (2, "tiny item"), (3, None), (4, " ".join(words(1, 25)))]
    passage = " ".join(words(1, 25)[3:18]).upper()
    docs = [(1, f"é before, {passage}! after", 0), (2, "a Tiny-ITEM", 0), (3, "clean text", 0), (4, None, 0), (5, "", 0),
            (6, " ".join(words(1, 25)[:9]), 0)]
    args = spark.createDataFrame(docs, "doc_id long, text string, found long"), spark.createDataFrame(items, "item_id long, text string")
    for most in (1 << 20, 50):  # in one pass over the documents, and in several
        monkeypatch.setattr(decontamination, "ITEM_BYTES", most)
        marked = mark_passages(*args).withColumn("clean", without_passages(F.col("text"), F.col("found.passages")))
        got = {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"], r.clean) for r in marked.collect()}
        assert got == {1: (18, 15, [1, 4], "é before, ! after"), 2: (3, 2, [2], "a "), 3: (2, 0, [], "clean text"),
                       4: (0, 0, [], None), 5: (0, 0, [], ""), 6: (9, 0, [], docs[5][1])}


def test_batches_are_joined_and_cut_to_one_size():
    texts = ["x" * n for n in (3, 0, 4, 9, 1, 30, 2, 2)] + [None]
    batches = [pa.record_batch([pa.array(texts[a:b], pa.string())], names=["text"]) for a, b in ((0, 1), (1, 1), (1, 7), (7, 9))]
    joined = [b.column(0).to_pylist() for b in large_batches(batches, "text", 10)]
    assert joined == [texts[:3], texts[3:5], texts[5:6], texts[6:]]
    assert list(large_batches([], "text", 10)) == []


def test_toxicity_on_held_out_rows(spark):
    rows = []
    for i in range(1200):
        text = words(i, 40, 3000)
        if toxic := i % 4 == 0:
            text[i % 40] = ("nastyword", "vileword", "rudeword")[i % 3]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", 1)], "doc_id long, text string, label int")
    weights = train(docs.select("doc_id", "text"), docs.where("doc_id % 5 != 0 AND doc_id < 5000").select("doc_id", "label"))
    got = score(docs, weights).collect()
    held = [r for r in got if r.doc_id % 5 == 0 and r.doc_id < 5000]
    assert len(got) == 1202 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == r.label for r in held]) > 0.95


def test_vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate((base, base[:60] + 0.15 * rng.normal(size=(60, 16)), base[:10], 3 * base[10:15]))
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, [], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].component_id == i for i in range(900, 905))
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()


def test_joined_links():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 300, (2, 200)) * 7
    a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
    copies = rng.integers(1, 4, 2200)
    root, links = {i: i for i in {*a.tolist(), *b.tolist()}}, dict.fromkeys({*a.tolist(), *b.tolist()}, 0)
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        links[x], links[y] = links[x] + copies[y], links[y] + copies[x]
        low, high = sorted((root[x], root[y]))
        root = {i: low if r == high else r for i, r in root.items()}
    ids, roots, n = joined_links(a, b, copies[a], copies[b])
    assert dict(zip(ids.tolist(), roots.tolist(), strict=True)) == root and dict(zip(ids.tolist(), n.tolist(), strict=True)) == links


def test_vector_pairs_at_the_threshold_and_a_large_close_group(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(2500, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    partners = 0.901 * base + np.sqrt(1 - 0.901**2) * aside
    group = base[0] + 0.02 * rng.normal(size=(500, 32))
    vectors = np.concatenate((base[1:], partners[1:], group))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors(rows).collect()}
    n = len(base) - 1
    assert np.mean([got[i + n].component_id == i for i in range(n)]) >= 0.95
    assert all(got[i].n_links == 499 and got[i].component_id == 2 * n for i in range(2 * n, len(vectors)))


def test_pages(spark):
    body = "<article><header><h1>Title</h1></header><p>First &amp; <b>bold</b><br>line<p>Second\n part</article>"
    page = ("<html><head><title>x</title><script>'</p>'</script></head><body><nav><ul><li>Home</ul></nav><div class='cookie notice'>OK?</div>"
            f"<!-- no --><main>{body}<section class=comments><p>I disagree, at length, with all of the above</section></main><footer>(c)</footer>")
    rows = [(1, "https://a.org/1", page), (2, "https://a.org/2", page[:-30]), (3, None, None), (4, "", ""), (5, "x", "only text")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Title\n\nFirst & bold line\n\nSecond part"
    assert got == {1: text, 2: text, 3: "", 4: "", 5: "only text"}


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><h1>Title</h1><p>Text</p></body>",
    "<body><div class='elementor-element elementor-widget'><h1>Title</h1><p>Text</p></div></body>",
    "<body><article><h1>Title</h1><section id='discussion'><p>Text</p></section></article></body>",
    "<body><article><header class='entry-header'><h1>Title</h1></header><p>Text</p></article></body>",
    "<head><meta charset=utf-8><body><main><h1 class=header>Title</h1><div class=section id=search data-role=menu><p>Text</p></div></main>",
])
def test_names_that_only_sound_like_menus_and_adverts(page):
    aside = "<div class='site-footer'>(c)</div><div class='x ad'>Buy</div><div id=comments><p>No</p></div><p class=share>Share</p>"
    assert [b.text for b in blocks(page + aside)] == ["Title", "Text"]


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class='entry-content'>{}</div><div><p>End</p></div></article>",
    "<div><h1>Title</h1><p>Lead</p><div>{}</div><p>End</p></div>",
    "<div><div class=top><h1>Title</h1></div><p>Lead</p><div>{}</div><div><p>End</p></div></div>",
    "<div><h1>Title</h1><div class=share>Share</div><p>Lead</p><div>{}</div><p>End</p></div>",
    "<main><h1>Title</h1><p>Lead</p><article>{}</article><p>End</p></main>",
])
def test_titles_and_leads_beside_the_longest_part(spark, page):
    text = "<p>" + "long text " * 50 + "</p>"
    html = f"<html><body><nav><p>Home</p></nav>{page.format(2 * text)}<footer><p>(c)</p></footer></body></html>"
    rows = spark.createDataFrame([(i, "https://a.org/", html) for i in range(3)], "page_id long, url string, html string")
    long = ("long text " * 50).strip()
    assert [r.text.split("\n\n") for r in extract_main_text(rows).collect()] == 3 * [["Title", "Lead", long, long, "End"]]


def test_a_page_inside_a_form_and_forms_inside_a_page(spark):
    search = "<form action='/find'><p>Search this site</p><input name=q><button>Go</button></form>"
    article = "<div id='content'><h1>Title</h1><p>Body text here</p></div>"
    pages = [f"<body><form id='aspnetForm'><label>Name</label>{article}<select><option>One</select></form></body>", f"<body>{search}{article}{search}</body>",
             f"<body><form><div>{'words ' * 20}</div></form>{search}</body>"]
    rows = spark.createDataFrame([(i, f"https://{i}.org/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    text = "Title\n\nBody text here"
    assert [r.text for r in extract_main_text(rows).orderBy("page_id").collect()] == [text, text, ("words " * 20).strip()]


@pytest.mark.parametrize("name", ["notice", "banner", "ad", "more-stories", "newsletter-signup"])
def test_remarks_inside_and_beside_an_article(name):
    assert [b.text for b in blocks(f"<article><h1>Title</h1><div class='{name}'><p>Buy</p></div><p>Text</p></article><div class='{name}'>No</div>")] == ["Title", "Text"]


@pytest.mark.parametrize(("html", "texts"), [
    ("<p title=\"a>First</p><p class=\"x\">Second</p>", ["First", "Second"]),
    ("<p title='a > b' data-x=\"<b>no</b>\">First</p>", ["First"]),
    ("<p title=it's>First <br/>line</p><p>1 < 2 <3</p>", ["First line", "1 < 2 <3"]),
    ("<p>First<a <p>Second", ["First", "Second"]),
])
def test_broken_tags(html, texts):
    assert [b.text for b in blocks(html)] == texts


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<a '\" ", "<!", "</a", "<a \"x\" ", "<", "\"<a\" ", "<p x='\"' \"'\" "])
def test_unclosed_tags_take_no_longer(part):
    start = time.perf_counter()
    blocks("<p>" + part * 16_000)
    blocks("<p>" + part * 16_000 + ">")
    assert time.perf_counter() - start < 1
