"""The corpus queries and every pipeline stage over a folder of small tables, against plain versions in Python.

Texts, labels, credentials and pages are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricecast.llm import queries
from pricecast.llm.tokens import load, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def tables():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ist", "oru")]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(f"item-{i}", say(14)) for i in range(6)] + [("short", "Lone phrase"), (None, None), ("empty", "")]
    texts = [say(rng.randrange(1, 60)) for _ in range(150)]
    texts += [texts[3], texts[3], texts[5] + " more", f"{say(20)} {items[1][1].upper()}, {say(9)}", f"a lone PHRASE. {say(5)}",
              f"{say(4)} password = hunter2hunter {say(3)} AKIA{'Q7' * 9} {'0123456789abcdef' * 2} token:\"abc\"", "", None, say(9_000), "é ÉCOLE 日本語 😀 \x1c x"]
    bad = ["idiot", "moron", "loser"]
    texts += [f"you {rng.choice(bad)} {say(6)} {rng.choice(bad)}" for _ in range(40)]
    docs = [(i * 3, t, "en", [None, "b", "a", "c"][i % 4], None if t is None else len(t)) for i, t in enumerate(texts)]
    labels = [(d[0], 1, int(i >= len(texts) - 40)) for i, d in enumerate(docs)]
    pages = [(1, "https://a.org/x", "<article><h1>T</h1><p>Some &amp; text</article><footer>(c)</footer>"), (2, None, None)]
    near = np.random.default_rng(2).normal(size=(40, 8))
    vectors = [(i, v.astype("float32").tolist(), 0) for i, v in enumerate(np.concatenate((near, near[:10] * 2 + 0.1)))] + [(90, None, 0), (91, [0.0] * 8, 1)]
    return {"documents": docs, "benchmark": items, "labels": labels, "pages": pages, "embeddings": vectors}


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    rows, folder = tables(), str(tmp_path_factory.mktemp("corpus"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, rows


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return {r[0]: r for r in df.collect()}


def test_source_mix(spark, made):
    folder, rows = made
    got = rows_of(queries.source_mix(spark, folder))
    sizes = {d[0]: len(WORD.findall(d[1] or "")) for d in rows["documents"]}
    own = Counter()
    for d in rows["documents"]:
        own[d[3]] += sizes[d[0]]
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    targets, open_ = {}, set(weights)
    while True:  # what is above two epochs stops there, and the others share the rest by weight
        left = 1.5 * sum(own.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        if not (over := {s for s in open_ if share[s] > 2 * own[s]}):
            break
        targets |= {s: 2.0 * own[s] for s in over}
        open_ -= over
    targets |= share
    taken, longest = Counter(), Counter()
    for d in rows["documents"]:
        r = got[d[0]]
        longest[d[3]] = max(longest[d[3]], sizes[d[0]])
        assert (r["size"], r.source_size, r.target) == (sizes[d[0]], own[d[3]], pytest.approx(targets[d[3]]))
        assert r.taken <= 2 * r["size"]
        taken[d[3]] += r.taken
    # Documents are taken whole, so one very long one decides how near its source can come.
    assert all(abs(taken[s] - targets[s]) <= max(30, longest[s] / 2) for s in weights)


def test_document_shards(spark, made):
    folder, rows = made
    got = rows_of(queries.document_shards(spark, folder))
    slots = defaultdict(list)
    for doc, text, *_ in rows["documents"]:
        data, r = (text or "").encode(), got[doc]
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert any(r.grown_shard == 40 for r in got.values())


def test_tokens(spark, made):
    folder, rows = made
    files, counts = rows_of(queries.token_file_index(spark, folder)), rows_of(queries.token_counts(spark, folder))
    whole, sizes, start = load(tokenizer_path("word_bpe_49k.json")), load(tokenizer_path("byte_bpe_50k.json")), 0
    for doc, text, *_ in sorted(rows["documents"]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        r = files[doc]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        n = len(sizes.encode(text or "", add_special_tokens=False).ids)
        assert tuple(counts[doc]) == (doc, len((text or "").encode()), n, n > 512)


def test_secret_spans(spark, made):
    folder, rows = made
    got = rows_of(queries.secret_spans(spark, folder))
    rules = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for doc, text, *_ in rows["documents"]:
        found = sorted((m.start(), i, m.end()) for i, (_, p, g, least) in enumerate(rules) for m in re.finditer(p, text or "") if len(m[g]) >= least)
        spans = ",".join(f"{rules[i][0]}:{a}:{b}" for a, i, b in found)
        kinds = Counter(i for _, i, _ in found)
        assert tuple(got[doc]) == (doc, kinds[0], kinds[1], kinds[2], sha256(spans.encode()).hexdigest(), spans)
    assert sum(r.n_assign + r.n_access + r.n_hex for r in got.values()) == 3


def test_benchmark_overlap(spark, made):
    folder, rows = made
    words = lambda text: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))]
    windows = defaultdict(set)
    for item, text in rows["benchmark"]:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    got = rows_of(queries.benchmark_overlap(spark, folder))
    for doc, text, *_ in rows["documents"]:
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if named := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= named
        names = ",".join(sorted(items))
        assert tuple(got[doc]) == (doc, len(own), len(hit), len(items), sha256(names.encode()).hexdigest(), bool(hit))
    assert sum(r.contaminated for r in got.values()) == 2


def test_near_duplicate_groups(spark, made):
    folder, rows = made
    sets = {}
    for doc, text, *_ in rows["documents"]:
        own = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    component = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    assert {d: tuple(r)[1:] for d, r in rows_of(queries.near_duplicate_groups(spark, folder)).items()} == {d: (len(s), component[d]) for d, s in sets.items()}
    assert sum(d != c for d, c in component.items()) >= 3


def test_toxicity_scores(spark, made):
    folder, rows = made
    got, labels = rows_of(queries.toxicity_scores(spark, folder)), {d: toxic for d, _, toxic in rows["labels"]}
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for d, r in got.items())
    held = [(labels[d], r.predicted) for d, r in got.items() if r.held_out]
    assert sum(a == b for a, b in held) > 0.9 * len(held)


def test_vectors_and_pages(spark, made):
    folder, rows = made
    got = rows_of(queries.vector_near_duplicates(spark, folder))
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows["embeddings"] if v and any(v)}
    links = {i: [j for j in unit if j != i and unit[i] @ unit[j] >= 0.9] for i in unit}
    assert {i: r.n_links for i, r in got.items()} == {i: len(links.get(i, ())) for i, *_ in rows["embeddings"]}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert {tuple(r) for r in queries.page_main_text(spark, folder).collect()} == {(1, "https://a.org/x", "T\n\nSome & text", 14), (2, None, "", 0)}


def test_repeated_lines(spark, made):
    folder, rows = made
    got = rows_of(queries.repeated_lines(spark, folder))
    first = {}
    for doc, text, *_ in sorted(rows["documents"]):
        first.setdefault((text or "").strip(" ").lower(), doc)
    for doc, text, *_ in rows["documents"]:  # these texts have one line each
        stays = len(text or "") < 10 or first[text.strip(" ").lower()] == doc
        assert tuple(got[doc]) == (doc, 1, int(not stays), sha256((text or "" if stays else "").encode()).hexdigest())


@pytest.mark.parametrize("query", [
    queries.source_mix, queries.document_shards, queries.token_file_index, queries.secret_spans, queries.token_counts, queries.toxicity_scores,
    queries.benchmark_overlap, queries.near_duplicate_groups, queries.page_main_text, queries.vector_near_duplicates, queries.repeated_lines])
def test_empty_tables(spark, nothing, query):
    assert query(spark, nothing).collect() == []


def test_pipeline_stages(spark, made):
    folder, rows = made
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {d: toxic for d, _, toxic in rows["labels"]}
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    found = {r.doc_id for r in kept.collect()}
    assert sum(labels[d] for d in found) <= 2 and sum(not labels[d] for d in found) >= 0.98 * sum(not t for t in labels.values())
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    groups = {r.component_id for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert {r.doc_id for r in single.collect()} == groups
    clean = {r.doc_id: r for r in corpus_pipeline.cut_benchmark_passages(spark, docs, folder).collect()}
    hit = {r.doc_id for r in queries.benchmark_overlap(spark, folder).where("contaminated").collect()}
    passage = rows["benchmark"][1][1]
    for row in rows["documents"]:
        if row[0] in hit:
            assert passage not in clean[row[0]].text.lower() and clean[row[0]].n_chars == len(clean[row[0]].text) < len(row[1])
        else:
            assert tuple(clean[row[0]]) == row
    mixed = Counter(r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, folder).collect())
    taken = {r.doc_id: (r.taken, r["size"]) for r in queries.source_mix(spark, folder).collect()}
    assert all(mixed[d] == words // size for d, (words, size) in taken.items() if size)


def test_pipeline_run(spark, made, nothing):
    folder, _ = made
    stored = corpus_pipeline.run(spark, folder)
    assert stored.agg(F.min("start"), F.sum("n_tokens") - F.max(F.col("start") + F.col("n_tokens"))).first() == (0, 0)
    assert corpus_pipeline.run(spark, nothing).count() == 0
