import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricecast.llm.periodic_runs import collapse_runs, lyndon_lengths, runs


def runs_by_definition(words, repeats=4, least=6):
    """Extend every pair of equal words as far as the period holds; keep smallest periods."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)  # periods come in ascending order
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed_by_definition(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_lyndon_lengths(codes):
    want = [next(n for n in range(len(codes) - i, 0, -1) if all(codes[i:i + n] < codes[i + k:i + n] for k in range(1, n))) for i in range(len(codes))]
    assert lyndon_lengths(codes) == want


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 8)), max_size=6))
def test_runs(parts):
    codes = [c for phrase, times in parts for c in phrase * times]
    assert [tuple(r) for r in runs(codes)] == runs_by_definition(codes)


def test_collapsed_texts(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "The", "lot", "née", "x\x1cy", "日本"]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(6)):
            phrase = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 7))]
            words += (phrase * rng.randrange(1, 9))[:rng.randrange(1, 40)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += ["", None, "  \n ", "word " * 50_000, "ends ends ends ends ends ends"]
    rows = [(i, t, i, "kept") for i, t in enumerate(texts)] + [(None, "again " * 9, None, None)] * 2
    df = spark.createDataFrame(rows, "start long, text string, doc_id int, runs string").repartition(3)
    got = collapse_runs(df)
    assert got.columns == ["start", "text", "doc_id", "runs"]
    want = []
    for key, text, doc, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        found = [(0, len(words), 1)] if len(words) > 9_999 else runs_by_definition(words)
        want.append((key, collapsed_by_definition(words, found), doc, found))
    assert sorted(((r.start, r.text, r.doc_id, [tuple(x) for x in r.runs]) for r in got.collect()), key=str) == sorted(want, key=str)


def test_empty_table_and_bounds(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(empty).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(empty, repeats=2)
