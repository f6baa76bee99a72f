from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricecast.llm.mixing import mix_sources, repeat_documents, source_targets


def test_excess_of_full_sources_goes_to_the_others(spark):
    sources = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 100, 1.0), (None, 5, 0.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in source_targets(sources, 120.0).collect()}
    assert targets == {"a": 20.0, "b": 50.0, "c": 50.0, None: 0.0}


def test_more_than_all_sources_can_give(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 30, 2.0)], "source string, source_size long, weight double")
    assert {r.source: r.target for r in source_targets(sources, 1000.0).collect()} == {"a": 20.0, "b": 60.0}


@pytest.fixture(scope="module")
def rows():
    return ([(i, "big", i % 13 + 1) for i in range(700)] + [(1000 + i, "small", i % 7) for i in range(60)]
            + [(2000 + i, None, 5) for i in range(100)] + [(None, "big", None), (5, "big", 6), (5, "big", 6), (3000, "empty", 0)])


def test_sources_meet_their_targets(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("big", 1.0), ("small", 5.0), (None, 2.0), ("empty", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights).collect()
    assert len(mixed) == len(rows)
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mix_sources(docs, weights).collect()), key=str)
    total = sum(r[2] or 0 for r in rows)
    taken, target = {}, {}
    for r in mixed:
        assert 0 <= r.repeats <= 2
        taken[r.source] = taken.get(r.source, 0) + r.size * r.repeats
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 2 for s in target), (taken, target)


def test_documents_are_repeated_as_planned(spark):
    rows = [(i, f"s{i % 3}" if i % 4 else None, "w " * (i % 11), i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, need int")
    size = F.char_length("text") / 2
    weights = spark.createDataFrame([("s0", 1.0), ("s1", 4.0), ("s2", 0.0), (None, 1.0)], "source string, weight double")
    planned = mix_sources(docs.select("doc_id", "source", size.alias("size")), weights)
    mixed = repeat_documents(docs, size, weights)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter({rows[r.doc_id]: r.repeats for r in planned.collect() if r.repeats})


@pytest.mark.parametrize("seed", [0, 1, 3])
def test_one_long_document_among_short_ones(spark, seed):
    rows = [(i, "a", "w" * (5 + i % 3)) for i in range(400)] + [(1000, "a", "w" * 1200), (2000, "b", "w" * 3600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    size = F.char_length("text")
    planned = mix_sources(docs.select("doc_id", "source", size.alias("size")), weights, 0.5, seed=seed).where("source = 'a'").collect()
    assert abs(sum(r.size * r.repeats for r in planned) - planned[0].target) <= 5
    mixed = repeat_documents(docs, size, weights, 0.5, seed=seed).where("source = 'a'").collect()
    assert Counter(r.doc_id for r in mixed) == Counter({r.doc_id: r.repeats for r in planned if r.repeats})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    weights = spark.createDataFrame([], "source string, weight double")
    assert mix_sources(docs, weights).collect() == []
    assert repeat_documents(docs, F.col("size"), weights).collect() == []
