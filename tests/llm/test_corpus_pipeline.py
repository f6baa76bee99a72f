from corpus_pipeline import drop_near_duplicates


def test_different_texts_that_share_an_id_stay(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    rows = [(1, text("a"), "x"), (2, text("b"), "x"), (2, text("c"), "x"), (2, text("c"), "w"), (3, text("a") + " end", "x"),
            (4, text("d"), "x"), (4, text("a"), "x"), (None, text("a"), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[5], rows[7]], key=str)
