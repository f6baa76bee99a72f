import random
from collections import defaultdict

from pyspark.sql import functions as F

from pricecast.llm.line_dedup import pack_lines, unpack_lines, without_repeated_lines

SCHEMA = "doc_id long, text string, line int, row string"


def expected(rows, least=10):
    """Every row's text after dropping, by comparing keys directly."""
    strip = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    order = lambda doc: (doc is None, doc or 0)
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[strip(line)].add(order(doc))
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(strip(line)) < least or min(holders[strip(line)]) == order(doc)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def check(spark, rows, parts=4):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = without_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "line", "row", "lines"]
    found = got.select("doc_id", F.coalesce("text", F.lit("")), "lines.n_lines", "lines.n_dropped").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_matches_direct_comparison(spark):
    rng = random.Random(5)
    pool = [f"a line that is number {i}" for i in range(30)] + ["short", "", "  ", "ÄÄÄÄÄÄÄÄÄ", "ÄÄÄÄÄÄÄÄÄÄ", "日本語の長い行です、十文字以上"]
    case = lambda line: rng.choice([line, line.upper() if line.isascii() else line, f" {line}\t", line + "\r"])
    rows = [(i, "\n".join(case(rng.choice(pool)) for _ in range(rng.randrange(1, 12))), i, "x") for i in range(200)]
    rows += [(None, "a line that is number 3\nonly here, without id", 0, None), (None, "A LINE THAT IS NUMBER 3\n\n", 0, None), (7, None, 0, None),
             (7, "a line that is number 1\nanother text of document seven", 0, None), rows[5], rows[5], (900, "", 1, "")]
    check(spark, rows)


def test_a_line_that_fills_many_partitions(spark):
    """One line makes up nearly everything, so that whole partitions hold nothing else."""
    rows = [(1000 - i, "the very same line everywhere\n" * (1 + i % 5) + f"own line of document {i}", i, "") for i in range(600)]
    check(spark, rows, 8)


def test_very_long_text_and_empty_table(spark):
    check(spark, [(1, "\n".join(f"numbered line {i}" for i in range(60_000)), 0, ""), (2, "numbered line 59999\nnumbered line 0\nrest", 0, "")])
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bitmaps_are_small_and_exact():
    packed = pack_lines(list(range(5, 99_998)))
    assert len(packed) < 200
    assert unpack_lines(packed, 100_002).nonzero()[0].tolist() == [0, 1, 2, 3, 4, 99_998, 99_999, 100_000, 100_001]
    assert unpack_lines(None, 3).all()
