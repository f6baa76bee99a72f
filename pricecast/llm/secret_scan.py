"""Find credentials in text with an inverted index of trigrams.

Each rule's regular expression implies trigrams that any match must hold.
The index lists, for every such trigram, the documents that contain it.
Intersecting the lists leaves a few candidates per rule, and only those run
its expression.  A rule that implies no trigram runs on every document.
"""

from __future__ import annotations

import functools
import operator
from itertools import product
from re import _constants as node
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.storage import written


class Rule(NamedTuple):
    """A kind of secret; group ``value`` of a match must have ``least`` characters or more."""

    kind: str
    pattern: str
    value: int
    least: int


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The same spans as runs of any length of which those under 24 are dropped, but far fewer matches.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Beyond so many spellings, a part of an expression counts as any text.
_SPELLINGS = 64
#: Matches of a text whose spans are put into one list, before the lists are joined.
_BLOCK = 128


def _spellings(op, arg) -> set[str] | None:
    """All texts that one part of an expression can match, or None if they are too many."""
    if op is node.LITERAL:
        return {chr(arg)}
    if op is node.IN and all(o is node.LITERAL for o, _ in arg):
        return {chr(a) for _, a in arg}
    if op is node.SUBPATTERN:
        return _joined(arg[-1])
    if op is node.BRANCH:
        parts = [_joined(p) for p in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is node.MAX_REPEAT and arg[1] == 1:
        once = _joined(arg[2])
        return None if once is None else once | ({""} if arg[0] == 0 else set())
    return None


def _joined(parts) -> set[str] | None:
    out = {""}
    for op, arg in parts:
        more = _spellings(op, arg)
        if more is None or len(out) * len(more) > _SPELLINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams that every match of ``pattern`` holds, in lower case.

    For each entry of the list, one of its sets must be there in full.  An
    empty list says nothing about a match.
    """
    runs, run = [], {""}
    for op, arg in [*regex.parse(pattern), (None, None)]:
        more = _spellings(op, arg)
        if more is None or len(run) * len(more) > _SPELLINGS:
            runs.append(run)
            run = more or {""}
        else:
            run = {a + b for a, b in product(run, more)}
    query = []
    for run in runs:
        sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in map(str.lower, run)}
        if frozenset() not in sets:
            query.append([set(s) for s in sets if not any(o < s for o in sets)])
    return query


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the lower-cased texts, stored by trigram."""
    folded = docs.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    postings = folded.select("doc_id", F.explode(held).alias("trigram"))
    return written(postings.sortWithinPartitions("trigram", "doc_id"), "trigram-index")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that hold the trigrams of some rules: doc_id and the ``kinds`` of those rules."""
    every = functools.partial(functools.reduce, operator.and_)
    some = functools.partial(functools.reduce, operator.or_)
    has = lambda t: F.max(F.col("trigram") == t)
    kinds = [F.when(every(some(every(has(t) for t in sorted(s)) for s in sets) for sets in trigram_query(r.pattern)), F.lit(r.kind))
             for r in rules]
    found = index.groupBy("doc_id").agg(F.array_compact(F.array(*kinds)).alias("kinds"))
    return found.where(F.size("kinds") > 0)


def _spans(text: Column, order: int, rule: Rule) -> Column:
    """Matches of one rule: structs of start and end in code points, the rule's order and its kind."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(at: Column, m: Column) -> Column:
        start = at["end"] + F.char_length(m["before"])
        end = start + F.coalesce(F.char_length(m["all"]), F.lit(0))
        more = F.when(F.char_length(m["value"]) >= rule.least, F.array(span(start, end))).otherwise(empty)
        return F.struct(end.alias("end"), F.concat(at["spans"], more).alias("spans"))

    # Each step copies its list, so long lists are put together from short ones.  ``once`` computes a value before its use.
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))

    def add_block(found: Column):
        def add_to(at: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(found, first, F.lit(_BLOCK)), F.struct(at["end"].alias("end"), empty.alias("spans")), add)
            return once(block, lambda b: F.struct(b["end"].alias("end"), F.concat(at["blocks"], F.array(b["spans"])).alias("blocks")))

        return add_to

    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<array<struct<start:int,order:int,end:int,kind:string>>>").alias("blocks"))
    spans = F.flatten(once(found, lambda f: F.aggregate(F.sequence(F.lit(1), F.size(f), F.lit(_BLOCK)), none, add_block(f)))["blocks"])
    return F.when(F.regexp_like(text, pattern), spans).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to ``docs``: all matches of ``rules`` by start, then by the rules' order.

    Each is a struct of start, order, end and kind, in code points with the
    end exclusive.  A null or empty text has none; repeated ids and null ids
    are looked at row by row.  A column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    trigrams = sorted({t for r in indexed for sets in trigram_query(r.pattern) for s in sets for t in s})
    text, everywhere = F.coalesce("text", F.lit("")), F.lit(True)
    if indexed:
        found = written(candidates(trigram_index(docs, trigrams), indexed), "secret-candidates")
        found = found.select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    parts = [F.when(F.array_contains("_kinds", r.kind) if r in indexed else everywhere, _spans(text, i, r)).otherwise(none)
             for i, r in enumerate(rules)]
    return docs.withColumn("secrets", F.array_sort(F.concat(*parts))).drop("_candidate", "_kinds")
