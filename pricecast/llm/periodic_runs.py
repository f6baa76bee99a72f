"""Stretches of a text that repeat one phrase over and over, found in near-linear time.

Every maximal repetition contains a Lyndon word of its period's length, the
longest that starts at its place, under the order of words or its reverse.
Grouping suffixes by their Lyndon prefixes, the first phase of Baier's suffix
sorter, gives these lengths directly.  Each is extended to both sides as far
as the period holds.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricecast.llm.words import small_batches


class Run(NamedTuple):
    """A stretch of words in which each equals the one ``period`` before it."""

    start: int
    length: int
    period: int


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Groups hold the places whose Lyndon prefix, as far as known, is the same.
    From the greatest down, each group is final and is appended to the places
    before its members, which thereby move to new groups just above their old.
    """
    ranks = {c: r for r, c in enumerate(sorted(set(codes)))}
    members: list[list[int]] = [[] for _ in ranks]
    group = [ranks[c] for c in codes]
    for place, g in enumerate(group):
        members[g].append(place)
    below, above = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    # Neighbours among the places that are not final yet; the last entry serves as the end on both sides.
    left, right = list(range(-1, len(codes))), [*range(1, len(codes) + 1), 0]
    lengths = [0] * len(codes)
    g = len(ranks) - 1
    while g >= 0:
        appended: dict[int, int] = {}
        for place in members[g]:
            if group[place] == g:
                before, after = left[place], right[place]
                lengths[place] = after - place
                right[before], left[after] = after, before
                group[place] = -1
                appended[before] = appended.get(before, 0) + 1
        appended.pop(-1, None)
        moved = defaultdict(list)
        for place, times in appended.items():
            if group[place] >= 0:
                moved[times, group[place]].append(place)
        for (_, old), places in sorted(moved.items(), reverse=True):  # more copies of a greater word sort higher
            new = len(members)
            members.append(places)
            for place in places:
                group[place] = new
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            below[upper] = new
        g = below[g]
    return lengths


def _shared(data: bytes, a: int, b: int, step: int, most: int) -> int:
    """How many 4-byte codes from ``a`` and ``b`` on (before them if ``step`` is -1) are equal, up to ``most``."""
    def equal(first: int, last: int) -> bool:
        x, y = (a + first, a + last) if step > 0 else (a - last, a - first)
        return data[4 * x:4 * y] == data[4 * (x + b - a):4 * (y + b - a)]

    done, size = 0, 1
    while done < most and equal(done, min(most, done + size)):
        done, size = min(most, done + size), 2 * size
    while size > 1:
        size //= 2
        if done + size <= most and equal(done, done + size):
            done += size
    return done


def runs(codes: list[int], repeats: int = 4, least: int = 6) -> list[Run]:
    """Maximal runs of at least ``repeats`` (3 or more) periods and ``least`` words, by start and period."""
    n, data, found = len(codes), array("i", codes).tobytes(), set()
    for order in (codes, [-c for c in codes]):
        lengths, done = lyndon_lengths(order), {}
        for at, period in enumerate(lengths):
            # With three periods or more, a run holds its Lyndon word twice in a row.
            if at + 2 * period > n or lengths[at + period] != period or at + period <= done.get(period, 0):
                continue
            end = at + period + _shared(data, at, at + period, 1, n - at - period)
            if end < at + 2 * period:
                continue
            start = at - _shared(data, at, at + period, -1, at)
            done[period] = end
            if end - start >= max(least, repeats * period):
                found.add(Run(start, end - start, period))
    return sorted(found, key=lambda r: (r.start, r.period))


def likely_stretches(codes: np.ndarray, firsts: np.ndarray, repeats: int, least: int) -> list[tuple[int, int]]:
    """Parts of a batch's words outside of which no run can lie, as ranges; all of natural text drops out early.

    In a run of at least four periods and six words, all groups of three words
    recur within one period.  So places whose group recurs only farther away
    than the stretch around them allows are cut out, until none is left.
    """
    if len(codes) < least:
        return []
    codes = codes.astype(np.uint64)
    keys = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + codes[2:]
    order = np.argsort(keys, kind="stable")
    far = len(codes)
    gaps = np.where(np.diff(keys[order]) == 0, np.diff(order), far)
    nearest = np.full(len(keys), far)
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    for before_end in (1, 2):  # groups of three that reach into the next text
        across = firsts[1:-1] - before_end
        nearest[across[(across >= 0) & (across < len(keys))]] = far
    places = np.flatnonzero(nearest < far)
    while len(places):
        opens = np.concatenate(([True], np.diff(places) > 1))
        sizes = np.diff(np.append(np.flatnonzero(opens), len(places))) + 2
        own = sizes[np.cumsum(opens) - 1]
        stays = (own >= least) & (nearest[places] * repeats <= own)
        if stays.all():
            return list(zip(places[opens].tolist(), (places[opens] + sizes).tolist(), strict=True))
        places = places[stays]
    return []


def without_repeats(n_words: int, found: list[Run]) -> np.ndarray:
    """Which words stay when each run is cut to its first period."""
    change = np.zeros(n_words + 1, np.int64)
    for run in found:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return np.cumsum(change[:-1]) == 0


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6, into: str = "runs") -> DataFrame:
    """``docs`` with the periodic runs of every text cut to one period, and the runs listed.

    Words are what white space (of ASCII) parts; they are joined by one space.
    Adds the column ``into``: an array of ``start``, ``length`` and ``period``
    in words, by start, then period; a column of that name is replaced.  Runs have at least
    ``repeats`` periods (four or more) and ``least`` words (six or more).  A
    null text has no words and becomes empty.
    """
    if repeats < 4 or least < 6:
        raise ValueError("runs of fewer than four periods or six words are not supported")
    names = [c for c in docs.columns if c != into]
    text = names.index("text")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = [(t or b"").split() for t in batch.column(text).cast(pa.binary()).to_pylist()]
            known: dict[bytes, int] = {}
            codes = np.fromiter((known.setdefault(w, len(known)) for row in words for w in row), np.int64)
            firsts = np.cumsum([0, *map(len, words)])
            found = defaultdict(list)
            for start, end in likely_stretches(codes, firsts, repeats, least):
                row = int(np.searchsorted(firsts, start, "right")) - 1
                offset = start - int(firsts[row])
                found[row] += [Run(r.start + offset, r.length, r.period) for r in runs(codes[start:end].tolist(), repeats, least)]
            for row, repeated in found.items():
                stays = without_repeats(len(words[row]), repeated).tolist()
                words[row] = [w for w, kept in zip(words[row], stays, strict=True) if kept]
            texts = pa.array([b" ".join(row) for row in words], pa.binary()).cast(pa.string())
            listed = pa.array([[r._asdict() for r in found[row]] if row in found else [] for row in range(len(words))],
                              pa.list_(pa.struct([(f, pa.int64()) for f in Run._fields])))
            yield pa.record_batch([*batch.columns[:text], texts, *batch.columns[text + 1:], listed], names=[*names, into])

    kept = docs.select(names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(collapsed, f"{schema}, `{into}` array<struct<start: long, length: long, period: long>>")
