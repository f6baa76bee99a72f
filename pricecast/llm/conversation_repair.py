"""The cheapest repair of chat conversations whose turns are missing, repeated, blank, cut short or out of order.

A repaired conversation may open with a system turn; then user and assistant
take turns, and the assistant has the last word.  Each kind of turn is a
matrix: the cheapest edits that lead from one state of that pattern to
another.  The product of a sequence's matrices is its cheapest repair.  As
conversations resemble each other, frequent pairs of symbols become rules of
a grammar (Re-Pair), and each rule's matrix is computed once for all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"

#: Costs of the edits, and of a cut-off turn that stays.
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: From each state (nothing yet, after system, after user, after assistant), where the next turn's initial leads.
STEPS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)
ROLES = {2: "user", 3: "assistant"}

# A rope is "", one letter, or (left, right, number of letters); parts are shared, never copied.
Rope = str | tuple
# The cheapest way between two states: its cost and its edits.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def joined(a: Rope, b: Rope) -> Rope:
    if not a or not b:
        return a or b
    return a, b, _size(a) + _size(b)


def _size(rope: Rope) -> int:
    return rope[2] if isinstance(rope, tuple) else len(rope)


def letters(rope: Rope) -> str:
    out, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, tuple):
            rest += part[1], part[0]
        else:
            out.append(part)
    return "".join(out)


def sorts_before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes before ``b`` as text; parts that both share are passed over."""
    x, y = [a], [b]
    while x and y:
        p, q = x.pop(), y.pop()
        if p is q:
            continue
        if _size(p) >= _size(q) and isinstance(p, tuple):
            x += p[1], p[0]
            y.append(q)
        elif isinstance(q, tuple):
            y += q[1], q[0]
            x.append(p)
        elif p != q:
            return p < q
    return bool(y)


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest ways through both matrices; of equally cheap ones that whose edits sort first.

    Equally cheap edits of the same turns never begin one another, as the longer would
    hold more insertions.  So the best parts make the best whole.
    """
    best: Matrix = {}
    for (start, via), (cost, edits) in first.items():
        for (also, end), (more, rest) in second.items():
            if also == via:
                old = best.get((start, end))
                if old is None or cost + more <= old[0]:
                    whole = joined(edits, rest)
                    if old is None or cost + more < old[0] or sorts_before(whole, old[1]):
                        best[start, end] = cost + more, whole
    return best


#: Any number of insertions; more than two lead back to where they started.
INSERTIONS: Matrix = {(s, s): (0, "") for s in STEPS} | {(s, STEPS[s]["u"]): (INSERT, "I") for s in (0, 1, 3)} | {
    (2, 3): (INSERT, "I"), (0, 3): (2 * INSERT, joined("I", "I")), (1, 3): (2 * INSERT, joined("I", "I"))}


def turn_matrix(symbol: str) -> Matrix:
    """Edits for one turn: "x" must go; others are their role's initial, a capital if the text is cut off."""
    edits: Matrix = {(s, s): (DELETE, "D") for s in STEPS}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        for start, steps in STEPS.items():
            for initial, end in steps.items():
                if initial == symbol.lower():
                    edits[start, end] = extra, "K"
                elif initial != "s":
                    edits[start, end] = extra + RELABEL, "R"
    return product(INSERTIONS, edits)


def pair_rules(sequences: Iterable[str]) -> tuple[list[tuple], dict[str, list]]:
    """Re-Pair over all sequences: rules that stand for frequent pairs, and each sequence in terms of them.

    A rule is named by its place in the list.  Every pass replaces the most
    frequent pairs that have no symbol in common.
    """
    short: dict[str, list] = {s: list(s) for s in sequences}
    rules: list[tuple] = []
    while True:
        pairs = Counter()
        for s in short.values():
            pairs.update(zip(s, s[1:]))
        chosen, taken = {}, set()
        for pair, times in pairs.most_common():
            if times < 2:
                break
            if not taken.intersection(pair):
                taken.update(pair)
                chosen[pair] = len(rules)
                rules.append(pair)
        if not chosen:
            return rules, short
        for name, s in short.items():
            out, at = [], 0
            while at < len(s):
                rule = chosen.get((s[at], s[at + 1])) if at + 1 < len(s) else None
                out.append(s[at] if rule is None else rule)
                at += 1 if rule is None else 2
            short[name] = out


def cheapest_edits(sequences: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Per sequence of turn symbols, the cost of its repair and the initials of its edits in order."""
    rules, short = pair_rules(sequences)
    matrices: dict = {symbol: turn_matrix(symbol) for symbol in {c for s in short for c in s}}
    for name, (a, b) in enumerate(rules):
        matrices[name] = product(matrices[a], matrices[b])
    found = {}
    for sequence, symbols in short.items():
        ways: Matrix = {(0, 0): (0, "")}
        for symbol in symbols:
            ways = product(ways, matrices[symbol])
        ways = product(ways, INSERTIONS)
        ends = [ways[0, end] for end in COMPLETE if (0, end) in ways]
        found[sequence] = min((cost, letters(edits)) for cost, edits in ends)
    return found


class Faults(NamedTuple):
    """What is wrong with a conversation; each turn counts for its first fault."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int


def examine(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple[str, Faults]:
    """A symbol for each turn, as ``turn_matrix`` takes them, and the faults."""
    symbols, seen, known = [], set(), {t for t in turns if t is not None}
    counts = Counter()
    for role, text in zip(roles, texts, strict=True):
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        counts[fault] += 1
        seen.add((role, text))
        symbol = role[:1] if role[:1] in set("sua") else "o"
        symbols.append("x" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
    pairs = zip(roles, roles[1:])
    return "".join(symbols), Faults(max(known) - min(known) + 1 - len(known) if known else 0, counts["blank"], counts["duplicate"],
                                    counts["truncated"], sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairs))


def edited(edits: str, roles: list[str], texts: list[str]) -> list[dict]:
    """The turns that ``edits`` leave."""
    out, state, at = [], 0, 0
    for edit in edits:
        if edit != "D":
            state = STEPS[state][roles[at][0]] if edit == "K" else STEPS[state].get("a") or STEPS[state]["u"]
            out.append({"role": roles[at] if edit == "K" else ROLES[state], "text": "" if edit == "I" else texts[at]})
        at += edit != "I"
    return out


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, and the turns after the cheapest repair.

    ``audit`` has the initials of the edits in order: Keep, Relabel (to user
    or assistant), Delete, Insert (an empty turn).  Blank turns and repeats of earlier ones must go.
    Turns go by number, those without one first; equal numbers by role and
    text.  A null role or text counts as empty.  Rows without a ``conv_id``
    form one conversation.  Other columns are left out.

    A repaired conversation is one value, so each must fit into a task's memory.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            talks = []
            for talk in batch.column(1):
                rows = talk.values
                talks.append([rows.field(f).to_pylist() for f in range(3)])
            examined = [examine(*talk) for talk in talks]
            best = cheapest_edits({symbols for symbols, _ in examined})
            rows = [{**faults._asdict(), "cost": best[symbols][0], "audit": best[symbols][1], "repaired": edited(best[symbols][1], roles, texts)}
                    for (symbols, faults), (_, roles, texts) in zip(examined, talks, strict=True)]
            text = pa.string()
            out = pa.array(rows, pa.struct([*((f, pa.int64()) for f in (*Faults._fields, "cost")), ("audit", text),
                                            ("repaired", pa.list_(pa.struct([("role", text), ("text", text)])))]))
            yield pa.record_batch([batch.column(0), *out.flatten()], names=["conv_id", *(f.name for f in out.type)])

    return grouped.mapInArrow(repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {RESULT}")
