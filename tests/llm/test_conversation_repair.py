import random
import re
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from pricecast.llm.conversation_repair import cheapest_edits, pair_rules, repair_conversations


def best_by_search(sequence):
    """The cheapest edits, ties by text, from all ways to edit turn after turn; states are the roles so far."""
    @cache
    def search(at, last, inserted):
        found = [(0, "")] if at == len(sequence) and last in ("", "a") else []
        def then(cost, letter, role, step):
            if re.fullmatch("(s?(ua)*u?)?", {"": "", "s": "s", "u": "u", "a": "ua"}[last] + role) and (role != "s" or last == ""):
                found.extend((cost + c, letter + edits) for c, edits in [search(at + step, role, 0 if step else inserted + 1)] if c < 1e9)
        if inserted < 2:
            then(5, "I", "u", 0)
            then(5, "I", "a", 0)
        if at < len(sequence):
            c, edits = search(at + 1, last, 0)
            found.append((c + 2, "D" + edits))
            symbol = sequence[at]
            if symbol != "x":
                extra = 5 if symbol.isupper() else 0
                if symbol.lower() != "o":
                    then(extra, "K", symbol.lower(), 1)
                then(extra + 1, "R", "u", 1)
                then(extra + 1, "R", "a", 1)
        return min(found, default=(1e9, ""))
    return search(0, "", 0)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("suaoSUAOx", max_size=12), max_size=8))
def test_cheapest_edits(sequences):
    assert cheapest_edits(sequences) == {s: best_by_search(s) for s in sequences}


def test_rules_spell_their_sequences():
    sequences = ["suauauaua", "uauauauaua", "sxuauax", "u" * 50, ""]
    rules, short = pair_rules(sequences)
    spell = lambda c: c if isinstance(c, str) else "".join(map(spell, rules[c]))
    assert {s: "".join(map(spell, parts)) for s, parts in short.items()} == {s: s for s in sequences}
    assert rules and len(short["u" * 50]) < 10


def test_conversations(spark):
    """Made-up chat turns with every fault."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 3, "user", "Well."), (2, 4, "assistant", "It stops in the"),
        (3, None, None, None), (3, 5, "tool", " \n"), (3, 9, "user", "Bye."),
        (None, 1, "assistant", "Yes!"), (None, 0, "user", "No? "),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, turns string").repartition(3)
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert {k: tuple(r)[1:8] for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 5, "KDRD"), 3: (3, 2, 0, 0, 2, 6, "DDD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hello."), ("assistant", "Well.")]
    assert got[3].repaired == []
    assert repair_conversations(df.limit(0)).collect() == []


def test_a_long_conversation(spark):
    """Made-up turns; one conversation has far more than the others."""
    rng = random.Random(1)
    rows = [(i % 7 if i % 3 else 0, i, rng.choice(["user", "assistant", "system"]), f"{i} words{rng.choice(['.', ''])}") for i in range(30_000)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")).collect()}
    for conv, result in got.items():
        roles = "".join(t.role[0] for t in result.repaired)
        assert re.fullmatch("(s?(ua)+)?", roles)
        assert sum(e != "I" for e in result.audit) == sum(r[0] == conv for r in rows)
