import hashlib
import random
import re
from itertools import product

import pytest

from boardwalk.llm.conversations import align, judge, repair

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def every_repair(facts):
    """The best repair by a search through all edits, cheapest first."""
    best = None
    layer = {("", "", 0, 0)}  # audit, roles, next turn, cost
    most = 4 * len(facts)
    while layer:
        after = set()
        for audit, roles, at, cost in layer:
            if at == len(facts) and re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, audit), (cost, audit))
            moves = [("I", r, at, 3) for r in "ua"]
            if at < len(facts):
                f = facts[at]
                late = 3 * (f.isupper() or f == "!")
                moves.append(("D", "", at + 1, 4))
                if f != "-":
                    moves.append(("K", f.lower(), at + 1, late))
                    moves += [("R", r, at + 1, 3 + late) for r in "ua"]
            for edit, role, then, price in moves:
                grown = roles + role
                if cost + price <= most and re.fullmatch("s?(ua)*u?", grown):
                    after.add((audit + edit, grown, then, cost + price))
        layer = after
    return best


@pytest.mark.parametrize("length", range(4))
def test_short_conversations_against_a_full_search(length):
    for facts in product("suaSUA?!-", repeat=length):
        assert align("".join(facts)) == every_repair("".join(facts)), facts


def test_longer_conversations_against_a_full_search():
    rng = random.Random(3)
    for _ in range(60):
        facts = "".join(rng.choice("suauauaUA-") for _ in range(5))
        assert align(facts) == every_repair(facts), facts


def test_a_long_conversation_with_a_missing_turn():
    facts = "s" + "ua" * 1500 + "a" + "ua" * 1500
    assert align(facts) == (3, "K" * 3001 + "I" + "K" * 3001)


def test_conversations_in_a_table(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "assistant", "Hello!"),
        (1, 4, "user", "Why"),
        (2, None, "assistant", "Late."),
        (2, 2, "assistant", None),
        (2, 2, None, "Who?"),
        (2, 3, "assistant", "Late."),
        (None, 1, "user", "x." * 500_000),
        (None, 1, "user", "x." * 500_000),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS gaps", "'x' AS audit")
    found = {r.conv_id: tuple(r)[1:] for r in repair(turns.repartition(4), spark.createDataFrame([(1,), (7,), (7,)], "conv_id long")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 0, 0, 1, 0, 4, "KKD", sha("user:Hi.\nassistant:Hello!"))
    assert found[7] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found[2][:5] == (0, 1, 1, 0, 3)
    assert found[None] == (0, 0, 1, 0, 1, 7, "KDI", sha("user:" + "x." * 500_000 + "\nassistant:"))
    assert len(found) == 4
    assert repair(turns.limit(0)).count() == 0


def test_turns_without_numbers():
    assert judge([None, None], [("user", "a."), ("assistant", "b.")])[:7] == (0, 0, 0, 0, 0, 0, "KK")
